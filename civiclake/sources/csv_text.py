"""Parse CSV files with per-file headers into numbered records.

Spark's CSV reader applies one header to all files and does not expose a record's field count. These
parsers instead return one row per data record, with the file's ``header`` as field names, a 1-based
``record_no`` and the record's ``values``. A file with no data records yields one row in which the
last two are null. Quoting follows RFC 4180, and a quote is special only at the start of a field.
An unterminated quoted field extends to the end of the last line.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from civiclake.functions.text import header_name, matches
from civiclake.operators.joins import join_lookup
from civiclake.sources.scratch import materialize

_QUOTED_TEXT = r'(?:[^"]++|"")*+'
_FIELD = rf'(?:"{_QUOTED_TEXT}"?)?+(?:[^,\r\n]++|\r(?!\n))*+'
_RECORD = rf"{_FIELD}(?:,{_FIELD})*+"
_ENDS_IN_QUOTES = rf'(?:{_FIELD},)*+"{_QUOTED_TEXT}'
_BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"

RECORDS_PER_CHUNK = 1000


def _unquote(field: Column) -> Column:
    pattern = rf'(?s)\A"({_QUOTED_TEXT})"?(.*)'
    unescaped = F.replace(F.regexp_extract(field, pattern, 1), F.lit('""'), F.lit('"'))
    unquoted = F.concat(unescaped, F.regexp_extract(field, pattern, 2))
    return F.when(field.startswith('"'), unquoted).otherwise(field)


def _parse_fields(record: Column) -> Column:
    fields = F.regexp_extract_all(
        F.concat(F.lit(","), record), F.lit(f",({_FIELD})"), 1
    )
    return F.when(record.contains('"'), F.transform(fields, _unquote)).otherwise(
        F.split(record, ",")
    )


def _parse_header(record: Column) -> Column:
    return F.transform(_parse_fields(record), header_name)


def ends_in_quotes(line: Column) -> Column:
    """Return whether the first line of a record ends inside a quoted field."""
    return line.contains('"') & matches(line, _ENDS_IN_QUOTES)


def field_named(name: Column | str) -> Column:
    """Look up a parsed record's value by header name. Return the first match, or null if there is none."""
    return F.get("values", (F.array_position("header", name) - 1).cast("int"))


def parse_csv_texts(
    files_df: DataFrame, text_col: str, spread_by: str | None = None
) -> DataFrame:
    """Parse a column of whole CSV file contents into records, preserving the other columns.

    If ``spread_by`` names a column that identifies the file, records are repartitioned in chunks
    before their fields are parsed, so that a large file does not cause task skew.
    """
    body = F.regexp_replace(text_col, rf"\A{_BYTE_ORDER_MARK}|(?:\r\n?|\n)\z", "")
    records = F.col("_records")
    data_records = F.posexplode_outer(F.slice(records, 2, F.size(records)))
    records_df = (
        files_df.withColumn(
            "_records",
            F.array_remove(F.regexp_extract_all(body, F.lit(_RECORD), 0), ""),
        )
        .withColumn("header", _parse_header(F.get(records, 0)))
        .select("*", data_records.alias("_index", "_record"))
        .withColumn("record_no", F.col("_index").cast("long") + 1)
        .drop(text_col, "_records", "_index")
    )
    if spread_by:
        records_df = records_df.repartition(
            spread_by, F.floor(F.col("record_no") / RECORDS_PER_CHUNK)
        )
    return records_df.withColumn("values", _parse_fields(F.col("_record"))).drop(
        "_record"
    )


def _add_quote_state(segments_df: DataFrame, window: WindowSpec) -> DataFrame:
    """Flag whether each segment (line or block) starts inside quotes, for both possible initial states.

    ``opens`` is whether a segment ends inside quotes when it starts outside them, and ``stays`` is the
    same when it starts inside. Each segment therefore preserves, toggles or resets the quote state, so
    the state at any point follows from the last reset and the number of toggles since.
    """
    preceding = window.rowsBetween(Window.unboundedPreceding, -1)
    opens = F.col("opens")
    stays = F.col("stays")
    flips = F.col("_flips")
    last_reset = F.last(
        F.when(opens == stays, opens.cast("int") + flips), ignorenulls=True
    ).over(preceding)
    return (
        segments_df.withColumn("_flips", F.count_if(opens & ~stays).over(preceding))
        .withColumns(
            {
                "quoted_from_outside": (F.coalesce(last_reset, F.lit(0)) + flips) % 2
                == 1,
                "quoted_from_inside": (F.coalesce(last_reset, F.lit(1)) + flips) % 2
                == 1,
            }
        )
        .drop("_flips")
    )


def _is_record_start(in_quotes: Column) -> Column:
    return ~in_quotes & ~F.col("line").isin("", "\r")


def _compute_block_start_states(lines_df: DataFrame) -> DataFrame:
    """Return each block's initial quote state and the number of records that start before it."""
    from_outside = F.col("quoted_from_outside")
    from_inside = F.col("quoted_from_inside")

    def block_ends_in_quotes(in_quotes: Column) -> Column:
        return F.max_by(
            F.when(in_quotes, F.col("stays")).otherwise(F.col("opens")), "line_id"
        )

    blocks_df = lines_df.groupBy("file", "block").agg(
        block_ends_in_quotes(from_outside).alias("opens"),
        block_ends_in_quotes(from_inside).alias("stays"),
        F.count_if(_is_record_start(from_outside)).alias("records_from_outside"),
        F.count_if(_is_record_start(from_inside)).alias("records_from_inside"),
    )
    file_window = Window.partitionBy("file").orderBy("block")
    # A file always starts outside quotes, which determines the initial state of each of its blocks.
    record_count = F.when(from_outside, F.col("records_from_inside")).otherwise(
        F.col("records_from_outside")
    )
    return _add_quote_state(blocks_df, file_window).select(
        "file",
        "block",
        from_outside.alias("block_quoted"),
        (F.sum(record_count).over(file_window) - record_count).alias("records_before"),
    )


def _add_line_positions(text_df: DataFrame) -> DataFrame:
    return text_df.select(
        F.col("_metadata.file_name").alias("file"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("line_id"),
        F.col("value").alias("line"),
    )


def _strip_trailing_cr(text: Column | str) -> Column:
    return F.regexp_replace(text, r"\r\z", "")


def parse_csv_lines(text_df: DataFrame) -> DataFrame:
    """Parse CSV files of any size from the output of ``spark.read.text(path, lineSep="\\n")``.

    A file's blocks are processed in parallel even if records contain quoted line breaks: each block is
    first summarised for both initial quote states, and only the summaries are processed sequentially
    per file. The ``file`` column of the result holds each record's source file name.
    """
    line = F.col("line")
    block_window = Window.partitionBy("file", "block").orderBy("line_id")
    lines_df = _add_line_positions(text_df).withColumns(
        {
            "opens": ends_in_quotes(line),
            "stays": ends_in_quotes(F.concat(F.lit('"'), line)),
        }
    )
    lines_df = materialize(_add_quote_state(lines_df, block_window))

    in_quotes = F.when(F.col("block_quoted"), F.col("quoted_from_inside")).otherwise(
        F.col("quoted_from_outside")
    )
    running_count = F.col("records_before") + F.count_if(
        _is_record_start(in_quotes)
    ).over(block_window)
    record_text = F.array_join(
        F.sort_array(F.collect_list(F.struct("block", "line_id", "line"))).line, "\n"
    )
    records_df = materialize(
        lines_df.join(_compute_block_start_states(lines_df), ["file", "block"])
        .filter(in_quotes | _is_record_start(in_quotes))
        .withColumn("record_no", running_count - 1)
        .groupBy("file", "record_no")
        .agg(_strip_trailing_cr(record_text).alias("record"))
    )

    is_header = F.col("record_no") == 0
    record = F.col("record")
    headers_df = materialize(
        records_df.filter(is_header).select(
            "file", _parse_header(record).alias("header")
        )
    )
    data_df = records_df.filter(~is_header).select(
        "file", "record_no", _parse_fields(record).alias("values")
    )
    header_only_df = headers_df.join(
        records_df.filter(F.col("record_no") == 1), "file", "left_anti"
    )
    joined_df = join_lookup(data_df, headers_df, ["file"], spread_by=["record_no"])
    return joined_df.unionByName(header_only_df, allowMissingColumns=True)


def parse_csv_lines_with_positions(text_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the ``header`` of each ``file``, and the data records with a sortable ``position``.

    Unlike ``record_no`` in ``parse_csv_lines``, positions preserve file order without being consecutive,
    so records need no shuffle unless one spans multiple lines.
    """
    if not text_df.filter(ends_in_quotes(F.col("value"))).isEmpty():
        parsed_df = parse_csv_lines(text_df)
        data_df = parsed_df.filter(F.isnotnull("record_no")).withColumn(
            "position", F.struct("file", "record_no")
        )
        return (
            parsed_df.filter(F.coalesce("record_no", F.lit(1)) == 1).select(
                "file", "header"
            ),
            data_df,
        )
    position = F.struct("file", "block", "line_id").alias("position")
    record = _strip_trailing_cr("line")
    # Line IDs are nondeterministic across scans, so materialize them to keep them stable.
    records_df = materialize(
        _add_line_positions(text_df).filter(_is_record_start(F.lit(False)))
    )
    first_lines_df = records_df.groupBy("file").agg(
        F.min(position).alias("first"), F.min_by("line", position).alias("line")
    )
    headers_df = materialize(
        first_lines_df.select("file", "first", _parse_header(record).alias("header"))
    )
    data_df = join_lookup(
        records_df, headers_df, ["file"], spread_by=["line_id"]
    ).filter(position > F.col("first"))
    return headers_df.drop("first"), data_df.select(
        "header", position, _parse_fields(record).alias("values")
    )
