"""Bronze layer: map delivered CSV records to the request schema, keeping values as strings.

Each input row is a tokenized CSV record: file metadata plus ``header``, ``record_no`` and ``values``.
"""

from collections.abc import Callable
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civiclake.functions.numbers import parse_number
from civiclake.functions.records import with_codegen_barrier
from civiclake.functions.text import null_if_token, text_array
from civiclake.functions.times import parse_time
from civiclake.operators.columns import (
    Projection,
    build_projection,
    apply_projections,
    trim_to_null,
)
from civiclake.sources.csv_text import field_named
from civiclake.vocabulary import (
    EXTRAS_COLUMN,
    NUMERIC_FIELDS,
    REQUEST_FIELDS,
    REQUIRED_FIELDS,
    TIME_FIELDS,
)

RECORD_KEY = ("file_id", "record_no")
LINEAGE = ("file_name", "source_system", "owner_team", "ingest_date")


def _join_sorted_distinct(names: Column) -> Column:
    return F.array_join(F.sort_array(F.array_distinct(names)), ",")


@cache
def _classification_projections() -> tuple[Projection, ...]:
    header = F.col("header")
    num_values = F.array_size("values")
    has_required = F.least(
        *(F.array_contains(header, field) for field in REQUIRED_FIELDS)
    )
    missing_columns = _join_sorted_distinct(
        F.array_except(text_array(REQUIRED_FIELDS), header)
    )
    rejection_msg = F.when(
        ~has_required, F.concat(F.lit("missing columns: "), missing_columns)
    )
    overlong_msg = F.format_string(
        "%d fields under a header of %d", num_values, F.size(header)
    )
    extra_columns = F.array_except(header, text_array((*REQUEST_FIELDS, "")))
    projection = {
        **{field: field_named(field) for field in REQUEST_FIELDS},
        "ingest_date": F.col("received_at").cast("date"),
        "refusal": F.coalesce(
            "obstacle", rejection_msg.when(header.isNull(), "no header")
        ),
        EXTRAS_COLUMN: F.map_from_arrays(
            extra_columns, F.transform(extra_columns, field_named)
        ),
        "is_loaded": with_codegen_barrier(
            has_required & (num_values <= F.size(header))
        ),
        "overlong": F.when(
            has_required & (num_values > F.size(header)),
            F.struct("values", overlong_msg.alias("reason")),
        ),
    }
    return projection, build_projection(REQUEST_FIELDS, null_if_token)


def classify_records(tokenized: DataFrame) -> DataFrame:
    """Map each record's values to the request fields and classify it as rejected, quarantined or loaded.

    ``refusal`` is set if the file has an error in ``obstacle`` or lacks required columns. ``overlong`` is
    set if a record has more values than header columns and so cannot be mapped. ``is_loaded`` is true
    for all other records. Columns outside the request schema are preserved in the ``EXTRAS_COLUMN`` map.
    """
    if "obstacle" not in tokenized.columns:
        tokenized = tokenized.withColumn("obstacle", F.lit(None).cast("string"))
    return apply_projections(tokenized, *_classification_projections()).drop("values")


def loaded_records(records: DataFrame) -> DataFrame:
    """Select the Bronze rows from classified records, with untrimmed fields and lineage columns."""
    return records.filter("is_loaded").select(
        *RECORD_KEY, *REQUEST_FIELDS, *LINEAGE, "received_at", EXTRAS_COLUMN
    )


def select_overlong_records(records: DataFrame) -> DataFrame:
    """Select the classified records to quarantine, with their ``values`` and the ``reason``."""
    return records.filter(F.isnotnull("overlong")).select(
        *RECORD_KEY, *LINEAGE, "overlong.*"
    )


def load_ledger(records: DataFrame) -> DataFrame:
    """Summarise classified records per file: record counts and a ``loaded``, ``partial`` or ``refused`` outcome."""
    outcome = (
        F.when(F.isnotnull("reason"), "refused")
        .when(F.col("quarantined_records") > 0, "partial")
        .otherwise("loaded")
    )
    file_stats = records.groupBy(
        "file_id", *LINEAGE, F.col("refusal").alias("reason")
    ).agg(
        F.count_if("is_loaded").alias("loaded_records"),
        F.count("overlong").alias("quarantined_records"),
    )
    return file_stats.withColumn("outcome", outcome)


def check_schemas(tokenized: DataFrame) -> DataFrame:
    """Report each file's drift from the request schema and its counts of unparseable values."""

    def count_parse_errors(
        fields: tuple[str, ...], parse: Callable[[Column], Column]
    ) -> Column:
        error_flags = (
            F.isnotnull(field) & F.isnull(parse(F.col(field))) for field in fields
        )
        return sum(
            F.count_if(F.col("is_loaded") & is_error) for is_error in error_flags
        )

    file_stats = (
        trim_to_null(classify_records(tokenized), (*TIME_FIELDS, *NUMERIC_FIELDS))
        .groupBy(
            "file_id", "refusal", F.coalesce("header", text_array(())).alias("header")
        )
        .agg(
            count_parse_errors(TIME_FIELDS, parse_time).alias("mistyped_times"),
            count_parse_errors(NUMERIC_FIELDS, parse_number).alias("mistyped_numbers"),
        )
    )
    header = F.col("header")
    expected_columns = text_array(REQUEST_FIELDS)
    duplicate_columns = F.filter(
        header, lambda name, index: F.array_position(header, name) <= index
    )
    drift = {
        "missing_columns": _join_sorted_distinct(
            F.array_except(expected_columns, header)
        ),
        "unexpected_columns": _join_sorted_distinct(
            F.array_except(header, expected_columns)
        ),
        "repeated_columns": _join_sorted_distinct(duplicate_columns),
    }
    status = (
        F.when(F.isnotnull("refusal"), "refused")
        .when(F.concat(*drift) != "", "drifted")
        .otherwise("ok")
    )
    return file_stats.withColumns(drift).select(
        "file_id", status.alias("verdict"), *drift, "mistyped_times", "mistyped_numbers"
    )


def as_raw_requests(bronze: DataFrame) -> DataFrame:
    """Prepare Bronze rows for Silver by adding a ``row_id`` that sorts by arrival time, file and record number."""
    return bronze.withColumn("row_id", F.struct("received_at", *RECORD_KEY))
