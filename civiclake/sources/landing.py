"""The landing zone, where delivered CSV files are stored unchanged as the source of truth.

It contains ``*.csv`` files and an optional notices table recording each file's sender and arrival time.
"""

import re
import uuid

import pyarrow as pa
from pyarrow import fs as arrow_fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civiclake.functions.numbers import total
from civiclake.operators.columns import union_all
from civiclake.operators.joins import join_lookup
from civiclake.operators.skew import get_split_count
from civiclake.session import MAX_WHOLE_FILE_BYTES
from civiclake.sources import folders
from civiclake.sources.csv_text import parse_csv_lines, parse_csv_texts
from civiclake.sources.scratch import materialize
from civiclake.sources.tables import read_table, table_path

NOTICES_TABLE = "notices"
NOTICE_FIELDS = ("file_id", "file_name", "source_system", "owner_team", "received_at")
BYTES_PER_TASK = 64 * 2**20

_CSV_GLOB = "*.[cC][sS][vV]"
_INTERNAL_ENTRY_PATTERN = re.compile(
    rf"{NOTICES_TABLE}\.parquet|\.[0-9a-f]{{32}}\.part"
)


def _resolve_pyarrow_uri(spark: SparkSession, folder: str) -> str:
    """Return the directory's PyArrow URI, verifying that PyArrow and Spark resolve it to the same storage."""
    uri = re.sub(r"\As3a:", "s3:", folders.qualify_path(spark, folder))
    probe = f".{uuid.uuid4().hex}.part"
    error_message = f"PyArrow cannot reach {folder}; give it the session's credentials and endpoint in the environment"
    folders.create_temp_dir(spark, f"{folder}/{probe}")
    try:
        fs, path = arrow_fs.FileSystem.from_uri(uri)
        probe_type = fs.get_file_info(f"{path}/{probe}").type
    except (OSError, pa.ArrowException) as error:
        raise OSError(error_message) from error
    finally:
        folders.remove_temp_dir(spark, f"{folder}/{probe}")
    if probe_type != arrow_fs.FileType.Directory:
        raise OSError(error_message)
    return uri


def land_deliveries(deliveries: DataFrame, landing_dir: str) -> None:
    """Write each delivery's ``csv_text`` to its own file and append its metadata to the notices table.

    Tasks write the files directly, since Spark's writers would create and commit a directory per
    file. Each file is written to a temporary path and renamed when complete, so task retries are safe.
    """
    uri = _resolve_pyarrow_uri(deliveries.sparkSession, landing_dir)

    def write_files(batches):
        fs, folder = arrow_fs.FileSystem.from_uri(uri)
        for batch in batches:
            for name, text in zip(batch["file"].to_pylist(), batch["csv_text"]):
                if text.is_valid:
                    temp_path = f"{folder}/.{uuid.uuid4().hex}.part"
                    with fs.open_output_stream(temp_path) as stream:
                        stream.write(text.as_buffer())
                    fs.move(temp_path, f"{folder}/{name}")
            yield batch.drop_columns("csv_text")

    files_df = deliveries.dropDuplicates(["file_id"]).select(
        *NOTICE_FIELDS, F.concat("file_id", F.lit(".csv")).alias("file"), "csv_text"
    )
    notices_df = files_df.mapInArrow(write_files, files_df.drop("csv_text").schema)
    notices_df.write.mode("append").parquet(table_path(landing_dir, NOTICES_TABLE))


def _list_landing_entries(spark: SparkSession, landing_dir: str) -> DataFrame:
    """List each entry's ``name`` and, if Spark can read it, its ``file``, ``size`` and ``modified`` time."""
    file_name = F.col("_metadata.file_name")
    readable_df = spark.read.load(
        landing_dir, "binaryFile", pathGlobFilter=_CSV_GLOB
    ).select(
        F.url_decode(F.replace(file_name, F.lit("+"), F.lit("%2B"))).alias("name"),
        file_name.alias("file"),
        F.col("_metadata.file_size").alias("size"),
        F.col("_metadata.file_modification_time").alias("modified"),
    )
    # Only metadata is read, so coalesce to avoid the overhead of one task per few dozen files.
    readable_df = readable_df.coalesce(get_split_count(spark))
    # Spark's file listing skips empty files, directories and hidden files.
    names = [
        name
        for name in folders.list_entry_names(spark, landing_dir)
        if not _INTERNAL_ENTRY_PATTERN.fullmatch(name)
    ]
    return spark.createDataFrame(pa.table({"name": pa.array(names, pa.string())})).join(
        readable_df, "name", "left"
    )


def list_deliveries(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Return one row per delivery with its notice, ``file``, ``size``, ``modified`` time and ``obstacle``.

    ``obstacle`` is the rejection reason, if any. Every directory entry counts as a delivery. An entry
    without a notice is identified by its name, and is loaded only if there is no notices table.
    """
    name = F.col("name")
    entries_df = _list_landing_entries(spark, landing_dir)
    has_notices = folders.exists(spark, table_path(landing_dir, NOTICES_TABLE))
    rejection_reason = F.when(~F.lower(name).endswith(".csv"), "not a CSV file").when(
        name.rlike(r"\A[_.]"), "hidden name"
    )
    defaults_df = entries_df.withColumns(
        {
            "file_id": F.xxhash64(name),
            "file_name": name,
            "source_system": F.lit(None).cast("string"),
            "owner_team": F.lit(None).cast("string"),
            "received_at": F.coalesce("modified", F.now()).cast("timestamp_ntz"),
            "obstacle": rejection_reason.otherwise(
                "no notice" if has_notices else None
            ),
        }
    )
    if not has_notices:
        return defaults_df
    notices_df = (
        read_table(spark, landing_dir, NOTICES_TABLE)
        .dropDuplicates(["file_id"])
        .withColumnRenamed("file", "name")
    )
    return union_all(
        [
            notices_df.join(entries_df, "name", "left"),
            defaults_df.join(notices_df, "name", "left_anti"),
        ]
    )


def read_deliveries(deliveries: DataFrame, landing_dir: str) -> DataFrame:
    """Parse the files for the given ``list_deliveries`` rows into records with their notice fields.

    Small files are parsed whole and large ones block by block. Files modified before the oldest
    requested delivery are skipped without being opened.
    """
    spark = deliveries.sparkSession
    deliveries = materialize(deliveries)
    stats_df = deliveries.agg(
        F.min(F.unix_micros("modified")), F.max("size"), total("size")
    )
    min_modified, max_size, total_bytes = stats_df.first()
    size_limit = MAX_WHOLE_FILE_BYTES.of(spark)
    is_recent = F.unix_micros("_metadata.file_modification_time") >= F.lit(min_modified)
    is_small = F.col("_metadata.file_size") <= size_limit
    size = F.coalesce("size", F.lit(0))

    text_df = spark.read.text(
        landing_dir, wholetext=True, pathGlobFilter=_CSV_GLOB
    ).filter(is_recent & is_small)
    # Spark packs only a few dozen files per task, however tiny, so coalesce to avoid small files in Bronze.
    num_partitions = max(
        spark.sparkContext.defaultParallelism, total_bytes // BYTES_PER_TASK
    )
    text_df = text_df.select(
        F.col("_metadata.file_name").alias("file"), "value"
    ).coalesce(num_partitions)
    # Spark also assigns files by descending size, so repartition to avoid skewing parsing onto the first task.
    selected_df = text_df.repartition(num_partitions, "file").join(
        deliveries.filter(size > 0), "file"
    )
    result_dfs = [parse_csv_texts(selected_df, "value"), deliveries.filter(size == 0)]
    if (max_size or 0) > size_limit:
        lines_df = spark.read.text(
            landing_dir, lineSep="\n", pathGlobFilter=_CSV_GLOB
        ).filter(is_recent & ~is_small)
        records_df = parse_csv_lines(lines_df)
        blank_files_df = deliveries.filter(size > size_limit).join(
            records_df.select("file").distinct(), "file", "anti"
        )
        result_dfs += [
            join_lookup(records_df, deliveries, ["file"], ["record_no"], "inner"),
            blank_files_df,
        ]
    return union_all(result_dfs).select(
        *NOTICE_FIELDS, "obstacle", "header", "record_no", "values"
    )
