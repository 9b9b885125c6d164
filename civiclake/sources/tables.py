"""Readers and writers for Parquet and CSV tables."""

from collections.abc import Iterable, Iterator, Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from civiclake.sources import folders

# Below this file size, a single task is faster than a shuffle.
MIN_SPREAD_BYTES = 4 * 2**20

# Used for tables that retain many versions.
HIGH_COMPRESSION_CODEC = "zstd"

# RFC 4180: a header row, quotes escaped by doubling, and surrounding whitespace preserved.
CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def table_path(folder: str, name: str) -> str:
    return f"{folder}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def write_table(
    rows: DataFrame, folder: str, name: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite a Parquet table and read it back."""
    path = table_path(folder, name)
    writer = rows.write.mode("overwrite").option("partitionOverwriteMode", "static")
    writer.partitionBy(*partition_by).parquet(path)
    return read_with_schema(rows.sparkSession, path, rows.schema)


def write_version(rows: DataFrame, path: str) -> None:
    """Write one table version to a new directory. Unlike a partitioned write, this needs no sort."""
    rows.write.parquet(path, compression=HIGH_COMPRESSION_CODEC)


def read_with_schema(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read Parquet with the given schema and column order, even if the table is partitioned or empty."""
    return spark.read.schema(schema).parquet(path).select(*schema.names)


def read_partitions(
    spark: SparkSession, path: str, partitions: Iterable[str], schema: StructType
) -> DataFrame:
    """Read the given partition directories without listing the others. Missing partitions are skipped."""
    existing_dirs = [
        partition_dir
        for name in partitions
        if folders.exists(spark, partition_dir := f"{path}/{name}")
    ]
    return (
        spark.read.schema(schema)
        .option("basePath", path)
        .parquet(*existing_dirs)
        .select(*schema.names)
    )


def write_csv(
    rows: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite a directory of CSV files with headers and read it back.

    Nulls are written as empty fields and empty strings as ``""``, so the two remain distinguishable.
    """
    writer = rows.write.mode("overwrite").option("partitionOverwriteMode", "static")
    writer.options(**CSV_OPTIONS, lineSep="\n").partitionBy(*partition_by).csv(path)
    # With the default nullValue, the reader would also parse "" as null.
    reader = rows.sparkSession.read.options(**CSV_OPTIONS, lineSep="\n", nullValue="\0")
    return reader.csv(path, schema=rows.schema, multiLine=True).select(*rows.columns)


def iter_input_file_sizes(rows: DataFrame) -> Iterator[int]:
    """Lazily yield the size in bytes of each of the DataFrame's input files."""
    return (
        folders.file_size(rows.sparkSession, unquote(uri)) for uri in rows.inputFiles()
    )


def repartition_if_unsplittable(df: DataFrame, key: str) -> DataFrame:
    """Hash-partition a freshly read table by ``key`` if it would otherwise run as a single task.

    Single-machine tools often write a whole table as one Parquet row group, which Spark cannot
    split. Small tables and tables with multiple files or row groups are returned unchanged.
    """
    spark, files = df.sparkSession, df.inputFiles()
    if len(files) != 1 or sum(iter_input_file_sizes(df)) < MIN_SPREAD_BYTES:
        return df
    if folders.count_row_groups(spark, unquote(files[0])) > 1:
        return df
    return df.repartition(spark.sparkContext.defaultParallelism, key)


def read_silver_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Read the typed Silver requests written by previous loads."""
    return repartition_if_unsplittable(
        read_table(spark, folder, "stored_requests"), "request_id"
    )
