"""Read raw request and office exports from Parquet or from CSV with a header row."""

from collections import Counter
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civiclake.functions.text import WHITE_SPACE
from civiclake.sources import folders
from civiclake.sources.csv_text import field_named, parse_csv_lines_with_positions
from civiclake.sources.tables import read_table, repartition_if_unsplittable, table_path
from civiclake.vocabulary import OFFICE_FIELDS, REQUEST_FIELDS, REQUIRED_FIELDS


class MissingColumnsError(ValueError):
    """Raised when an input is missing required columns."""


def normalize_column_names(df: DataFrame) -> list[str]:
    """Return trimmed, lowercase column names with underscores for spaces. May contain duplicates."""
    return [name.strip(WHITE_SPACE).lower().replace(" ", "_") for name in df.columns]


def normalize_headers(df: DataFrame) -> DataFrame:
    """Rename columns using ``normalize_column_names``, keeping the first of any duplicates."""
    names = normalize_column_names(df)
    if names == df.columns and len(set(names)) == len(names):
        return df
    positional_df = df.toDF(*(f"_{position}" for position in range(len(names))))
    return positional_df.select(
        *(F.col(f"_{names.index(name)}").alias(name) for name in dict.fromkeys(names))
    )


def read_csv_as_text(
    spark: SparkSession, path: str, with_order: bool = True
) -> DataFrame:
    """Read CSV with a header row as strings, adding a ``row_id`` in file order if ``with_order`` is set.

    An existing ``row_id`` column is used as that order. Lines that are empty or contain only spaces and
    tabs are skipped. Duplicate column names are preserved, and each gets the values of the first
    occurrence. Files in a directory may have different headers.
    """
    headers_df, records_df = parse_csv_lines_with_positions(
        spark.read.text(path, lineSep="\n")
    )
    name_counts = Counter()
    for row in (
        headers_df.groupBy("header")
        .agg(F.min("file").alias("file"))
        .orderBy("file")
        .collect()
    ):
        name_counts |= Counter(row.header)
    is_blank = (F.size("values") == 1) & (
        F.btrim(F.get("values", 0), F.lit(" \t")) == ""
    )
    order_cols = []
    if with_order:
        row_id = (
            field_named("row_id").cast("long")
            if name_counts.pop("row_id", 0)
            else F.col("position")
        )
        order_cols.append(row_id.alias("row_id"))
    return records_df.filter(~is_blank).select(
        *(field_named(name).alias(name) for name in name_counts.elements()), *order_cols
    )


def conform_to_schema(
    df: DataFrame, fields: Sequence[str], required: Sequence[str], table_name: str
) -> DataFrame:
    """Cast ``fields`` to strings, adding missing ones as nulls. Raise if a required column is missing."""
    df = normalize_headers(df)
    dtypes = dict(df.dtypes)
    missing = [field for field in required if field not in dtypes]
    if missing:
        raise MissingColumnsError(
            f"{table_name} lacks required columns: {', '.join(missing)}"
        )
    return df.withColumns(
        {
            field: (F.col(field) if field in dtypes else F.lit(None)).cast("string")
            for field in fields
            if dtypes.get(field) != "string"
        }
    )


def read_export(
    spark: SparkSession, data_dir: str, table_name: str, with_order: bool = True
) -> DataFrame:
    """Read an export with its source columns from Parquet, falling back to CSV."""
    if folders.exists(spark, table_path(data_dir, table_name)):
        return read_table(spark, data_dir, table_name)
    if folders.exists(spark, f"{data_dir}/{table_name}.csv"):
        return read_csv_as_text(spark, f"{data_dir}/{table_name}.csv", with_order)
    raise FileNotFoundError(
        f"{data_dir} holds neither {table_name}.parquet nor {table_name}.csv"
    )


def read_raw_requests(
    spark: SparkSession, data_dir: str, table_name: str = "raw_requests"
) -> DataFrame:
    """Read the request export, with 21 string fields and a ``row_id`` giving the file order."""
    required = (*REQUIRED_FIELDS, "row_id")
    requests_df = conform_to_schema(
        read_export(spark, data_dir, table_name), REQUEST_FIELDS, required, table_name
    )
    return repartition_if_unsplittable(requests_df, "row_id")


def read_raw_offices(
    spark: SparkSession, data_dir: str, table_name: str = "raw_offices"
) -> DataFrame:
    """Read the office export, with five string fields and a ``row_id`` giving the file order."""
    required = ("office_id", "categoria_principal", "row_id")
    return conform_to_schema(
        read_export(spark, data_dir, table_name), OFFICE_FIELDS, required, table_name
    )
