"""Integrity checks for orphan keys, location hierarchy conflicts and unknown dimension values."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from civiclake.functions.numbers import safe_ratio, total
from civiclake.functions.text import present
from civiclake.inputs import load_normalized, load_offices
from civiclake.operators.columns import aggregate_by_name, union_all
from civiclake.plans.dashboard import slice_gold
from civiclake.plans.gold import OFFICE_ATTRIBUTES, build_mart, dimensions
from civiclake.sources.exports import read_raw_offices, read_raw_requests
from civiclake.sources.tables import read_silver_requests
from civiclake.vocabulary import UNKNOWN

PARENT_LEVELS = {"district": "province", "province": "department"}


def find_orphan_offices(
    raw_df: DataFrame, silver_df: DataFrame, offices: DataFrame
) -> DataFrame:
    """Find referenced office ids missing from the directory, and offices with no requests."""
    tables = {"raw_rows": raw_df, "stored_rows": silver_df, "directory_rows": offices}
    id_counts_df = union_all(
        df.groupBy("office_id").agg(F.count("*").alias(name))
        for name, df in tables.items()
    )
    problem = F.when(F.col("directory_rows") == 0, "unknown_office").when(
        F.col("raw_rows") + F.col("stored_rows") == 0, "unused_office"
    )
    return (
        id_counts_df.groupBy(present(F.col("office_id")).alias("office_id"))
        .agg(*(total(name).alias(name) for name in tables))
        .select("office_id", problem.alias("problem"), *tables)
        .dropna()
    )


def find_place_conflicts(requests_df: DataFrame) -> DataFrame:
    """Find places with multiple parents in normalized requests and flag the most frequent parent."""
    parent_links = (
        F.struct(
            F.lit(level).alias("place_level"),
            F.col(level).alias("place_name"),
            F.col(parent).alias("parent_name"),
        )
        for level, parent in PARENT_LEVELS.items()
    )
    place_window = Window.partitionBy("place_level", "place_name")
    count = F.col("request_count")
    return (
        requests_df.select(F.inline(F.array(*parent_links)))
        .filter((F.col("place_name") != UNKNOWN) & (F.col("parent_name") != UNKNOWN))
        .groupBy("place_level", "place_name", "parent_name")
        .agg(F.count("*").alias("request_count"))
        .withColumns(
            {
                "parent_share": count / F.sum(count).over(place_window),
                "is_main": F.row_number().over(
                    place_window.orderBy(count.desc(), "parent_name")
                )
                == 1,
                "parents": F.count("*").over(place_window),
            }
        )
        .filter(F.col("parents") > 1)
        .drop("parents")
    )


def count_unknown_dimensions(mart_df: DataFrame) -> DataFrame:
    """Count the lifetime cells and requests with a null or unknown value for each Gold dimension."""
    request_count = F.col("total_requests")

    def build_metrics(dimension: str) -> list[Column]:
        is_unknown = F.coalesce(dimension, F.lit(UNKNOWN)) == UNKNOWN
        unknown_requests = total(F.when(is_unknown, request_count))
        return [
            F.count("*").alias("total_cells"),
            F.count_if(is_unknown).alias("unknown_cells"),
            total(request_count).alias("total_requests"),
            unknown_requests.alias("unknown_requests"),
            safe_ratio(unknown_requests, total(request_count)).alias("unknown_share"),
        ]

    metrics = {
        name: build_metrics(name) for name in (*dimensions(), *OFFICE_ATTRIBUTES)
    }
    return aggregate_by_name(
        slice_gold(mart_df, lifetime=True), "dimension_name", metrics
    )


def orphan_office_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check referential integrity between requests and the office directory in both directions."""
    return find_orphan_offices(
        read_raw_requests(spark, data_dir),
        read_silver_requests(spark, data_dir),
        read_raw_offices(spark, data_dir),
    )


def place_hierarchy_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report districts and provinces that map to more than one parent."""
    return find_place_conflicts(load_normalized(spark, data_dir))


def dimension_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the share of unknown values in each Gold dimension."""
    requests_df = read_silver_requests(spark, data_dir)
    offices = load_offices(spark, data_dir)
    return count_unknown_dimensions(
        build_mart(requests_df, offices, measures=["total_requests"])
    )
