"""Interquartile range (IQR) outlier detection, approximate counts and iterative trimming."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civiclake.functions.numbers import finite
from civiclake.inputs import load_normalized
from civiclake.operators.columns import aggregate_by_name, map_columns, unpivot_fields
from civiclake.operators.joins import join_lookup
from civiclake.operators.quantiles import (
    QUARTILES,
    find_outliers,
    outlier_side,
    with_fences,
)
from civiclake.operators.trimming import trim_until_stable
from civiclake.plans.gold import normalize_labels
from civiclake.sources.scratch import materialize
from civiclake.sources.tables import read_silver_requests
from civiclake.vocabulary import MEASURE_FIELDS

# Approximate quartiles have a relative rank error of at most 1 / SKETCH_ACCURACY.
SKETCH_ACCURACY = 10_000


def list_category_outliers(
    silver_df: DataFrame, fields: Sequence[str] = ("resolution_hours", "cost_soles")
) -> DataFrame:
    """Return one row per request and field whose value is an outlier within its category."""
    finite_df = map_columns(normalize_labels(silver_df), fields, finite)
    values_df = unpivot_fields(finite_df, fields, keep=["request_id", "category"])
    outliers_df = find_outliers(
        values_df, ["category", "field_name"], "field_value", ["request_id"]
    )
    return outliers_df.select(
        "request_id",
        "field_name",
        "category",
        "field_value",
        "lower_fence",
        "upper_fence",
        "side",
    )


def count_outliers_approximately(
    silver_df: DataFrame,
    fields: Sequence[str] = MEASURE_FIELDS,
    accuracy: int = SKETCH_ACCURACY,
) -> DataFrame:
    """Compute approximate quartiles per field and the exact count of values outside their fences."""
    finite_df = map_columns(silver_df, fields, finite)
    metrics = {}
    for field in fields:
        quartiles = F.percentile_approx(field, list(QUARTILES.values()), accuracy)
        quartile_cols = (
            quartiles[index].alias(name) for index, name in enumerate(QUARTILES)
        )
        metrics[field] = [F.count(field).alias("value_count"), *quartile_cols]
    summary_df = materialize(aggregate_by_name(finite_df, "field_name", metrics))
    values_df = unpivot_fields(finite_df, fields, keep=["request_id"])
    counts_df = (
        join_lookup(values_df, with_fences(summary_df), ["field_name"], ["request_id"])
        .groupBy("field_name")
        .agg(F.count(outlier_side(F.col("field_value"))).alias("outlier_count"))
    )
    return summary_df.join(counts_df, "field_name", "left").fillna(0, ["outlier_count"])


def category_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report Silver requests whose hours or cost are outliers within their category."""
    return list_category_outliers(read_silver_requests(spark, data_dir))


def approx_iqr_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count outliers in hours, cost and rating using two scans, without ranking the values."""
    return count_outliers_approximately(read_silver_requests(spark, data_dir))


def repeated_outlier_trim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cost statistics per category after iteratively removing outliers."""
    trimmed_df = trim_until_stable(
        load_normalized(spark, data_dir), "category", "cost_soles"
    )
    return trimmed_df.withColumnsRenamed(
        {"passes": "rounds", "min": "min_cost", "max": "max_cost", "mean": "avg_cost"}
    )
