"""Mergeable sketches for approximate percentiles and distinct counts.

Gold's medians cannot be re-aggregated across cells. Here, each month is stored once as a sketch of
bounded size, and longer periods are computed by merging sketches without rescanning the requests.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civiclake.analytics.citizens import filter_identified_requests
from civiclake.functions.times import month_label, month_start, year_label
from civiclake.inputs import load_normalized
from civiclake.sources.scratch import create_scratch_dir
from civiclake.sources.tables import write_table
from civiclake.vocabulary import LIFETIME

# A KLL sketch of this size has a rank error of about 0.2% and takes at most about 50 kB.
QUANTILE_SKETCH_SIZE = 2048
# A HyperLogLog sketch with 2^15 registers has a standard error below 0.6% and takes at most 32 kB.
DISTINCT_SKETCH_BITS = 15


def _created_month() -> Column:
    return month_start(F.col("created_at")).alias("month_start")


def _explode_periods(sketches: DataFrame) -> DataFrame:
    month = F.col("month_start")
    periods = F.array(month_label(month), year_label(month), F.lit(LIFETIME))
    return sketches.withColumn("period_label", F.explode(periods))


def build_resolution_sketches(requests: DataFrame) -> DataFrame:
    """Build a KLL quantile sketch of resolution hours per category and month."""
    eligible_requests = requests.dropna(subset=["created_at", "resolution_hours"])
    return eligible_requests.groupBy("category", _created_month()).agg(
        F.count("*").alias("value_count"),
        F.kll_sketch_agg_double("resolution_hours", QUANTILE_SKETCH_SIZE).alias(
            "sketch"
        ),
    )


def roll_up_resolution_sketches(sketches: DataFrame) -> DataFrame:
    """Estimate the median and 90th percentile per category at monthly, yearly and lifetime grain."""
    merged_sketch = F.kll_merge_agg_double("sketch", QUANTILE_SKETCH_SIZE)
    period_groups = _explode_periods(sketches).groupBy("category", "period_label")
    return period_groups.agg(
        F.sum("value_count").alias("value_count"),
        F.kll_sketch_get_quantile_double(merged_sketch, F.lit(0.5)).alias(
            "median_hours"
        ),
        F.kll_sketch_get_quantile_double(merged_sketch, F.lit(0.9)).alias("p90_hours"),
    )


def build_citizen_sketches(requests: DataFrame) -> DataFrame:
    """Build a HyperLogLog sketch of citizen ids per department and month."""
    dated_requests = filter_identified_requests(requests).filter(
        F.isnotnull("created_at")
    )
    # Hash the id first: the sketch ignores empty strings, which are valid ids here.
    citizen_sketch = F.hll_sketch_agg(F.xxhash64("citizen_id"), DISTINCT_SKETCH_BITS)
    month_groups = dated_requests.groupBy("department", _created_month())
    return month_groups.agg(
        F.count("*").alias("request_count"), citizen_sketch.alias("sketch")
    )


def roll_up_citizen_sketches(sketches: DataFrame) -> DataFrame:
    """Estimate distinct citizens per period and department; department "" holds the overall total."""
    return (
        _explode_periods(sketches)
        .withColumn("department", F.explode(F.array("department", F.lit(""))))
        .groupBy("department", "period_label")
        .agg(
            F.sum("request_count").alias("request_count"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("citizen_count"),
        )
    )


def approx_resolution_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write monthly sketches of resolution hours and roll them up to all periods."""
    sketches = build_resolution_sketches(load_normalized(spark, data_dir))
    return roll_up_resolution_sketches(
        write_table(sketches, create_scratch_dir(spark, "sketches"), "hours")
    )


def approx_distinct_citizens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write monthly sketches of distinct citizens and roll them up to all periods."""
    sketches = build_citizen_sketches(load_normalized(spark, data_dir))
    return roll_up_citizen_sketches(
        write_table(sketches, create_scratch_dir(spark, "sketches"), "citizens")
    )
