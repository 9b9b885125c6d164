"""Rejection metrics by rule, office and load date, computed from request validation results."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from civiclake.functions.records import count_non_null_fields
from civiclake.inputs import load_validated_requests
from civiclake.operators.rules import violates_rule
from civiclake.plans.validation import HOURS_WARNING, REJECT_RULES
from civiclake.vocabulary import REQUEST_FIELDS

BASELINE_DAYS = 28
ALERT_SIGMAS = 3.0
# Floating-point tolerance: a rate this close to its control limit is treated as equal to it.
ALERT_MARGIN = 1e-9


def _reject_aggregates() -> list[Column]:
    rejected_count = F.count_if(~F.col("is_valid"))
    return [
        F.count("*").alias("total_rows"),
        rejected_count.alias("rejected_rows"),
        (rejected_count / F.count("*")).alias("reject_rate"),
    ]


def count_rule_combinations(validated_df: DataFrame) -> DataFrame:
    """Count rejected rows, and requests with no valid row, per combination of failed rules.

    Rows are pre-aggregated, so each window partition has at most one row per rule combination.
    """
    is_rejected = F.col("failed_rules") != ""
    has_no_valid_row = F.bool_and(is_rejected).over(Window.partitionBy("request_id"))
    total_rejected = F.sum("rejected_rows").over(Window.partitionBy())
    return (
        validated_df.groupBy("request_id", "failed_rules")
        .agg(F.count("*").alias("rows"), F.min("row_id").alias("row_id"))
        .withColumn("is_lost", has_no_valid_row & F.isnotnull("request_id"))
        .filter(is_rejected)
        .groupBy("failed_rules")
        .agg(
            F.sum("rows").alias("rejected_rows"),
            F.count_if("is_lost").alias("lost_requests"),
            F.min("row_id").alias("first_row_id"),
        )
        .select(
            "failed_rules",
            F.size(F.split("failed_rules", ",")).alias("rule_count"),
            "rejected_rows",
            (F.col("rejected_rows") / total_rejected).alias("rejected_share"),
            "lost_requests",
            "first_row_id",
        )
    )


def score_offices(validated_df: DataFrame) -> DataFrame:
    """Rank offices by reject rate. Rows with no matching office are grouped under an empty id."""
    rule_sort_keys = (
        F.struct(
            (-F.count_if(violates_rule(rule))).alias("rarity"),
            F.lit(rule).alias("rule"),
        )
        for rule in REJECT_RULES
    )
    top_rule = F.when(~F.bool_and("is_valid"), F.least(*rule_sort_keys)["rule"])
    office_metrics_df = validated_df.groupBy(
        F.coalesce("office_id", F.lit("")).alias("office_id")
    ).agg(
        *_reject_aggregates(),
        F.count_if(violates_rule(HOURS_WARNING)).alias("hours_warnings"),
        (F.avg(count_non_null_fields(REQUEST_FIELDS)) / len(REQUEST_FIELDS)).alias(
            "completeness"
        ),
        top_rule.alias("top_rule"),
    )
    # The unpartitioned window is safe: its input is bounded by the size of the office directory.
    return office_metrics_df.withColumn(
        "quality_rank", F.rank().over(Window.orderBy("reject_rate"))
    )


def flag_reject_spikes(
    validated_df: DataFrame,
    baseline_days: int = BASELINE_DAYS,
    sigmas: float = ALERT_SIGMAS,
) -> DataFrame:
    """Build a control chart of daily reject rates against the pooled rate of the preceding days."""
    grouped_by_day = validated_df.groupBy(
        F.col("received_at").cast("date").alias("received_date")
    )
    # The unpartitioned window is safe: its input has one row per calendar day.
    baseline_window = Window.orderBy(F.unix_date("received_date")).rangeBetween(
        -baseline_days, -1
    )
    pooled_rate = F.sum("rejected_rows").over(baseline_window) / F.sum(
        "total_rows"
    ).over(baseline_window)
    baseline = F.col("baseline_rate")
    upper_limit = baseline + sigmas * F.sqrt(
        baseline * (1 - baseline) / F.col("total_rows")
    )
    exceeds_limit = F.col("reject_rate") - F.col("upper_limit") > ALERT_MARGIN
    return (
        grouped_by_day.agg(*_reject_aggregates())
        .withColumn("baseline_rate", pooled_rate)
        .withColumn("upper_limit", upper_limit)
        .withColumn("is_alert", F.coalesce(exceeds_limit, F.lit(False)))
    )


def rule_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each combination of failed rules and how many requests it excludes from Silver."""
    return count_rule_combinations(load_validated_requests(spark, data_dir))


def office_quality_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank offices by data quality and report the most frequently failed rule for each."""
    return score_offices(load_validated_requests(spark, data_dir))


def daily_reject_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag load dates whose reject rate is significantly above the trailing four-week baseline."""
    return flag_reject_spikes(load_validated_requests(spark, data_dir))
