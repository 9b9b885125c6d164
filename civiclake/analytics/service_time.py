"""SLA reports: compliance under alternative thresholds, and satisfaction versus resolution time."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civiclake.inputs import load_normalized
from civiclake.operators.columns import unpivot_fields
from civiclake.operators.joins import join_lookup
from civiclake.operators.quantiles import count_values, rank_values
from civiclake.plans.measures import breaches_sla, is_closed, measure_columns
from civiclake.policy import GoldPolicy
from civiclake.sources.scratch import materialize

CANDIDATE_SLA_HOURS = (24, 48, 72, 96, 120, 168)
SLA_MEASURES = (
    "total_requests",
    "closed_requests",
    "sla_breach_count",
    "closed_within_sla_count",
    "sla_breach_rate",
    "closed_within_sla_rate",
)


def sweep_sla_limits(
    requests: DataFrame, limits: Sequence[int] = CANDIDATE_SLA_HOURS
) -> DataFrame:
    """Compute breaches and compliance per priority for each SLA limit in a single aggregation."""
    scenarios = (
        F.struct(
            F.lit(limit).alias("sla_hours"),
            *measure_columns(*SLA_MEASURES, policy=GoldPolicy(sla_hours=limit)),
        )
        for limit in limits
    )
    scenarios_by_priority = requests.groupBy("priority").agg(
        F.array(*scenarios).alias("scenarios")
    )
    return scenarios_by_priority.select("priority", F.inline("scenarios"))


def _safe_correlation(x: str, y: str) -> Column:
    """Return the Pearson correlation, or null if either column is constant (where ``F.corr`` would raise)."""
    has_variance = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    coefficient = F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))
    return F.when(
        has_variance, F.greatest(F.least(coefficient, F.lit(1.0)), F.lit(-1.0))
    )


def correlate_satisfaction_with_delay(requests: DataFrame) -> DataFrame:
    """Correlate ratings with resolution hours per category, with mean ratings within and over the SLA."""
    hours_col, rating_col = fields = ["resolution_hours", "satisfaction_rating"]
    rated_requests = materialize(
        requests.filter(is_closed()).select("request_id", "category", *fields).dropna()
    )
    group_keys = ["category", "field_name"]
    value_counts = count_values(
        unpivot_fields(rated_requests, fields, keep=["category"]),
        group_keys,
        "field_value",
    )
    ranks = materialize(rank_values(value_counts, group_keys, "field_value"))
    mean_rank = F.col("first_rank") + (F.col("frequency") + 1) / 2
    for field in fields:
        field_ranks = ranks.filter(F.col("field_name") == field).select(
            "category",
            F.col("field_value").alias(field),
            mean_rank.alias(f"{field}_rank"),
        )
        rated_requests = join_lookup(
            rated_requests, field_ranks, ["category", field], spread_by=["request_id"]
        )
    return rated_requests.groupBy("category").agg(
        F.count("*").alias("rated_requests"),
        F.avg(F.when(~breaches_sla(), F.col(rating_col))).alias("avg_within_sla"),
        F.avg(F.when(breaches_sla(), F.col(rating_col))).alias("avg_after_breach"),
        _safe_correlation(hours_col, rating_col).alias("pearson"),
        _safe_correlation(f"{hours_col}_rank", f"{rating_col}_rank").alias("spearman"),
    )


def sla_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report SLA compliance for thresholds from one day to one week."""
    return sweep_sla_limits(load_normalized(spark, data_dir))


def satisfaction_by_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the correlation between satisfaction and resolution time per category."""
    return correlate_satisfaction_with_delay(load_normalized(spark, data_dir))
