"""Office benchmarking and audit reports."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from civiclake.inputs import load_normalized, load_offices
from civiclake.operators.dedup import top_per_key
from civiclake.operators.ridge import fit_additive_effects
from civiclake.plans.gold import OFFICE_ATTRIBUTES, build_detail
from civiclake.plans.measures import is_closed, service_measures
from civiclake.sources.tables import read_silver_requests
from civiclake.vocabulary import UNKNOWN

AUDIT_SAMPLE_SIZE = 20
AUDIT_SEED = 42

CASE_MIX_FACTORS = ("office_id", "category", "priority", "request_type")
# Ridge penalty: shrinks each effect towards zero as much as this many baseline requests would.
CASE_MIX_PENALTY = 10.0


def rank_against_peers(detail: DataFrame) -> DataFrame:
    """Rank offices within each year and service area by the share of requests closed within the SLA."""
    group_keys = ["year", "office_id", *OFFICE_ATTRIBUTES]
    closed_col = "closed_requests"
    on_time_col = "closed_within_sla_count"
    rate_col = "closed_within_sla_rate"
    eligible_requests = detail.filter(
        F.isnotnull("created_at") & F.isnotnull("categoria_principal")
    )
    peer_window = Window.partitionBy("year", "categoria_principal")
    prev_year_window = (
        Window.partitionBy("office_id").orderBy("year").rangeBetween(-1, -1)
    )
    return (
        service_measures(
            eligible_requests, group_keys, [closed_col, on_time_col, rate_col]
        )
        .filter(F.col(closed_col) > 0)
        .select(
            *group_keys,
            closed_col,
            rate_col,
            (
                F.sum(on_time_col).over(peer_window)
                / F.sum(closed_col).over(peer_window)
            ).alias("peer_rate"),
            F.rank().over(peer_window.orderBy(F.desc(rate_col))).alias("peer_rank"),
        )
        .withColumn("previous_rank", F.max("peer_rank").over(prev_year_window))
    )


def compare_routing(detail: DataFrame) -> DataFrame:
    """Compare each category's outcomes at offices in its own service area and in other areas."""
    category = F.col("category")
    service_area = F.col("office_category")
    outcome_cols = ["sla_breach_rate", "avg_resolution_hours", "avg_satisfaction"]
    requests = detail.withColumn(
        "office_category", F.coalesce("categoria_principal", F.lit(UNKNOWN))
    )
    route_stats = service_measures(
        requests, ["category", "office_category"], ["total_requests", *outcome_cols]
    )
    routing = (
        F.when((category == UNKNOWN) | (service_area == UNKNOWN), "unknown")
        .when(category == service_area, "own")
        .otherwise("foreign")
    )
    volume = F.col("total_requests")
    share = volume / F.sum(volume).over(Window.partitionBy(category))
    return route_stats.select(
        category,
        service_area,
        routing.alias("routing"),
        volume,
        share.alias("category_share"),
        *outcome_cols,
    )


def draw_audit_sample(
    requests: DataFrame, sample_size: int = AUDIT_SAMPLE_SIZE, seed: int = AUDIT_SEED
) -> DataFrame:
    """Draw a simple random sample of each office's closed requests, with sampling weights.

    Rows are ranked by a seeded hash of the request id, so the sample is reproducible in any row order.
    """
    population = requests.filter(is_closed() & F.isnotnull("office_id"))
    hash_order = [F.xxhash64(F.lit(seed), "request_id"), F.col("request_id")]
    population_sizes = population.groupBy("office_id").agg(
        F.count("*").alias("population")
    )
    weight = F.col("population") / F.least("population", F.lit(sample_size))
    return (
        top_per_key(population, ["office_id"], hash_order, sample_size, "draw_no")
        .join(population_sizes, "office_id")
        .select(
            "office_id",
            "draw_no",
            "request_id",
            "population",
            weight.alias("sample_weight"),
        )
    )


def estimate_case_mix_effects(
    requests: DataFrame,
    factors: Sequence[str] = CASE_MIX_FACTORS,
    penalty: float = CASE_MIX_PENALTY,
) -> DataFrame:
    """Estimate the multiplicative effect of each office and request attribute on resolution time."""
    closed_requests = requests.filter(is_closed()).dropna(
        subset=["office_id", "resolution_hours"]
    )
    training_data = closed_requests.withColumn("log_hours", F.log1p("resolution_hours"))
    return fit_additive_effects(training_data, factors, "log_hours", penalty).select(
        "factor_name",
        "factor_value",
        F.col("row_count").alias("request_count"),
        F.exp("effect").alias("time_factor"),
    )


def _load_request_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_detail(
        read_silver_requests(spark, data_dir), load_offices(spark, data_dir)
    )


def office_sla_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank offices against their peers by yearly SLA compliance."""
    return rank_against_peers(_load_request_detail(spark, data_dir))


def misrouted_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often requests were routed to an office in another service area, and their outcomes."""
    return compare_routing(_load_request_detail(spark, data_dir))


def office_audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample up to 20 closed requests per office for manual audit."""
    return draw_audit_sample(load_normalized(spark, data_dir))


def case_mix_office_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate office effects on resolution time, controlling for category, priority and request type."""
    return estimate_case_mix_effects(load_normalized(spark, data_dir))
