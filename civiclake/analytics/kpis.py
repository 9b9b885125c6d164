"""KPIs by month and category."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from civiclake.functions.text import is_in
from civiclake.functions.times import month_label, month_start
from civiclake.inputs import load_normalized, load_silver
from civiclake.operators.series import fill_calendar
from civiclake.plans.gold import expand_grains
from civiclake.plans.measures import HOURS_QUANTILES, MEASURES, service_measures
from civiclake.sources.scratch import materialize
from civiclake.vocabulary import LIFETIME, MEASURE_FIELDS, OTHER_STATUS, STATUSES


def _with_month_start(requests: DataFrame) -> DataFrame:
    dated_requests = requests.filter(F.isnotnull("created_at"))
    return dated_requests.withColumn("month_start", month_start(F.col("created_at")))


def service_levels(silver: DataFrame) -> DataFrame:
    """Compute all measures per month and category from freshly cleaned Silver requests."""
    group_keys = ["month_start", "category"]
    requests = silver.withColumns(
        {
            "month_start": month_start(F.col("created_at")),
            "cost_soles": F.abs("cost_soles"),
        }
    )
    measure_inputs = materialize(
        requests.select(*group_keys, "status", "priority", *MEASURE_FIELDS)
    )
    return service_measures(measure_inputs, group_keys)


def derived_indicators(requests: DataFrame) -> DataFrame:
    """Compute backlog, impact, satisfaction and unit cost KPIs per category at monthly and lifetime grain."""
    measures = [name for name in MEASURES if name not in HOURS_QUANTILES]
    aggregates = service_measures(
        expand_grains(requests), ["category", "month_start"], measures
    )
    total_count = F.col("total_requests")
    closed_count = F.col("closed_requests")
    return aggregates.select(
        "category",
        F.coalesce(month_label(F.col("month_start")), F.lit(LIFETIME)).alias(
            "period_label"
        ),
        total_count,
        closed_count,
        F.try_divide("open_requests", total_count).alias("backlog_rate"),
        (closed_count * F.col("high_priority_rate")).alias("high_impact_closed"),
        F.try_divide("high_satisfaction_count", closed_count).alias(
            "high_satisfaction_per_closed"
        ),
        F.try_divide("total_cost_soles", total_count).alias("cost_per_request"),
        F.try_divide("total_cost_soles", closed_count).alias("cost_per_closed"),
        (F.col("avg_resolution_hours") / 24).alias("avg_resolution_days"),
    )


def monthly_rates(requests: DataFrame) -> DataFrame:
    """Compute volume, closure rate and SLA breach rate for each month that has requests."""
    counts = ["total_requests", "closed_requests", "sla_breach_count"]
    rates = ["closure_rate", "sla_breach_rate"]
    return service_measures(
        _with_month_start(requests), ["month_start"], [*counts, *rates]
    )


def monthly_growth(requests: DataFrame) -> DataFrame:
    """Return gap-filled monthly volume per category, with growth, rolling breach rate and YTD cost."""
    measures = ["total_requests", "sla_breach_count", "total_cost_soles"]
    monthly_totals = service_measures(
        _with_month_start(requests), ["category", "month_start"], measures
    )
    category_window = Window.partitionBy("category").orderBy("month_start")
    rolling_3m_window = category_window.rowsBetween(-2, 0)
    ytd_window = Window.partitionBy("category", F.year("month_start")).orderBy(
        "month_start"
    )
    volume = F.col("total_requests")
    prev_month_volume, prev_year_volume = (
        F.lag(volume, lag).over(category_window) for lag in (1, 12)
    )
    rolling_breaches = F.sum("sla_breach_count").over(rolling_3m_window)
    return fill_calendar(monthly_totals, ["category"], "month_start", "MONTH").select(
        "category",
        "month_start",
        volume,
        F.try_divide(volume - prev_month_volume, prev_month_volume).alias(
            "month_growth"
        ),
        F.try_divide(volume - prev_year_volume, prev_year_volume).alias("year_growth"),
        F.try_divide(rolling_breaches, F.sum(volume).over(rolling_3m_window)).alias(
            "breach_rate_3m"
        ),
        F.sum("total_cost_soles").over(ytd_window).alias("ytd_cost_soles"),
    )


def pivot_status_by_priority(requests: DataFrame) -> DataFrame:
    """Count requests per priority, with a column for each known status and one for all others."""
    status = F.col("status")
    return requests.groupBy("priority").agg(
        *(F.count_if(status == name).alias(name) for name in STATUSES),
        F.count_if(~is_in(status, STATUSES)).alias(OTHER_STATUS),
        F.count("*").alias("total_requests"),
    )


def category_month_service_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute all service measures per month and category from the raw exports."""
    return service_levels(load_silver(spark, data_dir))


def kpi_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the derived KPIs for the stored requests."""
    return derived_indicators(load_normalized(spark, data_dir))


def monthly_rate_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly request volume, closure rate and SLA breach rate."""
    return monthly_rates(load_normalized(spark, data_dir))


def demand_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report month-over-month and year-over-year demand growth per category."""
    return monthly_growth(load_normalized(spark, data_dir))


def priority_status_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the stored requests by priority and status."""
    return pivot_status_by_priority(load_normalized(spark, data_dir))
