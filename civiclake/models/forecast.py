"""Daily demand forecast per category: recent level * weekday factor * seasonal factor."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from civiclake.functions.numbers import total
from civiclake.inputs import load_normalized
from civiclake.sources.scratch import materialize

FORECAST_START = date(2024, 6, 3)
HORIZON_DAYS = 28
# Exactly 52 weeks, so weekdays align year over year.
YEAR_DAYS = 364
# Request count at which a category's own factors and the pooled factors have equal weight.
POOLING_REQUESTS = 1000.0
# Request count at which the pooled factors and a prior of no seasonality have equal weight.
PRIOR_REQUESTS = 70.0
# Incident spikes do not predict other days, so daily counts are capped at a multiple of this quantile.
BUSY_DAY_QUANTILE = 0.95
BURST_FACTOR = 2


def _summarize_history(history: DataFrame, horizon: int) -> DataFrame:
    """Aggregate the counts for each category's level and factors. ``offset`` is negative in history.

    ``after`` counts requests in the forecast window of prior years, and ``before`` in the preceding
    window of equal length. A year is included only if the history fully covers both windows.
    """
    offset = F.col("offset")
    day_of_season = F.pmod(offset + horizon, F.lit(YEAR_DAYS))
    season_start = offset - day_of_season
    is_covered = (season_start >= F.col("first_offset")) & (
        season_start + 2 * horizon <= 0
    )

    def sum_if(condition: Column, count_col: str = "ordinary") -> Column:
        return total(F.when(condition, F.col(count_col)))

    weekday_counts = (
        sum_if(F.pmod(offset, F.lit(7)) == weekday) for weekday in range(7)
    )
    busy_day_count = F.percentile_approx("requests", BUSY_DAY_QUANTILE).over(
        Window.partitionBy("category")
    )
    return (
        history.withColumn("first_offset", history.agg(F.min(offset)).scalar())
        .withColumn("ordinary", F.least("requests", BURST_FACTOR * busy_day_count))
        .groupBy("category")
        .agg(
            F.sum("ordinary").alias("overall"),
            F.array(*weekday_counts).alias("weekdays"),
            sum_if(offset >= -horizon).alias("recent"),
            sum_if(offset >= -horizon, "requests").alias("recent_with_bursts"),
            sum_if(is_covered & (day_of_season < horizon)).alias("before"),
            sum_if(is_covered & day_of_season.between(horizon, 2 * horizon - 1)).alias(
                "after"
            ),
        )
    )


def _smoothed_ratio(
    numerator: Column, denominator: Column, prior: Column | float, weight: float
) -> Column:
    return (numerator + prior * weight) / (denominator + weight)


def forecast_demand(
    requests: DataFrame, start: date = FORECAST_START, horizon: int = HORIZON_DAYS
) -> DataFrame:
    """Forecast daily requests per category from ``start``, alongside a flat baseline and actuals.

    Only requests created before ``start`` affect the forecast.
    """
    start_date = F.lit(start.isoformat()).cast("date")
    daily_counts = materialize(
        requests.filter(F.isnotnull("created_at"))
        .groupBy("category", F.datediff("created_at", start_date).alias("offset"))
        .agg(F.count("*").alias("requests"))
    )
    category_stats = materialize(
        _summarize_history(daily_counts.filter(F.col("offset") < 0), horizon)
    )
    pooled_totals = F.struct(
        F.array(*(F.sum(F.col("weekdays")[weekday]) for weekday in range(7))).alias(
            "weekdays"
        ),
        *(F.sum(name).alias(name) for name in ("overall", "before", "after")),
    )

    pool, weekday = F.col("pool"), F.col("offset") % 7
    pooled_share = _smoothed_ratio(
        F.get(pool.weekdays, weekday), pool.overall, 1 / 7, PRIOR_REQUESTS
    )
    weekday_share = _smoothed_ratio(
        F.get("weekdays", weekday), F.col("overall"), pooled_share, POOLING_REQUESTS
    )
    pooled_seasonal_factor = _smoothed_ratio(
        pool.after, pool.before, 1.0, PRIOR_REQUESTS
    )
    seasonal_factor = _smoothed_ratio(
        F.col("after"), F.col("before"), pooled_seasonal_factor, POOLING_REQUESTS
    )
    level = F.col("recent") / horizon
    return (
        category_stats.withColumn("pool", category_stats.agg(pooled_totals).scalar())
        .withColumn("offset", F.explode(F.sequence(F.lit(0), F.lit(horizon - 1))))
        .join(daily_counts, ["category", "offset"], "left")
        .select(
            "category",
            F.date_add(start_date, "offset").alias("forecast_date"),
            (level * 7 * weekday_share * seasonal_factor).alias("forecast_requests"),
            (F.col("recent_with_bursts") / horizon).alias("baseline_requests"),
            F.coalesce("requests", F.lit(0)).alias("actual_requests"),
        )
    )


def demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast four weeks of demand per category from earlier stored requests."""
    return forecast_demand(load_normalized(spark, data_dir))
