"""Backlog reports: daily size, aging and time to closure."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from civiclake.functions.numbers import total
from civiclake.functions.text import is_in
from civiclake.inputs import load_normalized
from civiclake.operators.series import fill_calendar
from civiclake.plans.measures import is_closed, is_open, measure_columns
from civiclake.vocabulary import FINISHED_STATUSES, STATUSES

# Inclusive upper bound of each age bucket; older requests go into an overflow bucket.
AGE_BUCKET_LIMITS_DAYS = (3, 30, 90)
HORIZON_DAYS = (0, 1, 3, 7, 14, 30, 90)


def _with_age(requests: DataFrame) -> DataFrame:
    """Add each request's age in days, as of the latest creation date in the table."""
    as_of_date = requests.agg(F.max("created_at")).scalar()
    return requests.withColumn("age", F.datediff(as_of_date, "created_at"))


def backlog_by_day(requests: DataFrame) -> DataFrame:
    """Return daily opened and finished counts and the end-of-day backlog per category.

    A closed or voided request without a valid closing date counts as finished on its creation date.
    """
    status, event = F.col("status"), F.col("event")
    cumulative_window = Window.partitionBy("category").orderBy("calendar_date")
    daily_counts = (
        requests.filter(F.isnotnull("created_at"))
        .select(
            "category",
            F.when(is_in(status, STATUSES), F.col("created_at")).alias("opened"),
            F.when(
                is_in(status, FINISHED_STATUSES), F.greatest("created_at", "closed_at")
            ).alias("finished"),
        )
        .unpivot("category", ["opened", "finished"], "event", "calendar_date")
        .filter(F.isnotnull("calendar_date"))
        .groupBy("category", "calendar_date")
        .agg(
            *(F.count_if(event == name).alias(name) for name in ("opened", "finished"))
        )
    )
    backlog = F.sum(F.col("opened") - F.col("finished")).over(cumulative_window)
    return fill_calendar(daily_counts, ["category"], "calendar_date", "DAY").withColumn(
        "backlog", backlog
    )


def bucket_open_requests_by_age(
    requests: DataFrame, limits: Sequence[int] = AGE_BUCKET_LIMITS_DAYS
) -> DataFrame:
    """Count each office's open requests by age bucket and identify the oldest one."""
    age = F.col("age")
    bucket_starts = (0, *(limit + 1 for limit in limits))
    bucket_counts = (
        F.count_if(age.between(start, limit)).alias(f"days_{start}_{limit}")
        for start, limit in zip(bucket_starts, limits)
    )
    oldest_request = F.min(
        F.when(age.isNotNull(), F.struct("created_at", "request_id"))
    )
    return (
        _with_age(requests)
        .filter(is_open() & F.isnotnull("office_id"))
        .groupBy("office_id")
        .agg(
            *measure_columns("open_requests", "high_priority_count"),
            *bucket_counts,
            F.count_if(age > limits[-1]).alias(f"days_over_{limits[-1]}"),
            F.count_if(age.isNull()).alias("undated"),
            oldest_request["request_id"].alias("oldest_request_id"),
            F.max(age).alias("oldest_age_days"),
        )
    )


def estimate_closure_curve(
    requests: DataFrame, horizons: Sequence[int] = HORIZON_DAYS
) -> DataFrame:
    """Return the Kaplan-Meier estimate of the share of requests still open, per category and horizon.

    Open requests are right-censored: they stay in the risk set up to their current age.
    """
    days = F.col("days")
    horizon = F.col("horizon_days")
    duration = F.when(is_closed(), F.datediff("closed_at", "created_at")).when(
        is_open(), F.col("age")
    )
    at_risk_window = Window.partitionBy("category").orderBy(days.desc())
    survival = 1 - F.col("closures") / F.sum("requests").over(at_risk_window)

    def value_within_horizon(col_name: str) -> Column:
        return F.when(days <= horizon, F.col(col_name))

    return (
        _with_age(requests)
        .withColumn("days", duration)
        .filter(days >= 0)
        .groupBy("category", "days")
        .agg(F.count("*").alias("requests"), F.count_if(is_closed()).alias("closures"))
        .withColumn("survival", survival)
        .withColumn("horizon_days", F.explode(F.lit(list(horizons))))
        .groupBy("category", "horizon_days")
        .agg(
            total(F.when(days >= horizon, F.col("requests"))).alias("at_risk"),
            total(value_within_horizon("closures")).alias("closed_by"),
            F.coalesce(F.product(value_within_horizon("survival")), F.lit(1.0)).alias(
                "open_share"
            ),
        )
    )


def daily_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the daily backlog per category over the date range of the stored requests."""
    return backlog_by_day(load_normalized(spark, data_dir))


def backlog_aging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the age distribution of open requests per office."""
    return bucket_open_requests_by_age(load_normalized(spark, data_dir))


def closure_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the share of requests still open after 0 to 90 days, per category."""
    return estimate_closure_curve(load_normalized(spark, data_dir))
