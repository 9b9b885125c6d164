"""Running counts over the raw stream.

These aggregations use no watermark because late rows must still be counted. State remains small
because it grows with the number of dates rather than the number of rows.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from civiclake.functions.times import hours
from civiclake.inputs import load_offices
from civiclake.operators.rules import validation_counts
from civiclake.plans.cleaning import parse_fields
from civiclake.plans.validation import HOURS_WARNING, REJECT_RULES, check_requests
from civiclake.policy import DEFAULT_SILVER, SilverPolicy
from civiclake.sources.batches import BatchStore
from civiclake.sources.exports import read_raw_requests
from civiclake.sources.scratch import materialize
from civiclake.streaming.replay import replay
from civiclake.streaming.sinks import for_each_batch
from civiclake.vocabulary import UNKNOWN

ON_TIME_HOURS = 168


def get_counts_store(spark: SparkSession, out_dir: str) -> BatchStore:
    """Return the store that holds a snapshot of the counts after each batch."""
    return BatchStore(spark, f"{out_dir}/counts")


def _build_counts_writer(counts_df: DataFrame, out_dir: str) -> DataStreamWriter:
    counts_store = get_counts_store(counts_df.sparkSession, out_dir)
    return for_each_batch(counts_df, out_dir, counts_store.write, mode="complete")


def log_quality(
    raw: DataFrame,
    out_dir: str,
    offices: DataFrame,
    policy: SilverPolicy = DEFAULT_SILVER,
) -> DataStreamWriter:
    """Count valid rows, rejected rows and rule violations per received date."""
    received_date = F.col("received_at").cast("date").alias("received_date")
    grouped_by_date = check_requests(raw, offices, policy).groupBy(received_date)
    return _build_counts_writer(
        grouped_by_date.agg(*validation_counts([*REJECT_RULES, HOURS_WARNING])), out_dir
    )


def count_intake(
    raw: DataFrame, out_dir: str, on_time_hours: float = ON_TIME_HOURS
) -> DataStreamWriter:
    """Count on-time, late and future-dated rows per creation date and channel."""
    created_at = F.col("created_at")
    received_at = F.col("received_at")
    deadline = created_at + hours(on_time_hours)
    counts_df = (
        parse_fields(raw)
        .filter(created_at.isNotNull())
        .groupBy(
            created_at.cast("date").alias("created_date"),
            F.coalesce("channel", F.lit(UNKNOWN)).alias("channel"),
        )
        .agg(
            F.count_if(received_at.between(created_at, deadline)).alias("on_time_rows"),
            F.count_if(received_at > deadline).alias("late_rows"),
            F.count_if(received_at < created_at).alias("future_rows"),
            F.max(received_at).alias("last_received_at"),
        )
    )
    return _build_counts_writer(counts_df, out_dir)


def stream_quality_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the raw requests and return the final quality log per load date."""
    job = partial(log_quality, offices=materialize(load_offices(spark, data_dir)))
    return get_counts_store(
        spark, replay(read_raw_requests(spark, data_dir), job)
    ).read_latest()


def stream_daily_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the raw requests and return the final intake counts."""
    raw_df = read_raw_requests(spark, data_dir).select(
        "created_at", "channel", "received_at"
    )
    return get_counts_store(spark, replay(raw_df, count_intake)).read_latest()
