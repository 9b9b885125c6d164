"""Track request status changes and SLA breaches. Batches must be ordered by ``received_at``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from civiclake.functions.text import is_in
from civiclake.functions.times import hours, hours_between
from civiclake.operators.ordering import with_previous
from civiclake.plans.cleaning import parse_fields
from civiclake.plans.measures import is_open
from civiclake.sources.batches import BatchStore
from civiclake.sources.exports import read_raw_requests
from civiclake.sources.scratch import cached
from civiclake.sources.upserts import UpsertTable
from civiclake.streaming.replay import replay
from civiclake.streaming.sinks import for_each_batch
from civiclake.vocabulary import FINISHED_STATUSES, SLA_HOURS, STATUSES

ARRIVAL_ORDER = ("received_at", "row_id")
# The only raw columns that these jobs read.
STATUS_COLUMNS = ("request_id", "office_id", "status", *ARRIVAL_ORDER)


def get_alerts_store(spark: SparkSession, out_dir: str) -> BatchStore:
    """Return the output store of ``raise_sla_alerts``."""
    return BatchStore(spark, f"{out_dir}/alerts")


def get_status_history_store(spark: SparkSession, out_dir: str) -> BatchStore:
    """Return the output store of ``track_status_changes``."""
    return BatchStore(spark, f"{out_dir}/history")


def _get_unmet_deadlines(milestones_df: DataFrame, sla_hours: float) -> DataFrame:
    """Return opened requests with no finished status received by their SLA deadline."""
    due_at = F.col("opened.received_at") + hours(sla_hours)
    meets_sla = F.coalesce(F.col("finished_at") <= due_at, F.lit(False))
    return milestones_df.filter(
        F.isnotnull("request_id") & due_at.isNotNull() & ~meets_sla
    ).select(
        "request_id",
        "opened.office_id",
        F.col("opened.received_at").alias("opened_at"),
        due_at.alias("due_at"),
    )


def raise_sla_alerts(
    raw: DataFrame, out_dir: str, sla_hours: float = SLA_HOURS
) -> DataStreamWriter:
    """Write one alert for each request that is unfinished ``sla_hours`` after it was first seen open.

    A RocksDB state store holds each request's first open and first finished events. Pending deadlines
    are stored in a table that holds at most ``sla_hours`` of data, and the event-time clock is the maximum
    ``received_at`` seen so far. Each deadline expires in exactly one batch, so alerts are never duplicated.
    """
    spark = raw.sparkSession
    pending_store = BatchStore(spark, f"{out_dir}/waiting")
    clock_store = BatchStore(spark, f"{out_dir}/clock")
    is_finished = is_in(F.col("status"), FINISHED_STATUSES)
    milestones_df = (
        parse_fields(raw)
        .groupBy("request_id")
        .agg(
            F.min(F.when(is_open(), F.struct(*ARRIVAL_ORDER, "office_id"))).alias(
                "opened"
            ),
            F.min(F.when(is_finished, F.col("received_at"))).alias("finished_at"),
            F.max("received_at").alias("now"),
        )
    )

    def process_batch(updated_df: DataFrame, batch_id: int) -> None:
        with cached(updated_df):
            deadlines_df, event_times_df = _get_unmet_deadlines(
                updated_df, sla_hours
            ), updated_df.select("now")
            if batch_id > 0:
                prev_clock_df = clock_store.read([batch_id - 1])
                # The clock is null until the first non-empty batch, so no deadline can have expired yet.
                is_pending = F.coalesce(
                    F.col("due_at") >= prev_clock_df.scalar(), F.lit(True)
                )
                unchanged_df = pending_store.read([batch_id - 1]).join(
                    updated_df, "request_id", "left_anti"
                )
                deadlines_df = deadlines_df.filter(is_pending).unionByName(unchanged_df)
                event_times_df = event_times_df.unionByName(prev_clock_df)
            max_received_at = clock_store.write(
                event_times_df.agg(F.max("now").alias("now")), batch_id
            ).scalar()
            get_alerts_store(spark, out_dir).write(
                deadlines_df.filter(F.col("due_at") < max_received_at), batch_id
            )
            pending_store.write(
                deadlines_df.filter(F.col("due_at") >= max_received_at), batch_id
            )

    return for_each_batch(
        milestones_df, out_dir, process_batch, mode="update", large_state=True
    )


def _get_status_run_starts(events_df: DataFrame) -> DataFrame:
    """Return the first event in each run of consecutive events with the same status, per request."""
    lagged_df = with_previous(
        events_df, ["request_id"], ARRIVAL_ORDER, ["status"], "before"
    )
    return lagged_df.filter(~F.col("status").eqNullSafe(F.col("before.status"))).drop(
        "before"
    )


def _build_status_transitions(run_starts_df: DataFrame) -> DataFrame:
    lagged_df = with_previous(
        run_starts_df,
        ["request_id"],
        ARRIVAL_ORDER,
        ["status", "received_at"],
        "before",
    )
    previous = F.col("before")
    changed_at = F.col("received_at")
    return lagged_df.filter(previous.isNotNull()).select(
        "row_id",
        "request_id",
        previous.status.alias("from_status"),
        F.col("status").alias("to_status"),
        changed_at.alias("changed_at"),
        hours_between(previous.received_at, changed_at).alias("hours_in_status"),
        (is_in(previous.status, FINISHED_STATUSES) & is_open()).alias("is_reopening"),
    )


def track_status_changes(raw: DataFrame, out_dir: str) -> DataStreamWriter:
    """Append each status transition, with the hours spent in the previous status.

    The only state stored per request is the row that started its current status. That row is
    prepended to the request's events in the next batch.
    """
    spark = raw.sparkSession
    state_table = UpsertTable(spark, out_dir, "current", "request_id", ARRIVAL_ORDER)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with (
            cached(
                batch_df.unionByName(state_table.held_for(batch_df, batch_id))
            ) as events_df,
            cached(_get_status_run_starts(events_df)) as run_starts_df,
        ):
            get_status_history_store(spark, out_dir).write(
                _build_status_transitions(run_starts_df), batch_id
            )
            state_table.upsert(run_starts_df, batch_id)

    valid_df = parse_fields(raw).filter(
        F.isnotnull("request_id") & is_in(F.col("status"), STATUSES)
    )
    return for_each_batch(
        valid_df.select("request_id", "status", *ARRIVAL_ORDER), out_dir, process_batch
    )


def stream_sla_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the raw requests and return all alerts raised."""
    out_dir = replay(
        read_raw_requests(spark, data_dir).select(*STATUS_COLUMNS), raise_sla_alerts
    )
    return get_alerts_store(spark, out_dir).read_all()


def stream_status_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the raw requests and return the full history of status changes."""
    out_dir = replay(
        read_raw_requests(spark, data_dir).select(*STATUS_COLUMNS), track_status_changes
    )
    return get_status_history_store(spark, out_dir).read_all()
