"""Streaming ingestion: load file deliveries as they arrive and deduplicate resent rows."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from civiclake.functions.times import hours
from civiclake.jobs.bronze import BronzeTable
from civiclake.sources.batches import BatchStore
from civiclake.sources.csv_text import parse_csv_texts
from civiclake.sources.exports import read_raw_requests
from civiclake.sources.scratch import cached
from civiclake.sources.tables import read_table
from civiclake.streaming.replay import replay
from civiclake.streaming.sinks import for_each_batch
from civiclake.vocabulary import REQUEST_FIELDS

DEDUP_WINDOW_DAYS = 7


def load_deliveries(deliveries: DataFrame, out_dir: str) -> DataStreamWriter:
    """Load a stream of file deliveries into the Bronze table at ``out_dir``.

    Loading is idempotent: the ledger tracks every file, so duplicate notifications and retried batches are skipped.
    """
    bronze = BronzeTable(deliveries.sparkSession, out_dir)

    def load_batch(batch_df: DataFrame, _batch_id: int) -> None:
        new_files_df = bronze.unseen(batch_df.dropDuplicates(["file_id"]))
        bronze.load(parse_csv_texts(new_files_df, "csv_text", spread_by="file_id"))

    return for_each_batch(deliveries, out_dir, load_batch)


def get_deduplicated_store(spark: SparkSession, out_dir: str) -> BatchStore:
    """Return the output store of ``drop_resends``."""
    return BatchStore(spark, f"{out_dir}/passed")


def drop_resends(
    raw: DataFrame, out_dir: str, days: int = DEDUP_WINDOW_DAYS
) -> DataStreamWriter:
    """Drop rows that duplicate one received in the preceding ``days``, even if that one was also dropped.

    Batches must be ordered by ``received_at``. Duplicates in the same tumbling window of ``days`` are
    all within the lookback period of each other, so only each window's first and last occurrences
    matter, and partial aggregation reduces any number of duplicates to those before the shuffle.
    State is retained between batches for only the last ``days``.
    """
    spark = raw.sparkSession
    state_store = BatchStore(spark, f"{out_dir}/recent")
    fingerprint = F.unhex(F.sha2(F.to_json(F.struct(*REQUEST_FIELDS)), 256)).alias(
        "fingerprint"
    )
    window_id = F.floor(F.unix_date(F.col("received_at").cast("date")) / days).alias(
        "stretch"
    )
    lookback = hours(24 * days)
    prev_last_at = F.lag("last_at").over(
        Window.partitionBy("fingerprint").orderBy("stretch")
    )

    def deduplicate_batch(batch_df: DataFrame, batch_id: int) -> None:
        events_df = batch_df.select(fingerprint, "received_at", "row_id")
        if batch_id > 0:
            # State rows have a null row_id, so they sort first among rows with the same timestamp.
            events_df = events_df.unionByName(
                state_store.read([batch_id - 1]), allowMissingColumns=True
            )
        windows_df = events_df.groupBy("fingerprint", window_id).agg(
            F.min(F.struct("received_at", "row_id")).alias("first"),
            F.max("received_at").alias("last_at"),
        )
        with cached(windows_df):
            is_resend = F.col("first.received_at") <= prev_last_at + lookback
            flagged_df = windows_df.select("first.row_id", is_resend.alias("is_resend"))
            unique_df = flagged_df.filter(~F.coalesce("is_resend", F.lit(False)))
            get_deduplicated_store(spark, out_dir).write(
                batch_df.join(unique_df, "row_id", "left_semi"), batch_id
            )
            max_received_at = windows_df.agg(F.max("last_at")).scalar()
            recent_df = windows_df.filter(
                F.col("last_at") + lookback >= max_received_at
            )
            state_store.write(
                recent_df.select("fingerprint", F.col("last_at").alias("received_at")),
                batch_id,
            )

    return for_each_batch(raw, out_dir, deduplicate_batch)


def stream_file_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the file deliveries into Bronze and return the load ledger."""
    out_dir = replay(read_table(spark, data_dir, "request_files"), load_deliveries)
    return (
        BronzeTable(spark, out_dir)
        .ledger()
        .select(
            "file_id",
            "file_name",
            "ingest_date",
            "outcome",
            "loaded_records",
            "quarantined_records",
        )
    )


def stream_drop_resends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the raw requests and return the deduplicated rows."""
    out_dir = replay(read_raw_requests(spark, data_dir), drop_resends)
    return (
        get_deduplicated_store(spark, out_dir)
        .read_all()
        .select("row_id", "request_id", "received_at")
    )
