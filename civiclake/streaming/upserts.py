"""Incrementally maintain the Silver table and monthly KPIs, handling out-of-order request versions."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from civiclake.functions.numbers import total
from civiclake.functions.times import month_start
from civiclake.inputs import load_offices
from civiclake.jobs.silver import OFFICES_TABLE, REQUESTS_TABLE
from civiclake.plans.cleaning import with_raw_copy
from civiclake.plans.measures import breaches_sla, is_closed, is_open
from civiclake.plans.silver import VERSION_RANK, candidates
from civiclake.plans.validation import check_requests, rejected_rows
from civiclake.policy import DEFAULT_SILVER, SilverPolicy
from civiclake.sources.batches import BatchStore
from civiclake.sources.exports import read_raw_requests
from civiclake.sources.publishing import publishing
from civiclake.sources.scratch import cached, materialize
from civiclake.sources.tables import write_table
from civiclake.sources.upserts import UpsertTable
from civiclake.streaming.replay import replay
from civiclake.streaming.sinks import for_each_batch
from civiclake.vocabulary import REQUEST_FIELDS

_GROUP_KEYS = ("month_start", "category")
_COUNT_COLUMNS = (
    "total_requests",
    "closed_requests",
    "open_requests",
    "sla_breach_count",
)
_SUM_COLUMNS = (*_COUNT_COLUMNS, "timed_requests", "hours")


def get_current_requests_table(spark: SparkSession, out_dir: str) -> UpsertTable:
    """Return the table that holds the top-ranked version of each request processed so far."""
    return UpsertTable(spark, out_dir, REQUESTS_TABLE, "request_id", VERSION_RANK)


def quarantine(spark: SparkSession, out_dir: str) -> BatchStore:
    """Return the store of rows rejected by ``maintain_silver``."""
    return BatchStore(spark, f"{out_dir}/quarantine")


def get_monthly_kpis_store(spark: SparkSession, out_dir: str) -> BatchStore:
    """Return the store of KPI snapshots that ``maintain_monthly_kpis`` writes after each batch."""
    return BatchStore(spark, f"{out_dir}/figures")


def maintain_silver(
    raw: DataFrame,
    out_dir: str,
    offices: DataFrame,
    policy: SilverPolicy = DEFAULT_SILVER,
) -> DataStreamWriter:
    """Upsert valid rows into a Silver table and quarantine invalid rows.

    After every batch, ``out_dir`` is a Silver directory with one row per request, which the Gold job can
    read. Each batch rewrites only the buckets that contain its requests.
    """
    spark = raw.sparkSession
    with publishing(spark, out_dir) as release:
        write_table(offices, release.staging, OFFICES_TABLE)

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        validated_df = materialize(
            batch_df.withColumn("raw", F.when(~F.col("is_valid"), F.col("raw")))
        )
        quarantine(spark, out_dir).write(
            rejected_rows(validated_df, ["row_id"]), batch_id
        )
        versions_df = candidates(validated_df, policy).select(
            *REQUEST_FIELDS, "completeness", "row_id"
        )
        get_current_requests_table(spark, out_dir).upsert(versions_df, batch_id)
        get_current_requests_table(spark, out_dir).compact()

    return for_each_batch(
        check_requests(with_raw_copy(raw), offices, policy), out_dir, upsert_batch
    )


def _compute_kpi_deltas(versions_df: DataFrame, sign: int) -> DataFrame:
    """Compute each version's contribution to the running sums, or its retraction if ``sign`` is -1.

    Hours are summed per order of magnitude. Otherwise, retracting an extreme outlier would leave
    a floating-point error larger than the sum of all the normal values.
    """
    hours = F.col("resolution_hours")
    flags = (F.lit(True), is_closed(), is_open(), breaches_sla(), hours.isNotNull())
    measures = (*(flag.cast("long") for flag in flags), hours)
    return versions_df.select(
        month_start(F.col("created_at")).alias("month_start"),
        "category",
        F.floor(F.log10(hours)).alias("magnitude"),
        *(
            (measure * sign).alias(name)
            for name, measure in zip(_SUM_COLUMNS, measures)
        ),
    )


def _aggregate_kpis(sums_df: DataFrame) -> DataFrame:
    total_requests = F.sum("total_requests")
    return sums_df.groupBy(*_GROUP_KEYS).agg(
        *(F.sum(name).alias(name) for name in _COUNT_COLUMNS),
        (F.sum("closed_requests") / total_requests).alias("closure_rate"),
        (F.sum("sla_breach_count") / total_requests).alias("sla_breach_rate"),
        F.try_divide(F.sum("hours"), F.sum("timed_requests")).alias(
            "avg_resolution_hours"
        ),
    )


def maintain_monthly_kpis(
    raw: DataFrame,
    out_dir: str,
    offices: DataFrame,
    policy: SilverPolicy = DEFAULT_SILVER,
) -> DataStreamWriter:
    """Publish KPIs per month and category, counting only the top-ranked version of each request.

    Each batch retracts its requests' previous contributions and adds their current ones, so the
    KPIs never need a full recomputation.
    """
    spark = raw.sparkSession
    requests_table = get_current_requests_table(spark, out_dir)
    sums_store = BatchStore(spark, f"{out_dir}/sums")

    def update_kpis(batch_df: DataFrame, batch_id: int) -> None:
        incoming_df = requests_table.upsert(batch_df, batch_id)
        with cached(requests_table.held_for(incoming_df, batch_id)) as existing_df:
            merged_df = requests_table.best(incoming_df.unionByName(existing_df))
            deltas_df = _compute_kpi_deltas(merged_df, 1).unionByName(
                _compute_kpi_deltas(existing_df, -1)
            )
            if batch_id > 0:
                deltas_df = deltas_df.unionByName(sums_store.read([batch_id - 1]))
            sums_df = deltas_df.groupBy(*_GROUP_KEYS, "magnitude").agg(
                *(total(c).alias(c) for c in _SUM_COLUMNS)
            )
            sums_df = sums_store.write(
                sums_df.filter(F.col("total_requests") > 0), batch_id
            )
        get_monthly_kpis_store(spark, out_dir).write(_aggregate_kpis(sums_df), batch_id)

    versions_df = candidates(check_requests(raw, offices, policy), policy)
    kpi_input_df = versions_df.select(
        "request_id", *VERSION_RANK, "category", "status", "resolution_hours"
    )
    return for_each_batch(kpi_input_df, out_dir, update_kpis)


def stream_silver_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the raw requests and return the final Silver table, with each record's source ``row_id``."""
    job = partial(maintain_silver, offices=materialize(load_offices(spark, data_dir)))
    out_dir = replay(read_raw_requests(spark, data_dir), job)
    return (
        get_current_requests_table(spark, out_dir)
        .read()
        .select(*REQUEST_FIELDS, "row_id")
    )


def stream_monthly_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the raw requests and return the final monthly KPIs."""
    job = partial(
        maintain_monthly_kpis, offices=materialize(load_offices(spark, data_dir))
    )
    return get_monthly_kpis_store(
        spark, replay(read_raw_requests(spark, data_dir), job)
    ).read_latest()
