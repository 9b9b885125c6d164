"""Silver history: incremental upserts into the stored table and snapshots by run date."""

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from civiclake.inputs import load_validated_requests, load_offices, load_silver
from civiclake.jobs.concurrency import run_concurrently
from civiclake.jobs.silver import REQUESTS_TABLE
from civiclake.operators.columns import values_to_df, union_all
from civiclake.operators.sieve import KeyFilter
from civiclake.plans.measures import is_closed
from civiclake.plans.silver import (
    candidates,
    is_change,
    merge_requests,
    build_version_history,
    nan_to_null,
)
from civiclake.plans.validation import check_requests
from civiclake.policy import DEFAULT_SILVER, SilverPolicy
from civiclake.sources.buckets import BucketedTable
from civiclake.sources.exports import read_raw_requests
from civiclake.sources.publishing import finish_publishing, publishing
from civiclake.sources.scratch import (
    materialize_and_clean_up,
    materialize,
    create_scratch_dir,
    scratch_scope,
)
from civiclake.sources.tables import (
    read_with_schema,
    read_silver_requests,
    write_version,
)
from civiclake.vocabulary import REQUEST_FIELDS


class RequestStore:
    """A Silver table bucketed by request ID, with a log of each merge's outcomes."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark, self.path = spark, path
        self.requests = BucketedTable(spark, path, REQUESTS_TABLE, "request_id")

    def version(self) -> int | None:
        """Return the number of committed merges, or None if the store is not initialized."""
        return self.requests.version()

    def read_latest(self) -> DataFrame:
        return self.requests.read()

    def outcomes(self, after: int) -> DataFrame:
        """Read the ``merge_requests`` results for the incoming requests of all versions later than ``after``."""
        versions = range(after + 1, self.version() + 1)
        return self.spark.read.parquet(
            *(f"{self.path}/{_outcomes_path(version)}" for version in versions)
        )

    def replaced_and_new_rows(self, after: int) -> DataFrame:
        """Return the pre- and post-images of rows changed in versions later than ``after``."""
        changes = self.outcomes(after).filter(is_change())
        return changes.select(*REQUEST_FIELDS).union(
            changes.filter(F.isnotnull("replaced")).select("replaced.*")
        )


def _outcomes_path(version: int) -> str:
    return f"merges/version={version}"


def open_store(initial_requests: DataFrame, store_dir: str) -> RequestStore:
    """Open the store at ``store_dir``, initializing it from ``initial_requests`` if it does not exist."""
    store = RequestStore(initial_requests.sparkSession, store_dir)
    if store.version() is None:
        with publishing(store.spark, store_dir) as release:
            store.requests.stage(
                release, nan_to_null(initial_requests.select(*REQUEST_FIELDS)), 0
            )
    return store


def upsert(store: RequestStore, incoming_rows: DataFrame) -> DataFrame:
    """Upsert Silver rows into the store and return all stored rows with their ``merge_action``.

    Only the buckets of incoming requests are read, and only changed buckets are rewritten. IDs are
    matched first to limit the full-row join to requests that may exist on both sides.
    An interrupted merge leaves the store unchanged.
    """
    table = store.requests
    version = store.version() + 1
    with publishing(store.spark, store.path) as release, scratch_scope(store.spark):
        incoming_rows = materialize(incoming_rows)
        existing_rows = table.read(table.buckets_of(incoming_rows))
        key_filter = KeyFilter(
            existing_rows.select("request_id").join(
                incoming_rows, "request_id", "left_semi"
            )
        )
        incoming_candidates, new_rows = key_filter.split(incoming_rows)
        existing_candidates = key_filter.split(existing_rows)[0]
        merged_rows = merge_requests(existing_candidates, incoming_candidates).filter(
            F.col("merge_action") != "untouched"
        )
        inserted_rows = new_rows.select(
            *REQUEST_FIELDS, F.lit("inserted").alias("merge_action")
        )
        outcomes, path = (
            union_all([merged_rows, inserted_rows]),
            f"{release.staging}/{_outcomes_path(version)}",
        )
        write_version(outcomes, path)
        release.parts.append(_outcomes_path(version))
        changed_rows = (
            read_with_schema(store.spark, path, outcomes.schema)
            .filter(is_change())
            .select(*REQUEST_FIELDS)
        )
        buckets = table.buckets_of(changed_rows)
        candidate_rows, passthrough_rows = key_filter.split(table.read(buckets))
        unchanged_rows = candidate_rows.join(
            key_filter.split(changed_rows)[0], "request_id", "left_anti"
        )
        table.stage(
            release,
            unchanged_rows.unionByName(changed_rows),
            version,
            buckets,
            passthrough_rows,
        )
    outcomes = store.outcomes(after=version - 1).drop("replaced")
    matched_ids = outcomes.filter(F.col("merge_action") != "inserted").select(
        "request_id"
    )
    candidate_rows, unmatched_rows = KeyFilter(matched_ids).split(
        table.read_before(release, buckets)
    )
    untouched_rows = unmatched_rows.unionByName(
        candidate_rows.join(matched_ids, "request_id", "left_anti")
    )
    return outcomes.unionByName(
        untouched_rows.withColumn("merge_action", F.lit("untouched"))
    )


def month_ends(raw_requests: DataFrame) -> list[date]:
    """Return the last day of each month in which rows were received, in ascending order."""
    days = raw_requests.select(F.last_day(F.col("received_at").cast("date"))).distinct()
    return sorted(day for (day,) in days.collect())


def date_array(run_dates: Sequence[date]) -> Column:
    """Build an array literal of the distinct dates in ascending order."""
    return F.lit([day.isoformat() for day in sorted(set(run_dates))]).cast(
        "array<date>"
    )


def _count_changes(
    validated_requests: DataFrame, versions: DataFrame, run_dates_col: Column
) -> DataFrame:
    """Return row and change counts per run date. The unpartitioned window sees only one row per run."""
    is_new_version = F.col("since") == F.col("run_date")
    snapshot_counts = versions.groupBy("run_date").agg(
        F.count("*").alias("silver_rows"),
        F.count_if(is_closed()).alias("closed_requests"),
        F.count_if(is_new_version & F.col("is_new")).alias("new_requests"),
        F.count_if(is_new_version & ~F.col("is_new")).alias("changed_requests"),
    )
    input_counts = validated_requests.groupBy("run_date").agg(
        F.count("*").alias("raw_rows"), F.count_if("is_valid").alias("valid_rows")
    )
    cumulative_window = Window.orderBy("run_date")
    return (
        values_to_df(validated_requests.sparkSession, "run_date", run_dates_col)
        .join(input_counts, "run_date", "left")
        .join(snapshot_counts, "run_date", "left")
        .fillna(0)
        .withColumns(
            {
                name: F.sum(name).over(cumulative_window)
                for name in ("raw_rows", "valid_rows")
            }
        )
    )


def write_snapshots(
    raw_requests: DataFrame,
    offices: DataFrame,
    run_dates: Sequence[date],
    versions_dir: str,
    policy: SilverPolicy = DEFAULT_SILVER,
) -> DataFrame:
    """Write a Silver snapshot as of each run date and return the change counts between snapshots.

    The input is cleaned once for all dates. Snapshots for other dates are left unchanged.
    """
    run_dates_col = date_array(run_dates)
    received_date = F.col("received_at").cast("date")
    first_run_date = F.array_min(
        F.filter(run_dates_col, lambda day: day >= received_date)
    )
    received_requests = raw_requests.withColumn("run_date", first_run_date).filter(
        F.isnotnull("run_date")
    )
    validated_requests = check_requests(received_requests, offices, policy)

    def is_effective_on(day: Column) -> Column:
        return (day >= F.col("since")) & F.coalesce(
            day < F.col("replaced_on"), F.lit(True)
        )

    history = materialize_and_clean_up(
        raw_requests.sparkSession,
        lambda: build_version_history(candidates(validated_requests, policy)),
    )
    history = history.withColumnRenamed("run_date", "since")
    versions = history.withColumn(
        "run_date", F.explode(F.filter(run_dates_col, is_effective_on))
    )
    change_counts = materialize(
        _count_changes(validated_requests, versions, run_dates_col)
    )
    snapshots = {
        day: history.filter(is_effective_on(F.lit(day))).select(*REQUEST_FIELDS)
        for day in run_dates
    }
    with publishing(raw_requests.sparkSession, versions_dir) as release:
        writes = (
            partial(write_version, df, f"{release.staging}/run_date={day}")
            for day, df in snapshots.items()
        )
        run_concurrently(raw_requests.sparkSession, *writes)
    return change_counts


def read_snapshot(spark: SparkSession, versions_dir: str, run_date: date) -> DataFrame:
    finish_publishing(spark, versions_dir)
    return spark.read.parquet(f"{versions_dir}/run_date={run_date}")


def silver_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert newly cleaned requests into the stored requests and return each row with its merge action."""
    store = open_store(
        read_silver_requests(spark, data_dir), create_scratch_dir(spark, "store")
    )
    return upsert(store, load_silver(spark, data_dir))


def silver_dated_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill month-end Silver snapshots and return the change counts for each."""
    raw_requests = read_raw_requests(spark, data_dir)
    offices = load_offices(spark, data_dir)
    return write_snapshots(
        raw_requests,
        offices,
        month_ends(raw_requests),
        create_scratch_dir(spark, "versions"),
    )


def silver_request_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the SCD Type 2 request history that daily loads would produce, with each version's validity period."""
    daily_requests = load_validated_requests(spark, data_dir).withColumn(
        "run_date", F.col("received_at").cast("date")
    )
    return (
        build_version_history(candidates(daily_requests))
        .withColumnRenamed("run_date", "valid_from")
        .drop("is_new")
    )
