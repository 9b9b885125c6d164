"""Monthly restatements: upsert each export into Silver, write a dated Gold version, and report the changes.

All exports are applied in a single pass. Step 0 is the initial state of the table, and step n is its
state after the n-th export.
"""

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from civiclake.functions.numbers import total
from civiclake.functions.times import month_label
from civiclake.inputs import load_offices
from civiclake.jobs.concurrency import run_concurrently
from civiclake.jobs.gold import require_equal
from civiclake.jobs.history import date_array, month_ends
from civiclake.jobs.silver import REQUESTS_TABLE
from civiclake.operators.columns import union_all
from civiclake.operators.dedup import first_per_key
from civiclake.plans.gold import (
    explode_steps,
    build_mart_history,
    expand_grains,
    mart_schema,
)
from civiclake.plans.silver import version_sort_order, candidates, build_merge_history
from civiclake.plans.validation import check_requests
from civiclake.sources.exports import read_raw_requests
from civiclake.sources.publishing import finish_publishing, publishing
from civiclake.sources.scratch import materialize_and_clean_up, create_scratch_dir
from civiclake.sources.tables import (
    read_partitions,
    read_silver_requests,
    table_path,
    write_version,
)
from civiclake.vocabulary import LIFETIME

GOLD_VERSIONS = "gold_versions"
COMPARED_MEASURES = (
    "total_requests",
    "closed_requests",
    "sla_breach_count",
    "total_cost_soles",
)


def _period_label(date_column: str) -> Column:
    return F.coalesce(month_label(F.col(date_column)), F.lit(LIFETIME)).alias(
        "period_label"
    )


def _check_versions(gold_history: DataFrame, silver_history: DataFrame) -> None:
    def count_by_version(df: DataFrame, count_expr: Column) -> DataFrame:
        range_counts = df.groupBy("step", "last_step", "is_lifetime").agg(
            count_expr.alias("requests")
        )
        return (
            explode_steps(range_counts).groupBy("step", "is_lifetime").sum("requests")
        )

    expected = count_by_version(expand_grains(silver_history), F.count("*"))
    actual = count_by_version(gold_history, F.sum("total_requests"))
    require_equal(
        "requests by version and grain",
        *(sorted(map(tuple, counts.collect())) for counts in (expected, actual)),
    )


def _compute_period_changes(
    silver_history: DataFrame, gold_history: DataFrame
) -> DataFrame:
    """Return the measures before and after each step, for the old and new periods of changed requests."""
    step = F.col("step")
    changes = silver_history.withColumn(
        "was_created",
        F.lag("created_at").over(Window.partitionBy("request_id").orderBy(step)),
    )
    periods = F.array_distinct(
        F.array(
            F.lit(LIFETIME), _period_label("created_at"), _period_label("was_created")
        )
    )
    affected_periods = changes.filter(step > 0).select(
        step, F.explode(periods).alias("period_label"), F.lit(1).alias("touched")
    )

    range_totals = gold_history.groupBy(
        step, "last_step", _period_label("month_start")
    ).agg(
        F.struct(*(total(name).alias(name) for name in COMPARED_MEASURES)).alias(
            "figures"
        ),
        F.count_if("is_added").alias("added"),
        F.count_if("is_removed").alias("removed"),
    )
    versions = explode_steps(range_totals.withColumn("first_step", step)).select(
        step,
        "period_label",
        "figures",
        F.when(step == F.col("first_step"), F.col("added")).alias("added"),
        F.when(step == F.col("last_step"), F.col("removed")).alias("removed"),
    )
    after = versions.select(
        step, "period_label", "added", F.col("figures").alias("after")
    )
    before = versions.select(
        (step + 1).alias("step"),
        "period_label",
        "removed",
        F.col("figures").alias("before"),
    )
    period_changes = (
        union_all([affected_periods, before, after])
        .groupBy(step, "period_label")
        .agg(
            F.count("touched").alias("touched_requests"),
            total("added").alias("cells_added"),
            total("removed").alias("cells_removed"),
            *(
                total(f"{side}.{m}").alias(f"{m}_{side}")
                for m in COMPARED_MEASURES
                for side in ("before", "after")
            ),
        )
    )
    return period_changes.filter(F.col("touched_requests") > 0)


def restate(
    existing: DataFrame,
    raw: DataFrame,
    offices: DataFrame,
    run_dates: Sequence[date],
    lake_dir: str,
) -> DataFrame:
    """Upsert each run date's export into ``existing`` in order, and report the measure changes per period.

    An export contains the rows received after the previous run date, up to and including its own. The
    merged Silver table and one Gold version per run date are published together; versions for other
    dates are unchanged. For the next incremental run, pass the published table as ``existing``.
    """
    spark = raw.sparkSession
    run_date_array = date_array(run_dates)
    num_prior_runs = F.size(
        F.filter(run_date_array, lambda day: day < F.col("received_at").cast("date"))
    )
    exports = raw.withColumn("step", num_prior_runs + 1).filter(
        F.col("step") <= F.size(run_date_array)
    )
    incoming = first_per_key(
        candidates(check_requests(exports, offices)),
        ["request_id", "step"],
        version_sort_order(),
    )
    last_step = F.coalesce(F.col("replaced_in") - 1, F.size(run_date_array))
    silver_history = materialize_and_clean_up(
        spark,
        lambda: build_merge_history(existing, incoming).withColumn(
            "last_step", last_step
        ),
    )
    gold_history = materialize_and_clean_up(
        spark, lambda: build_mart_history(silver_history, offices)
    )
    _check_versions(gold_history, silver_history)

    tables = {
        f"{REQUESTS_TABLE}.parquet": silver_history.filter(
            F.isnull("replaced_in")
        ).drop("step", "last_step", "replaced_in")
    }
    for step, day in enumerate(sorted(set(run_dates)), 1):
        version = gold_history.filter(
            (F.col("step") <= step) & (F.col("last_step") >= step)
        )
        tables[f"{GOLD_VERSIONS}.parquet/run_date={day}"] = version.select(
            *mart_schema().names
        )
    with publishing(spark, lake_dir) as release:
        write_tasks = (
            partial(write_version, df, f"{release.staging}/{path}")
            for path, df in tables.items()
        )
        run_concurrently(spark, *write_tasks)
        release.parts.extend(tables)
    run_date = F.get(run_date_array, F.col("step") - 1).alias("run_date")
    return (
        _compute_period_changes(silver_history, gold_history)
        .select(run_date, "*")
        .drop("step")
    )


def read_gold_version(spark: SparkSession, lake_dir: str, run_date: date) -> DataFrame:
    finish_publishing(spark, lake_dir)
    return read_partitions(
        spark,
        table_path(lake_dir, GOLD_VERSIONS),
        [f"run_date={run_date}"],
        mart_schema(),
    )


def gold_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the raw requests into Silver month by month, and report each run's changes per period."""
    raw = read_raw_requests(spark, data_dir)
    offices = load_offices(spark, data_dir)
    existing = read_silver_requests(spark, data_dir)
    return restate(
        existing, raw, offices, month_ends(raw), create_scratch_dir(spark, "lake")
    )
