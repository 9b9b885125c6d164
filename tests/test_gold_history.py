"""Tests for gold version history across successive merges. All requests are synthetic."""

import random
from datetime import date

from pyspark.sql import functions as F

from civiclake.jobs.restatements import read_gold_version, restate
from civiclake.plans.gold import (
    PERIOD,
    SPAN,
    build_mart,
    build_mart_history,
    dimensions,
)
from civiclake.session import MAX_GROUP_ROWS
from civiclake.sources.scratch import materialize
from tests.events import watching
from tests.support import assert_same_rows, index_by_key
from tests.tables import raw_request, make_silver_request


def test_unchanged_cells_are_not_shuffled_for_every_run(
    spark, frame, offices, tmp_path
):
    stored_df = frame(
        "stored_requests",
        [make_silver_request(i, district=f"d{i}") for i in range(500)],
    )
    run_dates = [date(2024, month, 28) for month in range(3, 9)]
    lake_dir = str(tmp_path / "lake")
    with watching(spark, tmp_path / "events") as metrics:
        restate(
            stored_df,
            frame("raw_requests", [raw_request(900)]),
            offices,
            run_dates,
            lake_dir,
        ).collect()
    assert metrics.shuffled_rows < 500 * len(run_dates)
    assert read_gold_version(spark, lake_dir, run_dates[-1]).count() == 2 * 501


def test_mart_history_reproduces_each_version_for_small_and_skewed_cells(
    spark, frame, offices
):
    rng = random.Random(1)
    choices = {
        "status": ["cerrado"] * 5 + ["abierto", "anulado"],
        "priority": ["alta"] * 3 + ["baja"],
        "created_at": [None, date(2024, 1, 5), date(2024, 2, 5)],
        "resolution_hours": [None, -1.0, 3.0, 72.0, 72.5, 1e30],
        "satisfaction_rating": [None, 1.0, 4.0, 5.0],
        "cost_soles": [None, -2.5, 7.0],
    }
    rows = [
        make_silver_request(
            i, **{name: rng.choice(values) for name, values in choices.items()}
        )
        for i in range(70)
    ]
    first_step = F.pmod(F.hash("request_id"), F.lit(3))
    last_step = F.least(
        first_step + F.pmod(F.hash("request_id", "status"), F.lit(2)), F.lit(2)
    )
    states_df = frame("stored_requests", rows).withColumns(
        {"step": first_step, "last_step": last_step}
    )
    spark.conf.set(MAX_GROUP_ROWS.setting, "20")
    try:
        history_df = materialize(build_mart_history(states_df, offices))
    finally:
        spark.conf.unset(MAX_GROUP_ROWS.setting)

    versions = [{}]
    for step in range(3):
        valid_at_step = f"{step} BETWEEN step AND last_step"
        assert_same_rows(
            history_df.filter(valid_at_step).drop(*SPAN),
            build_mart(states_df.filter(valid_at_step), offices),
        )
        versions.append(
            index_by_key(history_df.filter(valid_at_step), *PERIOD, *dimensions())
        )
    for step, (before, after) in enumerate(zip(versions, versions[1:])):
        added = {
            key
            for key, cell in after.items()
            if cell["is_added"] and cell["step"] == step
        }
        removed = {
            key
            for key, cell in before.items()
            if cell["is_removed"] and cell["last_step"] == step - 1
        }
        assert (added, removed) == (
            after.keys() - before.keys(),
            before.keys() - after.keys(),
        )
