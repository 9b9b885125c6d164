"""Tests for the shuffle volume of snapshot writes. Requests are synthetic, with random text to increase row size."""

import random
from datetime import date

from civiclake.jobs.history import read_snapshot, write_snapshots
from tests.events import watching
from tests.tables import raw_request


def test_snapshots_are_written_without_sorting_or_shuffling_single_version_rows(
    spark, frame, offices, tmp_path
):
    rng = random.Random(0)
    snapshot_dir = str(tmp_path / "versions")
    rows = [
        raw_request(row_id, subcategory=rng.randbytes(1000).hex())
        for row_id in range(500)
    ]
    rows.append(raw_request(500, 24 * 40, request_id="REQ-0001"))
    run_dates = [date(2024, 3, 31), date(2024, 4, 30)]
    with watching(spark, tmp_path / "events") as activity:
        changes = (
            write_snapshots(
                frame("raw_requests", rows), offices, run_dates, snapshot_dir
            )
            .orderBy("run_date")
            .collect()
        )
    assert [(run.new_requests, run.changed_requests) for run in changes] == [
        (500, 0),
        (0, 1),
    ]
    assert [
        read_snapshot(spark, snapshot_dir, run_date).count() for run_date in run_dates
    ] == [500, 500]
    write_plans = [plan for plan in activity.plans if snapshot_dir in plan]
    assert write_plans and not any(" Sort" in plan for plan in write_plans)
    assert activity.shuffled_bytes < 200_000
