"""Tests for atomic publishing under validation failures and crashes, and for incremental merges."""

from datetime import date
from itertools import count

import pytest

from civiclake.jobs import gold, silver
from civiclake.jobs.history import open_store, upsert
from civiclake.jobs.restatements import read_gold_version, restate
from civiclake.plans.gold import build_mart
from civiclake.policy import DEFAULT_GOLD, GoldPolicy
from civiclake.sources import folders
from civiclake.sources.buckets import KEY_RANGE_SIZE
from civiclake.sources.publishing import finish_publishing, publishing
from civiclake.sources.tables import read_table
from tests.support import SimulatedJobFailure, assert_same_rows, file_states, stop
from tests.tables import OFFICES, raw_request, make_silver_request


@pytest.mark.parametrize("fatal_move", range(7))
def test_release_is_atomic_at_every_failure_point(
    spark, tmp_path, monkeypatch, fatal_move
):
    existing = {"kept": "old", "replaced": "old", "emptied": "old"}
    staged = {"replaced": "new", "added": "new"}
    for name, text in existing.items():
        (tmp_path / name).write_text(text)
    real_move, move_counter = folders.move, count()
    with monkeypatch.context() as patch, pytest.raises(SimulatedJobFailure), publishing(
        spark, str(tmp_path)
    ) as release:
        patch.setattr(
            folders,
            "move",
            lambda *args: (
                stop() if next(move_counter) == fatal_move else real_move(*args)
            ),
        )
        for name, text in staged.items():
            folders.write_bytes(spark, f"{release.staging}/{name}", text.encode())
        release.parts.extend([*staged, "emptied"])
    finish_publishing(spark, str(tmp_path))
    actual = {path.name: path.read_text() for path in tmp_path.glob("[a-z]*")}
    assert actual == (existing if fatal_move < 2 else {"kept": "old", **staged})


def test_failed_validation_preserves_published_gold(spark, frame, offices, tmp_path):
    requests_df = frame("stored_requests", [make_silver_request(1)])
    for publish in (gold.publish_gold, gold.publish_detail):
        publish(requests_df, offices, str(tmp_path))
        states_before = file_states(tmp_path)
        with pytest.raises(gold.LayerMismatchError):
            publish(requests_df, offices.union(offices), str(tmp_path))
        assert file_states(tmp_path) == states_before
    assert gold.read_mart(spark, str(tmp_path)).count() == 2


def test_silver_is_replaced_atomically(frame, tmp_path, monkeypatch):
    silver.publish_silver(
        frame("raw_requests", [raw_request(1)]),
        frame("raw_offices", OFFICES),
        str(tmp_path),
    )
    states_before = file_states(tmp_path)
    monkeypatch.setattr(silver, "write_quality_report", stop)
    with pytest.raises(SimulatedJobFailure):
        silver.publish_silver(
            frame("raw_requests", []), frame("raw_offices", []), str(tmp_path)
        )
    assert file_states(tmp_path) == states_before


def test_small_merge_rewrites_few_files_and_preserves_published_policy(
    frame, offices, tmp_path
):
    numbers = range(0, 60 * KEY_RANGE_SIZE, KEY_RANGE_SIZE // 4)
    stored_df = frame(
        "stored_requests",
        [make_silver_request(number, district=f"d{number}") for number in numbers],
    )
    updates = [
        make_silver_request(number, district=f"d{number}", cost_soles=1.0)
        for number in numbers[::24]
    ]
    policy = GoldPolicy(sla_hours=48, by_subcategory=True)
    gold_dir = str(tmp_path / "gold")
    gold.publish_gold(stored_df, offices, gold_dir, policy)
    store = open_store(stored_df, str(tmp_path / "store"))
    table_dirs = (
        tmp_path / "store" / "requests.parquet",
        tmp_path / "gold" / "service_kpis.parquet" / "is_lifetime=1",
    )
    states_before = list(map(file_states, table_dirs))

    merged_df = upsert(store, frame("stored_requests", updates))
    with pytest.raises(gold.PolicyMismatchError):
        gold.refresh_gold(store, offices, gold_dir, DEFAULT_GOLD)
    assert_same_rows(
        gold.refresh_gold(store, offices, gold_dir),
        build_mart(merged_df, offices, policy),
    )
    assert len(updates) == merged_df.filter("merge_action = 'updated'").count() == 10
    for table_dir, states in zip(table_dirs, states_before):
        assert (
            0.75
            < len(states.items() & file_states(table_dir).items()) / len(states)
            < 1
        )


def test_gold_refresh_rejects_mismatched_store(frame, offices, tmp_path):
    gold.publish_gold(
        frame("stored_requests", [make_silver_request(1, category="rentas")]),
        offices,
        str(tmp_path / "gold"),
    )
    store = open_store(frame("stored_requests", []), str(tmp_path / "store"))
    upsert(store, frame("stored_requests", [make_silver_request(2)]))
    with pytest.raises(gold.LayerMismatchError):
        gold.refresh_gold(store, offices, str(tmp_path / "gold"))


def test_monthly_restatements_resume_from_published_table(
    spark, frame, offices, tmp_path
):
    march = date(2024, 3, 31)
    april = date(2024, 4, 30)
    lake_dir = str(tmp_path)
    stored_df = frame("stored_requests", [make_silver_request(1)])
    restate(
        stored_df, frame("raw_requests", [raw_request(2)]), offices, [march], lake_dir
    )
    states_before = file_states(tmp_path / "gold_versions.parquet")
    for expected_periods in (2, 0):
        raw_df = frame("raw_requests", [raw_request(3, 24 * 30)])
        assert (
            restate(
                read_table(spark, lake_dir, "requests"),
                raw_df,
                offices,
                [april],
                lake_dir,
            ).count()
            == expected_periods
        )
    assert (
        states_before.items() < file_states(tmp_path / "gold_versions.parquet").items()
    )
    all_requests_df = frame(
        "stored_requests", [make_silver_request(number) for number in (1, 2, 3)]
    )
    assert_same_rows(
        read_gold_version(spark, lake_dir, april), build_mart(all_requests_df, offices)
    )
