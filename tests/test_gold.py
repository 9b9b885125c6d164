"""Tests for gold metrics, incremental refresh, dashboard panels and dated medallion runs."""

import math
from datetime import date

import pytest

from civiclake.jobs import gold
from civiclake.jobs.dashboard import export_views, read_panel, refresh_panels
from civiclake.jobs.history import open_store, upsert
from civiclake.jobs.medallion import MedallionRun
from civiclake.plans import dashboard
from civiclake.plans.gold import build_mart
from civiclake.sources import folders
from civiclake.sources.tables import read_table, write_table
from tests.support import (
    SimulatedJobFailure,
    assert_same_rows,
    index_by_key,
    file_states,
    records,
    stop,
)
from tests.tables import OFFICES, raw_request, make_silver_request, write_tables

JANUARY, FEBRUARY, MARCH = (date(2024, month, 15) for month in (1, 2, 3))


@pytest.fixture(scope="module")
def cells(frame, offices):
    rows = [
        *(
            {"category": "spread", "resolution_hours": hours}
            for hours in (1.0, 2.0, 3.0, 10.0, None)
        ),
        *(
            {"category": "limit", "resolution_hours": hours}
            for hours in (72.0, 72.5, math.nan)
        ),
        {
            "category": "waiting",
            "status": "abierto",
            "resolution_hours": 99.0,
            "cost_soles": None,
        },
        {"category": " NaN", "created_at": None, "office_id": None, "cost_soles": -4.0},
    ]
    requests_df = frame(
        "stored_requests", [make_silver_request(i, **row) for i, row in enumerate(rows)]
    )
    return index_by_key(build_mart(requests_df, offices), "category", "is_lifetime")


def test_resolution_hour_stats_are_exact_and_ignore_nulls(cells):
    hours = [
        cells["spread", 0][f"{stat}_resolution_hours"]
        for stat in ("avg", "median", "p90")
    ]
    assert hours == pytest.approx([4, 2.5, 7.9])


def test_sla_counts_treat_threshold_as_compliant_and_ignore_nan(cells):
    cell = cells["limit", 0]
    assert (
        cell["total_requests"],
        cell["sla_breach_count"],
        cell["closed_within_sla_count"],
    ) == (3, 1, 1)


def test_cells_without_costs_or_closures(cells):
    cell = cells["waiting", 1]
    assert (cell["total_cost_soles"], cell["avg_cost_soles"]) == (0, None)
    assert (cell["sla_breach_rate"], cell["closed_within_sla_rate"]) == (1, None)


def test_undated_requests_appear_only_in_lifetime_aggregates(cells):
    cell = cells["desconocido", 1]
    assert (
        cell["year"],
        cell["month"],
        cell["month_start"],
        cell["total_cost_soles"],
    ) == (0, 0, None, 4)
    assert ("desconocido", 0) not in cells


def test_refresh_rewrites_only_changed_partitions_and_recovers_from_failure(
    frame, offices, tmp_path, monkeypatch
):
    rows = [
        make_silver_request(1, created_at=JANUARY, category="rentas"),
        make_silver_request(2, created_at=FEBRUARY, status="abierto"),
        make_silver_request(3, created_at=MARCH, resolution_hours=10.0),
    ]
    gold_dir = str(tmp_path / "gold")
    mart_dir = tmp_path / "gold" / "service_kpis.parquet"
    gold.publish_gold(frame("stored_requests", rows), offices, gold_dir)
    january_partition = mart_dir / "is_lifetime=0" / "year=2024" / "month=1"
    january_snapshot = file_states(january_partition)
    store = open_store(frame("stored_requests", rows), str(tmp_path / "store"))
    merged_df = upsert(
        store, frame("stored_requests", [make_silver_request(2, created_at=MARCH)])
    )

    original_move = folders.move

    def fail_during_swap(spark, source, target):
        return (
            stop()
            if target.startswith(f"{mart_dir}/is_lifetime=1")
            else original_move(spark, source, target)
        )

    with monkeypatch.context() as patch, pytest.raises(SimulatedJobFailure):
        patch.setattr(folders, "move", fail_during_swap)
        gold.refresh_gold(store, offices, gold_dir)
    refreshed_df = gold.refresh_gold(store, offices, gold_dir)
    assert_same_rows(refreshed_df, build_mart(merged_df, offices))
    assert {row["month"] for row in records(refreshed_df)} == {0, 1, 3}
    assert file_states(january_partition) == january_snapshot

    mart_snapshot = file_states(mart_dir)
    gold.refresh_gold(store, offices, gold_dir)
    assert file_states(mart_dir) == mart_snapshot


def test_cards_average_over_cells_and_range_kpis_over_requests(
    spark, frame, offices, tmp_path
):
    rows = [
        make_silver_request(i, status="cerrado" if i else "abierto") for i in range(10)
    ]
    requests_df = frame("stored_requests", rows)
    views_df = frame(
        "dashboard_views", [{"view_id": 1}, {"view_id": 2, "years": [1999]}]
    )
    mart_df = gold.publish_gold(requests_df, offices, str(tmp_path))
    refresh_panels(str(tmp_path), views_df, str(tmp_path))

    def load_panel(name, view_id):
        return records(read_panel(spark, str(tmp_path), name, view_id))

    assert (
        load_panel("cards", 1)[0]["closure_rate"],
        load_panel("cards", 2)[0]["total_requests"],
    ) == (0.5, 0)
    assert (
        index_by_key(dashboard.compute_range_kpis(requests_df, views_df), "view_id")[1][
            "closure_rate"
        ]
        == 0.9
    )
    assert [row["option_label"] for row in load_panel("facets", 2)] == ["2024"]
    assert len(load_panel("summary_table", 1)) == 2

    export_views(mart_df, views_df, str(tmp_path))
    export_path, *_ = (tmp_path / "views" / "view_id=1").glob("*.csv")
    assert export_path.read_text().startswith("year,month,month_start,category,")
    assert dashboard.slice_gold(mart_df, year=[1999]).count() == 0
    assert (
        dashboard.slice_gold(
            mart_df, True, year=[1999], status=["abierto"], channel=[]
        ).count()
        == 1
    )


def test_medallion_run_resumes_and_detects_layer_mismatch(spark, tmp_path, monkeypatch):
    rows = [
        raw_request(1),
        raw_request(2),
        raw_request(3, request_id="REQ-0001"),
        raw_request(4, status=""),
    ]
    source = write_tables(tmp_path / "in", raw_requests=rows, raw_offices=OFFICES)
    lake_dir = tmp_path / "lake"
    run = MedallionRun(spark, source, str(lake_dir), MARCH, owner="mesa")
    with pytest.raises(RuntimeError, match="before silver"):
        run.run("silver")
    with monkeypatch.context() as patch, pytest.raises(SimulatedJobFailure):
        patch.setattr(gold, "check_totals", stop)
        run.run()
    assert (run.run(), run.run()) == (["gold"], [])
    assert (run.receipt("silver")["rows_in"], run.receipt("silver")["rows_out"]) == (
        4,
        2,
    )
    bronze_row = read_table(spark, run.folder("bronze"), "raw_requests").first()
    assert (bronze_row.ingest_date, bronze_row.source, bronze_row.owner) == (
        MARCH,
        f"{source}/raw_requests",
        "mesa",
    )

    lake_snapshot = file_states(lake_dir)
    MedallionRun(spark, source, str(lake_dir), JANUARY).run("bronze")
    assert lake_snapshot.items() <= file_states(lake_dir).items()

    one_row = read_table(spark, run.folder("silver"), "requests").limit(1).toArrow()
    write_table(spark.createDataFrame(one_row), run.folder("silver"), "requests")
    assert not any(row["balanced"] for row in records(run.reconcile()))
    with pytest.raises(gold.LayerMismatchError):
        run.run("gold")
    run.run("bronze")
    assert run.receipt("silver") is None
