"""End-to-end CLI tests, from CSV ingestion to dashboard panels."""

import pytest

from civiclake import catalog
from civiclake.cli import main
from civiclake.jobs.dashboard import read_panel
from civiclake.streaming.counters import get_counts_store
from tests.tables import OFFICES, csv_text, raw_request, write_tables


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a CLI command, replacing ``@`` with the test's temporary directory."""
    return lambda command: main(
        [arg.replace("@", str(tmp_path)) for arg in command.split()]
    )


def test_list_prints_every_report_with_description(capsys):
    main(["list"])
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert descriptions.keys() == catalog.discover_reports().keys()
    assert all(description.endswith(".") for description in descriptions.values())


def test_dashboard_reflects_initial_load_and_incremental_merge(spark, run, tmp_path):
    updates = [raw_request(1, status="anulado"), raw_request(3)]
    write_tables(
        tmp_path / "in",
        raw_requests=updates,
        raw_offices=OFFICES,
        dashboard_views=[{"view_id": 1}],
    )
    (tmp_path / "landing").mkdir()
    (tmp_path / "landing" / "first.csv").write_text(
        csv_text([raw_request(1), raw_request(2)])
    )
    run("ingest --landing @/landing --bronze @/bronze")
    run("silver --input @/in --bronze @/bronze --silver @/silver")
    run("gold --silver @/silver --gold @/gold --with-detail --sla-hours 48")
    run("merge --input @/in --silver @/silver --store @/store --gold @/gold")
    run(
        "dashboard --gold @/gold --views @/in/dashboard_views.parquet --output @/panels --export"
    )
    cards = read_panel(spark, f"{tmp_path}/panels", "cards", 1).first()
    assert (cards.total_requests, cards.closure_rate, cards.sla_breach_rate) == (
        3,
        0.5,
        1,
    )


def test_report_and_stream_commands_write_outputs(spark, run, tmp_path):
    write_tables(tmp_path / "in", raw_requests=[raw_request(1)], raw_offices=OFFICES)
    run("report date_format_check --input @/in --output @/reports --csv")
    assert (
        spark.read.csv(f"{tmp_path}/reports/date_format_check.csv", header=True).count()
        == 12
    )
    run(
        "stream quality-log --source @/in/raw_req*.parquet --offices @/in --output @/live"
    )
    assert (
        get_counts_store(spark, f"{tmp_path}/live").read_latest().first().valid_records
        == 1
    )


def test_missing_input_exits_with_error_message(run):
    with pytest.raises(SystemExit, match="holds neither"):
        run("silver --input @ --silver @/silver")
