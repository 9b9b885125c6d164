"""Check that every report with a SQL definition matches the result of running that SQL in DuckDB."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from civiclake import catalog, definitions
from tests.support import assert_same_rows, read_rows, run_definition
from tests.tables import SCHEMAS, generate_edge_case_tables, write_tables

REPORTS = {
    name: report_fn
    for name, report_fn in catalog.discover_reports().items()
    if definitions.exists(name)
}

# Reports whose query plans depend on the size of a group or a lookup table.
SIZE_SENSITIVE_REPORTS = (
    "quality_report",
    "validate_requests",
    "gold_incremental_refresh",
    "dashboard_range_kpis",
    "dashboard_facets",
    "category_outliers",
    "satisfaction_by_delay",
    "configured_rule_counts",
    "label_typo_suggestions",
    "duration_coherence",
    "nearby_duplicate_reports",
    "citizen_identity_groups",
    "stream_quality_log",
    "stream_status_changes",
)

# Reports that return rows, or write and read back tables, even when their inputs are empty.
EMPTY_SENSITIVE_REPORTS = (
    "quality_log",
    "quality_report",
    "raw_value_checks",
    "raw_column_profile",
    "date_format_check",
    "cleaning_change_audit",
    "dimension_completeness",
    "reconcile_layers",
    "silver_dated_versions",
    "dashboard_view_export",
    "daily_backlog",
    "stream_sla_alerts",
)

CASES = [
    *((name, "spark", "mixed_dir") for name in REPORTS),
    *((name, "cramped_spark", "awkward_dir") for name in SIZE_SENSITIVE_REPORTS),
    *((name, "spark", "empty_dir") for name in EMPTY_SENSITIVE_REPORTS),
]


@pytest.fixture(scope="module")
def mixed_dir(small_dir, tmp_path_factory):
    """Append the smallest realistic dataset to the generated edge cases so that one run covers both."""
    tables = generate_edge_case_tables()
    for name, rows in tables.items():
        key = SCHEMAS[name].names[0]
        for row in read_rows(small_dir, name):
            rows.append(
                row if isinstance(row[key], str) else {**row, key: row[key] + 10_000}
            )
    return write_tables(tmp_path_factory.mktemp("mixed"), **tables)


@pytest.fixture(scope="module")
def results(request):
    """Run the selected cases concurrently, since planning and scheduling dominate on tables this small."""

    def run_report(name, session, data_dir):
        return REPORTS[name](session, data_dir).toArrow()

    module_tests = (
        item for item in request.session.items if item.module is request.module
    )
    selected_cases = [item.callspec.params["case"] for item in module_tests]
    pool = ThreadPoolExecutor(max_workers=5)
    yield {
        case: pool.submit(run_report, case[0], *map(request.getfixturevalue, case[1:]))
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("case", CASES, ids="-".join)
def test_report_matches_sql_definition(case, results, request):
    name, _, data_fixture = case
    assert_same_rows(
        results[case].result(),
        run_definition(name, request.getfixturevalue(data_fixture)),
    )
