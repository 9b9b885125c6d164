"""Dashboard job: precompute and store the panels of every saved view for the front end."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civiclake.inputs import load_offices
from civiclake.jobs.concurrency import run_concurrently
from civiclake.jobs.gold import publish_gold, read_mart
from civiclake.plans import dashboard
from civiclake.plans.gold import build_mart
from civiclake.plans.measures import MEASURES
from civiclake.sources.scratch import create_scratch_dir
from civiclake.sources.tables import (
    read_silver_requests,
    read_table,
    write_csv,
    write_table,
)

# Panel name -> (panel builder, function that builds the Gold filter predicate for a list of views).
PANELS = {
    "cards": (dashboard.cards, dashboard.reach_of),
    "trends": (dashboard.trends, partial(dashboard.reach_of, monthly_only=True)),
    "breakdowns": (dashboard.breakdowns, dashboard.reach_of),
    "facets": (
        dashboard.facets,
        partial(dashboard.reach_of, filters=dashboard.FIXED_FILTERS),
    ),
    "summary_table": (dashboard.summary_table, dashboard.reach_of),
}
# Above this many views, the combined filters match nearly all rows, so predicate pushdown is not worthwhile.
MAX_PUSHDOWN_VIEWS = 100


def refresh_panels(gold_dir: str, views: DataFrame, panels_dir: str) -> DataFrame:
    """Rebuild all panel tables from the published Gold table and return the chart data.

    Each panel scans only the columns it needs, and only the partitions and row groups matching the views.
    """
    gold = read_mart(views.sparkSession, gold_dir)
    view_rows = views.take(MAX_PUSHDOWN_VIEWS + 1)

    def write_panel(name: str) -> DataFrame:
        build_panel, build_predicate = PANELS[name]
        cells = (
            gold.filter(build_predicate(view_rows))
            if len(view_rows) <= MAX_PUSHDOWN_VIEWS
            else gold
        )
        return write_table(
            build_panel(cells, views).sortWithinPartitions("view_id"), panels_dir, name
        )

    tables = run_concurrently(
        views.sparkSession, *(partial(write_panel, name) for name in PANELS)
    )
    panels = dict(zip(PANELS, tables))
    return dashboard.build_chart_data(
        panels["cards"], panels["trends"], panels["breakdowns"]
    )


def read_panel(
    spark: SparkSession, panels_dir: str, panel: str, view_id: int
) -> DataFrame:
    """Read a stored panel, filtered to one view."""
    return read_table(spark, panels_dir, panel).filter(F.col("view_id") == view_id)


def export_views(gold: DataFrame, views: DataFrame, export_dir: str) -> DataFrame:
    """Export each view's cells as CSV partitioned by ``view_id``, then read back the result."""
    return write_csv(
        dashboard.select_cells(gold, views), f"{export_dir}/views", ["view_id"]
    )


def _read_views(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "dashboard_views")


def _load_gold_and_views(
    spark: SparkSession, data_dir: str, measures: Sequence[str] = MEASURES
) -> tuple[DataFrame, DataFrame]:
    """Build Gold from the stored requests with only the given measures, and read the saved views."""
    requests = read_silver_requests(spark, data_dir)
    offices = load_offices(spark, data_dir)
    return build_mart(requests, offices, measures=measures), _read_views(
        spark, data_dir
    )


def dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish Gold, refresh all panels and return one row per chart data point."""
    lake_dir = create_scratch_dir(spark, "lake")
    requests = read_silver_requests(spark, data_dir)
    offices = load_offices(spark, data_dir)
    publish_gold(requests, offices, f"{lake_dir}/gold")
    return refresh_panels(
        f"{lake_dir}/gold", _read_views(spark, data_dir), f"{lake_dir}/panels"
    )


def dashboard_view_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the Gold cells of each saved view as CSV."""
    return export_views(
        *_load_gold_and_views(spark, data_dir), create_scratch_dir(spark, "export")
    )


def dashboard_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the five KPI cards for each saved view."""
    return dashboard.cards(*_load_gold_and_views(spark, data_dir, dashboard.CARDS))


def dashboard_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute yearly and monthly request volume for each saved view."""
    return dashboard.trends(*_load_gold_and_views(spark, data_dir, ["total_requests"]))


def dashboard_breakdowns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute request volume and mean breach rate by category and channel for each saved view."""
    return dashboard.breakdowns(
        *_load_gold_and_views(spark, data_dir, dashboard.BREAKDOWN_MEASURES)
    )


def dashboard_facets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cascading filter options for each saved view."""
    return dashboard.facets(*_load_gold_and_views(spark, data_dir, ["total_requests"]))


def dashboard_summary_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 200 Gold cells for each saved view."""
    return dashboard.summary_table(*_load_gold_and_views(spark, data_dir))


def dashboard_range_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute all measures over the requests matching each saved view."""
    return dashboard.compute_range_kpis(
        read_silver_requests(spark, data_dir), _read_views(spark, data_dir)
    )
