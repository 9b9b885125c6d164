"""Dashboard panels, computed for all saved views at once.

A view is a row with ``view_id``, ``show_lifetime`` and one list of selected values per filter. A null
or empty list matches all values, and lifetime views ignore the year and month filters.
"""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from civiclake.functions.times import month_label, month_name, year_label
from civiclake.operators.dedup import top_per_key
from civiclake.operators.joins import join_lookup
from civiclake.plans.gold import (
    OFFICE_ATTRIBUTES,
    PERIOD,
    dimensions,
    expand_grains,
    normalize,
)
from civiclake.plans.measures import (
    ADDITIVE_MEASURES,
    MEASURES,
    merge_partial_aggregates,
    pre_aggregate_measures,
)

# Maps each filterable Gold column to the view column that lists its selected values.
FILTER_LISTS = {
    "year": "years",
    "month": "months",
    "category": "categories",
    "channel": "channels",
    "status": "statuses",
    "office_id": "office_ids",
    "department": "departments",
    "province": "provinces",
    "district": "districts",
}
PERIOD_FILTERS = ("year", "month")
# Cascading filters: the options for each depend on the selections in the preceding ones.
FACETS = (*PERIOD_FILTERS, "category", "channel", "status")
FIXED_FILTERS = tuple(column for column in FILTER_LISTS if column not in FACETS)

CARDS = (
    "total_requests",
    "closure_rate",
    "sla_breach_rate",
    "avg_resolution_hours",
    "avg_satisfaction",
)
# Cards for these measures are summed across cells; all other cards are averaged.
SUMMED_CARDS = (
    "total_requests",
    "closed_requests",
    "open_requests",
    "sla_breach_count",
    "high_priority_count",
)
BREAKDOWN_DIMENSIONS = ("category", "channel")
BREAKDOWN_MEASURES = ("total_requests", "sla_breach_rate")
SUMMARY_ROWS = 200


def _build_filter_predicate(
    lifetime: bool, selections: Mapping[str, Sequence[object] | None]
) -> Column:
    active_filters = {
        column: values
        for column, values in selections.items()
        if not (lifetime and column in PERIOD_FILTERS)
    }
    predicates = (
        F.col(column).isin(list(values))
        for column, values in active_filters.items()
        if values
    )
    return reduce(and_, predicates, F.col("is_lifetime") == int(lifetime))


def slice_gold(
    gold: DataFrame, lifetime: bool = False, **selections: Sequence[object]
) -> DataFrame:
    """Select one grain of Gold and apply ad hoc filters, such as ``category=["obras"], year=[2024]``.

    The filters are simple predicates, so they support partition pruning and Parquet predicate pushdown.
    """
    return gold.filter(_build_filter_predicate(lifetime, selections))


def _explode_view_months(
    views: DataFrame, filters: Sequence[str], monthly_only: bool
) -> DataFrame:
    """Explode each view to one row per selected month number, setting inactive filter lists to null."""
    lifetime = F.coalesce("show_lifetime", F.lit(False))
    filter_values = {}
    for column, name in FILTER_LISTS.items():
        is_active = F.size(name) > 0
        if column in PERIOD_FILTERS:
            is_active &= ~lifetime
        filter_values[name] = F.when(is_active, F.col(name))
    months = F.sequence(F.lit(1), F.lit(12))
    if "month" in filters:
        months = F.array_intersect(months, F.coalesce(filter_values["months"], months))
    if not monthly_only:
        months = F.when(lifetime, F.lit([0])).otherwise(months)
    filter_columns = (values.alias(name) for name, values in filter_values.items())
    return views.select("view_id", F.explode(months).alias("month"), *filter_columns)


def _matches_view_filters(columns: Iterable[str]) -> Column:
    """Return whether the row matches the view's filters on the given columns."""
    predicates = (
        F.isnull(FILTER_LISTS[column])
        | F.array_contains(FILTER_LISTS[column], F.col(column))
        for column in columns
    )
    return reduce(and_, predicates)


def _join_views(
    rows: DataFrame,
    views: DataFrame,
    filters: Sequence[str] = tuple(FILTER_LISTS),
    monthly_only: bool = False,
    spread_by: Sequence[str] = (*PERIOD, *dimensions()),
) -> DataFrame:
    """Join rows to the views whose filters they match. Month 0 is the lifetime grain."""
    joined = join_lookup(
        rows,
        _explode_view_months(views, filters, monthly_only),
        ["month"],
        spread_by,
        "inner",
    )
    return joined.filter(_matches_view_filters(filters))


def reach_of(
    views: Sequence[Row],
    filters: Sequence[str] = tuple(FILTER_LISTS),
    monthly_only: bool = False,
) -> Column:
    """Build a predicate for the Gold cells that match any of a few collected views on the given filters.

    Unlike joining to the views, this supports partition pruning and Parquet predicate pushdown.
    """

    def build_view_predicate(view: Row) -> Column:
        lifetime = bool(view.show_lifetime)
        active_filters = (
            column for column in filters if not (lifetime and column in PERIOD_FILTERS)
        )
        return _build_filter_predicate(
            lifetime and not monthly_only,
            {column: view[FILTER_LISTS[column]] for column in active_filters},
        )

    return reduce(or_, map(build_view_predicate, views), F.lit(False))


def _fill_missing_views(view_measures: DataFrame, views: DataFrame) -> DataFrame:
    additive_columns = [
        name for name in ADDITIVE_MEASURES if name in view_measures.columns
    ]
    return (
        views.select("view_id")
        .join(view_measures, "view_id", "left")
        .fillna(0, additive_columns)
    )


def select_cells(gold: DataFrame, views: DataFrame) -> DataFrame:
    """Return one row per view and matching Gold cell."""
    return _join_views(gold, views).select("view_id", *gold.columns)


def cards(
    gold: DataFrame, views: DataFrame, measures: Sequence[str] = CARDS
) -> DataFrame:
    """Compute each view's KPI cards. Averages across cells are not weighted by cell size."""
    aggregates = (
        (F.sum if name in SUMMED_CARDS else F.avg)(name).alias(name)
        for name in measures
    )
    return _fill_missing_views(
        select_cells(gold, views).groupBy("view_id").agg(*aggregates), views
    )


def compute_range_kpis(requests: DataFrame, views: DataFrame) -> DataFrame:
    """Compute all measures per view from request-level data, so every request has equal weight."""
    partial_aggregates = pre_aggregate_measures(
        expand_grains(normalize(requests)), list(FILTER_LISTS)
    )
    matched = _join_views(
        partial_aggregates, views, spread_by=[*FILTER_LISTS, "resolution_hours"]
    )
    return _fill_missing_views(merge_partial_aggregates(matched, ["view_id"]), views)


def trends(gold: DataFrame, views: DataFrame) -> DataFrame:
    """Count each view's requests by year and by month. Lifetime views also use the monthly cells."""
    monthly_totals = (
        _join_views(slice_gold(gold), views, monthly_only=True)
        .groupBy("view_id", "month_start")
        .agg(F.sum("total_requests").alias("total_requests"))
    )
    period_start = F.col("period_start")
    label = F.when(F.col("grain") == "year", year_label(period_start)).otherwise(
        month_label(period_start)
    )
    period_window = Window.partitionBy("view_id", "grain").orderBy(period_start)
    return (
        monthly_totals.withColumns(
            {"year": F.trunc("month_start", "year"), "month": F.col("month_start")}
        )
        .unpivot(
            ["view_id", "total_requests"], ["year", "month"], "grain", "period_start"
        )
        .groupBy("view_id", "grain", label.alias("period_label"), period_start)
        .agg(F.sum("total_requests").alias("total_requests"))
        .withColumn("sort_order", F.row_number().over(period_window))
    )


def breakdowns(gold: DataFrame, views: DataFrame) -> DataFrame:
    """Compute request counts and the unweighted mean of cell breach rates, by category and by channel."""
    id_columns = ["view_id", *BREAKDOWN_MEASURES]
    return (
        select_cells(gold, views)
        .unpivot(
            id_columns, list(BREAKDOWN_DIMENSIONS), "dimension_name", "dimension_value"
        )
        .groupBy("view_id", "dimension_name", "dimension_value")
        .agg(
            F.sum("total_requests").alias("total_requests"),
            F.avg("sla_breach_rate").alias("sla_breach_rate"),
        )
    )


def facets(gold: DataFrame, views: DataFrame) -> DataFrame:
    """List the options for each cascading filter, given the view's selections in the preceding ones."""
    option_columns, matches_upstream = [], F.lit(True)
    for facet in FACETS:
        is_available = (
            matches_upstream & (F.col("is_lifetime") == 0)
            if facet in PERIOD_FILTERS
            else matches_upstream
        )
        option_columns.append(
            F.when(is_available, F.col(facet).cast("string")).alias(facet)
        )
        matches_upstream &= _matches_view_filters([facet])
    options = (
        _join_views(gold, views, FIXED_FILTERS)
        .select("view_id", *option_columns)
        .unpivot("view_id", list(FACETS), "facet", "option_value")
        .filter(F.isnotnull("option_value"))
        .distinct()
    )
    value = F.col("option_value")
    period_number = F.when(F.col("facet").isin(*PERIOD_FILTERS), value.try_cast("int"))
    facet_window = Window.partitionBy("view_id", "facet").orderBy(period_number, value)
    return options.withColumns(
        {
            "option_label": F.when(
                F.col("facet") == "month", month_name(period_number)
            ).otherwise(value),
            "sort_order": F.row_number().over(facet_window),
        }
    )


def summary_table(
    gold: DataFrame, views: DataFrame, rows: int = SUMMARY_ROWS
) -> DataFrame:
    """Return each view's first ``rows`` cells in key order, with display labels for the period."""
    sort_order = [
        F.asc_nulls_last(column) for column in (*PERIOD_FILTERS, *dimensions())
    ]
    lifetime = F.col("is_lifetime") == 1
    return top_per_key(
        select_cells(gold, views), ["view_id"], sort_order, rows, "sort_order"
    ).select(
        "view_id",
        "sort_order",
        F.when(lifetime, "Lifetime")
        .otherwise(F.col("year").cast("string"))
        .alias("year_label"),
        F.when(lifetime, "")
        .otherwise(F.col("month").cast("string"))
        .alias("month_label"),
        "month_start",
        *dimensions(),
        *OFFICE_ATTRIBUTES,
        *MEASURES,
        "is_lifetime",
    )


def build_chart_data(
    card_rows: DataFrame, trend_rows: DataFrame, breakdown_rows: DataFrame
) -> DataFrame:
    """Combine cards, trends and breakdowns in long format: one row per view, panel, item and measure."""

    def unpivot_measures(
        rows: DataFrame, panel: Column, item: Column, measure_names: Sequence[str]
    ) -> DataFrame:
        value_columns = (F.col(name).cast("double") for name in measure_names)
        wide = rows.select(
            "view_id", panel.alias("panel"), item.alias("item"), *value_columns
        )
        return wide.unpivot(
            ["view_id", "panel", "item"], None, "measure_name", "measure_value"
        )

    trend_panel = F.when(F.col("grain") == "year", "yearly").otherwise("monthly")
    dimension = F.col("dimension_name")
    value = F.col("dimension_value")
    return (
        unpivot_measures(card_rows, F.lit("cards"), F.lit("all"), CARDS)
        .union(
            unpivot_measures(
                trend_rows, trend_panel, F.col("period_label"), ["total_requests"]
            )
        )
        .union(unpivot_measures(breakdown_rows, dimension, value, BREAKDOWN_MEASURES))
    )
