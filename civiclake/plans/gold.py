"""Gold layer: normalised requests for reporting, as detail rows and monthly and lifetime aggregate cells."""

from collections.abc import Callable, Sequence
from functools import cache

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from civiclake.functions.numbers import (
    NON_NEGATIVE_BOUNDS,
    finite,
    null_if_out_of_range,
    parse_number,
    round_half_up,
)
from civiclake.functions.text import is_in, remap, trimmed
from civiclake.functions.times import month_start, parse_time
from civiclake.operators.columns import Projection, build_projection, apply_projections
from civiclake.operators.joins import enrich
from civiclake.operators.skew import find_hot_groups, is_hot
from civiclake.plans.measures import (
    MEASURE_TYPES,
    MEASURES,
    breaches_sla,
    is_closed,
    with_member_measures,
    service_measures,
)
from civiclake.policy import DEFAULT_GOLD, GoldPolicy
from civiclake.sources.scratch import materialize
from civiclake.vocabulary import (
    BLANK_LABELS,
    CATEGORICAL_FIELDS,
    MEASURE_FIELDS,
    OTHER_STATUS,
    LOCATION_FIELDS,
    RATING_RANGE,
    STATUS_FIXES,
    STATUSES,
    TIME_FIELDS,
    UNKNOWN,
    VOIDED,
)

# Columns that identify a cell's period. Lifetime cells have year and month 0.
PERIOD = ("is_lifetime", "year", "month")
OFFICE_ATTRIBUTES = ("office_name", "categoria_principal")
# The inclusive step range over which a cell's measures are valid, and whether the cell is absent just before and after.
SPAN = ("step", "last_step", "is_added", "is_removed")

DETAIL_COLUMNS = (
    "request_id",
    "citizen_id",
    "office_id",
    "request_type",
    "category",
    "subcategory",
    "channel",
    "status",
    "priority",
    *LOCATION_FIELDS,
    "created_at",
    "closed_at",
    "year",
    "month",
    "week",
    "resolution_hours",
    "cost_soles",
    "satisfaction_rating",
    *OFFICE_ATTRIBUTES,
    "is_closed",
    "sla_breach",
    "resolution_days",
)


def dimensions(policy: GoldPolicy = DEFAULT_GOLD) -> tuple[str, ...]:
    """Return the dimension columns that, together with the period, form a cell's key."""
    category_columns = (
        ("category", "subcategory") if policy.by_subcategory else ("category",)
    )
    return (
        *category_columns,
        "request_type",
        "channel",
        "status",
        "priority",
        *LOCATION_FIELDS,
        "office_id",
    )


def mart_schema(
    policy: GoldPolicy = DEFAULT_GOLD, measures: Sequence[str] = MEASURES
) -> StructType:
    """Return the Gold table schema, in output column order."""
    label_fields = (
        f"{name} string" for name in (*dimensions(policy), *OFFICE_ATTRIBUTES)
    )
    measure_fields = (f"{name} {MEASURE_TYPES[name]}" for name in measures)
    columns = [
        "year int",
        "month int",
        "month_start date",
        *label_fields,
        *measure_fields,
        "is_lifetime int",
    ]
    return StructType.fromDDL(", ".join(columns))


@cache
def _label_projections(unknown: str) -> tuple[Projection, ...]:
    def fill_blank_label(label: Column) -> Column:
        return F.when(~is_in(label, BLANK_LABELS), label).otherwise(unknown)

    return (
        build_projection(CATEGORICAL_FIELDS, lambda text: F.lower(trimmed(text))),
        build_projection(CATEGORICAL_FIELDS, fill_blank_label),
        {"status": remap(F.col("status"), STATUS_FIXES)},
    )


@cache
def _numeric_projection() -> Projection:
    return {
        "resolution_hours": null_if_out_of_range(
            F.col("resolution_hours"), NON_NEGATIVE_BOUNDS
        ),
        "satisfaction_rating": null_if_out_of_range(
            F.col("satisfaction_rating"), RATING_RANGE
        ),
        "cost_soles": F.abs(finite(F.col("cost_soles"))),
    }


def normalize_labels(requests: DataFrame, unknown: str = UNKNOWN) -> DataFrame:
    """Trim and lowercase labels, replace blanks with ``unknown`` and fix known status typos."""
    return apply_projections(requests, *_label_projections(unknown))


def _cast_projection(requests: DataFrame) -> Projection:
    """Build a projection that parses date and numeric columns stored as strings."""
    string_columns = {name for name, dtype in requests.dtypes if dtype == "string"}
    return {
        **build_projection(
            string_columns.intersection(TIME_FIELDS),
            lambda text: parse_time(trimmed(text)).cast("date"),
        ),
        **build_projection(
            string_columns.intersection(MEASURE_FIELDS),
            lambda text: parse_number(trimmed(text)),
        ),
    }


def normalize(requests: DataFrame, policy: GoldPolicy = DEFAULT_GOLD) -> DataFrame:
    """Normalise Silver requests for reporting, since older loads may not be fully cleaned.

    In the output, labels are never null, out-of-range numbers are null and costs are absolute values.
    Dates and numbers stored as strings are parsed, and unparseable values become null.
    """
    normalized = apply_projections(
        normalize_labels(requests, policy.unknown_label),
        _cast_projection(requests),
        _numeric_projection(),
    )
    status = F.col("status")
    if not policy.count_voided:
        normalized = normalized.filter(status != VOIDED)
    if policy.fold_other_statuses:
        status_or_other = F.when(is_in(status, STATUSES), status).otherwise(
            OTHER_STATUS
        )
        normalized = normalized.withColumn("status", status_or_other)
    return normalized


def _int_or_zero(value: Column) -> Column:
    return F.coalesce(value.cast("int"), F.lit(0))


def _with_offices(
    df: DataFrame, offices: DataFrame, spread_by: Sequence[str]
) -> DataFrame:
    office_lookup = offices.select("office_id", *OFFICE_ATTRIBUTES)
    return enrich(df, office_lookup, "office_id", spread_by, suffix="_office")


def build_detail(
    requests: DataFrame, offices: DataFrame, policy: GoldPolicy = DEFAULT_GOLD
) -> DataFrame:
    """Build one row per request with office, calendar and flag columns, excluding contacts and coordinates."""
    requests_with_id = normalize(requests, policy).filter(F.isnotnull("request_id"))
    detail = _with_offices(
        requests_with_id, offices, spread_by=["request_id"]
    ).withColumns(
        {
            "year": _int_or_zero(F.year("created_at")),
            "month": _int_or_zero(F.month("created_at")),
            "week": _int_or_zero(F.weekofyear("created_at")),
            "is_closed": _int_or_zero(is_closed()),
            "sla_breach": _int_or_zero(breaches_sla(policy.sla_hours)),
            "resolution_days": round_half_up(F.col("resolution_hours") / 24, 2),
        }
    )
    return detail.select(*DETAIL_COLUMNS)


def expand_grains(requests: DataFrame) -> DataFrame:
    """Explode each request into a lifetime row and, if it has a creation date, a monthly row."""
    grains = F.when(F.isnull("created_at"), F.lit([1])).otherwise(F.lit([0, 1]))
    period_date = F.when(F.col("is_lifetime") == 0, F.col("created_at"))
    return requests.withColumn("is_lifetime", F.explode(grains)).withColumns(
        {
            "year": _int_or_zero(F.year(period_date)),
            "month": _int_or_zero(F.month(period_date)),
            "month_start": month_start(period_date),
        }
    )


def summarize_cells(
    expanded_requests: DataFrame,
    offices: DataFrame,
    policy: GoldPolicy = DEFAULT_GOLD,
    measures: Sequence[str] = MEASURES,
    by: Sequence[str] = (),
) -> DataFrame:
    """Aggregate ``expand_grains`` output into Gold rows, with ``by`` as extra grouping keys.

    Office attributes depend only on the office id, so they are joined after aggregation to keep them
    out of the shuffle. Rows with a null request id contribute to every measure except ``total_requests``.
    """
    keys = (*by, *PERIOD, "month_start", *dimensions(policy))
    cells = service_measures(
        expanded_requests, keys, measures, policy, counted="request_id"
    )
    return _with_offices(cells, offices, spread_by=keys).select(
        *by, *mart_schema(policy, measures).names
    )


def build_mart(
    requests: DataFrame,
    offices: DataFrame,
    policy: GoldPolicy = DEFAULT_GOLD,
    measures: Sequence[str] = MEASURES,
) -> DataFrame:
    """Build the Gold table of service measures per cell, computing both grains in one aggregation."""
    return summarize_cells(
        expand_grains(normalize(requests, policy)), offices, policy, measures
    )


def explode_steps(spans: DataFrame) -> DataFrame:
    """Explode each row into one row per step, from ``step`` to ``last_step`` inclusive."""
    return spans.withColumn("step", F.explode(F.sequence("step", "last_step")))


def _small_cell_spans(versions: DataFrame, offices: DataFrame) -> DataFrame:
    """Collect each cell's request versions once and compute measures at steps where one starts or expires."""

    def is_active_at(step: Column) -> Callable[[Column], Column]:
        return lambda version: (version["step"] <= step) & (
            step <= version["last_step"]
        )

    keys = (*PERIOD, "month_start", *dimensions())
    cell_versions = F.col("states")
    is_counted = F.isnotnull("request_id").alias("is_counted")
    fields = (
        "resolution_hours",
        "satisfaction_rating",
        "cost_soles",
        "step",
        "last_step",
    )
    # Monthly cells share their lifetime cell's dimensions, so one shuffle covers both grains.
    repartitioned = versions.select(
        *dimensions(), "created_at", *fields, is_counted
    ).repartition(*dimensions())
    sorted_by_hours = F.sort_array(F.collect_list(F.struct(*fields, "is_counted")))
    change_steps = F.array_union(
        cell_versions["step"],
        F.transform(cell_versions["last_step"], lambda step: step + 1),
    )
    spans = (
        expand_grains(repartitioned)
        .groupBy(*keys)
        .agg(sorted_by_hours.alias("states"))
        .withColumn("turns", F.sort_array(change_steps))
        .select(
            "*",
            F.posexplode(F.slice("turns", 1, F.size("turns") - 1)).alias(
                "turn", "step"
            ),
        )
        .withColumn("last_step", F.get("turns", F.col("turn") + 1) - 1)
        .filter(F.exists(cell_versions, is_active_at(F.col("step"))))
        .select(
            *keys,
            "step",
            "last_step",
            (~F.exists(cell_versions, is_active_at(F.col("step") - 1))).alias(
                "is_added"
            ),
            (~F.exists(cell_versions, is_active_at(F.col("last_step") + 1))).alias(
                "is_removed"
            ),
            F.filter(cell_versions, is_active_at(F.col("step"))).alias("members"),
        )
    )
    cells = with_member_measures(spans, "members").drop("members")
    return _with_offices(cells, offices, spread_by=keys).select(
        *SPAN, *mart_schema().names
    )


def _hot_cell_spans(versions: DataFrame, offices: DataFrame) -> DataFrame:
    """Compute measures for skewed cells at every step, distributing the work across tasks."""
    step = F.col("step")
    cell_window = Window.partitionBy(*PERIOD, *dimensions()).orderBy(step)
    return summarize_cells(
        expand_grains(explode_steps(versions)), offices, by=["step"]
    ).withColumns(
        {
            "last_step": step,
            "is_added": F.lag(step, default=-2).over(cell_window) != step - 1,
            "is_removed": F.lead(step, default=-2).over(cell_window) != step + 1,
        }
    )


def build_mart_history(versions: DataFrame, offices: DataFrame) -> DataFrame:
    """Build Gold rows with ``SPAN`` columns from Silver versions valid from ``step`` to ``last_step``.

    For any step, the rows whose span includes it equal ``build_mart`` of the versions active at that step.
    """
    versions = normalize(versions)
    if not (hot_groups := find_hot_groups(versions, dimensions())):
        return _small_cell_spans(versions, offices)
    versions = hot_groups.with_pieces(versions)
    required_columns = (
        *dimensions(),
        "request_id",
        "created_at",
        *MEASURE_FIELDS,
        "step",
        "last_step",
    )
    hot_versions = materialize(versions.filter(is_hot()).select(*required_columns))
    return _small_cell_spans(versions.filter(~is_hot()), offices).unionByName(
        _hot_cell_spans(hot_versions, offices)
    )
