"""Definitions of the 18 service measures, shared by all reporting grains."""

from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civiclake.functions.numbers import total
from civiclake.functions.text import is_in
from civiclake.operators.joins import join_null_safe
from civiclake.operators.quantiles import (
    aggregate_with_quantiles,
    quantile_of_sorted,
    quantiles_of_counts,
)
from civiclake.policy import DEFAULT_GOLD, GoldPolicy
from civiclake.sources.scratch import materialize
from civiclake.vocabulary import CLOSED, OPEN_STATUSES, SLA_HOURS

# Measure names and data types, in Gold column order.
MEASURE_TYPES = {
    "total_requests": "bigint",
    "closed_requests": "bigint",
    "open_requests": "bigint",
    "sla_breach_count": "bigint",
    "closed_within_sla_count": "bigint",
    "avg_resolution_hours": "double",
    "median_resolution_hours": "double",
    "p90_resolution_hours": "double",
    "avg_satisfaction": "double",
    "high_satisfaction_count": "bigint",
    "total_cost_soles": "double",
    "avg_cost_soles": "double",
    "high_priority_count": "bigint",
    "closure_rate": "double",
    "sla_breach_rate": "double",
    "closed_within_sla_rate": "double",
    "high_satisfaction_rate": "double",
    "high_priority_rate": "double",
}
MEASURES = tuple(MEASURE_TYPES)

# Measures that can be summed across groups, and so are 0 for an empty group.
ADDITIVE_MEASURES = (
    *(name for name, dtype in MEASURE_TYPES.items() if dtype == "bigint"),
    "total_cost_soles",
)

HOURS_QUANTILES = {"median_resolution_hours": 0.5, "p90_resolution_hours": 0.9}

# Each rate's numerator and denominator.
RATES = {
    "closure_rate": ("closed_requests", "total_requests"),
    "sla_breach_rate": ("sla_breach_count", "total_requests"),
    "closed_within_sla_rate": ("closed_within_sla_count", "closed_requests"),
    "high_satisfaction_rate": ("high_satisfaction_count", "total_requests"),
    "high_priority_rate": ("high_priority_count", "total_requests"),
}


def is_closed() -> Column:
    return F.col("status") == CLOSED


def is_open() -> Column:
    """Return whether the request is open or in progress. A voided request is neither open nor closed."""
    return is_in(F.col("status"), OPEN_STATUSES)


def breaches_sla(sla_hours: float = SLA_HOURS) -> Column:
    """Return whether ``resolution_hours`` exceeds the SLA, regardless of status; null if it is missing."""
    return F.col("resolution_hours") > sla_hours


@cache
def _aggregates(policy: GoldPolicy, counted: str = "*") -> dict[str, Column]:
    closed = is_closed()
    breach = breaches_sla(policy.sla_hours)
    aggregates = {
        "total_requests": F.count(counted),
        "closed_requests": F.count_if(closed),
        "open_requests": F.count_if(is_open()),
        "sla_breach_count": F.count_if(breach),
        "closed_within_sla_count": F.count_if(closed & ~breach),
        "avg_resolution_hours": F.avg("resolution_hours"),
        "avg_satisfaction": F.avg("satisfaction_rating"),
        "high_satisfaction_count": F.count_if(
            F.col("satisfaction_rating") >= policy.high_rating
        ),
        "total_cost_soles": total("cost_soles"),
        "avg_cost_soles": F.avg("cost_soles"),
        "high_priority_count": F.count_if(
            is_in(F.col("priority"), policy.high_priorities)
        ),
    }
    for rate, (numerator, denominator) in RATES.items():
        aggregates[rate] = F.try_divide(aggregates[numerator], aggregates[denominator])
    return {name: aggregate.alias(name) for name, aggregate in aggregates.items()}


def measure_columns(*names: str, policy: GoldPolicy = DEFAULT_GOLD) -> list[Column]:
    """Return the named measures as aggregates over normalised requests. The two quantiles are not supported."""
    return [_aggregates(policy)[name] for name in names]


def service_measures(
    requests: DataFrame,
    keys: Sequence[str],
    measures: Sequence[str] = MEASURES,
    policy: GoldPolicy = DEFAULT_GOLD,
    counted: str = "*",
) -> DataFrame:
    """Compute measures over normalised requests grouped by ``keys``. Groups with null keys are retained.

    Exact quantiles require extra passes over the data, so select only the measures you need.
    ``total_requests`` counts all rows by default, or the non-null values of the ``counted`` column.
    """
    quantiles = {name: p for name, p in HOURS_QUANTILES.items() if name in measures}
    aggregates = [
        _aggregates(policy, counted)[name] for name in measures if name not in quantiles
    ]
    if quantiles:
        aggregated = aggregate_with_quantiles(
            requests, keys, "resolution_hours", quantiles, aggregates
        )
    else:
        aggregated = requests.groupBy(*keys).agg(*aggregates)
    return aggregated.select(*keys, *measures)


def with_member_measures(
    cells: DataFrame, members_column: str, policy: GoldPolicy = DEFAULT_GOLD
) -> DataFrame:
    """Add all measures, computed from each cell's array of requests that share a status and priority.

    Each element holds the measure fields and ``is_counted``. Arrays must be sorted by ascending ``resolution_hours``.
    """

    def array_sum(array_column: str) -> Column:
        return F.aggregate(array_column, F.lit(0.0), lambda acc, value: acc + value)

    def array_mean(array_column: str) -> Column:
        return F.try_divide(array_sum(array_column), F.size(array_column))

    def count_members_if(condition: Column) -> Column:
        return F.when(condition, F.size(members_column)).otherwise(0)

    array_fields = {
        "_hours": "resolution_hours",
        "_ratings": "satisfaction_rating",
        "_costs": "cost_soles",
    }
    breach_count = F.size(F.filter("_hours", lambda hours: hours > policy.sla_hours))
    measures = {
        "total_requests": F.size(
            F.array_remove(F.col(members_column)["is_counted"], False)
        ),
        "closed_requests": count_members_if(is_closed()),
        "open_requests": count_members_if(is_open()),
        "sla_breach_count": breach_count,
        "closed_within_sla_count": F.when(
            is_closed(), F.size("_hours") - breach_count
        ).otherwise(0),
        "avg_resolution_hours": array_mean("_hours"),
        **{
            name: quantile_of_sorted(F.col("_hours"), p)
            for name, p in HOURS_QUANTILES.items()
        },
        "avg_satisfaction": array_mean("_ratings"),
        "high_satisfaction_count": F.size(
            F.filter("_ratings", lambda rating: rating >= policy.high_rating)
        ),
        "total_cost_soles": array_sum("_costs"),
        "avg_cost_soles": array_mean("_costs"),
        "high_priority_count": count_members_if(
            is_in(F.col("priority"), policy.high_priorities)
        ),
    }
    return (
        cells.withColumns(
            {
                name: F.array_compact(F.col(members_column)[field])
                for name, field in array_fields.items()
            }
        )
        .withColumns(
            {name: value.cast(MEASURE_TYPES[name]) for name, value in measures.items()}
        )
        .withColumns(
            {
                rate: F.try_divide(numerator, denominator)
                for rate, (numerator, denominator) in RATES.items()
            }
        )
        .drop(*array_fields)
    )


def pre_aggregate_measures(
    requests: DataFrame, keys: Sequence[str], policy: GoldPolicy = DEFAULT_GOLD
) -> DataFrame:
    """Pre-aggregate normalised requests into sums and counts by ``keys`` and ``resolution_hours``.

    Unlike final measures, partial aggregates can be merged exactly. Reports that count a request in many
    groups fan out the partial aggregates instead of the requests, then call ``merge_partial_aggregates``.
    """
    return requests.groupBy(*keys, "resolution_hours").agg(
        *measure_columns(*ADDITIVE_MEASURES, policy=policy),
        F.sum("satisfaction_rating").alias("rating_sum"),
        F.count("satisfaction_rating").alias("rated"),
        F.count("cost_soles").alias("costed"),
    )


def merge_partial_aggregates(
    partial_aggregates: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Compute all measures per group from one scan of ``pre_aggregate_measures`` output. Null keys are retained."""
    sums = [
        F.sum(name).alias(name)
        for name in (*ADDITIVE_MEASURES, "rating_sum", "rated", "costed")
    ]
    hours = F.col("resolution_hours")
    request_count = F.col("total_requests")
    totals_by_hours = materialize(partial_aggregates.groupBy(*keys, hours).agg(*sums))
    frequencies = totals_by_hours.filter(hours.isNotNull()).select(
        *keys, hours, request_count.alias("frequency")
    )
    quantiles = quantiles_of_counts(
        frequencies, keys, "resolution_hours", HOURS_QUANTILES
    )
    mean_hours = F.sum(hours * request_count) / F.sum(
        F.when(hours.isNotNull(), request_count)
    )
    aggregated = totals_by_hours.groupBy(*keys).agg(
        mean_hours.alias("avg_resolution_hours"), *sums
    )
    means = {
        "avg_satisfaction": ("rating_sum", "rated"),
        "avg_cost_soles": ("total_cost_soles", "costed"),
    }
    ratios = {
        name: F.try_divide(numerator, denominator)
        for name, (numerator, denominator) in (means | RATES).items()
    }
    return join_null_safe(
        aggregated.withColumns(ratios), quantiles, keys, "left"
    ).select(*keys, *MEASURES)
