"""Exact quantiles and interquartile range (IQR) outlier fences for groups of any size.

Spark's ``percentile`` holds all distinct values of a group in one task's memory. Here group sizes
are estimated first: small groups are collected into a sorted array, and hot groups are ranked
across tasks. Both paths interpolate linearly at position ``p * (n - 1)``.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civiclake.operators.joins import join_null_safe, join_lookup
from civiclake.operators.ordering import with_running_sum
from civiclake.operators.skew import find_hot_groups, is_hot
from civiclake.sources.scratch import materialize, delete_materialized

QUARTILES = {"q1": 0.25, "q3": 0.75}
FENCE_WIDTH = 1.5
# Floating-point tolerance: a value this close to a fence is treated as equal to it.
FENCE_MARGIN = 1e-9


def _interpolate(position: Column, lower: Column, upper: Column) -> Column:
    return lower + (upper - lower) * (position - F.floor(position))


def quantile_of_sorted(values: Column, probability: float) -> Column:
    position = (F.size(values) - 1) * probability
    lower, upper = (
        F.get(values, round_fn(position).cast("int")) for round_fn in (F.floor, F.ceil)
    )
    return _interpolate(position, lower, upper)


def count_values(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Return one row per group and distinct non-null value, with its ``frequency``."""
    grouped = df.filter(F.isnotnull(value_col)).groupBy(*keys, value_col)
    return materialize(grouped.agg(F.count("*").alias("frequency")))


def rank_values(counts: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Add each value's zero-based ``first_rank`` and its ``group_size`` to ``count_values`` output."""
    cumulative = with_running_sum(counts, keys, [value_col], "frequency")
    return cumulative.withColumnsRenamed(
        {"sum_before": "first_rank", "group_sum": "group_size"}
    )


def value_at(position: Column, value_col: str) -> Column:
    """Build an aggregate over ``rank_values`` output that interpolates the value at a fractional rank."""

    def value_at_rank(rank: Column) -> Column:
        offset = rank - F.col("first_rank")
        return F.max(
            F.when((offset >= 0) & (offset < F.col("frequency")), F.col(value_col))
        )

    return _interpolate(
        F.max(position),
        value_at_rank(F.floor(position)),
        value_at_rank(F.ceil(position)),
    )


def quantiles_of_counts(
    counts: DataFrame,
    keys: Sequence[str],
    value_col: str,
    quantiles: Mapping[str, float],
) -> DataFrame:
    """Compute the named exact quantiles per group from ``count_values`` output."""
    quantile_exprs = (
        value_at((F.col("group_size") - 1) * p, value_col).alias(name)
        for name, p in quantiles.items()
    )
    return rank_values(counts, keys, value_col).groupBy(*keys).agg(*quantile_exprs)


def aggregate_with_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    quantiles: Mapping[str, float],
    aggregates: Sequence[Column] = (),
) -> DataFrame:
    """Group by ``keys`` and return the aggregates and the named exact quantiles of ``value_col``.

    Null keys form groups and null values are skipped. The input is scanned up to three times.
    """
    hot_groups = find_hot_groups(df.filter(F.isnotnull(value_col)), keys)
    df = hot_groups.with_pieces(df)
    in_hot_group = is_hot()
    sorted_values = F.sort_array(
        F.collect_list(F.when(~in_hot_group, F.col(value_col)))
    )
    aggregated = df.groupBy(*keys).agg(*aggregates, sorted_values.alias("_sorted"))
    quantile_exprs = {
        name: quantile_of_sorted(F.col("_sorted"), p) for name, p in quantiles.items()
    }
    if hot_groups:
        hot_df = quantiles_of_counts(
            count_values(df.filter(in_hot_group), keys, value_col),
            keys,
            value_col,
            quantiles,
        )
        aggregated = join_null_safe(aggregated, materialize(hot_df), keys, "left")
        quantile_exprs = {
            name: F.coalesce(name, expr) for name, expr in quantile_exprs.items()
        }
    return aggregated.withColumns(quantile_exprs).drop("_sorted")


def with_fences(quartiles: DataFrame, iqr_multiplier: float = FENCE_WIDTH) -> DataFrame:
    """Add ``lower_fence`` and ``upper_fence`` from ``q1`` and ``q3``. Both are null when the IQR is zero."""
    q1, q3 = F.col("q1"), F.col("q3")
    offset = F.when(q1 < q3, (q3 - q1) * iqr_multiplier)
    return quartiles.withColumns(
        {"lower_fence": q1 - offset, "upper_fence": q3 + offset}
    )


def outlier_side(value: Column) -> Column:
    """Return ``low`` or ``high`` for a value outside its row's fences, otherwise null."""
    too_low = value < F.col("lower_fence") - FENCE_MARGIN
    too_high = value > F.col("upper_fence") + FENCE_MARGIN
    return F.when(too_low, "low").when(too_high, "high")


def find_outliers(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    spread_by: Sequence[str],
    iqr_multiplier: float = FENCE_WIDTH,
) -> DataFrame:
    """Return the rows outside their group's IQR fences, with the fences and the outlier ``side``.

    Rows with a null key are excluded.
    """
    fences = with_fences(
        aggregate_with_quantiles(df, keys, value_col, QUARTILES), iqr_multiplier
    )
    joined = join_lookup(df, materialize(fences.drop(*QUARTILES)), keys, spread_by)
    return joined.withColumn("side", outlier_side(F.col(value_col))).filter(
        F.isnotnull("side")
    )


def count_outliers(
    df: DataFrame, key: str, value_col: str, iqr_multiplier: float = FENCE_WIDTH
) -> dict[str, int]:
    """Count IQR outliers per key in one input scan, omitting keys with none. Assumes a low-cardinality key."""
    counts = count_values(df, [key], value_col)
    fences = with_fences(
        quantiles_of_counts(counts, [key], value_col, QUARTILES), iqr_multiplier
    )
    outliers = counts.join(F.broadcast(fences), key).filter(
        outlier_side(F.col(value_col)).isNotNull()
    )
    totals = dict(outliers.groupBy(key).agg(F.sum("frequency")).collect())
    delete_materialized(counts)
    return totals
