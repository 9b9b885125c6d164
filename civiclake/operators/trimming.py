"""Iteratively remove IQR outliers from each group until none remain.

Trimming operates on value counts. A group with few distinct values runs all its passes in a single
task; a hot group runs each pass as a Spark job.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civiclake.operators.columns import union_all
from civiclake.operators.joins import join_lookup
from civiclake.operators.quantiles import (
    FENCE_MARGIN,
    FENCE_WIDTH,
    QUARTILES,
    count_values,
    outlier_side,
    rank_values,
    value_at,
    with_fences,
)
from civiclake.operators.skew import NUM_SPLITS_COLUMN, find_hot_groups, is_hot
from civiclake.sources.scratch import materialize, delete_materialized

_TRIM_STATS_SCHEMA = "passes int, kept_count bigint, removed_count bigint, min double, max double, mean double"


def _trim_small_groups(counts: DataFrame, key: str, value_col: str) -> DataFrame:
    def trim_group(group: pd.DataFrame) -> pd.DataFrame:
        inliers, passes = group.sort_values(value_col), 0
        while True:
            values = inliers[value_col].to_numpy()
            cum_counts = inliers["frequency"].cumsum().to_numpy()
            positions = (cum_counts[-1] - 1) * np.array(list(QUARTILES.values()))
            lower, upper = values[
                cum_counts.searchsorted(
                    [np.floor(positions), np.ceil(positions)], "right"
                )
            ]
            q1, q3 = lower + (upper - lower) * (positions % 1)
            offset = (q3 - q1) * FENCE_WIDTH
            is_inlier = (values >= q1 - offset - FENCE_MARGIN) & (
                values <= q3 + offset + FENCE_MARGIN
            )
            if q1 == q3 or is_inlier.all():
                break
            inliers, passes = inliers[is_inlier], passes + 1
        num_removed = group["frequency"].sum() - cum_counts[-1]
        mean = np.average(values, weights=inliers["frequency"])
        return pd.DataFrame(
            [
                (
                    group[key].iloc[0],
                    passes,
                    cum_counts[-1],
                    num_removed,
                    values[0],
                    values[-1],
                    mean,
                )
            ]
        )

    return counts.groupBy(key).applyInPandas(
        trim_group, f"{key} {dict(counts.dtypes)[key]}, {_TRIM_STATS_SCHEMA}"
    )


def _narrow_rank_ranges(
    ranked: DataFrame, rank_ranges: DataFrame, key: str, value_col: str
) -> DataFrame:
    """Narrow each group's rank range, ``low`` to ``high``, to the values within its IQR fences."""
    low = F.col("low")
    high = F.col("high")
    frequency = F.col("frequency")

    def filter_ranks(groups: DataFrame) -> DataFrame:
        joined = join_lookup(ranked, groups, [key], spread_by=[value_col], how="inner")
        return joined.where(F.col("first_rank").between(low, high))

    quartile_exprs = (
        value_at(low + (high - low) * p, value_col).alias(name)
        for name, p in QUARTILES.items()
    )
    fences = materialize(
        with_fences(
            filter_ranks(rank_ranges)
            .groupBy(key, "low", "high", "size")
            .agg(*quartile_exprs)
        )
    )
    inliers = filter_ranks(fences).where(outlier_side(F.col(value_col)).isNull())
    narrowed = inliers.groupBy(key, "size").agg(
        F.min("first_rank").alias("low"),
        F.max(F.col("first_rank") + frequency - 1).alias("high"),
        (F.sum(frequency) <= F.max(high - low)).alias("shrank"),
        F.sum(frequency).alias("kept_count"),
        (F.col("size") - F.sum(frequency)).alias("removed_count"),
        F.min(value_col).alias("min"),
        F.max(value_col).alias("max"),
        (F.sum(F.col(value_col) * frequency) / F.sum(frequency)).alias("mean"),
    )
    result = materialize(narrowed)
    delete_materialized(fences)
    return result


def _trim_hot_groups(
    counts: DataFrame, key: str, value_col: str
) -> Iterator[DataFrame]:
    """Yield statistics for the groups that converge in each pass.

    Values are ranked only once, since a group's remaining values always form a contiguous rank range.
    """
    ranked = materialize(rank_values(counts, [key], value_col))
    sizes = counts.groupBy(key).agg(F.sum("frequency").alias("size"))
    rank_ranges = materialize(
        sizes.withColumns({"low": F.lit(0), "high": F.col("size") - 1})
    )
    passes = 0
    while not rank_ranges.isEmpty():
        narrowed = _narrow_rank_ranges(ranked, rank_ranges, key, value_col)
        converged = narrowed.where(~F.col("shrank")).drop(
            "size", "low", "high", "shrank"
        )
        yield converged.withColumn("passes", F.lit(passes))
        rank_ranges = narrowed.where("shrank").select(key, "size", "low", "high")
        passes = passes + 1
    delete_materialized(ranked)


def trim_until_stable(df: DataFrame, key: str, value_col: str) -> DataFrame:
    """Return trimmed statistics per non-null key, with the number of ``passes`` that removed outliers."""
    counts = count_values(df.where(F.isnotnull(key)), [key], value_col)
    hot_groups = find_hot_groups(counts, [key])
    if not hot_groups:
        return _trim_small_groups(counts, key, value_col)
    flagged = hot_groups.with_pieces(counts)
    small_stats = _trim_small_groups(
        flagged.where(~is_hot()).drop(NUM_SPLITS_COLUMN), key, value_col
    )
    return union_all(
        [
            small_stats,
            *_trim_hot_groups(
                flagged.where(is_hot()).drop(NUM_SPLITS_COLUMN), key, value_col
            ),
        ]
    )
