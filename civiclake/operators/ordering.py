"""Ordered window functions that stay parallel on skewed data.

A standard window sorts each group in a single task. Here, hot groups are range-partitioned into
consecutive slices. Each slice gets a leading carry row holding the state it needs from preceding
slices, and the window then runs per slice. Inputs are read more than once, so materialize those
that are expensive to compute.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from civiclake.operators.skew import (
    NUM_SPLITS_COLUMN,
    find_hot_groups,
    is_hot,
    get_split_count,
)
from civiclake.session import MAX_GROUP_ROWS
from civiclake.sources.scratch import materialize

_SLICE = "_slice"
_CARRIED = "_carried"
_SLICES_PER_TASK = 64


def _slice_hot_groups(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    build_carry_rows: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    df = df.withColumns({_SLICE: F.lit(0), _CARRIED: F.lit(False)})
    hot_groups = find_hot_groups(df, keys)
    if not hot_groups:
        return df
    spark = df.sparkSession
    with_splits = hot_groups.with_pieces(df)
    num_partitions = max(
        get_split_count(spark), hot_groups.total_pieces // _SLICES_PER_TASK
    )
    partitioned = (
        with_splits.filter(is_hot())
        .repartitionByRange(num_partitions, *keys, *order_by)
        .sortWithinPartitions(*keys, *order_by)
    )
    slice_id = F.call_function(
        "div", F.monotonically_increasing_id(), F.lit(MAX_GROUP_ROWS.of(spark))
    )
    # Range partition bounds can change on recomputation, so materialize the slices to keep them stable.
    slices = materialize(
        partitioned.withColumn(_SLICE, slice_id).drop(NUM_SPLITS_COLUMN)
    )
    carry_rows = build_carry_rows(slices).withColumn(_CARRIED, F.lit(True))
    unsliced = with_splits.filter(~is_hot()).drop(NUM_SPLITS_COLUMN)
    return unsliced.unionByName(slices).unionByName(
        carry_rows, allowMissingColumns=True
    )


def _within_slice_window(keys: Sequence[str], order_by: Sequence[str]) -> WindowSpec:
    return Window.partitionBy(*keys, _SLICE).orderBy(F.desc(_CARRIED), *order_by)


def _across_slices_window(keys: Sequence[str]) -> WindowSpec:
    return Window.partitionBy(*keys).orderBy(_SLICE)


def _drop_carried_rows(df: DataFrame) -> DataFrame:
    return df.filter(~F.col(_CARRIED)).drop(_SLICE, _CARRIED)


def with_running_sum(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], weight_col: str
) -> DataFrame:
    """Add per-group sums of ``weight_col`` over preceding rows (``sum_before``) and all rows (``group_sum``)."""

    def add_sums(input_df: DataFrame, window: WindowSpec) -> DataFrame:
        preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
        full_window = window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        return input_df.withColumns(
            {
                "sum_before": F.coalesce(
                    F.sum(weight_col).over(preceding_window), F.lit(0)
                ),
                "group_sum": F.coalesce(
                    F.max("group_sum").over(full_window),
                    F.sum(weight_col).over(full_window),
                ),
            }
        )

    def build_carry_rows(slices: DataFrame) -> DataFrame:
        sums = slices.groupBy(*keys, _SLICE, "group_sum").agg(
            F.sum(weight_col).alias(weight_col)
        )
        return (
            add_sums(sums, _across_slices_window(keys))
            .drop(weight_col)
            .withColumnRenamed("sum_before", weight_col)
        )

    # Only carry rows have a precomputed group sum; unsliced groups compute it from their own rows.
    df = df.withColumn("group_sum", F.lit(None).cast("long"))
    return _drop_carried_rows(
        add_sums(
            _slice_hot_groups(df, keys, order_by, build_carry_rows),
            _within_slice_window(keys, order_by),
        )
    )


def with_previous(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    columns: Sequence[str],
    output_col: str,
) -> DataFrame:
    """Add a struct of ``columns`` from the previous row in the group, or null for the first row."""

    def build_carry_rows(slices: DataFrame) -> DataFrame:
        last_rows = slices.groupBy(*keys, _SLICE).agg(
            F.max_by(output_col, F.struct(*order_by)).alias(output_col)
        )
        return last_rows.withColumn(
            output_col, F.lag(output_col).over(_across_slices_window(keys))
        )

    sliced = _slice_hot_groups(
        df.withColumn(output_col, F.struct(*columns)), keys, order_by, build_carry_rows
    )
    return _drop_carried_rows(
        sliced.withColumn(
            output_col, F.lag(output_col).over(_within_slice_window(keys, order_by))
        )
    )
