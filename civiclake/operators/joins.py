"""Skew-aware joins between a large fact table and a lookup table."""

from collections.abc import Iterable, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from civiclake.operators.skew import NUM_SPLITS_COLUMN, find_hot_groups
from civiclake.session import MAX_BROADCAST_BYTES
from civiclake.sources.tables import iter_input_file_sizes

_SLOT_BYTES = 8


def _estimate_decoded_bytes(value: Column, data_type: DataType) -> Column:
    """Estimate a value's in-memory size as a fixed-width slot plus any variable-length content."""
    if isinstance(data_type, (ArrayType, MapType, StructType)):
        value = F.to_json(value)
    elif not isinstance(data_type, (StringType, BinaryType)):
        return F.lit(_SLOT_BYTES)
    return F.coalesce(F.octet_length(value).cast("long"), F.lit(0)) + _SLOT_BYTES


def _source_sizes(df: DataFrame) -> Iterable[int]:
    """Return the input file sizes, or the optimizer's size estimate if there are no input files."""
    if df.inputFiles():
        return iter_input_file_sizes(df)
    return [int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))]


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the DataFrame's decoded size is within the broadcast limit.

    Compressed size is no upper bound, so the rows are measured unless the source already exceeds the limit.
    """
    limit = MAX_BROADCAST_BYTES.of(df.sparkSession)
    if any(size > limit for size in accumulate(_source_sizes(df))):
        return False
    row_bytes = sum(
        _estimate_decoded_bytes(df[field.name], field.dataType) for field in df.schema
    )
    return (df.agg(F.sum(row_bytes)).first()[0] or 0) <= limit


def join_lookup(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[str],
    how: str = "left",
) -> DataFrame:
    """Join facts to a lookup table with a left, inner, semi or anti join.

    The lookup is broadcast if its measured size allows. Otherwise both sides are shuffled, and fact rows
    with hot keys are salted by the ``spread_by`` columns; only those keys' lookup rows are replicated.
    """
    if fits_broadcast(lookup):
        return facts.join(F.broadcast(lookup), list(keys), how)
    # Hint a sort-merge join, or the planner could still broadcast based on compressed file sizes.
    hot_groups = None if facts.isStreaming else find_hot_groups(facts, keys)
    if not hot_groups:
        return facts.join(lookup.hint("merge"), list(keys), how)
    num_splits = F.col(NUM_SPLITS_COLUMN)
    salted = hot_groups.with_pieces(facts).withColumn(
        NUM_SPLITS_COLUMN, F.pmod(F.hash(*spread_by), num_splits)
    )
    replicated = hot_groups.with_pieces(lookup).withColumn(
        NUM_SPLITS_COLUMN, F.explode(F.sequence(F.lit(0), num_splits - 1))
    )
    return salted.join(replicated.hint("merge"), [*keys, NUM_SPLITS_COLUMN], how).drop(
        NUM_SPLITS_COLUMN
    )


def enrich(
    facts: DataFrame,
    dimension: DataFrame,
    key: str,
    spread_by: Sequence[str],
    suffix: str,
) -> DataFrame:
    """Left join a dimension to the facts, appending ``suffix`` to conflicting dimension column names."""
    conflicting_cols = (set(facts.columns) & set(dimension.columns)) - {key}
    renamed = dimension.withColumnsRenamed(
        {name: name + suffix for name in conflicting_cols}
    )
    return join_lookup(facts, renamed, [key], spread_by)


def flag_membership(
    facts: DataFrame,
    key: str,
    lookup: DataFrame,
    flag_col: str,
    spread_by: Sequence[str],
) -> DataFrame:
    """Add a non-null flag indicating whether the key exists in a single-column lookup table."""
    members = lookup.toDF(key).distinct().withColumn(flag_col, F.lit(True))
    return join_lookup(facts, members, [key], spread_by).withColumn(
        flag_col, F.isnotnull(flag_col)
    )


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Perform a left, inner, semi or anti join on grouping keys using null-safe equality."""
    keyed_right = right.withColumn("_group", F.struct(*keys)).drop(*keys)
    return (
        left.withColumn("_group", F.struct(*keys))
        .join(keyed_right, "_group", how)
        .drop("_group")
    )
