"""Data skew detection: find groups that are too large for a single task."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civiclake.session import MAX_BROADCAST_BYTES, MAX_GROUP_ROWS
from civiclake.sources.scratch import materialize

MIN_SPLITS = 32
NUM_SPLITS_COLUMN = "_pieces"

_KEY_HASH = "_key_hash"
_BYTES_PER_GROUP = 24
_SAMPLES_AT_LIMIT = 100


def is_hot() -> Column:
    """Return whether a row from ``HotGroups.with_pieces`` belongs to a group that exceeds the row limit."""
    return F.col(NUM_SPLITS_COLUMN) > 1


@dataclass(frozen=True)
class HotGroups:
    """The groups of a table that exceed the row limit, identified by key hash. Falsy if there are none.

    Operators handle hot groups with algorithms that are exact for any group, so a hash collision
    affects only performance.
    """

    keys: tuple[str, ...]
    sizes: DataFrame | None = None
    count: int = 0
    total_pieces: int = 0

    def __bool__(self) -> bool:
        return self.count > 0

    def with_pieces(self, df: DataFrame) -> DataFrame:
        """Add ``NUM_SPLITS_COLUMN``: the number of splits each row's group needs to fit the row limit.

        If ``sizes`` is too large to broadcast, this falls back to a shuffle join and relies on adaptive
        query execution to split skewed partitions.
        """
        if not self:
            return df.withColumn(NUM_SPLITS_COLUMN, F.lit(1))
        can_broadcast = self.count * _BYTES_PER_GROUP <= MAX_BROADCAST_BYTES.of(
            df.sparkSession
        )
        sizes = F.broadcast(self.sizes) if can_broadcast else self.sizes
        joined = df.withColumn(_KEY_HASH, F.xxhash64(*self.keys)).join(
            sizes, _KEY_HASH, "left"
        )
        return joined.withColumn(
            NUM_SPLITS_COLUMN, F.coalesce(NUM_SPLITS_COLUMN, F.lit(1))
        ).drop(_KEY_HASH)


def get_split_count(spark: SparkSession) -> int:
    """Return a task count high enough to use every core in the cluster."""
    return max(MIN_SPLITS, 2 * spark.sparkContext.defaultParallelism)


def find_hot_groups(df: DataFrame, keys: Sequence[str]) -> HotGroups:
    """Estimate the sizes of all groups that exceed the row limit, reading only the key columns.

    To avoid shuffling every key, rows are sampled so that a group at the limit appears about
    ``_SAMPLES_AT_LIMIT`` times. The probability of missing a group twice the limit is below 1e-14.
    """
    limit = MAX_GROUP_ROWS.of(df.sparkSession)
    samples_at_limit = min(_SAMPLES_AT_LIMIT, limit)
    num_splits = F.ceil(F.count("*") / samples_at_limit).cast("int")
    sample = df.filter(F.rand(seed=0) < samples_at_limit / limit)
    sizes = (
        sample.groupBy(F.xxhash64(*keys).alias(_KEY_HASH))
        .agg(num_splits.alias(NUM_SPLITS_COLUMN))
        .filter(is_hot())
    )
    count, total_splits = sizes.agg(F.count("*"), F.sum(NUM_SPLITS_COLUMN)).first()
    if not count:
        return HotGroups(tuple(keys))
    return HotGroups(tuple(keys), materialize(sizes), count, total_splits)
