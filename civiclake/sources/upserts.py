"""A table with one row per key, maintained by upserting numbered batches."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civiclake.operators.columns import union_all
from civiclake.operators.dedup import first_per_key
from civiclake.sources.batches import BatchStore
from civiclake.sources.buckets import BucketedTable
from civiclake.sources.publishing import publishing

COMPACT_EVERY = 16


class UpsertTable:
    """A merge-on-read table that keeps the row with the highest ``rank_cols`` values for each key.

    Each batch writes only its own deduplicated rows. Once ``compact_every`` batches accumulate, they are
    compacted into the affected buckets. Key lookups read only the uncompacted batches and the matching
    buckets, so the cost of a batch does not grow with the table's history.
    """

    def __init__(
        self,
        spark: SparkSession,
        base_dir: str,
        name: str,
        key: str,
        rank_cols: Sequence[str],
        compact_every: int = COMPACT_EVERY,
    ) -> None:
        self.batches = BatchStore(spark, f"{base_dir}/{name}")
        self._compacted = BucketedTable(spark, base_dir, name, key)
        self._key = key
        self._rank = rank_cols
        self._compact_every = compact_every

    def best(self, df: DataFrame) -> DataFrame:
        return first_per_key(
            df, [self._key], [F.desc_nulls_last(name) for name in self._rank]
        )

    def _loose(self, before: int | None) -> list[int]:
        return self.batches.numbers(before, after=self._compacted.version())

    def _parts(
        self, before: int | None, keys_df: DataFrame | None = None
    ) -> list[DataFrame]:
        dfs = (
            [self.batches.read(uncompacted_ids)]
            if (uncompacted_ids := self._loose(before))
            else []
        )
        if self._compacted.version() is not None:
            dfs.append(
                self._compacted.read(
                    None if keys_df is None else self._compacted.buckets_of(keys_df)
                )
            )
        return dfs

    def compact(self, before: int | None = None) -> None:
        """Merge uncompacted batches into the Parquet table, limited to batch IDs below ``before`` if given."""
        if not (uncompacted_ids := self._loose(before)):
            return
        df = self.batches.read(uncompacted_ids)
        buckets = None
        if self._compacted.version() is not None:
            buckets = self._compacted.buckets_of(df)
            df = df.unionByName(self._compacted.read(buckets))
        with publishing(df.sparkSession, self._compacted.folder) as release:
            self._compacted.stage(release, self.best(df), uncompacted_ids[-1], buckets)

    def upsert(self, df: DataFrame, batch: int) -> DataFrame:
        """Upsert a batch and return that batch's top-ranked row for each key."""
        # Compact only earlier batches, so a retry of this batch can still read the prior state.
        if len(self._loose(batch)) >= self._compact_every:
            self.compact(batch)
        return self.batches.write(self.best(df), batch)

    def held_for(self, df: DataFrame, batch: int) -> DataFrame:
        """Look up the keys in ``df`` in the table state before ``batch``, selecting the columns of ``df``."""
        keys_df = df.select(self._key).distinct()
        if not (dfs := self._parts(batch, keys_df)):
            return df.limit(0)
        return self.best(union_all(dfs).join(keys_df, self._key, "left_semi")).select(
            *df.columns
        )

    def read(self) -> DataFrame:
        if not (dfs := self._parts(before=None)):
            raise FileNotFoundError(f"{self.batches.path} holds no committed batch")
        return self.best(union_all(dfs)) if self._loose(before=None) else dfs[0]
