"""Bloom-style pre-filtering to avoid shuffling rows that cannot match.

The target keys are hashed into a broadcast bitmap. Its size is bounded regardless of the number of keys:
more keys only raise the false positive rate, so rows that pass the filter still need an exact check.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civiclake.session import MAX_BROADCAST_BYTES
from civiclake.sources.scratch import materialize

_BYTES_PER_WORD = 16


class KeyFilter:
    """A single-hash Bloom filter over ``keys``. Matching is null-safe; filtered rows must have the same key types."""

    def __init__(self, keys: DataFrame) -> None:
        self._keys = keys.columns
        self._words = max(
            1, MAX_BROADCAST_BYTES.of(keys.sparkSession) // _BYTES_PER_WORD
        )
        self._bitmap = materialize(
            keys.groupBy(self._word()).agg(F.bit_or(self._bit()).alias("_bits"))
        )

    def _word(self) -> Column:
        return F.pmod(
            F.shiftright(F.xxhash64(*self._keys), 6), F.lit(self._words)
        ).alias("_word")

    def _bit(self) -> Column:
        bit_index = F.xxhash64(*self._keys).bitwiseAND(63).cast("int")
        return F.call_function("shiftleft", F.lit(1).cast("long"), bit_index)

    def split(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split ``df`` into possible matches and definite non-matches. Each output scans ``df``."""
        joined = df.select("*", self._word()).join(
            F.broadcast(self._bitmap), "_word", "left"
        )
        might_match = F.coalesce("_bits", F.lit(0)).bitwiseAND(self._bit()) != 0
        return joined.filter(might_match).drop("_word", "_bits"), joined.filter(
            ~might_match
        ).drop("_word", "_bits")


def split_duplicate_candidates(
    df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into possible duplicates and rows whose keys are definitely unique. Only keys are shuffled."""
    counts = df.groupBy(*keys).agg(F.count("*").alias("_rows"))
    return KeyFilter(counts.filter(F.col("_rows") > 1).select(*keys)).split(df)
