"""Exact Jaccard self-joins of token sets, indexed by a signature scheme.

A scheme assigns signature keys to each set such that any two similar sets share one. Each key has an
overlap upper bound (``reach``): the most tokens the set can share with another if this is their first
common key. Candidate pairs with a common key are pruned by their overlap bounds, then by their
sketches, and only then verified token by token.
"""

from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civiclake.llm.set_ordering import SKETCH_WORDS, SetBuilder, order_sets
from civiclake.operators.components import with_component
from civiclake.operators.joins import join_lookup
from civiclake.sources.scratch import materialize, delete_materialized

# Maps a set's ordered shared tokens, its size and the threshold to an overlap bound per signature key.
SignatureScheme = Callable[[Sequence[int], int, Fraction], Mapping[int, int]]

# Sets sharing a key are compared in tiles of about this many sets per side, distributed across tasks.
_TILE_SETS = 2000
_PARTNERS_PER_PIECE = 250
_SETS_PER_BATCH = 500


def exact_threshold(threshold: float) -> Fraction:
    """Convert the threshold to the exact decimal it was written as, so ties are decided in integer arithmetic."""
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    return Fraction(threshold).limit_denominator(10**6)


def _build_postings(
    sets: DataFrame, scheme: SignatureScheme, threshold: Fraction
) -> DataFrame:
    def index_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in pa.table(batch).to_batches(_SETS_PER_BATCH):
                rows = zip(
                    chunk["tokens"].to_numpy(zero_copy_only=False),
                    chunk["size"].to_pylist(),
                )
                signatures = [
                    scheme(tokens.tolist(), size, threshold) for tokens, size in rows
                ]
                overlap_bounds = pa.array(signatures, pa.map_(pa.int64(), pa.int64()))
                yield chunk.select(["set_id", "size"]).append_column(
                    "reaches", overlap_bounds
                )

    indexed = sets.drop("sketch").mapInArrow(
        index_sets, "set_id long, size long, reaches map<long, long>"
    )
    return indexed.select("set_id", "size", F.explode("reaches").alias("key", "reach"))


@dataclass(frozen=True)
class SetJoin:
    """A corpus's token sets and their inverted index, used to find similar pairs and connected components."""

    members: DataFrame
    sets: DataFrame
    # ``set_id``, ``size``, ``reach`` and the key's ``leader``, for every ``key`` shared by multiple sets.
    postings: DataFrame
    threshold: Fraction

    @classmethod
    def build(
        cls,
        docs: DataFrame,
        make_sets: SetBuilder,
        scheme: SignatureScheme,
        threshold: float,
    ) -> "SetJoin":
        threshold_fraction = exact_threshold(threshold)
        members, sets = order_sets(docs, make_sets, threshold_fraction)
        postings = materialize(_build_postings(sets, scheme, threshold_fraction))
        # The leader is the set with the fewest rarer tokens, as it is most likely to be similar to all the others.
        centrality = F.struct(
            (F.col("size") - F.col("reach")).alias("rarer"), "set_id", "size", "reach"
        )
        leaders = postings.groupBy("key").agg(
            F.when(F.count("*") > 1, F.min(centrality)).alias("leader")
        )
        leaders = materialize(leaders.filter(F.isnotnull("leader")))
        shared_postings = materialize(
            join_lookup(postings, leaders, ["key"], ["set_id"], "inner")
        )
        delete_materialized(postings, leaders)
        return cls(members, sets, shared_postings, threshold_fraction)

    def _suffices(self, overlap: Column, left: Column, right: Column) -> Column:
        numerator, denominator = self.threshold.as_integer_ratio()
        return (
            overlap * (numerator + denominator)
            >= (left["size"] + right["size"]) * numerator
        )

    def _within_reach(self, left: Column, right: Column) -> Column:
        return self._suffices(F.least(left["reach"], right["reach"]), left, right)

    def _sketches_agree(self, left: Column, right: Column) -> Column:
        xor_words = (
            left["sketch"][word].bitwiseXOR(right["sketch"][word])
            for word in range(SKETCH_WORDS)
        )
        return self._suffices(
            (left["shared"] + right["shared"] - sum(map(F.bit_count, xor_words))) / 2,
            left,
            right,
        )

    def _verify(self, candidates: DataFrame) -> DataFrame:
        """Return the candidate pairs that meet the threshold. Right-side ids with many candidates are salted."""
        left, right = F.col("one"), F.col("other")
        contents = self.sets.select("set_id", F.struct("size", "tokens"))
        pairs = candidates.toDF("set_id", "other_id").distinct()
        buckets = pairs.groupBy("other_id").agg(
            F.ceil(F.count("*") / _PARTNERS_PER_PIECE).alias("piece")
        )
        salted = materialize(
            pairs.join(buckets, "other_id").withColumn(
                "piece", F.pmod(F.xxhash64("set_id"), "piece")
            )
        )
        keys = salted.select("other_id", "piece").distinct()
        joined = join_lookup(
            contents.toDF("set_id", "one"), salted, ["set_id"], ["set_id"], "inner"
        ).join(
            join_lookup(
                contents.toDF("other_id", "other"),
                keys,
                ["other_id"],
                ["other_id"],
                "inner",
            ).hint("merge"),
            ["other_id", "piece"],
        )
        overlap = F.size(F.array_intersect(left["tokens"], right["tokens"])).cast(
            "long"
        )
        similarity = (overlap / (left["size"] + right["size"] - overlap)).alias(
            "similarity"
        )
        return joined.filter(self._suffices(overlap, left, right)).select(
            "set_id", "other_id", similarity
        )

    def _across_groups(self, groups: DataFrame) -> DataFrame:
        """Generate candidate pairs of sets that share a key but differ in ``group``.

        A key's largest group is never compared with itself, so the cost of a large known cluster is
        proportional to its size times the small number of sets outside it.
        """
        labelled_postings = self.postings.drop("leader").join(groups, "set_id")
        count = F.col("count")
        multi_group_keys = (
            labelled_postings.groupBy("key", "group")
            .count()
            .groupBy("key")
            .agg(
                F.max_by("group", F.struct(count, "group")).alias("largest"),
                F.ceil((F.sum(count) - F.max(count)) / _TILE_SETS).alias("rows"),
                F.ceil(F.sum(count) / _TILE_SETS).alias("columns"),
            )
            .filter(F.col("rows") > 0)
        )
        sketches = self.sets.select(
            "set_id", F.size("tokens").alias("shared"), "sketch"
        )
        entries = materialize(
            labelled_postings.join(multi_group_keys, "key").join(sketches, "set_id")
        )
        entry = F.struct(
            "set_id", "group", "largest", "size", "reach", "shared", "sketch"
        )

        def hash_to_tile(count_column: str) -> Column:
            return F.pmod(F.xxhash64("set_id"), count_column)

        def explode_tiles(count_column: str) -> Column:
            return F.explode(F.sequence(F.lit(0), F.col(count_column) - 1))

        lhs = entries.filter(F.col("group") != F.col("largest"))
        lhs = lhs.select(
            "key", hash_to_tile("rows"), explode_tiles("columns"), entry
        ).toDF("key", "row", "column", "one")
        rhs = entries.select(
            "key", explode_tiles("rows"), hash_to_tile("columns"), entry
        ).toDF("key", "row", "column", "other")
        left, right = F.col("one"), F.col("other")
        is_canonical_order = (right["group"] == right["largest"]) | (
            left["group"] < right["group"]
        )
        pairs = lhs.join(rhs, ["key", "row", "column"])
        pairs = pairs.filter(
            is_canonical_order
            & self._within_reach(left, right)
            & self._sketches_agree(left, right)
        )
        return pairs.select(left["set_id"], right["set_id"])

    def links(self) -> DataFrame:
        """Return every pair of distinct similar sets as ``set_id``, a larger ``other_id`` and ``similarity``.

        The result has one row per similar pair; ``components`` avoids enumerating them all.
        """
        pairs = self._across_groups(
            self.sets.select("set_id", F.col("set_id").alias("group"))
        ).toDF("a", "b")
        return self._verify(pairs.select(F.least("a", "b"), F.greatest("a", "b")))

    def components(self) -> DataFrame:
        """Return ``members`` with ``component_id``, the smallest id in each connected component.

        Each set is first verified against the leaders of its keys, which connects a cluster of
        near-duplicates in linear time. All pairs that could still merge two of these groups are then
        checked, so no edge that affects connectivity is missed.
        """
        leader = F.col("leader")
        is_candidate = (F.col("set_id") != leader["set_id"]) & self._within_reach(
            F.struct("size", "reach"), leader
        )
        edges = self._verify(
            self.postings.filter(is_candidate).select("set_id", leader["set_id"])
        )
        groups = materialize(
            with_component(
                self.sets.select("set_id"), "set_id", edges.drop("similarity"), "group"
            )
        )
        cross_edges = self._verify(self._across_groups(groups))
        cross_edges = cross_edges.join(groups, "set_id").join(
            groups.toDF("other_id", "other_group"), "other_id"
        )
        merged = with_component(
            groups, "group", cross_edges.select("group", "other_group"), "component_id"
        )
        non_root_sets = materialize(
            merged.filter(F.col("set_id") != F.col("component_id")).drop("group")
        )
        labelled_members = join_lookup(
            self.members, non_root_sets, ["set_id"], spread_by=["doc_id"]
        )
        return labelled_members.withColumn(
            "component_id", F.coalesce("component_id", "set_id")
        )
