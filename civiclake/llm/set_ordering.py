"""Convert documents into deduplicated token sets with a global token order, rarest first.

Prefix filters need every token's document frequency. A corpus has about as many shingles as words,
so one row per token would shuffle several times the size of the text. Tokens are instead shuffled in
packed rows (parcels): first by token, to count them, and then by document, only for tokens that occur
in more than one document. The number of slots (logical partitions) scales with the corpus, and hot
tokens that would overload one slot are salted across all of them.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from civiclake.llm.documents import select_deduplicated_texts
from civiclake.llm.parcels import PARCEL_SCHEMA, Route
from civiclake.llm.tasks import (
    CHUNK_BYTES,
    list_array,
    prepare_executors,
    iter_text_chunks,
)
from civiclake.llm.words import Hashes, lengths_to_offsets, find_run_offsets, mix64
from civiclake.operators.joins import join_lookup
from civiclake.sources.scratch import materialize, delete_materialized

# Token hash width. An ordered token stores its frequency level (log2 of its frequency) in the higher bits.
TOKEN_BITS = 56
SKETCH_WORDS = 16

# Target number of tokens per slot.
_TOKENS_PER_SLOT = 1_000_000
_MIN_SLOTS = 256
# A token is salted if it occurs at least this often across the text chunks in which it recurs.
_SPREAD_FREQUENCY = 1000
_REPEATS_IN_CHUNK = 3
# Hot tokens beyond this limit are counted without salting, like any other token.
_MAX_HOT_TOKENS = 1_000_000
_SETS_SCHEMA = "set_id long, size long, tokens array<long>, sketch array<long>"
_PROFILE_SCHEMA = pa.schema(
    {
        "doc_id": "int64",
        "size": "int64",
        "digest": "binary",
        "token": "int64",
        "seen": "int64",
    }
)

# Returns the distinct tokens of each text in ascending order, each below ``2**TOKEN_BITS``.
SetBuilder = Callable[[Sequence[str]], Hashes]


class OrderedSets(NamedTuple):
    # One row per document: ``doc_id``, ``size``, and ``set_id``, the smallest id with the same non-empty set.
    members: DataFrame
    # One row per set with enough shared tokens to be similar to another: ``set_id``, ``size``, its ordered
    # shared ``tokens`` and their parity ``sketch``. Tokens unique to the set are omitted.
    sets: DataFrame


def min_overlap(size: int | np.ndarray, threshold: Fraction) -> int | np.ndarray:
    """Return the minimum number of tokens a set must share with another to meet the Jaccard threshold."""
    return -(-size * threshold.numerator // threshold.denominator)


def _profile_sets(texts: DataFrame, make_sets: SetBuilder) -> DataFrame:
    """Return a row with each document's set size and digest, plus counts of tokens that recur within a chunk."""

    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches):
            sets = make_sets(chunk["text"].to_pylist())
            offsets = sets.bounds(len(chunk))
            digests = [
                xxh3_128_digest(tokens)
                for tokens in np.split(sets.values, offsets[1:-1])
            ]
            documents = pa.table(
                {"doc_id": chunk["doc_id"], "size": np.diff(offsets), "digest": digests}
            )
            tokens, counts = np.unique(sets.values.view(np.int64), return_counts=True)
            recurring = pa.table({"token": tokens, "seen": counts}).filter(
                counts >= _REPEATS_IN_CHUNK
            )
            stats = pa.concat_tables(
                [_PROFILE_SCHEMA.empty_table(), documents, recurring],
                promote_options="default",
            )
            yield from stats.to_batches()

    return materialize(
        texts.mapInArrow(
            profile, "doc_id long, size long, digest binary, token long, seen long"
        )
    )


def _assign_set_ids(profile: DataFrame) -> DataFrame:
    documents = profile.filter(F.isnotnull("doc_id")).select("doc_id", "size", "digest")
    canonical_id = F.when(F.count("*") > 1, F.min("doc_id")).alias("set_id")
    duplicate_sets = materialize(
        documents.filter(F.col("size") > 0).groupBy("digest").agg(canonical_id).dropna()
    )
    members = join_lookup(documents, duplicate_sets, ["digest"], spread_by=["doc_id"])
    return materialize(
        members.select("doc_id", "size", F.coalesce("set_id", "doc_id").alias("set_id"))
    )


def _collect_hot_tokens(profile: DataFrame) -> pa.Table:
    totals = (
        profile.filter(F.isnotnull("token"))
        .groupBy("token")
        .agg(F.sum("seen").alias("seen"))
    )
    hot_tokens = totals.filter(F.col("seen") >= _SPREAD_FREQUENCY)
    return (
        hot_tokens.orderBy(F.desc("seen"), "token")
        .limit(_MAX_HOT_TOKENS)
        .toArrow()
        .sort_by("token")
    )


def _build_sketches(tokens: np.ndarray, counts: np.ndarray) -> pa.ListArray:
    """Build a parity sketch for each set.

    Each token flips one bit, so the Hamming distance between two sketches is a lower bound on the size
    of the sets' symmetric difference.
    """
    words = (
        np.repeat(np.arange(len(counts)) * SKETCH_WORDS, counts)
        + (tokens >> 6).view(np.int64) % SKETCH_WORDS
    )
    sketches = np.zeros(len(counts) * SKETCH_WORDS, np.uint64)
    np.bitwise_xor.at(sketches, words, np.uint64(1) << (tokens & 63))
    return list_array(
        sketches.view(np.int64), np.arange(len(counts) + 1) * SKETCH_WORDS
    )


def _route_by_document(num_slots: int) -> Route:
    """Build the route that partitions ordered tokens by document id."""
    return Route.over(num_slots, 8, lambda doc_ids, _: mix64(doc_ids.view(np.uint64)))


def _find_shared_tokens(
    texts: DataFrame, make_sets: SetBuilder, num_slots: int, hot_tokens: pa.Table
) -> DataFrame:
    """Return tokens that occur in multiple documents, with their frequency levels, as parcels keyed by document."""
    # The sentinel is greater than every token, which keeps binary search results in bounds.
    hot_lookup = np.append(hot_tokens["token"], 2**TOKEN_BITS).astype(
        np.uint64
    ), np.append(hot_tokens["seen"], 0)
    hot_broadcast = texts.sparkSession.sparkContext.broadcast(hot_lookup)

    def get_hot_frequencies(tokens: np.ndarray) -> np.ndarray:
        hot_keys, frequencies = hot_broadcast.value
        positions = np.searchsorted(hot_keys, tokens)
        return frequencies[positions] * (hot_keys[positions] == tokens)

    def salt_hot_tokens(doc_ids: np.ndarray, tokens: np.ndarray) -> np.ndarray:
        partition_keys = tokens.copy()
        hot_indices = np.flatnonzero(get_hot_frequencies(tokens))
        partition_keys[hot_indices] += mix64(doc_ids[hot_indices].view(np.uint64))
        return partition_keys

    by_token = Route.over(num_slots, TOKEN_BITS // 8, salt_hot_tokens)
    by_document = _route_by_document(num_slots)

    def emit_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches, 2 * CHUNK_BYTES):
            tokens, doc_indices = make_sets(chunk["text"].to_pylist())
            yield by_token.send(chunk["doc_id"].to_numpy()[doc_indices], tokens)

    def count_tokens(doc_ids: np.ndarray, tokens: np.ndarray) -> pa.Table:
        unique_tokens, inverse, frequencies = np.unique(
            tokens, return_inverse=True, return_counts=True
        )
        # A salted token must get the same level in every slot, so use its profiled frequency.
        hot_frequencies = get_hot_frequencies(unique_tokens)
        levels = np.log2(
            np.where(hot_frequencies > 0, hot_frequencies, frequencies)
        ).astype(np.uint64)[inverse]
        shared_indices = np.flatnonzero(levels)
        ordered_tokens = tokens[shared_indices] | levels[shared_indices] << TOKEN_BITS
        return pa.table(by_document.send(doc_ids[shared_indices], ordered_tokens))

    return by_token.receive(
        texts.mapInArrow(emit_tokens, PARCEL_SCHEMA), count_tokens, PARCEL_SCHEMA
    )


def _gather_sets(
    parcels: DataFrame, sizes: DataFrame, num_slots: int, threshold: Fraction
) -> DataFrame:
    route = _route_by_document(num_slots)

    def emit_sizes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Encode each set size as a level-0 token so that it sorts before its document's tokens.
        for batch in batches:
            yield route.send(batch["doc_id"].to_numpy(), batch["size"].to_numpy())

    def assemble_sets(doc_ids: np.ndarray, values: np.ndarray) -> pa.Table:
        doc_order = np.argsort(doc_ids)
        values, doc_ids = Hashes(values[doc_order], doc_ids[doc_order]).as_sets()
        offsets = find_run_offsets(doc_ids)
        starts = offsets[:-1]
        counts = np.diff(offsets) - 1
        set_sizes = values[starts].astype(np.int64)
        is_candidate = counts >= min_overlap(set_sizes, threshold)
        tokens = values[
            np.repeat(is_candidate, counts + 1) & (values >> TOKEN_BITS > 0)
        ]
        return pa.table(
            {
                "set_id": doc_ids[starts[is_candidate]],
                "size": set_sizes[is_candidate],
                "tokens": list_array(
                    tokens.view(np.int64), lengths_to_offsets(counts[is_candidate])
                ),
                "sketch": _build_sketches(tokens, counts[is_candidate]),
            }
        )

    return route.receive(
        parcels.unionByName(sizes.mapInArrow(emit_sizes, PARCEL_SCHEMA)),
        assemble_sets,
        _SETS_SCHEMA,
    )


def order_sets(
    docs: DataFrame, make_sets: SetBuilder, threshold: Fraction
) -> OrderedSets:
    """Deduplicate sets, order their tokens by frequency, and keep the sets that could meet the threshold."""
    prepare_executors(docs.sparkSession)
    texts = select_deduplicated_texts(docs)
    profile = _profile_sets(texts, make_sets)
    members = _assign_set_ids(profile)
    hot_tokens = _collect_hot_tokens(profile)
    delete_materialized(profile)
    is_canonical = F.col("doc_id") == F.col("set_id")
    sizes = members.filter(is_canonical & (F.col("size") > 0)).select("doc_id", "size")
    num_slots = max(
        _MIN_SLOTS,
        math.ceil((sizes.agg(F.sum("size")).first()[0] or 0) / _TOKENS_PER_SLOT),
    )
    deduped = join_lookup(
        texts,
        members.filter(~is_canonical).select("doc_id"),
        ["doc_id"],
        ["doc_id"],
        "left_anti",
    )
    shared_tokens = _find_shared_tokens(deduped, make_sets, num_slots, hot_tokens)
    return OrderedSets(
        members, materialize(_gather_sets(shared_tokens, sizes, num_slots, threshold))
    )
