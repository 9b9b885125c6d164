"""Near-duplicate detection using the exact Jaccard similarity of word shingles.

The index uses token-combination prefixes, following Wang et al., "Local Similarity Search for
Unstructured Text" (2016). A standard prefix filter indexes a set's rarest tokens individually, and
prunes poorly when even those are frequent. Here frequent tokens are indexed only in pairs or triples,
which are far more selective, and the prefix is extended to compensate.
"""

from bisect import bisect_right
from collections import defaultdict
from collections.abc import Iterator, Sequence
from fractions import Fraction
from functools import partial
from itertools import combinations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civiclake.llm.documents import join_on_doc_id, deduplicate_by_id
from civiclake.llm.set_join import SetJoin
from civiclake.llm.set_ordering import TOKEN_BITS, min_overlap
from civiclake.llm.words import Hashes, combine_hashes, hash_words
from civiclake.sources.scratch import materialize
from civiclake.sources.tables import read_table

SHINGLE_WORDS = 5
THRESHOLD = 0.8
# Tokens in at least 2**4 sets are indexed in pairs, and those in at least 2**8 in triples.
CLASS_LEVELS = (4, 8)


def shingle_sets(texts: Sequence[str], shingle_words: int) -> Hashes:
    """Return the distinct shingle hashes of each text, after ASCII lowercasing.

    A text with at least one word but fewer than ``shingle_words`` produces a single shingle.
    """
    words = hash_words([text.encode().lower() for text in texts])
    hashes, rows = words.ngrams(shingle_words)
    offsets = words.bounds(len(texts))
    for word_count in range(1, shingle_words):
        short_rows = np.flatnonzero(np.diff(offsets) == word_count)
        if len(short_rows):
            text_hashes = combine_hashes(
                *(
                    words.values[offsets[short_rows] + shift]
                    for shift in range(word_count)
                )
            )
            positions = np.searchsorted(rows, short_rows)
            hashes = np.insert(hashes, positions, text_hashes)
            rows = np.insert(rows, positions, short_rows)
    return Hashes(hashes >> (64 - TOKEN_BITS), rows).as_sets()


def _lane_count(size: int, threshold: Fraction) -> int:
    """Return the number of hash buckets (lanes) per frequency class, given the size of a pair's smaller set.

    Tokens are combined only within a bucket, which limits the number of combinations. Each bucket can
    hold three shared tokens that form no combination, so the count stays below a third of the required overlap.
    """
    return 2 ** (min_overlap(size, threshold).bit_length() - 1) // 4


def _prefix_keys(
    tokens: Sequence[int], required_overlap: int, num_buckets: int
) -> Iterator[tuple[int, int]]:
    """Yield each prefix key with its overlap upper bound (reach).

    Each decrement of the bound is one token that must be missing from any set sharing none of the keys so far.
    """
    overlap_bound = len(tokens)
    tokens_by_bucket = defaultdict(list)
    for token in tokens:
        if overlap_bound < required_overlap:
            return
        num_others = (
            bisect_right(CLASS_LEVELS, token >> TOKEN_BITS) if num_buckets else 0
        )
        bucket_tokens = (
            tokens_by_bucket[num_others, token % num_buckets] if num_others else []
        )
        for others in combinations(bucket_tokens, num_others):
            yield (token + sum(others)) % 2**63, overlap_bound
        overlap_bound -= len(bucket_tokens) >= num_others
        bucket_tokens.append(token)


def combination_prefix(
    tokens: Sequence[int], size: int, threshold: Fraction
) -> dict[int, int]:
    """Map a set's prefix keys to their overlap bounds, for every bucket count a matching set's size can require."""
    required_overlap = min_overlap(size, threshold)
    min_buckets = _lane_count(required_overlap, threshold)
    max_buckets = _lane_count(size, threshold)
    overlap_bounds = {}
    for num_buckets in {
        max(max_buckets >> shift, min_buckets)
        for shift in range(max_buckets.bit_length() + 1)
    }:
        for key, overlap_bound in _prefix_keys(tokens, required_overlap, num_buckets):
            overlap_bounds[key] = max(overlap_bound, overlap_bounds.get(key, 0))
    return overlap_bounds


def shingle_join(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, threshold: float = THRESHOLD
) -> SetJoin:
    """Index the documents' shingle sets and return a ``SetJoin`` exposing their ``links`` and ``components``."""
    return SetJoin.build(
        docs,
        partial(shingle_sets, shingle_words=shingle_words),
        combination_prefix,
        threshold,
    )


def jaccard_components(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, threshold: float = THRESHOLD
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``component_id`` (the smallest id in the connected component).

    Words are split on ASCII whitespace. Two documents are linked if the Jaccard similarity of their
    shingle sets is greater than or equal to the threshold. Shingles are compared as 56-bit hashes.

    Texts are never truncated. A null or blank text has no shingles and forms its own component.
    Rows are deduplicated by id, keeping the text that sorts first, and rows with a null id are
    dropped. Empty input gives an empty result.
    """
    components = shingle_join(docs, shingle_words, threshold).components()
    return components.select(
        "doc_id", F.col("size").alias("n_shingles"), "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep the row with the smallest id in each of the ``jaccard_components``, preserving all columns."""
    components = jaccard_components(docs, shingle_words, threshold)
    duplicate_ids = materialize(
        components.filter(F.col("doc_id") != F.col("component_id")).select("doc_id")
    )
    return join_on_doc_id(deduplicate_by_id(docs), duplicate_ids, "left_anti")


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's component, using 4-word shingles and a Jaccard threshold of 0.85."""
    return jaccard_components(
        read_table(spark, data_dir, "documents"), shingle_words=4, threshold=0.85
    )
