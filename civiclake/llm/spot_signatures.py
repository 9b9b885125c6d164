"""Document fingerprints that capture prose and ignore boilerplate such as menus and lists.

A spot signature is a common word (the anchor) plus the chain of content words that follows it; see
Theobald et al., "SpotSigs" (2008). A fingerprint is a text's set of signatures, and fingerprints are
compared by Jaccard similarity. Sets are partitioned by length so that pairs meeting the threshold fall
in the same or adjacent partitions; all other pairs are pruned.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civiclake.llm.set_join import SetJoin, exact_threshold
from civiclake.llm.set_ordering import min_overlap
from civiclake.llm.tasks import list_array, make_text_udf
from civiclake.llm.words import (
    DROP_PUNCTUATION_BYTE_CLASSES,
    Hashes,
    combine_hashes,
    hash_words,
)
from civiclake.sources.tables import read_table

# Articles and auxiliary verbs of English, German, French and Spanish.
ANCHOR_WORDS = tuple("""
    a an the this that is are was were be been has have had can will do does
    der die das den dem des ein eine ist sind war hat wird
    le la les un une est sont ont était
    el los las una es son está fue
    """.split())
# Other function words in these languages, skipped when building chains.
STOP_WORDS = tuple("""
    of and to in it for as with by on at from or not
    und von zu mit im auf für als nicht sich
    de du et en que qui dans pour au sur avec pas
    y del al con por para se su no
    """.split())
SIGNATURE_BITS = 48
THRESHOLD = 0.8

# Extra partition width, so that rounding errors cannot put similar lengths in non-adjacent partitions.
_WIDTH_MARGIN = 1e-6


@dataclass(frozen=True)
class SpotSignatures:
    """Signature extractor that chains every ``distance``-th content word after each anchor."""

    anchors: tuple[str, ...] = ANCHOR_WORDS
    skipped_words: tuple[str, ...] = STOP_WORDS
    chain_words: int = 2
    distance: int = 1
    # A text's distinct complete chains must satisfy both limits; otherwise every word is used as an anchor.
    min_chains: int = 3
    max_words_per_chain: int = 200

    def sets(self, texts: Sequence[str]) -> Hashes:
        """Return the distinct signatures of each text, ignoring case and ASCII punctuation.

        Chains are truncated at the end of the text. Texts with too few complete chains fall back to using
        every word as an anchor, so that a single article cannot determine the whole fingerprint.
        """
        words = hash_words(
            [text.lower().encode() for text in texts], DROP_PUNCTUATION_BYTE_CLASSES
        )

        def is_in(word_list: Sequence[str]) -> np.ndarray:
            return np.isin(
                words.values,
                hash_words([word.lower().encode() for word in word_list]).values,
            )

        is_anchor = is_in(self.anchors)
        content_indices = np.flatnonzero(~is_anchor & ~is_in(self.skipped_words))
        content_hashes = np.append(words.values[content_indices], np.uint64(0))
        content_text_ids = np.append(words.owners[content_indices], -1)

        def build_signatures(is_start: np.ndarray) -> tuple[Hashes, np.ndarray]:
            """Return the signatures starting at the masked words, and whether each chain is complete."""
            starts = np.flatnonzero(is_start)
            text_ids = words.owners[starts]
            next_content = np.searchsorted(content_indices, starts, "right")
            chain = []
            is_complete = np.ones(len(starts), bool)
            for step in range(1, self.chain_words + 1):
                indices = np.minimum(
                    next_content + step * self.distance - 1, len(content_indices)
                )
                is_complete = content_text_ids[indices] == text_ids
                chain.append(content_hashes[indices] * is_complete)
            return (
                Hashes(
                    combine_hashes(words.values[starts], *chain)
                    >> (64 - SIGNATURE_BITS),
                    text_ids,
                ),
                is_complete,
            )

        anchored, is_complete = build_signatures(is_anchor)
        complete = Hashes(
            anchored.values[is_complete], anchored.owners[is_complete]
        ).as_sets()
        chain_counts, word_counts = (
            np.diff(hashes.bounds(len(texts))) for hashes in (complete, words)
        )
        needs_fallback = (chain_counts < self.min_chains) | (
            chain_counts * self.max_words_per_chain < word_counts
        )
        return build_signatures(is_anchor | needs_fallback[words.owners])[0].as_sets()

    def fingerprint(self, spark: SparkSession, text: Column | str) -> Column:
        """Return a text's signatures as an ascending array, empty if the text is null or has no words."""

        def compute_signatures(texts: list[str]) -> pa.Array:
            sets = self.sets(texts)
            return list_array(sets.values.view(np.int64), sets.bounds(len(texts)))

        return make_text_udf(spark, compute_signatures, "array<long>")(text)


def fingerprint_to_hex(fingerprint: Column | str) -> Column:
    """Format a fingerprint as space-separated hexadecimal signatures."""
    return F.array_join(F.transform(fingerprint, F.hex), " ")


def _partition_width(threshold: Fraction) -> float:
    """Return the width of a length partition on a log scale."""
    return _WIDTH_MARGIN - math.log(threshold)


def fingerprint_similarity(
    left: Column | str, right: Column | str, threshold: float = THRESHOLD
) -> Column:
    """Return the Jaccard similarity of two fingerprints, or 0 if it is below the threshold.

    Two empty fingerprints have similarity 1. Pairs in distant length partitions skip the set comparison.
    """
    sizes = F.size(left), F.size(right)
    left_part, right_part = (
        F.floor(F.log(size) / _partition_width(exact_threshold(threshold)))
        for size in sizes
    )
    # Given both set sizes, the union size determines the similarity, so the sets are scanned only once.
    union_size = F.when(
        F.abs(left_part - right_part) <= 1, F.size(F.array_union(left, right))
    ).otherwise(sum(sizes))

    def compute_similarity(size: Column) -> Column:
        similarity = F.when(size > 0, (sum(sizes) - size) / size).otherwise(1.0)
        return F.when(similarity >= threshold, similarity).otherwise(0.0)

    return F.transform(F.array(union_size), compute_similarity)[0]


def partitioned_prefix(
    signatures: Sequence[int], size: int, threshold: Fraction
) -> dict[int, int]:
    """Build prefix-filter keys from a set's rarest signatures, for its length partition and the next."""
    partition = math.floor(math.log(size) / _partition_width(threshold))
    remaining_counts = range(len(signatures), min_overlap(size, threshold) - 1, -1)
    return {
        signature ^ target_partition: remaining
        for signature, remaining in reversed(list(zip(signatures, remaining_counts)))
        for target_partition in (partition, partition + 1)
    }


def fingerprint_join(
    docs: DataFrame,
    threshold: float = THRESHOLD,
    extractor: SpotSignatures = SpotSignatures(),
) -> SetJoin:
    """Build a set-similarity join on document fingerprints, exposing ``links`` and ``components``."""
    return SetJoin.build(docs, extractor.sets, partitioned_prefix, threshold)


def match_fingerprints(
    docs: DataFrame,
    threshold: float = THRESHOLD,
    extractor: SpotSignatures = SpotSignatures(),
) -> DataFrame:
    """Cluster near-duplicate documents and return ``doc_id``, ``n_signatures`` and ``class_id``.

    ``class_id`` is the smallest id in the document's connected component, or its own id if unmatched.
    Documents match if their similarity is at least the threshold. Texts are never truncated. Null texts
    and texts without words match nothing. Rows are deduplicated by id, keeping the minimum text, and
    rows with a null id are dropped. Empty input produces empty output.
    """
    components = fingerprint_join(docs, threshold, extractor).components()
    return components.select("doc_id", "size", "component_id").toDF(
        "doc_id", "n_signatures", "class_id"
    )


def fingerprint_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign every document to a near-duplicate cluster at 80% fingerprint similarity."""
    return match_fingerprints(read_table(spark, data_dir, "documents"))
