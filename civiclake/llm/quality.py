"""Quality filtering: heuristic length and repetition checks, then a likelihood ratio against trusted text.

Trusted documents and the whole raw corpus each define a multinomial over hashed unigrams and
bigrams, as in Xie et al., "Data Selection for Language Models via Importance Resampling" (2023). A
document's score is its log-likelihood ratio per n-gram. Text that resembles the trusted documents
scores near or above zero, and text whose n-grams occur only in the raw corpus scores far below zero.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civiclake.llm.documents import bounded_sample
from civiclake.llm.tasks import (
    prepare_executors,
    struct_array,
    iter_text_chunks,
    make_text_udf,
    sanitize_text,
)
from civiclake.llm.words import (
    SPLIT_PUNCTUATION_BYTE_CLASSES,
    WHITESPACE,
    Hashes,
    combine_hashes,
    hash_words,
)
from civiclake.sources.tables import read_table

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW_WORDS = 3

_METRICS_SCHEMA = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, log_ratio double"


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds and parameters for estimating the two multinomials."""

    min_words: int = 50
    max_repeat_percent: int = 50
    # In nats per n-gram.
    min_log_ratio: float = -0.5
    buckets: int = 2**16
    # Additive smoothing of each bucket's observed and expected trusted count, so rare n-grams score near 0.
    pseudo_count: float = 2.0
    # Maximum sample size for fitting the trusted multinomial. The raw one uses all documents.
    max_trusted_rows: int = 200_000


def _hashed_ngrams(texts: Sequence[bytes], num_buckets: int) -> Hashes:
    words = hash_words(texts, SPLIT_PUNCTUATION_BYTE_CLASSES)
    hashes, doc_indices = map(np.concatenate, zip(words, words.ngrams(2)))
    return Hashes(
        ((hashes >> 32) * np.uint64(num_buckets) >> 32).astype(np.intp), doc_indices
    )


def fit_log_ratios(
    docs: DataFrame, trusted: DataFrame, rules: QualityRules = QualityRules()
) -> np.ndarray:
    """Return the log ratio of each bucket's probability in trusted text to its probability in all ``docs``.

    ``trusted`` lists the ``doc_id`` of the trusted documents. If there are none, every log ratio is 0.
    """

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        raw, target = np.zeros((2, rules.buckets), np.int64)
        for chunk in iter_text_chunks(batches):
            ngrams = _hashed_ngrams(chunk["text"].to_pylist(), rules.buckets)
            is_trusted = chunk["trusted"].to_numpy(zero_copy_only=False)[ngrams.owners]
            raw += np.bincount(ngrams.values, minlength=rules.buckets)
            target += np.bincount(ngrams.values[is_trusted], minlength=rules.buckets)
        bucket_ids = np.flatnonzero(raw)
        yield pa.record_batch(
            {"bucket": bucket_ids, "raw": raw[bucket_ids], "target": target[bucket_ids]}
        )

    prepare_executors(docs.sparkSession)
    trusted_sample = bounded_sample(
        trusted.select("doc_id").dropna().distinct(), rules.max_trusted_rows
    )
    counts = (
        docs.select("doc_id", sanitize_text("text").cast("binary").alias("text"))
        .join(
            F.broadcast(trusted_sample.withColumn("trusted", F.lit(True))),
            "doc_id",
            "left",
        )
        .select("text", F.isnotnull("trusted").alias("trusted"))
        .mapInArrow(count_ngrams, "bucket long, raw long, target long")
        .groupBy("bucket")
        .agg(F.sum("raw").alias("raw"), F.sum("target").alias("target"))
        .toArrow()
    )
    bucket_ids, raw, target = (column.to_numpy() for column in counts.columns)
    expected = raw * (target.sum() / max(raw.sum(), 1))
    log_ratios = np.zeros(rules.buckets)
    log_ratios[bucket_ids] = np.log(
        (target + rules.pseudo_count) / (expected + rules.pseudo_count)
    )
    return log_ratios


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def _repeated_window_mask(words: Hashes) -> np.ndarray:
    windows = words.ngrams(REPEAT_WINDOW_WORDS)
    doc_window_keys = pd.Index(
        combine_hashes(windows.values, windows.owners.astype(np.uint64))
    )
    starts = words.window_starts(REPEAT_WINDOW_WORDS)[
        doc_window_keys.duplicated(keep=False)
    ]
    mask = np.zeros(len(words.values), bool)
    mask[starts[:, None] + np.arange(REPEAT_WINDOW_WORDS)] = True
    return mask


def _compute_metrics(texts: list[str], log_ratios: np.ndarray) -> pa.StructArray:
    encoded = [text.encode() for text in texts]
    words = hash_words(encoded)
    ngrams = _hashed_ngrams(encoded, len(log_ratios))

    def sum_by_doc(
        doc_indices: np.ndarray, weights: np.ndarray | None = None
    ) -> np.ndarray:
        return np.bincount(doc_indices, weights, minlength=len(texts))

    def count_chars(characters: bytes) -> np.ndarray:
        return np.array(
            [len(text) - len(text.translate(None, characters)) for text in encoded],
            np.int64,
        )

    return struct_array(
        n_words=sum_by_doc(words.owners),
        word_chars=np.fromiter(map(len, texts), np.int64) - count_chars(WHITESPACE),
        n_symbols=count_chars(SYMBOLS),
        n_dup_lines=np.fromiter(map(_count_duplicate_lines, encoded), np.int64),
        n_repeat_words=sum_by_doc(words.owners[_repeated_window_mask(words)]),
        log_ratio=sum_by_doc(ngrams.owners, log_ratios[ngrams.values])
        / sum_by_doc(ngrams.owners).clip(min=1),
    )


def _build_quality_columns(
    docs: DataFrame, trusted: DataFrame, rules: QualityRules
) -> tuple[Column, Column, Column]:
    """Build three columns over ``docs``: a metrics struct, a heuristic-failure flag and an overall pass flag."""
    spark = docs.sparkSession
    log_ratios = spark.sparkContext.broadcast(fit_log_ratios(docs, trusted, rules))
    metrics = make_text_udf(
        spark, lambda texts: _compute_metrics(texts, log_ratios.value), _METRICS_SCHEMA
    )("text")
    is_repetitive = (
        100 * metrics.n_repeat_words > rules.max_repeat_percent * metrics.n_words
    )
    base_failed = (metrics.n_words < rules.min_words) | is_repetitive
    return (
        metrics,
        base_failed,
        ~base_failed & (metrics.log_ratio >= rules.min_log_ratio),
    )


def evaluate_quality(
    docs: DataFrame, trusted: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Compute quality metrics and pass/fail flags for every row, in two scans and without shuffling text.

    Words are separated by ASCII whitespace. Besides ``doc_id`` and ``n_words``, the result has
    ``word_chars`` (code points in words), ``n_symbols``, ``n_dup_lines`` (non-blank lines that duplicate
    an earlier line), ``n_repeat_words`` (words in three-word windows that occur more than once),
    ``log_ratio``, ``base_failed`` (too short or too repetitive) and ``kept``. A value exactly at a
    threshold passes.

    Texts are never truncated. Null and empty texts score 0 on every metric and fail as too short.
    Each row is evaluated independently, even if its id is null or duplicated. Empty input returns an
    empty result.
    """
    metrics, base_failed, passed = _build_quality_columns(docs, trusted, rules)
    evaluated = docs.select("doc_id", metrics, base_failed, passed).toDF(
        "doc_id", "all", "base_failed", "kept"
    )
    return evaluated.select("doc_id", "all.*", "base_failed", "kept")


def filter_by_quality(
    docs: DataFrame, trusted: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that pass ``evaluate_quality``, with all their original columns."""
    *_, passed = _build_quality_columns(docs, trusted, rules)
    return docs.where(passed)


def read_trusted_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ids of the documents labelled as high quality."""
    return (
        read_table(spark, data_dir, "labels")
        .where(F.col("quality") == 1)
        .select("doc_id")
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate every document, using those labelled as high quality as the target distribution."""
    return evaluate_quality(
        read_table(spark, data_dir, "documents"), read_trusted_ids(spark, data_dir)
    )
