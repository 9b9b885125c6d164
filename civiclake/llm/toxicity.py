"""Toxicity scoring of deobfuscated text, using a model trained on labelled documents.

Markers are word prefixes and suffixes, so they also match inflected and unseen forms. They are
selected greedily for being much more frequent in toxic documents, each scored on the words that no
earlier marker covers; there is no built-in word list. Logistic regression maps the total weight and
the density of a text's matched words to a score.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civiclake.llm.character_model import (
    BOUNDARY_SYMBOL,
    CharacterModel,
    code_points,
    encode_symbols,
)
from civiclake.llm.deobfuscation import fit_character_model, deobfuscate
from civiclake.llm.documents import bounded_sample, select_deduplicated_texts
from civiclake.llm.tasks import struct_array, make_text_udf
from civiclake.sources.scratch import materialize, delete_materialized
from civiclake.sources.tables import read_table

# Marker lengths, including the space that represents the word boundary.
MARKER_LENGTHS = range(4, 12)
THRESHOLD = 0.5
FOLDS = 5

_TOLERANCE = 1e-9


@dataclass(frozen=True)
class TrainingConfig:
    """Classifier hyperparameters. The character model is always fitted on all documents."""

    # Maximum number of labelled documents used to fit the classifier.
    max_rows: int = 20_000
    # Number of most discriminative affixes to consider as markers.
    candidates: int = 2000
    # A marker's toxic-to-clean frequency ratio must significantly exceed this value.
    min_ratio: float = 3.0
    # Log-likelihood ratio threshold for that significance test.
    min_significance: float = 5.0
    # L2 penalty on the logistic regression coefficients.
    penalty: float = 0.1


def _replace_non_letters(text: str) -> str:
    """Replace every non-letter with a space and pad the text with a space on each side."""
    points = code_points(f" {text} ")
    return (
        np.where(encode_symbols(points) == BOUNDARY_SYMBOL, np.uint32(ord(" ")), points)
        .tobytes()
        .decode("utf-32-le")
    )


def _compute_marker_features(
    texts: Sequence[str], markers: Mapping[str, float]
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's total marker weight and its weight per 1,000 characters, both log-scaled.

    Texts must come from ``_replace_non_letters``. Each word occurrence adds its highest-priority marker's weight.
    """
    automaton = ahocorasick.Automaton()
    weights = list(markers.values())
    for rank, marker in enumerate(markers):
        automaton.add_word(marker, rank)
    automaton.make_automaton()
    totals = np.zeros(len(texts))
    for index, text in enumerate(texts if markers else ()):
        ranks = {}
        for end, rank in automaton.iter(text):
            start = text.rindex(" ", 0, end) + 1
            ranks[start] = min(rank, ranks.get(start, rank))
        totals[index] = sum(weights[rank] for rank in ranks.values())
    return np.log1p(totals), np.log1p(
        1000 * totals / np.fromiter(map(len, texts), float)
    )


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2


@dataclass(frozen=True)
class ToxicityModel:
    characters: CharacterModel
    # Markers in priority order, each mapped to its log toxic-to-clean frequency ratio.
    markers: Mapping[str, float]
    # Logistic regression intercept, then the coefficients for total marker weight and marker density.
    coefficients: tuple[float, float, float]

    def score(self, texts: Sequence[str]) -> np.ndarray:
        amount, density = _compute_marker_features(
            list(map(_replace_non_letters, deobfuscate(self.characters, texts))),
            self.markers,
        )
        intercept, amount_coef, density_coef = self.coefficients
        return _sigmoid(intercept + amount_coef * amount + density_coef * density)


def _group_words_by_affixes(
    examples: DataFrame, config: TrainingConfig
) -> tuple[pa.Table, float]:
    """Return words grouped by their candidate ``affixes``, and the prior odds of a word being in toxic text.

    Each group sums the ``toxic`` and ``clean`` document frequencies of its words. A group is determined
    by its longest prefix and suffix, so the number of candidates bounds the number of groups.
    """
    toxic, clean = F.col("toxic"), F.col("clean")
    sums = F.sum(toxic).alias("toxic"), F.sum(clean).alias("clean")
    doc_words = examples.select(
        F.explode(F.array_distinct(F.split("text", " "))).alias("word"), toxic
    )
    word_counts = materialize(
        doc_words.withColumn("clean", 1 - toxic)
        .filter(F.length("word") > 1)
        .groupBy("word")
        .agg(*sums)
    )
    toxic_total, clean_total = (
        max(total or 0, 1) for total in word_counts.agg(*sums).first()
    )
    odds = toxic_total / clean_total
    padded_word = F.concat(F.lit(" "), "word", F.lit(" "))
    affix_cols = [
        extract(padded_word, F.lit(length))
        for extract in (F.left, F.right)
        for length in MARKER_LENGTHS
    ]
    affixes = word_counts.withColumn(
        "affix", F.explode(F.array_distinct(F.array(*affix_cols)))
    )
    # The square root stabilises the variance of the counts.
    excess = F.sqrt(toxic) - F.sqrt(clean * odds * config.min_ratio)
    ranked_affixes = (
        affixes.groupBy("affix")
        .agg(*sums)
        .filter(excess > 1)
        .orderBy(excess.desc(), "affix")
    )
    matched = affixes.join(
        F.broadcast(ranked_affixes.limit(config.candidates)), "affix", "left_semi"
    )
    by_word = matched.groupBy("word", toxic, clean).agg(
        F.sort_array(F.collect_list("affix")).alias("affixes")
    )
    groups = by_word.groupBy("affixes").agg(*sums).toArrow()
    delete_materialized(word_counts)
    return groups, odds


def _select_markers(
    groups: pa.Table, odds: float, config: TrainingConfig
) -> dict[str, float]:
    """Greedily select the most significant affix and exclude its words, until no affix is significant."""
    affix_lists = groups["affixes"].combine_chunks()
    # Among affixes that cover the same words, prefer the longest: it is the least prone to false positives.
    affixes = sorted(
        set(affix_lists.flatten().to_pylist()), key=lambda affix: (-len(affix), affix)
    )
    affix_indices = np.array(
        pc.index_in(affix_lists.flatten(), pa.array(affixes, pa.string()))
    )
    group_indices = affix_lists.value_parent_indices().to_numpy()
    uncovered = np.array([groups["toxic"], groups["clean"]], float)
    expected_proportions = np.array([[odds * config.min_ratio], [1]]) / (
        odds * config.min_ratio + 1
    )
    markers = {}
    while affixes:
        counts = np.array(
            [
                np.bincount(affix_indices, class_counts[group_indices])
                for class_counts in uncovered
            ]
        )
        expected = expected_proportions * counts.sum(axis=0).clip(min=1)
        significance = (counts * np.log(counts.clip(min=1) / expected)).sum(axis=0) * (
            counts[0] > expected[0]
        )
        best = significance.argmax()
        if significance[best] <= config.min_significance:
            break
        markers[affixes[best]] = math.log(
            (counts[0, best] / odds + 1) / (counts[1, best] + 1)
        )
        uncovered[:, group_indices[affix_indices == best]] = 0
    return markers


def _fit_logistic(
    features: np.ndarray, labels: np.ndarray, penalty: float
) -> np.ndarray:
    """Fit L2-regularised logistic regression with damped Newton steps until convergence."""
    coefficients = np.zeros(features.shape[1])
    while True:
        probabilities = _sigmoid(features @ coefficients)
        gradient = features.T @ (probabilities - labels) + penalty * coefficients
        hessian = features.T * (
            probabilities * (1 - probabilities)
        ) @ features + penalty * np.eye(len(coefficients))
        step = np.linalg.solve(hessian, gradient)
        max_logit_change = np.abs(features @ step).max(initial=0)
        if max_logit_change < _TOLERANCE:
            return coefficients
        coefficients -= step * math.log1p(max_logit_change) / max_logit_change


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Train a model on the ``docs`` whose ``doc_id`` has a ``toxic`` label of 0 or 1 in ``labels``.

    Other label values are ignored, and conflicting labels resolve to toxic. An empty text is always
    added as a clean example, so a model trained without toxic examples never predicts toxic.
    """
    spark = docs.sparkSession
    char_model = fit_character_model(docs)
    broadcast_model = spark.sparkContext.broadcast(char_model)
    valid_labels = labels.filter(F.col("toxic").isin(0, 1) & F.isnotnull("doc_id"))
    deduplicated_labels = valid_labels.groupBy("doc_id").agg(
        F.max("toxic").alias("toxic")
    )
    sampled_labels = F.broadcast(
        materialize(bounded_sample(deduplicated_labels, config.max_rows))
    )

    def preprocess(texts: list[str]) -> pa.Array:
        return pa.array(
            map(_replace_non_letters, deobfuscate(broadcast_model.value, texts)),
            pa.string(),
        )

    labelled = select_deduplicated_texts(
        docs.join(sampled_labels, "doc_id", "left_semi")
    ).join(sampled_labels, "doc_id")
    examples = materialize(
        labelled.withColumn("text", make_text_udf(spark, preprocess, "string")("text"))
    )
    markers = _select_markers(*_group_words_by_affixes(examples, config), config)

    def extract_features(texts: list[str]) -> pa.Array:
        amount, density = _compute_marker_features(texts, markers)
        return struct_array(amount=amount, density=density)

    features = make_text_udf(spark, extract_features, "amount double, density double")(
        "text"
    ).alias("evidence")
    table = (
        examples.select("doc_id", "toxic", features)
        .toArrow()
        .flatten()
        .sort_by("doc_id")
    )
    delete_materialized(examples)
    toxic, amount, density = (np.append(column, 0) for column in table.columns[1:])
    coefficients = _fit_logistic(
        np.column_stack((np.ones(len(toxic)), amount, density)), toxic, config.penalty
    )
    return ToxicityModel(char_model, markers, tuple(coefficients.tolist()))


def _score_column(docs: DataFrame, model: ToxicityModel) -> Column:
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    return make_text_udf(
        docs.sparkSession,
        lambda texts: pa.array(broadcast_model.value.score(texts)),
        "double",
    )("text")


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id``, a ``score`` from 0 to 1, and ``predicted``, which is 1 if the score is at least 0.5.

    The score depends only on the text, which is deobfuscated and never truncated. Null and empty
    texts score the same as any text without markers. Every row is scored, even if its id is null or
    duplicated. Empty input produces empty output.
    """
    scored = docs.select("doc_id", _score_column(docs, model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))


def drop_toxic(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Filter out rows predicted to be toxic, keeping all columns."""
    return docs.filter(_score_column(docs, model) < THRESHOLD)


def is_held_out() -> Column:
    """Return whether a row's ``doc_id`` is in the 20% holdout set reserved for evaluation."""
    return F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % FOLDS == 0, F.lit(False)
    )


def read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "labels").filter(~is_held_out())


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity and flag those whose labels were held out of training."""
    docs = read_table(spark, data_dir, "documents")
    scored = score_toxicity(
        docs, fit_toxicity(docs, read_training_labels(spark, data_dir))
    )
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )
