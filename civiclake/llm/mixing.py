"""Resample documents to match target domain weights when domain membership is probabilistic.

Each document gets a sampling rate: its expected number of copies. The rates minimise the squared error
between each domain's expected and target token counts, weighted by the inverse of its available tokens.
They are fitted by projected gradient descent, starting from a uniform rate and clipping each rate to its
bounds. Each step runs one aggregation over the documents and collects only a few sums per domain.
Only built-in Spark functions are used.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import count
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civiclake.llm.documents import (
    join_on_doc_id,
    deterministic_uniform,
    deduplicate_by_id,
)
from civiclake.llm.domains import fit_domains
from civiclake.sources.scratch import materialize, delete_materialized
from civiclake.sources.tables import read_table

LANGUAGE_WEIGHTS = {"en": 0.5, "de": 0.18, "fr": 0.18, "es": 0.14}

# Candidate step sizes for the line search in each iteration. The first can never increase the loss.
_STEP_LENGTHS = (1, 2, 6, 24, 128, 1024)
_CHECKPOINT_INTERVAL = 8


@dataclass(frozen=True)
class MixtureConfig:
    """The target token share of each domain, and the sampling limits."""

    weights: Mapping[str, float]
    # Maximum sampling rate per document; 1 disables upsampling.
    max_rate: float = 4.0
    # Defaults to the corpus token count, capped by what the scarcest domain allows at ``max_rate``.
    total_tokens: float | None = None
    # Stop when the relative error, or the relative loss improvement of a step, falls below this.
    tolerance: float = 1e-3
    seed: int = 0

    def __post_init__(self) -> None:
        if (
            min(self.weights.values(), default=-1) < 0
            or not sum(self.weights.values()) > 0
        ):
            raise ValueError("weights must not be negative, and some must be positive")

    def targets(self, available: Sequence[float]) -> list[float]:
        shares = [
            weight / sum(self.weights.values()) for weight in self.weights.values()
        ]
        limits = (
            self.max_rate * tokens / share
            for tokens, share in zip(available, shares)
            if share and tokens >= 1
        )
        total = (
            min([sum(available), *limits])
            if self.total_tokens is None
            else self.total_tokens
        )
        return [share * total for share in shares]


class FittedRates(NamedTuple):
    # ``doc_id``, ``n_tokens``, ``posteriors``, ``rate`` and ``copies`` (the stochastically rounded rate).
    rates: DataFrame
    # Token counts per domain. The two differ where the rate bounds make a target infeasible.
    targets: dict[str, float]
    expected: dict[str, float]


def _expected_tokens(
    docs: DataFrame, rates: Sequence[Column], num_domains: int
) -> list[list[float]]:
    """Compute the expected token count per domain for each rate column, in a single pass."""
    weighted = docs.select(
        "posteriors",
        F.array(*(rate * F.col("n_tokens") for rate in rates)).alias("used"),
    )

    def sum_by_domain(trial: int) -> Column:
        return F.array(
            *(
                F.sum(F.col("used")[trial] * F.col("posteriors")[index])
                for index in range(num_domains)
            )
        )

    return [
        [total or 0.0 for total in row]
        for row in weighted.agg(*map(sum_by_domain, range(len(rates)))).first()
    ]


def fit_rates(memberships: DataFrame, config: MixtureConfig) -> FittedRates:
    """Fit a sampling rate for each row of ``doc_id``, ``n_tokens`` and ``posteriors`` (ordered like the weights).

    Documents with equal posteriors get equal rates, and those without tokens do not affect the fit.
    A domain with no available tokens misses its target, while the others still meet theirs. Empty
    input gives an empty result.
    """
    num_domains = len(config.weights)
    checkpoint = materialize(memberships.select("doc_id", "n_tokens", "posteriors"))
    (available,) = _expected_tokens(checkpoint, [F.lit(1.0)], num_domains)
    targets = config.targets(available)

    def domain_gradients(expected: Sequence[float]) -> list[float]:
        return [
            (current - target) / max(tokens, 1)
            for current, target, tokens in zip(expected, targets, available)
        ]

    def loss(expected: Sequence[float]) -> float:
        return sum(
            grad**2 * tokens
            for grad, tokens in zip(domain_gradients(expected), available)
        )

    initial_rate = min(sum(targets) / max(sum(available), 1), config.max_rate)
    docs, expected = checkpoint.withColumn("rate", F.lit(initial_rate)), [
        initial_rate * tokens for tokens in available
    ]
    for step in count(1):
        if math.sqrt(loss(expected)) <= config.tolerance * math.sqrt(
            loss([0] * num_domains)
        ):
            break
        # A document's per-token gradient is the posterior-weighted mean of the domain gradients.
        gradient = sum(
            F.col("posteriors")[index] * grad
            for index, grad in enumerate(domain_gradients(expected))
        )
        unclipped_rates = (
            F.col("rate") - step_size * gradient for step_size in _STEP_LENGTHS
        )
        trials = [
            F.least(F.greatest(rate, F.lit(0.0)), F.lit(float(config.max_rate)))
            for rate in unclipped_rates
        ]
        rate, next_expected = min(
            zip(trials, _expected_tokens(docs, trials, num_domains)),
            key=lambda t: loss(t[1]),
        )
        if loss(next_expected) >= (1 - config.tolerance) * loss(expected):
            break
        docs, expected = docs.withColumn("rate", rate), next_expected
        if step % _CHECKPOINT_INTERVAL == 0:
            docs = materialize(docs)
            delete_materialized(checkpoint)
            checkpoint = docs
    rates = docs.withColumn(
        "copies",
        F.floor(F.col("rate") + deterministic_uniform(config.seed)).cast("int"),
    )
    return FittedRates(
        rates, dict(zip(config.weights, targets)), dict(zip(config.weights, expected))
    )


def fit_mixture(
    docs: DataFrame, labels: DataFrame, config: MixtureConfig
) -> FittedRates:
    """Train a classifier on ``labels`` (``doc_id``, ``domain``), classify all documents and fit their rates.

    Texts are never truncated. Null or empty texts have no tokens and get the priors, and identical texts
    get equal rates. Rows are deduplicated by id, keeping the text that sorts first. Rows with a null id,
    labels without a known domain and extra columns are ignored. Empty input gives an empty result.
    """
    return fit_rates(
        fit_domains(docs, labels, list(config.weights)).memberships(docs), config
    )


def resample(docs: DataFrame, rates: DataFrame) -> DataFrame:
    """Repeat each document ``copies`` times, preserving all columns."""
    sampled_ids = materialize(
        rates.select(F.explode(F.array_repeat("doc_id", "copies")).alias("doc_id"))
    )
    return join_on_doc_id(deduplicate_by_id(docs), sampled_ids, "inner")


def read_language_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the language of each manually labelled document as its ``domain``."""
    languages = read_table(spark, data_dir, "documents").select(
        "doc_id", F.col("lang").alias("domain")
    )
    return languages.join(read_table(spark, data_dir, "labels"), "doc_id", "left_semi")


def language_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's language posteriors, sampling rate and copy count for ``LANGUAGE_WEIGHTS``."""
    docs = read_table(spark, data_dir, "documents")
    rates = fit_mixture(
        docs, read_language_labels(spark, data_dir), MixtureConfig(LANGUAGE_WEIGHTS)
    ).rates
    posteriors = (
        F.col("posteriors")[index].alias(f"p_{name}")
        for index, name in enumerate(LANGUAGE_WEIGHTS)
    )
    return rates.select("doc_id", "n_tokens", *posteriors, "rate", "copies")
