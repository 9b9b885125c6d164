"""Soft domain membership from a naive Bayes classifier over hashed words, with built-in functions only."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civiclake.llm.documents import bounded_sample, select_deduplicated_texts
from civiclake.sources.scratch import materialize, delete_materialized

# The model has a row per bucket at most, which bounds its broadcast.
NUM_HASH_BUCKETS = 2**15
MAX_TRAINING_ROWS = 20_000

# Weights are whole numbers of this fraction of a nat, so that their sums do not depend on order.
_UNITS_PER_NAT = 10_000


def _explode_word_buckets(texts: DataFrame) -> DataFrame:
    """A row per word, with its ``bucket`` in place of the text. A text without words keeps a null one."""
    words = texts.withColumn(
        "word", F.explode(F.split("text", r"[\x20\x09-\x0D]+"))
    ).drop("text")
    return words.withColumn(
        "bucket",
        F.when(F.col("word") != "", F.pmod(F.hash("word"), F.lit(NUM_HASH_BUCKETS))),
    )


@dataclass(frozen=True)
class DomainClassifier:
    domains: tuple[str, ...]
    # Minus infinity for a domain without examples.
    log_priors: tuple[float, ...]
    # Per ``bucket`` seen in training, its log-probability in each domain, as ``weights``.
    buckets: DataFrame

    def memberships(self, docs: DataFrame) -> DataFrame:
        """``doc_id``, ``n_tokens`` (words between ASCII whitespace) and ``posteriors``, in domain order.

        The words of a text are not independent, so their evidence is divided by the square root of
        their number. Texts of any length are read whole; a null or empty one gets the priors. Rows
        that share an id are one document, with the smallest of their texts, and rows without an id
        are left out.
        """
        indices = range(len(self.domains))
        sums = (
            F.coalesce(F.sum(F.col("weights")[index]), F.lit(0)) for index in indices
        )
        summed = (
            _explode_word_buckets(select_deduplicated_texts(docs))
            .join(F.broadcast(self.buckets), "bucket", "left")
            .groupBy("doc_id")
            .agg(F.count("bucket").alias("n_tokens"), F.array(*sums).alias("evidence"))
        )
        temperature = F.sqrt(F.greatest("n_tokens", F.lit(1))) * _UNITS_PER_NAT
        scores = F.array(
            *(
                F.col("evidence")[index] / temperature + self.log_priors[index]
                for index in indices
            )
        )
        odds = [
            F.exp(F.col("scores")[index] - F.array_max("scores")) for index in indices
        ]
        posteriors = F.array(*(own / sum(odds) for own in odds)).alias("posteriors")
        return summed.withColumn("scores", scores).select(
            "doc_id", "n_tokens", posteriors
        )


def fit_domains(
    docs: DataFrame,
    labels: DataFrame,
    domains: Sequence[str],
    max_rows: int = MAX_TRAINING_ROWS,
) -> DomainClassifier:
    """Learn the domains from at most ``max_rows`` documents that ``labels`` gives a ``domain``.

    Labels that are null or not among the domains are ignored, and of several labels the smallest
    counts. A domain without examples is never predicted, unless none has any: then all are equally likely.
    """
    known = labels.filter(F.col("domain").isin(*domains) & F.isnotnull("doc_id"))
    chosen = materialize(
        bounded_sample(
            known.groupBy("doc_id").agg(F.min("domain").alias("domain")), max_rows
        )
    )
    examples = select_deduplicated_texts(docs).join(F.broadcast(chosen), "doc_id")
    in_each = [F.count_if(F.col("domain") == domain) for domain in domains]
    documents = examples.agg(*in_each).first()
    words = _explode_word_buckets(examples).filter(F.isnotnull("bucket"))
    counts = materialize(words.groupBy("bucket").agg(F.array(*in_each).alias("counts")))
    own_counts = [F.col("counts")[index] for index in range(len(domains))]
    totals = [total or 0 for total in counts.agg(*map(F.sum, own_counts)).first()]
    logs = (
        F.log((count + 1) / (total + NUM_HASH_BUCKETS))
        for count, total in zip(own_counts, totals)
    )
    weights = F.array(*(F.round(log * _UNITS_PER_NAT).cast("long") for log in logs))
    buckets = materialize(counts.select("bucket", weights.alias("weights")))
    delete_materialized(chosen, counts)
    unseen = -math.inf if any(documents) else 0.0
    return DomainClassifier(
        tuple(domains), tuple(math.log(n) if n else unseen for n in documents), buckets
    )
