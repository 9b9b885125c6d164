"""Test domain posteriors against held-out labels and fitted sampling rates against a dense NumPy reference."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from civiclake.llm import mixing
from civiclake.llm.mixing import MixtureConfig
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    split_words,
    create_dataframe,
    add_conflicting_columns,
)
from tests.support import index_by_key, read_rows, records

LABEL_SCHEMA = "doc_id long, domain string"

_rng = np.random.default_rng(15)
TOKENS = _rng.integers(0, 500, 300)
POSTERIORS = _rng.dirichlet([1.2, 0.6, 0.3], 300)
AVAILABLE_TOKENS = TOKENS @ POSTERIORS


def fit(spark, config):
    rows = zip(range(len(TOKENS)), TOKENS.tolist(), POSTERIORS.tolist())
    memberships_df = create_dataframe(
        spark, "doc_id long, n_tokens long, posteriors array<double>", rows
    ).coalesce(2)
    fitted = mixing.fit_rates(memberships_df, config)
    rates = np.array(
        [row["rate"] for _, row in sorted(index_by_key(fitted.rates, "doc_id").items())]
    )
    assert 0 <= rates.min() and rates.max() <= config.max_rate
    assert rates * TOKENS @ POSTERIORS == pytest.approx(list(fitted.expected.values()))
    return rates, np.array(list(fitted.targets.values()))


def test_rates_meet_feasible_targets_with_soft_memberships(spark):
    rates, targets = fit(spark, MixtureConfig({"a": 2, "b": 2, "c": 1}))
    assert targets == pytest.approx(np.array([0.4, 0.4, 0.2]) * TOKENS.sum())
    assert rates * TOKENS @ POSTERIORS == pytest.approx(targets, rel=3e-3)


def test_infeasible_targets_yield_bounded_least_squares_solution(spark):
    rates, targets = fit(
        spark, MixtureConfig({"a": 0, "b": 1, "c": 3}, max_rate=2, total_tokens=40_000)
    )
    optimum = np.ones(len(TOKENS))
    for _ in range(20_000):
        optimum = np.clip(
            optimum
            - POSTERIORS
            @ ((optimum * TOKENS @ POSTERIORS - targets) / AVAILABLE_TOKENS),
            0,
            2,
        )
    loss, min_loss = (
        np.sum((x * TOKENS @ POSTERIORS - targets) ** 2 / AVAILABLE_TOKENS)
        for x in (rates, optimum)
    )
    assert min_loss > 0 and loss == pytest.approx(min_loss, rel=0.02)


def test_handles_edge_case_rows_and_empty_domain(spark):
    rng = random.Random(16)
    texts = [
        *(generate_text(rng, 50) for _ in range(30)),
        *(generate_text(rng, 50).upper() for _ in range(10)),
        *EDGE_CASE_TEXTS,
    ]
    texts.append(generate_text(rng, 100_000))
    docs_df = documents(spark, [*enumerate(texts), (0, texts[0]), (None, "nobody's")])
    docs_df = add_conflicting_columns(docs_df, "domain", "rate", "copies", "word")
    labels = [
        (doc_id, "quiet" if doc_id < 30 else "loud") for doc_id in range(0, 40, 2)
    ]
    labels += [(0, "quiet"), (1, None), (3, "unknown"), (None, "loud")]
    config = MixtureConfig({"quiet": 1, "loud": 1, "absent": 1}, max_rate=3)
    fitted = mixing.fit_mixture(
        docs_df,
        add_conflicting_columns(create_dataframe(spark, LABEL_SCHEMA, labels), "text"),
        config,
    )
    actual = index_by_key(fitted.rates, "doc_id")
    assert {key: row["n_tokens"] for key, row in actual.items()} == dict(
        enumerate(map(len, map(split_words, texts)))
    )
    assert [np.argmax(actual[doc_id]["posteriors"]) for doc_id in range(40)] == [
        0
    ] * 30 + [1] * 10
    assert actual[texts.index(None)]["posteriors"] == pytest.approx([0.75, 0.25, 0])
    assert actual[texts.index(None)]["rate"] == actual[texts.index("")]["rate"]
    assert fitted.expected == pytest.approx(fitted.targets | {"absent": 0}, rel=0.02)

    resampled_df = mixing.resample(docs_df, fitted.rates)
    assert resampled_df.columns == docs_df.columns
    expected_copies = Counter({doc_id: row["copies"] for doc_id, row in actual.items()})
    assert Counter(row["doc_id"] for row in records(resampled_df)) == expected_copies


def test_handles_empty_inputs_and_rejects_invalid_weights(spark):
    empty_labels_df = create_dataframe(spark, LABEL_SCHEMA, [])
    config = MixtureConfig({"a": 1, "b": 1})
    assert (
        records(mixing.fit_mixture(documents(spark, []), empty_labels_df, config).rates)
        == []
    )
    (unlabelled,) = records(
        mixing.fit_mixture(
            documents(spark, [(1, "two words")]), empty_labels_df, config
        ).rates
    )
    assert (unlabelled["posteriors"], unlabelled["copies"]) == ([0.5, 0.5], 1)
    for weights in ({}, {"a": 0}, {"a": 2, "b": -1}):
        with pytest.raises(ValueError, match="weights"):
            MixtureConfig(weights)


def test_corpus_mixture_matches_language_weights_without_python_udfs(
    spark, medium_dir, capsys
):
    mixture_df = mixing.language_mixture(spark, medium_dir)
    actual = index_by_key(mixture_df, "doc_id")
    token_counts = Counter()
    is_correct = []
    labelled_ids = {label["doc_id"] for label in read_rows(medium_dir, "labels")}
    for document in read_rows(medium_dir, "documents"):
        row = actual[document["doc_id"]]
        token_counts[document["lang"]] += row["rate"] * row["n_tokens"]
        if document["doc_id"] not in labelled_ids:
            is_correct.append(row[f"p_{document['lang']}"] > 0.5)
    assert np.mean(is_correct) >= 0.95
    shares = {
        language: count / token_counts.total()
        for language, count in token_counts.items()
    }
    assert shares == pytest.approx(mixing.LANGUAGE_WEIGHTS, abs=0.02)
    mixture_df.explain()
    assert not re.search("Python|Pandas|Arrow|RDD", capsys.readouterr().out)
