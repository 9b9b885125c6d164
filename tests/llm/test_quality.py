"""Test quality rules against Python and SQL references and labelled data. The low-quality texts are synthetic."""

import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from civiclake.llm.quality import (
    QualityRules,
    document_quality,
    fit_log_ratios,
    evaluate_quality,
    filter_by_quality,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    split_words,
    create_dataframe,
    add_conflicting_columns,
)
from tests.support import (
    assert_same_rows,
    index_by_key,
    read_rows,
    records,
    run_definition,
)

rng = random.Random(2)
CLEAN_TEXTS = [generate_text(rng, 150) for _ in range(120)]
LOW_QUALITY_TEXTS = [
    generate_text(rng, 150).replace(" ", sep)
    for sep in ("### ", " | ")
    for _ in range(5)
]
DISTINCT_WORDS = [f"w{number}" for number in range(60)]
BOUNDARY_TEXTS = [
    " ".join(DISTINCT_WORDS[:49]),
    " ".join(DISTINCT_WORDS[:50]),
    " ".join(DISTINCT_WORDS[:45] + DISTINCT_WORDS[:15]),
    " ".join(DISTINCT_WORDS[:44] + DISTINCT_WORDS[:15]),
]
TEXTS = [
    *CLEAN_TEXTS,
    *LOW_QUALITY_TEXTS,
    *BOUNDARY_TEXTS,
    *EDGE_CASE_TEXTS,
    "a\n \na\n \na\r\n",
    "a a a a",
    generate_text(rng, 400_000),
]


def compute_base_metrics(text):
    words = split_words(text)
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": len(re.findall("[#*$%&|<>]", text or "")),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated),
        "base_failed": len(words) < 50 or 2 * len(repeated) > len(words),
    }


@pytest.fixture(scope="module")
def trusted(spark):
    return create_dataframe(
        spark, "doc_id long", [(None,), (0,), *((doc_id,) for doc_id in range(60))]
    )


@pytest.fixture(scope="module")
def judged(spark, trusted):
    docs_df = add_conflicting_columns(
        documents(spark, enumerate(TEXTS)), "kept", "n_words", "trusted", "all"
    )
    return index_by_key(
        evaluate_quality(docs_df, add_conflicting_columns(trusted, "text")), "doc_id"
    )


def test_metrics_match_python_reference_on_edge_case_and_long_texts(judged):
    for doc_id, text in enumerate(TEXTS):
        assert compute_base_metrics(text).items() <= judged[doc_id].items()


def test_thresholds_are_inclusive(judged):
    assert [judged[TEXTS.index(text)]["base_failed"] for text in BOUNDARY_TEXTS] == [
        True,
        False,
        False,
        True,
    ]


def test_text_without_words_scores_zero_and_is_rejected(judged):
    for text in EDGE_CASE_TEXTS[:3]:
        assert (
            judged[TEXTS.index(text)]["log_ratio"],
            judged[TEXTS.index(text)]["kept"],
        ) == (0, False)


def test_filter_drops_low_quality_text_and_preserves_unlabelled_text_columns_and_duplicates(
    spark, trusted
):
    rows = [
        *enumerate(CLEAN_TEXTS + LOW_QUALITY_TEXTS),
        (None, CLEAN_TEXTS[0]),
        (1, CLEAN_TEXTS[1]),
    ]
    filtered_df = filter_by_quality(
        add_conflicting_columns(documents(spark, rows), "kept"), trusted
    )
    assert Counter(map(tuple, filtered_df.collect())) == Counter(
        (*row, "clash") for row in rows if row[1] in CLEAN_TEXTS
    )


def test_log_ratio_matches_smoothed_multinomials(spark):
    docs_df = documents(spark, [(1, "a b"), (2, "a c c")])
    trusted = create_dataframe(spark, "doc_id long", [(1,)])
    # Three of the eight n-grams are trusted. In the second text, "a" and "c" each have a corpus count of two,
    # and both bigrams are new.
    a, c, bigram = np.log(
        [(1 + 2) / (2 * 3 / 8 + 2), 2 / (2 * 3 / 8 + 2), 2 / (3 / 8 + 2)]
    )
    actual = index_by_key(
        evaluate_quality(docs_df, trusted, QualityRules(min_words=0)), "doc_id"
    )
    assert actual[2]["log_ratio"] == pytest.approx((a + 2 * c + 2 * bigram) / 5)


def test_handles_empty_inputs(spark, trusted):
    assert records(evaluate_quality(documents(spark, []), trusted)) == []
    assert not fit_log_ratios(
        documents(spark, enumerate(LOW_QUALITY_TEXTS)), trusted.limit(0)
    ).any()


def test_invalid_utf8_bytes_count_as_replacement_characters(spark, trusted):
    docs_df = spark.range(1).select(
        F.col("id").alias("doc_id"), F.lit(b"a\xff b").cast("string").alias("text")
    )
    assert evaluate_quality(docs_df, trusted).select(
        "n_words", "word_chars"
    ).first() == (2, 3)


def test_corpus_quality_matches_reference_sql_and_labels(spark, medium_dir):
    actual = document_quality(spark, medium_dir).toArrow()
    assert_same_rows(
        actual.drop_columns(["log_ratio", "kept"]),
        run_definition("document_base_checks", medium_dir),
    )
    results_by_doc_id = index_by_key(actual, "doc_id")
    for label in read_rows(medium_dir, "labels"):
        result = results_by_doc_id[label["doc_id"]]
        assert result["kept"] == (label["quality"] == 1 and not result["base_failed"])
