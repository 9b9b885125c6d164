"""Test spot signature extraction, similarity and matching against a brute-force reference."""

import random
import re
import string
from itertools import combinations_with_replacement

import numpy as np
import pytest

from civiclake.llm.spot_signatures import (
    SpotSignatures,
    fingerprint_to_hex,
    fingerprint_similarity,
    match_fingerprints,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    mutate,
    generate_text,
    find_similar_pairs,
    find_connected_components,
    split_words,
    create_dataframe,
    add_conflicting_columns,
)
from tests.support import index_by_key, records

rng = random.Random(6)
NEAR_DUPLICATE_TEXTS = [
    mutate(rng, base, rng.randint(0, size // 12))
    for size in (15, 60, 250)
    for base in [generate_text(rng, size)] * 9
]
TEXTS = [
    *EDGE_CASE_TEXTS,
    "no anchor here",
    "ends with the",
    "ends with the end",
    *NEAR_DUPLICATE_TEXTS,
]


def compute_spot_signatures(text, spots=SpotSignatures()):
    words = split_words(
        re.sub(f"[{re.escape(string.punctuation)}]", " ", (text or "").lower())
    )
    anchor_indices = [
        index for index, word in enumerate(words) if word in spots.anchors
    ]
    stopwords = {*spots.anchors, *spots.skipped_words}

    def build_chain(index):
        content_words = [
            word for word in words[index + 1 : index + 100] if word not in stopwords
        ]
        return (
            words[index],
            *content_words[spots.distance - 1 :: spots.distance][: spots.chain_words],
        )

    num_complete_chains = sum(
        len(chain) > spots.chain_words
        for chain in set(map(build_chain, anchor_indices))
    )
    has_enough_chains = num_complete_chains >= max(
        spots.min_chains, len(words) / spots.max_words_per_chain
    )
    return frozenset(
        map(build_chain, anchor_indices if has_enough_chains else range(len(words)))
    )


@pytest.mark.parametrize(
    "spots", [SpotSignatures(), SpotSignatures(("the", "is"), ("of",), 3, 2)]
)
def test_hashing_preserves_signature_overlap(spots):
    sets = spots.sets(TEXTS[1:])
    hashed = [
        set(hashes)
        for hashes in np.split(sets.values, sets.bounds(len(TEXTS) - 1)[1:-1])
    ]
    unhashed = [compute_spot_signatures(text, spots) for text in TEXTS[1:]]
    for i, j in combinations_with_replacement(range(len(unhashed)), 2):
        assert len(hashed[i] & hashed[j]) == len(unhashed[i] & unhashed[j])


def test_fingerprint_ignores_navigation_boilerplate_case_and_punctuation(spark):
    article = "The mayor opened a new bridge, and it is very long indeed."
    texts = [
        article,
        f"Home | News | Login\n{article.upper()}\nImprint Contact",
        None,
        "",
        "?!",
    ]
    docs_df = documents(spark, enumerate(texts))
    actual = [
        text
        for (text,) in docs_df.select(
            fingerprint_to_hex(SpotSignatures().fingerprint(spark, "text"))
        ).collect()
    ]
    assert actual == [actual[0], actual[0], "", "", ""] and len(actual[0].split()) == 3


@pytest.mark.parametrize(
    "words, stray",
    [
        (40, "a"),
        (40, "the end"),
        (40, "the old mill " * 3),
        (1000, "the old mill is far away, a long walk"),
    ],
)
def test_sparse_anchors_do_not_dominate_fingerprint(words, stray):
    text_x, text_y = (
        " ".join(f"{prefix}{number}" for number in range(words)) for prefix in "xy"
    )
    sets = SpotSignatures().sets([text_x, f"{text_x} {stray}", f"{text_y} {stray}"])
    original, extended, unrelated = map(
        set, np.split(sets.values, sets.bounds(3)[1:-1])
    )
    assert len(original & extended) / len(original | extended) > 0.75
    assert len(unrelated & extended) / len(unrelated | extended) < 0.1


@pytest.mark.parametrize("threshold", [0.05, 0.5, 0.8, 1.0])
def test_length_pruning_has_no_false_negatives(spark, threshold):
    sets = [
        list(range(start, start + size))
        for size in (0, 1, 2, 4, 5, 8, 10, 16, 20, 25, 100)
        for start in (0, 1)
    ]
    pairs = list(combinations_with_replacement(sets, 2))
    actual_df = create_dataframe(
        spark, "one array<long>, other array<long>", pairs
    ).select(fingerprint_similarity("one", "other", threshold))
    exact_scores = [
        len({*left} & {*right}) / len({*left, *right}) if left or right else 1
        for left, right in pairs
    ]
    assert [value for (value,) in actual_df.collect()] == [
        value if value >= threshold else 0 for value in exact_scores
    ]


def test_clusters_match_brute_force_on_edge_case_rows_and_long_texts(spark):
    long_text = generate_text(rng, 50_000)
    corpus = dict(
        enumerate([*TEXTS, *TEXTS[:12], long_text, mutate(rng, long_text, 300)])
    )
    docs_df = documents(spark, [*corpus.items(), (20, corpus[20]), (None, corpus[20])])
    sets = {doc_id: compute_spot_signatures(text) for doc_id, text in corpus.items()}
    expected = find_connected_components(corpus, find_similar_pairs(sets, "0.7"))
    actual = index_by_key(
        match_fingerprints(add_conflicting_columns(docs_df, "class_id"), 0.7), "doc_id"
    )
    assert {
        doc_id: (row["n_signatures"], row["class_id"]) for doc_id, row in actual.items()
    } == {
        doc_id: (len(sets[doc_id]), class_id) for doc_id, class_id in expected.items()
    }


def test_handles_empty_input(spark):
    assert records(match_fingerprints(documents(spark, []))) == []
