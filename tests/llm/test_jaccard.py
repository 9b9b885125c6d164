"""Test the Jaccard similarity join against a brute-force reference."""

import random
from fractions import Fraction

import pytest

from civiclake.llm import jaccard, parcels, set_join, set_ordering
from civiclake.llm.set_ordering import TOKEN_BITS
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    mutate,
    generate_text,
    find_similar_pairs,
    find_connected_components,
    split_words,
    add_conflicting_columns,
)
from tests.support import assert_same_rows, index_by_key, records, run_definition


def build_shingles(text, size):
    words = [word.encode().lower() for word in split_words(text)]
    return frozenset(
        tuple(words[start : start + size])
        for start in range(max(len(words) - size + 1, bool(words)))
    )


def generate_numbered_words(prefix, count):
    return " ".join(f"{prefix}{number}" for number in range(count))


def generate_near_duplicate_corpus() -> dict[int, str | None]:
    """Generate near-threshold clusters, chained edits, a large cluster with outliers, boilerplate and duplicates."""
    rng = random.Random(3)
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, "ONE", "one two", "É a", "é a"]
    for size in (6, 12, 25, 60, 140):
        texts += [
            mutate(rng, base, rng.randint(0, 1 + size // 30))
            for base in [generate_text(rng, size)] * 12
        ]
    chain_text, cluster_base, boilerplate = (
        generate_text(rng, 90),
        generate_text(rng, 120),
        generate_text(rng, 100),
    )
    texts += [chain_text := mutate(rng, chain_text, 1) for _ in range(25)]
    texts += [
        mutate(rng, cluster_base, rng.choice([1, 1, 2, 4, 5])) for _ in range(280)
    ]
    texts += [
        f"{boilerplate} {generate_text(rng, rng.randint(8, 20))}" for _ in range(40)
    ] + [generate_text(rng, 30)] * 150
    long_text = generate_text(rng, 60_000)
    texts += [long_text, mutate(rng, long_text, 500), long_text[:200_000]]
    rng.shuffle(texts)
    # Sharing 17 of 20 shingles meets the 85% threshold exactly; sharing 16 falls below it.
    boundary_docs = {
        -(2**63): generate_numbered_words("t", 23),
        2**63 - 1: generate_numbered_words("t", 20),
        -5: generate_numbered_words("u", 23),
        -6: generate_numbered_words("u", 19),
    }
    return dict(enumerate(texts)) | boundary_docs


CORPUS = generate_near_duplicate_corpus()
SHINGLE_SETS = {doc_id: build_shingles(text, 4) for doc_id, text in CORPUS.items()}
EXPECTED_PAIRS = find_similar_pairs(SHINGLE_SETS, "0.85")


@pytest.mark.parametrize("threshold", ["0.3", "0.5", "0.8", "0.85", "1"])
def test_similar_sets_share_a_join_key_with_sufficient_overlap_bound(threshold):
    rng = random.Random(4)
    min_similarity = Fraction(threshold)
    for _ in range(1500):
        union_size, levels = rng.randint(1, 150), rng.choice(
            [(1,), (5,), (9,), (1, 5, 9)]
        )
        tokens = [
            rng.choice(levels) << TOKEN_BITS | rng.getrandbits(TOKEN_BITS)
            for _ in range(union_size)
        ]
        if rng.random() < 0.5:
            # Worst case for prefix filtering: all shared tokens sort last.
            tokens.sort(reverse=True)
        overlap = set_ordering.min_overlap(union_size, min_similarity)
        split_index = rng.randint(overlap, union_size)
        sets = tokens[:split_index], tokens[:overlap] + tokens[split_index:]
        left, right = (
            jaccard.combination_prefix(sorted(members), len(members), min_similarity)
            for members in sets
        )
        assert any(
            min(left[key], right[key]) >= overlap for key in left.keys() & right.keys()
        )


def test_only_rare_tokens_become_single_token_join_keys():
    rng = random.Random(5)
    rare, frequent = (
        sorted(level << TOKEN_BITS | rng.getrandbits(50) for _ in range(200))
        for level in (1, 9)
    )
    assert list(jaccard.combination_prefix(rare, 200, Fraction(4, 5))) == rare[:41]
    composite_keys = jaccard.combination_prefix(frequent, 200, Fraction(4, 5))
    assert composite_keys.keys().isdisjoint(frequent) and len(composite_keys) < 10 * 41


@pytest.fixture(scope="module")
def join(spark):
    """Yield a join with limits low enough to force frequent-token salting, a two-stage shuffle and hot-key tiling."""
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(set_ordering, "_SPREAD_FREQUENCY", 100)
        patch.setattr(parcels, "MAX_DIRECT_SLOTS", 16)
        patch.setattr(set_join, "_TILE_SETS", 7)
        yield jaccard.shingle_join(
            add_conflicting_columns(documents(spark, CORPUS.items()), "size", "set_id"),
            4,
            0.85,
        )


def test_components_match_brute_force(join):
    expected = find_connected_components(CORPUS, EXPECTED_PAIRS)
    assert (expected[2**63 - 1], expected[-5]) == (-(2**63), -5)
    actual = index_by_key(join.components(), "doc_id")
    assert {
        doc_id: (row["size"], row["component_id"]) for doc_id, row in actual.items()
    } == {
        doc_id: (len(SHINGLE_SETS[doc_id]), component)
        for doc_id, component in expected.items()
    }


def test_links_match_similar_pairs_of_deduplicated_sets(join):
    canonical_ids = set(
        {
            SHINGLE_SETS[doc_id]: doc_id
            for doc_id in sorted(SHINGLE_SETS, reverse=True)
        }.values()
    )
    actual = {
        pair: row["similarity"]
        for pair, row in index_by_key(join.links(), "set_id", "other_id").items()
    }
    assert actual == {
        pair: similarity
        for pair, similarity in EXPECTED_PAIRS.items()
        if canonical_ids.issuperset(pair)
    }


def test_deduplication_keeps_one_row_per_component_and_preserves_columns(spark):
    text_a = generate_numbered_words("a", 50)
    text_b = generate_numbered_words("b", 50)
    rows = [
        (3, text_a),
        (3, text_a),
        (2, f"{text_a} more"),
        (4, text_b),
        (4, "zzz"),
        (5, text_b),
    ]
    rows += [(None, "x"), (6, None), (7, "")]
    deduped_df = jaccard.drop_near_duplicates(
        add_conflicting_columns(documents(spark, rows), "component_id", "row", "a.b")
    )
    expected = [(2, f"{text_a} more"), (4, text_b), (6, None), (7, "")]
    assert sorted(deduped_df.collect()) == [(*row, *["clash"] * 3) for row in expected]


def test_handles_empty_input_and_rejects_invalid_threshold(spark):
    assert records(jaccard.jaccard_components(documents(spark, []))) == []
    with pytest.raises(ValueError, match="threshold"):
        jaccard.jaccard_components(documents(spark, []), threshold=0)


def test_corpus_components_match_reference_sql(spark, medium_dir):
    expected = run_definition("near_duplicate_components", medium_dir)
    assert_same_rows(jaccard.near_duplicate_components(spark, medium_dir), expected)
