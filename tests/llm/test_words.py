"""Tests for word hashing, text chunking and token encoding against plain Python and the reference tokenizer."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from civiclake.llm import encoding
from civiclake.llm.documents import bounded_sample
from civiclake.llm.tasks import chunk_slices
from civiclake.llm.words import hash_words
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    encoder,
    split_words,
    token_ids,
    get_tokenizer_path,
)
from tests.support import index_by_key

EDGE_CASE_TEXT_STRATEGY = st.text(
    "ab'sé漢🙂1!\x00  \n\t\x1c\x85\N{NO-BREAK SPACE}\N{EM SPACE}\N{IDEOGRAPHIC SPACE}",
    max_size=60,
)
property_test_settings = settings(
    max_examples=200, deadline=None, database=None, derandomize=True
)


@property_test_settings
@given(st.lists(EDGE_CASE_TEXT_STRATEGY, max_size=5), st.integers(1, 4))
def test_ngram_hashes_are_equal_iff_ngrams_are_equal(texts, size):
    words_per_text = [split_words(text) for text in texts]
    expected = [
        (text_index, tuple(words[i : i + size]))
        for text_index, words in enumerate(words_per_text)
        for i in range(len(words) - size + 1)
    ]
    actual = hash_words([text.encode() for text in texts]).ngrams(size)
    ngrams = [ngram for _, ngram in expected]
    assert actual.owners.tolist() == [text_index for text_index, _ in expected]
    assert (
        len(set(ngrams))
        == len(set(actual.values))
        == len(set(zip(ngrams, actual.values)))
    )


def test_word_hash_depends_on_every_byte_at_any_length():
    words = {b"a" * size for size in range(1, 50)} | {
        b"a" * offset + b"b" + b"a" * (45 - offset) for offset in range(46)
    }
    assert len(set(hash_words([b" ".join(words)]).values)) == len(words)


def test_chunks_cover_all_texts_in_order():
    texts = pa.array(["aaa", "", "a" * 50, "aaaa", "aaaa", "aaaa"])
    assert [texts[row_slice].to_pylist() for row_slice in chunk_slices(texts, 10)] == [
        ["aaa", ""],
        ["a" * 50, "aaaa"],
        ["aaaa", "aaaa"],
    ]


def assert_matches_full_text_encoding(texts):
    encoded = encoder().encode([text.encode() for text in texts])
    actual_ids = [
        encoded.ids[start:end]
        for start, end in zip(encoded.text_ids, encoded.text_ids[1:])
    ]
    assert list(map(np.ndarray.tolist, actual_ids)) == list(map(token_ids, texts))
    assert list(map(encoder().decode, actual_ids)) == texts


@property_test_settings
@given(st.lists(EDGE_CASE_TEXT_STRATEGY | st.text(max_size=30), max_size=4))
def test_per_word_encoding_matches_tokenizer_ids(texts):
    assert_matches_full_text_encoding(texts)


def test_bpe_libraries_agree_on_character_classes():
    assert_matches_full_text_encoding(
        [f"a{c}'s 1{c}'s !{c}'s  {c}{c} " for c in map(chr, range(0x600))]
    )


def test_edge_case_texts_match_full_text_encoding():
    assert_matches_full_text_encoding(
        [*EDGE_CASE_TEXTS[1:], " ".join(EDGE_CASE_TEXTS[1:])]
    )


def test_rejects_tokenizer_incompatible_with_splitting_on_spaces():
    with pytest.raises(ValueError, match="byte-level"):
        encoding.Encoder(
            get_tokenizer_path()
            .with_name("word_bpe_49k.json")
            .read_text(encoding="utf-8")
        )


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    id_dfs = (
        spark.range(5000, numPartitions=num_partitions).toDF("doc_id")
        for num_partitions in (1, 7)
    )
    first, second = (
        set(index_by_key(bounded_sample(df, 40), "doc_id")) for df in id_dfs
    )
    assert first == second and len(first) == 40
