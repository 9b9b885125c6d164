"""Test incremental token counts against re-encoding the full edited text."""

import random

import pytest

from civiclake.llm import token_tree
from civiclake.llm.token_counts import apply_edits, index_documents
from civiclake.llm.token_tree import TokenTree, compute_word_offsets
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    encoder,
    generate_text,
    create_dataframe,
    token_ids,
    add_conflicting_columns,
)
from tests.support import index_by_key, records

EDIT_SCHEMA = "doc_id long, step int, start long, length long, replacement string"
FRAGMENTS = [
    " ",
    " ",
    " ",
    "\n",
    "the",
    "re",
    "'s",
    "'",
    "1",
    "!",
    "é",
    "漢",
    "🙂",
    "\N{NO-BREAK SPACE}",
]


def build_token_tree(text):
    return TokenTree.from_marks(text, *compute_word_offsets(encoder(), [text]))


def apply_edit(tree, *edit):
    dirty_leaves, region = tree.splice(*edit)
    tree.recount(dirty_leaves, *compute_word_offsets(encoder(), [region]))
    return region


@pytest.mark.parametrize("leaf_words", [1, 3, 16])
def test_counts_stay_exact_under_random_edits(monkeypatch, leaf_words):
    monkeypatch.setattr(token_tree, "LEAF_WORDS", leaf_words)
    monkeypatch.setattr(token_tree, "_MAX_LEAF_WORDS", 2 * leaf_words)
    rng = random.Random(leaf_words)

    def sample_text(*counts):
        return "".join(rng.choices(FRAGMENTS, k=rng.choice(counts)))

    for _ in range(60):
        tree = build_token_tree(text := sample_text(0, 5, 120))
        for _ in range(25):
            start = rng.randint(0, len(text) + 1)
            length = rng.choice([0, 1, 1, 2, 30])
            replacement = sample_text(0, 1, 1, 2, 40)
            apply_edit(tree, start, length, replacement)
            text = text[:start] + replacement + text[start + length :]
            assert (tree.text, tree.n_tokens) == (text, len(token_ids(text)))


def test_edit_to_long_text_reencodes_only_affected_region():
    tree = build_token_tree(generate_text(random.Random(10), 100_000))
    assert len(apply_edit(tree, 250_000, 7, "new words")) < 300
    assert tree.n_tokens == len(token_ids(tree.text))


def test_deserialization_rejects_mismatched_text():
    with pytest.raises(ValueError, match="another text"):
        TokenTree.from_bytes("longer text", build_token_tree("text").sums.tobytes())


def test_persisted_index_handles_repeated_batches_of_edge_case_edits(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, "one two three"),
        (20, "zzz"),
        (21, "busy"),
        (None, "nobody's"),
    ]
    index_documents(
        add_conflicting_columns(documents(session, rows), "tree", "n_tokens")
    ).write.parquet(str(tmp_path / "index"))
    edit_rows = [
        *[
            (0, 0, 99, 5, "from nothing"),
            (3, 0, -2, 3, None),
            (3, 1, None, 1, "ignored"),
            (99, 0, 0, 0, "unknown"),
        ],
        *[
            (20, 2, 0, None, "B"),
            (20, 2, 0, None, "A"),
            (20, None, 3, 4, ""),
            (None, 0, 0, 0, "unknown"),
        ],
        *[(21, 0, 4, -1, " again")] * 100,
    ]
    edits_df = add_conflicting_columns(
        create_dataframe(session, EDIT_SCHEMA, edit_rows), "text", "tree"
    )
    edited_df = apply_edits(session.read.parquet(str(tmp_path / "index")), edits_df)
    before = {doc_id: text or "" for doc_id, text in enumerate(EDGE_CASE_TEXTS)} | {
        20: "one two three",
        21: "busy",
    }
    after = before | {
        0: "from nothing",
        3: "ne",
        20: "BAone three",
        21: "busy" + " again" * 100,
    }
    actual = index_by_key(edited_df, "doc_id")
    assert {
        key: (row["text"], row["n_tokens_before"], row["n_tokens"])
        for key, row in actual.items()
    } == {
        key: (text, len(token_ids(before[key])), len(token_ids(text)))
        for key, text in after.items()
    }
    assert (
        actual[21]["n_edits"],
        actual[4]["n_edits"],
        actual[4]["reencoded_chars"],
    ) == (100, 0, 0)
    assert all(
        row["n_tokens"] == len(token_ids(row["text"]))
        for row in records(apply_edits(edited_df, edits_df))
    )


def test_handles_empty_inputs(spark):
    empty_edits_df = create_dataframe(spark, EDIT_SCHEMA, [])
    assert (
        records(apply_edits(index_documents(documents(spark, [])), empty_edits_df))
        == []
    )
    assert (
        apply_edits(
            index_documents(documents(spark, [(1, "two words")])), empty_edits_df
        )
        .first()
        .n_tokens
        == 2
    )
