"""Tests for deobfuscation and toxicity scoring. The insults and their obfuscated forms are synthetic."""

import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from civiclake.llm import deobfuscation, toxicity
from civiclake.llm.character_model import (
    SYMBOL_COUNT,
    CharacterModel,
    code_points,
    encode_ngrams,
    encode_symbols,
)
from civiclake.sources.tables import read_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    create_dataframe,
    add_conflicting_columns,
)
from tests.support import index_by_key, read_rows, records

INSULTS = ("idiot", "stupid", "loser", "worthless", "moron")
OBFUSCATED_INSULTS = {
    "1d10t": "idiot",
    "!D!0T": "idiot",
    "$tup1d": "stupid",
    "st*pid": "stupid",
    "l0$3r": "loser",
    "w0rthle$$": "worthless",
    "|\\/|()r()n": "moron",
    "i d i o t": "idiot",
    "s.t.u.p.i.d": "stupid",
    "l-o-s-e-r": "loser",
    "5 t u p 1 d": "stupid",
    "wort hless": "worthless",
    "stuuuuupid": "stupid",
    "iiddiioott": "idiot",
    "worthlessssss": "worthless",
    "m\N{CYRILLIC SMALL LETTER O}r\N{ZERO WIDTH SPACE}on": "moron",
    "ｌｏｓｅｒ": "loser",
}

rng = random.Random(1)
LABELS = [int(i % 5 == 0) for i in range(500)]
TEXTS = [
    " ".join(
        [
            generate_text(rng, 60),
            *rng.choices(INSULTS, k=3 * toxic),
            generate_text(rng, 20),
        ]
    )
    for toxic in LABELS
]
CHARACTER_MODEL = CharacterModel.from_counts(deobfuscation.count_clean_ngrams(TEXTS))


def test_character_model_is_normalized_and_vectorized_cost_matches_incremental():
    assert np.exp(-CHARACTER_MODEL.costs.reshape(-1, SYMBOL_COUNT)[1:]).sum(
        axis=1
    ) == pytest.approx(1, abs=1e-3)
    text = "the  loser, é1x 🙂 bareing"
    vectorized_cost = CHARACTER_MODEL.costs[
        encode_ngrams(encode_symbols(code_points(text)))
    ].sum()
    assert CHARACTER_MODEL.advance(0, text)[0] == pytest.approx(vectorized_cost)


def enumerate_decodings(text, position):
    if position == len(text):
        return [("", 0.0)]
    return [
        (decoded + suffix, arc_cost + suffix_cost)
        for width, decoded, arc_cost in deobfuscation.iter_lattice_arcs(text, position)
        for suffix, suffix_cost in enumerate_decodings(text, position + width)
    ]


@settings(max_examples=150, deadline=None, database=None, derandomize=True)
@given(
    st.text("lid", max_size=3),
    st.text("dioot10!|*(). ", min_size=1, max_size=5),
    st.text("ot ", max_size=3),
)
def test_viterbi_finds_minimum_cost_path(prefix, span, suffix):
    candidates = [
        (
            path_cost + CHARACTER_MODEL.advance(0, prefix + decoding + suffix)[0],
            decoding,
        )
        for decoding, path_cost in enumerate_decodings(prefix + span, len(prefix))
    ]
    actual = deobfuscation.best_reading(CHARACTER_MODEL, prefix, span, suffix)
    assert min(
        cost for cost, decoding in candidates if decoding == actual
    ) == pytest.approx(min(candidates)[0])


@pytest.mark.parametrize("disguise", OBFUSCATED_INSULTS)
def test_deobfuscate_restores_insults(disguise):
    texts = [disguise, f"The {disguise} was in."]
    assert deobfuscation.deobfuscate(CHARACTER_MODEL, texts) == [
        OBFUSCATED_INSULTS[disguise],
        f"the {OBFUSCATED_INSULTS[disguise]} was in.",
    ]


def decoded_whole(text):
    normalized = (
        deobfuscation._NormalizedBatch([text])
        .points.tobytes()
        .decode("utf-32-le")
        .strip("\n")
    )
    return deobfuscation.best_reading(CHARACTER_MODEL, "", normalized, "\n").replace(
        "\N{HAIR SPACE}", " "
    )


def test_split_words_repeated_letters_and_leetspeak_match_full_text_decoding():
    # The corruptions applied to these words are synthetic.
    words = [*INSULTS, *TEXTS[1].split()]
    splits = [(word[:i], word[i:]) for word in words for i in range(1, len(word) + 1)]
    corrupted = [
        head + extra + tail
        for head, tail in splits
        for extra in (" ", ". ", head[-1], f"{head[-1]} ")
    ]
    texts = [
        f"the {word} was in"
        for word in [*corrupted, "10532", "1984", "1|)107", "!|)!0+"]
    ]
    assert deobfuscation.deobfuscate(CHARACTER_MODEL, texts) == list(
        map(decoded_whole, texts)
    )
    assert deobfuscation.deobfuscate(CHARACTER_MODEL, ["1|)107", "8470"]) == [
        "idiot",
        "bato",
    ]


# Synthetic fragments of corrupted text.
FRAGMENTS = [
    *"mor on lo ser r o oo i d ing st 1 0 5 ! * . - , | ) / \\ é 🙂".split(),
    " ",
    " ",
    " ",
    "a\nb",
]


@settings(max_examples=500, deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=20).map("".join), max_size=4)
)
def test_span_decoding_matches_full_text_decoding(texts):
    assert deobfuscation.deobfuscate(CHARACTER_MODEL, texts) == list(
        map(decoded_whole, texts)
    )


def test_preserves_plain_text_numbers_and_punctuation():
    texts = [*TEXTS[:50], "", "it was 1984 | 3.14, the loser! (to) 5 + 1"]
    assert deobfuscation.deobfuscate(CHARACTER_MODEL, texts) == texts


@pytest.fixture(scope="module")
def model(spark):
    edge_case_labels = [(None, 1), (0, 0), (1, None), (2, 7), (9999, 1)]
    labels_df = create_dataframe(
        spark, "doc_id long, toxic int", [*enumerate(LABELS), *edge_case_labels]
    )
    docs_df = documents(spark, [*enumerate(TEXTS), (0, TEXTS[0]), (None, None)])
    return toxicity.fit_toxicity(
        add_conflicting_columns(docs_df, "toxic", "word"),
        add_conflicting_columns(labels_df, "text"),
    )


def test_character_model_counts_each_row_once(model):
    expected = CharacterModel.from_counts(
        deobfuscation.count_clean_ngrams([*TEXTS, TEXTS[0]])
    )
    assert np.array_equal(model.characters.costs, expected.costs)


def test_model_trained_on_plain_insults_detects_obfuscated_insults(model):
    obfuscated_texts = [
        f"{generate_text(rng, 40)} {insult} the {insult} {generate_text(rng, 10)}"
        for insult in OBFUSCATED_INSULTS
    ]
    assert model.score(obfuscated_texts).min() >= 0.5
    assert model.score([generate_text(rng, 80) for _ in range(200)]).max() < 0.5


def test_scores_edge_case_rows_and_long_text_without_truncation(spark, model):
    long_text = generate_text(rng, 400_000)
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, TEXTS[1]),
        (20, TEXTS[0]),
        (20, TEXTS[0]),
        (21, long_text),
    ]
    rows.append((22, f"{long_text} {' '.join(OBFUSCATED_INSULTS)}"))
    docs_df = add_conflicting_columns(documents(spark, rows), "score", "predicted")
    scored = records(toxicity.score_toxicity(docs_df, model))
    assert len(scored) == len(rows) and all(0 <= row["score"] <= 1 for row in scored)
    assert [row["doc_id"] for row in scored if row["predicted"]] == [20, 20, 22]
    non_toxic_df = toxicity.drop_toxic(docs_df, model)
    assert (non_toxic_df.columns, non_toxic_df.count()) == (
        docs_df.columns,
        len(rows) - 3,
    )


@pytest.mark.parametrize(
    "words, insults", [(1000, INSULTS[:1]), (5000, INSULTS[:2]), (20_000, INSULTS[:1])]
)
def test_flags_long_text_with_repeated_insults_but_not_longer_clean_text(
    model, words, insults
):
    local_rng = random.Random(words)
    passages = [
        f"{generate_text(local_rng, 59)} {insults[i % len(insults)]}"
        for i in range(words // 60)
    ]
    prefix_score, full_score, clean_score = model.score(
        [" ".join(passages[:4]), " ".join(passages), generate_text(local_rng, 100_000)]
    )
    assert full_score >= prefix_score >= 0.5 > clean_score


def test_deobfuscate_documents_returns_decoded_rows(spark, model):
    deobfuscated_df = deobfuscation.deobfuscate_documents(
        documents(spark, [(1, "L0SER"), (2, None)]), model.characters
    )
    assert deobfuscated_df.collect() == [(1, "loser"), (2, "")]


def test_model_fitted_on_empty_tables_predicts_non_toxic(spark):
    untrained_model = toxicity.fit_toxicity(
        documents(spark, []), create_dataframe(spark, "doc_id long, toxic int", [])
    )
    assert untrained_model.score(TEXTS[:5]).max() < 0.5
    assert records(toxicity.score_toxicity(documents(spark, []), untrained_model)) == []


def test_held_out_accuracy_on_plain_and_obfuscated_documents(spark, medium_dir):
    docs_df = read_table(spark, medium_dir, "documents")
    train_labels_df = toxicity.read_training_labels(spark, medium_dir)
    fitted_model = toxicity.fit_toxicity(docs_df, train_labels_df)
    train_labels_by_id = index_by_key(train_labels_df, "doc_id")
    docs_by_id = index_by_key(docs_df, "doc_id")
    held_out = [
        label
        for label in read_rows(medium_dir, "labels")
        if label["doc_id"] not in train_labels_by_id
    ]
    plain_texts = [docs_by_id[label["doc_id"]]["text"] for label in held_out]
    leet = str.maketrans("ioes", "103$")
    obfuscated_texts = [
        re.sub("|".join(INSULTS), lambda match: match[0].translate(leet), text)
        for text in plain_texts
    ]
    for texts in (plain_texts, obfuscated_texts):
        assert (
            np.mean(
                (fitted_model.score(texts) >= 0.5)
                == [label["toxic"] for label in held_out]
            )
            >= 0.97
        )
