"""Round-trip tests for chat formatting. All conversations are synthetic."""

import random
from collections import defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from civiclake.llm import chat_template
from civiclake.llm.chat import ChatFormat, format_conversations, decode_conversations
from civiclake.llm.chat_template import Turn
from civiclake.llm.chat_trees import Path, build_sequences
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    encoder,
    generate_text,
    create_dataframe,
    token_ids,
    add_conflicting_columns,
)
from tests.support import records

TURN_SCHEMA = "conv_id long, turn long, role string, text string"
FRAGMENTS = ["#", "### ", "\\", "h", "e", "c", ": ", "</turn>", "</tu", "rn>", "\n"]
ADVERSARIAL_TEXT = st.lists(st.sampled_from(FRAGMENTS)).map("".join)


def tokenize_turns(turns):
    return [
        token
        for turn in turns
        for piece in chat_template.render_turn(turn)
        for token in token_ids(piece)
    ]


def generate_branching_conversations(count) -> dict[int, list[Turn]]:
    rng = random.Random(8)
    system = Turn("system", "Answer briefly.")
    roles = "user", "assistant"
    return {
        conv_id: [
            system,
            *(
                Turn(roles[n % 2], rng.choice(["yes", "no", "why?"]))
                for n in range(rng.randint(0, 4))
            ),
        ]
        for conv_id in range(count)
    }


def conversations_to_rows(conversations):
    return [
        (conv_id, 10 * n, *turn)
        for conv_id, turns in conversations.items()
        for n, turn in enumerate(turns)
    ]


def read_turns(sequences_df, chat_format=ChatFormat()):
    turns_by_conv_id = defaultdict(list)
    for row in sorted(
        records(decode_conversations(sequences_df, chat_format)),
        key=lambda row: row["part"],
    ):
        turns = [Turn(**turn) for turn in row["turns"]]
        assert row["loss_text"] == "".join(
            turn.text for turn in turns if turn.role == "assistant"
        )
        turns_by_conv_id[row["conv_id"]] += turns
    return turns_by_conv_id


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(st.lists(st.builds(Turn, ADVERSARIAL_TEXT, ADVERSARIAL_TEXT), max_size=3))
def test_role_and_text_cannot_inject_turn_delimiters(turns):
    formatted = "".join(
        piece for turn in turns for piece in chat_template.render_turn(turn)
    )
    assert chat_template.parse_conversation(formatted) == turns
    assert formatted.count("###") == formatted.count("</turn>") == len(turns)


@pytest.mark.parametrize("max_tokens", [5, 120, 100_000])
def test_tokens_attend_to_exactly_their_own_conversation(max_tokens):
    conversations = generate_branching_conversations(60)
    paths = [Path(tuple(turns), conv_id, 0) for conv_id, turns in conversations.items()]
    for sequence in build_sequences(paths, encoder(), max_tokens, ["assistant"]):
        packed_convs = [
            conversations.pop(path["conv_id"]) for path in sequence["conversations"]
        ]
        for path, turns in zip(sequence["conversations"], packed_convs):
            last = sequence["segments"][path["last_segment"]]
            attended = [
                i
                for span in [*last["ancestors"], (last["start"], last["end"])]
                for i in range(*span)
            ]
            assert sequence["input_ids"][attended].tolist() == tokenize_turns(turns)
            assert sequence["position_ids"][attended].tolist() == list(
                range(len(attended))
            )
        prefixes = {
            tuple(turns[: depth + 1])
            for turns in packed_convs
            for depth in range(len(turns))
        }
        assert sequence["input_ids"].tolist() == tokenize_turns(
            prefix[-1] for prefix in sorted(prefixes)
        )
        assert sum(segment["uses"] for segment in sequence["segments"]) == sum(
            map(len, packed_convs)
        )
        assert len(sequence["input_ids"]) <= max(
            max_tokens, *(len(tokenize_turns(turns)) for turns in packed_convs)
        )
    assert not conversations


def test_edge_case_rows_round_trip(spark):
    texts = [*EDGE_CASE_TEXTS, generate_text(random.Random(9), 100_000)]
    rows = [(1, n, "assistant", text) for n, text in enumerate(texts)] + [
        (None, 0, "user", "nobody's")
    ]
    rows += [
        (2, None, "user", "last"),
        *((2, 5, "user", text) for text in "baa"),
        (2, -1, None, "x"),
    ]
    turns_df = add_conflicting_columns(
        create_dataframe(spark, TURN_SCHEMA, rows), "part", "shard"
    )
    assert read_turns(format_conversations(turns_df)) == {
        1: [("assistant", text or "") for text in texts],
        2: [("", "x"), ("user", "a"), ("user", "a"), ("user", "b"), ("user", "last")],
    }


def test_splits_shared_prefixes_duplicates_and_long_conversations_regardless_of_row_order(
    spark,
):
    conversations = generate_branching_conversations(100)
    conversations |= {
        conv_id: [Turn("user", "same"), Turn("assistant", "again")]
        for conv_id in range(100, 250)
    }
    conversations[250] = [Turn("user", str(number)) for number in range(200)]
    rows = conversations_to_rows(conversations)
    chat_format = ChatFormat(max_turns=16, shard_bytes=8000)
    result, reversed_result = (
        format_conversations(
            create_dataframe(spark, TURN_SCHEMA, input_rows), chat_format
        ).toArrow()
        for input_rows in (rows, rows[::-1])
    )
    assert sorted(map(str, records(result))) == sorted(
        map(str, records(reversed_result))
    )
    assert read_turns(spark.createDataFrame(result), chat_format) == conversations
    assert max(len(row["conversations"]) for row in records(result)) < 50
    assert max(len(row["segments"]) for row in records(result)) < 150
    assert sum(len(row["segments"]) for row in records(result)) < len(rows) / 2


def test_splits_conversation_evenly_when_all_turn_numbers_are_equal(spark):
    turns = [Turn("user", text) for text in "a" * 25 + "b" * 20]
    chat_format = ChatFormat(max_turns=10)
    rows = [(1, 0, *turn) for turn in reversed(turns)]
    actual = records(
        decode_conversations(
            format_conversations(
                create_dataframe(spark, TURN_SCHEMA, rows), chat_format
            ),
            chat_format,
        )
    )
    assert {row["part"]: [Turn(**turn) for turn in row["turns"]] for row in actual} == {
        part: turns[10 * part : 10 * part + 10] for part in range(5)
    }


def test_later_parts_continue_position_ids_and_attend_to_all_earlier_parts(
    either_spark,
):
    # Synthetic turns: identical later parts follow different system prompts, two of which have the same token count.
    user_turns = [Turn("user", f"question {number}") for number in range(10)]
    prompts = "Be kind.", "Be short.", "Answer at great length, please."
    conversations = {
        conv_id: [Turn("system", text), *user_turns]
        for conv_id, text in enumerate(prompts)
    } | {3: user_turns[3:7]}
    sequences_df = format_conversations(
        create_dataframe(
            either_spark, TURN_SCHEMA, conversations_to_rows(conversations)
        ),
        ChatFormat(max_turns=4),
    )
    paths = [
        (path, sequence)
        for sequence in records(sequences_df)
        for path in sequence["conversations"]
    ]
    tokens_by_conv_id = defaultdict(list)
    for path, sequence in sorted(paths, key=lambda pair: pair[0]["part"]):
        context, last = (
            tokens_by_conv_id[path["conv_id"]],
            sequence["segments"][path["last_segment"]],
        )
        attended = [
            i
            for span in [*last["ancestors"], last]
            for i in range(span["start"], span["end"])
        ]
        assert [sequence["position_ids"][i] for i in attended if i >= 0] == list(
            range(len(context), len(attended))
        )
        assert path["part"] == 0 or len(sequence["conversations"]) == 1
        tokens_by_conv_id[path["conv_id"]] = [
            (context if i < 0 else sequence["input_ids"])[i] for i in attended
        ]
    assert tokens_by_conv_id == {
        conv_id: tokenize_turns(turns) for conv_id, turns in conversations.items()
    }


def test_handles_empty_input(spark):
    assert (
        read_turns(format_conversations(create_dataframe(spark, TURN_SCHEMA, []))) == {}
    )
