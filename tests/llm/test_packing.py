"""Test packing plans against brute force and known bounds, and check that packed sequences round-trip exactly."""

import math
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from civiclake.llm import packing, packing_plan
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    create_dataframe,
    token_ids,
    add_conflicting_columns,
)
from tests.support import index_by_key, read_rows, records


def build_length_histogram(capacity, counts):
    demand = np.zeros(capacity + 1, np.int64)
    demand[list(counts)] = list(counts.values())
    return demand


def assert_packed_contiguously(placements, capacity):
    sequence_lengths = Counter()
    for piece in sorted(placements, key=lambda piece: piece["offset"]):
        assert piece["offset"] == sequence_lengths[piece["sequence_id"]]
        sequence_lengths[piece["sequence_id"]] += piece["length"]
    assert max(sequence_lengths.values()) <= capacity and set(sequence_lengths) == set(
        range(len(sequence_lengths))
    )
    return len(sequence_lengths)


def test_knapsack_finds_max_value_configuration_as_prices_decrease():
    rng = np.random.default_rng(11)
    for _ in range(100):
        size = rng.integers(2, 70)
        prices = (
            np.arange(size)
            * rng.uniform(rng.choice([0, 0.95]), 1, size)
            * (rng.random(size) < 0.5)
        )
        knapsack = packing_plan.Knapsack(prices)
        for _ in range(5):
            max_values, configuration = [0.0], list(knapsack.dearest())
            for capacity in range(1, size):
                max_values.append(
                    max(
                        prices[length] + max_values[capacity - length]
                        for length in range(1, capacity + 1)
                    )
                )
            assert sum(configuration) < size
            assert prices[configuration].sum() == pytest.approx(
                max_values[-1], rel=packing_plan.PRICING_TOLERANCE
            )
            prices[configuration] *= rng.choice([0, 0.9])


def test_linear_program_beats_best_fit_on_adversarial_input():
    # The optimum is 6,000 sequences of 51 + 26 + 23 and 3,000 sequences of 27 + 27 + 23 + 23.
    demand = build_length_histogram(100, {51: 6000, 27: 6000, 26: 6000, 23: 12_000})
    assert packing_plan.round_uses([], demand).total() == 11_000
    assert packing_plan.plan_packing(demand).total() <= 9000 * 1.02


@pytest.mark.parametrize("scale", [1, 50, 10**9])
def test_plan_meets_demand_exactly_with_near_optimal_sequence_count(scale):
    demand = np.random.default_rng(12).poisson(3 * np.exp(-np.arange(129) / 50)) * scale
    demand[0] = 0
    plan = packing_plan.plan_packing(demand)
    packed_counts = np.zeros_like(demand)
    for configuration, num_sequences in plan.items():
        assert sum(configuration) <= 128
        np.add.at(packed_counts, list(configuration), num_sequences)
    assert packed_counts.tolist() == demand.tolist()
    assert plan.total() <= math.ceil(demand @ np.arange(129) / 128 * 1.001) + 1


def test_documents_round_trip_through_packed_sequences(spark):
    rng = random.Random(13)
    texts = [
        *EDGE_CASE_TEXTS,
        *(" a" * count for count in (62, 63, 64, 127)),
        generate_text(rng, 30_000),
    ]
    texts += [generate_text(rng, rng.randint(1, 30)) for _ in range(100)] + [
        "a copy"
    ] * 100
    pieces_df = packing.tokenize_and_split(
        add_conflicting_columns(documents(spark, enumerate(texts)), "length", "ids"), 64
    )
    placements_df = packing.pack_pieces(
        add_conflicting_columns(pieces_df, "offset", "lane", "row", "count"), 64
    )
    sequences = index_by_key(packing.assemble_sequences(placements_df), "sequence_id")
    assert assert_packed_contiguously(records(placements_df), 64) == len(sequences)
    actual = defaultdict(list)
    for (doc_id, piece_index), piece in sorted(
        index_by_key(placements_df, "doc_id", "piece").items()
    ):
        assert piece["start"] == len(actual[doc_id]) and (
            piece_index == 0 or piece["length"] == 64
        )
        ids = np.frombuffer(sequences[piece["sequence_id"]]["ids"], "<u4")
        actual[doc_id] += ids[
            piece["offset"] : piece["offset"] + piece["length"]
        ].tolist()
    assert actual == {
        doc_id: [*token_ids(text), 0] for doc_id, text in enumerate(texts)
    }


def test_packs_rows_with_null_and_duplicate_ids(spark):
    placements = records(
        packing.packing_manifest(
            documents(spark, [(1, "a b"), (1, "a b"), (None, "a")]), 8
        )
    )
    assert (len(placements), assert_packed_contiguously(placements, 8)) == (3, 1)


def test_handles_empty_input_and_rejects_invalid_lengths(spark):
    assert records(packing.packing_manifest(documents(spark, []))) == []
    pieces_df = create_dataframe(
        spark,
        "doc_id long, piece int, length long",
        [(1, 0, 0), (2, 0, 9), (3, 0, None), (4, 0, 8)],
    )
    with pytest.raises(ValueError, match="3 pieces"):
        packing.pack_pieces(pieces_df, 8)


def test_corpus_packing_is_near_optimal_with_correct_checksums(spark, small_dir):
    tokens_by_doc_id = {
        row["doc_id"]: [*token_ids(row["text"]), 0]
        for row in read_rows(small_dir, "documents")
    }
    placements = records(packing.packed_pieces(spark, small_dir))
    for piece in placements:
        piece_tokens = tokens_by_doc_id[piece["doc_id"]][
            piece["start"] : piece["start"] + piece["length"]
        ]
        assert piece["ids_crc32"] == zlib.crc32(np.array(piece_tokens, "<u4"))
    total_tokens = sum(map(len, tokens_by_doc_id.values()))
    assert sum(piece["length"] for piece in placements) == total_tokens
    assert (
        assert_packed_contiguously(placements, 2048)
        <= math.ceil(total_tokens / 2048) + 1
    )
