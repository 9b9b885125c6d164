"""Test that batched shuffles deliver every token exactly once, with both direct and two-stage routing."""

import pyarrow as pa
import pytest

from civiclake.llm import parcels
from civiclake.llm.parcels import PARCEL_SCHEMA, Route
from civiclake.llm.tasks import prepare_executors

SLOTS, TASKS, IDS = 110, 4, range(-2000, 2000)


@pytest.mark.parametrize(
    ("max_direct_slots", "parcels_per_task"), [(SLOTS, SLOTS), (SLOTS - 1, 11)]
)
def test_shuffle_colocates_tokens_by_key_and_two_stage_routing_emits_fewer_batches(
    spark, monkeypatch, max_direct_slots, parcels_per_task
):
    monkeypatch.setattr(parcels, "MAX_DIRECT_SLOTS", max_direct_slots)
    route = Route.over(SLOTS, 3, lambda _, tokens: tokens)

    def send(batches):
        doc_ids = pa.Table.from_batches(batches)["id"].to_numpy()
        yield route.send(doc_ids, abs(7 * doc_ids).astype("uint64"))

    def collect_pairs(doc_ids, tokens):
        return pa.table(
            {"pairs": [sorted(map(list, zip(doc_ids.tolist(), tokens.tolist())))]}
        )

    prepare_executors(spark)
    batches_df = spark.range(IDS.start, IDS.stop, numPartitions=TASKS).mapInArrow(
        send, PARCEL_SCHEMA
    )
    actual = (
        route.receive(batches_df, collect_pairs, "pairs array<array<long>>")
        .toArrow()["pairs"]
        .to_pylist()
    )
    expected = [
        [[n, abs(7 * n)] for n in IDS if abs(7 * n) % SLOTS == bucket]
        for bucket in range(SLOTS)
    ]
    assert sorted(actual) == sorted(expected)
    assert batches_df.count() == TASKS * parcels_per_task
