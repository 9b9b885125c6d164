"""Tests for merge shuffle volume and file counts. Requests are synthetic, with random text to inflate row size."""

import random
from collections import Counter

from civiclake.jobs.history import open_store, upsert
from civiclake.operators.sieve import KeyFilter
from civiclake.sources import buckets
from tests.events import watching
from tests.support import records
from tests.tables import make_silver_request


def test_key_filter_has_no_false_negatives_and_preserves_rows(either_spark):
    df = either_spark.range(500).selectExpr("nullif(id, 0) AS id")
    candidates, unmatched = KeyFilter(df.filter("id IS NULL OR id < 20")).split(df)
    candidates, unmatched = (
        [row.id for row in split_df.collect()] for split_df in (candidates, unmatched)
    )
    assert {None, *range(1, 20)} <= set(candidates) and len(candidates) < 250
    assert Counter(candidates + unmatched) == Counter([None, *range(1, 500)])


def test_upsert_avoids_shuffling_untouched_requests(spark, frame, tmp_path):
    rng = random.Random(0)
    stored = [
        make_silver_request(i, subcategory=rng.randbytes(1000).hex())
        for i in range(500)
    ]
    store = open_store(frame("stored_requests", stored), str(tmp_path / "store"))
    with watching(spark, tmp_path / "events") as metrics:
        merged = records(
            upsert(
                store,
                frame(
                    "stored_requests",
                    [stored[0], make_silver_request(1), make_silver_request(600)],
                ),
            )
        )
    assert Counter(row["merge_action"] for row in merged) == {
        "untouched": 498,
        "kept": 1,
        "updated": 1,
        "inserted": 1,
    }
    assert metrics.shuffled_bytes < 200_000


def test_upserts_respect_max_files_per_bucket(frame, tmp_path, monkeypatch):
    monkeypatch.setattr(buckets, "MAX_FILES_PER_BUCKET", 1)
    store = open_store(
        frame("stored_requests", [make_silver_request(0)]), str(tmp_path)
    )
    for i in (1, 2):
        upsert(store, frame("stored_requests", [make_silver_request(i)]))
    assert (store.read_latest().count(), len(store.read_latest().inputFiles())) == (
        3,
        1,
    )
