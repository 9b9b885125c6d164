"""Tests for the data volume read by each streaming task. All requests are synthetic."""

from functools import partial

from civiclake.sources import folders
from civiclake.streaming import upserts
from civiclake.streaming.replay import replay
from civiclake.streaming.sinks import for_each_batch
from tests.events import watching
from tests.tables import raw_request


def test_large_replay_file_has_multiple_row_groups(spark):
    df = spark.range(200_000, numPartitions=1).selectExpr(
        "sha2(string(id), 256) AS request_id",
        "TIMESTAMP_NTZ '2024-03-01 00:00:00' AS received_at",
    )
    out_dir = replay(
        df, partial(for_each_batch, write=lambda batch_df, batch_id: None), batches=1
    )
    (file,) = spark.read.parquet(f"{out_dir.removesuffix('/out')}/inbox/0").inputFiles()
    assert folders.count_row_groups(spark, file) > 1


def test_silver_stream_does_not_cache_micro_batches(spark, frame, offices, tmp_path):
    raw_df = frame("raw_requests", [raw_request(1), raw_request(2, channel=" Fax ")])
    with watching(spark, tmp_path / "events") as activity:
        out_dir = replay(
            raw_df, partial(upserts.maintain_silver, offices=offices), batches=1
        )
    assert activity.plans and not any(
        "InMemoryRelation" in plan for plan in activity.plans
    )
    assert [
        row.channel for row in upserts.quarantine(spark, out_dir).read_all().collect()
    ] == [" Fax "]
