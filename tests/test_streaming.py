"""Tests for streaming jobs across micro-batch boundaries, crashes and restarts."""

from concurrent.futures import ThreadPoolExecutor
from datetime import timedelta
from functools import partial
from inspect import signature
from itertools import pairwise
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from civiclake.inputs import load_offices
from civiclake.jobs.bronze import BronzeTable
from civiclake.jobs.gold import run_gold
from civiclake.sources.batches import BatchStore
from civiclake.sources.buckets import KEY_RANGE_SIZE
from civiclake.sources.upserts import UpsertTable
from civiclake.streaming import counters, ingest, lifecycle, upserts
from tests.support import assert_same_rows, index_by_key, records, stop
from tests.tables import (
    OFFICES,
    START_TIME,
    make_arrow_table,
    csv_text,
    make_delivery,
    raw_request,
    write_tables,
)


class MicroBatchRunner:
    """Sends micro-batches to a streaming job, restarting the query for each batch."""

    def __init__(self, frame, base_dir, monkeypatch, job, table_name="raw_requests"):
        self.out_dir = str(base_dir / "out")
        self._inbox = base_dir / "inbox"
        self._table = table_name
        self._crash_after = None
        self._inbox.mkdir()
        original_write = BatchStore.write

        def write_with_fault_injection(store, *args):
            result = original_write(store, *args)
            return stop() if store.path.endswith(f"/{self._crash_after}") else result

        monkeypatch.setattr(BatchStore, "write", write_with_fault_injection)
        empty_df = frame(table_name, [])
        stream_df = empty_df.sparkSession.readStream.schema(empty_df.schema).parquet(
            str(self._inbox)
        )
        self._writer = job(stream_df, self.out_dir).trigger(availableNow=True)

    def send(self, *rows, crash_after=None):
        """Process a micro-batch. If ``crash_after`` is set, fail after writing that output, then retry."""
        batch_id = len(list(self._inbox.iterdir()))
        pq.write_table(
            make_arrow_table(self._table, list(rows)),
            self._inbox / f"{batch_id}.parquet",
        )
        self._crash_after = crash_after
        if crash_after:
            with pytest.raises(StreamingQueryException, match="stopped halfway"):
                self._writer.start().awaitTermination()
        self._crash_after = None
        self._writer.start().awaitTermination()


@pytest.fixture
def start(frame, tmp_path, monkeypatch):
    return partial(MicroBatchRunner, frame, tmp_path, monkeypatch)


def test_delivery_is_loaded_exactly_once(spark, start):
    first, second = (make_delivery(n, csv_text([raw_request(n)])) for n in (1, 2))
    runner = start(ingest.load_deliveries, "request_files")
    runner.send(first, first, crash_after="records")
    runner.send(first, second, crash_after="ledger")
    table = BronzeTable(spark, runner.out_dir)
    assert (
        set(index_by_key(table.records(), "file_id"))
        == set(index_by_key(table.ledger(), "file_id"))
        == {1, 2}
    )


def test_dropped_duplicate_extends_deduplication_window(spark, start):
    make_request = partial(raw_request, request_id="REQ-0001")
    runner = start(ingest.drop_resends)
    runner.send(
        make_request(1, 0),
        make_request(2, 0),
        make_request(3, 0, channel=None),
        make_request(4, 168),
    )
    runner.send(
        make_request(5, 168, channel=""),
        make_request(6, 336),
        make_request(7, 504.001),
        crash_after="recent",
    )
    assert set(
        index_by_key(
            ingest.get_deduplicated_store(spark, runner.out_dir).read_all(), "row_id"
        )
    ) == {1, 3, 5, 7}


def test_intake_counts_include_late_and_future_rows(spark, start):
    runner = start(counters.count_intake)
    runner.send(
        raw_request(1, 97), raw_request(2, 5000, created_at="2099-01-01", channel=None)
    )
    runner.send(raw_request(3, 97.01), raw_request(4, -72), crash_after="counts")
    counts = index_by_key(
        counters.get_counts_store(spark, runner.out_dir).read_latest(), "channel"
    )
    assert [
        counts["web"][f"{kind}_rows"] for kind in ("on_time", "late", "future")
    ] == [1, 1, 1]
    assert counts["desconocido"]["future_rows"] == 1


def test_silver_upserts_only_valid_higher_ranked_versions(spark, start, offices):
    make_request = partial(raw_request, request_id="REQ-0001")
    runner = start(partial(upserts.maintain_silver, offices=offices))
    runner.send(make_request(5), raw_request(6))
    runner.send(
        make_request(4),
        make_request(7, channel="fax"),
        raw_request(8, request_id="REQ-0006"),
        crash_after="requests",
    )
    assert set(
        index_by_key(
            upserts.get_current_requests_table(spark, runner.out_dir).read(), "row_id"
        )
    ) == {5, 8}
    assert set(
        index_by_key(upserts.quarantine(spark, runner.out_dir).read_all(), "row_id")
    ) == {7}
    mart_df = run_gold(spark, runner.out_dir, f"{runner.out_dir}/gold")
    assert [row["total_requests"] for row in records(mart_df)] == [2, 2]


def test_monthly_kpis_fully_retract_superseded_versions(spark, start, offices):
    runner = start(partial(upserts.maintain_monthly_kpis, offices=offices))
    runner.send(
        raw_request(1),
        raw_request(2, resolution_hours="1e30"),
        raw_request(3, category="rentas"),
    )
    runner.send(
        raw_request(4, request_id="REQ-0002", resolution_hours="0.5"),
        raw_request(
            5, request_id="REQ-0003", created_at="2024-04-01", status="abierto"
        ),
        crash_after="figures",
    )
    kpi_store = upserts.get_monthly_kpis_store(spark, runner.out_dir)
    march, april = records(kpi_store.read_latest().orderBy("month_start"))
    assert (march["total_requests"], march["sla_breach_count"]) == (2, 0)
    assert march["avg_resolution_hours"] == 27.25
    assert (april["open_requests"], april["avg_resolution_hours"]) == (1, None)
    assert kpi_store.numbers() == [0, 1]


def test_sla_alert_fires_once_when_event_time_passes_deadline(spark, start):
    runner = start(lifecycle.raise_sla_alerts)

    def read_alerts():
        return index_by_key(
            lifecycle.get_alerts_store(spark, runner.out_dir).read_all(), "request_id"
        )

    runner.send(
        raw_request(0, -1, request_id="REQ-0003", status="anulado"),
        *(raw_request(row_id, status="Abierto") for row_id in (1, 2, 3)),
        raw_request(4, 72, request_id=None),
    )
    assert read_alerts() == {}
    closed_at_deadline = raw_request(5, 72, request_id="REQ-0002")
    runner.send(
        closed_at_deadline, raw_request(6, 73, request_id=""), crash_after="alerts"
    )
    assert read_alerts()["REQ-0001"]["due_at"] == START_TIME + timedelta(hours=72)
    runner.send(raw_request(7, 80, request_id="REQ-0001"))
    assert list(read_alerts()) == ["REQ-0001"]
    assert (
        "RocksDBStateStoreProvider"
        in Path(runner.out_dir, "checkpoint/offsets/2").read_text()
    )


def test_status_duration_starts_at_first_consecutive_occurrence(spark, start):
    make_request = partial(raw_request, request_id="REQ-0001")
    runner = start(lifecycle.track_status_changes)
    runner.send(
        make_request(1, 0, status="abierto"),
        make_request(2, 1, status="abierto"),
        make_request(3, 2, status="?"),
    )
    closed = make_request(5, 4.5)
    reopened = make_request(6, 4.5, status="abierto")
    runner.send(
        make_request(4, 3, status="abierto"), closed, reopened, crash_after="current"
    )
    transitions = index_by_key(
        lifecycle.get_status_history_store(spark, runner.out_dir).read_all(), "row_id"
    )
    assert {
        row_id: (row["hours_in_status"], row["is_reopening"])
        for row_id, row in transitions.items()
    } == {
        5: (4.5, False),
        6: (0.0, True),
    }


def test_compaction_preserves_current_and_historical_state(spark, tmp_path):
    def make_df(*pairs):
        return spark.sql(
            f"FROM VALUES {', '.join(map(str, pairs))} AS offered(key, rank)"
        )

    def collect_ranks(df):
        return {key: row["rank"] for key, row in index_by_key(df, "key").items()}

    table = UpsertTable(
        spark, str(tmp_path), "updates", "key", ["rank"], compact_every=2
    )
    for batch_id, batch_df in enumerate(
        [make_df(("a", 2), ("b", 1)), make_df(("a", 1)), make_df(("b", 3), ("c", 1))]
    ):
        table.upsert(batch_df, batch_id)
    assert collect_ranks(table.read()) == {"a": 2, "b": 3, "c": 1}
    assert not any("updates/batch=0" in path for path in table.read().inputFiles())
    assert collect_ranks(table.held_for(make_df(("b", 0), ("c", 0)), batch=2)) == {
        "b": 1
    }


def test_state_lookup_prunes_buckets_and_skips_compacted_batches(
    spark, tmp_path, monkeypatch
):
    keys_df = spark.range(0, 20 * KEY_RANGE_SIZE, KEY_RANGE_SIZE).toDF("key")
    table = UpsertTable(spark, str(tmp_path), "state", "key", ["key"], compact_every=3)
    for batch_id in range(4):
        table.upsert(keys_df.limit(1) if batch_id else keys_df, batch_id)
    probed_ids, original_has = [], BatchStore.has
    monkeypatch.setattr(
        BatchStore,
        "has",
        lambda store, batch_id: probed_ids.append(batch_id)
        or original_has(store, batch_id),
    )
    state_df = table.held_for(keys_df.filter(f"key = {5 * KEY_RANGE_SIZE}"), batch=4)
    assert {Path(file).parent.name for file in state_df.inputFiles()} == {
        "bucket=5",
        "batch=3",
    }
    assert (state_df.count(), probed_ids) == (1, [3])


# Maps each streaming job to a function that reads its output.
STREAMS = {
    ingest.load_deliveries: lambda *args: BronzeTable(*args).ledger(),
    ingest.drop_resends: lambda *args: ingest.get_deduplicated_store(*args).read_all(),
    counters.count_intake: lambda *args: counters.get_counts_store(*args).read_latest(),
    counters.log_quality: lambda *args: counters.get_counts_store(*args).read_latest(),
    lifecycle.raise_sla_alerts: lambda *args: lifecycle.get_alerts_store(
        *args
    ).read_all(),
    lifecycle.track_status_changes: lambda *args: lifecycle.get_status_history_store(
        *args
    ).read_all(),
    upserts.maintain_silver: lambda *args: upserts.get_current_requests_table(
        *args
    ).read(),
    upserts.maintain_monthly_kpis: lambda *args: upserts.get_monthly_kpis_store(
        *args
    ).read_latest(),
}


@pytest.fixture(scope="module")
def with_and_without_empty_batches(spark, frame, tmp_path_factory):
    """Yield two futures per job: a single-batch run, and a two-batch run interleaved with empty batches."""
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "1")
    offices = load_offices(
        session, write_tables(tmp_path_factory.mktemp("offices"), raw_offices=OFFICES)
    )
    open_rows = [raw_request(row_id, status="abierto") for row_id in (1, 2)]
    raw_rows = [
        *open_rows,
        raw_request(3, 80),
        {**open_rows[0], "row_id": 4, "received_at": START_TIME + timedelta(hours=90)},
    ]
    raw_rows.append(raw_request(5, 100, request_id="REQ-0002"))
    files = [
        make_delivery(file_id, csv_text([row]))
        for file_id, row in zip([1, 2, 3, 3, 4], raw_rows)
    ]

    def run_job(job, offsets, input_dir):
        table_name, rows = (
            ("request_files", files)
            if job is ingest.load_deliveries
            else ("raw_requests", raw_rows)
        )
        stream_df = session.readStream.schema(frame(table_name, []).schema).parquet(
            str(input_dir), pathGlobFilter="*.rows"
        )
        job_kwargs = (
            {"offices": offices} if "offices" in signature(job).parameters else {}
        )
        writer = job(stream_df, f"{input_dir}-out", **job_kwargs).trigger(
            availableNow=True
        )
        for batch_id, (start, end) in enumerate(pairwise(offsets)):
            pq.write_table(
                make_arrow_table(table_name, rows[start:end]),
                input_dir / f"{batch_id}.rows",
            )
            writer.start().awaitTermination()
        return STREAMS[job](session, f"{input_dir}-out").toArrow()

    with ThreadPoolExecutor(max_workers=6) as pool:
        yield {
            job: [
                pool.submit(run_job, job, offsets, tmp_path_factory.mktemp("feed"))
                for offsets in ([0, 5], [0, 0, 3, 3, 5, 5])
            ]
            for job in STREAMS
        }


@pytest.mark.parametrize("job", STREAMS)
def test_empty_batches_do_not_affect_output(with_and_without_empty_batches, job):
    single_batch_result, multi_batch_result = (
        future.result() for future in with_and_without_empty_batches[job]
    )
    assert single_batch_result.num_rows > 0
    assert_same_rows(multi_batch_result, single_batch_result)
