"""Tests for CSV ingestion, compared with a plain Python parse of the same files."""

import csv
import io
from collections import Counter, defaultdict

import pytest

from civiclake.jobs.bronze import (
    BronzeTable,
    bronze_ingest,
    bronze_schema_check,
    ingest_deliveries,
    ingest_landing,
)
from civiclake.jobs.lineage import gold_lineage
from civiclake.jobs.silver import (
    csv_files_to_silver,
    publish_silver_with_lineage,
    silver_extra_columns,
)
from civiclake.plans import bronze
from civiclake.quality.deliveries import office_schema_check, sender_quality_scorecard
from civiclake.sources import folders
from civiclake.sources.tables import read_table
from civiclake.streaming.ingest import load_deliveries, stream_file_ingest
from civiclake.streaming.replay import replay
from civiclake.vocabulary import (
    NULL_TOKENS,
    NUMERIC_FIELDS,
    REQUEST_FIELDS,
    REQUIRED_FIELDS,
    TIME_FIELDS,
)
from tests.support import (
    SimulatedJobFailure,
    index_by_key,
    file_states,
    read_rows,
    records,
    run_definition,
    stop,
)
from tests.tables import OFFICES, csv_text, make_delivery, raw_request, write_tables


def parse_deliveries(data_dir: str) -> list[dict]:
    """Return each distinct delivery in arrival order, with its header, loaded rows and quarantined row count."""
    files = {row["file_id"]: row for row in read_rows(data_dir, "request_files")}
    for file in files.values():
        text = (file["csv_text"] or "").removeprefix("\N{BYTE ORDER MARK}")
        header, *data = [
            row for row in csv.reader(io.StringIO(text, newline="")) if row
        ] or [[]]
        header = [name.strip().lower().replace(" ", "_") for name in header]
        file.update(
            header=header,
            refused=not set(REQUIRED_FIELDS) <= set(header),
            rows=[],
            overlong=0,
        )
        for record_no, values in enumerate([] if file["refused"] else data, start=1):
            by_column = dict(reversed(list(zip(header, values))))
            fields = {
                f: None if by_column.get(f) in NULL_TOKENS else by_column.get(f)
                for f in REQUEST_FIELDS
            }
            if len(values) > len(header):
                file["overlong"] += 1
            else:
                file["rows"].append(
                    {"file_id": file["file_id"], "record_no": record_no, **fields}
                )
    return sorted(
        files.values(), key=lambda file: (file["received_at"], file["file_id"])
    )


def write_raw_requests(data_dir: str, out_dir) -> tuple[list[dict], str]:
    """Write the loaded rows as raw requests numbered in file order; return the rows and the directory."""
    rows = [row for file in parse_deliveries(data_dir) for row in file["rows"]]
    numbered_rows = [{**row, "row_id": row_id} for row_id, row in enumerate(rows)]
    offices = read_rows(data_dir, "raw_offices")
    return rows, write_tables(out_dir, raw_requests=numbered_rows, raw_offices=offices)


def build_expected_bronze(data_dir: str) -> dict:
    return {
        (row["file_id"], row["record_no"]): {
            **row,
            **{
                name: file[name]
                for name in ("file_name", "source_system", "owner_team")
            },
            "ingest_date": file["received_at"].date(),
        }
        for file in parse_deliveries(data_dir)
        for row in file["rows"]
    }


def test_bronze_ingest_loads_usable_records_with_lineage(either_spark, awkward_dir):
    bronze_df = bronze_ingest(either_spark, awkward_dir)
    assert index_by_key(bronze_df, "file_id", "record_no") == build_expected_bronze(
        awkward_dir
    )


def test_streaming_ingest_matches_expected_bronze(spark, awkward_dir):
    out_dir = replay(
        read_table(spark, awkward_dir, "request_files"), load_deliveries, batches=2
    )
    bronze_df = BronzeTable(spark, out_dir).records().drop("received_at")
    assert index_by_key(bronze_df, "file_id", "record_no") == build_expected_bronze(
        awkward_dir
    )


def test_streaming_ledger_has_one_row_per_file(spark, awkward_dir):
    expected = {
        file["file_id"]: {
            "file_id": file["file_id"],
            "file_name": file["file_name"],
            "ingest_date": file["received_at"].date(),
            "outcome": (
                "refused"
                if file["refused"]
                else "partial" if file["overlong"] else "loaded"
            ),
            "loaded_records": len(file["rows"]),
            "quarantined_records": file["overlong"],
        }
        for file in parse_deliveries(awkward_dir)
    }
    assert index_by_key(stream_file_ingest(spark, awkward_dir), "file_id") == expected


@pytest.mark.parametrize("tables", ["awkward_dir", "medium_dir"])
def test_schema_check(spark, tables, tmp_path, request):
    data_dir = request.getfixturevalue(tables)
    rows, raw_dir = write_raw_requests(data_dir, tmp_path)
    texts, values = (
        index_by_key(run_definition(n, raw_dir), "row_id")
        for n in ("request_text", "request_values")
    )
    mistyped_counts = Counter(
        (row["file_id"], field in TIME_FIELDS)
        for row_id, row in enumerate(rows)
        for field in (*TIME_FIELDS, *NUMERIC_FIELDS)
        if texts[row_id][field] is not None and values[row_id][field] is None
    )
    expected = {}
    for file in parse_deliveries(data_dir):
        header, file_id = file["header"], file["file_id"]
        drift = {
            "missing_columns": set(REQUEST_FIELDS) - set(header),
            "unexpected_columns": set(header) - set(REQUEST_FIELDS),
            "repeated_columns": {name for name in header if header.count(name) > 1},
        }
        expected[file_id] = {
            "file_id": file_id,
            "verdict": (
                "refused"
                if file["refused"]
                else "drifted" if any(drift.values()) else "ok"
            ),
            **{column: ",".join(sorted(names)) for column, names in drift.items()},
            "mistyped_times": mistyped_counts[file_id, True],
            "mistyped_numbers": mistyped_counts[file_id, False],
        }
    assert index_by_key(bronze_schema_check(spark, data_dir), "file_id") == expected


def test_deduplicated_silver_rows_reference_source_records(
    spark, awkward_dir, tmp_path
):
    rows, raw_dir = write_raw_requests(awkward_dir, tmp_path)
    expected = index_by_key(
        run_definition("stream_silver_upsert", raw_dir), "request_id"
    )
    for silver_row in expected.values():
        source_row = rows[silver_row.pop("row_id")]
        silver_row.update(
            file_id=source_row["file_id"], record_no=source_row["record_no"]
        )
    assert (
        index_by_key(csv_files_to_silver(spark, awkward_dir), "request_id") == expected
    )


def test_sender_scorecard_counts_all_files_and_records(spark, awkward_dir, tmp_path):
    rows, raw_dir = write_raw_requests(awkward_dir, tmp_path)
    validation_results = records(run_definition("validate_requests", raw_dir))
    valid_counts = Counter(
        rows[result["row_id"]]["file_id"]
        for result in validation_results
        if result["is_valid"]
    )
    expected = defaultdict(Counter)
    for file in parse_deliveries(awkward_dir):
        expected[file["source_system"], file["owner_team"]].update(
            files=1,
            refused_files=int(file["refused"]),
            quarantined_records=file["overlong"],
            rejected_records=len(file["rows"]) - valid_counts[file["file_id"]],
            valid_records=valid_counts[file["file_id"]],
        )
    actual = index_by_key(
        sender_quality_scorecard(spark, awkward_dir), "source_system", "owner_team"
    )
    assert actual.keys() == expected.keys()
    for sender, counts in expected.items():
        total_records = sum(
            count for name, count in counts.items() if name.endswith("_records")
        )
        assert counts.items() <= actual[sender].items()
        assert actual[sender]["valid_share"] == counts["valid_records"] / total_records


def test_refused_files_and_quarantined_records_include_reason(spark, frame, tmp_path):
    text = csv_text([raw_request(1), raw_request(2, channel=" FAX")]) + "," * 21
    files = [
        make_delivery(1, text),
        make_delivery(2, "request_id,status\n"),
        make_delivery(3, None),
    ]
    table = ingest_deliveries(frame("request_files", files), str(tmp_path / "my lake"))
    assert (tmp_path / "my lake" / "landing" / "1.csv").read_bytes() == text.encode()
    assert {
        row["file_id"]: row["reason"] for row in records(table.refused_files())
    } == {
        2: "missing columns: category,created_at,office_id",
        3: "no header",
    }
    (malformed_row,) = records(table.quarantine())
    assert (malformed_row["record_no"], malformed_row["reason"]) == (
        3,
        "22 fields under a header of 21",
    )

    publish_silver_with_lineage(table, frame("raw_offices", OFFICES), str(tmp_path))
    (rejected_row,) = records(read_table(spark, str(tmp_path), "quarantine"))
    assert (
        rejected_row["file_id"],
        rejected_row["record_no"],
        rejected_row["channel"],
    ) == (1, 2, " FAX")
    assert rejected_row["failed_rules"] == "channel_allowed"
    assert (
        folders.read_json(spark, f"{tmp_path}/quality_log.json")["discarded_records"]
        == 1
    )


def test_ingest_is_idempotent_after_failure(spark, tmp_path, monkeypatch):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()

    def ingest():
        table = ingest_landing(spark, str(landing_dir), str(tmp_path / "bronze"))
        return sorted(
            (row["file_name"], row["request_id"]) for row in records(table.records())
        )

    (landing_dir / "día 1+.csv").write_text(csv_text([raw_request(1)]))
    assert ingest() == [("día 1+.csv", "REQ-0001")]

    (landing_dir / "second.csv").write_text(csv_text([raw_request(2)]))
    landing_snapshot = file_states(landing_dir)
    with monkeypatch.context() as patch, pytest.raises(SimulatedJobFailure):
        patch.setattr(bronze, "load_ledger", stop)
        ingest()
    assert (
        ingest() == ingest() == [("día 1+.csv", "REQ-0001"), ("second.csv", "REQ-0002")]
    )
    assert file_states(landing_dir) == landing_snapshot


def test_every_delivered_file_has_a_ledger_row(spark, tmp_path):
    landing_dir = tmp_path / "landing"
    text = csv_text([raw_request(1)])
    (landing_dir / "old").mkdir(parents=True)
    for name in ("a.csv", "B.CSV", "_c.csv", "d.xlsx"):
        (landing_dir / name).write_text(text)
    (landing_dir / "empty.csv").touch()
    table = ingest_landing(spark, str(landing_dir), str(tmp_path / "bronze"))
    assert {
        row["file_name"]: (row["loaded_records"], row["reason"])
        for row in records(table.ledger())
    } == {
        "a.csv": (1, None),
        "B.CSV": (1, None),
        "_c.csv": (0, "hidden name"),
        "d.xlsx": (0, "not a CSV file"),
        "old": (0, "not a CSV file"),
        "empty.csv": (0, "no header"),
    }


def test_extra_columns_are_preserved_and_count_towards_completeness(spark, tmp_path):
    wide_row = raw_request(1, zona=" Sur ", año="NULL", **{"a.b": "x=1"})
    header = [*REQUEST_FIELDS, " Zona", "Año", "", "a.b"]
    files = [
        make_delivery(1, csv_text([wide_row], header)),
        make_delivery(2, csv_text([raw_request(1), raw_request(2)])),
    ]
    actual = records(
        silver_extra_columns(
            spark, write_tables(tmp_path, request_files=files, raw_offices=OFFICES)
        )
    )
    assert sorted((row["file_id"], row["extra_values"]) for row in actual) == [
        (1, "a.b=x=1;zona=Sur"),
        (2, ""),
    ]


def test_gold_lineage_traces_cells_to_source_records(spark, tmp_path):
    dirty_row = raw_request(
        2,
        channel="Web",
        cost_soles="-1",
        resolution_hours="",
        satisfaction_rating=" 4.0 ",
    )
    files = [
        make_delivery(
            1,
            csv_text(
                [raw_request(1), raw_request(3, status="?"), dirty_row, raw_request(1)]
            ),
        )
    ]
    lineage_df = gold_lineage(
        spark, write_tables(tmp_path, request_files=files * 2, raw_offices=OFFICES)
    )
    expected = [
        ("REQ-0001", 4, ""),
        ("REQ-0002", 3, "channel,cost_soles,resolution_hours"),
    ]
    assert sorted(
        lineage_df.select(
            "month", "cell_requests", "request_id", "record_no", "changed_fields"
        ).collect()
    ) == [(month, 2, *request) for month in (0, 3) for request in expected]


def test_office_schema_check_reports_header_drift(spark, tmp_path):
    (tmp_path / "raw_offices.csv").write_text(
        "Office ID,notas,office_id,office_name\nOF-1,x,,Sede\n"
    )
    report_df = office_schema_check(spark, str(tmp_path)).select(
        "column_name", "verdict", "present_count"
    )
    assert set(report_df.collect()) == {
        *[
            ("office_id", "repeated", 1),
            ("notas", "unexpected", 1),
            ("office_name", "ok", 1),
        ],
        *(
            (name, "absent", 0)
            for name in ("categoria_principal", "telefono_contacto", "email_contacto")
        ),
    }
