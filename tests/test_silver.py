"""Tests for Silver cleaning, validation, deduplication and history. All requests and contacts are synthetic."""

import json
import math
from datetime import date

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from civiclake.jobs.history import open_store, read_snapshot, upsert, write_snapshots
from civiclake.jobs.silver import publish_silver, quarantine_rejects, run_silver
from civiclake.operators.rules import apply_rules
from civiclake.plans.cleaning import clean_offices
from civiclake.plans.silver import build_silver
from civiclake.plans.validation import value_rules
from civiclake.policy import SilverPolicy
from civiclake.sources.tables import read_table
from civiclake.vocabulary import OFFICE_FIELDS, REQUIRED_FIELDS
from tests.support import assert_same_rows, index_by_key, file_states, records
from tests.tables import OFFICES, csv_text, raw_request, make_silver_request

# Each case is (overrides to a valid raw request, expected Silver values or None if the row is rejected).
ROW_CASES = {
    "status typo": ({"status": "\tCERRRADO\t"}, {"status": "cerrado"}),
    "missing hours come from the times": (
        {"resolution_hours": "NAN"},
        {"resolution_hours": 54.0},
    ),
    "negative hours come from the dates": (
        {"resolution_hours": "-5"},
        {"resolution_hours": 48.0},
    ),
    "incoherent hours only warn": (
        {"resolution_hours": "500"},
        {"resolution_hours": 500.0},
    ),
    "inverted within a day": (
        {"closed_at": "2024-03-01T08:00:00"},
        {"resolution_hours": 0.0},
    ),
    "closed days before creation": ({"closed_at": "2024-02-27"}, None),
    "inverted but open": (
        {"closed_at": "2024-02-27", "status": "abierto"},
        {"closed_at": date(2024, 2, 27), "resolution_hours": None},
    ),
    "phone with separators": (
        {"contact_phone": "200-000-002"},
        {"contact_phone": "200000002"},
    ),
    "phone with country code": (
        {"contact_phone": "+51 200000002"},
        {"contact_phone": None},
    ),
    "rating off the scale": (
        {"satisfaction_rating": "6"},
        {"satisfaction_rating": None},
    ),
    "coordinates stand alone": (
        {"latitude": "40"},
        {"latitude": None, "longitude": -77.04},
    ),
    "negative cost stays": ({"cost_soles": "-3"}, {"cost_soles": -3.0}),
    "another office's category": ({"category": "Rentas"}, {"category": "rentas"}),
    "nobody's category": ({"category": "turismo"}, None),
    "unlisted office": ({"office_id": "OF-0404"}, None),
    "token only in lower case": ({"priority": "NONE"}, {"priority": None}),
    "the same as a channel": ({"channel": "NONE"}, None),
    "no channel": ({"channel": ""}, {"channel": None}),
}

# Each case is (two versions of a request in file order, index of the version kept after deduplication).
VERSION_CASES = {
    "later date": ([{"created_at": "2024-03-02", "priority": ""}, {}], 0),
    "completeness beats time of day": (
        [{}, {"created_at": "2024-03-01 23:00", "priority": ""}],
        0,
    ),
    "file order beats arrival": ([{"hour": 5}, {}], 1),
    "valid beats newer": ([{}, {"created_at": "2024-03-02", "channel": "fax"}], 0),
}


@pytest.fixture(scope="module")
def silver(frame, offices):
    rows = [
        raw_request(number, citizen_id=name, **overrides)
        for number, (name, (overrides, _)) in enumerate(ROW_CASES.items())
    ]
    for number, (name, (versions, _)) in enumerate(VERSION_CASES.items(), start=1000):
        for index, overrides in enumerate(versions):
            identifiers = {
                "request_id": f"REQ-{number}",
                "citizen_id": name,
                "cost_soles": str(index),
            }
            rows.append(raw_request(2 * number + index, **identifiers, **overrides))
    return index_by_key(
        build_silver(frame("raw_requests", rows), offices), "citizen_id"
    )


@pytest.mark.parametrize("name", ROW_CASES)
def test_row_is_cleaned_or_rejected(silver, name):
    _, expected = ROW_CASES[name]
    if expected is None:
        assert name not in silver
    else:
        assert {field: silver[name][field] for field in expected} == expected


@pytest.mark.parametrize("name", VERSION_CASES)
def test_deduplication_keeps_expected_version(silver, name):
    assert silver[name]["cost_soles"] == VERSION_CASES[name][1]


@pytest.mark.parametrize(
    ("option", "changed"),
    [
        ({"drop_unkeyed_offices": True}, {"REQ-0001": None}),
        ({"null_inverted_closing": True}, {"REQ-0002": ("OF-0001", "200000001")}),
        ({"phone_country_code": "51"}, {"REQ-0003": ("OF-0001", "200000003")}),
        ({"unknown_office_id": "OF-UNK"}, {"REQ-0004": ("OF-UNK", "200000001")}),
        ({"strict_hours_tolerance": 1.0}, {"REQ-0005": None}),
    ],
)
def test_each_policy_option_applies_independently(frame, option, changed):
    rows = [
        raw_request(1, category="turismo"),
        raw_request(2, closed_at="2024-02-01"),
        raw_request(3, contact_phone="+51 200000003"),
        raw_request(4, office_id="OF-0404"),
        raw_request(5, resolution_hours="55.5"),
    ]
    defaults = ("OF-0001", "200000001")
    expected = {
        "REQ-0001": defaults,
        "REQ-0003": ("OF-0001", None),
        "REQ-0005": defaults,
        **changed,
    }
    policy = SilverPolicy(**option)
    raw_offices_df = frame(
        "raw_offices", [*OFFICES, {"row_id": 9, "categoria_principal": "turismo"}]
    )
    actual = records(
        build_silver(
            frame("raw_requests", rows), clean_offices(raw_offices_df, policy), policy
        )
    )
    assert {
        row["request_id"]: (row["office_id"], row["contact_phone"]) for row in actual
    } == {request_id: values for request_id, values in expected.items() if values}


def test_value_rules_flag_uncleaned_rows(frame):
    out_of_range = {"satisfaction_rating": 6.0, "latitude": 91.0, "longitude": -181.0}
    malformed = {"contact_email": "a@b", "contact_phone": "12"}
    rows = [
        make_silver_request(1, **out_of_range, **malformed),
        make_silver_request(2, **dict.fromkeys(out_of_range | malformed)),
    ]
    validated = index_by_key(
        apply_rules(frame("stored_requests", rows), value_rules()), "request_id"
    )
    assert validated["REQ-0001"]["failed_rules"] == (
        "email_format,latitude_range,longitude_range,phone_format,satisfaction_rating_range"
    )
    assert validated["REQ-0002"]["is_valid"]


def test_rules_respect_policy_and_quarantine_preserves_raw_values(
    spark, frame, offices, tmp_path
):
    policy = SilverPolicy(
        request_id_pattern="REQ-[0-9]{4}", channels=("fax",), hours_tolerance=5
    )
    raw_df = frame(
        "raw_requests",
        [raw_request(1, channel="FAX"), raw_request(10_000, channel=" Web ")],
    )
    validated = index_by_key(
        quarantine_rejects(raw_df, offices, str(tmp_path), policy), "row_id"
    )
    assert validated[1]["is_valid"] and validated[1]["hours_warning"]
    (rejected,) = records(read_table(spark, str(tmp_path), "quarantine"))
    assert (rejected["row_id"], rejected["channel"]) == (10_000, " Web ")
    assert rejected["failed_rules"] == "channel_allowed,request_id_pattern"


def test_silver_job_reads_csv_and_overwrites_previous_output(spark, tmp_path):
    input_dir = tmp_path / "in"
    output_dir = tmp_path / "out"
    input_dir.mkdir()
    spark.range(5).write.parquet(str(output_dir / "requests.parquet"))
    headers = [
        f" {name.replace('_', ' ').upper()}"
        for name in (*REQUIRED_FIELDS, "cost_soles")
    ]
    request_rows = [
        raw_request(1),
        raw_request(1, cost_soles="7"),
        raw_request(2, status="NULL"),
    ]
    valid = ("obras", "(00) 0000001", "a@b.example")
    invalid = ("desconocida", "000001", "a@b")
    office_rows = [
        dict(zip(OFFICE_FIELDS, (f"OF-000{n}", "Sede", *(valid if n else invalid))))
        for n in range(6)
    ]
    (input_dir / "raw_requests.csv").write_text(csv_text(request_rows, headers))
    (input_dir / "raw_offices.csv").write_text(csv_text(office_rows, OFFICE_FIELDS))
    states_before = file_states(input_dir)

    (silver_row,) = records(run_silver(spark, str(input_dir), str(output_dir)))
    assert (
        silver_row["request_id"],
        silver_row["cost_soles"],
        silver_row["channel"],
    ) == ("REQ-0001", 7.0, None)
    assert file_states(input_dir) == states_before
    log = json.loads((output_dir / "quality_log.json").read_text())
    assert (log["total_records"], log["valid_records"], log["discarded_records"]) == (
        3,
        2,
        1,
    )
    assert len(log["errors_by_rule"]) == 14
    assert log["errors_by_rule"]["request_id_duplicates"] == 1
    report = json.loads((output_dir / "quality_report.json").read_text())
    assert (report["oficinas"]["rows_raw"], report["oficinas"]["rows_clean"]) == (6, 6)
    for field in ("telefono_contacto", "email_contacto"):
        assert report["oficinas"]["null_pct"][field] == 1 / 6
    assert report["solicitudes"]["outliers_clean"]["cost_soles"] == 0


def test_extra_source_columns_are_logged_or_preserved(spark, frame, tmp_path, caplog):
    raw_df = frame("raw_requests", [raw_request(1)]).withColumns(
        {"zona": F.lit(" Sur "), "is_valid": F.lit("no")}
    )
    publish_silver(raw_df, frame("raw_offices", OFFICES), str(tmp_path))
    assert "left out of Silver: zona, is_valid" in caplog.text
    publish_silver(
        raw_df,
        frame("raw_offices", OFFICES),
        str(tmp_path),
        SilverPolicy(keep_extra_columns=True),
    )
    assert read_table(spark, str(tmp_path), "requests").first().extras == {
        "zona": "Sur",
        "is_valid": "no",
    }


def test_upsert_is_idempotent_and_recovers_from_failure(frame, tmp_path):
    stored = [
        make_silver_request(1),
        make_silver_request(2, cost_soles=math.nan),
        make_silver_request(3),
    ]
    incoming = [
        make_silver_request(2, priority=None),
        make_silver_request(3, priority=None),
        make_silver_request(4),
    ]
    stored = frame("stored_requests", stored)
    incoming = frame("stored_requests", incoming)
    store = open_store(stored, str(tmp_path))

    failing_df = incoming.repartition(1).withColumn(
        "priority", F.raise_error("stopped").cast("string")
    )
    with pytest.raises(PySparkException, match="stopped"):
        upsert(store, failing_df)
    assert store.read_latest().count() == 3

    merged_df = upsert(store, incoming)
    actions = [
        row["merge_action"]
        for _, row in sorted(index_by_key(merged_df, "request_id").items())
    ]
    assert actions == ["untouched", "updated", "kept", "inserted"]
    rerun_df = upsert(open_store(stored, str(tmp_path)), incoming)
    assert_same_rows(rerun_df.drop("merge_action"), merged_df.drop("merge_action"))


def test_rerunning_a_date_overwrites_only_its_snapshot(spark, frame, offices, tmp_path):
    february = date(2024, 2, 29)
    march = date(2024, 3, 31)
    april = date(2024, 4, 30)
    rows = [
        raw_request(1),
        raw_request(2, 24 * 40, request_id="REQ-0001", priority="baja"),
    ]

    def read_priorities(run_date):
        snapshot_df = read_snapshot(spark, str(tmp_path), run_date)
        return sorted(row["priority"] for row in records(snapshot_df))

    write_snapshots(
        frame("raw_requests", rows), offices, [february, march, april], str(tmp_path)
    )
    assert [read_priorities(day) for day in (february, march, april)] == [
        [],
        ["alta"],
        ["baja"],
    ]

    states_before = file_states(tmp_path / f"run_date={march}")
    write_snapshots(
        frame("raw_requests", [*rows, raw_request(3)]), offices, [april], str(tmp_path)
    )
    assert read_priorities(april) == ["alta", "baja"]
    assert file_states(tmp_path / f"run_date={march}") == states_before
