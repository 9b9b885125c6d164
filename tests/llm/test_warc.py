"""Tests for WARC I/O and transaction assembly. All records, including the corrupted ones, are synthetic."""

import base64
import gzip
import hashlib
import random
import zlib

import pytest
from pyspark.sql import functions as F

from civiclake.llm.captures import (
    assemble_transactions,
    name_based_uuid,
    with_originals,
    deduplicate_payloads,
)
from civiclake.llm.warc import labelled_digest, read_warc, write_warc
from tests.llm.corpus import create_dataframe, add_conflicting_columns
from tests.support import index_by_key, records

NESTED_RECORD = (
    b"WARC/1.1\r\nWARC-Type: resource\r\nContent-Length: 2\r\n\r\nhi\r\n\r\n"
)
PAYLOADS = [
    None,
    b"",
    b"\r",
    b"\r\n",
    b"\r\n\r\n\r\n",
    b"\0\xff\xfe",
    NESTED_RECORD,
    random.Random(7).randbytes(9000),
]
LINKED_RECORD_SCHEMA = (
    "record_id string, record_type string, concurrent_to array<string>"
)


def iter_gzip_members(data):
    while data:
        decompressor = zlib.decompressobj(31)
        yield decompressor.decompress(data)
        assert decompressor.eof
        data = decompressor.unused_data


def test_payloads_round_trip_with_one_gzip_member_per_record(spark, tmp_path):
    schema = "record_id string, content_type string, http_head string, payload binary"
    rows = [
        (f"<plain:{n}>", None, None, payload)
        for n, payload in enumerate([*PAYLOADS, b"long" * 2**22])
    ]
    rows += [
        (f"<http:{n}>", "application/http", "HTTP/1.1 200 OK\r\nA: b", body)
        for n, body in enumerate(PAYLOADS)
    ]
    write_warc(
        add_conflicting_columns(create_dataframe(spark, schema, rows), "file", "value"),
        str(tmp_path / "out"),
    )

    actual = index_by_key(read_warc(spark, str(tmp_path / "out")), "record_id")
    assert {
        key: (row["http_head"], row["payload"], row["error"])
        for key, row in actual.items()
    } == {
        record_id: (http_head, payload or b"", None)
        for record_id, _, http_head, payload in rows
    }
    archive_bytes = b"".join(
        file.read_bytes() for file in tmp_path.glob("out/*.warc.gz")
    )
    members = [member for member in iter_gzip_members(archive_bytes) if member]
    assert len(members) == len(rows)
    assert (
        b"WARC/1.1\r\nWARC-Record-ID: <plain:2>\r\nContent-Length: 1\r\n\r\n\r\r\n\r\n"
        in members
    )


def test_headers_support_repeated_fields_and_escape_newlines(spark, tmp_path):
    row = (
        "<a>",
        "metadata",
        ["<b>", None, "<c>"],
        "http://año.example/\r\nWARC-Type: x",
        ["WARC-IP-Address: ::1"],
    )
    schema = f"{LINKED_RECORD_SCHEMA}, target_uri string, other_fields array<string>"
    write_warc(create_dataframe(spark, schema, [row, row]), str(tmp_path / "out"))
    actual_df = read_warc(spark, str(tmp_path / "out")).select(
        "record_type", "concurrent_to", "target_uri", "other_fields"
    )
    assert (
        actual_df.collect()
        == [
            (
                "metadata",
                ["<b>", "<c>"],
                "http://año.example/%0D%0AWARC-Type: x",
                row[4],
            )
        ]
        * 2
    )


def test_reads_third_party_and_corrupted_archives_without_data_loss(spark, tmp_path):
    folded_header_record = b"WARC/1.0\r\nwarc-type:  request\r\nX-Note: two\r\n lines\r\ncontent-length: 0\r\n\r\n\r\n\r\n"
    (tmp_path / "a.warc").write_bytes(
        folded_header_record + b"stray bytes\r\n\r\n" + NESTED_RECORD
    )
    (tmp_path / "b.warc.gz").write_bytes(
        gzip.compress(NESTED_RECORD + NESTED_RECORD.replace(b": 2", b": 99"))
    )
    actual = sorted(
        records(read_warc(spark, str(tmp_path))), key=lambda row: row["file"]
    )
    assert [(row["record_type"], row["error"]) for row in actual] == [
        ("request", None),
        (None, "no record header"),
        ("resource", None),
        ("resource", None),
        ("resource", "wrong content length"),
    ]
    assert (actual[0]["other_fields"], actual[1]["payload"]) == (
        ["X-Note: two lines"],
        b"stray bytes",
    )


def test_digests_and_record_ids_use_standard_formats(spark):
    payloads_df = create_dataframe(
        spark, "payload binary", [(payload,) for payload in PAYLOADS[1:]]
    )
    actual = payloads_df.select(
        labelled_digest("payload"), name_based_uuid("payload")
    ).collect()
    expected = [
        f"sha1:{base64.b32encode(hashlib.sha1(payload).digest()).decode()}"
        for payload in PAYLOADS[1:]
    ]
    assert [digest for digest, _ in actual] == expected
    assert len(
        {
            record_id
            for _, record_id in actual
            if len(record_id) == len("<urn:uuid:>") + 36
        }
    ) == len(actual)


@pytest.mark.parametrize(("min_bytes", "empty_refers_to"), [(0, "<4>"), (4, None)])
def test_deduplication_keeps_first_response_and_marks_duplicates_as_revisits(
    either_spark, min_bytes, empty_refers_to
):
    pages = [
        (3, b"other"),
        (4, None),
        (5, b""),
        *((page_id, b"same") for page_id in range(60, 8, -1)),
    ]
    rows = [(f"<{page_id}>", page_id, payload) for page_id, payload in pages]
    responses_df = add_conflicting_columns(
        create_dataframe(
            either_spark, "record_id string, page long, payload binary", rows
        ),
        "refers_to",
    )
    actual = index_by_key(deduplicate_payloads(responses_df, "page", min_bytes), "page")
    assert {page: row["refers_to"] for page, row in actual.items()} == {
        **dict.fromkeys(range(10, 61), "<9>"),
        **{3: None, 4: None, 5: empty_refers_to, 9: None},
    }
    assert [
        (actual[page]["record_type"], actual[page]["payload"]) for page in (9, 10)
    ] == [
        ("response", b"same"),
        ("revisit", b""),
    ]


def summarize_transaction(transaction):
    response_id = transaction["response"] and transaction["response"]["record_id"]
    return response_id, *(
        [record["record_id"] for record in transaction[field]]
        for field in ("requests", "metadata")
    )


def test_groups_records_by_capture_regardless_of_link_direction(spark):
    rows = [
        *[
            ("a", "response", None),
            ("a-request", "request", ["a"]),
            ("a-note", "metadata", ["a"]),
        ]
        * 2,
        *[
            ("b", "revisit", ["b-request"]),
            ("b-request", "request", []),
            ("b-note", "metadata", ["b-request"]),
        ],
        *[
            ("c", "resource", ["a", None, "missing"]),
            ("shared-note", "metadata", ["c", "a"]),
        ],
        *[
            ("lone-request", "request", ["missing"]),
            ("lone-note", "metadata", ["lone-request"]),
        ],
        *[
            ("info", "warcinfo", ["a"]),
            (None, "request", ["a"]),
            ("untyped", None, ["a"]),
        ],
    ]
    linked_df = add_conflicting_columns(
        create_dataframe(spark, LINKED_RECORD_SCHEMA, rows), "capture_id", "record"
    )
    transactions_df = assemble_transactions(
        linked_df.withColumn("refers_to", F.when(F.col("record_id") == "b", "a"))
    )
    actual = index_by_key(with_originals(transactions_df), "capture_id")
    assert {
        capture_id: summarize_transaction(row) for capture_id, row in actual.items()
    } == {
        "a": ("a", ["a-request"], ["a-note", "shared-note"]),
        "b": ("b", ["b-request"], ["b-note"]),
        "c": ("c", [], []),
        "lone-request": (None, ["lone-request"], ["lone-note"]),
    }
    assert (
        summarize_transaction(actual["b"]["original"]),
        actual["a"]["original"],
    ) == (summarize_transaction(actual["a"]), None)
    assert actual["a"]["response"]["capture_id"] == "clash"


def test_splits_oversized_capture_across_rows(cramped_spark):
    rows = [
        ("a", "response", None),
        *((f"note-{i}", "metadata", ["a"]) for i in range(200)),
    ]
    parts = index_by_key(
        assemble_transactions(
            create_dataframe(cramped_spark, LINKED_RECORD_SCHEMA, rows)
        ),
        "part",
    )
    sizes = [len(row["metadata"]) for row in parts.values()]
    assert sum(sizes) == 200 and max(sizes) < 40
    assert [part for part, row in parts.items() if row["response"]] == [0]


def test_empty_table(spark, tmp_path):
    empty_df = create_dataframe(spark, "record_id string, payload binary", [])
    write_warc(deduplicate_payloads(empty_df, "record_id"), str(tmp_path / "out"))
    assert records(assemble_transactions(read_warc(spark, str(tmp_path / "out")))) == []
