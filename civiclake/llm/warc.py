"""Read and write WARC 1.1 archives (ISO 28500) as DataFrames of records.

Reads and writes both use Spark's text data source, so they work on any storage the session can
access, and failed or retried tasks leave no partial archives behind.
"""

import gzip
import string
from collections import defaultdict
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from civiclake.llm.tasks import CHUNK_BYTES, prepare_executors
from civiclake.sources import folders

# Maps column names to single-valued header fields.
FIELDS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "date": "WARC-Date",
    "target_uri": "WARC-Target-URI",
    "refers_to": "WARC-Refers-To",
    "profile": "WARC-Profile",
    "payload_digest": "WARC-Payload-Digest",
    "content_type": "Content-Type",
}
CONCURRENT_TO = "WARC-Concurrent-To"
# ``other_fields`` holds full header lines. A content block is an optional HTTP head and blank line, then the payload.
RECORD = pa.schema(
    {
        **dict.fromkeys(FIELDS, pa.string()),
        "concurrent_to": pa.list_(pa.string()),
        "other_fields": pa.list_(pa.string()),
        "http_head": pa.string(),
        "payload": pa.binary(),
    }
)

_READ_RECORD = pa.schema([*RECORD, ("file", pa.string()), ("error", pa.string())])
_LINE_END = "\r\n"
_BLANK_LINE = b"\r\n\r\n"
_BASE32 = string.ascii_uppercase + "234567"
# Approximate in-memory size of a parsed header.
_HEADER_BYTES = 1000


def labelled_digest(payload: Column | str) -> Column:
    """Return the payload digest in WARC format: ``sha1:`` followed by the Base32-encoded SHA-1."""
    hex_chunks = F.regexp_extract_all(F.sha1(payload), F.lit(".{10}"), 0)
    digits = F.array_join(
        F.transform(hex_chunks, lambda chunk: F.lpad(F.conv(chunk, 16, 32), 8, "0")), ""
    )
    return F.concat(
        F.lit("sha1:"),
        F.translate(digits, (string.digits + string.ascii_uppercase)[:32], _BASE32),
    )


def _serialize() -> Column:
    """Serialize a record to bytes, including its trailing blank lines."""

    def format_field(name: str, value: Column | str) -> Column:
        return F.concat(F.lit(f"{name}: "), value)

    def escape_newlines(text: Column) -> Column:
        return F.replace(
            F.replace(text, F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A")
        )

    blank_line = F.lit(_BLANK_LINE)
    empty_bytes = F.lit(b"")
    http_head = F.coalesce(
        F.concat(F.col("http_head").cast("binary"), blank_line), empty_bytes
    )
    payload = F.coalesce("payload", empty_bytes)
    lines = F.concat(
        F.array(
            F.lit("WARC/1.1"),
            *(format_field(name, column) for column, name in FIELDS.items()),
        ),
        F.transform(
            F.coalesce("concurrent_to", F.array()),
            lambda record_id: format_field(CONCURRENT_TO, record_id),
        ),
        F.coalesce("other_fields", F.array()),
        F.array(
            format_field("Content-Length", F.length(http_head) + F.length(payload))
        ),
    )
    header = F.array_join(F.transform(lines, escape_newlines), _LINE_END)
    return F.concat(header.cast("binary"), blank_line, http_head, payload, blank_line)


def write_warc(records: DataFrame, output_dir: str, compression_level: int = 1) -> None:
    """Write one ``.warc.gz`` file per partition to a new directory, with one gzip member per record.

    Missing or null ``RECORD`` columns are omitted from the header, and a null payload is written as empty.
    Line breaks in field values are percent-encoded. Extra columns are ignored, and rows are not
    deduplicated. Empty input produces an empty archive.
    """

    def compress(serialized: pa.Array) -> pa.Array:
        # A gzip member ends with the high byte of its size, which the writer's NUL line separator supplies.
        # That byte is zero below 16 MiB; for larger records, append an empty member to end in a zero.
        members = (
            gzip.compress(record.as_py(), compression_level, mtime=0)
            for record in serialized
        )
        padded = (
            member + gzip.compress(b"", mtime=0) if member[-1] else member
            for member in members
        )
        return pa.array((member[:-1] for member in padded), pa.binary())

    spark = records.sparkSession
    missing_fields = (
        field
        for field in from_arrow_schema(RECORD)
        if field.name not in records.columns
    )
    conformed = records.withColumns(
        {field.name: F.lit(None).cast(field.dataType) for field in missing_fields}
    )
    conformed.select(
        F.arrow_udf(compress, "binary")(_serialize()).cast("string")
    ).write.text(output_dir, "none", "\0")
    for name in folders.list_entry_names(spark, output_dir):
        if name.endswith(".txt"):
            folders.move(
                spark,
                f"{output_dir}/{name}",
                f"{output_dir}/{name.removesuffix('.txt')}.warc.gz",
            )


def _parse_header(header: bytes) -> tuple[dict, str]:
    """Parse a WARC header into record columns and the declared content length."""
    lines = (
        header.decode(errors="replace")
        .replace("\r\n ", " ")
        .replace("\r\n\t", " ")
        .split(_LINE_END)
    )
    fields = defaultdict(list)
    for line in lines[1:]:
        name, _, value = line.partition(":")
        fields[name.lower()].append((value.strip(), line))
    record = {
        column: fields.pop(name.lower(), [[None]])[0][0]
        for column, name in FIELDS.items()
    }
    record["concurrent_to"] = [
        value for value, _ in fields.pop(CONCURRENT_TO.lower(), [])
    ]
    length = fields.pop("content-length", [[""]])[0][0]
    return (
        record
        | {
            "other_fields": [line for entries in fields.values() for _, line in entries]
        },
        length,
    )


def parse_records(segments: Iterator[bytes]) -> Iterator[dict]:
    """Parse the records of one archive from its blank-line-delimited segments."""
    for segment in segments:
        header = segment.lstrip(b"\r\n")
        if not header:
            continue
        record, length = _parse_header(header)
        if not header.startswith(b"WARC/") or not length.isdecimal():
            yield {"payload": segment, "error": "no record header"}
            continue
        size, block = int(length), bytearray()
        while len(block) < size and (next_segment := next(segments, None)) is not None:
            block += next_segment + _BLANK_LINE
        if len(block) < size or block[size:].strip(b"\r\n"):
            record["error"] = "wrong content length"
        payload = bytes(block[:size])
        if (record["content_type"] or "").startswith("application/http"):
            http_head, _, payload = payload.partition(_BLANK_LINE)
            record["http_head"] = http_head.decode(errors="replace")
        yield record | {"payload": payload}


def _parse_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = (
        row
        for batch in batches
        for row in zip(batch["file"].to_pylist(), batch["pieces"].to_pylist())
    )
    records, buffered_bytes = [], 0
    for file, file_rows in groupby(rows, itemgetter(0)):
        for record in parse_records(
            segment
            for _, content in file_rows
            for segment in content.split(_BLANK_LINE)
        ):
            records.append(record | {"file": file})
            buffered_bytes += len(record["payload"]) + _HEADER_BYTES
            if buffered_bytes > CHUNK_BYTES:
                yield pa.RecordBatch.from_pylist(records, _READ_RECORD)
                records, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(records, _READ_RECORD)


def read_warc(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read a directory of archives into a DataFrame with the ``RECORD`` columns plus ``file`` and ``error``.

    ``.warc.gz`` files are streamed, so they can be any size; an uncompressed ``.warc`` file must fit in
    task memory. Malformed data is not dropped: unparseable bytes and records with a content length
    mismatch produce rows with ``error`` set, and parsing continues.
    """
    prepare_executors(spark)

    def read_segments(pattern: str, **options: object) -> DataFrame:
        lines = spark.read.text(input_dir, pathGlobFilter=pattern, **options)
        return lines.select("_metadata.file_path", F.col("value").cast("binary")).toDF(
            "file", "pieces"
        )

    # Neither read splits files across tasks, so one task sees all segments of a file in order.
    compressed = read_segments("*.warc.gz", lineSep=_BLANK_LINE.decode())
    plain = read_segments("*.warc", wholetext=True)
    return compressed.unionByName(plain).mapInArrow(
        _parse_files, from_arrow_schema(_READ_RECORD)
    )
