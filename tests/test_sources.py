"""Tests for readers, writers and scratch directories. Malformed CSV inputs are synthetic."""

import csv
import io
import random
from types import SimpleNamespace

import pyarrow as pa
import pytest

from civiclake.sources import folders
from civiclake.sources.batches import BatchStore
from civiclake.sources.csv_text import parse_csv_lines, parse_csv_texts
from civiclake.sources.exports import (
    MissingColumnsError,
    read_csv_as_text,
    read_raw_requests,
)
from civiclake.sources.scratch import (
    materialize_and_clean_up,
    materialize,
    create_scratch_dir,
    scratch_scope,
)
from civiclake.sources.tables import write_csv
from tests.support import assert_same_rows, index_by_key, records


def generate_malformed_csv_texts(count: int) -> dict[str, str]:
    rng = random.Random(5)
    tokens = ["a", "ñ", " ", ",", ",", '"', '""', ',"', '",', "\n", "\r\n", "\n\n"]
    texts = [
        "".join(rng.choices(tokens, k=rng.randrange(1, 400))) for _ in range(count)
    ]
    texts += [
        "\N{BYTE ORDER MARK}A b, C\r\n1,2",
        "alone\n",
        'h\n"' + "long " * 5000 + '"',
    ]
    return {
        f"{index}.csv": "h" * (index % 2) + text for index, text in enumerate(texts)
    }


def parse_with_python(texts: dict[str, str]) -> dict:
    expected = {}
    for file_name, text in texts.items():
        content = (
            text.removeprefix("\N{BYTE ORDER MARK}")
            .removesuffix("\n")
            .removesuffix("\r")
        )
        buffer = io.StringIO(content, newline="")
        header, *data_rows = [record for record in csv.reader(buffer) if record]
        header = [column.strip().lower().replace(" ", "_") for column in header]
        for record_no, values in (
            enumerate(data_rows, start=1) if data_rows else [(None, None)]
        ):
            expected[file_name, record_no] = (header, values)
    return expected


def index_parsed_records(df) -> dict:
    return {
        key: (row["header"], row["values"])
        for key, row in index_by_key(df, "file", "record_no").items()
    }


def test_parse_csv_texts_matches_python_csv_reader(spark):
    texts = generate_malformed_csv_texts(200)
    files_df = spark.createDataFrame(
        pa.table({"file": list(texts), "text": list(texts.values())})
    )
    assert index_parsed_records(
        parse_csv_texts(files_df, "text", spread_by="file")
    ) == parse_with_python(texts)


def test_parse_csv_lines_is_independent_of_block_boundaries(spark, tmp_path):
    texts = generate_malformed_csv_texts(12)
    for file_name, text in texts.items():
        (tmp_path / file_name).write_bytes(text.encode())
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "64")
    session.conf.set("spark.sql.files.maxPartitionNum", "8")
    lines_df = session.read.text(str(tmp_path), lineSep="\n")
    assert lines_df.select("_metadata.file_block_start").distinct().count() > 5
    assert index_parsed_records(parse_csv_lines(lines_df)) == parse_with_python(texts)


@pytest.mark.parametrize("note", ['say "hi", twice', "two\nlines"])
def test_csv_exports_are_read_as_text_in_file_order(spark, tmp_path, note):
    with open(tmp_path / "export.csv", "w", newline="", encoding="utf-8-sig") as file:
        csv.writer(file).writerows(
            [[" Request ID ", "Note"], ["007", note], [" 1e3 ", "x"]]
        )
    df = read_csv_as_text(spark, str(tmp_path / "export.csv"))
    assert records(df.orderBy("row_id").drop("row_id")) == [
        {"request_id": "007", "note": note},
        {"request_id": " 1e3 ", "note": "x"},
    ]


@pytest.mark.parametrize("note", ["one line", '"two\nlines"'])
def test_blank_lines_and_duplicate_columns_are_ignored_regardless_of_quoting(
    spark, tmp_path, note
):
    header = (
        "request_id,office_id,created_at,status,category,priority,Priority ,subcategory"
    )
    (tmp_path / "raw_requests.csv").write_text(
        f"\n{header}\r\n \t\n1,,,,,alta,baja,{note}\n\r\n2\n"
    )
    df = read_raw_requests(spark, str(tmp_path)).orderBy("row_id")
    assert df.select("request_id", "priority").collect() == [("1", "alta"), ("2", None)]


def test_existing_row_id_column_determines_csv_row_order(spark, tmp_path):
    (tmp_path / "export.csv").write_text("row_id,name\n10,last\n9,first\n")
    df = read_csv_as_text(spark, str(tmp_path / "export.csv")).orderBy("row_id")
    assert [row["name"] for row in records(df)] == ["first", "last"]


def test_errors_identify_missing_files_and_columns(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="raw_requests.csv"):
        read_raw_requests(spark, str(tmp_path))
    (tmp_path / "raw_requests.csv").write_text("request_id,office_id,created_at\n")
    with pytest.raises(MissingColumnsError, match="status, category"):
        read_raw_requests(spark, str(tmp_path))


def test_csv_round_trip_preserves_values(spark, tmp_path):
    texts = [
        None,
        "",
        " padded ",
        'a,"b"',
        '"',
        "back\\slash",
        "año",
        "x\r\ny",
        "#",
        "NULL",
    ]
    table = pa.table({"part": [1, 2] * 5, "text": texts, "number": [0.1, None] * 5})
    assert_same_rows(
        write_csv(spark.createDataFrame(table), str(tmp_path / "out"), ["part"]), table
    )


def test_batch_store_ignores_uncommitted_batches(spark, tmp_path):
    store = BatchStore(spark, str(tmp_path))
    for batch_id in (0, 9, 10):
        store.write(spark.range(batch_id, batch_id + 1, numPartitions=1), batch_id)
    (tmp_path / "batch=11" / "_temporary").mkdir(parents=True)
    assert (store.numbers(), store.latest(before=10), store.next_number()) == (
        [0, 9, 10],
        9,
        11,
    )
    assert records(store.read_latest()) == [{"id": 10}]


def test_cleanup_removes_only_scoped_scratch_dirs_from_checkpoint_dir(spark, tmp_path):
    session = SimpleNamespace(
        conf={"spark.checkpoint.dir": str(tmp_path)},
        sparkContext=spark.sparkContext,
        _jvm=spark._jvm,
        _jsc=spark._jsc,
    )
    unscoped_dir = create_scratch_dir(session, "test")
    with scratch_scope(session):
        assert folders.exists(spark, create_scratch_dir(session, "test"))
    folders.remove_temp_dir(spark, str(tmp_path))
    assert [str(path) for path in tmp_path.iterdir()] == [unscoped_dir]


def test_result_is_readable_after_intermediate_files_are_removed(spark):
    intermediate_files = []

    def compute():
        intermediate_df = materialize(spark.range(3))
        intermediate_files.extend(intermediate_df.inputFiles())
        return intermediate_df.filter("id > 0")

    result_df = materialize_and_clean_up(spark, compute)
    assert intermediate_files and not any(
        folders.exists(spark, file) for file in intermediate_files
    )
    assert set(index_by_key(result_df, "id")) == {1, 2}


def test_scratch_dir_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_dir(SimpleNamespace(conf={}, sparkContext=context), "test")
