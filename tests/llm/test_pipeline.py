"""End-to-end tests for the corpus pipeline. The injected documents are synthetic."""

import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from civiclake.sources.tables import read_table
from tests.llm.corpus import EDGE_CASE_TEXTS, token_ids
from tests.support import (
    assert_same_rows,
    index_by_key,
    file_states,
    read_rows,
    records,
)

STAGE_NAMES = [name for name, _ in corpus_pipeline.STAGES]
JUNK, TOXIC, COPY, NEAR_COPY, VERY_LONG = range(10_000, 10_005)


def write_corpus(output_dir, schema_source_dir, **tables):
    for name, rows in tables.items():
        table = pa.Table.from_pylist(
            rows, pq.read_schema(f"{schema_source_dir}/{name}.parquet")
        )
        for conflicting_column in ("kept", "score", "component_id", "copies", "length"):
            table = table.append_column(
                conflicting_column, pa.array(["clash"] * len(rows), pa.string())
            )
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)


@pytest.fixture(scope="module")
def finished(spark, medium_dir, tmp_path_factory):
    """Run the pipeline with injected and edge-case rows; return the input dir, output dir and source document ID."""
    docs, labels = read_rows(medium_dir, "documents"), read_rows(medium_dir, "labels")
    clean_ids = {
        label["doc_id"] for label in labels if label["quality"] and not label["toxic"]
    }
    clean_docs = [
        row
        for row in docs
        if row["doc_id"] in clean_ids and row["lang"] == "en" and row["n_chars"] > 1500
    ]
    source_doc = clean_docs[0]
    words = " ".join(row["text"] for row in clean_docs).split()
    injected_texts = {
        JUNK: source_doc["text"].replace(" ", "### "),
        TOXIC: f"{source_doc['text']} 1d10t, you $tup1d l o s e r and mooooron",
        COPY: source_doc["text"],
        NEAR_COPY: f"{source_doc['text']} and that is that",
        VERY_LONG: " ".join(random.Random(17).choices(words, k=100_000)),
    } | dict(enumerate(EDGE_CASE_TEXTS, start=20_000))
    docs += [
        {"doc_id": doc_id, "text": text} for doc_id, text in injected_texts.items()
    ]
    docs += [source_doc, {**source_doc, "doc_id": None}]
    input_dir = write_corpus(
        tmp_path_factory.mktemp("corpus"), medium_dir, documents=docs, labels=labels
    )
    output_dir = tmp_path_factory.mktemp("stages")
    corpus_pipeline.run(spark, input_dir, str(output_dir))
    return input_dir, output_dir, source_doc["doc_id"]


def test_each_stage_removes_expected_documents_and_preserves_columns(spark, finished):
    input_dir, output_dir, source_id = finished
    tables = [
        read_table(spark, input_dir, "documents"),
        *(read_table(spark, str(output_dir), n) for n in STAGE_NAMES[:-1]),
    ]
    assert all(table.columns == tables[0].columns for table in tables)
    ids_by_stage = [
        {row["doc_id"] for row in records(table.select("doc_id"))} for table in tables
    ]
    assert all(after < before for before, after in zip(ids_by_stage, ids_by_stage[1:]))
    tracked_ids = {source_id, JUNK, TOXIC, COPY, NEAR_COPY, VERY_LONG}
    removed_ids = [
        tracked_ids & (before - after)
        for before, after in zip(ids_by_stage, ids_by_stage[1:4])
    ]
    assert removed_ids == [{JUNK}, {TOXIC}, {COPY, NEAR_COPY}]


def test_packs_exactly_the_mixing_stage_output(spark, finished):
    _, output_dir, _ = finished
    mixed = index_by_key(read_table(spark, str(output_dir), "mixing"), "doc_id")
    lengths_df = (
        read_table(spark, str(output_dir), "packing").groupBy("doc_id").sum("length")
    )
    assert dict(lengths_df.collect()) == {
        doc_id: len(token_ids(row["text"])) + 1 for doc_id, row in mixed.items()
    }


def test_rerun_skips_completed_stages(spark, finished):
    input_dir, output_dir, _ = finished
    states_before = file_states(output_dir)
    assert_same_rows(
        corpus_pipeline.run(spark, input_dir, str(output_dir)),
        read_table(spark, str(output_dir), "packing"),
    )
    assert file_states(output_dir) == states_before


def test_handles_empty_corpus(spark, medium_dir, tmp_path):
    assert (
        records(
            corpus_pipeline.run(
                spark, write_corpus(tmp_path, medium_dir, documents=[], labels=[])
            )
        )
        == []
    )
