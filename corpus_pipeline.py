"""Build a packed training set from raw documents: filter, deduplicate, mix and pack.

Each stage takes the Spark session, the previous stage's output, and the input directory, from which it
reads labels. All stages except the last return rows of the ``documents`` table and preserve any extra
columns. Every stage reads text of any length without truncation, treats null text as empty, and returns
an empty result for empty input.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from civiclake.llm import jaccard, mixing, packing, quality, toxicity
from civiclake.session import build_session
from civiclake.sources import folders
from civiclake.sources.scratch import create_scratch_dir, scratch_scope
from civiclake.sources.tables import read_table, table_path, write_table


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop short, repetitive and junk documents. Rows are evaluated independently; thresholds are inclusive."""
    return quality.filter_by_quality(docs, quality.read_trusted_ids(spark, sf_dir))


def drop_toxic_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a toxicity model on the documents and drop those scoring 0.5 or more. Rows are scored independently."""
    return toxicity.drop_toxic(
        docs, toxicity.fit_toxicity(docs, toxicity.read_training_labels(spark, sf_dir))
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate cluster, choosing the smallest ID. Rows with a null ID are dropped."""
    return jaccard.drop_near_duplicates(docs)


def mix_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample overrepresented languages. Upsampling is disabled because it would reintroduce duplicates."""
    config = mixing.MixtureConfig(mixing.LANGUAGE_WEIGHTS, max_rate=1.0)
    return mixing.resample(
        docs,
        mixing.fit_mixture(
            docs, mixing.read_language_labels(spark, sf_dir), config
        ).rates,
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack each document's chunks into sequences. Empty text yields one chunk containing only the EOS token."""
    return packing.packing_manifest(docs)


STAGES = [
    ("quality_rules", keep_good_documents),
    ("toxicity", drop_toxic_documents),
    ("near_duplicates", drop_near_duplicates),
    ("mixing", mix_languages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the packing manifest.

    Each stage writes a Parquet table named after it to ``output_dir`` or a scratch directory, and the
    next stage reads that table. Stages that a previous run committed to ``output_dir`` are skipped.
    """
    output_dir = output_dir or create_scratch_dir(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        if not folders.is_committed(spark, table_path(output_dir, name)):
            with scratch_scope(spark):
                write_table(stage(spark, docs, sf_dir), output_dir, name)
        docs = read_table(spark, output_dir, name)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "--input",
        required=True,
        help="folder with documents.parquet and labels.parquet",
    )
    parser.add_argument(
        "--output", required=True, help="folder for the table of each stage"
    )
    arguments = parser.parse_args()
    run(build_session("corpus-pipeline"), arguments.input, arguments.output)
