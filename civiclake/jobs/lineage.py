"""Build Gold from delivered files, with lineage from each cell's requests to their source records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civiclake.functions.numbers import parse_number
from civiclake.functions.text import trimmed
from civiclake.jobs import gold, silver
from civiclake.jobs.bronze import BronzeTable, ingest_deliveries
from civiclake.jobs.concurrency import run_concurrently
from civiclake.operators.joins import join_lookup
from civiclake.plans.bronze import LINEAGE, RECORD_KEY
from civiclake.plans.gold import PERIOD, dimensions, expand_grains, normalize
from civiclake.policy import DEFAULT_GOLD, GoldPolicy
from civiclake.sources.exports import read_raw_offices
from civiclake.sources.publishing import publishing
from civiclake.sources.scratch import materialize, create_scratch_dir, scratch_scope
from civiclake.sources.tables import read_table, write_table
from civiclake.vocabulary import CATEGORICAL_FIELDS, MEASURE_FIELDS

# Lineage table, stored alongside the Gold table.
CELL_LINEAGE = "cell_lineage"


def _with_changed_fields(requests: DataFrame, bronze_records: DataFrame) -> DataFrame:
    """Add ``changed_fields`` to normalized requests, listing the reporting fields that differ from Bronze."""
    source_columns = {
        field: F.col(field) for field in (*CATEGORICAL_FIELDS, "office_id")
    }
    source_columns |= {
        field: parse_number(trimmed(F.col(field))) for field in MEASURE_FIELDS
    }
    source = F.struct(
        *(value.alias(field) for field, value in source_columns.items())
    ).alias("source")
    changed_fields = (
        F.when(~F.col(field).eqNullSafe(F.col("source")[field]), field)
        for field in sorted(source_columns)
    )
    requests_with_source = requests.join(
        bronze_records.select(*RECORD_KEY, source), list(RECORD_KEY)
    )
    return requests_with_source.withColumn(
        "changed_fields", F.concat_ws(",", *changed_fields)
    )


def publish_gold_with_lineage(
    bronze: BronzeTable,
    requests: DataFrame,
    offices: DataFrame,
    gold_dir: str,
    policy: GoldPolicy = DEFAULT_GOLD,
) -> DataFrame:
    """Publish Gold and its lineage together if their per-cell counts reconcile, and return the lineage.

    ``requests`` must include the source record columns written by ``publish_silver_with_lineage``.
    """
    keys = (*PERIOD, *dimensions(policy))
    cell_key = F.struct(*keys).alias("cell")
    spark = requests.sparkSession
    lineage_columns = ("request_id", *RECORD_KEY, *LINEAGE, "changed_fields")
    compared_requests = _with_changed_fields(
        normalize(requests, policy), bronze.records()
    )
    with publishing(spark, gold_dir) as release, scratch_scope(spark):
        mart, request_lineage = run_concurrently(
            spark,
            lambda: gold.stage_gold(release, requests, offices, policy),
            lambda: materialize(
                compared_requests.select(
                    *dimensions(policy), "created_at", *lineage_columns
                )
            ),
        )
        cell_counts = mart.select(cell_key, "total_requests")
        request_rows = expand_grains(request_lineage)
        rows_with_counts = join_lookup(
            request_rows.select(*lineage_columns, cell_key),
            cell_counts.toDF("cell", "cell_requests"),
            ["cell"],
            ["request_id"],
        )
        columns = ("cell.*", "cell_requests", *lineage_columns)
        lineage = write_table(
            rows_with_counts.select(*columns), release.staging, CELL_LINEAGE
        )
        signed_counts = cell_counts.union(lineage.select(cell_key, F.lit(-1)))
        mismatched_cells = (
            signed_counts.groupBy("cell")
            .agg(F.sum("total_requests").alias("rest"))
            .filter(F.col("rest") != 0)
        )
        gold.require_equal(
            "cells that the lineage does not account for", 0, mismatched_cells.count()
        )
    return read_table(spark, gold_dir, CELL_LINEAGE)


def gold_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the CSV-to-Gold pipeline and return each cell's requests, source records and changed fields."""
    lake_dir = create_scratch_dir(spark, "lake")
    bronze = ingest_deliveries(read_table(spark, data_dir, "request_files"), lake_dir)
    silver.publish_silver_with_lineage(
        bronze, read_raw_offices(spark, data_dir), f"{lake_dir}/silver"
    )
    return publish_gold_with_lineage(
        bronze, *silver.read_silver(spark, f"{lake_dir}/silver"), f"{lake_dir}/gold"
    )
