"""The Silver job and its outputs: typed tables, quarantine, quality log and quality report."""

import logging
from collections.abc import Mapping, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civiclake.inputs import load_offices, load_silver
from civiclake.jobs.bronze import BronzeTable, ingest_deliveries
from civiclake.jobs.concurrency import run_concurrently
from civiclake.operators.dedup import count_keys, flag_duplicates
from civiclake.operators.rules import violates_rule
from civiclake.plans import quality_report as profile
from civiclake.plans.bronze import LINEAGE, RECORD_KEY, as_raw_requests
from civiclake.plans.cleaning import clean, clean_offices, with_raw_copy
from civiclake.plans.silver import (
    deduplicate_versions,
    candidates,
    extra_columns,
    pack_extra_columns,
    silver_columns,
)
from civiclake.plans.validation import (
    DUPLICATES_WARNING,
    HOURS_WARNING,
    check_requests,
    count_violations,
    quality_log_aggregates,
    rejected_rows,
    value_rules,
)
from civiclake.policy import DEFAULT_SILVER, DOCUMENTED_SILVER, SilverPolicy
from civiclake.sources import folders
from civiclake.sources.exports import read_raw_offices, read_raw_requests
from civiclake.sources.publishing import finish_publishing, publishing
from civiclake.sources.scratch import materialize, create_scratch_dir, scratch_scope
from civiclake.sources.tables import read_table, write_table
from civiclake.vocabulary import (
    EXTRAS_COLUMN,
    OFFICES_DATASET,
    REQUEST_FIELDS,
    REQUESTS_DATASET,
)

logger = logging.getLogger(__name__)

# Tables in a Silver folder.
REQUESTS_TABLE = "requests"
OFFICES_TABLE = "offices"
QUARANTINE_TABLE = "quarantine"
QUALITY_LOG_TABLE = "quality_log"
QUALITY_REPORT_TABLE = "quality_report"


class SilverCounts(NamedTuple):
    """Input and output row counts of a Silver run."""

    raw_rows: int
    # Distinct ids among the valid rows, counted independently of deduplication.
    valid_requests: int
    written_requests: int


def write_quality_log(
    spark: SparkSession, log: Mapping[str, int], folder: str
) -> DataFrame:
    """Write the log as a one-row table, and as JSON with the rule counts nested."""
    totals = {name: count for name, count in log.items() if name.endswith("_records")}
    errors_by_rule = {name: count for name, count in log.items() if name not in totals}
    folders.write_json(
        spark,
        f"{folder}/{QUALITY_LOG_TABLE}.json",
        {**totals, "errors_by_rule": errors_by_rule},
    )
    return write_table(
        spark.createDataFrame(pa.Table.from_pylist([log])), folder, QUALITY_LOG_TABLE
    )


def write_quality_report(
    spark: SparkSession, report: Mapping[str, profile.Metrics], folder: str
) -> DataFrame:
    """Write the report (a few rows per column) as a table, and as JSON keyed by dataset and metric."""
    folders.write_json(
        spark,
        f"{folder}/{QUALITY_REPORT_TABLE}.json",
        profile.build_report_document(report),
    )
    return write_table(
        profile.build_report_table(spark, report).coalesce(1),
        folder,
        QUALITY_REPORT_TABLE,
    )


def _validate_and_materialize(
    raw: DataFrame, offices: DataFrame, policy: SilverPolicy
) -> DataFrame:
    """Validate the raw data in a single scan and materialize the result for the tables, log and report."""
    with_raw_id = raw.withColumn("raw_id", profile.raw_key("request_id", policy))
    validated = check_requests(with_raw_id, offices, policy, value_rules(policy))
    if "raw" in validated.columns:
        validated = validated.withColumn(
            "raw", F.when(~F.col("is_valid"), F.col("raw"))
        )
    return materialize(validated)


def _write_silver(
    validated: DataFrame,
    raw_offices: DataFrame,
    offices: DataFrame,
    folder: str,
    policy: SilverPolicy,
    lineage_columns: Sequence[str] = (),
) -> SilverCounts:
    """Write the deduplicated requests with their ``lineage_columns``, the quality log and the quality report."""
    spark = validated.sparkSession
    error_aggs = profile.raw_error_counts()
    deduplicated = deduplicate_versions(candidates(validated, policy)).select(
        *silver_columns(policy), *lineage_columns
    )
    quality_counts = validated.agg(
        *quality_log_aggregates(policy),
        *(expr.alias(name) for name, expr in error_aggs.items()),
    )
    requests, log, office_metrics = run_concurrently(
        spark,
        lambda: write_table(deduplicated, folder, REQUESTS_TABLE).select(
            *REQUEST_FIELDS
        ),
        lambda: quality_counts.first().asDict(),
        lambda: profile.null_metrics(offices),
    )
    ids_by_dataset = {
        "raw requests": validated.select("raw_id"),
        "checked requests": validated.select("request_id"),
        "valid requests": validated.filter("is_valid").select("request_id"),
        "clean requests": requests.select("request_id"),
        "raw offices": raw_offices.select(profile.raw_key("office_id", policy)),
        "clean offices": offices.select("office_id"),
    }
    key_counts, request_metrics, outlier_metrics = run_concurrently(
        spark,
        lambda: count_keys(ids_by_dataset),
        lambda: profile.null_metrics(requests),
        lambda: profile.outlier_metrics(requests, policy),
    )
    request_metrics |= outlier_metrics | {
        (name, profile.WHOLE_TABLE): log.pop(name) for name in error_aggs
    }
    for stage in ("raw", "clean"):
        request_metrics |= profile.volume_metrics(
            "request_id", stage, *key_counts[f"{stage} requests"]
        )
        office_metrics |= profile.volume_metrics(
            "office_id", stage, *key_counts[f"{stage} offices"]
        )
    raw_rows, distinct_ids = key_counts["checked requests"]
    run_concurrently(
        spark,
        lambda: write_quality_log(
            spark, log | {DUPLICATES_WARNING: raw_rows - distinct_ids}, folder
        ),
        lambda: write_quality_report(
            spark,
            {REQUESTS_DATASET: request_metrics, OFFICES_DATASET: office_metrics},
            folder,
        ),
    )
    return SilverCounts(
        raw_rows, key_counts["valid requests"][1], key_counts["clean requests"][0]
    )


def read_silver(spark: SparkSession, silver_dir: str) -> tuple[DataFrame, DataFrame]:
    """Read the requests and offices tables from a Silver folder."""
    finish_publishing(spark, silver_dir)
    return read_table(spark, silver_dir, REQUESTS_TABLE), read_table(
        spark, silver_dir, OFFICES_TABLE
    )


def publish_silver(
    raw_requests: DataFrame,
    raw_offices: DataFrame,
    silver_dir: str,
    policy: SilverPolicy = DEFAULT_SILVER,
) -> SilverCounts:
    """Overwrite the Silver tables, quality log and quality report together, scanning the requests once."""
    spark = raw_requests.sparkSession
    if not policy.keep_extra_columns and (
        dropped_columns := extra_columns(raw_requests)
    ):
        logger.warning(
            "columns beyond the request fields are left out of Silver: %s",
            ", ".join(dropped_columns),
        )
    with publishing(spark, silver_dir) as release, scratch_scope(spark):
        offices = write_table(
            clean_offices(raw_offices, policy), release.staging, OFFICES_TABLE
        )
        validated = _validate_and_materialize(
            pack_extra_columns(raw_requests, policy), offices, policy
        )
        return _write_silver(validated, raw_offices, offices, release.staging, policy)


def run_silver(
    spark: SparkSession,
    input_dir: str,
    silver_dir: str,
    policy: SilverPolicy = DEFAULT_SILVER,
    requests_name: str = "raw_requests",
    offices_name: str = "raw_offices",
) -> DataFrame:
    """Publish Silver from the two raw tables (Parquet or CSV with a header) and return the Silver requests."""
    raw_requests = read_raw_requests(spark, input_dir, requests_name)
    publish_silver(
        raw_requests,
        read_raw_offices(spark, input_dir, offices_name),
        silver_dir,
        policy,
    )
    return read_table(spark, silver_dir, REQUESTS_TABLE)


def publish_silver_with_lineage(
    bronze: BronzeTable,
    raw_offices: DataFrame,
    silver_dir: str,
    policy: SilverPolicy = DEFAULT_SILVER,
) -> DataFrame:
    """Publish Silver from ingested files, with source record lineage on both valid and quarantined rows."""
    spark = raw_offices.sparkSession
    raw = as_raw_requests(bronze.records(policy.keep_extra_columns))
    with publishing(spark, silver_dir) as release, scratch_scope(spark):
        offices = write_table(
            clean_offices(raw_offices, policy), release.staging, OFFICES_TABLE
        )
        validated = _validate_and_materialize(with_raw_copy(raw), offices, policy)
        run_concurrently(
            spark,
            lambda: _write_silver(
                validated,
                raw_offices,
                offices,
                release.staging,
                policy,
                (*RECORD_KEY, *LINEAGE),
            ),
            lambda: write_table(
                rejected_rows(validated, [*RECORD_KEY, "file_name"]),
                release.staging,
                QUARANTINE_TABLE,
            ),
        )
    return read_table(spark, silver_dir, REQUESTS_TABLE)


def quarantine_rejects(
    raw: DataFrame,
    offices: DataFrame,
    silver_dir: str,
    policy: SilverPolicy = DEFAULT_SILVER,
) -> DataFrame:
    """Quarantine rejected rows with their raw fields and failed rules; return every row's validation result."""
    result_columns = ["row_id", "request_id", "failed_rules", "is_valid"]
    validated = materialize(
        check_requests(with_raw_copy(raw), offices, policy).select(
            *result_columns,
            violates_rule(HOURS_WARNING).alias("hours_warning"),
            F.when(~F.col("is_valid"), F.col("raw")).alias("raw"),
        )
    )
    write_table(rejected_rows(validated, ["row_id"]), silver_dir, QUARANTINE_TABLE)
    return flag_duplicates(
        validated.drop("raw"), "request_id", "row_id", "repeat_warning"
    )


def silver_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full Silver job and return one clean, valid row per request."""
    return run_silver(spark, data_dir, create_scratch_dir(spark, "silver"))


def silver_offices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the cleaned offices table to Silver and return it."""
    return write_table(
        load_offices(spark, data_dir),
        create_scratch_dir(spark, "silver"),
        OFFICES_TABLE,
    )


def silver_documented_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the Silver requests built with the documented cleaning policy."""
    return load_silver(spark, data_dir, DOCUMENTED_SILVER)


def clean_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every raw row after the first cleaning pass."""
    cleaned = clean(read_raw_requests(spark, data_dir), load_offices(spark, data_dir))
    return cleaned.select("row_id", *REQUEST_FIELDS)


def validate_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the failed rules and warnings for every raw row."""
    raw = read_raw_requests(spark, data_dir)
    offices = load_offices(spark, data_dir)
    return quarantine_rejects(raw, offices, create_scratch_dir(spark, "silver"))


def quality_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total, valid and discarded row counts, and the violation count per rule."""
    log = count_violations(
        read_raw_requests(spark, data_dir), load_offices(spark, data_dir)
    )
    return write_quality_log(spark, log, create_scratch_dir(spark, "silver"))


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile both tables before and after cleaning."""
    silver_dir = create_scratch_dir(spark, "silver")
    publish_silver(
        read_raw_requests(spark, data_dir),
        read_raw_offices(spark, data_dir),
        silver_dir,
    )
    return read_table(spark, silver_dir, QUALITY_REPORT_TABLE)


def _silver_from_files(
    spark: SparkSession, data_dir: str, policy: SilverPolicy
) -> DataFrame:
    lake_dir = create_scratch_dir(spark, "lake")
    bronze = ingest_deliveries(read_table(spark, data_dir, "request_files"), lake_dir)
    return publish_silver_with_lineage(
        bronze, read_raw_offices(spark, data_dir), f"{lake_dir}/silver", policy
    )


def csv_files_to_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build Silver from the delivered CSV files, with each row's source file and record."""
    return _silver_from_files(spark, data_dir, DEFAULT_SILVER).select(
        *REQUEST_FIELDS, *RECORD_KEY
    )


def silver_extra_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build Silver from the delivered CSV files, returning their extra columns as name=value pairs."""
    requests = _silver_from_files(
        spark, data_dir, SilverPolicy(keep_extra_columns=True)
    )
    entries = F.transform(
        F.array_sort(F.map_entries(EXTRAS_COLUMN)),
        lambda entry: F.concat_ws("=", entry.key, entry.value),
    )
    return requests.select(
        *REQUEST_FIELDS, *RECORD_KEY, F.array_join(entries, ";").alias("extra_values")
    )
