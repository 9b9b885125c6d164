"""Quality checks for delivered files: per-sender ingestion metrics and office schema validation."""

from collections import Counter

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civiclake.functions.numbers import total
from civiclake.functions.text import digits_only, matches, present
from civiclake.inputs import load_offices
from civiclake.jobs.bronze import BronzeTable, ingest_deliveries
from civiclake.operators.columns import aggregate_by_name, union_all
from civiclake.operators.dedup import duplicate_count
from civiclake.plans.bronze import as_raw_requests
from civiclake.plans.validation import check_requests
from civiclake.policy import DEFAULT_SILVER, SilverPolicy
from civiclake.sources.exports import (
    normalize_column_names,
    normalize_headers,
    read_export,
)
from civiclake.sources.scratch import create_scratch_dir
from civiclake.sources.tables import read_table
from civiclake.vocabulary import OFFICE_FIELDS

SENDER = ("source_system", "owner_team")
FUNNEL = (
    "files",
    "refused_files",
    "quarantined_records",
    "rejected_records",
    "valid_records",
)


def score_senders(
    bronze: BronzeTable, offices: DataFrame, policy: SilverPolicy = DEFAULT_SILVER
) -> DataFrame:
    """Count refused files and quarantined, rejected and valid records per source system and team.

    ``valid_share`` only considers records from accepted files, and is null if there are none.
    """
    load_counts_df = (
        bronze.ledger()
        .groupBy(*SENDER)
        .agg(
            F.count("*").alias("files"),
            F.count_if(F.col("outcome") == "refused").alias("refused_files"),
            F.sum("quarantined_records").alias("quarantined_records"),
        )
    )
    validated_df = check_requests(as_raw_requests(bronze.records()), offices, policy)
    validation_counts_df = validated_df.groupBy(*SENDER).agg(
        F.count_if(~F.col("is_valid")).alias("rejected_records"),
        F.count_if("is_valid").alias("valid_records"),
    )
    senders_df = (
        union_all([load_counts_df, validation_counts_df])
        .groupBy(*SENDER)
        .agg(*(total(name).alias(name) for name in FUNNEL))
    )
    received_count = (
        F.col("quarantined_records")
        + F.col("rejected_records")
        + F.col("valid_records")
    )
    return senders_df.withColumn(
        "valid_share", F.try_divide("valid_records", received_count)
    )


def sender_quality_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each sender's data passes ingestion and validation."""
    bronze = ingest_deliveries(
        read_table(spark, data_dir, "request_files"), create_scratch_dir(spark, "lake")
    )
    return score_senders(bronze, load_offices(spark, data_dir))


def check_office_schema(
    export_df: DataFrame, policy: SilverPolicy = DEFAULT_SILVER
) -> DataFrame:
    """Return a validation status and counts for each expected or actual office export column."""
    header_counts = Counter(normalize_column_names(export_df))
    column_names = list(dict.fromkeys([*OFFICE_FIELDS, *header_counts]))
    df = normalize_headers(export_df)
    malformed_checks = {
        "telefono_contacto": lambda text: F.length(digits_only(text))
        < policy.office_phone_min_digits,
        "email_contacto": lambda text: ~matches(text, policy.email_pattern),
    }

    def build_metrics(name: str) -> list[Column]:
        column = (
            F.col(f"_{df.columns.index(name)}") if name in df.columns else F.lit(None)
        )
        value = present(column.cast("string"), policy.null_tokens)
        num_malformed = F.count_if(
            malformed_checks[name](value) if name in malformed_checks else F.lit(False)
        )
        num_duplicates = (
            duplicate_count(value) if name == "office_id" else F.lit(0).cast("long")
        )
        status = (
            F.when(F.lit(name not in header_counts), "absent")
            .when(F.lit(name not in OFFICE_FIELDS), "unexpected")
            .when(F.lit(header_counts[name] > 1), "repeated")
            .when(num_malformed + num_duplicates > 0, "dirty")
        )
        return [
            status.otherwise("ok").alias("verdict"),
            F.count(value).alias("present_count"),
            F.count_if(value.isNull()).alias("missing_count"),
            num_malformed.alias("malformed_count"),
            num_duplicates.alias("duplicate_count"),
        ]

    positional_df = df.toDF(*(f"_{position}" for position in range(len(df.columns))))
    return aggregate_by_name(
        positional_df,
        "column_name",
        {name: build_metrics(name) for name in column_names},
    )


def office_schema_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the office export's columns, value formats and key against the expected schema."""
    return check_office_schema(
        read_export(spark, data_dir, "raw_offices", with_order=False)
    )
