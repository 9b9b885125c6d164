"""Audit reports for cleaning changes, deduplication decisions and duration consistency."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from civiclake.functions.records import count_differing_fields, count_exclusive_fields
from civiclake.inputs import load_validated_requests, load_offices
from civiclake.operators.columns import values_to_df, trim_to_null, union_all
from civiclake.operators.dedup import top_per_key
from civiclake.plans.cleaning import clean, parse_fields, with_raw_copy
from civiclake.plans.silver import version_sort_order, candidates
from civiclake.policy import DEFAULT_SILVER, SilverPolicy
from civiclake.sources.exports import read_raw_requests
from civiclake.vocabulary import NUMERIC_FIELDS, REQUEST_FIELDS, TIME_FIELDS


def count_cleaning_changes(
    raw_df: DataFrame, offices: DataFrame, policy: SilverPolicy = DEFAULT_SILVER
) -> DataFrame:
    """Count the values per field that cleaning left missing, filled, nulled, rewrote or kept."""

    def build_stack_entry(field: str) -> str:
        # Successfully parsed dates and numbers count as kept, regardless of their raw format.
        changed_sql = (
            "false"
            if field in (*TIME_FIELDS, *NUMERIC_FIELDS)
            else f"{field} != raw.{field}"
        )
        return f"'{field}', raw.{field}, {field} IS NOT NULL, {changed_sql}"

    stack_args = ", ".join(map(build_stack_entry, REQUEST_FIELDS))
    values_df = clean(with_raw_copy(raw_df), offices, policy).selectExpr(
        f"stack({len(REQUEST_FIELDS)}, {stack_args}) AS (field_name, before, survives, differs)"
    )
    values_df = trim_to_null(values_df, ["before"], policy.null_tokens)
    was_present = F.isnotnull("before")
    is_present = F.col("survives")
    is_changed = F.col("differs")
    return (
        union_all(
            [values_df, values_to_df(raw_df.sparkSession, "field_name", REQUEST_FIELDS)]
        )
        .groupBy("field_name")
        .agg(
            F.count_if(~was_present & ~is_present).alias("still_missing"),
            F.count_if(~was_present & is_present).alias("filled"),
            F.count_if(was_present & ~is_present).alias("nulled"),
            F.count_if(was_present & is_present & is_changed).alias("rewritten"),
            F.count_if(was_present & is_present & ~is_changed).alias("kept"),
        )
    )


def explain_deduplication(versions_df: DataFrame) -> DataFrame:
    """Return the retained row, runner-up and deciding criterion for each duplicated request."""
    version_counts_df = versions_df.groupBy("request_id").agg(
        F.count("*").alias("versions")
    )
    retained = F.col("kept")
    runner_up = F.col("second")
    version_window = Window.partitionBy("request_id").orderBy(*version_sort_order())
    pairs_df = (
        top_per_key(versions_df, ["request_id"], version_sort_order(), 2, "place")
        .withColumn("kept", F.struct("row_id", "completeness", *REQUEST_FIELDS))
        .select(
            "request_id", "kept", F.lead(retained).over(version_window).alias("second")
        )
        .filter(runner_up.isNotNull())
    )
    decided_by = (
        F.when(retained.created_at != runner_up.created_at, "date")
        .when(retained.completeness != runner_up.completeness, "completeness")
        .otherwise("file_order")
    )
    return pairs_df.join(
        version_counts_df.filter(F.col("versions") > 1), "request_id"
    ).select(
        "request_id",
        "versions",
        retained.row_id.alias("kept_row_id"),
        runner_up.row_id.alias("runner_up_row_id"),
        decided_by.alias("decided_by"),
        retained.completeness.alias("kept_completeness"),
        count_differing_fields("kept", "second", REQUEST_FIELDS).alias(
            "differing_fields"
        ),
        count_exclusive_fields("second", "kept", REQUEST_FIELDS).alias("lost_fields"),
    )


def compare_durations(raw_df: DataFrame) -> DataFrame:
    """Compare reported hours with the elapsed time from creation to closing, per office."""
    elapsed = F.col("elapsed_hours")
    gap = F.col("gap")
    is_comparable = F.isnotnull(F.col("resolution_hours") - elapsed) & F.isnotnull(
        "office_id"
    )
    return (
        parse_fields(raw_df)
        .withColumn(
            "gap", F.when(elapsed >= 0, F.abs(F.col("resolution_hours") - elapsed))
        )
        .groupBy("office_id")
        .agg(
            F.count_if(is_comparable).alias("compared_rows"),
            F.count_if(is_comparable & (elapsed < 0)).alias("inverted_rows"),
            F.count_if(gap <= 1).alias("within_1h"),
            F.count_if((gap > 1) & (gap <= 24)).alias("within_24h"),
            F.count_if(gap > 24).alias("beyond_24h"),
            F.max(gap).alias("max_gap_hours"),
        )
        .filter(F.col("compared_rows") > 0)
    )


def cleaning_change_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the changes made to each column by the first cleaning pass."""
    return count_cleaning_changes(
        read_raw_requests(spark, data_dir), load_offices(spark, data_dir)
    )


def duplicate_resolution_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which row Silver retained for each duplicated request, and why."""
    return explain_deduplication(candidates(load_validated_requests(spark, data_dir)))


def duration_coherence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each office's reported hours for consistency with its timestamps."""
    return compare_durations(read_raw_requests(spark, data_dir))
