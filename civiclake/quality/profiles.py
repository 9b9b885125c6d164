"""Text column profiling: missing rates, frequencies, spelling variants and placeholder values."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civiclake.functions.numbers import safe_ratio, total
from civiclake.functions.text import digits_only, present
from civiclake.operators.columns import (
    values_to_df,
    unpivot_fields,
    trim_to_null,
    union_all,
)
from civiclake.operators.joins import join_lookup
from civiclake.sources.exports import read_raw_offices, read_raw_requests
from civiclake.sources.scratch import materialize
from civiclake.sources.tables import read_silver_requests
from civiclake.vocabulary import (
    CATEGORICAL_FIELDS,
    OFFICE_FIELDS,
    OFFICES_DATASET,
    REQUEST_FIELDS,
    REQUESTS_DATASET,
)

NEARLY_UNIQUE_FIELDS = ("request_id", "citizen_id", "contact_email", "contact_phone")
PLACEHOLDER_SHARE = 0.002


def profile_columns(df: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Compute the missing, distinct and padded counts, length range and mode of each text field."""
    value = F.col("value")
    frequency = F.col("frequency")
    unpivoted_df = unpivot_fields(df, fields).withColumn("value", F.col("field_value"))
    value_counts_df = (
        trim_to_null(unpivoted_df, ["value"])
        .groupBy("field_name", "value")
        .agg(
            F.count("*").alias("frequency"),
            F.count_if(value != F.col("field_value")).alias("padded"),
        )
    )
    missing_count = total(F.when(value.isNull(), frequency))
    non_null_frequency = F.when(value.isNotNull(), frequency)
    most_frequent = F.min(F.when(value.isNotNull(), F.struct(-frequency, value)))
    return (
        union_all(
            [value_counts_df, values_to_df(df.sparkSession, "field_name", fields)]
        )
        .groupBy("field_name")
        .agg(
            total(frequency).alias("total_rows"),
            missing_count.alias("missing_count"),
            safe_ratio(missing_count, total(frequency)).alias("missing_share"),
            F.count(value).alias("distinct_values"),
            total("padded").alias("padded_count"),
            F.min(F.length(value)).alias("min_length"),
            F.max(F.length(value)).alias("max_length"),
            most_frequent["value"].alias("top_value"),
            F.coalesce(F.max(non_null_frequency), F.lit(0)).alias("top_count"),
        )
    )


def label_frequencies(df: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Count rows and distinct raw spellings per field and lowercased label (empty if missing)."""
    label = F.coalesce(F.lower(present(F.col("field_value"))), F.lit(""))
    total_rows = df.agg(F.count("*")).scalar()
    return (
        unpivot_fields(df, fields)
        .groupBy("field_name", "field_value")
        .count()
        .groupBy("field_name", label.alias("label"))
        .agg(
            F.sum("count").alias("row_count"), F.count("field_value").alias("spellings")
        )
        .withColumn("row_share", F.col("row_count") / total_rows)
        .select("field_name", "label", "row_count", "row_share", "spellings")
    )


def find_frequent_values(
    df: DataFrame, fields: Sequence[str], min_share: float
) -> DataFrame:
    """Return the non-null values that occur in at least ``min_share`` of rows, with their counts.

    A bounded-size frequent-items sketch finds all candidates, and only those are counted exactly.
    This avoids shuffling high-cardinality columns.
    """
    freq_items_df = df.freqItems(list(fields), min_share).toDF(*fields)
    candidates_df = unpivot_fields(freq_items_df, fields).withColumn(
        "field_value", F.explode("field_value")
    )
    join_keys = ["field_name", "field_value"]
    values_df = unpivot_fields(df, fields, keep=["row_id"])
    counts_df = (
        join_lookup(
            values_df, materialize(candidates_df), join_keys, ["row_id"], "inner"
        )
        .groupBy(*join_keys)
        .count()
    )
    return counts_df.filter(F.col("count") >= df.agg(F.count("*")).scalar() * min_share)


def raw_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every column of the raw request and office tables."""
    profiles = {
        REQUESTS_DATASET: profile_columns(
            read_raw_requests(spark, data_dir), REQUEST_FIELDS
        ),
        OFFICES_DATASET: profile_columns(
            read_raw_offices(spark, data_dir), OFFICE_FIELDS
        ),
    }
    return union_all(
        df.select(F.lit(name).alias("dataset"), "*") for name, df in profiles.items()
    )


def value_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report label frequencies and spelling variant counts for the raw and Silver requests."""
    tables = {
        "raw": read_raw_requests(spark, data_dir),
        "stored": read_silver_requests(spark, data_dir),
    }
    return union_all(
        label_frequencies(df, CATEGORICAL_FIELDS).select(
            F.lit(name).alias("dataset"), "*"
        )
        for name, df in tables.items()
    )


def approx_placeholder_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely placeholders: ids and contacts too frequent to belong to one request or person."""
    normalized_df = trim_to_null(
        read_raw_requests(spark, data_dir), NEARLY_UNIQUE_FIELDS
    ).withColumns(
        {
            "contact_email": F.lower("contact_email"),
            "contact_phone": F.nullif(digits_only(F.col("contact_phone")), F.lit("")),
        }
    )
    frequent_df = find_frequent_values(
        normalized_df, NEARLY_UNIQUE_FIELDS, PLACEHOLDER_SHARE
    )
    return frequent_df.withColumnRenamed("count", "estimated_count")
