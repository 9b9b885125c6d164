"""Data quality profile of a Silver run: a few dozen counts keyed by dataset, metric and field."""

from collections.abc import Mapping

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civiclake.functions.text import null_if_token
from civiclake.operators.columns import unpivot_fields
from civiclake.operators.quantiles import count_outliers
from civiclake.policy import SilverPolicy
from civiclake.vocabulary import MEASURE_FIELDS

# Placeholder field name for table-level metrics.
WHOLE_TABLE = "*"

# Metrics that count the raw rows where a field is missing or is set to null by cleaning.
UNUSABLE_VALUE_METRICS = {
    "rating_out_of_range_raw": "satisfaction_rating",
    "latitude_out_of_range_raw": "latitude",
    "longitude_out_of_range_raw": "longitude",
    "invalid_phone_raw": "contact_phone",
    "invalid_email_raw": "contact_email",
}

# Values keyed by (metric, field).
Metrics = dict[tuple[str, str], float]


def raw_key(key: str, policy: SilverPolicy) -> Column:
    """Return the key used for pre-cleaning counts: untrimmed, with null tokens converted to null."""
    return null_if_token(F.col(key), policy.null_tokens)


def raw_error_counts() -> dict[str, Column]:
    """Return aggregates over cleaned rows that count errors in the raw data, keyed by metric."""
    return {
        "invalid_date_order_raw": F.count_if(F.col("elapsed_hours") < 0),
        **{
            name: F.count_if(F.isnull(field))
            for name, field in UNUSABLE_VALUE_METRICS.items()
        },
    }


def volume_metrics(
    key: str, stage: str, row_count: int, distinct_key_count: int
) -> Metrics:
    return {
        (f"rows_{stage}", WHOLE_TABLE): row_count,
        (f"duplicate_{key}_{stage}", WHOLE_TABLE): row_count - distinct_key_count,
    }


def null_metrics(df: DataFrame) -> Metrics:
    """Compute each column's null count (``nulls``) and null fraction (``null_pct``, 0 to 1) in one pass."""
    row_count, *non_null_counts = df.selectExpr(
        "count(*)", *(f"count(`{column}`)" for column in df.columns)
    ).first()
    null_counts = {
        column: row_count - count for column, count in zip(df.columns, non_null_counts)
    }
    null_fractions = {
        ("null_pct", column): count / max(row_count, 1)
        for column, count in null_counts.items()
    }
    return {
        ("nulls", column): count for column, count in null_counts.items()
    } | null_fractions


def outlier_metrics(requests: DataFrame, policy: SilverPolicy) -> Metrics:
    field_values = unpivot_fields(requests, MEASURE_FIELDS)
    counts = count_outliers(
        field_values, "field_name", "field_value", policy.outlier_fence_width
    )
    return {("outliers_clean", field): counts.get(field, 0) for field in MEASURE_FIELDS}


def build_report_table(spark: SparkSession, report: Mapping[str, Metrics]) -> DataFrame:
    """Build a DataFrame with one row per dataset, metric and field."""
    rows = [
        (dataset, *key, float(value))
        for dataset, metrics in report.items()
        for key, value in metrics.items()
    ]
    columns = ["dataset", "metric", "field_name", "metric_value"]
    return spark.createDataFrame(pa.table(list(zip(*sorted(rows))), columns))


def build_report_document(report: Mapping[str, Metrics]) -> dict:
    """Build a dict nested by dataset, metric and, for column-level metrics, field."""
    document = {dataset: {} for dataset in report}
    for dataset, metrics in report.items():
        for (metric, field), value in sorted(metrics.items()):
            if field == WHOLE_TABLE:
                document[dataset][metric] = value
            else:
                document[dataset].setdefault(metric, {})[field] = value
    return document
