"""Distribution drift and typo detection for categorical values."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civiclake.functions.numbers import total
from civiclake.functions.text import present
from civiclake.functions.times import month_start
from civiclake.inputs import load_offices
from civiclake.operators.columns import values_to_df, unpivot_fields, union_all
from civiclake.operators.joins import join_lookup
from civiclake.policy import DEFAULT_SILVER, SilverPolicy
from civiclake.sources.exports import read_raw_requests
from civiclake.sources.scratch import materialize
from civiclake.sources.tables import read_silver_requests

DRIFT_FIELDS = (
    "channel",
    "request_type",
    "category",
    "status",
    "priority",
    "department",
)
# Additive smoothing for every count, so a label missing from one distribution has a nonzero share.
SMOOTHING = 0.5
MAX_EDITS = 2


def _count_labels(
    df: DataFrame, fields: Sequence[str], keys: Sequence[str] = ()
) -> DataFrame:
    """Count rows per field and lowercased label, using an empty label for missing values.

    Pre-aggregates by raw value so each distinct value is normalized only once per group.
    """
    label = F.coalesce(F.lower(present(F.col("field_value"))), F.lit(""))
    value_counts_df = (
        unpivot_fields(df, fields, keys)
        .groupBy(*keys, "field_name", "field_value")
        .count()
    )
    grouped = value_counts_df.groupBy(*keys, "field_name", label.alias("label"))
    return grouped.agg(F.sum("count").alias("row_count"))


def measure_drift(
    raw_df: DataFrame, history_df: DataFrame, fields: Sequence[str] = DRIFT_FIELDS
) -> DataFrame:
    """Compute the population stability index (PSI) against history, per field and month received.

    With smoothed monthly counts ``a`` and historical counts ``b``, the PSI is
    ``sum(a * ln(a / b)) / sum(a) - sum(b * ln(a / b)) / sum(b)``. The four sums are computed once
    for an empty month, then adjusted for the labels observed in each month. This avoids a cross
    join between months and historical labels.
    """
    history_counts_df = materialize(
        _count_labels(history_df, fields).withColumnRenamed("row_count", "history")
    )
    b = F.coalesce("history", F.lit(0)) + SMOOTHING

    def build_psi_terms(a: Column) -> dict[str, Column]:
        return {"a": a, "b": b, "a_log": a * F.log(a / b), "b_log": b * F.log(a / b)}

    base_terms = build_psi_terms(F.lit(SMOOTHING))
    observed_terms = build_psi_terms(F.col("row_count") + SMOOTHING)
    is_new = F.isnull("history")
    base_sums_df = history_counts_df.groupBy("field_name").agg(
        *(F.sum(term).alias(f"{name}_base") for name, term in base_terms.items())
    )
    with_month_df = raw_df.withColumn("month_start", month_start(F.col("received_at")))
    monthly_df = (
        _count_labels(with_month_df, fields, ["month_start"])
        .join(history_counts_df, ["field_name", "label"], "left")
        .groupBy("field_name", "month_start")
        .agg(
            F.sum("row_count").alias("row_count"),
            F.count_if(is_new).alias("new_values"),
            *(
                (
                    F.sum(observed_terms[n]) - total(F.when(~is_new, base_terms[n]))
                ).alias(n)
                for n in observed_terms
            ),
        )
    )
    sums = {
        name: F.col(name) + F.coalesce(f"{name}_base", F.lit(0.0))
        for name in observed_terms
    }
    psi = F.greatest(sums["a_log"] / sums["a"] - sums["b_log"] / sums["b"], F.lit(0.0))
    return monthly_df.join(base_sums_df, "field_name", "left").select(
        "field_name", "month_start", "row_count", psi.alias("psi"), "new_values"
    )


def suggest_label_fixes(
    raw_df: DataFrame,
    offices: DataFrame,
    policy: SilverPolicy = DEFAULT_SILVER,
    max_edits: int = MAX_EDITS,
) -> DataFrame:
    """List invalid statuses, channels and categories with the closest allowed value by edit distance.

    A label is only compared with allowed values whose length is within ``max_edits`` of its own.
    """
    allowed_by_field = {
        "status": values_to_df(raw_df.sparkSession, "suggestion", policy.statuses),
        "channel": values_to_df(raw_df.sparkSession, "suggestion", policy.channels),
        "category": offices.select(
            F.col("categoria_principal").alias("suggestion")
        ).distinct(),
    }
    length = F.length("suggestion")
    allowed_df = union_all(
        df.withColumn("field_name", F.lit(name))
        for name, df in allowed_by_field.items()
    )
    allowed_df = allowed_df.withColumn(
        "length", F.explode(F.sequence(length - max_edits, length + max_edits))
    )
    labels_df = materialize(_count_labels(raw_df, list(allowed_by_field))).withColumn(
        "length", F.length("label")
    )
    distance = F.levenshtein("label", "suggestion")
    candidate = F.when(
        distance <= max_edits, F.struct(distance.alias("edit_distance"), "suggestion")
    )
    return (
        join_lookup(
            labels_df.filter(F.col("length") > 0),
            allowed_df,
            ["field_name", "length"],
            ["label"],
        )
        .groupBy("field_name", "label", "row_count")
        .agg(F.min(candidate).alias("best"))
        .select(
            "field_name", "label", "row_count", "best.suggestion", "best.edit_distance"
        )
        .filter(~F.col("edit_distance").eqNullSafe(0))
    )


def label_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the monthly drift of incoming labels relative to the Silver requests."""
    return measure_drift(
        read_raw_requests(spark, data_dir), read_silver_requests(spark, data_dir)
    )


def label_typo_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest corrections for raw labels that would fail validation."""
    return suggest_label_fixes(
        read_raw_requests(spark, data_dir), load_offices(spark, data_dir)
    )
