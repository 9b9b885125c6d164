"""Row count reconciliation across the raw, Silver and Gold layers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civiclake.functions.numbers import total
from civiclake.functions.times import month_label
from civiclake.operators.columns import values_to_df, union_all
from civiclake.vocabulary import LIFETIME

UNDATED = "undated"
ROW_METRICS = (
    "raw_rows",
    "rejected_rows",
    "superseded_rows",
    "silver_rows",
    "silver_cost",
)
GOLD_METRICS = ("gold_cells", "gold_requests", "gold_cost")


def _period_label(date_column: str) -> Column:
    return F.coalesce(month_label(F.col(date_column)), F.lit(UNDATED)).alias(
        "period_label"
    )


def reconcile(validated: DataFrame, silver: DataFrame, mart: DataFrame) -> DataFrame:
    """Reconcile raw, Silver and Gold row counts per creation month and for the lifetime period.

    Superseded counts use only the validated raw data: valid rows minus one per request, in the month
    of its latest version. Rows dropped or duplicated in Silver therefore cause a mismatch.
    """
    latest_dates = (
        validated.filter("is_valid")
        .groupBy("request_id")
        .agg(F.max("created_at").alias("day"))
    )
    partial_metrics = [
        validated.groupBy(_period_label("created_at")).agg(
            F.count("*").alias("raw_rows"),
            F.count_if(~F.col("is_valid")).alias("rejected_rows"),
            F.count_if("is_valid").alias("superseded_rows"),
        ),
        latest_dates.groupBy(_period_label("day")).agg(
            (-F.count("*")).alias("superseded_rows")
        ),
        silver.groupBy(_period_label("created_at")).agg(
            F.count("*").alias("silver_rows"),
            F.sum(F.abs("cost_soles")).alias("silver_cost"),
        ),
    ]
    gold_period = F.when(F.col("is_lifetime") == 1, LIFETIME).otherwise(
        _period_label("month_start")
    )
    gold_totals = mart.groupBy(gold_period.alias("period_label")).agg(
        F.count("*").alias("gold_cells"),
        F.sum("total_requests").alias("gold_requests"),
        F.sum("total_cost_soles").alias("gold_cost"),
    )
    exploded_periods = F.explode(F.array("period_label", F.lit(LIFETIME)))
    combined_metrics = union_all(
        [
            values_to_df(mart.sparkSession, "period_label", [LIFETIME]),
            *(
                df.withColumn("period_label", exploded_periods)
                for df in partial_metrics
            ),
            gold_totals,
        ]
    )
    period_totals = combined_metrics.groupBy("period_label").agg(
        *(total(name).alias(name) for name in (*ROW_METRICS, *GOLD_METRICS))
    )
    silver_count = F.col("silver_rows")
    expected_raw_count = (
        F.col("rejected_rows") + F.col("superseded_rows") + silver_count
    )
    is_balanced = (F.col("raw_rows") == expected_raw_count) & (
        silver_count == F.col("gold_requests")
    )
    return period_totals.withColumn("balanced", is_balanced)
