"""Table-driven data quality checks, so rules can be added without code changes.

Each rule has a ``field_name`` and a ``rule_kind``. ``required`` fails on missing values. The other
kinds skip missing values: ``allowed`` checks the lowercased value against ``allowed_values``;
``range``, ``digits`` and ``length`` check that the numeric value, digit count or string length is
between ``min_value`` and ``max_value``; and ``unique`` fails on every occurrence after the first.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civiclake.functions.numbers import parse_double, finite
from civiclake.functions.text import digits_only, is_in
from civiclake.operators.columns import unpivot_fields, trim_to_null
from civiclake.operators.joins import join_lookup
from civiclake.sources.exports import read_raw_requests
from civiclake.sources.tables import read_table
from civiclake.vocabulary import REQUEST_FIELDS

RULE_KINDS = ("required", "allowed", "range", "digits", "length", "unique")


def _range_check_value(value: Column) -> Column:
    """Return the number, digit count or length to compare with the rule's bounds."""
    kind = F.col("rule_kind")
    return (
        F.when(kind == "range", parse_double(value))
        .when(kind == "digits", F.length(digits_only(value)))
        .when(kind == "length", F.length(value))
    )


def _fails_rule(value: Column, range_value: Column) -> Column:
    kind = F.col("rule_kind")
    lower_bound, upper_bound = (
        F.coalesce(F.nanvl(bound_col, F.lit(None)), F.lit(float(default)))
        for bound_col, default in (("min_value", "-inf"), ("max_value", "inf"))
    )
    is_valid = (
        F.when(kind == "required", value.isNotNull())
        .when(kind == "allowed", F.array_contains("allowed_values", F.lower(value)))
        .otherwise(finite(range_value).between(lower_bound, upper_bound))
    )
    return ~F.coalesce(is_valid, F.lit(False))


def _select_rule_values(raw_df: DataFrame, rules_df: DataFrame) -> DataFrame:
    """Unpivot and trim only the request fields referenced by the rules."""
    rule_fields = sorted(
        field for (field,) in rules_df.select("field_name").distinct().collect()
    )
    if not rule_fields:
        raw_df = raw_df.limit(0)
        rule_fields = REQUEST_FIELDS
    return trim_to_null(
        unpivot_fields(raw_df, rule_fields, keep=["row_id"]), ["field_value"]
    )


def _count_row_violations(raw_df: DataFrame, rules_df: DataFrame) -> DataFrame:
    value = F.col("field_value")
    is_checked = value.isNotNull() | (F.col("rule_kind") == "required")
    return (
        join_lookup(
            _select_rule_values(raw_df, rules_df),
            rules_df,
            ["field_name"],
            ["row_id"],
            "inner",
        )
        .withColumn("size", _range_check_value(value))
        .groupBy("rule_id")
        .agg(
            F.count_if(is_checked).alias("checked_rows"),
            F.count_if(is_checked & _fails_rule(value, F.col("size"))).alias(
                "failed_rows"
            ),
        )
    )


def _count_uniqueness_violations(raw_df: DataFrame, rules_df: DataFrame) -> DataFrame:
    counts_df = (
        _select_rule_values(raw_df, rules_df)
        .groupBy("field_name")
        .agg(
            F.count("field_value").alias("checked_rows"),
            (F.count("field_value") - F.count_distinct("field_value")).alias(
                "failed_rows"
            ),
        )
    )
    return rules_df.join(counts_df, "field_name").select(
        "rule_id", "checked_rows", "failed_rows"
    )


def evaluate_rules(raw_df: DataFrame, rules_df: DataFrame) -> DataFrame:
    """Return the checked and failed row counts and the outcome of each rule.

    The outcome is ``passed``, ``warned``, ``failed`` or ``invalid``.
    """
    kind = F.col("rule_kind")
    is_supported = is_in(F.col("field_name"), REQUEST_FIELDS) & is_in(kind, RULE_KINDS)
    counts_df = _count_row_violations(
        raw_df, rules_df.filter(is_supported & (kind != "unique"))
    ).unionByName(
        _count_uniqueness_violations(
            raw_df, rules_df.filter(is_supported & (kind == "unique"))
        )
    )
    outcome = (
        F.when(F.isnull("failed_rows"), "invalid")
        .when(F.col("failed_rows") == 0, "passed")
        .when(F.col("severity") == "reject", "failed")
        .otherwise("warned")
    )
    count_cols = (
        F.when(is_supported, F.coalesce(name, F.lit(0))).alias(name)
        for name in ("checked_rows", "failed_rows")
    )
    results_df = rules_df.join(counts_df, "rule_id", "left").select(
        "rule_id", "severity", *count_cols
    )
    return results_df.withColumn("outcome", outcome).drop("severity")


def configured_rule_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate every configured rule against the raw requests."""
    rules_df = read_table(spark, data_dir, "quality_rules")
    return evaluate_rules(read_raw_requests(spark, data_dir), rules_df)
