"""Declarative row-level data quality rules, evaluated in a single projection."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Rule:
    """A named data quality check. A row fails when ``violated`` is true; null counts as passing.

    A failure rejects the row, or only adds a warning if ``rejects`` is false.
    """

    name: str
    violated: Column
    rejects: bool = True


def _violated_rule_names(rules: Iterable[Rule]) -> Column:
    sorted_rules = sorted(rules, key=lambda rule: rule.name)
    return F.concat_ws(
        ",", *(F.when(rule.violated, rule.name) for rule in sorted_rules)
    )


def apply_rules(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add ``failed_rules`` and ``warnings`` (sorted, comma-separated rule names) and an ``is_valid`` flag."""
    validated = df.withColumns(
        {
            "failed_rules": _violated_rule_names(
                rule for rule in rules if rule.rejects
            ),
            "warnings": _violated_rule_names(
                rule for rule in rules if not rule.rejects
            ),
        }
    )
    return validated.withColumn("is_valid", F.col("failed_rules") == "")


def violates_rule(rule_name: str) -> Column:
    """Return whether a row from ``apply_rules`` violates the named rule, as either a rejection or a warning."""
    return (
        F.find_in_set(F.lit(rule_name), F.concat_ws(",", "failed_rules", "warnings"))
        > 0
    )


def validation_counts(rule_names: Iterable[str]) -> list[Column]:
    """Build aggregates over ``apply_rules`` output: total, valid and discarded counts, and violations per rule."""
    return [
        F.count("*").alias("total_records"),
        F.count_if("is_valid").alias("valid_records"),
        F.count_if(~F.col("is_valid")).alias("discarded_records"),
        *(F.count_if(violates_rule(name)).alias(name) for name in rule_names),
    ]
