"""Infer candidate data quality rules from historical data and evaluate them on raw requests.

Each candidate maps a row to an ``outcome`` under a ``condition``: a categorical value, a pattern,
the result of a null or range check, or, for a functional dependency, one field's value given another.
Historical data determines which outcomes a rule accepts. Both tables are therefore profiled with the
same aggregation, and all later steps operate on counts.
"""

from collections.abc import Mapping, Sequence
from itertools import permutations
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civiclake.functions.numbers import finite, parse_number, safe_ratio, total
from civiclake.functions.records import with_codegen_barrier
from civiclake.operators.columns import (
    build_projection,
    apply_projections,
    trim_to_null,
    union_all,
)
from civiclake.operators.joins import join_lookup
from civiclake.sources.exports import read_raw_requests
from civiclake.sources.scratch import materialize
from civiclake.sources.tables import read_silver_requests
from civiclake.vocabulary import (
    CATEGORICAL_FIELDS,
    NUMERIC_FIELDS,
    LOCATION_FIELDS,
    REQUEST_FIELDS,
)

# Minimum fraction of checked historical rows that must pass for a rule to be proposed.
MIN_CONFIDENCE = 0.97
# Minimum relative frequency of an accepted value or pattern. This also caps the size of each allowlist.
MIN_VALUE_SHARE = 0.003
# Fraction of historical values excluded from each tail when inferring a range.
RANGE_TAIL = 0.005
# Dependency rules skip determinant values with fewer historical occurrences than this.
MIN_SUPPORT = 5

CODE_FIELDS = ("request_id", "citizen_id", "office_id", "contact_phone")
# Every ordered pair of fields within a group is a candidate functional dependency.
RELATED_FIELDS = (
    (*LOCATION_FIELDS, "office_id"),
    ("category", "subcategory", "office_id"),
    ("channel", "request_type", "status", "priority"),
)

_RULE_KEY = ["rule_kind", "field_name", "given_field"]
_CONDITION_KEY = [*_RULE_KEY, "condition"]


class _CandidateRule(NamedTuple):
    """A rule to evaluate. ``outcome`` and, for dependencies, ``given`` name its input columns."""

    kind: str
    field: str
    outcome: str
    given: str = ""


def _pattern(code: Column) -> Column:
    """Replace each run of uppercase letters, lowercase letters and digits with ``A``, ``a`` and ``9``."""
    for regex, symbol in (("[A-Z]+", "A"), ("[a-z]+", "a"), ("[0-9]+", "9")):
        code = F.regexp_replace(code, regex, symbol)
    return code


def learn_ranges(history_df: DataFrame) -> dict[str, tuple[float, float]]:
    """Return lower and upper percentile bounds for each numeric field that has finite values."""
    percentiles = [RANGE_TAIL, 1 - RANGE_TAIL]
    bounds_df = history_df.agg(
        *(F.percentile_approx(finite(F.col(f)), percentiles) for f in NUMERIC_FIELDS)
    )
    return {
        field: tuple(bounds)
        for field, bounds in zip(NUMERIC_FIELDS, bounds_df.first())
        if bounds
    }


def _count_outcomes(df: DataFrame, candidates: Sequence[_CandidateRule]) -> DataFrame:
    """Pre-aggregate on the candidates' low-cardinality columns, then unpivot the counts by candidate."""
    columns = sorted(
        {name for rule in candidates for name in (rule.outcome, rule.given) if name}
    )
    stack_args = ", ".join(
        f"'{kind}', '{field}', '{given}', {given or repr('')}, {outcome}"
        for kind, field, outcome, given in candidates
    )
    stack_expr = f"stack({len(candidates)}, {stack_args}) AS ({', '.join(_CONDITION_KEY)}, outcome)"
    grouped = df.withColumn(
        columns[0], with_codegen_barrier(F.col(columns[0]))
    ).groupBy(*columns)
    return grouped.count().selectExpr(stack_expr, "count")


def _profile_rule_outcomes(
    df: DataFrame, ranges: Mapping[str, tuple[float, float]]
) -> DataFrame:
    """Count rows per candidate rule, condition and outcome. Failed required and range checks yield ""."""
    outcomes = {
        f"{field}_present": F.expr(f"nvl2({field}, 'any value', '')")
        for field in REQUEST_FIELDS
    }
    outcomes |= {f"{field}_pattern": _pattern(F.col(field)) for field in CODE_FIELDS}
    for field, (low, high) in ranges.items():
        in_range = parse_number(F.col(field)).between(low, high)
        outcomes[f"{field}_range"] = F.when(in_range, f"{low} to {high}").when(
            F.isnotnull(field), ""
        )
    rule_groups = [
        [
            _CandidateRule("required", field, f"{field}_present")
            for field in REQUEST_FIELDS
        ],
        [
            *(
                _CandidateRule("pattern", field, f"{field}_pattern")
                for field in CODE_FIELDS
            ),
            *(_CandidateRule("range", field, f"{field}_range") for field in ranges),
        ],
        *(
            [
                *(
                    _CandidateRule("allowed", field, field)
                    for field in fields
                    if field in CATEGORICAL_FIELDS
                ),
                *(
                    _CandidateRule("dependency", field, field, given)
                    for given, field in permutations(fields, 2)
                ),
            ]
            for fields in RELATED_FIELDS
        ),
    ]
    strings_df = df.selectExpr(
        *(f"string({field}) AS {field}" for field in REQUEST_FIELDS)
    )
    strings_df = apply_projections(
        trim_to_null(strings_df, REQUEST_FIELDS),
        build_projection(CATEGORICAL_FIELDS, F.lower),
        outcomes,
    )
    counts_df = union_all(
        _count_outcomes(strings_df, rules) for rules in rule_groups
    ).dropna()
    return materialize(
        counts_df.groupBy(*_CONDITION_KEY, "outcome").agg(F.sum("count").alias("count"))
    )


def _learn_accepted_outcomes(profile_df: DataFrame) -> DataFrame:
    """Return the array of accepted outcomes for each rule and condition with sufficient support."""
    kind = F.col("rule_kind")
    outcome = F.col("outcome")
    stats_df = profile_df.groupBy(*_CONDITION_KEY).agg(
        F.sum("count").alias("support"),
        F.max(F.struct("count", "outcome")).alias("commonest"),
    )
    is_accepted = (
        F.when(kind == "dependency", outcome == F.col("commonest.outcome"))
        .when(
            kind.isin("allowed", "pattern"),
            F.col("count") >= F.col("support") * MIN_VALUE_SHARE,
        )
        .otherwise(outcome != "")
    )
    supported_df = join_lookup(
        profile_df, stats_df, _CONDITION_KEY, ["outcome"]
    ).filter(F.col("support") >= MIN_SUPPORT)
    accepted_outcomes = F.sort_array(F.collect_list(F.when(is_accepted, outcome)))
    return materialize(
        supported_df.groupBy(*_CONDITION_KEY).agg(accepted_outcomes.alias("accepted"))
    )


def _find_constant_dependencies(accepted_df: DataFrame) -> DataFrame:
    """Return dependencies whose expected value is the same for every determinant value."""
    dependencies = accepted_df.filter(F.col("rule_kind") == "dependency").groupBy(
        *_RULE_KEY
    )
    return dependencies.agg(
        (F.min("accepted") == F.max("accepted")).alias("same")
    ).filter("same")


def _evaluate_candidate_rules(
    profile_df: DataFrame, accepted_df: DataFrame
) -> DataFrame:
    failed_count = F.when(
        ~F.array_contains("accepted", F.col("outcome")), F.col("count")
    )
    return (
        join_lookup(profile_df, accepted_df, _CONDITION_KEY, ["outcome"], "inner")
        .groupBy(*_RULE_KEY)
        .agg(
            F.sum("count").alias("checked_rows"),
            total(failed_count).alias("failed_rows"),
        )
    )


def propose_rules(
    history_df: DataFrame, raw_df: DataFrame, min_confidence: float = MIN_CONFIDENCE
) -> DataFrame:
    """Return one row per rule supported by historical data, with its accepted values and raw failure rate."""
    ranges = learn_ranges(history_df)
    profile_df = _profile_rule_outcomes(history_df, ranges)
    accepted_df = _learn_accepted_outcomes(profile_df)
    confidence = 1 - F.col("failed_rows") / F.col("checked_rows")
    supported_rules_df = (
        _evaluate_candidate_rules(profile_df, accepted_df)
        .select(
            *_RULE_KEY,
            F.col("checked_rows").alias("history_rows"),
            confidence.alias("confidence"),
        )
        .filter(F.col("confidence") >= min_confidence)
        .join(_find_constant_dependencies(accepted_df), _RULE_KEY, "left_anti")
    )
    dependency_description = F.concat(
        F.lit("the usual value for its "), F.col("given_field")
    )
    return (
        supported_rules_df.join(
            accepted_df.filter(F.col("given_field") == ""), _RULE_KEY, "left"
        )
        .join(
            _evaluate_candidate_rules(
                _profile_rule_outcomes(raw_df, ranges), accepted_df
            ),
            _RULE_KEY,
            "left",
        )
        .fillna(0, ["checked_rows", "failed_rows"])
        .select(
            *_RULE_KEY,
            F.coalesce(F.array_join("accepted", ", "), dependency_description).alias(
                "accepts"
            ),
            "history_rows",
            "confidence",
            "checked_rows",
            "failed_rows",
            safe_ratio("failed_rows", "checked_rows").alias("failed_share"),
        )
    )


def suggest_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest required-field, allowed-value, range, pattern and dependency rules from Silver requests."""
    return propose_rules(
        read_silver_requests(spark, data_dir), read_raw_requests(spark, data_dir)
    )
