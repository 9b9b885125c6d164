"""Data quality rules for requests, and violation counts for the quality log."""

from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civiclake.functions.records import count_non_null_fields
from civiclake.functions.text import digits_only, matches, is_in
from civiclake.operators.dedup import duplicate_count
from civiclake.operators.joins import flag_membership
from civiclake.operators.rules import Rule, apply_rules, validation_counts
from civiclake.plans.cleaning import clean, parse_fields
from civiclake.policy import DEFAULT_SILVER, SilverPolicy
from civiclake.vocabulary import CLOSED, REQUIRED_FIELDS

HOURS_WARNING = "resolution_hours_coherent"
STRICT_HOURS_RULE = "resolution_hours_exact"
DUPLICATES_WARNING = "request_id_duplicates"

# The rules that can reject a cleaned row under the default policy.
REJECT_RULES = (
    "request_id_not_null",
    "request_id_pattern",
    "status_allowed",
    "channel_allowed",
    "closed_after_created",
    "category_in_oficinas",
    "required_fields",
)

# Row-level rules in quality log order. The log ends with the duplicates warning.
LOGGED_RULES = (
    "request_id_not_null",
    "request_id_pattern",
    "status_allowed",
    "channel_allowed",
    "satisfaction_rating_range",
    "latitude_range",
    "longitude_range",
    "closed_after_created",
    HOURS_WARNING,
    "category_in_oficinas",
    "email_format",
    "phone_format",
    "required_fields",
)


@cache
def record_rules(policy: SilverPolicy = DEFAULT_SILVER) -> tuple[Rule, ...]:
    """Return the rules for errors that cleaning cannot fix."""
    hours = F.col("resolution_hours")
    days_open = F.datediff("closed_at", "created_at")
    rules = [
        Rule("request_id_not_null", F.isnull("request_id")),
        Rule(
            "request_id_pattern",
            ~matches(F.col("request_id"), policy.request_id_pattern),
        ),
        Rule("status_allowed", ~is_in(F.col("status"), policy.statuses)),
        Rule("channel_allowed", ~is_in(F.col("channel"), policy.channels)),
        Rule("closed_after_created", (F.col("status") == CLOSED) & (days_open < 0)),
        Rule("category_in_oficinas", ~F.col("known_category")),
        Rule(
            "required_fields",
            count_non_null_fields(REQUIRED_FIELDS) < len(REQUIRED_FIELDS),
        ),
        Rule(
            HOURS_WARNING,
            F.abs(hours - days_open * 24.0) > policy.hours_tolerance,
            rejects=False,
        ),
    ]
    if policy.strict_hours_tolerance is not None:
        hours_diff = F.abs(hours - F.col("elapsed_hours"))
        rules.append(
            Rule(STRICT_HOURS_RULE, hours_diff > policy.strict_hours_tolerance)
        )
    return tuple(rules)


@cache
def value_rules(policy: SilverPolicy = DEFAULT_SILVER) -> tuple[Rule, ...]:
    """Return the range and format rules. On cleaned rows, they verify that invalid values were nulled."""
    phone_length = F.length(digits_only(F.col("contact_phone")))
    rating_in_range = F.col("satisfaction_rating").between(*policy.rating_range)
    return (
        Rule("satisfaction_rating_range", ~rating_in_range),
        Rule("latitude_range", F.abs("latitude") > 90),
        Rule("longitude_range", F.abs("longitude") > 180),
        Rule("email_format", ~matches(F.col("contact_email"), policy.email_pattern)),
        Rule("phone_format", phone_length != policy.phone_digits),
    )


def check_requests(
    raw: DataFrame,
    offices: DataFrame,
    policy: SilverPolicy = DEFAULT_SILVER,
    extra_rules: Sequence[Rule] = (),
) -> DataFrame:
    """Clean raw requests and add ``failed_rules``, ``warnings`` and ``is_valid`` to every row.

    When the office lookup is broadcast, this requires no shuffle. It also supports streaming DataFrames.
    """
    flagged = flag_membership(
        clean(raw, offices, policy),
        "category",
        offices.select("categoria_principal"),
        "known_category",
        spread_by=["row_id"],
    )
    return apply_rules(flagged, [*record_rules(policy), *extra_rules]).drop(
        "known_category"
    )


def rejected_rows(validated: DataFrame, id_columns: Sequence[str]) -> DataFrame:
    """Return the raw values and failed rules of rejected rows. Requires ``with_raw_copy`` input."""
    return validated.filter(~F.col("is_valid")).select(
        *id_columns, "raw.*", "failed_rules"
    )


def quality_log_aggregates(policy: SilverPolicy = DEFAULT_SILVER) -> list[Column]:
    """Return the quality log aggregates, except the duplicate count. Validation must include ``value_rules``."""
    strict_rules = [] if policy.strict_hours_tolerance is None else [STRICT_HOURS_RULE]
    return validation_counts([*LOGGED_RULES, *strict_rules])


def count_violations(
    raw: DataFrame, offices: DataFrame, policy: SilverPolicy = DEFAULT_SILVER
) -> dict[str, int]:
    """Compute only the quality log: total, valid and discarded row counts, and violations per rule.

    A row is counted under every rule it fails.
    """
    validated = check_requests(raw, offices, policy, value_rules(policy))
    # Count duplicates separately so the shuffle includes only the ids, not every counter.
    duplicates = (
        parse_fields(raw.select("request_id"), policy)
        .agg(duplicate_count("request_id"))
        .scalar()
    )
    return (
        validated.agg(*quality_log_aggregates(policy))
        .withColumn(DUPLICATES_WARNING, duplicates)
        .first()
        .asDict()
    )
