"""Format checks and standardization for raw values, and recovery of quarantined rows."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civiclake.functions.numbers import (
    NON_NEGATIVE_BOUNDS,
    parse_number,
    safe_ratio,
    normalize_decimal_separator,
)
from civiclake.functions.records import with_codegen_barrier
from civiclake.functions.text import (
    digits_only,
    matches,
    normalize_phone,
    null_unless_matching,
    normalize_code,
    trimmed,
    without_spaces,
)
from civiclake.functions.times import (
    DAY_FIRST_PATTERN,
    ISO_DATE_PATTERN,
    ISO_TIMESTAMP_PATTERN,
    day_first_to_iso,
    parse_time,
)
from civiclake.inputs import load_offices
from civiclake.operators.columns import aggregate_by_name, map_columns, trim_to_null
from civiclake.plans.cleaning import with_raw_copy
from civiclake.plans.validation import check_requests, rejected_rows
from civiclake.policy import DEFAULT_SILVER, SilverPolicy
from civiclake.sources.exports import read_raw_requests
from civiclake.sources.scratch import materialize, create_scratch_dir
from civiclake.sources.tables import write_table
from civiclake.vocabulary import NUMERIC_FIELDS, REQUEST_FIELDS, TIME_FIELDS

# Minimum number of digits for each code field.
CODE_WIDTHS = {"request_id": 4, "office_id": 4, "citizen_id": 8}
CURRENCY_PREFIX = "S/"
DATE_FORMS = ("missing", "iso_date", "iso_datetime", "impossible", "day_first", "other")


def classify_values(
    raw_df: DataFrame, policy: SilverPolicy = DEFAULT_SILVER
) -> DataFrame:
    """Count missing, malformed, out-of-range and usable values for each typed field."""
    parse_exprs = {
        **{field: parse_time(F.col(field)) for field in TIME_FIELDS},
        **{field: parse_number(F.col(field)) for field in NUMERIC_FIELDS},
        "contact_email": null_unless_matching(
            F.col("contact_email"), policy.email_pattern
        ),
        "contact_phone": normalize_phone(
            digits_only(F.col("contact_phone")), policy.phone_digits
        ),
    }
    ranges = {
        "satisfaction_rating": policy.rating_range,
        "resolution_hours": NON_NEGATIVE_BOUNDS,
        "cost_soles": NON_NEGATIVE_BOUNDS,
        "latitude": policy.latitude_range,
        "longitude": policy.longitude_range,
    }

    def build_metrics(field: str) -> list[Column]:
        value = F.col(f"{field}_read")
        is_usable = (
            value.between(*ranges[field]) if field in ranges else value.isNotNull()
        )
        return [
            (F.count("*") - F.count(field)).alias("missing_count"),
            (F.count(field) - F.count(value)).alias("malformed_count"),
            (F.count(value) - F.count_if(is_usable)).alias("out_of_range_count"),
            F.count_if(is_usable).alias("usable_count"),
        ]

    parsed_df = trim_to_null(raw_df, parse_exprs, policy.null_tokens).withColumns(
        {f"{field}_read": expr for field, expr in parse_exprs.items()}
    )
    return aggregate_by_name(
        parsed_df, "field_name", {field: build_metrics(field) for field in parse_exprs}
    )


def date_form(text: Column) -> Column:
    """Classify a trimmed date string as one of ``DATE_FORMS``."""
    return (
        F.when(text.isNull(), "missing")
        .when(matches(text, DAY_FIRST_PATTERN), "day_first")
        .when(~matches(text, ISO_TIMESTAMP_PATTERN), "other")
        .when(parse_time(text).isNull(), "impossible")
        .when(matches(text, ISO_DATE_PATTERN), "iso_date")
        .otherwise("iso_datetime")
    )


def count_date_forms(raw_df: DataFrame) -> DataFrame:
    """Count values per time field and date format, including zero counts."""
    formats_df = map_columns(trim_to_null(raw_df, TIME_FIELDS), TIME_FIELDS, date_form)

    def build_format_stats(field: str, format_name: str) -> Column:
        count = F.count_if(F.col(field) == format_name)
        return F.struct(
            F.lit(format_name).alias("date_form"),
            count.alias("row_count"),
            safe_ratio(count, F.count("*")).alias("row_share"),
        )

    metrics = {
        field: [
            F.array(
                *(build_format_stats(field, format_name) for format_name in DATE_FORMS)
            ).alias("forms")
        ]
        for field in TIME_FIELDS
    }
    return aggregate_by_name(formats_df, "field_name", metrics).select(
        "field_name", F.inline("forms")
    )


def _standardize_codes(raw_df: DataFrame, *fields: str) -> DataFrame:
    stripped_df = map_columns(raw_df, fields, without_spaces)
    return stripped_df.withColumns(
        {f: normalize_code(F.col(f), CODE_WIDTHS[f]) for f in fields}
    )


def standardize(raw_df: DataFrame) -> DataFrame:
    """Normalize and pad codes, and parse numbers with varying separators or a currency prefix."""
    return map_columns(
        _standardize_codes(raw_df, *CODE_WIDTHS),
        NUMERIC_FIELDS,
        lambda text: F.regexp_replace(without_spaces(text), f"^{CURRENCY_PREFIX}", ""),
        lambda text: with_codegen_barrier(normalize_decimal_separator(text)),
        parse_number,
    )


def recover_quarantined(
    quarantine_df: DataFrame,
    offices: DataFrame,
    out_dir: str,
    policy: SilverPolicy = DEFAULT_SILVER,
) -> DataFrame:
    """Normalize ids and day-first dates in quarantined rows, then revalidate them.

    Writes the ``recovered`` table with cleaned values and ``still_rejected`` with raw values.
    Returns all cleaned rows with their failed rules before and after the repair.
    """
    df = with_raw_copy(quarantine_df.withColumnRenamed("failed_rules", "failed_before"))
    df = _standardize_codes(df, "request_id", "office_id")
    df = map_columns(df, TIME_FIELDS, lambda text: day_first_to_iso(trimmed(text)))
    validated_df = materialize(check_requests(df, offices, policy))
    write_table(
        validated_df.filter("is_valid").select("row_id", *REQUEST_FIELDS),
        out_dir,
        "recovered",
    )
    write_table(rejected_rows(validated_df, ["row_id"]), out_dir, "still_rejected")
    return validated_df.withColumnsRenamed(
        {"failed_rules": "failed_after", "is_valid": "recovered"}
    )


def raw_value_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing, malformed, out-of-range and usable value counts for each typed raw field."""
    return classify_values(read_raw_requests(spark, data_dir))


def date_format_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the date formats used in the raw time columns."""
    return count_date_forms(read_raw_requests(spark, data_dir))


def standardize_formats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the standardized codes and numbers for each raw row."""
    standardized_df = standardize(read_raw_requests(spark, data_dir))
    return standardized_df.select("row_id", *CODE_WIDTHS, *NUMERIC_FIELDS)


def quarantine_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each rejected row passes validation after its formats are repaired."""
    offices = load_offices(spark, data_dir)
    validated_df = check_requests(
        with_raw_copy(read_raw_requests(spark, data_dir)), offices
    )
    quarantine_df = materialize(rejected_rows(validated_df, ["row_id"]))
    return recover_quarantined(
        quarantine_df, offices, create_scratch_dir(spark, "recovery")
    ).select(
        "row_id",
        "request_id",
        "office_id",
        "created_at",
        "failed_before",
        "failed_after",
        "recovered",
    )
