"""First cleaning pass: parse raw strings into typed, normalised values without dropping any request.

Raw tables have a ``row_id`` of any sortable type that defines their file order. Columns other than
the request fields pass through unchanged.
"""

from functools import cache

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civiclake.functions.numbers import (
    NON_NEGATIVE_BOUNDS,
    parse_double,
    finite,
    null_if_out_of_range,
)
from civiclake.functions.records import with_codegen_barrier
from civiclake.functions.text import (
    digits_only,
    normalize_phone,
    null_if_token,
    null_unless_matching,
    remap,
    trimmed,
)
from civiclake.functions.times import hours_between, parse_time
from civiclake.operators.columns import (
    Projection,
    build_projection,
    apply_projections,
    trim_to_null,
)
from civiclake.operators.dedup import first_per_key
from civiclake.operators.joins import flag_membership
from civiclake.policy import DEFAULT_SILVER, SilverPolicy
from civiclake.vocabulary import (
    CATEGORICAL_FIELDS,
    NUMERIC_FIELDS,
    OFFICE_CATEGORY_FIXES,
    OFFICE_FIELDS,
    REQUEST_FIELDS,
    STATUS_FIXES,
    TIME_FIELDS,
)


def clean_offices(
    raw_df: DataFrame, policy: SilverPolicy = DEFAULT_SILVER
) -> DataFrame:
    """Build the Silver office directory: clean the fields and deduplicate by office id, keeping the first row."""
    phone = digits_only(F.col("telefono_contacto"))
    offices = trim_to_null(raw_df, OFFICE_FIELDS, policy.null_tokens).withColumns(
        {
            "categoria_principal": remap(
                F.lower("categoria_principal"), OFFICE_CATEGORY_FIXES
            ),
            "telefono_contacto": F.when(
                F.length(phone) >= policy.office_phone_min_digits, phone
            ),
            "email_contacto": null_unless_matching(
                F.col("email_contacto"), policy.email_pattern
            ),
        }
    )
    if policy.drop_unkeyed_offices:
        offices = offices.filter(F.isnotnull("office_id"))
    return first_per_key(offices, ["office_id"], [F.asc("row_id")]).select(
        *OFFICE_FIELDS
    )


@cache
def _parse_projections(policy: SilverPolicy) -> tuple[Projection, ...]:
    text_exprs = build_projection(
        REQUEST_FIELDS, lambda value: null_if_token(value, policy.null_tokens)
    )
    typed_exprs = {
        **text_exprs,
        **{field: F.lower(text_exprs[field]) for field in CATEGORICAL_FIELDS},
        **{field: parse_time(text_exprs[field]) for field in TIME_FIELDS},
        **{field: parse_double(text_exprs[field]) for field in NUMERIC_FIELDS},
        # Only plans that read nearly all fields keep the phone column, and only those need the codegen barrier.
        "contact_phone": with_codegen_barrier(digits_only(text_exprs["contact_phone"])),
    }
    normalised_exprs = {
        **build_projection(NUMERIC_FIELDS, finite),
        "status": remap(F.col("status"), STATUS_FIXES),
        "elapsed_hours": hours_between(F.col("created_at"), F.col("closed_at")),
    }
    return build_projection(REQUEST_FIELDS, trimmed), typed_exprs, normalised_exprs


@cache
def _repair_projection(policy: SilverPolicy) -> Projection:
    is_chronological = F.coalesce(F.col("elapsed_hours") >= 0, F.lit(True))
    hours = null_if_out_of_range(
        F.coalesce("resolution_hours", "elapsed_hours"), NON_NEGATIVE_BOUNDS
    )
    closed_date = F.col("closed_at").cast("date")
    return {
        "created_at": F.col("created_at").cast("date"),
        "closed_at": (
            F.when(is_chronological, closed_date)
            if policy.null_inverted_closing
            else closed_date
        ),
        "resolution_hours": F.when(is_chronological, hours),
        "satisfaction_rating": null_if_out_of_range(
            F.col("satisfaction_rating"), policy.rating_range
        ),
        "latitude": null_if_out_of_range(F.col("latitude"), policy.latitude_range),
        "longitude": null_if_out_of_range(F.col("longitude"), policy.longitude_range),
        "contact_email": null_unless_matching(
            F.col("contact_email"), policy.email_pattern
        ),
        "contact_phone": normalize_phone(
            F.col("contact_phone"), policy.phone_digits, policy.phone_country_code
        ),
    }


def parse_fields(raw_df: DataFrame, policy: SilverPolicy = DEFAULT_SILVER) -> DataFrame:
    """Parse each request field independently, without range or cross-field validation.

    Categorical values are lowercased, phone numbers are reduced to digits, and timestamps and numbers
    are parsed or set to null. Timestamps keep their time of day, and ``elapsed_hours`` is the signed
    duration from creation to closing. Missing columns are added as nulls.
    """
    missing = sorted(set(REQUEST_FIELDS) - set(raw_df.columns))
    return apply_projections(
        raw_df,
        {field: F.lit(None).cast("string") for field in missing},
        *_parse_projections(policy)
    )


def clean_values(raw_df: DataFrame, policy: SilverPolicy = DEFAULT_SILVER) -> DataFrame:
    """Parse the fields, null out invalid values, fill missing resolution hours and truncate timestamps to dates."""
    return apply_projections(parse_fields(raw_df, policy), _repair_projection(policy))


def clean(
    raw_df: DataFrame, offices: DataFrame, policy: SilverPolicy = DEFAULT_SILVER
) -> DataFrame:
    """Clean the values and replace office ids missing from the Silver directory (with null by default)."""
    flagged = flag_membership(
        clean_values(raw_df, policy),
        "office_id",
        offices.select("office_id"),
        "known_office",
        spread_by=["row_id"],
    )
    is_unknown_office = F.isnotnull("office_id") & ~F.col("known_office")
    office_id = F.when(is_unknown_office, F.lit(policy.unknown_office_id)).otherwise(
        F.col("office_id")
    )
    return flagged.withColumn("office_id", office_id).drop("known_office")


def with_raw_copy(raw_df: DataFrame) -> DataFrame:
    """Preserve the original request fields in a ``raw`` struct for quarantine and auditing."""
    return raw_df.withColumn("raw", F.struct(*REQUEST_FIELDS))
