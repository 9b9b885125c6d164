"""Silver layer: one valid, typed row per request, with upserts and version history."""

from functools import cache

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from civiclake.functions.records import count_non_null_fields
from civiclake.functions.text import null_if_token, present, text_array
from civiclake.operators.columns import Projection, build_projection, map_columns
from civiclake.operators.dedup import first_per_key
from civiclake.operators.sieve import split_duplicate_candidates
from civiclake.plans.validation import check_requests
from civiclake.policy import DEFAULT_SILVER, SilverPolicy
from civiclake.sources.scratch import materialize
from civiclake.vocabulary import (
    EXTRAS_COLUMN,
    CATEGORICAL_FIELDS,
    NUMERIC_FIELDS,
    REQUEST_FIELDS,
)

# Deduplication precedence: latest creation date, then most non-null fields, then last row in the file.
VERSION_RANK = ("created_at", "completeness", "row_id")


def version_sort_order() -> list[Column]:
    """Return the sort order that puts a request's highest-ranked version first."""
    return [F.desc_nulls_last(column) for column in VERSION_RANK]


@cache
def _second_pass_projection(policy: SilverPolicy) -> Projection:
    days_open = F.datediff("closed_at", "created_at")
    return {
        **build_projection(
            CATEGORICAL_FIELDS, lambda label: null_if_token(label, policy.null_tokens)
        ),
        "resolution_hours": F.coalesce(
            "resolution_hours", F.when(days_open >= 0, days_open * 24.0)
        ),
    }


def candidates(
    validated: DataFrame, policy: SilverPolicy = DEFAULT_SILVER
) -> DataFrame:
    """Filter to valid rows, apply the second cleaning pass and add a ``completeness`` score.

    The second pass handles cases exposed by the first: labels that only match a null token after
    lowercasing, and nulled resolution hours that can be derived from the creation and closing dates.
    """
    valid = validated.filter("is_valid").withColumns(_second_pass_projection(policy))
    if not policy.keep_extra_columns:
        return valid.withColumn("completeness", count_non_null_fields(REQUEST_FIELDS))
    cleaned_extras = F.transform_values(
        EXTRAS_COLUMN, lambda _, text: present(text, policy.null_tokens)
    )
    valid = valid.withColumn(
        EXTRAS_COLUMN, F.map_filter(cleaned_extras, lambda _, text: text.isNotNull())
    )
    return valid.withColumn(
        "completeness", count_non_null_fields(REQUEST_FIELDS) + F.size(EXTRAS_COLUMN)
    )


def silver_columns(policy: SilverPolicy = DEFAULT_SILVER) -> tuple[str, ...]:
    return (
        (*REQUEST_FIELDS, EXTRAS_COLUMN)
        if policy.keep_extra_columns
        else REQUEST_FIELDS
    )


def extra_columns(raw: DataFrame) -> list[str]:
    """Return the export's columns that are neither request fields nor ingestion metadata."""
    return [
        name
        for name in raw.columns
        if name not in (*REQUEST_FIELDS, "row_id", "received_at", "")
    ]


def pack_extra_columns(
    raw: DataFrame, policy: SilverPolicy = DEFAULT_SILVER
) -> DataFrame:
    """Select the request fields and ``row_id``, plus a map of ``extra_columns`` if the policy keeps them."""
    output_columns = [*REQUEST_FIELDS, "row_id"]
    if policy.keep_extra_columns:
        names = tuple(extra_columns(raw))
        values = F.array(
            *(F.col(f"`{name.replace('`', '``')}`").cast("string") for name in names)
        )
        output_columns.append(
            F.map_from_arrays(text_array(names), values.cast("array<string>")).alias(
                EXTRAS_COLUMN
            )
        )
    return raw.select(*output_columns)


def deduplicate_versions(versions: DataFrame) -> DataFrame:
    """Keep the highest-ranked version of each request."""
    return first_per_key(versions, ["request_id"], version_sort_order())


def build_silver(
    raw: DataFrame, offices: DataFrame, policy: SilverPolicy = DEFAULT_SILVER
) -> DataFrame:
    """Clean, validate and deduplicate raw requests, with one shuffle on the request id.

    Validation runs first, so an older valid version takes precedence over a newer invalid one.
    """
    versions = candidates(
        check_requests(pack_extra_columns(raw, policy), offices, policy), policy
    )
    return deduplicate_versions(versions).select(*silver_columns(policy))


def nan_to_null(requests: DataFrame) -> DataFrame:
    """Replace NaN with null in numeric fields. Older loads stored some missing values as NaN."""
    return map_columns(
        requests, NUMERIC_FIELDS, lambda number: F.when(~F.isnan(number), number)
    )


def merge_requests(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Upsert incoming requests into an existing Silver table, recording each outcome in ``merge_action``.

    Precedence is the later creation date, then the more complete row, then the incoming row. The action
    is ``inserted``, ``updated``, ``kept`` (incoming row ranks lower or is identical) or ``untouched``
    (no incoming row). The ``replaced`` struct holds the previous row of an updated request.
    """

    def pack_record(df: DataFrame, alias: str) -> DataFrame:
        rank = F.struct(
            "created_at", count_non_null_fields(REQUEST_FIELDS).alias("completeness")
        )
        record = F.struct(*REQUEST_FIELDS)
        return df.select("request_id", record.alias(alias), rank.alias(f"{alias}_rank"))

    old, new = F.col("old"), F.col("new")
    action = (
        F.when(old.isNull(), "inserted")
        .when(new.isNull(), "untouched")
        .when((F.col("new_rank") >= F.col("old_rank")) & (new != old), "updated")
        .otherwise("kept")
    )
    return (
        pack_record(nan_to_null(existing), "old")
        .join(pack_record(incoming, "new"), "request_id", "full")
        .withColumn("merge_action", action)
        .select(
            F.when(is_change(), new).otherwise(old).alias("winner"), "merge_action", old
        )
        .select("winner.*", "merge_action", F.when(is_change(), old).alias("replaced"))
    )


def is_change() -> Column:
    """Return whether a merge inserted or updated the row."""
    return F.col("merge_action").isin("inserted", "updated")


def build_version_history(versions: DataFrame) -> DataFrame:
    """Build SCD Type 2 request history from candidate versions tagged with their ingestion ``run_date``.

    A version is valid from ``run_date`` until ``replaced_on``, which is null for the current version;
    ``is_new`` marks the first. Only the highest-ranked candidate per run is used, so the windows
    process at most one row per request and run. Requests with a single candidate skip the shuffle.
    """
    request_window = Window.partitionBy("request_id").orderBy("run_date")
    rank = F.struct(*VERSION_RANK)
    record = F.struct(*REQUEST_FIELDS)
    versions = materialize(
        versions.select(*REQUEST_FIELDS, "completeness", "row_id", "run_date")
    )
    duplicate_candidates, unique_requests = split_duplicate_candidates(
        versions, ["request_id"]
    )
    single_versions = unique_requests.select(
        *REQUEST_FIELDS, "run_date", F.lit(True).alias("is_new")
    )
    return (
        first_per_key(
            duplicate_candidates, ["request_id", "run_date"], version_sort_order()
        )
        .withColumn("is_best", rank == F.max(rank).over(request_window))
        .filter("is_best")
        .withColumn("before", F.lag(record).over(request_window))
        .filter(~record.eqNullSafe(F.col("before")))
        .select(
            *REQUEST_FIELDS,
            "run_date",
            F.lead("run_date").over(request_window).alias("replaced_on"),
            F.isnull("before").alias("is_new"),
        )
        .unionByName(single_versions, allowMissingColumns=True)
    )


def build_merge_history(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Build the history that ``merge_requests`` would produce for Silver loads applied in ``step`` order from 1.

    A version is valid from ``step`` (0 for existing rows) until ``replaced_in``, which is null for the latest.
    """
    initial = nan_to_null(existing).select(*REQUEST_FIELDS, F.lit(0).alias("step"))
    versions = initial.union(incoming.select(*initial.columns)).withColumns(
        {
            "completeness": count_non_null_fields(REQUEST_FIELDS),
            "row_id": F.col("step"),
            "run_date": F.col("step"),
        }
    )
    return (
        build_version_history(versions)
        .drop("is_new")
        .withColumnsRenamed({"run_date": "step", "replaced_on": "replaced_in"})
    )
