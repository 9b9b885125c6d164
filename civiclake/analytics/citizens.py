"""Citizen-level reports: repeat requests and identity resolution."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from civiclake.functions.text import digits_only, normalize_phone, trimmed
from civiclake.inputs import load_normalized
from civiclake.operators.components import with_component
from civiclake.operators.joins import join_lookup
from civiclake.sources.scratch import materialize
from civiclake.vocabulary import ANONYMOUS_CITIZEN, PHONE_DIGITS

EPISODE_GAP_DAYS = 30
# A contact shared by more citizen ids than this is treated as a placeholder, e.g. a front desk phone.
MAX_CONTACT_USERS = 20


def filter_identified_requests(requests: DataFrame) -> DataFrame:
    """Return the requests that have a non-anonymous citizen id."""
    return requests.filter(F.col("citizen_id") != ANONYMOUS_CITIZEN)


def find_episodes(requests: DataFrame, gap_days: int = EPISODE_GAP_DAYS) -> DataFrame:
    """Sessionise by citizen and category into episodes of two or more requests at most ``gap_days`` apart.

    Requests in the same bucket of ``gap_days + 1`` days always share an episode, so they are
    pre-aggregated by bucket and office. This keeps window partitions small even for skewed citizen ids.
    """
    partition_keys = ["citizen_id", "category"]
    date_bucket = F.floor(F.unix_date("created_at") / (gap_days + 1))
    sort_key = F.struct("created_at", "request_id")
    window = Window.partitionBy(*partition_keys).orderBy("first")
    prev_max_date = F.max("last.created_at").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        filter_identified_requests(requests)
        .filter(F.isnotnull("created_at"))
        .groupBy(*partition_keys, "office_id", date_bucket)
        .agg(
            F.min(sort_key).alias("first"),
            F.max(sort_key).alias("last"),
            F.count("*").alias("size"),
        )
        .withColumn(
            "starts_anew", F.datediff("first.created_at", prev_max_date) > gap_days
        )
        .withColumn("episode", F.count_if("starts_anew").over(window))
        .groupBy(*partition_keys, "episode")
        .agg(
            F.min("first")["created_at"].alias("first_date"),
            F.max("last")["created_at"].alias("last_date"),
            F.min("first")["request_id"].alias("first_request_id"),
            F.max("last")["request_id"].alias("last_request_id"),
            F.sum("size").alias("request_count"),
            F.count_distinct("office_id").alias("office_count"),
        )
        .filter(F.col("request_count") > 1)
        .drop("episode")
    )


def _build_shared_contact_edges(requests: DataFrame, max_users: int) -> DataFrame:
    """Link each citizen id sharing a contact to the smallest such id, avoiding all-pairs edges."""
    email = F.lower(trimmed(F.col("contact_email")))
    phone = normalize_phone(digits_only(F.col("contact_phone")), PHONE_DIGITS)
    contacts = F.explode(F.array(F.when(email.contains("@"), email), phone))
    citizen_contacts = materialize(
        requests.select("citizen_id", contacts.alias("contact")).dropna().distinct()
    )
    shared_contacts = (
        citizen_contacts.groupBy("contact")
        .agg(F.count("*").alias("users"), F.min("citizen_id").alias("first_user"))
        .filter(F.col("users").between(2, max_users))
    )
    edges = join_lookup(
        citizen_contacts,
        shared_contacts,
        ["contact"],
        spread_by=["citizen_id"],
        how="inner",
    )
    return edges.select("citizen_id", "first_user")


def resolve_citizen_identities(
    requests: DataFrame, max_users: int = MAX_CONTACT_USERS
) -> DataFrame:
    """Group citizen ids into connected components by shared email or phone, labelled by the smallest id."""
    identified_requests = filter_identified_requests(requests)
    citizens = identified_requests.groupBy("citizen_id").count()
    edges = _build_shared_contact_edges(identified_requests, max_users)
    members = materialize(with_component(citizens, "citizen_id", edges, "group_id"))
    group_stats = members.groupBy("group_id").agg(
        F.count("*").alias("group_size"), F.sum("count").alias("group_requests")
    )
    enriched_members = join_lookup(
        members, group_stats, ["group_id"], spread_by=["citizen_id"]
    )
    return enriched_members.select(
        "citizen_id", "group_id", "group_size", "group_requests"
    )


def repeat_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report episodes of repeat requests by the same citizen in the same category."""
    return find_episodes(load_normalized(spark, data_dir))


def citizen_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each citizen id to its identity group, based on shared contact details."""
    return resolve_citizen_identities(load_normalized(spark, data_dir))
