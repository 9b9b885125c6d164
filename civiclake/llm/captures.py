"""Web archive captures: payload deduplication and grouping of WARC records into transactions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civiclake.llm.warc import labelled_digest
from civiclake.operators.joins import join_lookup
from civiclake.operators.skew import NUM_SPLITS_COLUMN, find_hot_groups
from civiclake.sources.scratch import materialize

# Record types that contain or reference fetched content.
CAPTURED_TYPES = ("response", "revisit", "resource")
IDENTICAL_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def name_based_uuid(*columns: Column | str) -> Column:
    """Build a record id formatted as a name-based UUID, so it is deterministic across task retries."""
    digest = F.md5(F.to_json(F.struct(*columns)))
    return F.regexp_replace(
        digest, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def deduplicate_payloads(
    responses: DataFrame, order_by: str, min_bytes: int = 0
) -> DataFrame:
    """Set ``payload_digest`` and ``record_type``, converting duplicate payloads to revisit records.

    Among rows with identical payloads of at least ``min_bytes``, the first by ``order_by`` and then
    ``record_id`` remains the response. The others get an empty payload, that response's id as
    ``refers_to``, and a ``profile``. Null payloads are treated as empty. The aggregation groups only
    digests, not payloads.
    """
    payload = F.coalesce("payload", F.lit(b""))
    hashed = responses.withColumns(
        {"payload": payload, "payload_digest": labelled_digest(payload)}
    )
    original_id = F.when(
        F.count("*") > 1, F.min_by("record_id", F.struct(order_by, "record_id"))
    )
    ids_by_digest = (
        hashed.filter(F.length("payload") >= min_bytes)
        .groupBy("payload_digest")
        .agg(original_id)
    )
    originals = materialize(ids_by_digest.toDF("payload_digest", "refers_to").dropna())
    is_revisit = F.col("refers_to") != F.col("record_id")
    return join_lookup(
        hashed.drop("refers_to"), originals, ["payload_digest"], ["record_id"]
    ).withColumns(
        {
            "record_type": F.when(is_revisit, "revisit").otherwise("response"),
            "refers_to": F.when(is_revisit, F.col("refers_to")),
            "profile": F.when(is_revisit, IDENTICAL_PAYLOAD),
            "payload": F.when(is_revisit, F.lit(b"")).otherwise(F.col("payload")),
        }
    )


def _resolve_capture_ids(records: DataFrame) -> DataFrame:
    """Map the ``record_id`` of each linked request or metadata record to its ``capture_id``."""
    directed_edges = records.select(
        "record_id", F.explode("concurrent_to").alias("neighbour")
    )
    edges = directed_edges.union(directed_edges.select("neighbour", "record_id"))
    neighbour_types = records.select(
        F.col("record_id").alias("neighbour"), "record_type"
    )
    record_type = F.col("record_type")
    neighbour = F.col("neighbour")
    min_neighbours = materialize(
        edges.join(neighbour_types, "neighbour")
        .groupBy("record_id")
        .agg(
            F.min(F.when(record_type.isin(*CAPTURED_TYPES), neighbour)).alias(
                "captured"
            ),
            F.min(F.when(record_type == "request", neighbour)).alias("request"),
        )
    )
    direct = min_neighbours.filter(F.isnotnull("captured")).select(
        "record_id", "captured"
    )
    indirect = min_neighbours.filter(
        F.isnull("captured") & F.isnotnull("request")
    ).drop("captured")
    indirect = indirect.join(direct.toDF("request", "captured"), "request", "left")
    capture_ids = direct.union(
        indirect.select("record_id", F.coalesce("captured", "request"))
    )
    return capture_ids.toDF("record_id", "capture_id")


def assemble_transactions(records: DataFrame) -> DataFrame:
    """Return one row per capture: ``capture_id``, ``part``, ``response``, ``requests`` and ``metadata``.

    Each response, revisit or resource record defines a capture. A request or metadata record is
    assigned to a capture through a ``concurrent_to`` link in either direction, directly or via a
    linked request. If several captures match, the smallest id is used; if none does, the record starts
    a capture with a null response. Other record types and records without an id are dropped.

    Records are nested with all their columns, regardless of name, so drop ``payload`` first if it is
    not needed. Arrays are sorted and deduplicated. A capture that exceeds the session's group size
    limit is split across multiple rows, with the response in ``part`` 0. Empty input produces empty
    output.
    """
    record_type = F.col("record_type")
    record = F.col("record")
    is_captured = record_type.isin(*CAPTURED_TYPES)
    records = materialize(
        records.filter(
            F.isnotnull("record_id")
            & (is_captured | record_type.isin("request", "metadata"))
        )
    )
    nested = records.select("record_id", record_type, F.struct("*").alias("record"))
    capture_id = F.when(is_captured, F.col("record_id")).otherwise(
        F.coalesce("capture_id", "record_id")
    )
    with_capture_id = nested.join(
        _resolve_capture_ids(records), "record_id", "left"
    ).withColumn("capture_id", capture_id)
    part = (
        F.when(is_captured, 0)
        .otherwise(F.pmod(F.hash("record_id"), NUM_SPLITS_COLUMN))
        .alias("part")
    )

    def collect_records(type_name: str) -> Column:
        return F.array_sort(F.collect_set(F.when(record_type == type_name, record)))

    return (
        find_hot_groups(with_capture_id, ["capture_id"])
        .with_pieces(with_capture_id)
        .groupBy("capture_id", part)
        .agg(
            F.min(F.when(is_captured, record)).alias("response"),
            collect_records("request").alias("requests"),
            collect_records("metadata").alias("metadata"),
        )
    )


def with_originals(transactions: DataFrame) -> DataFrame:
    """Add an ``original`` column with the full transaction a revisit refers to, or null for other rows."""
    transactions = materialize(transactions.drop("original"))
    refers_to = F.col("response.refers_to")
    originals = (
        transactions.filter(F.col("part") == 0)
        .select("capture_id", F.struct("*"))
        .toDF("target", "original")
    )
    # AQE splits the skewed partition when a response has a very large number of revisits.
    revisits = transactions.filter(refers_to.isNotNull()).join(
        originals, refers_to == F.col("target"), "left"
    )
    return transactions.filter(refers_to.isNull()).unionByName(
        revisits.drop("target"), allowMissingColumns=True
    )
