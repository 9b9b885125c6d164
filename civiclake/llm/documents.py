"""Sample, join and deduplicate documents by id."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civiclake.llm.tasks import sanitize_text
from civiclake.operators.joins import join_lookup
from civiclake.sources.scratch import materialize

_HASH_RANGE = 2**53


def deterministic_uniform(seed: int) -> Column:
    """Return a pseudorandom value in [0, 1) that depends only on ``doc_id`` and the seed."""
    return (
        F.pmod(
            F.xxhash64(F.col("doc_id").cast("long"), F.lit(seed)), F.lit(_HASH_RANGE)
        )
        / _HASH_RANGE
    )


def bounded_sample(df: DataFrame, max_rows: int) -> DataFrame:
    """Return a deterministic hash-based sample of at most ``max_rows`` rows. ``doc_id`` must be unique.

    The row limit makes the result safe to broadcast.
    """
    sample_key = deterministic_uniform(seed=-1)
    row_count = df.count()
    if row_count <= max_rows:
        return df
    # Prefilter so that the top-k does not collect ``max_rows`` rows from every partition.
    candidates = df.filter(sample_key < (2 * max_rows + 100) / row_count)
    return candidates.orderBy(sample_key, "doc_id").limit(max_rows)


def join_on_doc_id(docs: DataFrame, ids: DataFrame, how: str) -> DataFrame:
    """Semi, anti or inner join ``docs`` with a table of ``doc_id``, preserving the columns of ``docs``."""
    nested = docs.select("doc_id", F.struct("*").alias("row"))
    return join_lookup(nested, ids, ["doc_id"], ["row.text"], how).select("row.*")


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Keep one row per ``doc_id``, choosing the text that sorts first. Rows with a null id are dropped.

    Duplicates are detected from the id column alone, so full rows are grouped only for duplicate ids.
    """
    docs = docs.filter(F.isnotnull("doc_id"))
    duplicate_ids = (
        docs.select("doc_id")
        .groupBy("doc_id")
        .count()
        .filter(F.col("count") > 1)
        .select("doc_id")
    )
    if not duplicate_ids.count():
        return docs
    duplicate_ids = materialize(duplicate_ids)
    unique_docs, duplicate_docs = (
        join_on_doc_id(docs, duplicate_ids, how) for how in ("left_anti", "left_semi")
    )
    deduplicated = duplicate_docs.groupBy("doc_id").agg(
        F.min_by(F.struct("*"), sanitize_text("text")).alias("row")
    )
    return unique_docs.union(deduplicated.select("row.*"))


def select_deduplicated_texts(docs: DataFrame) -> DataFrame:
    """Return non-null ``doc_id`` and ``text`` columns, deduplicated with ``deduplicate_by_id``."""
    return deduplicate_by_id(
        docs.select(F.col("doc_id").cast("long"), sanitize_text("text").alias("text"))
    )
