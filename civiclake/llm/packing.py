"""Pack documents into as few training sequences as possible, splitting only those that are too long.

Only the histogram of piece lengths is collected to the driver. The resulting plan maps the nth piece
of each length to a sequence, so pieces are assigned by numbering them and joining against the plan.
"""

import math
from collections import Counter
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from civiclake.llm.encoding import broadcast_encoder
from civiclake.llm.packing_plan import Configuration, plan_packing
from civiclake.llm.tasks import binary_array, iter_text_chunks, sanitize_text
from civiclake.llm.words import lengths_to_offsets
from civiclake.sources.scratch import materialize
from civiclake.sources.tables import read_table

SEQUENCE_CAPACITY = 2048
END_OF_DOCUMENT = 0

# Salting for per-length numbering: the minimum bucket count and the approximate maximum bucket size.
_MIN_SALT_BUCKETS = 32
_PIECES_PER_SALT_BUCKET = 100_000


def tokenize_and_split(
    docs: DataFrame,
    capacity: int = SEQUENCE_CAPACITY,
    eod_id: int = END_OF_DOCUMENT,
    tokenizer_path: str | None = None,
) -> DataFrame:
    """Tokenize each row, append ``eod_id``, and split the token ids into pieces of at most ``capacity``.

    Only a document's first piece may be shorter than the capacity. The result has ``doc_id``,
    ``piece`` (zero-based), ``start`` (token offset in the document), ``length`` and ``ids``
    (little-endian uint32). A null or empty text yields one piece containing only ``eod_id``. Every
    row is processed, including rows with a null or duplicate id.
    """
    encoder = broadcast_encoder(docs.sparkSession, tokenizer_path)

    def split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches):
            encoded = encoder().encode(chunk["text"].to_pylist())
            ids = np.insert(encoded.ids, encoded.text_ids[1:], eod_id)
            sizes = np.diff(encoded.text_ids) + 1
            piece_counts = -(-sizes // capacity)
            doc_index = np.repeat(np.arange(len(sizes)), piece_counts)
            piece_index = (
                np.arange(len(doc_index)) - lengths_to_offsets(piece_counts)[doc_index]
            )
            end = (
                sizes[doc_index]
                - (piece_counts[doc_index] - 1 - piece_index) * capacity
            )
            length = np.minimum(end, capacity)
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"].take(doc_index),
                    "piece": piece_index.astype(np.int32),
                    "start": end - length,
                    "length": length,
                    "ids": binary_array(ids, lengths_to_offsets(length)),
                }
            )

    texts = docs.select(
        F.col("doc_id").cast("long"), sanitize_text("text").cast("binary").alias("text")
    )
    return texts.mapInArrow(
        split_batches, "doc_id long, piece int, start long, length long, ids binary"
    )


def _build_placement_table(plan: Mapping[Configuration, int]) -> pa.Table:
    """Build one row per configuration and length, mapping a range of piece numbers to sequences and offsets."""
    placements = []
    assigned_counts = Counter()
    first_sequence = 0
    for configuration, num_sequences in sorted(plan.items()):
        offset = 0
        for length, count in Counter(configuration).items():
            placements.append(
                (
                    length,
                    assigned_counts[length],
                    num_sequences * count,
                    count,
                    first_sequence,
                    offset,
                )
            )
            assigned_counts[length] += num_sequences * count
            offset += length * count
        first_sequence += num_sequences
    column_names = [
        "length",
        "first_number",
        "count",
        "each",
        "first_sequence",
        "first_offset",
    ]
    return pa.table(
        list(np.array(placements, np.int64).reshape(-1, len(column_names)).T),
        column_names,
    )


def _number_within_length(pieces: DataFrame, num_salt_buckets: int) -> DataFrame:
    """Return ``length``, a zero-based ``number`` within that length, and the original ``row`` as a struct.

    Salting distributes skewed lengths across tasks.
    """
    salt = F.pmod(F.xxhash64("doc_id", "piece"), F.lit(num_salt_buckets)).alias("lane")
    salted = pieces.select("length", salt, F.struct("*").alias("row"))
    running_count = F.sum("count").over(Window.partitionBy("length").orderBy("lane"))
    bucket_offsets = (
        salted.groupBy("length", "lane")
        .count()
        .withColumn("before", running_count - F.col("count"))
    )
    rank_in_bucket = F.row_number().over(
        Window.partitionBy("length", "lane").orderBy("row.doc_id", "row.piece")
    )
    number = (F.col("before") + rank_in_bucket - 1).alias("number")
    return salted.join(bucket_offsets, ["length", "lane"]).select(
        "length", number, "row"
    )


def pack_pieces(pieces: DataFrame, capacity: int = SEQUENCE_CAPACITY) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset``, filling sequences contiguously from 0.

    The input needs ``doc_id``, ``piece`` and a ``length`` from 1 to the capacity; any other length
    raises ``ValueError``. Extra columns are preserved, except that existing ``sequence_id`` and
    ``offset`` columns are replaced. Pieces of equal length are assigned by a hash of their ids, so the
    result does not depend on row order or partitioning. Duplicate rows each get their own position,
    and empty input returns an empty result.
    """
    pieces = materialize(pieces.drop("sequence_id", "offset"))
    demand = np.zeros(capacity + 1, np.int64)
    checked_length = F.when(
        F.col("length").between(1, capacity), F.col("length")
    ).otherwise(0)
    for length, count in pieces.groupBy(checked_length).count().collect():
        demand[length] = count
    if demand[0]:
        raise ValueError(f"{demand[0]} pieces have no length between 1 and {capacity}")
    numbered = _number_within_length(
        pieces,
        max(_MIN_SALT_BUCKETS, math.ceil(demand.max() / _PIECES_PER_SALT_BUCKET)),
    )
    # The plan is small enough to broadcast: a few configurations per length for each doubling of its demand.
    placements = F.broadcast(
        pieces.sparkSession.createDataFrame(
            _build_placement_table(plan_packing(demand))
        )
    )
    rank = F.col("number") - F.col("first_number")
    assigned = numbered.join(placements, "length").filter(
        (rank >= 0) & (rank < F.col("count"))
    )
    return assigned.select(
        "row.*",
        (F.col("first_sequence") + F.call_function("div", rank, F.col("each"))).alias(
            "sequence_id"
        ),
        (F.col("first_offset") + rank % F.col("each") * F.col("length")).alias(
            "offset"
        ),
    )


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Aggregate packed ``tokenize_and_split`` output into ``ids``, ``doc_ids`` and ``lengths`` per sequence."""
    sorted_pieces = F.array_sort(
        F.collect_list(F.struct("offset", "doc_id", "length", "ids"))
    ).alias("pieces")
    return (
        pieces.groupBy("sequence_id")
        .agg(sorted_pieces)
        .select(
            "sequence_id",
            F.aggregate(
                "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.length").alias("lengths"),
        )
    )


def packing_manifest(
    docs: DataFrame,
    capacity: int = SEQUENCE_CAPACITY,
    tokenizer_path: str | None = None,
) -> DataFrame:
    """Return the sequence and offset of every piece, with an ``ids_crc32`` checksum in place of its token ids."""
    pieces = tokenize_and_split(docs, capacity, tokenizer_path=tokenizer_path)
    return pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), capacity
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into sequences of 2,048 tokens and return one row per piece."""
    return packing_manifest(read_table(spark, data_dir, "documents"))
