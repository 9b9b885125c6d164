"""Format conversations as training sequences, deduplicating shared prefixes.

Conversations that share initial turns form a prefix tree. Its turns are serialized depth first, and
position ids and attention intervals give each token exactly the context of its own conversation.
Trees are built in shards of bounded size. A tree that exceeds one shard, such as that of a common
system prompt, is split by subtree, so only ancestor turns are duplicated across shards.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from civiclake.llm import chat_template
from civiclake.llm.chat_template import Turn
from civiclake.llm.chat_trees import Path, count_tokens, build_sequences, decode_path
from civiclake.llm.encoding import Encoder, broadcast_encoder
from civiclake.llm.tasks import iter_text_chunks, sanitize_text
from civiclake.operators.joins import join_lookup
from civiclake.operators.ordering import with_running_sum
from civiclake.sources.scratch import materialize, delete_materialized

_INTERVAL_FIELDS = {"start": pa.int64(), "end": pa.int64()}
_SEGMENT_TYPE = pa.struct(
    {
        **_INTERVAL_FIELDS,
        "ancestors": pa.list_(pa.struct(_INTERVAL_FIELDS)),
        "uses": pa.int32(),
    }
)
_PATH_KEY_FIELDS = {"conv_id": pa.int64(), "part": pa.int64()}
SEQUENCE_SCHEMA = pa.schema(
    {
        "input_ids": pa.list_(pa.int32()),
        "position_ids": pa.list_(pa.int64()),
        "loss_mask": pa.list_(pa.bool_()),
        "segments": pa.list_(_SEGMENT_TYPE),
        "conversations": pa.list_(
            pa.struct({**_PATH_KEY_FIELDS, "last_segment": pa.int32()})
        ),
    }
)
CONVERSATION_SCHEMA = pa.schema(
    {
        **_PATH_KEY_FIELDS,
        "formatted": pa.string(),
        "loss_text": pa.string(),
        "turns": pa.list_(pa.struct(dict.fromkeys(Turn._fields, pa.string()))),
    }
)

# Approximate memory overhead per turn, excluding its text.
_TURN_BYTES = 200


@dataclass(frozen=True)
class ChatFormat:
    """Options for loss masking and for sequence and shard size limits."""

    loss_roles: tuple[str, ...] = ("assistant",)
    # A single conversation that exceeds this limit gets its own sequence; nothing is truncated.
    max_tokens: int = 8192
    # Longer conversations are split into consecutive parts of this many turns.
    max_turns: int = 1024
    shard_bytes: int = 2**18
    tokenizer_path: str | None = None


def _compute_part_offsets(
    split_turns: DataFrame, get_encoder: Callable[[], Encoder]
) -> DataFrame:
    """Compute each path's ``offset``: the number of tokens in the preceding parts of its conversation."""

    def count_turn_tokens(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches):
            turns = list(
                map(Turn, *(chunk[column].to_pylist() for column in Turn._fields))
            )
            yield chunk.select(list(_PATH_KEY_FIELDS)).append_column(
                "tokens", pa.array(count_tokens(turns, get_encoder()))
            )

    token_counts = split_turns.select(*_PATH_KEY_FIELDS, *Turn._fields).mapInArrow(
        count_turn_tokens, "conv_id long, part long, tokens long"
    )
    part_sizes = materialize(
        token_counts.groupBy(*_PATH_KEY_FIELDS).agg(F.sum("tokens").alias("tokens"))
    )
    running_totals = with_running_sum(part_sizes, ["conv_id"], ["part"], "tokens")
    return running_totals.select(*_PATH_KEY_FIELDS, F.col("sum_before").alias("offset"))


def _with_part(
    turns: DataFrame, max_turns: int, get_encoder: Callable[[], Encoder]
) -> DataFrame:
    """Add each turn's ``part`` and that part's token ``offset``.

    Only conversations that exceed ``max_turns`` are sorted and tokenized in this step.
    """
    turns = turns.withColumns(dict.fromkeys(("part", "offset"), F.lit(0).cast("long")))
    long_conv_ids = (
        turns.groupBy("conv_id")
        .count()
        .where(F.col("count") > max_turns)
        .select("conv_id")
    )
    if not long_conv_ids.count():
        return turns
    long_conv_ids = materialize(long_conv_ids)
    short_convs, long_convs = (
        join_lookup(turns, long_conv_ids, ["conv_id"], ["turn", "text"], how)
        for how in ("left_anti", "left_semi")
    )
    numbered_turns = with_running_sum(
        long_convs.withColumn("one", F.lit(1)),
        ["conv_id"],
        ["turn", *Turn._fields],
        "one",
    )
    split_turns = numbered_turns.withColumn(
        "part", F.floor(F.col("sum_before") / max_turns)
    )
    split_turns = materialize(split_turns.select(*turns.columns).drop("offset"))
    return short_convs.unionByName(
        join_lookup(
            split_turns,
            materialize(_compute_part_offsets(split_turns, get_encoder)),
            [*_PATH_KEY_FIELDS],
            ["turn"],
        )
    )


def _summarize_paths(turns: DataFrame) -> DataFrame:
    """Return each path's size in ``bytes`` and its ordered turn hashes as ``contents``, dropping the text."""
    turn_hash = F.struct("turn", F.xxhash64(*Turn._fields).alias("content")).alias(
        "step"
    )
    hashed_turns = turns.select(
        *_PATH_KEY_FIELDS,
        turn_hash,
        (F.octet_length("text") + _TURN_BYTES).alias("bytes"),
    )
    ordered_hashes = F.sort_array(F.collect_list("step"))["content"].alias("contents")
    return hashed_turns.groupBy(*_PATH_KEY_FIELDS).agg(
        F.sum("bytes").alias("bytes"), ordered_hashes
    )


def _assign_shards(path_summaries: DataFrame, shard_bytes: int) -> DataFrame:
    """Assign a ``shard`` to each path that passes through a node whose subtree exceeds ``shard_bytes``.

    At the deepest such node, its children and the paths that end there are hash-partitioned across
    enough shards for the subtree's size.
    """
    depth = F.col("depth")
    path_length = F.size("contents")
    node_hash, child_hash = (
        F.xxhash64(F.slice("contents", 1, prefix_length))
        for prefix_length in (depth, depth + 1)
    )
    partition_key = F.when(depth < path_length, child_hash).otherwise(
        F.xxhash64(*_PATH_KEY_FIELDS)
    )
    prefixes = path_summaries.withColumn(
        "depth", F.explode(F.sequence(F.lit(0), path_length))
    )
    path_nodes = prefixes.select(
        *_PATH_KEY_FIELDS,
        "bytes",
        depth,
        node_hash.alias("node"),
        partition_key.alias("onward"),
    )
    shard_counts = path_nodes.groupBy("node").agg(
        F.ceil(F.sum("bytes") / shard_bytes).alias("shards")
    )
    oversized_nodes = join_lookup(
        path_nodes,
        materialize(shard_counts.where(F.col("shards") > 1)),
        ["node"],
        [*_PATH_KEY_FIELDS],
        "inner",
    )
    shard = F.xxhash64("node", F.pmod("onward", "shards"))
    return oversized_nodes.groupBy(*_PATH_KEY_FIELDS).agg(
        F.max_by(shard, depth).alias("shard")
    )


def format_conversations(
    turns: DataFrame, config: ChatFormat = ChatFormat()
) -> DataFrame:
    """Build training sequences from rows of ``conv_id``, ``turn``, ``role`` and ``text``.

    A sequence has per-token ``input_ids``, ``position_ids`` and ``loss_mask``. Each of its ``segments``
    is one turn, from ``start`` to ``end`` (exclusive), whose tokens attend to earlier tokens in the
    segment and to the ``ancestors`` intervals. ``uses`` counts the conversations that share the segment
    and should be used as its loss weight. ``conversations`` lists each conversation's ``last_segment``.

    A conversation with more than ``max_turns`` turns continues in one additional sequence per ``part``.
    Its position ids continue from the previous part, and the ancestors start at a negative index:
    -n to -1 refer to the n tokens of the conversation's preceding parts, in order.

    Every row is a turn, including duplicates. Turns are ordered by ``turn`` with nulls last, then by
    role and text. A null role or text is treated as empty, text is never truncated, rows with a null
    ``conv_id`` are dropped, and other columns are ignored. Empty input produces empty output. The result
    does not depend on row order or partitioning.
    """
    get_encoder = broadcast_encoder(turns.sparkSession, config.tokenizer_path)
    turns = turns.where(F.isnotnull("conv_id")).select(
        F.col("conv_id").cast("long"),
        F.coalesce(F.col("turn").cast("long"), F.lit(2**63 - 1)).alias("turn"),
        *(sanitize_text(column).alias(column) for column in Turn._fields),
    )
    turns = _with_part(turns, config.max_turns, get_encoder)
    path_summaries = materialize(_summarize_paths(turns))
    shard_assignments = materialize(_assign_shards(path_summaries, config.shard_bytes))
    delete_materialized(path_summaries)

    def encode_shard(shard: pa.Table) -> pa.Table:
        rows = sorted(
            zip(
                *(
                    shard[column].to_pylist()
                    for column in (*_PATH_KEY_FIELDS, "offset", "turn", *Turn._fields)
                )
            )
        )
        rows_by_path = groupby(rows, lambda row: row[:3])
        paths = (
            Path(tuple(Turn(role, text) for *_, role, text in path_rows), *key)
            for key, path_rows in rows_by_path
        )
        return pa.Table.from_pylist(
            list(
                build_sequences(
                    paths, get_encoder(), config.max_tokens, config.loss_roles
                )
            ),
            SEQUENCE_SCHEMA,
        )

    # The shard is null only when all paths fit in a single shard.
    sharded_turns = join_lookup(
        turns, shard_assignments, [*_PATH_KEY_FIELDS], spread_by=["turn"]
    )
    return sharded_turns.groupBy("shard").applyInArrow(
        encode_shard, from_arrow_schema(SEQUENCE_SCHEMA)
    )


def decode_conversations(
    sequences: DataFrame, config: ChatFormat = ChatFormat()
) -> DataFrame:
    """Invert ``format_conversations`` using only the tokens, masks and intervals.

    Return one row per ``conv_id`` and ``part``, with its ``formatted`` text, its ``loss_text`` and its
    ``turns`` as structs of ``role`` and ``text``.
    """
    get_encoder = broadcast_encoder(sequences.sparkSession, config.tokenizer_path)

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for input_ids, loss_mask, segments, conversations in (
            row for batch in batches for row in zip(*batch.columns)
        ):
            ids_and_mask = (np.asarray(input_ids.values), np.asarray(loss_mask.values))
            paths = conversations.as_py()
            for path in paths:
                formatted, loss_text = decode_path(
                    *ids_and_mask, segments[path["last_segment"]].as_py(), get_encoder()
                )
                path.update(
                    formatted=formatted,
                    loss_text=loss_text,
                    turns=chat_template.parse_conversation(formatted),
                )
            yield pa.RecordBatch.from_pylist(paths, CONVERSATION_SCHEMA)

    projected = sequences.select("input_ids", "loss_mask", "segments", "conversations")
    return projected.mapInArrow(decode_batches, from_arrow_schema(CONVERSATION_SCHEMA))
