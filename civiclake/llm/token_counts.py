"""Incremental token counts for edited documents, without re-encoding the full text."""

from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from civiclake.llm.documents import select_deduplicated_texts
from civiclake.llm.encoding import Encoder, broadcast_encoder
from civiclake.llm.tasks import iter_text_chunks, sanitize_text
from civiclake.llm.token_tree import TokenTree, compute_word_offsets

INDEX_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "tree": pa.binary(),
        "n_tokens": pa.int64(),
    }
)
EDITED_INDEX_SCHEMA = pa.schema(
    [
        *INDEX_SCHEMA,
        *(
            (name, pa.int64())
            for name in ("n_tokens_before", "n_edits", "reencoded_chars")
        ),
    ]
)


def index_documents(docs: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Encode each document once into a storable index of ``doc_id``, ``text``, ``tree`` and ``n_tokens``.

    Texts are never truncated, and null or empty texts have zero tokens. Rows are deduplicated by id,
    keeping the minimum text, and rows with a null id are dropped. Empty input produces
    empty output.
    """
    get_encoder = broadcast_encoder(docs.sparkSession, tokenizer_path)

    def index_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches):
            texts = chunk["text"].to_pylist()
            trees = list(
                map(
                    TokenTree.from_marks,
                    texts,
                    compute_word_offsets(get_encoder(), texts),
                )
            )
            tree_bytes = [tree.sums.tobytes() for tree in trees]
            counts = [tree.n_tokens for tree in trees]
            yield pa.record_batch(
                [*chunk.columns, tree_bytes, counts], schema=INDEX_SCHEMA
            )

    return select_deduplicated_texts(docs).mapInArrow(
        index_partition, from_arrow_schema(INDEX_SCHEMA)
    )


@dataclass
class _DocumentState:
    """Mutable state of a document while its edits are applied."""

    doc_id: int
    tree: TokenTree
    n_tokens_before: int
    n_edits: int = 0
    reencoded_chars: int = 0
    waiting: list[tuple[int, int, str]] = field(default_factory=list)

    def row(self) -> dict:
        tree = self.tree
        return vars(self) | {
            "text": tree.text,
            "tree": tree.sums.tobytes(),
            "n_tokens": tree.n_tokens,
        }


def _apply_pending_edits(documents: list[_DocumentState], encoder: Encoder) -> None:
    """Apply pending edits in rounds of one per document, so that encoder calls are batched."""
    for document in documents:
        document.waiting.reverse()
    while documents := [document for document in documents if document.waiting]:
        leaf_ranges, regions = zip(
            *(document.tree.splice(*document.waiting.pop()) for document in documents)
        )
        for document, leaves, region, offsets in zip(
            documents, leaf_ranges, regions, compute_word_offsets(encoder, regions)
        ):
            document.tree.recount(leaves, offsets)
            document.n_edits += 1
            document.reencoded_chars += len(region)


def apply_edits(
    index: DataFrame, edits: DataFrame, tokenizer_path: str | None = None
) -> DataFrame:
    """Apply edits to the index, adding ``n_tokens_before``, ``n_edits`` and ``reencoded_chars``.

    An edit (``doc_id``, ``step``, ``start``, ``length``, ``replacement``) replaces ``length`` code points
    at ``start``, a zero-based offset into the text after all earlier steps. Ties in ``step`` are broken by
    the last three columns, null steps sort first, and duplicate edits are each applied. Ranges are clamped
    to the text, a null length is 0 and a null replacement is empty. Edits with a null start or an unknown
    document are ignored, as are extra columns. Either table may be empty.

    Edits are streamed, so there is no limit per document. The result can be edited again.
    """
    get_encoder = broadcast_encoder(index.sparkSession, tokenizer_path)

    def edit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        documents = []
        for chunk in iter_text_chunks(batches):
            for doc_id, text, tree_bytes, start, length in zip(
                *(column.to_pylist() for column in chunk.columns)
            ):
                if tree_bytes is not None:
                    tree = TokenTree.from_bytes(text, tree_bytes)
                    documents.append(_DocumentState(doc_id, tree, tree.n_tokens))
                elif documents and documents[-1].doc_id == doc_id:
                    documents[-1].waiting.append((start, length or 0, text))
            _apply_pending_edits(documents, get_encoder())
            # The last document may have more edits in the next chunk.
            yield pa.RecordBatch.from_pylist(
                [document.row() for document in documents[:-1]], EDITED_INDEX_SCHEMA
            )
            del documents[:-1]
        yield pa.RecordBatch.from_pylist(
            [document.row() for document in documents], EDITED_INDEX_SCHEMA
        )

    numeric_cols = (
        F.col(name).cast("long") for name in ("doc_id", "step", "start", "length")
    )
    valid_edits = edits.select(
        *numeric_cols, sanitize_text("replacement").alias("text")
    ).dropna(subset=["doc_id", "start"])
    return (
        index.select("doc_id", "text", "tree")
        .unionByName(valid_edits, allowMissingColumns=True)
        .repartition("doc_id")
        .sortWithinPartitions(
            "doc_id", F.isnull("tree"), "step", "start", "length", "text"
        )
        .select("doc_id", "text", "tree", "start", "length")
        .mapInArrow(edit_partition, from_arrow_schema(EDITED_INDEX_SCHEMA))
    )
