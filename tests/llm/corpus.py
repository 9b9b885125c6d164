"""Small corpora for tests. All words, insults and chat turns in this folder are made up."""

import os
import random
import re
from fractions import Fraction
from functools import cache
from itertools import combinations
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from civiclake.llm.encoding import DEFAULT_TOKENIZER, Encoder

DOCUMENT_SCHEMA = "doc_id long, text string"
SYLLABLES = "ba re mi to lun sha der ing ost el va pri con tu ne as".split()
COMMON_WORDS = "the of and to a in is that it was".split()

# Edge cases for word splitting and tokenization.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f ",
    "one",
    "It's  two\N{NO-BREAK SPACE}Words \N{EM SPACE} \N{IDEOGRAPHIC SPACE}x\n\n 'll 12  ",
    "ÉCOLE école straße İ 漢字 かな 🙂🙂 e\N{COMBINING ACUTE ACCENT} \x00\x1c\x85 z",
    "<|endoftext|> ### </turn> \\ $5 & 10% | a*b",
    "x" * 3000,
]


def generate_text(rng: random.Random, num_words: int) -> str:
    def generate_word() -> str:
        return (
            rng.choice(COMMON_WORDS)
            if rng.random() < 0.35
            else "".join(rng.choices(SYLLABLES, k=rng.randint(1, 3)))
        )

    return " ".join(generate_word() for _ in range(num_words))


def mutate(rng: random.Random, text: str, num_edits: int) -> str:
    """Return the text with random words replaced, inserted or deleted."""
    words = text.split()
    for _ in range(num_edits):
        start = rng.randrange(len(words) + 1)
        words[start : start + rng.randint(0, 1)] = generate_text(
            rng, rng.randint(0, 1)
        ).split()
    return " ".join(words)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def create_dataframe(spark: SparkSession, schema_ddl: str, rows) -> DataFrame:
    schema = StructType.fromDDL(schema_ddl)
    row_dicts = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(row_dicts, to_arrow_schema(schema)), schema
    )


def documents(spark: SparkSession, rows) -> DataFrame:
    return create_dataframe(spark, DOCUMENT_SCHEMA, rows)


def add_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns whose names collide with those the operator uses internally."""
    return df.withColumns({name: F.lit("clash") for name in names})


def get_tokenizer_path() -> Path:
    return Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)


@cache
def encoder() -> Encoder:
    return Encoder(get_tokenizer_path().read_text(encoding="utf-8"))


@cache
def _load_reference_tokenizer() -> Tokenizer:
    tokenizer = Tokenizer.from_file(str(get_tokenizer_path()))
    tokenizer.encode_special_tokens = True
    return tokenizer


def token_ids(text: str | None) -> list[int]:
    """Encode the full text with the reference tokenizer and return its token IDs."""
    return _load_reference_tokenizer().encode(text or "", add_special_tokens=False).ids


def find_similar_pairs(
    sets: dict[int, frozenset], threshold: str
) -> dict[tuple[int, int], float]:
    """Return the Jaccard similarity of each pair of non-empty sets that meets the threshold, using brute force."""
    pairs, min_similarity = {}, Fraction(threshold)
    for left_id, right_id in combinations(
        sorted(doc_id for doc_id in sets if sets[doc_id]), 2
    ):
        overlap = len(sets[left_id] & sets[right_id])
        union_size = len(sets[left_id]) + len(sets[right_id]) - overlap
        if (
            overlap * min_similarity.denominator
            >= union_size * min_similarity.numerator
        ):
            pairs[left_id, right_id] = overlap / union_size
    return pairs


def find_connected_components(doc_ids, pairs) -> dict[int, int]:
    labels = {doc_id: doc_id for doc_id in doc_ids}
    while unmerged_pairs := [
        pair for pair in pairs if labels[pair[0]] != labels[pair[1]]
    ]:
        for left_id, right_id in unmerged_pairs:
            labels[left_id] = labels[right_id] = min(labels[left_id], labels[right_id])
    return labels
