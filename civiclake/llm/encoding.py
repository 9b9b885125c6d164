"""Batched byte-level BPE tokenization that encodes each distinct word in a batch only once.

A byte-level BPE tokenizer splits text into pre-tokens and encodes each independently. A space followed
by a non-whitespace character always starts a pre-token. Text can therefore be split into words before
these spaces, and concatenating their token ids gives exactly the ids of the full text.
"""

import json
import os
from collections.abc import Callable, Sequence
from functools import lru_cache
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import SparkSession
from tokenizers import Tokenizer, pre_tokenizers

from civiclake.llm.tasks import binary_array, prepare_executors
from civiclake.llm.words import lengths_to_offsets

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
ID_TYPE = np.dtype("<u4")

_MAX_PLAIN_WORD_LENGTH = 1000
# Upper bound on the byte values of UTF-8 encoded Latin, Greek and Cyrillic characters.
_MAX_PLAIN_BYTE = 0xD3
# The regex that byte-level BPE tokenizers use to split text into pre-tokens.
_PRE_TOKENIZER_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
# Lookup table of the possible UTF-8 leading bytes of whitespace and control characters.
_MAY_BEGIN_WHITESPACE = np.isin(np.arange(256), [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3])


class EncodedBatch(NamedTuple):
    """The concatenated token ids of a batch of texts, with word and text offsets."""

    ids: np.ndarray
    # In order: word offsets into the bytes, word offsets into ``ids``, and text offsets into the words.
    word_bytes: np.ndarray
    word_ids: np.ndarray
    text_words: np.ndarray

    @property
    def text_ids(self) -> np.ndarray:
        return self.word_ids[self.text_words]


def _spellings(model: dict) -> list[bytes]:
    """Return the bytes of every token, indexed by token id."""
    # Byte-level vocabularies map printable bytes to themselves, and the rest to code points from U+0100 upwards.
    remapped = [
        byte for byte in range(256) if byte == ord(" ") or not chr(byte).isprintable()
    ]
    to_bytes = dict(enumerate(remapped, start=256))
    tokens = {idx: token for token, idx in model["vocab"].items()}
    return [
        tokens.get(idx, "").translate(to_bytes).encode("latin-1")
        for idx in range(max(tokens) + 1)
    ]


def _build_tiktoken_encoding(
    model: dict, vocab_bytes: Sequence[bytes]
) -> tiktoken.Encoding | None:
    """Build an equivalent ``tiktoken`` encoding, which is several times faster.

    Return None if the token ids do not follow the merge order.
    """
    merged_ids = [
        model["vocab"]["".join(pair).replace(" ", "")] for pair in model["merges"]
    ]
    if merged_ids != list(range(256, 256 + len(merged_ids))):
        return None
    ranks = dict(zip(vocab_bytes, range(256 + len(merged_ids))))
    return tiktoken.Encoding(
        "byte-level",
        pat_str=_PRE_TOKENIZER_PATTERN,
        mergeable_ranks=ranks,
        special_tokens={},
    )


def _get_bytes_and_offsets(values: pa.BinaryArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the data buffer and value offsets of a binary array, which must not be sliced."""
    _, offsets_buffer, data = values.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int32, len(values) + 1)
    return np.frombuffer(data, np.uint8, offsets[-1]), offsets


def _is_plain(words: pa.BinaryArray) -> np.ndarray:
    """Return a mask of the words that never merge with a preceding word and are safe to encode with ``tiktoken``.

    ``tiktoken`` and ``tokenizers`` use different Unicode versions, so they are only guaranteed to agree
    on long-established scripts.
    """
    data, offsets = _get_bytes_and_offsets(words)
    starts, lengths = offsets[:-1], np.diff(offsets)
    at_boundary = (
        (lengths > 1)
        & (data[starts] == ord(" "))
        & ~_MAY_BEGIN_WHITESPACE[data[starts + (lengths > 1)]]
    )
    return (
        at_boundary
        & (lengths <= _MAX_PLAIN_WORD_LENGTH)
        & (np.maximum.reduceat(data, starts) <= _MAX_PLAIN_BYTE)
    )


class Encoder:
    """A batch tokenizer that treats special token strings as ordinary text."""

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        pre_tokenizer = self._tokenizer.pre_tokenizer
        splits_words = (
            isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
            and pre_tokenizer.use_regex
        )
        if (
            not splits_words
            or pre_tokenizer.add_prefix_space
            or self._tokenizer.normalizer
        ):
            raise ValueError(
                "the tokenizer must be a byte-level BPE that leaves the text as it is"
            )
        model = json.loads(definition)["model"]
        vocab_bytes = _spellings(model)
        self._quick = _build_tiktoken_encoding(model, vocab_bytes)
        self._spellings = np.array(vocab_bytes, object)
        self._token_bytes = np.array(list(map(len, vocab_bytes)))

    def _encode_words(self, words: pa.BinaryArray) -> pa.BinaryArray:
        """Return the token ids of each word, packed as bytes."""
        use_tiktoken = _is_plain(words) & (self._quick is not None)
        fallback = words.filter(~use_tiktoken).cast(pa.string()).to_pylist()
        ids = np.array(
            self._tokenizer.encode(
                fallback, is_pretokenized=True, add_special_tokens=False
            ).ids,
            ID_TYPE,
        )
        if use_tiktoken.any():
            tiktoken_text = (
                _get_bytes_and_offsets(words.filter(use_tiktoken))[0].tobytes().decode()
            )
            ids = np.concatenate((ids, self._quick.encode_to_numpy(tiktoken_text)))
        order = np.argsort(use_tiktoken, kind="stable")
        word_offsets = lengths_to_offsets(
            np.diff(_get_bytes_and_offsets(words)[1])[order]
        )
        return binary_array(
            ids,
            np.searchsorted(lengths_to_offsets(self._token_bytes[ids]), word_offsets),
        ).take(np.argsort(order))

    def encode(self, texts: Sequence[bytes]) -> EncodedBatch:
        """Encode each UTF-8 text independently, without adding special tokens."""
        data = np.frombuffer(b"".join(texts), np.uint8)
        text_offsets = lengths_to_offsets(list(map(len, texts)))
        spaces = np.flatnonzero(data[:-1] == ord(" "))
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[spaces] = ~_MAY_BEGIN_WHITESPACE[data[spaces + 1]]
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = binary_array(data, word_offsets).dictionary_encode()
        ids, id_byte_offsets = _get_bytes_and_offsets(
            self._encode_words(words.dictionary).take(words.indices)
        )
        id_offsets = id_byte_offsets.astype(np.int64) // ID_TYPE.itemsize
        return EncodedBatch(
            ids.view(ID_TYPE),
            word_offsets,
            id_offsets,
            np.searchsorted(word_offsets, text_offsets),
        )

    def decode(self, ids: np.ndarray) -> str:
        return b"".join(self._spellings[ids].tolist()).decode(errors="replace")


@lru_cache(maxsize=1)
def _load_encoder(definition: str) -> Encoder:
    return Encoder(definition)


def broadcast_encoder(
    spark: SparkSession, tokenizer_path: str | None = None
) -> Callable[[], Encoder]:
    """Broadcast a ``tokenizers`` file and return a function that tasks call to load the encoder.

    The file is read on the driver only. It defaults to ``DEFAULT_TOKENIZER`` in the directory set by
    the ``TOKENIZER_DIR`` environment variable.
    """
    path = Path(tokenizer_path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER))
    prepare_executors(spark)
    definition = spark.sparkContext.broadcast(path.read_text(encoding="utf-8"))
    return lambda: _load_encoder(definition.value)
