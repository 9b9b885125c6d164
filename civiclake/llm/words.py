"""Vectorized hashing of words and word n-grams for batches of texts, using flat arrays of 64-bit hashes."""

import string
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from xxhash import xxh3_64_intdigest

WHITESPACE = b" \t\n\v\f\r"
PUNCTUATION = string.punctuation.encode()

# Lookup tables from byte to byte class. A word is a run of bytes of the same non-zero class.
WHITESPACE_BYTE_CLASSES = bytes(byte not in WHITESPACE for byte in range(256))
SPLIT_PUNCTUATION_BYTE_CLASSES = bytes(
    2 if byte in PUNCTUATION else byte_class
    for byte, byte_class in enumerate(WHITESPACE_BYTE_CLASSES)
)
DROP_PUNCTUATION_BYTE_CLASSES = bytes(
    byte_class == 1 for byte_class in SPLIT_PUNCTUATION_BYTE_CLASSES
)

ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTES = np.array([256**count - 1 for count in range(9)], np.uint64)
_LONG_WORD_BYTES = 32


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on unsigned 64-bit values."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def combine_hashes(first: np.ndarray, *others: np.ndarray) -> np.ndarray:
    """Combine hash arrays element-wise into order-sensitive hashes."""
    for other in others:
        first = first * ODD_MULTIPLIER + other
    return mix64(first + np.uint64(len(others)))


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert consecutive span lengths to start offsets, followed by the final end offset."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def find_run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal values, followed by the final end offset."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


class Hashes(NamedTuple):
    """Concatenated hashes of a batch of texts. ``owners`` holds the text index of each hash."""

    values: np.ndarray
    owners: np.ndarray

    def bounds(self, text_count: int) -> np.ndarray:
        return np.searchsorted(self.owners, np.arange(text_count + 1))

    def window_starts(self, size: int) -> np.ndarray:
        """Return the start index of each window of ``size`` hashes that lies within a single text."""
        last_owners = self.owners[size - 1 :]
        return np.flatnonzero(self.owners[: len(last_owners)] == last_owners)

    def ngrams(self, size: int) -> "Hashes":
        """Return one n-gram hash for each index in ``window_starts``."""
        starts = self.window_starts(size)
        num_windows = max(len(self.values) - size + 1, 0)
        window_hashes = combine_hashes(
            *(self.values[shift : shift + num_windows] for shift in range(size))
        )
        return Hashes(window_hashes[starts], self.owners[starts])

    def as_sets(self) -> "Hashes":
        """Return the distinct hashes of each text in ascending order."""
        values = self.values.copy()
        offsets = find_run_offsets(self.owners).tolist()
        for start, end in zip(offsets, offsets[1:]):
            values[start:end].sort()
        is_first = np.ones(len(values), bool)
        is_first[1:] = values[1:] != values[:-1]
        is_first[offsets[:-1]] = True
        return Hashes(values[is_first], self.owners[is_first])


def _hash_spans(data: bytes, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Hash short spans in vectorized 8-byte blocks, falling back to xxHash for the rare long ones."""
    uint64_view = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    first_block = uint64_view[starts] & _LOW_BYTES[np.minimum(lengths, 8)]
    hashes = mix64(first_block + lengths.astype(np.uint64) * ODD_MULTIPLIER)
    pending = np.flatnonzero(lengths > 8)
    for offset in range(8, _LONG_WORD_BYTES, 8):
        remaining_bytes = lengths[pending] - offset
        block = (
            uint64_view[starts[pending] + offset]
            & _LOW_BYTES[np.minimum(remaining_bytes, 8)]
        )
        hashes[pending] = mix64(hashes[pending] ^ block)
        pending = pending[remaining_bytes > 8]
    for span in pending:
        hashes[span] = xxh3_64_intdigest(
            data[starts[span] : starts[span] + lengths[span]]
        )
    return hashes


def hash_words(
    texts: Sequence[bytes], byte_classes: bytes = WHITESPACE_BYTE_CLASSES
) -> Hashes:
    """Tokenize UTF-8 texts and return their word hashes in order."""
    data = b"\n".join([b"", *texts, b"\n" * 8])
    class_ids = np.frombuffer(data.translate(byte_classes), np.uint8)
    boundaries = np.flatnonzero(class_ids[1:] != class_ids[:-1]) + 1
    word_indices = np.flatnonzero(class_ids[boundaries])
    starts = boundaries[word_indices]
    word_counts = np.diff(
        np.searchsorted(starts, lengths_to_offsets([len(text) + 1 for text in texts]))
    )
    owners = np.repeat(np.arange(len(texts), dtype=np.int32), word_counts)
    return Hashes(
        _hash_spans(data, starts, boundaries[word_indices + 1] - starts), owners
    )
