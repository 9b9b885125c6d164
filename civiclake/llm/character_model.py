"""A character n-gram language model of words, estimated from corpus-wide counts.

Each letter, and the end of each word, is predicted from up to three preceding letters in the same
word. The alphabet has 32 symbols: the word boundary, a to z, and five hash buckets for all other
letters. The model size is therefore fixed, regardless of corpus size.
"""

import string
from dataclasses import dataclass
from functools import lru_cache

import numpy as np

CONTEXT_LENGTH = 3
SYMBOL_COUNT = 32
STATE_COUNT = SYMBOL_COUNT**CONTEXT_LENGTH
NGRAM_COUNT = STATE_COUNT * SYMBOL_COUNT
BOUNDARY_SYMBOL = 0

_FIRST_SHARED_SYMBOL = len(string.ascii_lowercase) + 1
# Probability floor, so that a large corpus does not drive rare spellings to near-zero probability.
_MIN_PROBABILITY = 1e-6


def _build_symbol_table() -> np.ndarray:
    """Map Basic Multilingual Plane code points to symbols. Higher code points use the last entry."""
    codepoints = np.arange(2**16)
    buckets = _FIRST_SHARED_SYMBOL + codepoints % (SYMBOL_COUNT - _FIRST_SHARED_SYMBOL)
    table = np.where(
        [chr(codepoint).isalpha() for codepoint in codepoints], buckets, BOUNDARY_SYMBOL
    ).astype(np.uint8)
    table[list(string.ascii_lowercase.encode())] = range(1, _FIRST_SHARED_SYMBOL)
    return table


_SYMBOL_TABLE = _build_symbol_table()


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


def encode_symbols(codepoints: np.ndarray) -> np.ndarray:
    """Map the code points of lowercase text to symbols."""
    return _SYMBOL_TABLE.take(codepoints, mode="clip")


@lru_cache(2**12)
def symbol_of(character: str) -> int:
    return _SYMBOL_TABLE.item(min(ord(character), len(_SYMBOL_TABLE) - 1))


def encode_ngrams(symbols: np.ndarray) -> np.ndarray:
    """Return the n-gram id (symbol and context) at each position, or 0 between words."""
    padded = np.concatenate((np.zeros(CONTEXT_LENGTH, np.uint8), symbols))
    ngram_ids = symbols.astype(np.int32)
    in_word = True
    for lag in range(1, CONTEXT_LENGTH + 1):
        context_symbols = padded[CONTEXT_LENGTH - lag : -lag] * in_word
        ngram_ids += context_symbols * np.int32(SYMBOL_COUNT**lag)
        in_word = context_symbols != BOUNDARY_SYMBOL
    return ngram_ids


@dataclass(frozen=True, eq=False)
class CharacterModel:
    """Lookup table of n-gram costs, as negative log-probabilities in nats."""

    costs: np.ndarray

    @classmethod
    def from_counts(cls, counts: np.ndarray) -> "CharacterModel":
        """Build a model from n-gram counts using interpolated Witten-Bell smoothing."""
        counts = np.concatenate(([0], counts[1:]))
        probabilities = np.full((1, SYMBOL_COUNT), 1 / SYMBOL_COUNT)
        for context_length in range(CONTEXT_LENGTH + 1):
            ngram_counts = counts.reshape(
                -1, SYMBOL_COUNT**context_length, SYMBOL_COUNT
            ).sum(axis=0)
            lower_order = np.tile(
                probabilities, (len(ngram_counts) // len(probabilities), 1)
            )
            num_types = np.count_nonzero(ngram_counts, axis=1, keepdims=True).clip(
                min=1
            )
            probabilities = (ngram_counts + num_types * lower_order) / (
                ngram_counts.sum(axis=1, keepdims=True) + num_types
            )
        costs = (
            -np.log(probabilities.clip(min=_MIN_PROBABILITY)).astype(np.float32).ravel()
        )
        costs[0] = 0
        return cls(costs)

    def advance(self, state: int, text: str) -> tuple[float, int]:
        """Score ``text`` starting from ``state``; return its cost and the final state. Words begin in state 0."""
        cost = 0.0
        for character in text:
            symbol = symbol_of(character)
            ngram_id = state * SYMBOL_COUNT + symbol
            cost += self.costs.item(ngram_id)
            state = ngram_id % STATE_COUNT if symbol != BOUNDARY_SYMBOL else 0
        return cost, state
