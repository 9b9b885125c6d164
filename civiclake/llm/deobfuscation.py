"""Restore words obfuscated by leetspeak, spacing or repetition.

Obfuscation is modelled as a noisy channel that replaces letters with homoglyphs, inserts fillers and
repeats letters, each at a cost. The candidate decodings of a text form a lattice, and the Viterbi
algorithm finds the path that minimises the sum of channel and language-model costs.

The lattice branches at homoglyphs, fillers, spaces and repeats. Elsewhere it is a single chain on
which all paths merge, so each ambiguous span is decoded independently, and recurring spans are
cached. A vectorised prefilter skips only spans where no candidate costs less than the original text,
so the result is the same as decoding the whole text.
"""

import re
import string
import unicodedata
from collections.abc import Iterator, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civiclake.llm.character_model import (
    BOUNDARY_SYMBOL,
    CONTEXT_LENGTH,
    NGRAM_COUNT,
    STATE_COUNT,
    SYMBOL_COUNT,
    CharacterModel,
    code_points,
    encode_ngrams,
    symbol_of,
    encode_symbols,
)
from civiclake.llm.tasks import (
    prepare_executors,
    iter_text_chunks,
    make_text_udf,
    sanitize_text,
)
from civiclake.llm.words import lengths_to_offsets

# Maps each homoglyph to the letters it can represent: leetspeak first, then Cyrillic and Greek.
HOMOGLYPHS = {
    **{
        "0": "o",
        "1": "il",
        "2": "z",
        "3": "e",
        "4": "a",
        "5": "s",
        "6": "g",
        "7": "t",
        "8": "b",
        "9": "g",
    },
    **{
        "@": "a",
        "$": "s",
        "!": "il",
        "|": "il",
        "+": "t",
        "(": "c",
        "€": "e",
        "£": "l",
        "*": "aeiou",
    },
    **{
        "/\\": "a",
        "|)": "d",
        "|-|": "h",
        "|<": "k",
        "|\\/|": "m",
        "|\\|": "n",
        "()": "o",
        "\\/": "v",
    },
    **{
        "а": "a",
        "с": "c",
        "е": "e",
        "і": "i",
        "о": "o",
        "р": "p",
        "ѕ": "s",
        "х": "x",
        "у": "y",
    },
    **{"α": "a", "ι": "i", "κ": "k", "ο": "o", "ρ": "p", "υ": "u", "ν": "v"},
}
_SIGNS = "0123456789@$|+€£"
# Sentinel for a space between two isolated characters. It cannot occur in normalised text.
_LETTER_SPACING_CHAR = "\N{HAIR SPACE}"
FILLERS = (
    ".-_*~/\N{SOFT HYPHEN}\N{ZERO WIDTH SPACE}\N{ZERO WIDTH JOINER}"
    + _LETTER_SPACING_CHAR
)
# Sentinels for digits in a run with no adjacent letter. They cannot occur in normalised text either.
_FULLWIDTH_DIGITS = "０１２３４５６７８９"
_FULLWIDTH_NUMBER_PATTERN = re.compile(
    f"(?<![{_FULLWIDTH_DIGITS}])[{_FULLWIDTH_DIGITS}]+"
)
_REPEATED_CHAR_PATTERN = re.compile(r"(.)\1{2,}")
_HOMOGLYPH_TO_LETTERS = HOMOGLYPHS | {
    wide: HOMOGLYPHS[digit] for wide, digit in zip(_FULLWIDTH_DIGITS, string.digits)
}

# Channel costs in nats, relative to leaving a letter unchanged.
HOMOGLYPH_COST = 1.5
# The model treats a digit or symbol only as a word boundary, so keeping it as a literal also has a cost.
LITERAL_SIGN_COST = 4.0
FILLER_COST = 1.5
LETTER_SPACING_COST = 0.3
FIRST_REPEAT_COST = 4.5
EXTRA_REPEAT_COST = 0.1
SPACE_COST = 8.0

# Spans with more branch points have too many candidates to enumerate, and are always decoded.
_MAX_SCORED_BRANCHES = 6
_ROUNDING_TOLERANCE = 1e-7
_SPAN_CACHE_SIZE = 2**16
_MAX_CACHED_SPAN_LENGTH = 32
_MAX_HOMOGLYPH_LENGTH_BY_FIRST_CHAR = {
    glyph[0]: len(glyph) for glyph in sorted(_HOMOGLYPH_TO_LETTERS, key=len)
}
_FILLER, _LOOK_ALIKE = 1, 2
_CHAR_CLASSES = np.zeros(2**16, np.uint8)
_CHAR_CLASSES[code_points("".join(HOMOGLYPHS))] = _LOOK_ALIKE
_CHAR_CLASSES[code_points(FILLERS)] = _FILLER
_IS_HOMOGLYPH_START = np.isin(
    np.arange(2**16), [ord(glyph[0]) for glyph in _HOMOGLYPH_TO_LETTERS]
)


def iter_lattice_arcs(text: str, position: int) -> Iterator[tuple[int, str, float]]:
    """Yield the lattice arcs leaving a position as (characters consumed, restored text, channel cost)."""
    character = text[position]
    repeats_once = position > 0 and text[position - 1] == character
    repeats_twice = repeats_once and position > 1 and text[position - 2] == character
    if character not in _FULLWIDTH_DIGITS:
        yield 1, character, (
            LITERAL_SIGN_COST if character in _SIGNS and not repeats_twice else 0.0
        )
    elif number := _FULLWIDTH_NUMBER_PATTERN.match(text, position):
        # A standalone digit run is either a number or an obfuscated word, never a mix of both.
        digits = unicodedata.normalize("NFKC", number[0])
        yield len(digits), digits, LITERAL_SIGN_COST * len(
            _REPEATED_CHAR_PATTERN.sub(r"\1\1", digits)
        )
    max_width = min(
        _MAX_HOMOGLYPH_LENGTH_BY_FIRST_CHAR.get(character, 0), len(text) - position
    )
    # From its third consecutive occurrence, a symbol is treated as emphasis rather than a letter.
    for width in range(1, 0 if repeats_twice else max_width + 1):
        for letter in _HOMOGLYPH_TO_LETTERS.get(text[position : position + width], ""):
            yield width, letter, HOMOGLYPH_COST
    if character in FILLERS:
        yield 1, "", (
            LETTER_SPACING_COST if character == _LETTER_SPACING_CHAR else FILLER_COST
        )
    elif character == " ":
        yield 1, "", SPACE_COST
    elif repeats_once:
        yield 1, "", EXTRA_REPEAT_COST if repeats_twice else FIRST_REPEAT_COST


def best_reading(model: CharacterModel, before: str, stretch: str, after: str) -> str:
    """Return the Viterbi decoding of ``stretch``, given the fixed context ``before`` and ``after``."""
    text = before + stretch
    costs = memoryview(model.costs)
    # Maps each pending position and model state to its minimum cost and path, stored as a linked list.
    trellis = {len(before): {model.advance(0, before)[1]: (0.0, None)}}
    for position in range(len(before), len(text)):
        column = trellis.pop(position)
        for width, restored, arc_cost in iter_lattice_arcs(text, position):
            next_column = trellis.setdefault(position + width, {})
            # Only numbers are longer than one character, and the model treats them as one word boundary.
            symbol = symbol_of(restored[0]) if restored else None
            for state, (cost, path) in column.items():
                cost += arc_cost
                if restored:
                    ngram = state * SYMBOL_COUNT + symbol
                    cost += costs[ngram]
                    state = ngram % STATE_COUNT if symbol != BOUNDARY_SYMBOL else 0
                if state not in next_column or cost < next_column[state][0]:
                    next_column[state] = cost, (path, restored)
    best_cost = np.inf
    for state, (cost, candidate_path) in trellis[len(text)].items():
        if (
            cost < best_cost
            and (total_cost := cost + model.advance(state, after)[0]) < best_cost
        ):
            best_cost, path = total_cost, candidate_path
    parts = []
    while path:
        path, restored = path
        parts.append(restored)
    return "".join(reversed(parts))


_cached_best_reading = lru_cache(_SPAN_CACHE_SIZE)(best_reading)


def _find_run_bounds(
    positions: np.ndarray, max_step: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end indices of runs in sorted positions, splitting at steps above ``max_step``."""
    bounds = np.flatnonzero(
        np.diff(positions, prepend=-np.inf, append=np.inf) > max_step
    )
    return bounds[:-1], bounds[1:]


class _NormalizedBatch:
    """A batch of normalised texts, concatenated with newline padding between them."""

    MARGIN = "\n" * (2 * CONTEXT_LENGTH)

    def __init__(self, texts: Sequence[str]):
        parts = [
            self.MARGIN + unicodedata.normalize("NFKC", text).lower() for text in texts
        ]
        self.bounds = lengths_to_offsets(list(map(len, parts)))
        self.points = code_points("".join(parts) + self.MARGIN).copy()
        self.symbols = encode_symbols(self.points)
        self.is_letter = self.symbols != BOUNDARY_SYMBOL
        self.kinds = _CHAR_CLASSES.take(self.points, mode="clip")
        is_letter_like = self.is_letter | (self.kinds == _LOOK_ALIKE)
        is_isolated = is_letter_like[1:-1] & ~self.is_letter[:-2] & ~self.is_letter[2:]
        letter_spaces = (
            np.flatnonzero(
                is_isolated[:-2] & (self.points[2:-2] == ord(" ")) & is_isolated[2:]
            )
            + 2
        )
        self.points[letter_spaces], self.kinds[letter_spaces] = (
            ord(_LETTER_SPACING_CHAR),
            _FILLER,
        )
        digits = np.flatnonzero((self.points >= ord("0")) & (self.points <= ord("9")))
        first, end = _find_run_bounds(digits, 1)
        is_standalone = (
            ~self.is_letter[digits[first] - 1] & ~self.is_letter[digits[end - 1] + 1]
        )
        self.points[digits[np.repeat(is_standalone, end - first)]] += ord(
            _FULLWIDTH_DIGITS[0]
        ) - ord("0")

    def disguises(self) -> np.ndarray:
        """Return the positions of homoglyphs adjacent to a letter and of fillers between two letters."""
        marked = np.flatnonzero(self.kinds != 0)
        first, end = _find_run_bounds(marked, 1)
        left = self.is_letter[marked[first] - 1]
        right = self.is_letter[marked[end - 1] + 1]
        has_homoglyph = np.maximum.reduceat(self.kinds[marked], first) == _LOOK_ALIKE
        return marked[
            np.repeat(left & right | (left | right) & has_homoglyph, end - first)
        ]

    def _omission_prices(self) -> np.ndarray:
        """Return each character's deletion cost, which is finite only for fillers, spaces and repeated letters."""
        costs = np.where(self.points == ord(" "), SPACE_COST, np.inf)
        repeats = (
            np.flatnonzero(self.is_letter[1:] & (self.points[1:] == self.points[:-1]))
            + 1
        )
        is_extra_repeat = self.points[repeats] == self.points[repeats - 2]
        costs[repeats] = np.where(is_extra_repeat, EXTRA_REPEAT_COST, FIRST_REPEAT_COST)
        fillers = np.flatnonzero(self.kinds == _FILLER)
        costs[fillers] = np.where(
            self.points[fillers] == ord(_LETTER_SPACING_CHAR),
            LETTER_SPACING_COST,
            FILLER_COST,
        )
        return costs

    def _gain_by_omission(
        self,
        model: CharacterModel,
        deletion_costs: np.ndarray,
        starts: np.ndarray,
        ends: np.ndarray,
    ) -> np.ndarray:
        """Return a mask of the spans whose cost can be lowered by deleting some subset of characters."""
        ngrams = encode_ngrams(self.symbols)
        cumulative_costs = np.cumsum(model.costs[ngrams], dtype=float)
        can_improve = np.zeros(len(starts), bool)
        last_positions = ends + CONTEXT_LENGTH - 1
        # A candidate's budget is the original text's cost. Costs are non-negative, so prune once it is exhausted.
        span = np.arange(len(starts))
        position = starts
        state = ngrams[starts] // SYMBOL_COUNT
        budget = (
            cumulative_costs[last_positions]
            - cumulative_costs[starts - 1]
            - _ROUNDING_TOLERANCE
        )
        while len(span):
            symbol = self.symbols[position]
            budget_if_deleted = budget - deletion_costs[position]
            ngram = state * SYMBOL_COUNT + symbol
            budget = budget - model.costs[ngram]
            is_cheaper = budget > 0
            is_done = position == last_positions[span]
            can_improve[span[is_cheaper & is_done]] = True
            kept = np.flatnonzero(is_cheaper & ~is_done)
            deleted = np.flatnonzero(budget_if_deleted > 0)
            state = np.concatenate(
                (
                    (ngram % STATE_COUNT * (symbol != BOUNDARY_SYMBOL))[kept],
                    state[deleted],
                )
            )
            budget = np.concatenate((budget[kept], budget_if_deleted[deleted]))
            active = np.concatenate((kept, deleted))
            span = span[active]
            position = position[active] + 1
        return can_improve

    def suspects(self, model: CharacterModel) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end offsets of ambiguous spans, excluding those proven to be optimal already."""
        deletion_costs = self._omission_prices()
        branches = np.flatnonzero(np.isfinite(deletion_costs) | (self.kinds != 0))
        first, end = _find_run_bounds(branches, CONTEXT_LENGTH)
        starts = branches[first]
        ends = branches[end - 1] + 1
        has_homoglyph = np.logical_or.reduceat(
            _IS_HOMOGLYPH_START[self.points[branches]], first
        )
        needs_decoding = has_homoglyph | (end - first > _MAX_SCORED_BRANCHES)
        to_score = np.flatnonzero(~needs_decoding)
        needs_decoding[to_score] = self._gain_by_omission(
            model, deletion_costs, starts[to_score], ends[to_score]
        )
        return starts[needs_decoding], ends[needs_decoding]


def deobfuscate(model: CharacterModel, texts: Sequence[str]) -> list[str]:
    """Return the most likely decoding of each text, lowercased and NFKC-normalised."""
    batch = _NormalizedBatch(texts)
    text = batch.points.tobytes().decode("utf-32-le")
    starts, ends = batch.suspects(model)
    # Context beyond a word boundary adds the same cost to every path, so trim it to get more cache hits.
    steps = np.arange(CONTEXT_LENGTH)
    ctx_starts = starts - batch.is_letter[starts[:, None] - 1 - steps].cumprod(
        axis=1
    ).sum(axis=1)
    ctx_ends = (
        ends
        + 1
        + batch.is_letter[ends[:, None] + steps[:-1]].cumprod(axis=1).sum(axis=1)
    )
    rows = np.searchsorted(batch.bounds, starts, "right") - 1
    parts = [[] for _ in texts]
    cursors = (batch.bounds[:-1] + len(batch.MARGIN)).tolist()
    for row, ctx_start, start, stop, ctx_end in np.column_stack(
        (rows, ctx_starts, starts, ends, ctx_ends)
    ).tolist():
        decode = (
            _cached_best_reading
            if stop - start <= _MAX_CACHED_SPAN_LENGTH
            else best_reading
        )
        decoded = decode(
            model, text[ctx_start:start], text[start:stop], text[stop:ctx_end]
        )
        parts[row] += text[cursors[row] : start], decoded
        cursors[row] = stop
    tails = (text[start:stop] for start, stop in zip(cursors, batch.bounds[1:]))
    return [
        "".join([*row_parts, tail]).replace(_LETTER_SPACING_CHAR, " ")
        for row_parts, tail in zip(parts, tails)
    ]


def count_clean_ngrams(texts: Sequence[str]) -> np.ndarray:
    """Count n-grams, excluding those that overlap obfuscated characters so the model does not learn them."""
    batch = _NormalizedBatch(texts)
    ngrams = encode_ngrams(batch.symbols)
    ngrams[batch.disguises()[:, None] + np.arange(CONTEXT_LENGTH + 1)] = 0
    return np.bincount(ngrams, minlength=NGRAM_COUNT)


def fit_character_model(docs: DataFrame) -> CharacterModel:
    """Fit a character n-gram model on all texts. Empty input gives a uniform distribution over symbols."""

    def count_partition_ngrams(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(NGRAM_COUNT, np.int64)
        for chunk in iter_text_chunks(batches):
            counts += count_clean_ngrams(chunk["text"].to_pylist())
        seen = np.flatnonzero(counts)
        yield pa.record_batch({"gram": seen, "occurrences": counts[seen]})

    prepare_executors(docs.sparkSession)
    counts_df = docs.select(sanitize_text("text").alias("text")).mapInArrow(
        count_partition_ngrams, "gram long, occurrences long"
    )
    ngrams, occurrences = (
        counts_df.groupBy("gram").agg(F.sum("occurrences")).toArrow().columns
    )
    return CharacterModel.from_counts(
        np.bincount(ngrams, occurrences, minlength=NGRAM_COUNT)
    )


def deobfuscate_documents(docs: DataFrame, model: CharacterModel) -> DataFrame:
    """Return ``doc_id`` and the deobfuscated ``text`` of every row. Null text becomes an empty string."""
    spark = docs.sparkSession
    model_bc = spark.sparkContext.broadcast(model)
    decode_udf = make_text_udf(
        spark,
        lambda texts: pa.array(deobfuscate(model_bc.value, texts), pa.string()),
        "string",
    )
    return docs.select("doc_id", decode_udf("text").alias("text"))
