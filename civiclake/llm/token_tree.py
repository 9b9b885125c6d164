"""A segment tree over a text's pre-tokens, for updating its token count incrementally after edits.

Each leaf covers a short run of pre-tokens and stores their code point and token counts; each internal
node stores the sums of its two children. Leaf boundaries always fall on the encoder's word boundaries:
before a space followed by a non-space. A boundary depends only on those two characters, so an edit
can only change the tokens of leaves within two characters of it.
"""

from collections.abc import Iterator, Sequence

import numpy as np

from civiclake.llm.encoding import Encoder

LEAF_WORDS = 16
CHARS, TOKENS = 0, 1

_SPLIT_CONTEXT = 2
# The tree is rebuilt when the edited leaves would each exceed this many words.
_MAX_LEAF_WORDS = 4 * LEAF_WORDS


def compute_word_offsets(
    encoder: Encoder, texts: Sequence[str]
) -> Iterator[np.ndarray]:
    """Return each text's cumulative code point and token offsets, at every word start and at its end."""
    text_bytes = [text.encode() for text in texts]
    encoded = encoder.encode(text_bytes)
    continuations = np.flatnonzero(
        np.frombuffer(b"".join(text_bytes), np.uint8) & 0xC0 == 0x80
    )
    char_offsets = encoded.word_bytes - np.searchsorted(
        continuations, encoded.word_bytes
    )
    offsets = np.column_stack((char_offsets, encoded.word_ids))
    bounds = encoded.text_words.tolist()
    return (offsets[first : last + 1] for first, last in zip(bounds, bounds[1:]))


def _build_leaves(offsets: np.ndarray, n_leaves: int | None = None) -> np.ndarray:
    """Distribute the words evenly over ``n_leaves`` leaves, defaulting to as many as needed."""
    n_words = len(offsets) - 1
    n_leaves = n_leaves or max(-(-n_words // LEAF_WORDS), 1)
    bounds = offsets[np.arange(n_leaves + 1) * n_words // n_leaves]
    return bounds[1:] - bounds[:-1]


class TokenTree:
    """Segment tree with one row of ``sums`` per node: the root is 1, and ``n`` has children ``2n`` and ``2n + 1``."""

    def __init__(self, text: str, sums: np.ndarray):
        self.text, self.sums = text, sums

    @classmethod
    def from_marks(cls, text: str, offsets: np.ndarray) -> "TokenTree":
        return cls(text, cls._grow(_build_leaves(offsets)))

    @classmethod
    def from_bytes(cls, text: str, stored: bytes) -> "TokenTree":
        tree = cls(text, np.frombuffer(stored, "<i4").reshape(-1, 2).copy())
        if tree.sums[1, CHARS] != len(text):
            raise ValueError("the tree was built for another text")
        return tree

    @staticmethod
    def _grow(leaves: np.ndarray) -> np.ndarray:
        width = 1 << (len(leaves) - 1).bit_length()
        sums = np.zeros((2 * width, 2), "<i4")
        sums[width : width + len(leaves)] = leaves
        _update_ancestor_sums(sums, width, 2 * width - 1)
        return sums

    @property
    def n_tokens(self) -> int:
        return self.sums.item(1, TOKENS)

    def _leaf_at(self, position: int) -> tuple[int, int]:
        """Return the leaf containing the code point at ``position``, and the leaf's start offset."""
        node, node_start = 1, 0
        while node < len(self.sums) // 2:
            node *= 2
            if position >= node_start + self.sums.item(node, CHARS):
                node_start += self.sums.item(node, CHARS)
                node += 1
        return node, node_start

    def splice(self, start: int, length: int, replacement: str) -> tuple[range, str]:
        """Edit the text and return the affected leaves and their new text. Call ``recount`` afterwards.

        The range is clamped to the bounds of the text.
        """
        size = len(self.text)
        start, end = (
            min(max(position, 0), size) for position in (start, start + max(length, 0))
        )
        first_leaf, region_start = self._leaf_at(max(start - _SPLIT_CONTEXT, 0))
        last_leaf, last_leaf_start = self._leaf_at(max(end - 1, 0))
        region_end = last_leaf_start + self.sums.item(last_leaf, CHARS)
        region = self.text[region_start:start] + replacement + self.text[end:region_end]
        self.text = self.text[:region_start] + region + self.text[region_end:]
        return range(first_leaf, last_leaf + 1), region

    def recount(self, leaf_range: range, offsets: np.ndarray) -> None:
        """Update the affected leaves and their ancestors from ``compute_word_offsets`` of the new text."""
        if len(offsets) <= len(leaf_range) * _MAX_LEAF_WORDS:
            self.sums[leaf_range.start : leaf_range.stop] = _build_leaves(
                offsets, len(leaf_range)
            )
            _update_ancestor_sums(self.sums, leaf_range[0], leaf_range[-1])
        else:
            before = self.sums[len(self.sums) // 2 : leaf_range.start]
            after = self.sums[leaf_range.stop :]
            leaves = np.concatenate((before, _build_leaves(offsets), after))
            self.sums = self._grow(leaves[leaves[:, CHARS] > 0])


def _update_ancestor_sums(sums: np.ndarray, first: int, last: int) -> None:
    """Recompute the sums of all ancestors of a contiguous range of nodes on one level."""
    while first > 1:
        first, last = first // 2, last // 2
        children = sums[2 * first : 2 * last + 2]
        np.add(children[::2], children[1::2], out=sums[first : last + 1])
