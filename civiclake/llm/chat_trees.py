"""Pack conversations into token sequences as prefix trees, and decode them back to text."""

from collections.abc import Collection, Iterable, Iterator, Mapping, Sequence
from itertools import takewhile
from typing import NamedTuple

import numpy as np

from civiclake.llm import chat_template
from civiclake.llm.chat_template import Turn
from civiclake.llm.encoding import EncodedBatch, Encoder


class Path(NamedTuple):
    """A conversation, or one part of a very long one. Sorting paths gives depth-first prefix tree order."""

    turns: tuple[Turn, ...]
    conv_id: int
    part: int
    # The number of tokens in the conversation's earlier parts.
    offset: int = 0


class _TokenizedTurn(NamedTuple):
    ids: np.ndarray
    loss_mask: np.ndarray


def _encode(turns: Sequence[Turn], encoder: Encoder) -> EncodedBatch:
    """Encode each turn's header, text and terminator separately, so no token crosses a loss mask boundary."""
    return encoder.encode(
        [piece.encode() for turn in turns for piece in chat_template.render_turn(turn)]
    )


def _tokenize(
    turns: Sequence[Turn], encoder: Encoder, loss_roles: Collection[str]
) -> dict[Turn, _TokenizedTurn]:
    encoded = _encode(turns, encoder)
    loss_flags = [
        flag for turn in turns for flag in (False, turn.role in loss_roles, False)
    ]
    loss_mask = np.repeat(loss_flags, np.diff(encoded.text_ids))
    splits = encoded.text_ids[3:-1:3]
    return dict(
        zip(
            turns,
            map(
                _TokenizedTurn,
                np.split(encoded.ids, splits),
                np.split(loss_mask, splits),
            ),
        )
    )


def count_tokens(turns: Sequence[Turn], encoder: Encoder) -> np.ndarray:
    """Return the token count of each rendered turn."""
    return np.diff(_encode(turns, encoder).text_ids[::3])


class _SequenceBuilder:
    """Builds a sequence from sorted paths, reusing the prefix that each path shares with the previous one."""

    def __init__(self, tokens: Mapping[Turn, _TokenizedTurn], offset: int = 0):
        self._tokens = tokens
        self._earlier_parts = [(-offset, 0)] if offset else []
        self._turns: list[Turn] = []
        self._segments: list[dict] = []
        self._conversations: list[dict] = []
        # Segment indices of the most recently added path, starting at the root.
        self._branch: list[int] = []
        self.length = 0

    def _shared_turns(self, path: Path) -> int:
        matches = (
            self._turns[segment] == turn
            for segment, turn in zip(self._branch, path.turns)
        )
        return sum(takewhile(bool, matches))

    def growth(self, path: Path) -> int:
        return sum(
            len(self._tokens[turn].ids)
            for turn in path.turns[self._shared_turns(path) :]
        )

    def _ancestors(self) -> list[tuple[int, int]]:
        """Return the token intervals of the current branch, merging adjacent ones."""
        if not self._branch:
            return self._earlier_parts
        parent = self._segments[self._branch[-1]]
        intervals = list(parent["ancestors"])
        start = parent["start"]
        if intervals and intervals[-1][1] == start:
            start, _ = intervals.pop()
        return [*intervals, (start, parent["end"])]

    def add(self, path: Path) -> None:
        del self._branch[self._shared_turns(path) :]
        for turn in path.turns[len(self._branch) :]:
            start, self.length = self.length, self.length + len(self._tokens[turn].ids)
            self._segments.append(
                {
                    "start": start,
                    "end": self.length,
                    "ancestors": self._ancestors(),
                    "uses": 0,
                }
            )
            self._branch.append(len(self._turns))
            self._turns.append(turn)
        for segment in self._branch:
            self._segments[segment]["uses"] += 1
        self._conversations.append(
            {
                "conv_id": path.conv_id,
                "part": path.part,
                "last_segment": self._branch[-1],
            }
        )

    def row(self) -> dict:
        positions = (
            np.arange(segment["end"] - segment["start"])
            + sum(end - start for start, end in segment["ancestors"])
            for segment in self._segments
        )
        ids, loss_mask = map(
            np.concatenate, zip(*(self._tokens[turn] for turn in self._turns))
        )
        return {
            "input_ids": ids.astype(np.int32),
            "position_ids": np.concatenate(list(positions), dtype=np.int64),
            "loss_mask": loss_mask,
            "segments": self._segments,
            "conversations": self._conversations,
        }


def build_sequences(
    paths: Iterable[Path],
    encoder: Encoder,
    max_tokens: int,
    loss_roles: Collection[str],
) -> Iterator[dict]:
    """Pack paths into sequences without splitting any path. ``paths`` must not be empty.

    A path that continues earlier parts has its own context, so it gets a separate sequence.
    """
    paths = sorted(paths)
    tokens = _tokenize(
        list({turn for path in paths for turn in path.turns}), encoder, loss_roles
    )
    sequence = _SequenceBuilder(tokens)
    for path in paths:
        if path.offset:
            continuation = _SequenceBuilder(tokens, path.offset)
            continuation.add(path)
            yield continuation.row()
            continue
        added_length = sequence.growth(path)
        if (
            added_length
            and sequence.length
            and sequence.length + added_length > max_tokens
        ):
            yield sequence.row()
            sequence = _SequenceBuilder(tokens)
        sequence.add(path)
    if sequence.length:
        yield sequence.row()


def decode_path(
    input_ids: np.ndarray,
    loss_mask: np.ndarray,
    last_segment: Mapping,
    encoder: Encoder,
) -> tuple[str, str]:
    """Decode the tokens that a path's last token attends to within its sequence.

    Return the formatted text and the unescaped text of the tokens that contribute to the loss.
    """
    intervals = [*last_segment["ancestors"], last_segment]
    visible = np.concatenate(
        [
            np.arange(max(interval["start"], 0), interval["end"])
            for interval in intervals
        ]
    )
    ids = input_ids[visible]
    return encoder.decode(ids), chat_template.unescape(
        encoder.decode(ids[loss_mask[visible]])
    )
