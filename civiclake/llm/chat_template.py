"""The chat template (``### role: text</turn>`` followed by a newline) and its reversible escaping."""

import re
from typing import NamedTuple

TURN_START, ROLE_END, TURN_END = "### ", ": ", "</turn>\n"

# Escape sequences contain no part of any delimiter, so escaped text cannot form one.
_TEXT_ESCAPES = {"\\": r"\\", "###": r"\h", "</turn>": r"\e"}
_ROLE_ESCAPES = {**_TEXT_ESCAPES, ":": r"\c"}
_UNESCAPE_MAP = {escape: original for original, escape in _ROLE_ESCAPES.items()}
_ESCAPE_PATTERN = re.compile("|".join(map(re.escape, _UNESCAPE_MAP)))


class Turn(NamedTuple):
    role: str
    text: str


def _escape(text: str, escapes: dict[str, str]) -> str:
    for original, escape in escapes.items():
        text = text.replace(original, escape)
    return text


def unescape(text: str) -> str:
    return _ESCAPE_PATTERN.sub(lambda match: _UNESCAPE_MAP[match[0]], text)


def render_turn(turn: Turn) -> tuple[str, str, str]:
    """Return a turn's role header, escaped text and end delimiter."""
    return (
        TURN_START + _escape(turn.role, _ROLE_ESCAPES) + ROLE_END,
        _escape(turn.text, _TEXT_ESCAPES),
        TURN_END,
    )


def parse_conversation(formatted: str) -> list[Turn]:
    """Parse a formatted conversation into turns."""
    *rendered_turns, trailing_text = formatted.split(TURN_END)
    if trailing_text or not all(
        turn.startswith(TURN_START) and ROLE_END in turn for turn in rendered_turns
    ):
        raise ValueError("the text does not follow the chat template")
    return [
        Turn(*map(unescape, turn.removeprefix(TURN_START).split(ROLE_END, 1)))
        for turn in rendered_turns
    ]
