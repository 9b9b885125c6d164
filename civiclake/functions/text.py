"""String helpers for trimming, null tokens, pattern matching, codes and contact details."""

from collections.abc import Iterable, Mapping
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

from civiclake.vocabulary import NULL_TOKENS

# Characters with the Unicode White_Space property. Spark's default trim removes only the ASCII space.
_ASCII_SPACES = (*range(0x09, 0x0E), 0x20)
_WIDE_SPACES = (
    0x85,
    0xA0,
    0x1680,
    *range(0x2000, 0x200B),
    0x2028,
    0x2029,
    0x202F,
    0x205F,
    0x3000,
)
WHITE_SPACE = "".join(map(chr, _ASCII_SPACES + _WIDE_SPACES))


@cache
def text_array(values: tuple[str, ...]) -> Column:
    """Build a string array literal. Cached because dozens of columns reuse the same few lists."""
    return F.lit(list(values)).cast("array<string>")


def is_in(text: Column, values: Iterable[str]) -> Column:
    """Check whether the string is one of ``values``. Null input returns null."""
    return F.array_contains(text_array(tuple(values)), text)


def trimmed(text: Column) -> Column:
    """Strip leading and trailing whitespace."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def without_spaces(text: Column) -> Column:
    """Remove all whitespace, including within the string."""
    return F.translate(text, WHITE_SPACE, "")


def null_if_token(text: Column, tokens: Iterable[str] = NULL_TOKENS) -> Column:
    """Replace strings that exactly match one of the tokens with null."""
    return F.when(~is_in(text, tokens), text)


def present(text: Column, tokens: Iterable[str] = NULL_TOKENS) -> Column:
    """Trim the string, then convert null tokens to null."""
    return null_if_token(trimmed(text), tokens)


def remap(text: Column, replacements: Mapping[str, str]) -> Column:
    """Replace values that exactly match a key in ``replacements``, leaving others unchanged."""
    result = text
    for old_value, new_value in replacements.items():
        result = F.when(text == old_value, new_value).otherwise(result)
    return result


def matches(text: Column, pattern: str) -> Column:
    """Check whether the entire string matches the Java regular expression."""
    return text.rlike(rf"\A(?:{pattern})\z")


def null_unless_matching(text: Column, pattern: str) -> Column:
    """Return the string if it fully matches the pattern, otherwise null."""
    return F.when(matches(text, pattern), text)


def digits_only(text: Column) -> Column:
    """Remove all characters except ASCII digits. Null input returns null."""
    return F.regexp_replace(text, "[^0-9]+", "")


def normalize_phone(
    digits: Column, length: int, country_code: str | None = None
) -> Column:
    """Return the ``length``-digit phone number without its optional country code, or null if invalid."""
    number = F.when(F.length(digits) == length, digits)
    if country_code:
        has_prefix = (
            F.length(digits) == length + len(country_code)
        ) & digits.startswith(country_code)
        number = number.when(has_prefix, F.substring(digits, -length, length))
    return number


def normalize_code(text: Column, width: int) -> Column:
    """Format a whitespace-free code as LETTERS-digits, returning null if invalid.

    The digits are zero-padded to ``width`` but never truncated.
    """
    letters = F.regexp_extract(text, "^[A-Za-z]+", 0)
    digits = digits_only(text)
    padded = F.lpad(digits, F.greatest(F.length(digits), F.lit(width)), "0")
    return F.when(
        matches(text, "[A-Za-z]+-?[0-9]+"), F.concat_ws("-", F.upper(letters), padded)
    )


def header_name(text: Column) -> Column:
    """Normalize a column header: trim, lowercase and replace spaces with underscores."""
    return F.translate(F.lower(trimmed(text)), " ", "_")
