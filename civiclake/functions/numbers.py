"""Numeric parsing, range validation and arithmetic helpers."""

import sys

from pyspark.sql import Column
from pyspark.sql import functions as F

from civiclake.functions.text import null_unless_matching

# Decimal and scientific notation only. Spark's cast would also accept "NaN", "2d" and "0x1p3".
NUMBER_PATTERN = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"

NON_NEGATIVE_BOUNDS = (0.0, sys.float_info.max)


def null_if_out_of_range(number: Column, bounds: tuple[float, float]) -> Column:
    """Replace values outside the inclusive bounds with null. NaN is treated as out of range."""
    return F.when(number.between(*bounds), number)


def finite(number: Column) -> Column:
    """Replace NaN and infinite values with null. Relies on Spark ordering NaN above all other values."""
    return F.when(F.abs(number) <= sys.float_info.max, number)


def parse_double(text: Column) -> Column:
    """Parse a decimal string as a double, returning infinity on overflow and null if invalid."""
    return null_unless_matching(text, NUMBER_PATTERN).try_cast("double")


def parse_number(text: Column) -> Column:
    """Parse a decimal string as a finite double, returning null on overflow or invalid input."""
    return finite(parse_double(text))


def normalize_decimal_separator(text: Column) -> Column:
    """Remove thousands separators and normalize the decimal separator to a period.

    If both periods and commas appear, the last one is the decimal separator. If only one of them
    appears, it is a decimal separator when it occurs once and a thousands separator when it repeats.
    """
    comma_is_last = text.rlike(r",[^.,]*\z")
    has_mixed_separators = text.contains(".") & text.contains(",")
    has_multiple_separators = text.rlike(r"[.,][^.,]*[.,]")
    return (
        F.when(
            has_multiple_separators & ~has_mixed_separators, F.translate(text, ".,", "")
        )
        .when(comma_is_last, F.translate(text, ",.", "."))
        .otherwise(F.translate(text, ",", ""))
    )


def round_half_up(number: Column, decimals: int) -> Column:
    """Round a non-negative double half up, using double arithmetic so other tools can reproduce it."""
    scale = 10.0**decimals
    shifted = number * scale + 0.5
    # Spark's floor returns a 64-bit integer, which would cap very large values.
    return (shifted - shifted % 1.0) / scale


def total(values: Column | str) -> Column:
    """Sum a column, returning 0 instead of null when there are no non-null values."""
    return F.coalesce(F.sum(values), F.lit(0))


def safe_ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``numerator / denominator``, or 0 if the denominator is 0 or either value is null."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))
