"""Tests for column expressions. All contact details and malformed values are synthetic."""

import math
import sys
from datetime import datetime

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from civiclake.functions import geo, numbers, text, times


@pytest.fixture
def check(spark):
    """Return a helper that asserts a column function maps each key of a dict to its value."""

    def assert_mapping(column_fn, expected):
        df = spark.createDataFrame(pa.table({"value": list(expected)}))
        actual = df.select(column_fn(F.col("value"))).toArrow()[0].to_pylist()
        assert dict(zip(expected, actual)) == expected

    return assert_mapping


def test_white_space_matches_unicode_property():
    separators = set("\x1c\x1d\x1e\x1f")
    spaces = {char for char in map(chr, range(sys.maxunicode)) if char.isspace()}
    assert set(text.WHITE_SPACE) == spaces - separators


def test_null_tokens_are_matched_exactly_after_trimming(check):
    check(
        text.present,
        {
            "\ta b\N{NO-BREAK SPACE}": "a b",
            " NULL ": None,
            "\n": None,
            "NONE": "NONE",
            None: None,
        },
    )


def test_pattern_must_match_entire_string(check):
    check(
        lambda value: text.matches(value, "a|b"), {"a": True, "ab": False, "b\n": False}
    )


def test_normalize_phone_strips_country_code_only_when_specified(check):
    def make_normalizer(country_code):
        return lambda value: text.normalize_phone(
            text.digits_only(value), 9, country_code
        )

    check(
        make_normalizer(None),
        {"200-000-001": "200000001", "+51 200-000-001": None, "sin": None},
    )
    check(
        make_normalizer("51"),
        {
            "+51 200-000-001": "200000001",
            "+52 200000001": None,
            "510000001": "510000001",
        },
    )


def test_normalize_code_pads_without_truncating(check):
    check(
        lambda value: text.normalize_code(text.without_spaces(value), 4),
        {
            "of 42": "OF-0042",
            "REQ-123456": "REQ-123456",
            "OF--1": None,
            "42": None,
            None: None,
        },
    )


def test_parse_number_accepts_only_finite_decimal_notation(check):
    rejected = dict.fromkeys(["NAN", "inf", "2d", "0x1p3", "1e999", "1,5", ".", "1 "])
    check(numbers.parse_number, {"+3.": 3.0, ".5e1": 5.0, "-0.25": -0.25, **rejected})


def test_mixed_separators(check):
    check(
        lambda value: numbers.parse_number(numbers.normalize_decimal_separator(value)),
        {
            "1.234,50": 1234.5,
            "4,350.25": 4350.25,
            "2,400": 2.4,
            "3.100.000": 3.1e6,
            "1,2.3,4": None,
        },
    )


def test_finite_replaces_nan_and_infinity_with_null(check):
    check(numbers.finite, {1.5: 1.5, math.nan: None, math.inf: None, -math.inf: None})


def test_round_half_up_handles_ties_and_large_values(check):
    check(
        lambda value: numbers.round_half_up(value, 2),
        {0.125: 0.13, 2.004: 2.0, 2.0**80: 2.0**80},
    )


def test_parse_time_accepts_only_valid_iso_without_timezone(check):
    rejected = [
        "2024",
        "2024-02-30",
        "0000-01-01",
        "2024-03-01 24:00",
        "2024-03-01T10:00:00Z",
    ]
    check(
        times.parse_time,
        {
            "2024-02-29": datetime(2024, 2, 29),
            "2024-03-01 10:05": datetime(2024, 3, 1, 10, 5),
            "2024-03-01T10:05:06.5": datetime(2024, 3, 1, 10, 5, 6, 500_000),
            **dict.fromkeys(rejected),
        },
    )


def test_hours_between_ignores_daylight_saving(cramped_spark):
    start, end = (
        times.parse_time(F.lit(time))
        for time in ("2024-03-10 01:00", "2024-03-10 02:30")
    )
    hours_df = cramped_spark.range(1).select(
        times.hours_between(start, end), times.hours_between(end, start)
    )
    assert tuple(hours_df.first()) == (1.5, -1.5)


def test_month_names(check):
    check(
        times.month_name,
        {1: "Enero", 12: "Diciembre", 0: "Desconocido", 13: "Desconocido"},
    )


@pytest.mark.parametrize(
    ("south", "slack", "expected"),
    [
        (-13, 0.01, (True, True)),
        (-13, -0.01, (False, False)),
        (-14, 0.01, (True, False)),
    ],
)
def test_box_in_range_at_one_degree_boundary(spark, south, slack, expected):
    bbox = F.expr(
        f"named_struct('south', {south}d, 'north', -13d, 'west', -77d, 'east', -77d)"
    )
    radius_metres = math.radians(1) * geo.EARTH_RADIUS_METRES + slack
    result_df = spark.range(1).select(
        *geo.box_in_range(F.lit(-12.0), F.lit(-77.0), bbox, radius_metres)
    )
    assert tuple(result_df.first()) == expected
