"""Tests for the column functions, using explicit cases and Python reference implementations."""

import math
from datetime import date
from functools import cache

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import SparkRuntimeException

from boxtally.functions.arrays import count_up_to
from boxtally.functions.conversions import to_day, to_integer, to_number
from boxtally.functions.dates import day_after, month_of, season_of, season_for_date
from boxtally.functions.measures import decimal_minutes, round2
from boxtally.functions.names import fits_pattern, pattern_literals, search_pattern
from boxtally.schema import DATE, DOUBLE, INT, TEXT, struct
from tests.build import table

few_examples = settings(max_examples=10, deadline=None, database=None, derandomize=True)


def evaluate(spark, column, values, data_type=TEXT):
    df = table(spark, [{"x": value} for value in values], struct(x=data_type))
    return dict(zip(values, (result for (result,) in df.select(column).collect())))


def test_decimal_minutes(spark):
    cases = {"34:30": 34.5, "0:00": 0.0, "5:75": 6.25, "-1:30": -0.5, " 2 : +6 ": 2.1}
    cases |= dict.fromkeys(
        ["", None, "12", "1:02:03", "34.0:30", "PT34M30.00S", "3:30\n", "4:"]
    )
    assert evaluate(spark, decimal_minutes("x"), cases) == cases


def test_strict_decimal_minutes_raises_only_on_malformed_input(spark):
    cases = {"1:30": 1.5, "": None, None: None}
    assert evaluate(spark, decimal_minutes("x", strict=True), cases) == cases
    with pytest.raises(SparkRuntimeException, match="Malformed minutes: 12"):
        evaluate(spark, decimal_minutes("x", strict=True), ["12"])


def test_integer_parsing(spark):
    cases = {"+3": 3, " 12 ": 12, "007": 7, "-2147483648": -(2**31)}
    cases |= dict.fromkeys(["7.5", "1e3", "", None, "\t4", "2147483648", "٣", "- 1"])
    assert evaluate(spark, to_integer("x", "int"), cases) == cases


def test_number_parsing(spark):
    cases = {"0.455": 0.455, " -1e-2 ": -0.01, "5.": 5.0, ".5": 0.5, "7": 7.0}
    cases |= dict.fromkeys(
        ["45%", "0,4", "NaN", "Infinity", "1e999", "1d", "0x1p3", ".", "", None]
    )
    assert evaluate(spark, to_number("x"), cases) == cases


def test_date_parsing(spark):
    cases = dict.fromkeys(
        ["2026-01-05", "2026-1-5", "2026-01-05T00:00:00"], date(2026, 1, 5)
    )
    cases |= dict.fromkeys(
        ["2026-02-30", "junk", "2026", "26-01-05", " 2026-01-05", "", None]
    )
    assert evaluate(spark, to_day("x"), cases) == cases


def test_season_month_and_next_day(spark):
    seasons = {
        date(2025, 10, 1): "2025-26",
        date(2025, 9, 30): "2024-25",
        date(2000, 2, 29): "1999-00",
    }
    assert evaluate(spark, season_of("x"), seasons, DATE) == seasons
    assert {day: season_for_date(day) for day in seasons} == seasons
    year_end = date(2025, 12, 31)
    assert evaluate(spark, month_of("x"), [year_end, None], DATE) == {
        year_end: "2025-12",
        None: None,
    }
    assert evaluate(spark, day_after("x"), [year_end], DATE) == {
        year_end: date(2026, 1, 1)
    }


def test_rounding_ties_and_negative_zero(spark):
    cases = {0.575: 0.57, 1.225: 1.23, 1.275: 1.27, 25.625: 25.62, -0.001: 0.0}
    rounded = evaluate(spark, round2("x"), cases, DOUBLE)
    assert rounded == cases
    assert math.copysign(1, rounded[-0.001]) == 1


@few_examples
@given(st.lists(st.integers(-(10**5), 10**5).map(lambda n: n / 200), min_size=50))
def test_rounding_matches_numpy(spark, numbers):
    assert evaluate(spark, round2("x"), numbers, DOUBLE) == {
        x: np.round(x, 2) for x in numbers
    }


@pytest.mark.parametrize("size", [1, 2, 3, 7, 8, 9])
def test_binary_search(spark, size):
    values = range(2 * size + 2)
    actual = evaluate(
        spark, count_up_to(f"sequence(2, {2 * size}, 2)", "x"), values, INT
    )
    assert actual == {value: value // 2 for value in values}


@cache
def like(name: str, pattern: str) -> bool:
    if not pattern:
        return not name
    head, rest = pattern[0], pattern[1:]
    if head == "%":
        return any(like(name[offset:], rest) for offset in range(len(name) + 1))
    if head == "\\":
        return name[:1] == rest[0] and like(name[1:], rest[1:])
    return bool(name) and head in ("_", name[0]) and like(name[1:], rest)


EDGE_CASE_ALPHABET = "aeq%_\\.$\n🏀"


@few_examples
@given(
    st.lists(st.text(EDGE_CASE_ALPHABET, max_size=8), min_size=20, max_size=40),
    st.lists(
        st.text(EDGE_CASE_ALPHABET + "EQ", min_size=1, max_size=4),
        min_size=20,
        max_size=40,
    ),
)
def test_patterns_follow_sql_like_semantics(spark, names, terms):
    pairs = [{"name": name, "term": term} for name in names for term in terms]
    pattern = search_pattern.sql("term")
    pairs_df = table(spark, pairs, struct(name=TEXT, term=TEXT))
    result_df = pairs_df.select(
        "*", fits_pattern("name", pattern), pattern_literals(pattern)
    )
    for name, term, is_match, literals in result_df.collect():
        assert is_match == like(name, f"%{term.lower()}%"), (name, term)
        assert not is_match or all(literal in name for literal in literals)


def test_many_wildcards_do_not_backtrack(spark):
    terms = ["a%" * 60 + "b", "%" * 5000 + "b", "_" * 20000]
    is_match = fits_pattern("repeat('a', 400)", search_pattern.sql("x"))
    assert not any(evaluate(spark, is_match, terms).values())
