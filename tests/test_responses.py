"""Tests for parsing and cleaning. The malformed payloads and values are synthetic."""

import random
from datetime import date, datetime

import pytest

from boxtally.operators import cleaning, schedule
from boxtally.operators.responses import is_readable, parse_responses, explode_responses
from boxtally.operators.validation import validate_staged_rows
from boxtally.schema import AWAY_SIDE, BOX_SCORES, GAME_LIST, HOME_SIDE
from tests.build import make_listing, make_response, table
from tests.compare import to_sorted_tuples


def home(side: str) -> str:
    return f'{{"{HOME_SIDE}": {side}}}'


def parse_payloads(spark, payloads):
    rows = [
        make_response(i, "g", payload=payload) for i, payload in enumerate(payloads)
    ]
    return parse_responses(table(spark, rows, BOX_SCORES))


def test_classifies_corrupt_empty_and_one_sided_payloads(spark):
    corrupt = [
        None,
        "",
        "null",
        "[]",
        "[{}]",
        "<html>",
        "{",
        "{} x",
        "{}}",
        "{},{}",
        "{'a': 1}",
    ]
    corrupt += [
        '{"a": NaN}',
        '{"a": 1,}',
        *map(home, ["[null]", "[1]", '""', "{}", "[[]]"]),
    ]
    corrupt += [
        '{}],"x":[1',
        '{}],"body":[{}',
        "{}]}",
        '{"a": 1.5, 2: 3}',
        '{"a": 1.5, "b": 01}',
    ]
    cases = dict.fromkeys(corrupt, "corrupt")
    cases |= dict.fromkeys(
        ["{}", home("null"), home("[]"), home("[{}]").upper()], "empty"
    )
    cases[home("[{}]")] = "one_sided"
    cases[f' {{"{HOME_SIDE}": [{{}}], "{AWAY_SIDE}": [{{}}]}}\n'] = None
    problems = to_sorted_tuples(parse_payloads(spark, cases), "fetch_id", "problem")
    assert dict(zip(cases, (problem for _, problem in problems))) == cases
    assert (
        parse_payloads(spark, cases)
        .filter(f"NOT (readable <=> {is_readable.sql()})")
        .isEmpty()
    )


def test_is_readable_matches_full_parse_on_fuzzed_payloads(spark):
    rng = random.Random(0)
    values = [
        '"a\\n\\u00e9"',
        "7",
        "1.50",
        "9" * 1_100,
        "null",
        "true",
        '{"a": [1, {}]}',
        '""',
    ]
    mutations = [
        "",
        '"',
        "\\",
        "\n",
        "{",
        "}",
        "[",
        "]",
        ",",
        ":",
        "0",
        "null",
        "[]",
        "{}",
    ]
    payloads = []
    for _ in range(3_000):
        points, comment = rng.choices(values, k=2)
        payload = home(f'[{{"points": {points}}}, {{"comment": {comment}}}]')
        offset = rng.choice([rng.randrange(60), -rng.randrange(2, 30)])
        payloads.append(
            payload[:offset]
            + rng.choice(mutations)
            + payload[offset + rng.randint(0, 1) :]
        )
    results = to_sorted_tuples(
        parse_payloads(spark, payloads), "readable", f"{is_readable.sql()} AS skimmed"
    )
    assert set(results) == {(False, False), (True, True)}


def test_invalid_value_does_not_affect_other_fields(spark):
    players_json = """[
        {"PERSON_ID": "7", "Game_Id": "0012", "points": "n/a", "assists": 3, "jersey_num": 0},
        {"person_id": 8, "game_id": "0012", "points": 1, "POINTS": 2, "tips": 1},
        {"person_id": 9, "game_id": "", "jersey_num": true, "comment": "true"},
        {"person_id": "", "game_id": "0012", "position": "centre-guard"}]"""
    logs_df = explode_responses(parse_payloads(spark, [home(players_json)]))
    faults_expr = "transform(faults, f -> concat(f.rule, ' ', f.column_name))"
    columns = ["game_id", "person_id", "points", "assists", "jersey_num", "comment"]
    assert to_sorted_tuples(logs_df, "ordinal", *columns, "is_valid", faults_expr) == [
        (1, "0012", 7, None, 3, "0", None, True, ["bad_value points"]),
        (
            2,
            "0012",
            8,
            1,
            None,
            None,
            None,
            True,
            ["unknown_column points", "unknown_column tips"],
        ),
        (3, "", 9, None, None, None, "true", False, ["bad_value jersey_num"]),
        (4, "0012", *[None] * 5, False, ["bad_value person_id", "too_long position"]),
    ]


def test_numbers_in_string_fields_preserve_original_formatting(spark):
    number_literals = ["12.50", "12345678.9", "1e3", "-0", "9" * 1_100]
    name_json = r'"a \" 1.50, :2.50}"'
    json_arrays = [
        f'[{{"name_i": {name_json}, "points": 7, "comment":{literal} }}]'
        for literal in number_literals
    ]
    logs_df = explode_responses(parse_payloads(spark, map(home, json_arrays)))
    assert to_sorted_tuples(
        logs_df, "fetch_id", "comment", "name_i", "points", "size(faults)"
    ) == [
        (i, literal, 'a " 1.50, :2.50}', 7, 0)
        for i, literal in enumerate(number_literals)
    ]


def test_unparseable_values_do_not_affect_other_fields(spark):
    json_arrays = [
        f'[{{"points": {"9" * 1_100}, "assists": 2}}]',
        '[{"comment": {"a": 1, "a": 2}, "jersey_num": true, "assists": 2}]',
    ]
    logs_df = explode_responses(parse_payloads(spark, map(home, json_arrays)))
    assert to_sorted_tuples(
        logs_df, "points", "comment", "jersey_num", "assists", "faults.column_name"
    ) == [
        (None, None, None, 2, ["comment", "jersey_num"]),
        (None, None, None, 2, ["points"]),
    ]


def test_date_filter_includes_start_date_and_excludes_run_date(spark):
    game_dates = [
        "2025-10-22",
        "2025-10-23",
        "2025-10-24T19:00",
        "2025-10-25",
        "junk",
        None,
    ]
    listings_df = table(
        spark,
        [make_listing(f"g{i}", game_date) for i, game_date in enumerate(game_dates)]
        * 2,
        GAME_LIST,
    )
    filtered_df = schedule.filter_games_by_date(
        listings_df, date(2025, 10, 23), date(2025, 10, 25)
    )
    assert to_sorted_tuples(schedule.get_distinct_game_ids(filtered_df)) == [
        ("g1",),
        ("g2",),
    ]


def test_attach_game_date_returns_one_row_per_distinct_listed_date(spark):
    rows = [
        make_listing("once", "2025-10-22"),
        make_listing("once", "2025-10-22T00:00"),
    ]
    rows += [make_listing("twice", "2025-10-22"), make_listing("twice", "2025-10-23")]
    games_df = schedule.filter_games_by_date(table(spark, rows, GAME_LIST))
    logs_df = spark.sql("SELECT explode(array('once', 'twice', 'unlisted')) AS game_id")
    result = to_sorted_tuples(
        schedule.attach_game_date(logs_df, games_df), "game_id", "day(game_date)"
    )
    assert result == [("once", 22), ("twice", 22), ("twice", 23), ("unlisted", None)]


def test_batches_are_unioned_by_name_and_unknown_columns_are_reported(spark):
    first_df = spark.sql(
        "SELECT 1L AS line_id, '01' AS GAME_ID, 5 AS Person_Id, 12 AS points"
    )
    second_df = spark.sql(
        "SELECT 6 AS person_id, '01' AS game_id, 2L AS line_id, 3 AS `Tip.Ins`"
    )
    staged_df = cleaning.as_staged_rows([first_df, second_df], datetime(2026, 1, 1))
    assert to_sorted_tuples(
        staged_df, "line_id", "game_id", "points", "extras.value"
    ) == [
        (1, "01", "12", None),
        (2, "01", None, ["3"]),
    ]
    faults = to_sorted_tuples(
        validate_staged_rows(staged_df), "line_id", "faults.column_name"
    )
    assert faults == [(1, []), (2, ["tip.ins"])]


def test_union_preserves_values_when_batch_column_types_differ(spark):
    first_df = spark.sql("SELECT '007' AS game_id, 5 AS person_id")
    second_df = spark.sql("SELECT 8 AS game_id, 'TOTALS' AS person_id")
    expected = [("007", "5"), ("8", "TOTALS")]
    assert to_sorted_tuples(cleaning.union_batches([first_df, second_df])) == expected
    staged_df = cleaning.as_staged_rows([second_df, first_df], datetime(2026, 1, 1))
    assert [
        row[1:]
        for row in to_sorted_tuples(staged_df, "line_id", "game_id", "person_id")
    ] == expected[::-1]


def test_rejects_columns_that_differ_only_in_case(spark):
    with pytest.raises(ValueError, match="points"):
        cleaning.lowercase_columns(spark.sql("SELECT 1 AS points, 2 AS POINTS"))
