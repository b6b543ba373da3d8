"""Tests for search, game logs and averages on a dataset small enough to verify by hand."""

from datetime import date

import pytest

from boxtally.operators import averages, display, search
from boxtally.operators.game_log import (
    game_log,
    filter_games_since,
    opponent_choices,
    with_opponent,
)
from boxtally.sources.data_folder import DataFolder
from tests.build import line, table
from tests.compare import assert_same_rows, to_sorted_tuples

SINCE_DATE = date(2025, 10, 21)
DISPLAYED_STATS = ["minutes_pg", "points", "field_goals_percentage"]

# Synthetic players. Player 101 has a game before the start date (g0), a DNP (did not play, g4),
# a trade (g5) and a game with no opponent rows (g6).
PLAYER_NAMES = {101: ("Ada", "Stone"), 201: ("Bo", "Stoner"), 301: (None, "Stonewall")}
GAMES = [
    (15, 1, 2),
    (21, 1, 2),
    (23, 3, 1),
    (25, 1, 3),
    (27, 2, 1),
    (29, 3, 2),
    (31, 1, 3),
]
BOX_SCORE_ROWS = [
    (0, 101, 1, "G", "10:00", 4, 0.5),
    (1, 101, 1, "G", "30:30", 20, 0.5),
    (2, 101, 1, "G", "25:15", 10, 0.4),
    (3, 101, 1, "G", "36:00", 31, 0.6),
    (4, 101, 1, "", "", 0, 0.0),
    (5, 101, 3, "G", "20:45", 2, 1.0),
    (6, 101, 3, None, "28:20", 15, 0.4),
    (0, 201, 2, "F", "12:00", 6, 0.5),
    (1, 201, 2, "F", "12:00", 6, 0.5),
    (4, 201, 2, "F", "12:00", 6, 0.5),
    (5, 201, 2, "F", None, None, None),
    (2, 301, 3, "C", "8:00", 2, 0.5),
    (3, 301, 3, "C", "8:00", 2, 0.5),
]


@pytest.fixture(scope="module")
def logs(spark):
    rows = [
        line(
            f"g{game_index}",
            person_id,
            f"2025-10-{GAMES[game_index][0]}",
            home_team_id=GAMES[game_index][1],
            away_team_id=GAMES[game_index][2],
            team_id=team_id,
            team_tricode="ABC"[team_id - 1] * 3,
            first_name=PLAYER_NAMES[person_id][0],
            family_name=PLAYER_NAMES[person_id][1],
            position=position,
            minutes=minutes,
            points=points,
            field_goals_percentage=fg_pct,
        )
        for game_index, person_id, team_id, position, minutes, points, fg_pct in BOX_SCORE_ROWS
    ]
    return table(spark, rows)


@pytest.fixture(scope="module")
def games(logs):
    return filter_games_since(logs, SINCE_DATE)


def test_season_averages_skip_nulls_and_count_zeros(games):
    assert to_sorted_tuples(
        averages.season_averages(games),
        "person_id",
        "games",
        *DISPLAYED_STATS,
        "assists",
    ) == [
        (101, 6, 28.17, 13.0, 0.48, None),
        (201, 3, 12.0, 6.0, 0.5, None),
        (301, 2, 8.0, 2.0, 0.5, None),
    ]


def test_last_five_averages_include_dnp_games(games):
    last_five_df = averages.last_games_averages(games).filter("person_id = 101")
    assert to_sorted_tuples(last_five_df, "games", *DISPLAYED_STATS) == [
        (5, 27.58, 11.6, 0.48)
    ]


def test_home_away_averages(games):
    home_away_df = averages.home_away_averages(games).filter("person_id = 101")
    assert to_sorted_tuples(home_away_df, "home_away", "games", *DISPLAYED_STATS) == [
        ("Away", 3, 26.79, 8.33, 0.27),
        ("Home", 3, 29.08, 17.67, 0.7),
    ]


def test_opponent_averages_round_half_to_even(games):
    matchups_df = with_opponent(games).filter("person_id = 101")
    columns = ["opponent_tricode", "games_played", *DISPLAYED_STATS]
    expected = [("BBB", 3, 25.62, 7.33, 0.5), ("CCC", 2, 30.62, 20.5, 0.5)]
    assert (
        to_sorted_tuples(averages.opponent_averages(matchups_df), *columns) == expected
    )
    assert (
        to_sorted_tuples(averages.opponent_averages(matchups_df, "CCC"), *columns)
        == expected[1:]
    )
    assert to_sorted_tuples(opponent_choices(matchups_df)) == [
        (101, "BBB", 1),
        (101, "CCC", 2),
    ]


def test_game_log_resolves_opponents_when_filtered_by_player(spark, logs):
    player_log_df = game_log(logs, SINCE_DATE, players=[101])
    opponents = [
        tricode
        for _, tricode in to_sorted_tuples(
            player_log_df, "game_number", "opponent_tricode"
        )
    ]
    assert opponents == [None, "BBB", "BBB", "CCC", "CCC", "BBB"]
    assert_same_rows(
        player_log_df, game_log(logs, SINCE_DATE).filter("person_id = 101")
    )
    assert_same_rows(
        player_log_df,
        game_log(logs, SINCE_DATE, players=spark.sql("SELECT 101L AS person_id")),
    )


@pytest.mark.parametrize(
    ("term", "labels"),
    [
        ("stone", ["Ada Stone (CCC)", "Bo Stoner (BBB, F)"]),
        ("st_ne", ["Ada Stone (CCC)", "Bo Stoner (BBB, F)"]),
        ("A STO", ["Ada Stone (CCC)"]),
        ("", []),
        ("x' OR 'a' = 'a", []),
    ],
)
def test_search(logs, term, labels):
    matches_df = search.search_players(logs, term)
    assert to_sorted_tuples(matches_df, "sort_position", "label") == list(
        enumerate(labels, start=1)
    )


def test_search_by_former_name_returns_historical_team(spark):
    rows = [
        line(
            "a",
            1,
            "2024-01-01",
            first_name="Kim",
            family_name="Old",
            team_tricode="AAA",
        ),
        line(
            "b",
            1,
            "2025-01-01",
            first_name="Kim",
            family_name="New",
            team_tricode="BBB",
        ),
        line("c", 1, None, first_name="Kim", family_name="New"),
    ]
    assert to_sorted_tuples(
        search.search_players(table(spark, rows), "old"), "label"
    ) == [("Kim Old (AAA)",)]
    assert to_sorted_tuples(
        search.search_players(table(spark, rows), "kim"), "label"
    ) == [("Kim New ()",)]


@pytest.mark.parametrize(
    ("collation", "order"),
    [
        ("UTF8_BINARY", ["Zed", "da Silva", "Éluard"]),
        ("UNICODE", ["da Silva", "Éluard", "Zed"]),
    ],
)
def test_player_index_sorts_names_by_collation(spark, collation, order):
    rows = [
        line("g", n, first_name="A", family_name=name)
        for n, name in enumerate(order[::-1])
    ]
    index_df = search.build_player_index(table(spark, rows), collation)
    assert [row.family_name for row in index_df.collect()] == order


def test_formatted_game_log_is_newest_first_with_minutes_column_last(logs):
    formatted_df = display.format_game_log(game_log(logs, SINCE_DATE, players=[101]))
    assert formatted_df.columns[2:7] == ["Date", "Team", "Opponent", "Points", "FGM"]
    assert formatted_df.columns[-2:] == ["+/-", "Minutes"]
    assert [row.Date.day for row in formatted_df.collect()] == [31, 29, 27, 25, 23, 21]


def test_unpivot_preserves_null_averages(games):
    unpivoted_df = display.unpivot_averages(averages.season_averages(games)).filter(
        "person_id = 201"
    )
    rows = to_sorted_tuples(unpivoted_df, "stat_position", "stat", "avg")
    assert len(rows) == 20
    assert rows[:3] == [(1, "Minutes", 12.0), (2, "Points", 6.0), (3, "FGM", None)]


def test_season_averages_are_partition_invariant_and_match_large_last_n(
    spark, sample_dir
):
    games_df = filter_games_since(DataFolder(spark, sample_dir).game_logs())
    expected = to_sorted_tuples(averages.season_averages(games_df))
    assert (
        to_sorted_tuples(averages.season_averages(games_df.repartition(13))) == expected
    )
    assert to_sorted_tuples(averages.last_games_averages(games_df, 900)) == expected
