"""Tests for team queries using a small synthetic league with hand-computed results."""

from datetime import date

import pytest

from boxtally.plans import teams
from tests.build import write_data_folder, line
from tests.compare import to_sorted_tuples


def make_game_rows(game_id, day, home_team_id, away_team_id, *players):
    return [
        line(
            game_id,
            person_id,
            day,
            home_team_id=home_team_id,
            away_team_id=away_team_id,
            team_id=team_id,
            **extra_fields
        )
        | {"points": points}
        for team_id, person_id, points, extra_fields in players
    ]


GUARD = {"position": "G"}
CENTRE = {"position": "C"}
BENCH = {"position": " "}
LINEUP_PLAYER_IDS = (9, 10, 11, 12, 100)
GAME_LOGS = [
    *make_game_rows(
        "a",
        "2025-10-22",
        1,
        2,
        *((1, p, 2, GUARD) for p in LINEUP_PLAYER_IDS),
        (2, 20, 6, GUARD)
    ),
    *make_game_rows("a", "2025-10-21", 1, 2, (1, 15, None, BENCH), (None, 16, 40, {})),
    *make_game_rows(
        "b",
        "2025-10-22",
        2,
        1,
        *((1, p, 1, GUARD) for p in LINEUP_PLAYER_IDS),
        (2, 20, 7, {})
    ),
    *make_game_rows(
        "draw", "2025-10-23", 1, 3, (1, 10, 6, GUARD), (3, 30, 6, {"position": "g"})
    ),
    *make_game_rows(
        "three",
        "2025-10-24",
        1,
        2,
        (1, 10, 9, {}),
        (2, 20, 1, {}),
        (3, 30, None, CENTRE),
    ),
    *make_game_rows("undated", None, 1, 2, (1, 10, 50, {}), (2, 20, 0, {})),
    *make_game_rows("early", "2025-09-30", 3, 2, (3, 30, 8, GUARD), (2, 20, None, {})),
]


@pytest.fixture(scope="module")
def run(spark, tmp_path_factory):
    data_dir = write_data_folder(
        tmp_path_factory.mktemp("league"), player_game_logs=GAME_LOGS
    )
    return lambda plan, *columns: to_sorted_tuples(plan(spark, data_dir), *columns)


def test_team_totals_include_opponent_only_for_two_team_games(run):
    columns = [
        "day(game_date)",
        "home_away",
        "players",
        "points",
        "opponent_id",
        "opponent_points",
    ]
    team_games = run(teams.team_game_totals, "game_id", "team_id", *columns)
    totals = {row[:2]: row[2:] for row in team_games}
    assert len(totals) == 13
    assert totals["a", 1] == (22, "Home", 6, 10, 2, 6)
    assert totals["a", 2] == (22, "Away", 1, 6, 1, 10)
    assert totals["three", 3] == (24, "Away", 1, 0, None, None)
    assert totals["undated", 2] == (None, "Away", 1, 0, 1, 50)


def test_standings_count_draws_and_skip_undated_and_three_team_games(run):
    assert run(teams.team_standings) == [
        ("2024-25", 2, 0, 1, 0, 0, 8, 0.0, 2),
        ("2024-25", 3, 1, 0, 0, 8, 0, 1.0, 1),
        ("2025-26", 1, 1, 1, 1, 21, 19, 1 / 3, 2),
        ("2025-26", 2, 1, 1, 0, 13, 15, 0.5, 1),
        ("2025-26", 3, 0, 0, 1, 6, 6, 0.0, 3),
    ]


def test_latest_head_to_head_game_breaks_date_ties_by_highest_game_id(run):
    records = {row[:2]: row[2:] for row in run(teams.head_to_head)}
    assert len(records) == 6
    assert records[1, 2] == (2, 1, 1, 1.0, date(2025, 10, 22), -2)
    assert records[2, 1] == (2, 1, 1, -1.0, date(2025, 10, 22), 2)
    assert records[3, 1] == (1, 0, 0, 0.0, date(2025, 10, 23), 0)


def test_lineup_has_exactly_five_starters_in_numeric_order(run):
    assert run(teams.starting_lineup_records) == [(1, "9,10,11,12,100", 2, 1, 1.0)]


def test_defences_with_equal_points_allowed_share_rank(run):
    columns = "opponent_id", "position", "player_games", "points", "points_place"
    assert run(teams.opponent_allowed_by_position, *columns) == [
        (1, "C", 1, None, None),
        (1, "G", 1, 6.0, 2),
        (2, "G", 10, 1.5, 1),
        (3, "G", 1, 6.0, 2),
    ]


def test_rollup_subtotals_average_rows_not_group_means(run):
    columns = "level", "season", "team_id", "home_away", "player_games", "points"
    groups = {row[:4]: row[4:] for row in run(teams.team_split_rollup, *columns)}
    assert groups["venue", "2025-26", 1, "Home"] == (8, 25 / 7)
    assert groups["venue", "2025-26", 1, "Away"] == (5, 1.0)
    assert groups["team", "2025-26", 1, None] == (13, 2.5)
    assert groups["team", "2024-25", 2, None] == (1, None)
    assert groups["season", "2025-26", None, None] == (18, 50 / 16)
    assert groups["all", None, None, None] == (20, 58 / 17)


def test_rollup_mean_does_not_overflow_on_extreme_percentages(answer):
    logs = [
        line("a", person_id, team_id=1, free_throws_percentage=1.5e308)
        for person_id in (1, 2)
    ]
    assert (
        answer(teams.team_split_rollup, logs, "free_throws_percentage")
        == [(1.5e308,)] * 4
    )
