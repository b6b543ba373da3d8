"""Tests for player queries using small synthetic game logs with hand-computed results."""

import random
from collections import defaultdict
from datetime import date
from statistics import mean

import pytest

from boxtally.operators import teammates
from boxtally.plans import players
from tests.build import line, make_listing, table
from tests.compare import to_sorted_tuples

HOME_GAME_FIELDS = {"team_id": 1, "home_team_id": 1, "away_team_id": 2}
AWAY_GAME_FIELDS = {"team_id": 1, "home_team_id": 3, "away_team_id": 1}


def make_player_game_logs(person_id, points, days=None, **values):
    """Build one played-game row per score, dated daily from November 1 by default."""
    return [
        line(
            f"g{i:02d}", person_id, f"2025-11-{day:02d}", minutes="10:00", points=score
        )
        | values
        for i, (score, day) in enumerate(zip(points, days or range(1, 31)))
    ]


def make_november_date(day):
    return date(2025, 11, day)


def test_season_percentages_use_only_rows_with_both_makes_and_attempts(answer):
    shots = [(1, 4), (2, 2), (5, None)]
    logs = [
        row
        | {
            "field_goals_made": made,
            "field_goals_attempted": attempted,
            "team_id": made,
        }
        for row, (made, attempted) in zip(make_player_game_logs(1, [3, None, 8]), shots)
    ]
    logs += [line("x", 1, "2025-09-30", minutes="12"), line("y", 1, None, points=99)]
    columns = "games", "games_played", "total_minutes", "points", "best_points"
    columns = "season", *columns, "field_goals_percentage"
    assert answer(players.player_season_totals, logs, *columns) == [
        ("2024-25", 1, 0, 0.0, 0, None, None),
        ("2025-26", 3, 3, 30.0, 11, 8, 0.5),
    ]


def test_leaders_require_five_values_and_break_ties_by_most_games_then_lowest_id(
    answer,
):
    logs = (
        make_player_game_logs(1, [9] * 5)
        + make_player_game_logs(2, [9] * 5)
        + make_player_game_logs(3, [9] * 6)
    )
    logs += make_player_game_logs(4, [50] * 4 + [None])
    assert answer(
        players.stat_leaders, logs, "stat", "place", "person_id", "games", "average"
    ) == [
        ("points", 1, 3, 6, 9.0),
        ("points", 2, 1, 5, 9.0),
        ("points", 3, 2, 5, 9.0),
    ]


def test_equal_averages_share_rank_and_percentile(answer):
    scores = [[10], [4, 6], [5, None], [0], [None]]
    logs = [
        row
        for person_id, points in enumerate(scores, 1)
        for row in make_player_game_logs(person_id, points)
    ]
    ranks = answer(
        players.stat_percentile_ranks, logs, "person_id", "place", "percentile"
    )
    assert ranks == [(1, 1, 1.0), (2, 2, 0.75), (3, 2, 0.75), (4, 4, 0.25)]


def test_outliers_require_ten_games_and_z_score_above_threshold(answer):
    scores_at_threshold = [15, 7, 8, *[10] * 5, 11, 9, 10]
    logs = (
        make_player_game_logs(1, [0] * 9 + [10])
        + make_player_game_logs(2, [0] * 8 + [10])
        + make_player_game_logs(3, [7] * 12)
    )
    logs += make_player_game_logs(4, scores_at_threshold)
    stddev = pytest.approx(10**0.5)
    z_score = pytest.approx(9 / 10**0.5)
    outliers = answer(players.outlier_games, logs)
    assert outliers == [(1, "g09", "2025-26", 10, 1.0, stddev, z_score)]


def test_nulls_do_not_extend_five_game_rolling_window(answer):
    logs = make_player_game_logs(1, [60, None, 3, 3, 6, 0], days=[1, 2, 2, 3, 4, 5]) + [
        line("x", 1, None)
    ]
    averages = answer(players.rolling_five_averages, logs, "game_id", "games", "points")
    assert [row[1:] for row in averages] == [
        (1, 60),
        (2, 60),
        (3, 31.5),
        (4, 22),
        (5, 18),
        (5, 3),
    ]


def test_returning_to_a_team_starts_a_new_stint(answer):
    logs = [
        r | {"team_id": t}
        for r, t in zip(
            make_player_game_logs(1, [2, 9, 4, None, 1]), [7, None, 7, 8, 7]
        )
    ]
    assert answer(players.player_team_stints, logs) == [
        (
            1,
            1,
            7,
            make_november_date(1),
            make_november_date(3),
            make_november_date(4),
            2,
            3.0,
        ),
        (
            1,
            2,
            8,
            make_november_date(4),
            make_november_date(4),
            make_november_date(5),
            1,
            None,
        ),
        (1, 3, 7, make_november_date(5), make_november_date(5), None, 1, 1.0),
    ]


def test_streaks_break_on_null_points_but_not_on_unplayed_games(answer):
    logs = (
        make_player_game_logs(1, [20, 0, 25, None, 30, 30, 19, 21])
        + make_player_game_logs(2, [19])
        + make_player_game_logs(3, [20, 1])
    )
    logs[1]["minutes"] = "0:00"
    assert answer(players.scoring_streaks, logs) == [
        (1, 2, make_november_date(1), make_november_date(3), 1),
        (3, 1, make_november_date(1), make_november_date(1), 0),
    ]


def test_rest_days_are_counted_from_last_game_played(answer):
    logs = make_player_game_logs(1, [1, 2, 3, 4, 99, 5, 8], days=[1, 1, 2, 4, 6, 7, 20])
    logs[4]["minutes"] = ""
    assert answer(players.rest_day_averages, logs, "rest", "games", "points") == [
        ("back_to_back", 1, 3.0),
        ("first", 1, 1.0),
        ("longer", 2, 6.5),
        ("one_day", 1, 4.0),
        ("same_day", 1, 2.0),
    ]


def test_equal_recent_form_deltas_tie_exactly(answer):
    logs = (
        make_player_game_logs(2, [0] + [1] * 5)
        + make_player_game_logs(1, [30] + [31] * 5)
        + make_player_game_logs(3, [12] + [0] * 5)
    )
    logs += (
        make_player_game_logs(4, [5] * 6)
        + make_player_game_logs(5, [0, 9, 9, 9, 9])
        + make_player_game_logs(6, [1] + [None] * 5)
    )
    assert answer(players.recent_form_movers, logs) == [
        ("down", 1, 3, 2.0, 0.0),
        ("up", 1, 1, 185 / 6, 31.0),
        ("up", 2, 2, 5 / 6, 1.0),
    ]


def test_hit_rates_drop_null_points_after_assigning_splits(answer):
    logs = make_player_game_logs(1, [30, 20, 19, None, 9, 20])
    logs[0] |= HOME_GAME_FIELDS
    columns = "threshold", "split", "games", "hits", "hit_rate"
    rates = answer(players.scoring_hit_rates, logs, *columns)
    assert len(rates) == 12
    assert rates[4:8] == [
        (20, "away", 4, 2, 0.5),
        (20, "home", 1, 1, 1.0),
        (20, "last_5", 4, 2, 0.5),
        (20, "season", 5, 3, 0.6),
    ]


def test_pregame_splits_exclude_same_day_games(answer):
    logs = make_player_game_logs(
        1, [10, 20, 6, 40], days=[1, 2, 3, 3], **HOME_GAME_FIELDS
    )
    logs[1] |= AWAY_GAME_FIELDS
    logs += make_player_game_logs(
        2,
        [None] * 2,
        [1, 3],
        **HOME_GAME_FIELDS | {"team_id": 2, "team_tricode": "TWO"},
    )
    assert answer(players.pregame_splits, logs)[:4] == [
        (1, "g00", 10, 0, None, None, None, None),
        (1, "g01", 20, 1, 10.0, 10.0, None, None),
        (1, "g02", 6, 2, 15.0, 15.0, 10.0, 10.0),
        (1, "g03", 40, 2, 15.0, 15.0, 10.0, 10.0),
    ]
    columns = "split", "games", "bias", "mean_absolute_error"
    errors = answer(players.pregame_split_errors, logs, *columns)
    assert errors[2:] == [("season", 2, -8.0, 17.0), ("venue", 2, -13.0, 17.0)]


def test_next_game_is_earliest_with_exactly_two_teams(answer):
    logs = make_player_game_logs(
        1, [10, 20], **HOME_GAME_FIELDS
    ) + make_player_game_logs(2, [5], team_id=9)
    logs[1] |= AWAY_GAME_FIELDS
    schedule = {
        "past": ("03-31", 1, 2),
        "alone": ("04-01", 1),
        "crowd": ("04-01", 1, 2, 3),
    }
    schedule |= {"y": ("04-02", 1, 2), "x": ("04-02", 1, 3, 3)}
    listings = [
        make_listing(game_id, f"2026-{day}", team_id=team_id)
        for game_id, (day, *team_ids) in schedule.items()
        for team_id in team_ids
    ]
    assert answer(players.next_game_previews, logs, game_list=listings) == [
        (1, 1, "x", date(2026, 4, 2), 3, 15.0, 15.0, 10.0, 20.0, 20.0)
    ]


def test_absence_splits_exclude_games_without_teammate_row(answer):
    logs = make_player_game_logs(
        1, [10, 20, 30, 99, 77, None], team_id=1
    ) + make_player_game_logs(2, [0] * 4, team_id=1)
    logs[8]["minutes"] = ""
    logs[9]["team_id"] = 2
    assert answer(players.teammate_absence_splits, logs) == [(1, 2, 2, 1, 15.0, 30.0)]


def test_absence_splits_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(teammates, "SCORERS_PER_PART", 7)
    rng = random.Random(0)
    logs = []
    scores_by_pair = defaultdict(lambda: ([], []))
    for game_id, roster_size in enumerate([60, 55, *rng.choices(range(1, 9), k=40)]):
        roster = rng.sample(range(60), roster_size)
        team_rows = [
            (person_id, rng.random() < 0.2, rng.randint(0, 30)) for person_id in roster
        ]
        for person_id, player_absent, points in team_rows:
            minutes = "" if player_absent else "1:00"
            logs.append(
                line(str(game_id), person_id, team_id=1, points=points, minutes=minutes)
            )
            for teammate_id, teammate_absent, _ in team_rows:
                if teammate_id != person_id and not player_absent:
                    scores_by_pair[person_id, teammate_id][teammate_absent].append(
                        points
                    )
    assert to_sorted_tuples(teammates.compute_absence_splits(table(spark, logs))) == [
        (*pair, *map(len, split_scores), *map(mean, split_scores))
        for pair, split_scores in sorted(scores_by_pair.items())
        if all(split_scores)
    ]


def test_absence_splits_skip_pairing_for_large_identical_rosters(spark, monkeypatch):
    row_counts, original_tally = [], teammates._tally

    def tally_spy(df):
        row_counts.append(df.count())
        return original_tally(df)

    monkeypatch.setattr(teammates, "_tally", tally_spy)
    logs_df = spark.range(4_000).selectExpr(
        "id AS person_id",
        "1L AS team_id",
        "1 AS points",
        "stack(3, 'a', '1:00', 'b', '1:00', string(id), '') AS (game_id, minutes)",
    )
    played_without_teammate_df = spark.sql("SELECT 1L, 1L, 5, '0', '1:00'")
    splits_df = teammates.compute_absence_splits(
        logs_df.union(played_without_teammate_df)
    )
    assert to_sorted_tuples(splits_df) == [(1, 0, 2, 1, 1, 5)]
    assert sum(row_counts) == 3


def test_absence_splits_match_brute_force_with_skewed_roster_sizes(spark):
    rng = random.Random(1)
    logs = []
    scores_by_pair = defaultdict(lambda: ([], []))
    rosters = [range(8, 48), *(rng.sample(range(14), 6) for _ in range(30))]
    for game_id, roster in enumerate(rosters):
        team_rows = [
            (person_id, rng.random() < 0.3, rng.choice([None, 0, 7, 20]))
            for person_id in roster
        ]
        for person_id, player_absent, points in team_rows:
            minutes = "" if player_absent else "1:00"
            logs.append(
                line(
                    str(game_id),
                    person_id,
                    team_id=game_id % 3,
                    points=points,
                    minutes=minutes,
                )
            )
            for teammate_id, teammate_absent, _ in team_rows:
                if (
                    teammate_id != person_id
                    and not player_absent
                    and points is not None
                ):
                    scores_by_pair[person_id, teammate_id][teammate_absent].append(
                        points
                    )
    assert to_sorted_tuples(teammates.compute_absence_splits(table(spark, logs))) == [
        (*pair, *map(len, split_scores), *map(mean, split_scores))
        for pair, split_scores in sorted(scores_by_pair.items())
        if all(split_scores)
    ]


def test_rolling_mean_does_not_overflow_on_extreme_percentages(answer):
    values = [1.5e308, 1.5e308, -1.5e308]
    logs = [
        line(str(i), 1, free_throws_percentage=value) for i, value in enumerate(values)
    ]
    means = answer(
        players.rolling_five_averages, logs, "game_id", "free_throws_percentage"
    )
    assert [mean for _, mean in means] == pytest.approx([1.5e308, 1.5e308, 0.5e308])
