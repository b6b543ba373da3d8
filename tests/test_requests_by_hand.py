"""Tests for searches, page requests and reports using synthetic data with hand-computed results."""

from datetime import date
from functools import partial

import pytest

from boxtally.operators.requests import player_page
from boxtally.plans import page
from boxtally.schema import MEASURE_LABELS
from tests.build import line, table
from tests.compare import assert_same_rows, to_sorted_tuples

PLAYER_ANN = {
    "first_name": "Ann",
    "family_name": "Zed",
    "team_tricode": "ONE",
    "team_id": 1,
}
OPPONENT_TRICODES = {2: "TWO", 3: "AAA", 4: None}
# Ann's games as (day in November, is_home, opponent_id, points).
SEASON_GAMES = [
    (1, True, 3, 30),
    (2, False, 2, 10),
    (3, True, 2, None),
    (4, False, 4, 2),
]
SEASON_GAMES += [(5, True, 2, 5)]


def make_matchup_rows(game_id, day, is_home, opponent_id, points):
    team_ids = dict(
        zip(
            ["home_team_id", "away_team_id"],
            (1, opponent_id) if is_home else (opponent_id, 1),
        )
    )
    make_row = partial(line, game_id, day=f"2025-11-{day:02d}", **team_ids)
    return [
        make_row(1, points=points, **PLAYER_ANN),
        make_row(
            opponent_id,
            team_id=opponent_id,
            team_tricode=OPPONENT_TRICODES[opponent_id],
        ),
    ]


GAME_LOGS = [
    row for game in SEASON_GAMES for row in make_matchup_rows(f"g{game[0]}", *game)
]
GAME_LOGS += [
    *make_matchup_rows("g6", 5, True, 2, 3),
    line("old", 1, "2025-10-20", points=99, **PLAYER_ANN),
]
GAME_LOGS += [
    line("old", 7, "2025-10-20", first_name="Joan_", family_name="Abe", position="C")
]
REQUEST_PARAMS = [
    (1, 1, None, None),
    (2, 1, date(2025, 11, 2), None),
    (3, 1, date(2025, 11, 5), "TWO"),
]
REQUEST_PARAMS += [
    (4, 1, date(2025, 11, 4), "two"),
    (5, None, None, None),
    (6, 1, date(2027, 1, 1), None),
]
REQUESTS = [
    dict(zip(["request_id", "person_id", "since_date", "opponent_tricode"], request))
    for request in REQUEST_PARAMS * 2
]
SEARCH_TERMS = [
    {"term_id": term_id, "term": term}
    for term_id, term in enumerate(["AN_ ", r"an\_", "a%z", "", None, "("])
]


def test_search_supports_wildcards_and_sorts_by_family_name(answer):
    assert answer(page.player_search_batch, GAME_LOGS, search_terms=SEARCH_TERMS) == [
        (0, 1, "Ann Zed (ONE)", 2),
        (0, 7, "Joan_ Abe (, C)", 1),
        (1, 7, "Joan_ Abe (, C)", 1),
        (2, 1, "Ann Zed (ONE)", 1),
    ]


def test_search_report_uses_first_matching_player_and_first_opponent(answer):
    report = answer(page.search_to_report, GAME_LOGS, search_terms=SEARCH_TERMS)
    assert len(report) == 20
    assert (2, 1, "AAA", 1, "Points", 10.0, 12.67, 6.0, 5.0, 30.0) in report


def test_report_has_twenty_rows_per_non_empty_group(answer):
    report = [row[1:] for row in answer(page.player_report, GAME_LOGS) if row[0] == 1]
    assert len(report) == 6 * 20
    assert [row for row in report if row[2] == "Points"] == [
        ("home_away", "Away", "Points", 2, 2, 6.0),
        ("home_away", "Home", "Points", 2, 4, 12.67),
        ("last_5", "", "Points", 2, 5, 5.0),
        ("opponent", "AAA", "Points", 2, 1, 30.0),
        ("opponent", "TWO", "Points", 2, 4, 6.0),
        ("season", "", "Points", 2, 6, 10.0),
    ]


def test_home_away_display_uses_labels_as_column_names(answer):
    ann_plan = partial(page.home_away_display, players=[1])
    result = answer(ann_plan, GAME_LOGS, "home_away", "Points", "`+/-`")
    assert result == [("Away", 6.0, None), ("Home", 12.67, None)]


def test_requests_filter_by_date_range_and_exact_opponent(answer):
    columns = "request_id", "games", "points"
    averages = answer(
        page.request_averages, GAME_LOGS, *columns, stat_requests=REQUESTS
    )
    assert averages == [(1, 6, 10.0), (2, 5, 5.0), (3, 2, 4.0)]
    columns = "request_id", "game_number", "game_id", "opponent"
    latest_games = [(1, "g6", "TWO"), (2, "g5", "TWO"), (3, "g4", None)]
    latest_games += [(4, "g3", "TWO"), (5, "g2", "TWO")]
    assert answer(
        page.request_last_games, GAME_LOGS, *columns, stat_requests=REQUESTS
    ) == [
        (request_id, *game)
        for request_id, count in [(1, 5), (2, 5), (3, 2)]
        for game in latest_games[:count]
    ]


def test_opponent_filter_does_not_affect_other_page_splits(answer):
    columns = "request_id", "split", "opponent_tricode", "games", "points"
    pages = answer(page.player_pages, GAME_LOGS, *columns, stat_requests=REQUESTS)
    assert [row for row in pages if row[1] == "opponent"] == [
        (1, "opponent", "AAA", 1, 30.0),
        (2, "opponent", "TWO", 4, 6.0),
        (3, "opponent", "TWO", 2, 4.0),
    ]
    assert [row[1:] for row in pages if row[0] >= 4] == [
        ("away", None, 1, 2.0),
        ("home", None, 2, 4.0),
        ("last_5", None, 3, 3.33),
        ("season", None, 3, 3.33),
    ]


def test_player_page_returns_log_opponents_and_averages(spark):
    result = player_page(table(spark, GAME_LOGS), 1, date(2025, 10, 21))
    assert [row.Points for row in result.log.collect()] == [3, 5, 2, None, 10, 30]
    assert [row.opponent_tricode for row in result.opponents.collect()] == [
        "AAA",
        "TWO",
    ]
    assert result.averages.columns[-20:] == list(MEASURE_LABELS.values())
    assert dict(to_sorted_tuples(result.averages, "split", "Points")) == {
        "away": 6.0,
        "home": 12.67,
        "last_5": 5.0,
        "opponent": 30.0,
        "season": 10.0,
    }


@pytest.mark.parametrize(
    "plan",
    [
        page.season_averages_display,
        page.home_away_averages,
        page.last_five_averages,
        page.opponent_averages,
        page.opponent_choices,
    ],
)
def test_player_filter_matches_filtering_full_result(spark, messy_dir, plan):
    all_players_df = plan(spark, messy_dir)
    selected_ids = [
        person_id
        for (person_id,) in to_sorted_tuples(
            all_players_df.select("person_id").distinct()
        )[:2]
    ]
    expected_df = all_players_df.filter(all_players_df.person_id.isin(selected_ids))
    assert_same_rows(plan(spark, messy_dir, players=selected_ids), expected_df)


def test_mean_does_not_overflow_on_extreme_percentages(answer):
    percentages_by_player = {
        1: [1e305, -1e305],
        2: [1.5e308, 1.5e308],
        3: [0.125, float("nan")],
    }
    logs = [
        line(str(i), person_id, free_throws_percentage=value)
        for person_id, percentages in percentages_by_player.items()
        for i, value in enumerate(percentages)
    ]
    means = answer(page.season_averages, logs, "person_id", "free_throws_percentage")
    assert means == [(1, 0.0), (2, pytest.approx(1.5e308)), (3, 0.12)]
