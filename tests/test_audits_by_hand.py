"""Tests for intake reports, directories and audits on handwritten rows, some deliberately invalid."""

from datetime import date

from boxtally.plans import intake, inventory
from tests.build import line, make_listing, make_response, make_staged_row


def october(day):
    return date(2025, 10, day)


def test_pending_games_fall_between_latest_stored_date_and_run_date(answer):
    game_dates = [
        ("stored", "2025-10-22"),
        ("new", "2025-10-23"),
        ("new", "2025-10-24"),
    ]
    game_dates.append(("", "2025-10-23"))
    listings = [
        make_listing(*game)
        for game in [*game_dates, ("today", "2026-04-01"), ("bad", "2026-02-30")]
    ]
    listings.append(make_listing("other", "2025-10-23", league_id="41"))
    logs = [line("stored", 1), line("x", 1, None)]
    pending = answer(intake.pending_games, logs, game_list=listings)
    assert pending == [("new", [october(23), october(24)])]


def test_fetch_error_is_recovered_by_next_complete_response(answer):
    responses = [
        make_response(1, "g", [1], [2], error="timed out"),
        make_response(2, "g", payload=""),
        make_response(3, "g", [0], [0]),
        make_response(4, "g", [], None),
        make_response(5, "g", None, [2]),
        make_response(6, "h", [1], [2]),
        make_response(7, "g", [1], [2]),
        make_response(8, "g", [1]),
    ]
    columns = "fetch_id", "problem", "error", "recovered_by"
    assert answer(intake.box_score_errors, [], *columns, box_scores=responses * 2) == [
        (1, "failed", "timed out", 3),
        (2, "corrupt", None, 3),
        (4, "empty", None, 7),
        (5, "one_sided", None, 7),
        (8, "one_sided", None, None),
    ]


def test_field_drift_reports_case_variants_separately(answer):
    sides = [[{"Points": None}, 0], [{"tips": 1, "Points": 3}]]
    responses = [
        make_response(fetch_id, "g", side) for fetch_id, side in enumerate(sides, 1)
    ]
    responses += [responses[0], make_response(3, "g", [{"lost": 1}], error="down")]
    columns = (
        "field",
        "known",
        "objects",
        "null_values",
        "responses",
        "minute(first_seen)",
    )
    assert answer(intake.box_score_field_drift, [], *columns, box_scores=responses) == [
        ("Points", True, 2, 1, 2, 1),
        ("game_id", True, 3, 0, 2, 1),
        ("person_id", True, 1, 0, 1, 1),
        ("points", True, 3, 0, 2, 1),
        ("tips", False, 1, 0, 1, 2),
    ]


def test_batches_are_validated_independently(answer):
    extras = [{"name": name, "value": "1"} for name in ("Tips", "TIPS", None)]
    rows = [
        make_staged_row(1, "g", "1"),
        make_staged_row(2, "g", "+01", position=" " * 11, points=""),
        make_staged_row(3, "stored", "1", extras=extras),
        make_staged_row(4, "g", "TOTALS", points="many"),
        make_staged_row(5, "g", "1", batch_id=2, points=" 7 ", extras=[]),
        make_staged_row(6, "", "1", batch_id=3),
    ]
    logs = [line("stored", 1)]
    assert answer(intake.load_violations, logs, staged_rows=rows) == [
        (1, 1, "repeated_key", "", None),
        (2, 1, "bad_value", "points", ""),
        (2, 1, "repeated_key", "", None),
        (2, 1, "too_long", "position", " " * 11),
        (3, 1, "stored_key", "", None),
        (3, 1, "unknown_column", "", None),
        (3, 1, "unknown_column", "tips", None),
    ]
    assert answer(intake.batch_verdicts, logs, staged_rows=rows) == [
        (1, 4, 3, 3, "rejected"),
        (2, 1, 1, 0, "accepted"),
        (3, 1, 0, 0, "empty"),
    ]


def test_player_directory_treats_null_date_as_latest(answer):
    names = {"first_name": "Al", "family_name": "Roe"}
    logs = [line("b", 1, team_id=5, position="G"), line("a", 1, None, **names)]
    logs += [
        line("a", 2, first_name="AL", family_name="ROE"),
        line("a", 3),
        line("a", 4),
    ]
    directory = answer(inventory.player_directory, logs)
    assert directory[0] == (
        1,
        "Al",
        "Roe",
        None,
        None,
        "",
        2,
        october(22),
        october(22),
        1,
    )
    assert [row[-1] for row in directory] == [1, 1, 0, 0]


def test_team_directory_uses_latest_non_null_value_per_column(answer):
    logs = [
        line(
            "z",
            1,
            None,
            team_id=1,
            team_name="Undated",
            team_slug="only",
            team_tricode="b",
        ),
        line("a", 1, team_id=1, team_name="Old", team_city="Here", team_tricode="B"),
        line("a", 2, team_id=1, team_name="New"),
        line("a", 3, team_id=2),
        line("a", 4, team_name="Of no team"),
    ]
    assert answer(inventory.team_directory, logs) == [
        (1, "New", "Here", "B", "only", ["B", "b"], 2, 2),
        (2, None, None, None, None, [], 1, 1),
    ]


def test_game_coverage_reports_first_matching_status(answer):
    stored_dates = {
        "ok": "2025-10-22",
        "late": "2025-10-23",
        "undated": None,
        "7": "2025-10-22",
    }
    logs = [
        line(game, team, day, team_id=team)
        for game, day in stored_dates.items()
        for team in (1, 2)
    ]
    logs += [line("half", 1, None, team_id=1), line("half", 2)]
    listings = [
        make_listing(game, "2025-10-22")
        for game in ("ok", "late", "undated", "half", "007")
    ] * 2
    listings.append(make_listing("ok", "2025-10-30"))
    columns = "game_id", "stored_rows", "stored_teams", "status"
    assert answer(
        inventory.game_coverage_audit, logs, *columns, game_list=listings
    ) == [
        ("007", 0, 0, "missing"),
        ("7", 2, 2, "unlisted"),
        ("half", 2, 1, "one_sided"),
        ("late", 2, 2, "misdated"),
        ("ok", 2, 2, "ok"),
        ("undated", 2, 2, "misdated"),
    ]


def test_null_comparisons_are_not_rule_violations(answer):
    shots = {"free_throws_made": 1, "free_throws_attempted": 2}
    cases = {
        "clean": dict(
            minutes="", points=5, plus_minus_points=-3, rebounds_total=1, **shots
        ),
        "minutes": {"minutes": "PT34M"},
        "negative": {"steals": -1, "blocks": -1},
        "percentage": {"free_throws_percentage": 50.0, **shots},
        "points": {
            "points": 5,
            "field_goals_made": 2,
            "three_pointers_made": 1,
            **shots,
        },
        "rebounds": {
            "rebounds_total": 3,
            "rebounds_offensive": 1,
            "rebounds_defensive": 1,
        },
        "shots": {"three_pointers_made": 1, "three_pointers_attempted": 0},
    }
    logs = [line(rule, 1, **values) for rule, values in cases.items()]
    assert answer(inventory.stat_line_audit, logs) == [
        (rule, 1, rule) for rule in list(cases)[1:]
    ]


def test_quantiles_are_observed_values_from_played_games(answer):
    logs = [line("g", n, minutes="1:30", points=n) for n in range(1, 201)]
    logs += [line("h", 1, points=999), line("i", 1, None, minutes="9:00", points=999)]
    columns = "stat", "percent", "value_count", "value"
    percentiles = (10, 25, 50, 75, 90, 99)
    assert answer(inventory.approx_stat_quantiles, logs, *columns) == [
        *(("minutes_pg", percentile, 200, 1.5) for percentile in percentiles),
        *(("points", percentile, 200, 2 * percentile) for percentile in percentiles),
    ]
