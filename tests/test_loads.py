"""Tests for batch loads: record selection, validation and crash recovery."""

from datetime import date, datetime

import pytest

from boxtally.jobs import loads, reports
from boxtally.jobs.backfill import backfill
from boxtally.jobs.loads import Run
from boxtally.jobs.repairs import repair_dates
from boxtally.jobs.staged import with_merge_actions
from boxtally.operators.schedule import filter_games_by_date
from boxtally.schema import BOX_SCORES, GAME_LIST
from tests.build import (
    SimulatedCrash,
    line,
    make_listing,
    make_response,
    crash_before_commit,
    table,
)
from tests.compare import to_sorted_tuples

RUN = Run(datetime(2025, 10, 25, 13))
LISTINGS = [make_listing(f"g{day}", f"2025-10-{day}") for day in (21, 22, 23, 24, 25)]
RESPONSES = [make_response(day, f"g{day}", [1], [2]) for day in (21, 22, 23, 24, 25)]


@pytest.fixture
def run(spark, warehouse):
    def run_job(job, listings=LISTINGS, responses=RESPONSES, run_or_time=RUN, *args):
        source_dfs = table(spark, listings, GAME_LIST), table(
            spark, responses, BOX_SCORES
        )
        return job(warehouse, *source_dfs, run_or_time, *args)

    return run_job


@pytest.fixture
def stored(spark, warehouse):
    warehouse.game_logs.replace(table(spark, [line("g22", 9)]))
    return lambda: to_sorted_tuples(warehouse.game_logs.read(), "game_id", "person_id")


def keys(*days: int) -> list[tuple]:
    return [(f"g{day}", person_id) for day in days for person_id in (1, 2)]


def test_refresh_loads_latest_parseable_response_and_reports_errors(
    run, stored, warehouse
):
    blank_game_player = {"person_id": 4, "game_id": ""}
    other_game_player = {"person_id": 5, "game_id": "x"}
    responses = [
        make_response(1, "g21", [1]),
        make_response(2, "g21", [3, 0, blank_game_player], [other_game_player]),
        make_response(3, "g21", payload="cut off"),
        make_response(4, "g22", error="timed out"),
    ]
    report = run(loads.full_refresh, responses=responses * 2)
    assert report.status == "loaded"
    assert list(report.stages.values()) == [5, 4, 4, 1, 4, 3, 2, 2]
    assert to_sorted_tuples(
        warehouse.game_logs.read(), "person_id", "game_date", "created_at"
    ) == [
        (3, date(2025, 10, 21), RUN.time),
        (5, None, RUN.time),
    ]
    errors_df = warehouse.fetch_errors.of(report.run)
    assert to_sorted_tuples(errors_df, "fetch_id", "problem") == [
        (3, "corrupt"),
        (4, "failed"),
    ]


def test_any_violation_rejects_entire_load(run, stored, warehouse):
    players = [
        1,
        1,
        {"person_id": 2, "position": "x" * 11},
        {"person_id": 3, "points": "many"},
        {"person_id": 4, "tips": 1},
        {"person_id": 9, "game_id": "g22"},
    ]
    report = run(
        loads.incremental_load,
        responses=[RESPONSES[3], make_response(1, "g23", players)],
    )
    assert (report.status, report.rows_loaded, stored()) == (
        "rejected",
        0,
        [("g22", 9)],
    )
    assert to_sorted_tuples(
        warehouse.violations.of(report.run), "person_id", "rule"
    ) == [
        (1, "repeated_key"),
        (1, "repeated_key"),
        (2, "too_long"),
        (3, "bad_value"),
        (4, "unknown_column"),
        (9, "stored_key"),
    ]


def test_conflicting_game_dates_reject_refresh_and_yield_empty_preview(run, stored):
    listings = [*LISTINGS, make_listing("g21", "2025-10-20")]
    assert run(loads.full_refresh, listings).status == "rejected"
    assert stored() == [("g22", 9)]
    preview_df = run(
        lambda warehouse, *args: loads.preview_refresh(
            warehouse.game_logs.read(), *args
        ),
        listings,
    )
    assert preview_df.isEmpty()


@pytest.mark.parametrize(
    ("listings", "responses", "status"),
    [
        ([], RESPONSES, "no_games"),
        (LISTINGS, [make_response(1, "g21", [], None)], "no_rows"),
        (LISTINGS, [make_response(1, "g21", [0])], "no_valid_rows"),
    ],
)
def test_empty_load_writes_nothing(run, stored, warehouse, listings, responses, status):
    assert run(loads.full_refresh, listings, responses).status == status
    assert warehouse.game_logs.version().number == 1


def test_missing_games_load_backfills_games_skipped_by_incremental_load(
    run, stored, warehouse
):
    assert run(loads.incremental_load).start_date == "2025-10-23"
    assert run(loads.incremental_load).status == "no_games"
    assert stored() == [("g22", 9), *keys(23, 24)]
    report = run(
        loads.missing_games_load, [*LISTINGS, make_listing("lost", "2025-10-02")]
    )
    assert stored() == [*keys(21), ("g22", 9), *keys(23, 24)]
    assert to_sorted_tuples(warehouse.missing_games.of(report.run)) == [("lost",)]


def test_crashed_refresh_preserves_table_and_retry_leaves_no_orphaned_data(
    run, stored, warehouse, monkeypatch
):
    crash_before_commit(monkeypatch, "game_logs")
    with pytest.raises(SimulatedCrash):
        run(loads.full_refresh)
    assert stored() == [("g22", 9)]
    run(loads.full_refresh)
    assert stored() == keys(21, 22, 23, 24)
    assert warehouse.game_logs.held_rows() == 8


def test_date_and_id_repair_is_idempotent_and_skips_unsafe_changes(
    spark, warehouse, monkeypatch
):
    game_days = [
        ("007", 21),
        ("007", 21),
        ("08", 22),
        ("008", 22),
        ("09", 22),
        ("09", 23),
    ]
    listings_df = table(
        spark,
        [make_listing(game_id, f"2025-10-{day}") for game_id, day in game_days],
        GAME_LIST,
    )
    logs = [
        line("007", 1, "2025-10-21"),
        line("007", 2, "2025-12-01"),
        line("unlisted", 1),
    ]
    logs += [line("7", 1, None), line("7", 3, None, points=5)]
    logs += [line("8", 1, None), line("09", 1, None)]
    warehouse.game_logs.replace(table(spark, logs))
    crash_before_commit(monkeypatch, "game_logs")
    with pytest.raises(SimulatedCrash):
        repair_dates(warehouse, filter_games_by_date(listings_df), "first")
    assert to_sorted_tuples(warehouse.game_logs.read()) == to_sorted_tuples(
        table(spark, logs)
    )

    repair_dates(warehouse, filter_games_by_date(listings_df), "first")
    columns = "game_id", "person_id", "day(game_date)", "points", "action"
    assert to_sorted_tuples(with_merge_actions(warehouse, "first"), *columns) == [
        ("007", 1, 21, None, "unchanged"),
        ("007", 2, 21, None, "repaired"),
        ("007", 3, 21, 5, "repaired"),
        *((game_id, 1, None, None, "unresolved") for game_id in ("09", "7", "8")),
        ("unlisted", 1, 22, None, "unresolved"),
    ]
    repaired_version = warehouse.game_logs.version()
    repair_dates(warehouse, filter_games_by_date(listings_df), "second")
    assert warehouse.game_logs.version() == repaired_version


def test_restart_between_refresh_and_publish_does_not_reload(
    run, warehouse, monkeypatch
):
    run_args = (
        reports.refresh_and_publish,
        LISTINGS,
        RESPONSES,
        RUN,
        date(2025, 10, 22),
    )
    crash_before_commit(monkeypatch, "season_averages")
    with pytest.raises(SimulatedCrash):
        run(*run_args)
    with pytest.raises(FileNotFoundError):
        warehouse.report("season_averages")
    for published_df in (run(*run_args), warehouse.report("season_averages")):
        assert to_sorted_tuples(published_df, "person_id", "games", "points") == [
            (1, 3, 10.0),
            (2, 3, 10.0),
        ]
    assert warehouse.game_logs.version().number == 1


def test_backfill_preserves_existing_partition_of_rejected_league(run, warehouse):
    extra_listings = [
        make_listing("h", "2025-10-01", league_id="41"),
        make_listing("i", "TBD", season="x"),
    ]
    listings = LISTINGS + extra_listings
    run(backfill, listings, [*RESPONSES, make_response(1, "h", [7])], RUN.time)
    report_df = run(
        backfill, listings, [*RESPONSES, make_response(2, "h", [7, 7])], RUN.time
    )
    assert to_sorted_tuples(report_df) == [
        ("00", "2025-26", 4, 8, "loaded", 8, 2, 80),
        ("00", "x", 0, 0, "empty", 0, 0, 0),
        ("41", "2025-26", 1, 2, "rejected", 1, 1, 10),
    ]
    assert (
        to_sorted_tuples(warehouse.violations.read(), "league_id", "rule")
        == [("41", "repeated_key")] * 2
    )
