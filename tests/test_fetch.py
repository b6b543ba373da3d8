"""Tests for fetching source data, with the remote service stubbed by functions and file URLs."""

import json
from datetime import datetime

import pytest

from boxtally.jobs.loads import Run, live_increment, live_refresh
from boxtally.sources.fetch import Pace, fetch_all, land_box_scores
from boxtally.sources.service import RemoteService, make_http_source
from tests.build import make_payload
from tests.compare import to_sorted_tuples

RUN = Run(datetime(2025, 10, 25, 13))
NO_DELAY_RATE_LIMIT = Pace(pause=0, connections=2)


def make_game_ids(spark, count):
    return spark.range(count).selectExpr("string(id) AS game_id")


def test_each_game_is_fetched_once_and_failures_are_isolated(spark, tmp_path):
    call_log = tmp_path / "calls"
    landing_dir = str(tmp_path / "landing")

    def fake_source(game_id):
        with call_log.open("a") as log_file:
            log_file.write(game_id)
        if game_id == "1":
            raise TimeoutError("timed out")
        return None if game_id == "2" else "🏀"

    first_batch = to_sorted_tuples(
        land_box_scores(
            make_game_ids(spark, 3), fake_source, landing_dir, NO_DELAY_RATE_LIMIT
        )
    )
    assert sorted(call_log.read_text()) == ["0", "1", "2"]
    results = {
        game_id: (error, payload) for _, game_id, _, error, payload in first_batch
    }
    assert results == {"0": (None, "🏀"), "1": ("timed out", None), "2": (None, None)}
    second_batch = to_sorted_tuples(
        land_box_scores(
            make_game_ids(spark, 2), fake_source, landing_dir, NO_DELAY_RATE_LIMIT
        )
    )
    landed_rows = to_sorted_tuples(spark.read.parquet(landing_dir))
    assert landed_rows == first_batch + second_batch
    assert len({fetch_id for fetch_id, *_ in landed_rows}) == 5


def test_non_text_response_fails_only_affected_game(spark):
    def fake_source(game_id):
        if game_id == "0":
            raise OSError("bad \ud800")
        return {"1": "\udc00", "2": 7, "3": "fine"}[game_id]

    results = to_sorted_tuples(
        fetch_all(make_game_ids(spark, 4), fake_source, NO_DELAY_RATE_LIMIT),
        "game_id",
        "error",
        "payload",
    )
    assert [payload for _, _, payload in results] == [None, None, None, "fine"]
    assert results[0][1] == r"bad \ud800"
    assert "surrogates" in results[1][1] and "not text" in results[2][1]


def test_rate_limit_applies_across_all_connections(spark):
    game_count = 20
    delay_seconds = 0.05
    connections = 4
    responses_df = fetch_all(
        make_game_ids(spark, game_count), str, Pace(delay_seconds, connections)
    )
    timestamps = [
        fetched_at for (fetched_at,) in to_sorted_tuples(responses_df, "fetched_at")
    ]
    assert (timestamps[-1] - timestamps[0]).total_seconds() >= (
        game_count - connections
    ) * delay_seconds


def test_live_refresh_lists_fetches_and_loads(warehouse, tmp_path):
    game_dates = {"a b": "2025-10-22", "lost": "2025-10-23", "tonight": "2025-10-25"}
    listings = [
        {"GAME_ID": game_id, "GAME_DATE": game_date, "TEAM_ID": 1}
        for game_id, game_date in game_dates.items()
    ]
    (tmp_path / "00-2025-26-1").write_text(json.dumps(listings[:1] * 2))
    (tmp_path / "00-2025-26-2").write_text(json.dumps(listings[1:]))
    (tmp_path / "a b").write_text(make_payload("a b", [1, 0], [2]))
    base_url = tmp_path.as_uri()

    for box_score_url, status in (
        (base_url + "/{}", "loaded"),
        (base_url + "/unreachable/{}", "no_rows"),
    ):
        service = RemoteService(
            make_http_source(base_url + "/{}-{}-{}"),
            make_http_source(box_score_url),
            2,
            NO_DELAY_RATE_LIMIT,
        )
        assert live_refresh(warehouse, service, RUN).status == status
        assert to_sorted_tuples(warehouse.game_logs.read(), "person_id") == [(1,), (2,)]
    assert to_sorted_tuples(warehouse.fetch_errors.read(), "game_id") == [
        ("a b",),
        ("lost",),
    ]


def test_live_increment_fetches_only_new_games(warehouse, tmp_path):
    call_log = tmp_path / "calls"
    game_dates = {"a/1": "2025-10-21", "b/2": "2025-10-24"}
    listings_json = json.dumps(
        [
            {"GAME_ID": game_id, "GAME_DATE": game_date}
            for game_id, game_date in game_dates.items()
        ]
    )
    payloads = {game_id: make_payload(game_id, [1]) for game_id in game_dates}

    def fetch_box_score(game_id):
        with call_log.open("a") as log_file:
            log_file.write(f"{game_id} ")
        return payloads[game_id]

    service = RemoteService(
        lambda *_: listings_json, fetch_box_score, pace=NO_DELAY_RATE_LIMIT
    )
    runs = [Run(datetime(2025, 10, 23, 13)), RUN, RUN]
    statuses = [live_increment(warehouse, service, run).status for run in runs]
    assert statuses == ["loaded", "loaded", "no_games"]
    assert call_log.read_text().split() == list(game_dates)
    assert to_sorted_tuples(warehouse.game_logs.read(), "game_id") == [
        ("a/1",),
        ("b/2",),
    ]


def test_live_refresh_fails_without_game_list(warehouse, tmp_path):
    missing_source = make_http_source(f"{tmp_path.as_uri()}/{{}}")
    with pytest.raises(OSError, match="No game list"):
        live_refresh(warehouse, RemoteService(missing_source, missing_source), RUN)
    assert warehouse.game_logs.version().number == 0
