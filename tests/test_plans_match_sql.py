"""Tests that every plan with a SQL equivalent returns the same rows as DuckDB."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from boxtally.cli import PLANS
from boxtally.plans import (
    intake_sql,
    inventory_sql,
    loading_sql,
    page_sql,
    players_sql,
    teams_sql,
)
from tests.compare import assert_same_rows, run_duckdb

SQL_STATEMENTS = {
    name.lower(): statement
    for module in (
        page_sql,
        intake_sql,
        loading_sql,
        inventory_sql,
        players_sql,
        teams_sql,
    )
    for name, statement in vars(module).items()
    if name.lower() in PLANS
}
WINDOWED_QUERIES = [
    "approx_stat_quantiles",
    "box_score_errors",
    "game_log",
    "opponent_allowed_by_position",
    "opponent_choices",
    "player_search_batch",
    "player_team_stints",
    "rest_day_averages",
    "rolling_five_averages",
    "scoring_streaks",
    "stat_percentile_ranks",
    "team_standings",
]


@pytest.fixture(scope="module")
def outcomes(request, spark, sample_dir, messy_dir):
    """Run the selected comparisons concurrently, as most spend their time planning and waiting."""
    data_dirs = {"sample": sample_dir, "messy": messy_dir}

    def assert_matches_sql(plan_name, dataset):
        expected = run_duckdb(data_dirs[dataset], SQL_STATEMENTS[plan_name])
        assert len(expected) > 0
        assert_same_rows(PLANS[plan_name](spark, data_dirs[dataset]), expected)

    tests = (
        test
        for test in request.session.items
        if request.fixturename in test.fixturenames
    )
    cases = [
        (test.callspec.params["name"], test.callspec.params["tables"]) for test in tests
    ]
    with ThreadPoolExecutor(4) as pool:
        return {case: pool.submit(assert_matches_sql, *case) for case in cases}


@pytest.mark.parametrize("tables", ["sample", "messy"])
@pytest.mark.parametrize("name", SQL_STATEMENTS)
def test_plan_matches_reference_sql(outcomes, name, tables):
    outcomes[name, tables].result()


@pytest.mark.parametrize("name", WINDOWED_QUERIES)
def test_group_slicing_does_not_affect_results(spark, messy_dir, tiny_slices, name):
    assert_same_rows(
        PLANS[name](spark, messy_dir), run_duckdb(messy_dir, SQL_STATEMENTS[name])
    )


@pytest.mark.parametrize("name", ["box_score_field_drift", "request_averages"])
def test_session_config_does_not_affect_results(spark, messy_dir, configure, name):
    configure(
        {
            "spark.sql.ansi.enabled": "false",
            "spark.sql.session.timeZone": "Pacific/Auckland",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
    assert_same_rows(
        PLANS[name](spark, messy_dir), run_duckdb(messy_dir, SQL_STATEMENTS[name])
    )
