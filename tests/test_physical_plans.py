"""Tests for the Spark physical plan properties that determine performance at scale."""

import re

import pytest

from boxtally.operators import form, teammates
from boxtally.plans import page, players
from tests.build import line, table


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def count_shuffles(plan: str) -> int:
    return len(re.findall(r"\(\d+\) Exchange", plan))


@pytest.mark.parametrize(
    "query",
    [
        page.game_log,
        page.opponent_averages,
        page.season_averages,
        players.pregame_splits,
    ],
)
def test_start_date_pushdown_and_column_pruning_apply_to_all_scans(
    spark, sample_dir, plan_of, monkeypatch, query
):
    monkeypatch.setattr(form, "stash", lambda df: df)
    plan = plan_of(query(spark, sample_dir))
    pushed_filters = re.findall(r"PushedFilters: .*", plan)
    assert pushed_filters and all(
        "GreaterThanOrEqual(game_date,2025-10-21)" in filters
        for filters in pushed_filters
    )
    assert not re.search(
        "comment|Python|Arrow|Cartesian|NestedLoop|SinglePartition", plan
    )


@pytest.mark.parametrize(
    "query",
    [
        page.season_averages,
        page.last_five_averages,
        players.rolling_five_averages,
        players.player_team_stints,
        players.scoring_streaks,
    ],
)
def test_per_player_queries_use_single_shuffle(spark, sample_dir, plan_of, query):
    assert count_shuffles(plan_of(query(spark, sample_dir))) == 1


def test_last_five_limit_is_applied_before_shuffle(spark, sample_dir, plan_of):
    assert "row_number(), 5, Partial" in plan_of(
        page.last_five_averages(spark, sample_dir)
    )


def test_normal_sized_rosters_are_paired_without_join(spark, plan_of, monkeypatch):
    plans, original_tally = [], teammates._tally

    def tally_spy(pairs_df):
        plans.append(plan_of(pairs_df))
        return original_tally(pairs_df)

    monkeypatch.setattr(teammates, "_tally", tally_spy)
    logs = [line(game_id, 1, team_id=1, points=5, minutes="1:00") for game_id in "ab"]
    logs += [
        line("a", 2, team_id=1, minutes="1:00"),
        line("b", 2, team_id=1, minutes=""),
    ]
    assert teammates.compute_absence_splits(table(spark, logs)).collect() == [
        (1, 2, 1, 1, 5, 5)
    ]
    (plan,) = plans
    assert "Join" not in plan
    assert count_shuffles(plan) == 2


@pytest.mark.parametrize("query", [page.request_averages, page.request_last_games])
def test_earliest_requested_date_is_pushed_down_to_scans(
    spark, sample_dir, plan_of, query
):
    plan = plan_of(query(spark, sample_dir))
    pushed_filters = re.findall(r"player_game_logs.parquet]\n(.*)", plan)
    assert pushed_filters and all(
        "GreaterThanOrEqual(game_date," in filters for filters in pushed_filters
    )
    assert "stat_requests.parquet" not in plan


def test_season_averages_push_down_player_filter(spark, sample_dir, plan_of):
    assert "EqualTo(person_id,7)" in plan_of(
        page.season_averages(spark, sample_dir, players=[7])
    )


def test_season_read_uses_partition_pruning(spark, warehouse, plan_of):
    warehouse.game_logs.replace(
        table(spark, [line("a", 1), line("b", 1, "2024-01-01")])
    )
    (input_file,) = warehouse.game_logs.read_sections(
        [{"season": "2025-26"}]
    ).inputFiles()
    assert "/season=2025-26/" in input_file
    plan = plan_of(
        warehouse.game_logs.read_with_sections().filter("season = '2025-26'")
    )
    assert re.search(r"PartitionFilters: .*season#\d+ = 2025-26", plan)
