"""Metrics over each player's ordered games: rolling averages, stints, streaks and rest days."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boxtally.distributed.ordered import OrderedGroups
from boxtally.functions.expression import aliased_columns
from boxtally.functions.measures import decimal_minutes, scaled_back, scaled_down
from boxtally.operators.game_log import (
    GAME_ORDER,
    PLAYER_KEY,
    RECENT_GAMES,
    filter_games_since,
    filter_played_games,
)
from boxtally.operators.seasons import MAIN_STATS
from boxtally.schema import MEASURES


def rolling_averages(logs: DataFrame, window_size: int = RECENT_GAMES) -> DataFrame:
    """Compute unrounded means over the last ``window_size`` games, including the current game."""
    scaled = (f"{scaled_down.sql(name)} AS {name}" for name in MEASURES)
    means = {name: f"avg({name})" for name in MEASURES}
    unscaled = (f"{scaled_back.sql(name, name)} AS {name}" for name in MEASURES)
    return (
        _order_by_player_game(filter_games_since(logs), *scaled)
        .trailing(window_size, games="count(*)", **means)
        .rows()
        .selectExpr("person_id", "game_id", "game_date", "games", *unscaled)
    )


def team_stints(logs: DataFrame) -> DataFrame:
    """Group a player's consecutive games for one team into stints. Rejoining starts a new stint."""
    numbered_games = (
        _order_by_player_game(
            filter_games_since(logs).filter("team_id IS NOT NULL"), "team_id", "points"
        )
        .previous(last_team="team_id")
        .running_sums(nth="int(team_id IS DISTINCT FROM last_team)")
        .rows()
    )
    # Also assign the first game after a team change to the previous stint, for its next_start_date.
    stint_sql = (
        "explode(IF(team_id != last_team, array(nth, nth - 1), array(nth))) AS stint"
    )
    stint_filter = "FILTER (WHERE stint = nth)"
    return (
        numbered_games.selectExpr("*", stint_sql)
        .groupBy("person_id", "stint")
        .agg(
            *aliased_columns(
                team_id=f"min(team_id) {stint_filter}",
                first_date=f"min(game_date) {stint_filter}",
                last_date=f"max(game_date) {stint_filter}",
                next_start_date="min(game_date) FILTER (WHERE stint != nth)",
                games=f"count(*) {stint_filter}",
                avg_points=f"avg(points) {stint_filter}",
            )
        )
        .withColumn("stint", F.expr("int(stint)"))
    )


def scoring_streaks(logs: DataFrame, min_points: int = 20) -> DataFrame:
    """Find each player's longest and current streak of played games with at least ``min_points``.

    Uses gaps and islands: the running count of games that miss the threshold is the streak id.
    """
    hit_sql = f"coalesce(points >= {min_points:d}, false) AS hit"
    streaks = (
        _order_by_player_game(filter_played_games(logs), hit_sql)
        .running_sums(misses="int(NOT hit)")
        .rows()
        .groupBy("person_id", "misses")
        .agg(
            *aliased_columns(
                length="count_if(hit)",
                first_date="min(game_date) FILTER (WHERE hit)",
                last_date="max(game_date) FILTER (WHERE hit)",
            )
        )
    )
    longest_streak = "max(struct(length, -misses AS earliness, first_date, last_date))"
    return (
        streaks.groupBy("person_id")
        .agg(
            *aliased_columns(
                best=longest_streak, current_length="max_by(length, misses)"
            )
        )
        .filter("best.length > 0")
        .selectExpr(
            "person_id",
            "best.length AS longest",
            "best.first_date",
            "best.last_date",
            "current_length",
        )
    )


def rest_day_averages(logs: DataFrame) -> DataFrame:
    """Compute each player's unrounded means, bucketed by days since they last played."""
    rest_bucket = """CASE coalesce(datediff(game_date, last_played), -1)
        WHEN -1 THEN 'first'
        WHEN 0 THEN 'same_day'
        WHEN 1 THEN 'back_to_back'
        WHEN 2 THEN 'one_day'
        ELSE 'longer'
    END"""
    means = {name: f"avg({name})" for name in ["minutes_pg", *MAIN_STATS]}
    return (
        _order_by_player_game(
            filter_played_games(logs),
            f"{decimal_minutes.sql()} AS minutes_pg",
            *MAIN_STATS,
        )
        .previous(last_played="game_date")
        .rows()
        .groupBy("person_id", *aliased_columns(rest=rest_bucket))
        .agg(*aliased_columns(games="count(*)", **means))
    )


def _order_by_player_game(games: DataFrame, *columns: str) -> OrderedGroups:
    projected_df = games.selectExpr(*PLAYER_KEY, *GAME_ORDER, *columns)
    return OrderedGroups.of(projected_df, PLAYER_KEY, GAME_ORDER)
