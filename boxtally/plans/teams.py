"""Team analytics, all aggregated from the player game logs."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from boxtally.operators import teams
from boxtally.operators.game_log import filter_games_since
from boxtally.plans.defaults import OPENING_DAY
from boxtally.sources.data_folder import DataFolder


def team_game_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate player stats into team totals for each game."""
    return teams.compute_team_game_totals(DataFolder(spark, data_dir).game_logs())


def team_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute every season's standings."""
    return teams.compute_standings(
        teams.compute_game_results(DataFolder(spark, data_dir).game_logs())
    )


def head_to_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the head-to-head record for each pair of teams that have played each other."""
    return teams.compute_head_to_head(
        teams.compute_game_results(DataFolder(spark, data_dir).game_logs())
    )


def starting_lineup_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each team's record by starting lineup."""
    return teams.compute_lineup_records(DataFolder(spark, data_dir).game_logs())


def opponent_allowed_by_position(
    spark: SparkSession, data_dir: str, since: date = OPENING_DAY
) -> DataFrame:
    """Compute the average stats each team allows to starting guards, forwards and centres."""
    return teams.compute_allowed_by_position(
        filter_games_since(DataFolder(spark, data_dir).game_logs(), since)
    )


def team_split_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up baseline averages of the twenty measures by season, team and venue, with subtotals."""
    return teams.compute_split_rollup(DataFolder(spark, data_dir).game_logs())
