"""Plans that profile the game log table: counts, directories, audits and approximate statistics."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from boxtally.jobs.loads import MAIN_LEAGUE
from boxtally.operators import audits, directories, schedule, sketches
from boxtally.plans.defaults import RUN_DATE, open_warehouse
from boxtally.sources.data_folder import DataFolder


def load_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the stored rows, games and players, and report the next load's start date."""
    return audits.load_summary(DataFolder(spark, data_dir).game_logs(missing_ok=True))


def player_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a table of players with their latest details, identifying those who share a name."""
    return directories.player_directory(DataFolder(spark, data_dir).game_logs())


def team_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a table of teams with their current names and every code they have used."""
    return directories.team_directory(DataFolder(spark, data_dir).game_logs())


def game_coverage_audit(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RUN_DATE,
    league_id: str = MAIN_LEAGUE,
) -> DataFrame:
    """Reconcile the game list with the table to find missing, single-team and misdated games."""
    data = DataFolder(spark, data_dir)
    listings = schedule.filter_listings(data.game_list(), league_id)
    finished_games = schedule.filter_games_by_date(listings, before=run_date)
    return audits.game_coverage(data.game_logs(), finished_games)


def stat_line_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored stat lines that are malformed or internally inconsistent."""
    return audits.stat_line_faults(DataFolder(spark, data_dir).game_logs())


def approx_load_summary(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Publish monthly sketches and estimate distinct games and players per period from them."""
    monthly_sketches = sketches.build_monthly_sketches(
        DataFolder(spark, data_dir).game_logs()
    )
    stored_sketches = open_warehouse(spark, warehouse).publish(
        "monthly_summaries", monthly_sketches
    )
    return sketches.estimate_counts(stored_sketches)


def approx_active_players(
    spark: SparkSession, data_dir: str, days: int = 30
) -> DataFrame:
    """Estimate the distinct players who played in the ``days`` days ending on each game date."""
    return sketches.estimate_active_players(
        DataFolder(spark, data_dir).game_logs(), days
    )


def approx_stat_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-season quantiles of each measure's single-game values."""
    return sketches.compute_stat_quantiles(DataFolder(spark, data_dir).game_logs())
