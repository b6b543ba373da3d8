"""Player analytics beyond the stats page: seasons, recent form, game sequences and teammates."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from boxtally.jobs.loads import MAIN_LEAGUE
from boxtally.operators import careers, form, seasons, teammates
from boxtally.operators.game_log import filter_games_since
from boxtally.operators.schedule import filter_listings
from boxtally.plans.defaults import OPENING_DAY, RUN_DATE
from boxtally.sources.data_folder import DataFolder


def player_season_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each player's season totals, with shooting percentages from makes and attempts."""
    return seasons.compute_season_totals(DataFolder(spark, data_dir).game_logs())


def stat_leaders(spark: SparkSession, data_dir: str, places: int = 10) -> DataFrame:
    """Rank each season's top players in the main measures."""
    return seasons.rank_stat_leaders(
        DataFolder(spark, data_dir).game_logs(), places=places
    )


def stat_percentile_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the percentile ranks of each player's season averages across all players."""
    return seasons.compute_percentile_ranks(DataFolder(spark, data_dir).game_logs())


def outlier_games(
    spark: SparkSession, data_dir: str, deviations: float = 2.5
) -> DataFrame:
    """Find games in which a player's points are a z-score outlier for their season."""
    return seasons.find_outlier_games(
        DataFolder(spark, data_dir).game_logs(), deviations
    )


def rolling_five_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute five-game rolling averages up to and including each game."""
    return careers.rolling_averages(DataFolder(spark, data_dir).game_logs())


def player_team_stints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each player's team history from their game logs."""
    return careers.team_stints(DataFolder(spark, data_dir).game_logs())


def scoring_streaks(
    spark: SparkSession, data_dir: str, min_points: int = 20
) -> DataFrame:
    """Find each player's longest and current streaks of games scoring at least ``min_points``."""
    return careers.scoring_streaks(DataFolder(spark, data_dir).game_logs(), min_points)


def rest_day_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each player's averages grouped by days of rest before the game."""
    return careers.rest_day_averages(DataFolder(spark, data_dir).game_logs())


def recent_form_movers(
    spark: SparkSession, data_dir: str, since: date = OPENING_DAY, places: int = 25
) -> DataFrame:
    """Find the players whose last-five scoring is furthest above or below their season average."""
    return form.form_movers(
        filter_games_since(DataFolder(spark, data_dir).game_logs(), since), places
    )


def scoring_hit_rates(
    spark: SparkSession, data_dir: str, since: date = OPENING_DAY
) -> DataFrame:
    """Count how often each player reaches 10, 20 and 30 points."""
    return form.hit_rates(
        filter_games_since(DataFolder(spark, data_dir).game_logs(), since)
    )


def pregame_splits(
    spark: SparkSession, data_dir: str, since: date = OPENING_DAY
) -> DataFrame:
    """Compute the four point-in-time scoring averages for each game, using only earlier games."""
    return form.pregame_splits(
        filter_games_since(DataFolder(spark, data_dir).game_logs(), since)
    )


def pregame_split_errors(
    spark: SparkSession, data_dir: str, since: date = OPENING_DAY
) -> DataFrame:
    """Evaluate each of the page's four averages as a predictor of a player's next-game points."""
    return form.split_errors(pregame_splits(spark, data_dir, since))


def next_game_previews(
    spark: SparkSession,
    data_dir: str,
    since: date = OPENING_DAY,
    run_date: date = RUN_DATE,
    league_id: str = MAIN_LEAGUE,
) -> DataFrame:
    """Return each player's next scheduled game with the relevant scoring averages."""
    data = DataFolder(spark, data_dir)
    next_games_df = form.get_next_games(
        filter_listings(data.game_list(), league_id), run_date
    )
    return form.game_previews(
        filter_games_since(data.game_logs(), since), next_games_df
    )


def teammate_absence_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each player's scoring in games a teammate played and games that teammate sat out."""
    return teammates.compute_absence_splits(DataFolder(spark, data_dir).game_logs())


def teammate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the teammate graph."""
    return teammates.find_teammate_components(DataFolder(spark, data_dir).game_logs())
