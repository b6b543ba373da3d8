"""Rating, forecasting and playing style plans. Evaluation metrics are published and logged."""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from boxtally.models import forecasts, ratings, styles
from boxtally.operators.teams import compute_game_results
from boxtally.plans.defaults import open_warehouse
from boxtally.sources.data_folder import DataFolder

log = logging.getLogger(__name__)

CUTOFF = date(2026, 1, 1)


def team_strength_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rate teams by point margin, adjusted for opponent strength."""
    return ratings.strength_ratings(
        compute_game_results(DataFolder(spark, data_dir).game_logs())
    )


def team_elo_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly Elo ratings for each team."""
    return ratings.elo_ratings(
        compute_game_results(DataFolder(spark, data_dir).game_logs())
    )


def opponent_adjusted_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adjust each player's scoring average for opponent defensive strength."""
    return ratings.adjusted_points(DataFolder(spark, data_dir).game_logs())


def points_forecast(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = CUTOFF,
    warehouse: str | None = None,
) -> DataFrame:
    """Predict each player's points for games on or after ``cutoff``."""
    forecast = forecasts.forecast_points(
        DataFolder(spark, data_dir).game_logs(), cutoff
    )
    _publish_model_summary("points_forecast_errors", forecast.errors, warehouse)
    return forecast.predictions


def game_winner_forecast(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = CUTOFF,
    warehouse: str | None = None,
) -> DataFrame:
    """Predict the home team's win probability for games on or after ``cutoff``."""
    results_df = compute_game_results(DataFolder(spark, data_dir).game_logs())
    forecast = forecasts.forecast_winners(results_df, cutoff)
    _publish_model_summary("winner_forecast_errors", forecast.errors, warehouse)
    return forecast.predictions


def similar_players(spark: SparkSession, data_dir: str, count: int = 5) -> DataFrame:
    """Find the ``count`` most statistically similar players for each regular player."""
    return styles.find_similar_players(DataFolder(spark, data_dir).game_logs(), count)


def player_archetypes(
    spark: SparkSession, data_dir: str, count: int = 6, warehouse: str | None = None
) -> DataFrame:
    """Cluster regular players by playing style."""
    result = styles.cluster_archetypes(DataFolder(spark, data_dir).game_logs(), count)
    _publish_model_summary("archetype_profiles", result.summary, warehouse)
    return result.players


def position_inference(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Infer each regular player's position from their stats, as bench players have none listed."""
    result = styles.infer_positions(DataFolder(spark, data_dir).game_logs())
    _publish_model_summary("position_accuracy", result.summary, warehouse)
    return result.players


def _publish_model_summary(
    name: str, summary_df: DataFrame, warehouse: str | None
) -> None:
    """Publish and log a model summary. It is safe to collect: one row, or one per archetype."""
    for row in (
        open_warehouse(summary_df.sparkSession, warehouse)
        .publish(name, summary_df)
        .collect()
    ):
        log.info("%s: %s", name, row.asDict())
