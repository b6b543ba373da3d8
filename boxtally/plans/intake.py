"""Plans that inspect raw and staged data before it is loaded."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from boxtally.jobs.loads import Run
from boxtally.operators import (
    assembly,
    audits,
    responses,
    schedule,
    source_health,
    validation,
)
from boxtally.plans.defaults import RUN, RUN_DATE, open_warehouse
from boxtally.sources.data_folder import DataFolder
from boxtally.sources.scratch import stash


def games_to_fetch(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RUN_DATE,
    league_id: str | None = None,
    season: str | None = None,
    start: date | None = None,
    file_format: str = "parquet",
) -> DataFrame:
    """List the finished games and their dates from a Parquet, JSON Lines or CSV game list."""
    game_list = DataFolder(spark, data_dir, file_format).game_list()
    return schedule.get_games_to_fetch(game_list, run_date, league_id, season, start)


def pending_games(spark: SparkSession, data_dir: str, run: Run = RUN) -> DataFrame:
    """List the games that the next incremental load would fetch, with their listed dates."""
    data = DataFolder(spark, data_dir)
    start = audits.next_start_date(data.game_logs(missing_ok=True))
    return schedule.collect_game_dates(run.finished_games(data.game_list(), start))


def box_score_player_rows(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Flatten readable responses into typed player rows and quarantine the unreadable ones."""
    raw_responses = responses.deduplicate_fetches(
        DataFolder(spark, data_dir).box_scores()
    )
    exploded = stash(
        responses.explode_responses(responses.parse_responses(raw_responses))
    )
    open_warehouse(spark, warehouse).publish(
        "unreadable", responses.get_unreadable_responses(exploded)
    )
    return responses.get_player_rows(exploded)


def box_score_errors(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Publish failed and incomplete fetches, each with the next complete fetch of its game."""
    problems = source_health.find_response_problems(
        DataFolder(spark, data_dir).box_scores()
    )
    return (
        open_warehouse(spark, warehouse)
        .publish("box_score_errors", problems)
        .drop("payload")
    )


def box_score_field_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report schema drift: each player field spelling the source sends and when it was seen."""
    return source_health.detect_field_drift(DataFolder(spark, data_dir).box_scores())


def clean_staged_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staged stat lines that pass row-level validation, cast to the target types."""
    return validation.get_valid_rows(
        validation.validate_staged_rows(DataFolder(spark, data_dir).staged_rows())
    )


def load_violations(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Publish all key, length and schema violations in the staged rows."""
    data = DataFolder(spark, data_dir)
    violations = validation.find_load_violations(data.staged_rows(), data.game_logs())
    return open_warehouse(spark, warehouse).publish("load_violations", violations)


def batch_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each staged batch as accepted, rejected or empty."""
    data = DataFolder(spark, data_dir)
    return validation.classify_batches(data.staged_rows(), data.game_logs())


def ingest_stage_counts(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Count the records that would remain after each load stage, per league and season."""
    data = DataFolder(spark, data_dir)
    games = schedule.filter_games_by_date(data.game_list(), before=run_date)
    stat_lines = assembly.gather_lines(games, data.box_scores())
    return assembly.stage_counts(data.game_list(), games, stat_lines)


def box_score_violations(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """List the player row violations that would cause a league and season's load to be rejected."""
    data = DataFolder(spark, data_dir)
    games = schedule.filter_games_by_date(data.game_list(), before=run_date)
    stat_lines = stash(assembly.gather_lines(games, data.box_scores()))
    return assembly.violations(stat_lines.filter("is_valid"))
