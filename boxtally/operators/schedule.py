"""Derive the games to fetch and their dates from the game list."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boxtally.distributed.groups import look_up
from boxtally.functions.conversions import to_day
from boxtally.functions.expression import aliased_columns
from boxtally.operators.cleaning import filter_valid_games
from boxtally.schema import LEAGUE_SEASON_KEY


def filter_listings(
    game_list: DataFrame, league_id: str | None = None, season: str | None = None
) -> DataFrame:
    """Filter listings by league and season; ``None`` skips the corresponding filter."""
    for column, value in zip(LEAGUE_SEASON_KEY, (league_id, season)):
        if value is not None:
            game_list = game_list.filter(F.col(column) == value)
    return game_list


def filter_games_by_date(
    listings: DataFrame, start: date | None = None, before: date | None = None
) -> DataFrame:
    """Keep listings with a valid date from ``start`` (inclusive) to ``before`` (exclusive).

    A load passes its run date as ``before``, since that day's games may still be in progress.
    ``game_date`` is cast to a date.
    """
    games = listings.withColumn("game_date", to_day("game_date")).filter(
        "game_date IS NOT NULL"
    )
    if start:
        games = games.filter(F.col("game_date") >= start)
    if before:
        games = games.filter(F.col("game_date") < before)
    return games


def get_distinct_game_ids(
    games: DataFrame, group_columns: Sequence[str] = ()
) -> DataFrame:
    """Return valid game IDs, deduplicated because each game is listed once per team."""
    return filter_valid_games(games).select(*group_columns, "game_id").distinct()


def collect_game_dates(
    games: DataFrame, group_columns: Sequence[str] = ()
) -> DataFrame:
    """Collect each game's distinct listed dates into ``dates``. There is normally only one."""
    dates_agg = aliased_columns(dates="sort_array(collect_set(game_date))")
    return filter_valid_games(games).groupBy(*group_columns, "game_id").agg(*dates_agg)


def attach_game_date(
    df: DataFrame, games: DataFrame, group_columns: Sequence[str] = ()
) -> DataFrame:
    """Add each row's ``game_date`` from the game list, or null if the game is not listed.

    A game with conflicting dates has its rows duplicated per date, so validation rejects it rather
    than an arbitrary date being used. ``is_copy`` flags the extra rows.
    """
    return (
        look_up(
            df, collect_game_dates(games, group_columns), [*group_columns, "game_id"]
        )
        .selectExpr(
            "* EXCEPT (dates)", "posexplode_outer(dates) AS (nth_date, game_date)"
        )
        .selectExpr("* EXCEPT (nth_date)", "coalesce(nth_date, 0) > 0 AS is_copy")
    )


def get_games_to_fetch(
    game_list: DataFrame,
    run_date: date | None = None,
    league_id: str | None = None,
    season: str | None = None,
    start: date | None = None,
) -> DataFrame:
    """Return finished games with their dates, listing counts and distinct date counts."""
    games = filter_games_by_date(
        filter_listings(game_list, league_id, season), start, run_date
    )
    return (
        filter_valid_games(games)
        .groupBy(*LEAGUE_SEASON_KEY, "game_id", "game_date")
        .agg(*aliased_columns(listings="count(*)"))
        .selectExpr(
            "*", "count(*) OVER (PARTITION BY league_id, season, game_id) AS dates"
        )
    )
