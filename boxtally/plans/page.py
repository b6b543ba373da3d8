"""Plans that back the stats page, for all players or only the given ``players``."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from boxtally.distributed.groups import look_up
from boxtally.jobs.reports import publish_player_report
from boxtally.operators import averages, display, requests, search
from boxtally.operators import game_log as games
from boxtally.plans.defaults import OPENING_DAY, open_warehouse
from boxtally.sources.data_folder import DataFolder
from boxtally.sources.scratch import stash


def player_search(spark: SparkSession, data_dir: str, term: str = "OR_a") -> DataFrame:
    """Find players by partial name match, labelled with their latest team and position."""
    return search.search_players(DataFolder(spark, data_dir).game_logs(), term)


def player_search_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the matching players for every submitted search term."""
    data = DataFolder(spark, data_dir)
    return search.search_players_batch(data.game_logs(), data.search_terms())


def player_index(
    spark: SparkSession, data_dir: str, collation: str = "UNICODE"
) -> DataFrame:
    """Build a browsable index of all players with their latest label, sorted using ``collation``."""
    return search.build_player_index(DataFolder(spark, data_dir).game_logs(), collation)


def game_log(
    spark: SparkSession,
    data_dir: str,
    since: date = OPENING_DAY,
    players: list[int] | None = None,
    strict: bool = False,
) -> DataFrame:
    """List each player's games with the opponent and decimal minutes, numbered newest first."""
    return games.game_log(
        DataFolder(spark, data_dir).game_logs(), since, players, strict
    )


def game_log_display(
    spark: SparkSession,
    data_dir: str,
    since: date = OPENING_DAY,
    players: list[int] | None = None,
) -> DataFrame:
    """Format the game log for display, with short column headers and the newest game first."""
    return display.format_game_log(game_log(spark, data_dir, since, players))


def season_averages(
    spark: SparkSession,
    data_dir: str,
    since: date = OPENING_DAY,
    players: list[int] | None = None,
) -> DataFrame:
    """Average the twenty measures for each player."""
    return averages.season_averages(_games(spark, data_dir, since, players))


def season_averages_display(
    spark: SparkSession,
    data_dir: str,
    since: date = OPENING_DAY,
    players: list[int] | None = None,
) -> DataFrame:
    """Unpivot the season averages for display, with one labelled row per measure."""
    return display.unpivot_averages(season_averages(spark, data_dir, since, players))


def home_away_averages(
    spark: SparkSession,
    data_dir: str,
    since: date = OPENING_DAY,
    players: list[int] | None = None,
) -> DataFrame:
    """Compute each player's home and away averages."""
    return averages.home_away_averages(_games(spark, data_dir, since, players))


def home_away_display(
    spark: SparkSession,
    data_dir: str,
    since: date = OPENING_DAY,
    players: list[int] | None = None,
) -> DataFrame:
    """Format the home and away averages for display, with one labelled column per measure."""
    return display.label_columns(home_away_averages(spark, data_dir, since, players))


def last_five_averages(
    spark: SparkSession,
    data_dir: str,
    since: date = OPENING_DAY,
    players: list[int] | None = None,
) -> DataFrame:
    """Compute each player's averages over their five most recent games."""
    return averages.last_games_averages(_games(spark, data_dir, since, players))


def opponent_averages(
    spark: SparkSession,
    data_dir: str,
    since: date = OPENING_DAY,
    opponent: str | None = None,
    players: list[int] | None = None,
) -> DataFrame:
    """Compute each player's averages by opponent, optionally filtered to a single ``opponent``."""
    return averages.opponent_averages(
        _read_games_with_opponent(spark, data_dir, since, players), opponent
    )


def opponent_choices(
    spark: SparkSession,
    data_dir: str,
    since: date = OPENING_DAY,
    players: list[int] | None = None,
) -> DataFrame:
    """List the page's opponent filter options for each player, in display order."""
    return games.opponent_choices(
        _read_games_with_opponent(spark, data_dir, since, players)
    )


def player_report(
    spark: SparkSession,
    data_dir: str,
    since: date = OPENING_DAY,
    warehouse: str | None = None,
) -> DataFrame:
    """Publish the season, home/away, last-five and opponent averages as one labelled table."""
    logs_df = DataFolder(spark, data_dir).game_logs()
    return publish_player_report(open_warehouse(spark, warehouse), logs_df, since)


def search_to_report(
    spark: SparkSession, data_dir: str, since: date = OPENING_DAY
) -> DataFrame:
    """Build each search's default report, using its first match and that player's first opponent."""
    data = DataFolder(spark, data_dir)
    first_matches_df = stash(
        search.get_first_matches(data.game_logs(), data.search_terms())
    )
    all_games_df = _games(spark, data_dir, since)
    splits_df = averages.split_averages(
        games.filter_by_players(all_games_df, first_matches_df), all_games_df
    )
    report_df = averages.pivot_splits(display.unpivot_averages(splits_df))
    return look_up(first_matches_df, report_df, games.PLAYER_KEY, "inner")


def request_averages(
    spark: SparkSession, data_dir: str, since: date = OPENING_DAY
) -> DataFrame:
    """Compute averages for each page request, filtered by its player, start date and opponent."""
    data = DataFolder(spark, data_dir)
    return requests.request_averages(data.game_logs(), data.stat_requests(), since)


def request_last_games(
    spark: SparkSession, data_dir: str, since: date = OPENING_DAY
) -> DataFrame:
    """List the five most recent games matching each page request."""
    data = DataFolder(spark, data_dir)
    return requests.request_last_games(data.game_logs(), data.stat_requests(), since)


def player_pages(
    spark: SparkSession, data_dir: str, since: date = OPENING_DAY
) -> DataFrame:
    """Compute all splits for each page request: season, home, away, last five and one opponent."""
    data = DataFolder(spark, data_dir)
    return requests.request_pages(data.game_logs(), data.stat_requests(), since)


def _games(
    spark: SparkSession, data_dir: str, since: date, players: list[int] | None = None
) -> DataFrame:
    all_games_df = games.filter_games_since(
        DataFolder(spark, data_dir).game_logs(), since
    )
    return games.filter_by_players(all_games_df, players)


def _read_games_with_opponent(
    spark: SparkSession, data_dir: str, since: date, players: list[int] | None
) -> DataFrame:
    all_games_df = _games(spark, data_dir, since)
    return games.with_opponent(
        games.filter_by_players(all_games_df, players), all_games_df
    )
