"""Build player game logs, deriving the opponent since the stored table does not include it."""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boxtally.distributed.groups import top_n_per_group, filter_by_keys, look_up
from boxtally.distributed.ordered import OrderedGroups
from boxtally.functions.expression import aliased_columns
from boxtally.functions.measures import decimal_minutes, played
from boxtally.functions.sides import at_home, opponent_id
from boxtally.schema import STORED_MEASURES
from boxtally.sources.scratch import stash

PLAYER_KEY = ["person_id"]
GAME_ORDER = ["game_date", "game_id"]
NEWEST_FIRST = "game_date DESC, game_id DESC"
RECENT_GAMES = 5
RECENT_SPLIT = f"last_{RECENT_GAMES}"


def filter_games_since(logs: DataFrame, since: date | None = None) -> DataFrame:
    """Keep rows with a non-null game date, on or after ``since`` if given."""
    return logs.filter(
        F.col("game_date") >= since if since else "game_date IS NOT NULL"
    )


def filter_played_games(logs: DataFrame) -> DataFrame:
    """Keep rows with a non-null game date in which the player had playing time."""
    return filter_games_since(logs).filter(played())


def filter_by_players(
    games: DataFrame, players: DataFrame | Iterable[int] | None
) -> DataFrame:
    """Filter by player IDs or a DataFrame of ``person_id`` values; ``None`` keeps all players."""
    if players is None:
        return games
    if isinstance(players, DataFrame):
        return filter_by_keys(games, players, PLAYER_KEY)
    return games.filter(F.col("person_id").isin(list(players)))


def team_codes(logs: DataFrame) -> DataFrame:
    """Return each team's home and away tricodes per game date."""
    appearances = logs.selectExpr(
        "game_date",
        "team_id",
        "IF(team_id = home_team_id, team_tricode, NULL) AS home_code",
        "IF(team_id = away_team_id, team_tricode, NULL) AS away_code",
    )
    # max() on strings needs a sort aggregate, so shrink its input with a hash-based distinct first.
    return (
        appearances.filter("team_id IS NOT NULL")
        .distinct()
        .groupBy("game_date", "team_id")
        .agg(*aliased_columns(home_code="max(home_code)", away_code="max(away_code)"))
    )


def with_opponent(games: DataFrame, logs: DataFrame | None = None) -> DataFrame:
    """Add ``opponent_tricode`` from the opposing team's rows, or null if those are missing.

    If ``games`` covers a subset of players, pass all players' rows for the same dates as ``logs``.
    """
    opponent_codes = team_codes(games if logs is None else logs).withColumnRenamed(
        "team_id", "_opponent"
    )
    return (
        look_up(
            games.withColumn("_opponent", opponent_id()),
            opponent_codes,
            ["game_date", "_opponent"],
        )
        .withColumn(
            "opponent_tricode", F.expr(f"IF({at_home.sql()}, away_code, home_code)")
        )
        .drop("_opponent", "home_code", "away_code")
    )


def filter_by_opponent(games: DataFrame, opponent: str | None = None) -> DataFrame:
    """Filter ``with_opponent`` output to one opponent, or to any non-null opponent by default."""
    tricode = F.col("opponent_tricode")
    return games.filter(
        tricode.isNotNull() if opponent is None else tricode == opponent
    )


def get_last_games(games: DataFrame, num_games: int = RECENT_GAMES) -> DataFrame:
    """Return each player's latest ``num_games`` games, including those they did not play in."""
    return top_n_per_group(games, PLAYER_KEY, NEWEST_FIRST, num_games)


def game_log(
    logs: DataFrame,
    since: date | None = None,
    players: DataFrame | Iterable[int] | None = None,
    strict: bool = False,
) -> DataFrame:
    """Return each player's games with opponent and decimal minutes, numbered newest first.

    With ``strict``, malformed minutes fail the job instead of being treated as missing.
    """
    all_player_games = filter_games_since(logs, since)
    games = filter_by_players(all_player_games, players)
    ordered_games = OrderedGroups.of(games, PLAYER_KEY, GAME_ORDER, descending=True)
    return with_opponent(
        ordered_games.numbered("game_number").rows(), all_player_games
    ).selectExpr(
        "person_id",
        "game_id",
        "int(game_number) AS game_number",
        "game_date",
        "team_tricode AS team",
        "opponent_tricode",
        "team_id",
        "home_team_id",
        "minutes",
        *STORED_MEASURES,
        f"{decimal_minutes.sql(strict=strict)} AS minutes_pg",
    )


def opponent_choices(games: DataFrame) -> DataFrame:
    """List each player's distinct opponents in ``with_opponent`` output, numbered alphabetically."""
    opponents = stash(
        filter_by_opponent(games).select("person_id", "opponent_tricode").distinct()
    )
    numbered = OrderedGroups.of(opponents, PLAYER_KEY, ["opponent_tricode"]).numbered(
        "sort_position"
    )
    return numbered.rows().withColumn("sort_position", F.expr("int(sort_position)"))
