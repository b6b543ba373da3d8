"""Process a batch of page requests, each with its own player, start date and opponent.

A popular player has many requests and many games, so joining the two directly would explode the
row count. Results are computed once per distinct query and joined back to the requests.
"""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boxtally.distributed.groups import top_n_per_group, filter_by_keys, look_up
from boxtally.functions.arrays import count_up_to
from boxtally.functions.expression import aliased_columns
from boxtally.functions.measures import decimal_minutes
from boxtally.functions.sides import at_home
from boxtally.operators.averages import TOTALS, totals_to_means, measure_totals
from boxtally.operators.display import format_game_log, label_columns
from boxtally.operators.game_log import (
    GAME_ORDER,
    NEWEST_FIRST,
    PLAYER_KEY,
    RECENT_GAMES,
    RECENT_SPLIT,
    game_log,
    filter_games_since,
    get_last_games,
    opponent_choices,
    with_opponent,
)
from boxtally.schema import STORED_MEASURES
from boxtally.sources.scratch import stash

# A request's scope is its player and opponent. A null ``versus`` means all opponents.
SCOPE_KEY = ["person_id", "versus"]

_PAGE_COLUMNS = [
    *PLAYER_KEY,
    *GAME_ORDER,
    *("team_id", "home_team_id", "opponent_tricode", "minutes"),
    *STORED_MEASURES,
]


@dataclass(frozen=True)
class PlayerPage:
    """Data for one player's page: game log, averages by split and selectable opponents."""

    log: DataFrame
    averages: DataFrame
    opponents: DataFrame


def request_averages(
    logs: DataFrame, requests: DataFrame, default_since: date
) -> DataFrame:
    """Compute the twenty stat averages for each request that matches at least one game."""
    normalised_requests = _normalise_requests(requests, default_since)
    return _compute_scope_averages(
        _explode_scopes(_get_requested_games(logs, normalised_requests)),
        normalised_requests,
        SCOPE_KEY,
    ).drop("versus", "since")


def request_last_games(
    logs: DataFrame,
    requests: DataFrame,
    default_since: date,
    num_games: int = RECENT_GAMES,
) -> DataFrame:
    """Return each request's latest games. A start date can only truncate its scope's top N."""
    normalised_requests = _normalise_requests(requests, default_since)
    scoped_games = filter_by_keys(
        _explode_scopes(_get_requested_games(logs, normalised_requests)),
        normalised_requests,
        SCOPE_KEY,
    )
    latest_games = top_n_per_group(
        scoped_games, SCOPE_KEY, NEWEST_FIRST, num_games, place="game_number"
    )
    return (
        look_up(normalised_requests, latest_games, SCOPE_KEY, "inner")
        .filter("game_date >= since")
        .selectExpr(
            "request_id",
            "game_number",
            "person_id",
            "game_id",
            "game_date",
            "opponent_tricode AS opponent",
            f"{decimal_minutes.sql()} AS minutes_pg",
            "points",
            "rebounds_total",
            "assists",
        )
    )


def request_pages(
    logs: DataFrame, requests: DataFrame, default_since: date
) -> DataFrame:
    """Compute each request's averages for every non-empty split.

    The splits are ``season``, ``home``, ``away``, ``last_5`` and ``opponent``. Only the last is
    filtered to the request's opponent, which defaults to the alphabetically first opponent faced.
    """
    normalised_requests = _normalise_requests(requests, default_since)
    return _compute_split_averages(
        stash(_get_requested_games(logs, normalised_requests).select(_PAGE_COLUMNS)),
        normalised_requests,
    )


def player_page(
    logs: DataFrame, player_id: int, since: date, opponent: str | None = None
) -> PlayerPage:
    """Build one player's page. Other players' rows are read only to look up team tricodes."""
    player_log = stash(game_log(logs, since, [player_id]))
    request = logs.sparkSession.range(1, numPartitions=1).select(
        F.col("id").alias("request_id"),
        F.lit(player_id).cast("long").alias("person_id"),
        F.lit(opponent).cast("string").alias("versus"),
        F.lit(since).alias("since"),
    )
    averages = _compute_split_averages(player_log.select(_PAGE_COLUMNS), request).drop(
        "request_id"
    )
    opponents = opponent_choices(player_log).orderBy("sort_position")
    return PlayerPage(format_game_log(player_log), label_columns(averages), opponents)


def _normalise_requests(requests: DataFrame, default_since: date) -> DataFrame:
    since = F.coalesce("since_date", F.lit(default_since)).alias("since")
    versus = F.col("opponent_tricode").alias("versus")
    valid_requests = requests.filter("person_id IS NOT NULL")
    return stash(
        valid_requests.select("request_id", "person_id", versus, since).distinct()
    )


def _get_requested_games(logs: DataFrame, requests: DataFrame) -> DataFrame:
    """Return candidate games with their opponent, reading nothing before the earliest start date."""
    pruned_logs = filter_games_since(logs, requests.agg(F.min("since")).first()[0])
    earliest_dates = requests.groupBy(PLAYER_KEY).agg(
        *aliased_columns(earliest="min(since)")
    )
    games = look_up(pruned_logs, earliest_dates, PLAYER_KEY, "inner").filter(
        "game_date >= earliest"
    )
    return with_opponent(games, pruned_logs)


def _explode_scopes(games: DataFrame) -> DataFrame:
    """Emit each game once for the all-opponents scope and once for its own opponent, if known."""
    return games.selectExpr(
        "*", "explode(array_distinct(array(NULL, opponent_tricode))) AS versus"
    )


def _compute_scope_averages(
    games: DataFrame, requests: DataFrame, scope_key: list[str]
) -> DataFrame:
    """Join each request to the averages of its scope's games on or after its start date.

    A scope's games are bucketed by its requested start dates, giving at most one bucket per day.
    Each game is aggregated into one bucket, and a reverse cumulative sum over the buckets gives
    the totals for each start date.
    """
    start_dates = requests.groupBy(scope_key).agg(
        *aliased_columns(starts="sort_array(collect_set(since))")
    )
    bucket_start_sql = f"get(starts, {count_up_to.sql('starts', 'game_date')} - 1)"
    bucketed_games = (
        look_up(games, start_dates, scope_key, "inner")
        .filter("game_date >= starts[0]")
        .withColumn("since", F.expr(bucket_start_sql))
    )
    query_key = [*scope_key, "since"]
    distinct_queries = requests.select(query_key).distinct()
    bucket_totals = look_up(
        distinct_queries, measure_totals(bucketed_games, query_key), query_key
    )
    window_spec = f"PARTITION BY {', '.join(scope_key)} ORDER BY since DESC ROWS UNBOUNDED PRECEDING"
    running_totals = bucket_totals.selectExpr(
        *query_key,
        *(f"sum({column}) OVER ({window_spec}) AS {column}" for column in TOTALS),
    )
    return look_up(
        requests,
        totals_to_means(running_totals.filter("games > 0")),
        query_key,
        "inner",
    )


def _compute_split_averages(games: DataFrame, requests: DataFrame) -> DataFrame:
    def explode_splits(
        df: DataFrame, split_exprs: list[str], opponent_column: str
    ) -> DataFrame:
        stack_args = ", ".join(
            [
                *(f"{split}, NULL" for split in split_exprs),
                f"'opponent', {opponent_column}",
            ]
        )
        stacked = df.selectExpr(
            "*", f"stack({len(split_exprs) + 1}, {stack_args}) AS (split, versus)"
        )
        return stacked.filter("split != 'opponent' OR versus IS NOT NULL")

    venue_sql = f"IF({at_home.sql()}, 'home', 'away')"
    recent_games = get_last_games(games).selectExpr(
        "*", f"'{RECENT_SPLIT}' AS split", "NULL AS versus"
    )
    game_splits = explode_splits(
        games, ["'season'", venue_sql], "opponent_tricode"
    ).unionByName(recent_games)
    resolved_requests = stash(_with_chosen_opponent(requests, games))
    request_splits = explode_splits(
        resolved_requests,
        ["'season'", "'home'", "'away'", f"'{RECENT_SPLIT}'"],
        "chosen",
    )
    return _compute_scope_averages(
        game_splits, request_splits, [*SCOPE_KEY, "split"]
    ).selectExpr(
        "request_id",
        "split",
        "person_id",
        "versus AS opponent_tricode",
        "* EXCEPT (request_id, split, person_id, versus, since, chosen)",
    )


def _with_chosen_opponent(requests: DataFrame, games: DataFrame) -> DataFrame:
    """Replace ``versus`` with ``chosen``, filling nulls with a default opponent.

    The default is the alphabetically first tricode faced on or after the start date.
    """
    player_date_key = [*PLAYER_KEY, "since"]
    window_spec = "PARTITION BY person_id ORDER BY since DESC"
    default_opponents = (
        games.selectExpr(*PLAYER_KEY, "game_date AS since", "opponent_tricode")
        .unionByName(requests.select(player_date_key), allowMissingColumns=True)
        .groupBy(player_date_key)
        .agg(*aliased_columns(least="min(opponent_tricode)"))
        .select(
            *player_date_key, *aliased_columns(least=f"min(least) OVER ({window_spec})")
        )
    )
    chosen_sql = "coalesce(versus, least) AS chosen"
    return look_up(requests, default_opponents, player_date_key).selectExpr(
        "request_id", *player_date_key, chosen_sql
    )
