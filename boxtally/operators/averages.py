"""Averages of the twenty measures for four splits: overall, venue, recent games and opponent.

Each average is the unweighted mean of a player's rows. Games not played contribute any zeros they
contain, nulls are ignored per measure, and percentages are averaged per game, not recomputed.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boxtally.functions.expression import aliased_columns
from boxtally.functions.measures import measure_units, rounded_mean
from boxtally.functions.sides import home_away
from boxtally.operators.game_log import (
    PLAYER_KEY,
    RECENT_GAMES,
    RECENT_SPLIT,
    filter_by_opponent,
    get_last_games,
    with_opponent,
)
from boxtally.schema import MEASURES

TOTALS = [
    "games",
    *(f"{part}_{name}" for name in MEASURES for part in ("total", "count")),
]


def measure_totals(
    games: DataFrame, keys: Sequence[str], **extra_aggs: str
) -> DataFrame:
    """Compute ``TOTALS`` and any SQL aggregates in ``extra_aggs`` for each group.

    Unlike means, these sums and counts are additive across groups.
    """
    units_df = games.selectExpr(
        "*", *(f"{measure_units.sql(m)} AS units_{m}" for m in MEASURES)
    )
    aggs = {"games": "count(*)", **extra_aggs}
    for name in MEASURES:
        aggs[f"total_{name}"] = f"sum(units_{name})"
        aggs[f"count_{name}"] = f"count(units_{name})"
    return units_df.groupBy(*keys).agg(*aliased_columns(**aggs))


def totals_to_means(totals: DataFrame) -> DataFrame:
    """Replace the totals and counts of ``measure_totals`` with rounded means."""
    keep_cols = [
        name for name in totals.columns if name == "games" or name not in TOTALS
    ]
    means = (
        f"{rounded_mean.sql(m, f'total_{m}', f'count_{m}')} AS {m}" for m in MEASURES
    )
    return totals.selectExpr(*keep_cols, *means)


def averages(games: DataFrame, keys: Sequence[str], **extra_aggs: str) -> DataFrame:
    """Compute each group's ``games`` count, rounded means and SQL aggregates in ``extra_aggs``."""
    return totals_to_means(measure_totals(games, keys, **extra_aggs))


def season_averages(games: DataFrame) -> DataFrame:
    """Compute each player's averages over all the given games."""
    return averages(games, PLAYER_KEY)


def home_away_averages(games: DataFrame) -> DataFrame:
    """Compute each player's home and away averages. A split with no games produces no row."""
    return averages(
        games.withColumn("home_away", home_away()), [*PLAYER_KEY, "home_away"]
    )


def last_games_averages(games: DataFrame, num_games: int = RECENT_GAMES) -> DataFrame:
    """Compute each player's averages over their last ``num_games`` games."""
    return averages(get_last_games(games, num_games), PLAYER_KEY)


def opponent_averages(games: DataFrame, opponent: str | None = None) -> DataFrame:
    """Average ``with_opponent`` rows by player and opponent, optionally for one ``opponent``."""
    by_opponent = averages(
        filter_by_opponent(games, opponent), [*PLAYER_KEY, "opponent_tricode"]
    )
    return by_opponent.withColumnRenamed("games", "games_played")


def split_averages(games: DataFrame, logs: DataFrame | None = None) -> DataFrame:
    """Compute all four splits in a single aggregation, keyed by ``split`` and ``split_value``.

    ``logs`` is passed through to ``with_opponent``.
    """
    splits = (
        f"'season', '', 'home_away', {home_away.sql()}, 'opponent', opponent_tricode"
    )
    stacked_df = (
        with_opponent(games, logs)
        .selectExpr(
            "* EXCEPT (opponent_tricode)", f"stack(3, {splits}) AS (split, split_value)"
        )
        .filter("split_value IS NOT NULL")
    )
    recent_df = get_last_games(games).select(
        "*", *aliased_columns(split=f"'{RECENT_SPLIT}'", split_value="''")
    )
    return averages(
        stacked_df.unionByName(recent_df), [*PLAYER_KEY, "split", "split_value"]
    )


def pivot_splits(splits: DataFrame) -> DataFrame:
    """Pivot labelled ``split_averages`` to one row per player and stat, with a column per split.

    Only the player's alphabetically first opponent is included, as the stats page preselects it.
    """
    split_filters = {
        "season_avg": "split = 'season'",
        "home_avg": "split = 'home_away' AND split_value = 'Home'",
        "away_avg": "split = 'home_away' AND split_value = 'Away'",
        "last_five_avg": f"split = '{RECENT_SPLIT}'",
    }
    first_opponent = (
        "min(struct(split_value, games, avg)) FILTER (WHERE split = 'opponent')"
    )
    return (
        splits.groupBy("person_id", "stat")
        .agg(
            F.expr(first_opponent).alias("opponent"),
            *aliased_columns(
                **{
                    name: f"max(avg) FILTER (WHERE {cond})"
                    for name, cond in split_filters.items()
                }
            ),
        )
        .selectExpr(
            "person_id",
            "opponent.split_value AS opponent_tricode",
            "coalesce(opponent.games, 0) AS opponent_games",
            "stat",
            *split_filters,
            "opponent.avg AS opponent_avg",
        )
    )
