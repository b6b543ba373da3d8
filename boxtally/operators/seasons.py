"""Season-level aggregations: totals, leaders, percentile ranks and outlier games."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boxtally.distributed.groups import top_n_per_group, look_up
from boxtally.distributed.ranks import with_rank_counts
from boxtally.functions.dates import season_label, season_year
from boxtally.functions.expression import aliased_columns
from boxtally.functions.measures import seconds_played
from boxtally.operators.game_log import filter_games_since, filter_played_games
from boxtally.schema import SHOT_KINDS

MAIN_STATS = ("points", "rebounds_total", "assists")
LEADER_STATS = (*MAIN_STATS, "steals", "blocks", "three_pointers_made")


def aggregate_by_player_season(logs: DataFrame, **aggregates: str) -> DataFrame:
    """Apply SQL aggregates per player and season, excluding rows with a null game date."""
    return (
        filter_games_since(logs)
        .groupBy("person_id", season_year().alias("season"))
        .agg(*aliased_columns(**aggregates))
        .withColumn("season", season_label("season"))
    )


def compute_season_totals(logs: DataFrame) -> DataFrame:
    """Compute each player's season totals, recalculating percentages from makes and attempts."""
    return aggregate_by_player_season(
        logs.withColumn("seconds", seconds_played()),
        games="count(*)",
        games_played="count_if(seconds > 0)",
        total_minutes="coalesce(sum(seconds), 0) / 60",
        **{stat: f"coalesce(sum({stat}), 0)" for stat in MAIN_STATS},
        best_points="max(points)",
        **{
            f"{shot_kind}_percentage": _shooting_percentage_sql(shot_kind)
            for shot_kind in SHOT_KINDS
        },
    )


def compute_stat_means(logs: DataFrame, stats: Sequence[str]) -> DataFrame:
    """Compute ``games`` and ``average`` per season, stat and player, excluding null values."""
    wide_stats = aggregate_by_player_season(
        logs,
        **{f"count_{stat}": f"count({stat})" for stat in stats},
        **{f"mean_{stat}": f"avg({stat})" for stat in stats},
    )
    stack_args = ", ".join(
        f"'{stat}', person_id, count_{stat}, mean_{stat}" for stat in stats
    )
    unpivot_sql = (
        f"stack({len(stats)}, {stack_args}) AS (stat, person_id, games, average)"
    )
    return wide_stats.selectExpr("season", unpivot_sql).filter("games > 0")


def rank_stat_leaders(
    logs: DataFrame,
    stats: Sequence[str] = LEADER_STATS,
    places: int = 10,
    min_games: int = 5,
) -> DataFrame:
    """Rank the top players by average per season and stat. Ties go to the one with more games."""
    qualified = compute_stat_means(logs, stats).filter(F.col("games") >= min_games)
    order_by = "average DESC, games DESC, person_id"
    leaders = top_n_per_group(
        qualified, ["season", "stat"], order_by, places, place="place"
    )
    return leaders.select("season", "stat", "place", "person_id", "games", "average")


def compute_percentile_ranks(
    logs: DataFrame, stats: Sequence[str] = MAIN_STATS
) -> DataFrame:
    """Compute each player's rank and percentile per season and stat. Equal averages share a rank."""
    ranked = with_rank_counts(
        compute_stat_means(logs, stats).drop("games"), ["season", "stat"], "average"
    )
    return ranked.selectExpr(
        "season",
        "stat",
        "person_id",
        "average",
        "1 + group_size - at_most AS place",
        "at_most / group_size AS percentile",
    )


def find_outlier_games(
    logs: DataFrame, z_threshold: float = 2.5, min_games: int = 10
) -> DataFrame:
    """Return played games whose absolute z-score for points exceeds ``z_threshold``.

    Z-scores are computed per player and season. Borderline cases are compared using exact decimal
    arithmetic, so a game exactly at the threshold is not an outlier.
    """
    games_with_points = filter_played_games(logs).filter("points IS NOT NULL")
    games = games_with_points.select(
        "person_id", "game_id", season_year().alias("season"), "points"
    )
    decimal_type = "decimal(38, 0)"
    season_stats = (
        games.groupBy("person_id", "season")
        .agg(
            *aliased_columns(
                n="count(*)",
                total="sum(points)",
                squares="sum(CAST(bigint(points) * points AS decimal(19, 0)))",
            )
        )
        .filter(F.col("n") >= min_games)
        .selectExpr(
            "* EXCEPT (squares)",
            f"n * squares - CAST(total AS {decimal_type}) * total AS spread",
        )
        .filter("spread > 0")
        .selectExpr(
            "*",
            "total / n AS season_points",
            "sqrt(double(spread) / n / (n - 1)) AS deviation",
        )
    )
    numerator, denominator = float(z_threshold).as_integer_ratio()
    scaled_diff_sql = (
        f"try_multiply(CAST(n AS {decimal_type}) * points - total, {denominator})"
    )
    exact_check_sql = (
        f"try_multiply(try_multiply({scaled_diff_sql}, {scaled_diff_sql}), n - 1)"
        f" > try_multiply(try_multiply(spread, n), {numerator**2}BD)"
    )
    margin_sql = f"abs(z_score) - {float(z_threshold)}D"
    return (
        look_up(games, season_stats, ["person_id", "season"], "inner")
        .withColumn("z_score", F.expr("try_divide(points - season_points, deviation)"))
        .filter(
            f"coalesce(IF(abs({margin_sql}) < 1e-6, {exact_check_sql}, NULL), {margin_sql} > 0)"
        )
        .withColumn("season", season_label("season"))
        .drop("n", "total", "spread")
    )


def _shooting_percentage_sql(shot_kind: str) -> str:
    made_sql = f"sum({shot_kind}_made) FILTER (WHERE {shot_kind}_attempted IS NOT NULL)"
    attempted_sql = (
        f"sum({shot_kind}_attempted) FILTER (WHERE {shot_kind}_made IS NOT NULL)"
    )
    return f"IF({attempted_sql} > 0, {made_sql} / {attempted_sql}, NULL)"
