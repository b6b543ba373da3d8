"""Team and player ratings adjusted for opponent strength."""

from functools import reduce

from pyspark.sql import DataFrame

from boxtally.distributed.groups import broadcast_if_small, look_up
from boxtally.distributed.ridge import solve_ridge
from boxtally.functions.dates import month_of, season_label, season_year
from boxtally.functions.expression import aliased_columns
from boxtally.functions.measures import played
from boxtally.functions.sides import opponent_id
from boxtally.schema import BIGINT, DOUBLE, TEXT, struct
from boxtally.sources.landing import no_rows
from boxtally.sources.scratch import stash

AVERAGE_STRENGTH = 100
ELO_START = 1500
ELO_SCALE = 400
ELO_RATINGS_SCHEMA = struct(
    team_id=BIGINT, game_month=TEXT, games=BIGINT, rating=DOUBLE
)


def strength_ratings(results: DataFrame, prior_games: int = 10) -> DataFrame:
    """Rate each team per season as its mean margin plus the mean rating of its opponents.

    Ratings are regularized with ``prior_games`` virtual draws against an average team, which
    stabilizes them for teams with few games. Results are within 0.05% of the exact solution.
    """
    matchups = results.groupBy(
        season_year().alias("year"), "team_id", "opponent_id"
    ).agg(*aliased_columns(weight="count(*)", target="sum(margin)"))
    edges = matchups.selectExpr(
        "struct(year, team_id) AS node",
        "struct(year, opponent_id AS team_id) AS neighbour",
        "weight",
        "target",
    )
    # A season's exact ratings average 100. Centring preserves this and at most doubles the error.
    tolerance = f"greatest(2.5e-4 * abs({AVERAGE_STRENGTH} + value), 1e-9)"
    solution = solve_ridge(edges, prior_games, tolerance).select(
        "node.*", "weight", "value"
    )
    season_means = solution.groupBy("year").agg(*aliased_columns(drift="avg(value)"))
    return look_up(solution, season_means, ["year"]).selectExpr(
        f"{season_label.sql('year')} AS season",
        "team_id",
        "weight AS games",
        f"{AVERAGE_STRENGTH} + value - drift AS rating",
    )


def adjusted_points(logs: DataFrame, penalty: float = 10) -> DataFrame:
    """Compute each player's scoring average adjusted to an average defence, to within 0.25%.

    Points are modelled as the overall mean, plus the player's ability, minus the opponent's
    defence. The ridge ``penalty`` shrinks both effects towards zero.
    """
    matchups = stash(
        logs.filter(played())
        .select("person_id", opponent_id().alias("opponent_id"), "points")
        .filter("points IS NOT NULL AND opponent_id IS NOT NULL")
        .groupBy("person_id", "opponent_id")
        .agg(*aliased_columns(weight="count(*)", points="sum(points)"))
    )
    (overall_mean,) = matchups.selectExpr(
        "coalesce(sum(points) / sum(weight), 0)"
    ).first()
    mean_sql = f"{overall_mean!r}D"
    player = "named_struct('is_player', true, 'id', person_id)"
    defence = "named_struct('is_player', false, 'id', opponent_id)"
    residual = f"(points - {mean_sql} * weight)"
    edges_sql = (
        f"stack(2, {player}, {defence}, {residual}, {defence}, {player}, -{residual})"
    )
    edges = matchups.selectExpr(f"{edges_sql} AS (node, neighbour, target)", "weight")
    tolerance = (
        f"IF(node.is_player, greatest(2.5e-3 * abs({mean_sql} + value), 1e-9), NULL)"
    )
    total_points = f"bigint(rint(target + {mean_sql} * weight))"
    return (
        solve_ridge(edges, penalty, tolerance)
        .filter("node.is_player")
        .selectExpr(
            "node.id AS person_id",
            "weight AS games",
            f"{total_points} / weight AS avg_points",
            f"{mean_sql} + value AS adjusted_points",
        )
    )


def elo_ratings(results: DataFrame, monthly_k_factor: float = 100) -> DataFrame:
    """Compute each team's Elo rating at the end of every month in which it played.

    All games in a month use the ratings from the start of that month, so only the months need to
    run sequentially. Each is a single distributed step over its own partition of the matchups.
    """
    matchups = stash(
        results.groupBy(month_of().alias("game_month"), "team_id", "opponent_id").agg(
            *aliased_columns(games="count(*)", score="sum((sign(margin) + 1) / 2)")
        ),
        "game_month",
    )
    months, num_teams = matchups.agg(
        *aliased_columns(
            months="sort_array(collect_set(game_month))",
            teams="count(DISTINCT team_id)",
        )
    ).first()
    history = [no_rows(results.sparkSession, ELO_RATINGS_SCHEMA)]
    for month in months:
        history.append(
            stash(
                _update_elo_ratings(
                    history[-1], num_teams, matchups, month, monthly_k_factor
                )
            )
        )
    return reduce(DataFrame.union, history).filter("games > 0")


def _update_elo_ratings(
    ratings: DataFrame, num_teams: int, matchups: DataFrame, month: str, k_factor: float
) -> DataFrame:
    """Apply one month's matchups to the ratings. Teams with no games keep their rating."""
    rating_lookup = broadcast_if_small(
        ratings.selectExpr("team_id", "rating"), num_teams
    )
    with_ratings = (
        matchups.filter(f"game_month = '{month}'")
        .join(rating_lookup.toDF("opponent_id", "opposing"), "opponent_id", "left")
        .join(rating_lookup, "team_id", "left")
    )
    rating_diff = f"coalesce(opposing, {ELO_START}) - coalesce(rating, {ELO_START})"
    residual = (
        f"score - games / (1 + pow(10, ({rating_diff}) / {ELO_SCALE})) AS surprise"
    )
    rating_change = f"{float(k_factor)}D * sum(surprise) / greatest(sum(games), 1)"
    return (
        with_ratings.selectExpr("team_id", "rating", "games", residual)
        .union(ratings.selectExpr("team_id", "rating", "0L", "0D"))
        .groupBy("team_id")
        .agg(
            *aliased_columns(
                game_month=f"'{month}'",
                games="sum(games)",
                rating=f"coalesce(max(rating), {ELO_START}) + {rating_change}",
            )
        )
    )
