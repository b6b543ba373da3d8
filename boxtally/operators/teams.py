"""Team results, aggregated from player rows because loads drop the team totals."""

from pyspark.sql import DataFrame

from boxtally.distributed.groups import top_n_per_group
from boxtally.distributed.ordered import OrderedGroups
from boxtally.distributed.ranks import with_rank_counts
from boxtally.functions.dates import season_label, season_of, season_year
from boxtally.functions.expression import aliased_columns
from boxtally.functions.measures import scaled_back, scaled_down
from boxtally.functions.sides import at_home, home_away, opponent_id
from boxtally.operators.game_log import filter_games_since
from boxtally.operators.seasons import MAIN_STATS
from boxtally.schema import MEASURES
from boxtally.sources.scratch import stash

TEAM_GAME_KEY = ["game_id", "team_id"]
POSITIONS = ("C", "F", "G")
LINEUP_SIZE = 5
TEAM_STATS = [
    "points",
    "field_goals_made",
    "field_goals_attempted",
    "rebounds_total",
    "assists",
    "turnovers",
]


def aggregate_team_stats(logs: DataFrame) -> DataFrame:
    """Aggregate player rows into totals per game and team."""
    return (
        logs.filter("team_id IS NOT NULL")
        .groupBy(TEAM_GAME_KEY)
        .agg(
            *aliased_columns(
                game_date="max(game_date)",
                home_away=f"IF(bool_or({at_home.sql()}), 'Home', 'Away')",
                players="count(*)",
                **{stat: f"coalesce(sum({stat}), 0)" for stat in TEAM_STATS},
            )
        )
    )


def compute_team_game_totals(logs: DataFrame) -> DataFrame:
    """Return team totals per game, adding opponent ID and points if there are exactly two teams."""
    team_stats = stash(aggregate_team_stats(logs))
    opponents = _pair_with_opponent(team_stats).select(
        *TEAM_GAME_KEY, "opponent_id", "opponent_points"
    )
    return team_stats.join(opponents, TEAM_GAME_KEY, "left")


def compute_game_results(logs: DataFrame) -> DataFrame:
    """Return one result row per team for every dated game with exactly two teams."""
    results = _pair_with_opponent(aggregate_team_stats(filter_games_since(logs)))
    return results.selectExpr("*", "points - opponent_points AS margin")


def compute_standings(results: DataFrame) -> DataFrame:
    """Rank teams per season from ``compute_game_results`` by win rate, then point differential."""
    records = results.groupBy(season_of().alias("season"), "team_id").agg(
        *aliased_columns(
            wins="count_if(margin > 0)",
            losses="count_if(margin < 0)",
            draws="count_if(margin = 0)",
            points_for="sum(points)",
            points_against="sum(opponent_points)",
            win_share="count_if(margin > 0) / count(*)",
        )
    )
    sort_key_sql = "struct(0 - win_share AS share, points_against - points_for AS deficit) AS merit"
    with_sort_key = stash(records).selectExpr("*", sort_key_sql)
    standings = OrderedGroups.of(with_sort_key, ["season"], ["merit", "team_id"])
    return standings.numbered("place").rows().drop("merit")


def compute_head_to_head(results: DataFrame) -> DataFrame:
    """Compute each team's record against each opponent from ``compute_game_results`` output."""
    return results.groupBy("team_id", "opponent_id").agg(
        *aliased_columns(
            games="count(*)",
            wins="count_if(margin > 0)",
            losses="count_if(margin < 0)",
            avg_margin="avg(margin)",
            last_date="max(game_date)",
            last_margin="max_by(margin, struct(game_date, game_id))",
        )
    )


def compute_lineup_records(logs: DataFrame) -> DataFrame:
    """Compute each team's record per starting lineup. Starters are rows that have a position."""
    starters = filter_games_since(logs).filter(
        "team_id IS NOT NULL AND trim(position) != ''"
    )
    # Collect at most LINEUP_SIZE + 1 starters, which is enough to detect an oversized lineup.
    lineups = (
        top_n_per_group(starters, TEAM_GAME_KEY, "person_id", LINEUP_SIZE + 1)
        .groupBy(TEAM_GAME_KEY)
        .agg(*aliased_columns(starters="sort_array(collect_list(person_id))"))
        .filter(f"size(starters) = {LINEUP_SIZE}")
        .selectExpr(
            *TEAM_GAME_KEY, "array_join(CAST(starters AS array<string>), ',') AS lineup"
        )
    )
    return (
        lineups.join(compute_game_results(logs), TEAM_GAME_KEY)
        .groupBy("team_id", "lineup")
        .agg(
            *aliased_columns(
                games="count(*)", wins="count_if(margin > 0)", avg_margin="avg(margin)"
            )
        )
    )


def compute_allowed_by_position(games: DataFrame) -> DataFrame:
    """Average the stats each team allows to starters by position, ranked by fewest points."""
    stats = [*MAIN_STATS, "three_pointers_made"]
    allowed = (
        games.withColumn("opponent_id", opponent_id())
        .filter(f"position IN {POSITIONS} AND opponent_id IS NOT NULL")
        .groupBy("opponent_id", "position")
        .agg(
            *aliased_columns(
                player_games="count(*)", **{stat: f"avg({stat})" for stat in stats}
            )
        )
    )
    ranked = with_rank_counts(allowed, ["position"], "points")
    return ranked.selectExpr(*allowed.columns, "below + 1 AS points_place")


def compute_split_rollup(logs: DataFrame) -> DataFrame:
    """Compute unrounded means by season, team and venue, with subtotals and a grand total.

    Rows are pre-aggregated at the finest grain, and only those partial aggregates are rolled up.
    """
    group_keys = ["season", "team_id", "home_away"]
    scaled_measures = (
        filter_games_since(logs)
        .filter("team_id IS NOT NULL")
        .selectExpr(
            f"{season_year.sql()} AS season",
            "team_id",
            f"{home_away.sql()} AS home_away",
            *(f"{scaled_down.sql(name)} AS {name}" for name in MEASURES),
        )
    )
    venue_totals = scaled_measures.groupBy(group_keys).agg(
        *aliased_columns(
            games="count(*)",
            **{f"total_{name}": f"sum({name})" for name in MEASURES},
            **{f"count_{name}": f"count({name})" for name in MEASURES},
        )
    )
    level_sql = "array('venue', 'team', 'season', 'all')[bit_count(grouping_id())]"
    mean_exprs = {
        name: scaled_back.sql(name, f"try_divide(sum(total_{name}), sum(count_{name}))")
        for name in MEASURES
    }
    return (
        venue_totals.rollup(group_keys)
        .agg(*aliased_columns(level=level_sql, player_games="sum(games)", **mean_exprs))
        .withColumn("season", season_label("season"))
        .selectExpr("level", *group_keys, "player_games", *MEASURES)
    )


def _pair_with_opponent(team_stats: DataFrame) -> DataFrame:
    """Pair each team with its opponent in two-team games, aggregating to avoid a self-join."""
    field_exprs = {"id": "team_id", "points": "points", "hosts": "home_away = 'Home'"}
    team_aggs = {
        f"{prefix}_{name}": f"{agg_func}({expr}, team_id)"
        for prefix, agg_func in (("low", "min_by"), ("high", "max_by"))
        for name, expr in field_exprs.items()
    }
    game_aggs = aliased_columns(
        teams="count(*)", game_date="max(game_date)", **team_aggs
    )
    games = team_stats.groupBy("game_id").agg(*game_aggs)
    low_cols, high_cols = (
        ", ".join(f"{prefix}_{name}" for name in field_exprs)
        for prefix in ("low", "high")
    )
    output_cols = "team_id, points, hosts, opponent_id, opponent_points, opponent_hosts"
    return games.filter("teams = 2").selectExpr(
        "game_id",
        "game_date",
        f"stack(2, {low_cols}, {high_cols}, {high_cols}, {low_cols}) AS ({output_cols})",
    )
