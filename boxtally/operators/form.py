"""Scoring form metrics: compare season, recent, venue and opponent averages and preview games."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boxtally.distributed.groups import top_n_per_group, look_up
from boxtally.distributed.history import prior_days_window, sum_prior_days
from boxtally.functions.expression import aliased_columns
from boxtally.functions.sides import at_home, opponent_id
from boxtally.operators.cleaning import filter_valid_games
from boxtally.operators.game_log import (
    NEWEST_FIRST,
    PLAYER_KEY,
    RECENT_GAMES,
    RECENT_SPLIT,
    filter_by_opponent,
    get_last_games,
    with_opponent,
)
from boxtally.operators.schedule import filter_games_by_date
from boxtally.sources.scratch import stash


def form_movers(games: DataFrame, places: int = 25) -> DataFrame:
    """Rank the players whose recent scoring is furthest above and below their overall average."""
    season_totals = games.groupBy(PLAYER_KEY).agg(
        *aliased_columns(total="sum(points)", scored="count(points)")
    )
    recent_totals = (
        get_last_games(games)
        .groupBy(PLAYER_KEY)
        .agg(
            *aliased_columns(recent_total="sum(points)", recent_scored="count(points)")
        )
    )
    # Cross-multiply the integer totals and divide once so that equal fractions tie exactly.
    numerator_sql = "double(recent_total) * scored - double(total) * recent_scored"
    changes = (
        season_totals.join(recent_totals, PLAYER_KEY)
        .selectExpr(
            "*", f"try_divide({numerator_sql}, scored * recent_scored) AS change"
        )
        .filter("change != 0")
        .selectExpr("*", "IF(change > 0, 'up', 'down') AS direction")
    )
    top_movers = top_n_per_group(
        changes, ["direction"], "abs(change) DESC, person_id", places, place="place"
    )
    return top_movers.selectExpr(
        "direction",
        "place",
        "person_id",
        "total / scored AS season_points",
        "recent_total / recent_scored AS last_five_points",
    )


def hit_rates(games: DataFrame, thresholds: Sequence[int] = (10, 20, 30)) -> DataFrame:
    """Compute how often each player reaches each points threshold: overall, by venue and recently."""
    splits_sql = f"stack(2, 'season', IF({at_home.sql()}, 'home', 'away')) AS split"
    recent_games = get_last_games(games).selectExpr(
        "person_id", f"'{RECENT_SPLIT}' AS split", "points"
    )
    hit_exprs = {
        f"hits_{i}": f"count_if(points >= {threshold:d})"
        for i, threshold in enumerate(thresholds)
    }
    stack_args = ", ".join(
        f"{threshold:d}, games, {name}"
        for threshold, name in zip(thresholds, hit_exprs)
    )
    unpivot_sql = f"stack({len(hit_exprs)}, {stack_args}) AS (threshold, games, hits)"
    return (
        games.selectExpr("person_id", splits_sql, "points")
        .unionByName(recent_games)
        .filter("points IS NOT NULL")
        .groupBy("person_id", "split")
        .agg(*aliased_columns(games="count(*)", **hit_exprs))
        .selectExpr("person_id", "split", unpivot_sql)
        .selectExpr("*", "hits / games AS hit_rate")
    )


def pregame_splits(games: DataFrame) -> DataFrame:
    """For each game, compute the player's four scoring averages over strictly earlier dates.

    Windows run over daily aggregates rather than games, so the number of dates bounds their size.
    """
    player_date_key = [*PLAYER_KEY, "game_date"]
    matchup_key = [*PLAYER_KEY, "opponent_tricode"]
    required_columns = [
        *player_date_key,
        "game_id",
        "team_id",
        "home_team_id",
        "opponent_tricode",
        "points",
    ]
    matchups = stash(with_opponent(games).select(required_columns))
    matchup_totals = sum_prior_days(
        filter_by_opponent(matchups),
        matchup_key,
        met_total="sum(points)",
        met="count(points)",
    )
    enriched = look_up(
        look_up(matchups, _pregame_averages(matchups), player_date_key),
        matchup_totals,
        [*matchup_key, "game_date"],
    )
    return enriched.selectExpr(
        "person_id",
        "game_id",
        "points",
        "prior_games",
        "season_points",
        "last_five_points",
        f"IF({at_home.sql()}, home_points, away_points) AS venue_points",
        "try_divide(met_total, met) AS opponent_points",
    )


def split_errors(pregame: DataFrame) -> DataFrame:
    """Compute prediction errors of each ``pregame_splits`` average against the actual points.

    Only games with all four averages are included, so the splits are compared on the same sample.
    """
    splits = ["season", "last_five", "venue", "opponent"]
    stack_args = ", ".join(f"'{split}', {split}_points - points" for split in splits)
    return (
        pregame.dropna(subset=["points", *(f"{split}_points" for split in splits)])
        .selectExpr(f"stack({len(splits)}, {stack_args}) AS (split, miss)")
        .groupBy("split")
        .agg(
            *aliased_columns(
                games="count(*)",
                bias="avg(miss)",
                mean_absolute_error="avg(abs(miss))",
                root_mean_squared_error="sqrt(avg(miss * miss))",
            )
        )
    )


def get_next_games(listings: DataFrame, as_of_date: date) -> DataFrame:
    """Return each team's first game on or after ``as_of_date`` that has both teams listed."""
    upcoming = filter_valid_games(
        filter_games_by_date(listings, start=as_of_date)
    ).filter("team_id IS NOT NULL")
    scheduled_games = upcoming.groupBy("game_id").agg(
        *aliased_columns(
            game_date="min(game_date)",
            teams="count(DISTINCT team_id)",
            low="min(team_id)",
            high="max(team_id)",
        )
    )
    team_games = scheduled_games.filter("teams = 2").selectExpr(
        "game_id",
        "game_date",
        "stack(2, low, high, high, low) AS (team_id, opponent_id)",
    )
    return top_n_per_group(team_games, ["team_id"], "game_date, game_id")


def game_previews(games: DataFrame, next_games: DataFrame) -> DataFrame:
    """Join each player's upcoming game from ``get_next_games`` to the relevant scoring averages."""
    recent_averages = (
        top_n_per_group(games, PLAYER_KEY, NEWEST_FIRST, RECENT_GAMES, place="place")
        .groupBy(PLAYER_KEY)
        .agg(
            *aliased_columns(
                team_id="min_by(team_id, place)", last_five_points="avg(points)"
            )
        )
    )
    season_averages = games.groupBy(PLAYER_KEY).agg(
        *aliased_columns(
            season_points="avg(points)",
            home_points=f"avg(points) FILTER (WHERE {at_home.sql()})",
            away_points=f"avg(points) FILTER (WHERE NOT {at_home.sql()})",
        )
    )
    opponent_averages = games.groupBy(
        *PLAYER_KEY, opponent_id().alias("opponent_id")
    ).agg(F.avg("points").alias("opponent_points"))
    return (
        look_up(
            recent_averages.join(season_averages, PLAYER_KEY),
            next_games,
            ["team_id"],
            "inner",
        )
        .join(opponent_averages, [*PLAYER_KEY, "opponent_id"], "left")
        .selectExpr(
            "person_id",
            "team_id",
            "game_id",
            "game_date",
            "opponent_id",
            "season_points",
            "last_five_points",
            "home_points",
            "away_points",
            "opponent_points",
        )
    )


def _pregame_averages(games: DataFrame) -> DataFrame:
    """Compute the opponent-independent pregame scoring averages per player and game date."""
    player_date_key = [*PLAYER_KEY, "game_date"]
    split_conditions = {
        "season": "true",
        "home": at_home.sql(),
        "away": f"NOT {at_home.sql()}",
    }
    daily_exprs = {"games": "count(*)"}
    window_exprs = {
        "prior_games": f"coalesce(sum(games) {prior_days_window(PLAYER_KEY)}, 0)"
    }
    for split, condition in split_conditions.items():
        daily_exprs[f"{split}_total"] = f"sum(points) FILTER (WHERE {condition})"
        daily_exprs[f"{split}_scored"] = f"count(points) FILTER (WHERE {condition})"
        operands = (
            f"sum({split}_{suffix}) {prior_days_window(PLAYER_KEY)}"
            for suffix in ("total", "scored")
        )
        window_exprs[f"{split}_points"] = f"try_divide({', '.join(operands)})"
    season_averages = (
        games.groupBy(player_date_key)
        .agg(*aliased_columns(**daily_exprs))
        .select(*player_date_key, *aliased_columns(**window_exprs))
    )

    window_spec = "PARTITION BY person_id ORDER BY game_date, game_id"
    window_frame = f"ROWS BETWEEN {RECENT_GAMES} PRECEDING AND 1 PRECEDING"
    recent_averages = (
        top_n_per_group(games, player_date_key, "game_id DESC", RECENT_GAMES)
        .selectExpr(
            *player_date_key,
            f"avg(points) OVER ({window_spec} {window_frame}) AS last_five_points",
            f"lag(game_date) OVER ({window_spec}) IS DISTINCT FROM game_date AS opens_day",
        )
        .filter("opens_day")
    )
    return season_averages.join(recent_averages, player_date_key)
