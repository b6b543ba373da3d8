"""Streaming views of averages, directories and scores, updated from stat lines or responses."""

from datetime import date

from pyspark.sql import DataFrame

from boxtally.functions.expression import aliased_columns
from boxtally.functions.measures import seconds_played
from boxtally.functions.sides import at_home, home_away
from boxtally.operators import source_health
from boxtally.operators.averages import averages
from boxtally.operators.directories import latest_details
from boxtally.operators.game_log import (
    GAME_ORDER,
    PLAYER_KEY,
    RECENT_GAMES,
    filter_games_since,
    get_last_games,
    filter_played_games,
)
from boxtally.schema import STORED_MEASURES
from boxtally.sources.keyed_table import KeyedTable
from boxtally.streaming.job import StreamingJob


def season_averages(
    lines: DataFrame, path: str, since: date | None = None
) -> StreamingJob:
    """Maintain each player's averages for the ``Season``, ``Home`` and ``Away`` splits."""
    split_expr = f"stack(2, 'Season', {home_away.sql()}) AS split"
    key_columns = [*PLAYER_KEY, "split"]
    split_games = filter_games_since(lines, since).selectExpr("*", split_expr)
    return StreamingJob.of_aggregate(
        averages(split_games, key_columns), key_columns, path
    )


def last_games_averages(
    lines: DataFrame, path: str, since: date | None = None, count: int = RECENT_GAMES
) -> StreamingJob:
    """Maintain each player's averages over their latest games, regardless of arrival order.

    Each player's row stores the games it was computed from. A micro-batch is reduced to each
    player's latest games before the shuffle, then ranked together with the stored games.
    """
    game_columns = [*GAME_ORDER, "minutes", *STORED_MEASURES]
    stream = filter_games_since(lines, since).selectExpr(*PLAYER_KEY, *game_columns)

    def aggregate_games(games: DataFrame) -> DataFrame:
        latest_id_expr = f"max(struct({', '.join(GAME_ORDER)})).game_id"
        games_expr = f"collect_list(struct({', '.join(game_columns)}))"
        return averages(
            games, PLAYER_KEY, newest_game_id=latest_id_expr, kept=games_expr
        )

    table = KeyedTable(
        lines.sparkSession, path, aggregate_games(stream).schema, PLAYER_KEY
    )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        stored_df = table.read(keys=batch_df).selectExpr(*PLAYER_KEY, "inline(kept)")
        table.upsert(
            aggregate_games(get_last_games(batch_df.unionByName(stored_df), count)),
            batch_id,
        )

    return StreamingJob(
        stream, upsert_batch, lambda: table.read().drop("kept"), f"{path}/progress"
    )


def player_directory(lines: DataFrame, path: str) -> StreamingJob:
    """Maintain each player's latest name, team and position, ignoring late-arriving older games."""
    detail_columns = ["first_name", "family_name", "team_tricode"]
    latest_df = lines.groupBy(PLAYER_KEY).agg(
        latest_details(*detail_columns).alias("latest")
    )
    fields = (
        f"latest.{name}"
        for name in ["game_id", "game_date", *detail_columns, "position"]
    )
    return StreamingJob.of_aggregate(
        latest_df.selectExpr(*PLAYER_KEY, *fields), PLAYER_KEY, path
    )


def game_scores(lines: DataFrame, path: str) -> StreamingJob:
    """Maintain each game's teams and score.

    A game appears once rows for both teams have arrived, regardless of the delay between them.
    """
    is_home = at_home.sql()
    scores = (
        lines.filter("team_id IN (home_team_id, away_team_id)")
        .groupBy("game_id")
        .agg(
            *aliased_columns(
                game_date="max(game_date)",
                home_tricode=f"max(IF({is_home}, team_tricode, NULL))",
                away_tricode=f"max(IF({is_home}, NULL, team_tricode))",
                home_points=f"sum(IF({is_home}, coalesce(points, 0), NULL))",
                away_points=f"sum(IF({is_home}, NULL, coalesce(points, 0)))",
                completed_at="max(created_at)",
            )
        )
        .filter("home_points IS NOT NULL AND away_points IS NOT NULL")
    )
    return StreamingJob.of_aggregate(scores, ["game_id"], path)


def player_workload(lines: DataFrame, path: str, weeks: int = 4) -> StreamingJob:
    """Maintain each player's games, minutes and points over sliding windows.

    A window starts every Monday and spans ``weeks`` weeks.
    """
    mondays = ", ".join(
        f"date_sub(game_date, weekday(game_date) + {7 * n})" for n in range(weeks)
    )
    key_columns = [*PLAYER_KEY, "period_start"]
    workload = (
        filter_played_games(lines)
        .withColumn("seconds", seconds_played())
        .selectExpr("*", f"stack({weeks}, {mondays}) AS period_start")
        .groupBy(key_columns)
        .agg(
            *aliased_columns(
                games="count(*)",
                total_minutes="sum(seconds) / 60",
                points="sum(coalesce(points, 0))",
            )
        )
    )
    return StreamingJob.of_aggregate(workload, key_columns, path)


def fetch_health(responses: DataFrame, path: str) -> StreamingJob:
    """Maintain daily counts of failed, corrupt and empty responses, counting duplicates once."""
    return StreamingJob.of_aggregate(
        source_health.fetch_health(responses), ["fetch_date"], path
    )
