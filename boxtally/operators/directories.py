"""Player and team dimension tables derived from the denormalized stat lines."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boxtally.distributed.groups import look_up
from boxtally.functions.expression import SqlFunction, aliased_columns
from boxtally.functions.names import position_or_blank, search_name
from boxtally.sources.scratch import stash

TEAM_DETAIL_COLUMNS = ["team_name", "team_city", "team_tricode", "team_slug"]


@SqlFunction
def latest_details(*columns: str) -> str:
    """Build an aggregate returning the given columns, position and game of a player's latest row.

    It selects the same row as ``get_latest_per_player``, but can be combined with other aggregates
    and kept as streaming state.
    """
    sort_key = "game_date IS NULL AS undated, game_date, game_id"
    return f"max(struct({sort_key}, {', '.join(columns)}, {position_or_blank.sql()} AS position))"


def player_directory(logs: DataFrame) -> DataFrame:
    """Return each player's latest name, team and position, and how many others share the name."""
    detail_cols = ["first_name", "family_name", "team_id", "team_tricode"]
    career_aggs = {
        "games": "count(*)",
        "first_game_date": "min(game_date)",
        "last_game_date": "max(game_date)",
    }
    players = stash(
        logs.groupBy("person_id")
        .agg(*aliased_columns(latest=latest_details.sql(*detail_cols), **career_aggs))
        .selectExpr(
            "person_id",
            *(f"latest.{name}" for name in [*detail_cols, "position"]),
            *career_aggs,
        )
        .withColumn("name", search_name())
    )
    namesake_counts = players.groupBy("name").agg(
        *aliased_columns(namesakes="greatest(count(name) - 1, 0)")
    )
    return look_up(players, namesake_counts, ["name"]).drop("name")


def team_directory(logs: DataFrame) -> DataFrame:
    """Return each team's latest non-null details, all its tricodes, and game and player counts."""
    valid_df = logs.filter("team_id IS NOT NULL")
    # Team details repeat on every stat line, so deduplicate them per team and game first.
    team_games = valid_df.groupBy(
        "team_id", "game_date", "game_id", *TEAM_DETAIL_COLUMNS
    ).agg(*aliased_columns(person_id="max(person_id)"))
    sort_key = "struct(game_date, game_id, person_id)"
    latest_aggs = {
        name: f"max_by({name}, {sort_key}) FILTER (WHERE {name} IS NOT NULL)"
        for name in TEAM_DETAIL_COLUMNS
    }
    teams = team_games.groupBy("team_id").agg(
        *aliased_columns(
            **latest_aggs,
            tricodes="sort_array(collect_set(team_tricode))",
            games="count(DISTINCT game_id)",
        )
    )
    player_counts = valid_df.groupBy("team_id").agg(
        F.count_distinct("person_id").alias("players")
    )
    return teams.join(player_counts, "team_id")
