"""Teammate analysis. Teammates are players with rows for the same team in the same game."""

from pyspark.sql import DataFrame

from boxtally.distributed.components import connected_components
from boxtally.distributed.groups import filter_by_keys, look_up
from boxtally.functions.expression import aliased_columns
from boxtally.functions.measures import played
from boxtally.operators.game_log import PLAYER_KEY
from boxtally.operators.teams import TEAM_GAME_KEY
from boxtally.sources.scratch import Materializer, stash, workspace

# A roster with more rows than this is oversized, e.g. when many games share one game ID.
MAX_ROSTER = 32
# Oversized rosters with more scorers than this are salted into multiple buckets for the join.
SCORERS_PER_PART = 256

_PLAYED_WITH_POINTS = "played AND points IS NOT NULL"
_TEAMMATE_KEY = ["teammate_id"]
_PAIR_KEY = ["person_id", "teammate_id"]
_PAIR_AGGREGATES = {
    "games_with": "count_if(teammate_played)",
    "games_without": "count_if(NOT teammate_played)",
    "total_with": "sum(IF(teammate_played, points, 0))",
    "total_without": "sum(IF(teammate_played, 0, points))",
}


def find_teammate_components(logs: DataFrame) -> DataFrame:
    """Find the connected components of the teammate graph, labeled by their minimum player ID.

    Linking each player to the minimum ID on the roster yields the same components as linking all
    pairs, with only one edge per row.
    """
    roster_rows = logs.filter("team_id IS NOT NULL").select(*TEAM_GAME_KEY, "person_id")
    min_ids = roster_rows.groupBy(TEAM_GAME_KEY).agg(
        *aliased_columns(anchor="min(person_id)")
    )
    edges = look_up(roster_rows, min_ids, TEAM_GAME_KEY).select("person_id", "anchor")
    roots = connected_components(edges).toDF("person_id", "root")
    players = stash(
        logs.select(PLAYER_KEY)
        .distinct()
        .join(roots, PLAYER_KEY, "left")
        .selectExpr("person_id", "coalesce(root, person_id) AS component_id")
    )
    component_sizes = players.groupBy("component_id").agg(
        *aliased_columns(component_size="count(*)")
    )
    return look_up(players, component_sizes, ["component_id"])


def compute_absence_splits(logs: DataFrame) -> DataFrame:
    """Compute each player's average points when a teammate plays and when that teammate sits out.

    Regular rosters are collected into one row and exploded into pairs. That cost is quadratic in
    roster size, so teammates who appear on any oversized roster have all of their games handled by
    ``_aggregate_oversized_rosters`` instead.
    """
    rows = logs.dropna(subset=TEAM_GAME_KEY).select(
        *TEAM_GAME_KEY, *PLAYER_KEY, "points", played().alias("played")
    )
    with workspace(logs.sparkSession) as materialize:
        roster_sizes = rows.groupBy(TEAM_GAME_KEY).agg(
            *aliased_columns(members="count(*)")
        )
        oversized_rosters = materialize(roster_sizes.filter(f"members > {MAX_ROSTER}"))
        if oversized_rosters.isEmpty():
            return _compute_split_averages(
                _aggregate_regular_rosters(rows.selectExpr("*", "false AS in_a_crowd"))
            )

        affected_players = materialize(
            filter_by_keys(rows, oversized_rosters, TEAM_GAME_KEY)
            .select(PLAYER_KEY)
            .distinct()
        )
        rows = look_up(
            rows, affected_players.selectExpr("*", "true AS in_a_crowd"), PLAYER_KEY
        )
        rows = rows.fillna(False, ["in_a_crowd"])
        affected_rosters = materialize(
            rows.filter("in_a_crowd").select(TEAM_GAME_KEY).distinct()
        )
        oversized_totals = _aggregate_oversized_rosters(
            filter_by_keys(rows, affected_rosters, TEAM_GAME_KEY), materialize
        )
        regular_totals = _aggregate_regular_rosters(
            rows.join(oversized_rosters, TEAM_GAME_KEY, "left_anti")
        )
        return stash(_compute_split_averages(regular_totals.union(oversized_totals)))


def _aggregate_regular_rosters(rows: DataFrame) -> DataFrame:
    """Aggregate pair totals for teammates who never appear on an oversized roster.

    Rosters are repartitioned by team before pairing, so each pair is shuffled as one partial
    aggregate rather than once per game. The rebalance hint lets Spark split skewed teams across
    tasks.
    """
    roster_agg = aliased_columns(
        roster="collect_list(struct(person_id, points, played, in_a_crowd))"
    )
    rosters = rows.groupBy(TEAM_GAME_KEY).agg(*roster_agg).select("team_id", "roster")
    return _tally(
        rosters.hint("rebalance", "team_id")
        .sortWithinPartitions("team_id")
        .selectExpr("roster", "explode(roster) AS mate")
        .filter("NOT mate.in_a_crowd")
        .selectExpr(
            "mate.person_id AS teammate_id", "mate.played AS teammate_played", "roster"
        )
        .selectExpr("* EXCEPT (roster)", "inline(roster)")
        .filter(_PLAYED_WITH_POINTS)
    )


def _aggregate_oversized_rosters(
    rows: DataFrame, materialize: Materializer
) -> DataFrame:
    """Aggregate pair totals for teammates who appear on an oversized roster (``in_a_crowd``).

    ``rows`` must contain the full roster for each of their games. A pair needs both games the
    teammate played and games they sat out, so candidate pairs come from whichever split has fewer
    scorer rows. Each game in the other split is then joined to its scorers or to those candidates,
    whichever set is smaller.
    """
    scorer_counts = (
        rows.groupBy(TEAM_GAME_KEY)
        .agg(*aliased_columns(scorers=f"count_if({_PLAYED_WITH_POINTS})"))
        .filter("scorers > 0")
    )
    rows = materialize(look_up(rows, scorer_counts, TEAM_GAME_KEY, "inner"))
    scorers = rows.filter(_PLAYED_WITH_POINTS).drop("played", "in_a_crowd")
    teammates = rows.filter("in_a_crowd").selectExpr(
        *TEAM_GAME_KEY,
        "scorers",
        "person_id AS teammate_id",
        "played AS teammate_played",
    )
    cost_template = "sum(scorers) FILTER (WHERE {} teammate_played)"
    # Null if the teammate always played or always sat out.
    cheaper_split = aliased_columns(
        cheaper=f"{cost_template.format('')} < {cost_template.format('NOT')}"
    )
    teammates = look_up(
        teammates, teammates.groupBy(_TEAMMATE_KEY).agg(*cheaper_split), _TEAMMATE_KEY
    )
    teammates = materialize(teammates.filter("cheaper IS NOT NULL"))
    candidate_totals = materialize(
        _tally(
            _join_teammates_to_scorers(
                teammates.filter("teammate_played = cheaper"), scorers
            )
        )
    )

    candidate_counts = candidate_totals.groupBy(_TEAMMATE_KEY).agg(
        *aliased_columns(candidates="count(*)")
    )
    remaining_games = look_up(
        teammates.filter("teammate_played != cheaper"),
        candidate_counts,
        _TEAMMATE_KEY,
        "inner",
    )
    roster_matches = _join_teammates_to_scorers(
        remaining_games.filter("scorers <= candidates"), scorers
    )
    large_roster_games = remaining_games.filter("scorers > candidates")
    candidate_games = look_up(
        large_roster_games, candidate_totals.select(_PAIR_KEY), _TEAMMATE_KEY, "inner"
    )
    candidate_matches = candidate_games.join(scorers, [*TEAM_GAME_KEY, *PLAYER_KEY])
    return (
        candidate_totals.union(_tally(roster_matches))
        .union(_tally(candidate_matches))
        .groupBy(_PAIR_KEY)
        .agg(*aliased_columns(**{name: f"sum({name})" for name in _PAIR_AGGREGATES}))
    )


def _join_teammates_to_scorers(teammates: DataFrame, scorers: DataFrame) -> DataFrame:
    """Join each teammate to every scorer on the same roster, salting the key to reduce skew."""
    num_buckets = f"ceil(scorers / {SCORERS_PER_PART})"
    salted_scorers = scorers.selectExpr(
        "* EXCEPT (scorers)", f"pmod(xxhash64(person_id), {num_buckets}) AS part"
    )
    replicated_teammates = teammates.selectExpr(
        "*", f"explode(sequence(0, {num_buckets} - 1)) AS part"
    )
    return replicated_teammates.join(salted_scorers, [*TEAM_GAME_KEY, "part"])


def _tally(shared_games: DataFrame) -> DataFrame:
    return (
        shared_games.filter("person_id != teammate_id")
        .groupBy(_PAIR_KEY)
        .agg(*aliased_columns(**_PAIR_AGGREGATES))
    )


def _compute_split_averages(pair_totals: DataFrame) -> DataFrame:
    return pair_totals.filter("games_with > 0 AND games_without > 0").selectExpr(
        *_PAIR_KEY,
        "games_with",
        "games_without",
        "total_with / games_with AS points_with",
        "total_without / games_without AS points_without",
    )
