"""Repair missing or incorrect dates in stored rows from the game list, without refetching."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boxtally.distributed.groups import top_n_per_group, filter_by_keys, look_up
from boxtally.functions.expression import aliased_columns
from boxtally.jobs.staged import replace_rows
from boxtally.jobs.warehouse import Warehouse
from boxtally.operators.schedule import collect_game_dates
from boxtally.schema import PRIMARY_KEY
from boxtally.sources.scratch import workspace

_TARGET_KEY = ["listed_id", "person_id"]


def repair_dates(warehouse: Warehouse, games: DataFrame, run: str) -> None:
    """Update each stored row's game ID and date to match its listing in ``games``.

    A row is left unchanged if its game is unknown or has multiple dates, or if the corrected ID
    would collide with an existing row for the same player. These rows are recorded under ``run``
    in ``merge_actions`` as ``unresolved``, and corrected rows as ``repaired``. Only the month
    partitions that contain replaced rows are rewritten.
    """
    table = warehouse.game_logs
    base_version = table.version()
    stored_rows = table.read(base_version)
    with workspace(warehouse.spark) as materialize:
        joined_rows = look_up(stored_rows, _build_game_id_mapping(games), ["game_id"])
        mismatches = materialize(
            joined_rows.filter(
                "(game_id = listed_id AND game_date = listed_date) IS NOT TRUE"
            )
        )
        stored_keys = stored_rows.selectExpr(
            "game_id AS listed_id", "person_id", "true AS taken"
        )
        conflicting_keys = filter_by_keys(
            stored_keys, mismatches.filter("game_id != listed_id"), _TARGET_KEY
        )
        repairable_expr = (
            "listed_date IS NOT NULL AND (game_id = listed_id OR taken IS NULL)"
        )
        candidates = materialize(
            mismatches.join(conflicting_keys, _TARGET_KEY, "left").select(
                "*", *aliased_columns(mendable=repairable_expr)
            )
        )
        repairable_rows = candidates.filter("mendable")
        repaired_rows = repairable_rows.withColumns(
            {"game_id": F.col("listed_id"), "game_date": F.col("listed_date")}
        )
        unresolved_actions = candidates.filter("NOT mendable").selectExpr(
            *PRIMARY_KEY, "'unresolved' AS action"
        )
        actions = unresolved_actions.union(
            repaired_rows.selectExpr(*PRIMARY_KEY, "'repaired'")
        )
        warehouse.merge_actions.record(run, actions)
        if not repairable_rows.isEmpty():
            replace_rows(table, base_version, repairable_rows, repaired_rows)


def _build_game_id_mapping(games: DataFrame) -> DataFrame:
    """Map each possible stored ID to its ``listed_id`` and, if unambiguous, its ``listed_date``.

    An exact match takes precedence. Otherwise an ID maps to the listed ID that equals it once
    leading zeros are stripped, provided there is only one.
    """
    listed_games = collect_game_dates(games).selectExpr(
        "game_id AS listed_id", "IF(size(dates) = 1, dates[0], NULL) AS listed_date"
    )
    unpadded_ids = (
        listed_games.groupBy(
            *aliased_columns(game_id="trim(LEADING '0' FROM listed_id)")
        )
        .agg(
            *aliased_columns(
                listed_id="min(listed_id)",
                listed_date="min(listed_date)",
                games="count(*)",
            )
        )
        .filter("games = 1")
        .drop("games")
    )
    id_variants = listed_games.withColumn("game_id", F.col("listed_id")).unionByName(
        unpadded_ids
    )
    return top_n_per_group(id_variants, ["game_id"], "game_id != listed_id")
