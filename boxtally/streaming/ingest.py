"""Ingest box scores into the game-log table as they arrive."""

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from boxtally.distributed.groups import (
    top_n_per_group,
    filter_by_keys,
    look_up,
    filter_by_range,
)
from boxtally.functions.expression import aliased_columns
from boxtally.jobs.warehouse import Warehouse
from boxtally.operators.responses import (
    deduplicate_fetches,
    parse_responses,
    explode_responses,
)
from boxtally.operators.schedule import (
    attach_game_date,
    get_distinct_game_ids,
    filter_games_by_date,
)
from boxtally.operators.validation import (
    VIOLATION_SCHEMA,
    validate_keys,
    get_invalid_rows,
)
from boxtally.schema import BOX_SCORES, PRIMARY_KEY, TEXT, struct
from boxtally.sources.keyed_table import KeyedTable
from boxtally.sources.landing import no_rows
from boxtally.sources.scratch import workspace
from boxtally.sources.table import Table
from boxtally.streaming.job import StreamingJob

REJECTED_RESPONSES_SCHEMA = StructType(
    [*BOX_SCORES, *struct(problem=TEXT, faults=ArrayType(VIOLATION_SCHEMA))]
)


def open_rejected_responses_table(warehouse: Warehouse) -> KeyedTable:
    """Open the table of responses quarantined as ``failed``, ``corrupt`` or ``rejected``."""
    path = warehouse.path("refused_responses")
    return KeyedTable(warehouse.spark, path, REJECTED_RESPONSES_SCHEMA, ["fetch_id"])


def open_pending_responses_table(warehouse: Warehouse) -> Table:
    """Open the table of responses whose game is not yet listed or has not finished."""
    return Table(warehouse.spark, warehouse.path("waiting_responses"), BOX_SCORES)


def ingest_responses(
    responses: DataFrame,
    read_game_list: Callable[[], DataFrame],
    warehouse: Warehouse,
    today: Callable[[], date] = date.today,
) -> StreamingJob:
    """Build a job that appends the stat lines of listed games played before ``today``.

    The game list and current date are refreshed for every batch. Responses for other games stay
    pending and are retried with every batch and at startup. Each response is accepted or rejected
    as a whole. The first row written for a key is never overwritten, so replayed batches and
    duplicate responses add no rows. For a game with pending responses, the latest response takes
    precedence, since earlier ones may have been fetched while the game was in progress.
    """

    def ingest_batch(batch_df: DataFrame, batch_id: int | None = None) -> None:
        _process_batch(
            warehouse, batch_df, filter_games_by_date(read_game_list(), before=today())
        )

    def retry_pending() -> None:
        if not open_pending_responses_table(warehouse).read().isEmpty():
            ingest_batch(no_rows(warehouse.spark, BOX_SCORES))

    table = warehouse.game_logs
    return StreamingJob(
        responses, ingest_batch, table.read, f"{table.path}/progress", retry_pending
    )


def _process_batch(warehouse: Warehouse, batch_df: DataFrame, games: DataFrame) -> None:
    pending_table = open_pending_responses_table(warehouse)
    eligible_game_ids = get_distinct_game_ids(games)
    pending_df = pending_table.read()
    responses_df = batch_df.unionByName(pending_df)
    pending_games = pending_df.selectExpr(
        "game_id AS asked_game_id", "true AS waited"
    ).distinct()
    with workspace(warehouse.spark) as materialize:
        eligible_df = deduplicate_fetches(
            look_up(responses_df, eligible_game_ids, ["game_id"], "left_semi")
        )
        stat_lines = materialize(
            attach_game_date(explode_responses(parse_responses(eligible_df)), games)
        )
        rejected_df = materialize(_get_rejected_responses(stat_lines))
        open_rejected_responses_table(warehouse).upsert(
            deduplicate_fetches(responses_df.join(rejected_df, "fetch_id"))
        )
        accepted_df = stat_lines.filter("is_valid").join(
            rejected_df, "fetch_id", "left_anti"
        )
        accepted_df = look_up(accepted_df, pending_games, ["asked_game_id"])
        deduplicated_df = top_n_per_group(
            accepted_df, PRIMARY_KEY, "IF(waited, -fetch_id, fetch_id)"
        )
        output_df = deduplicated_df.withColumnRenamed("fetched_at", "created_at")
        _append_new_rows(warehouse.game_logs, output_df, stat_lines.filter("is_valid"))
    pending_table.replace(
        deduplicate_fetches(
            look_up(responses_df, eligible_game_ids, ["game_id"], "left_anti")
        )
    )


def _append_new_rows(table: Table, df: DataFrame, keys: DataFrame) -> None:
    if not keys.isEmpty():
        base_version = table.version()
        existing_df = filter_by_keys(
            filter_by_range(table.read(base_version), keys, "game_id"),
            keys,
            PRIMARY_KEY,
        )
        table.append(df.join(existing_df, PRIMARY_KEY, "left_anti"), base_version)


def _get_rejected_responses(stat_lines: DataFrame) -> DataFrame:
    rejected_df = (
        get_invalid_rows(
            validate_keys(stat_lines.filter("is_valid"), within=["fetch_id"])
        )
        .groupBy("fetch_id")
        .agg(
            *aliased_columns(
                faults="sort_array(array_distinct(flatten(collect_set(faults))))"
            )
        )
        .withColumn("problem", F.lit("rejected"))
    )
    unreadable_df = stat_lines.filter("NOT readable").select("fetch_id", "problem")
    return rejected_df.unionByName(unreadable_df, allowMissingColumns=True)
