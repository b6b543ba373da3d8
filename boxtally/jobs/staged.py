"""Load staged data with row-level validation, writing valid rows and quarantining invalid ones."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boxtally.distributed.groups import filter_by_keys
from boxtally.functions.expression import aliased_columns
from boxtally.jobs.warehouse import Warehouse
from boxtally.operators.audits import line_values
from boxtally.operators.cleaning import deduplicate_lines
from boxtally.operators.validation import (
    validate_keys,
    validate_staged_rows,
    get_invalid_rows,
    get_valid_rows,
)
from boxtally.schema import GAME_LOGS, PRIMARY_KEY, STAT_LINE_COLUMNS
from boxtally.sources.data_folder import MONTH_PARTITIONING
from boxtally.sources.scratch import workspace
from boxtally.sources.table import Table, TableVersion

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class AppendReport:
    """Staged row counts by outcome. Team totals and rows without a game are ``ignored``."""

    ignored: int
    quarantined: int
    appended: int


def append_with_quarantine(
    warehouse: Warehouse, staged: DataFrame, run: str
) -> AppendReport:
    """Append valid staged rows, quarantining those that are invalid or have a duplicate key.

    ``run`` identifies the batch in the quarantine table.
    """
    table = warehouse.game_logs
    base_version = table.version()
    with workspace(warehouse.spark) as materialize:
        validated_rows = materialize(
            validate_keys(validate_staged_rows(staged), table.read(base_version))
        )
        warehouse.quarantine.record(run, get_invalid_rows(validated_rows))
        checked_count, valid_count = validated_rows.selectExpr(
            "count(*)", "count_if(size(faults) = 0)"
        ).first()
        if valid_count:
            table.append(
                get_valid_rows(validated_rows).withColumnRenamed(
                    "received_at", "created_at"
                ),
                base_version,
            )
    report = AppendReport(
        staged.count() - checked_count, checked_count - valid_count, valid_count
    )
    log.info("%s", report)
    return report


def merge_corrections(warehouse: Warehouse, staged: DataFrame, run: str) -> None:
    """Upsert the latest valid staged row for each key.

    Updates preserve ``created_at``, and only month partitions with updated rows are rewritten.
    ``run`` identifies the batch in the ``quarantine`` and ``merge_actions`` tables.
    """
    table = warehouse.game_logs
    base_version = table.version()
    validated_rows = validate_staged_rows(staged)
    warehouse.quarantine.record(run, get_invalid_rows(validated_rows))
    with workspace(warehouse.spark) as materialize:
        latest_rows = materialize(deduplicate_lines(get_valid_rows(validated_rows)))
        changes = materialize(_get_changed_rows(latest_rows, table.read(base_version)))
        warehouse.merge_actions.record(run, changes)
        if warehouse.merge_actions.has_rows(run):
            updates = changes.filter("action = 'updated'")
            replace_rows(
                table,
                base_version,
                updates.selectExpr(*PRIMARY_KEY, "stored_date AS game_date"),
                changes,
            )


def with_merge_actions(warehouse: Warehouse, run: str) -> DataFrame:
    """Return the game logs with each row's merge or repair action, defaulting to ``unchanged``."""
    logs_with_actions = warehouse.game_logs.read().join(
        warehouse.merge_actions.of(run), PRIMARY_KEY, "left"
    )
    return logs_with_actions.selectExpr(
        *GAME_LOGS.names, "coalesce(action, 'unchanged') AS action"
    )


def replace_rows(
    table: Table, base_version: TableVersion, deletes: DataFrame, inserts: DataFrame
) -> None:
    """Apply deletes (by key and stored date) and inserts, rewriting only the affected months."""
    partitions = [
        row.asDict()
        for row in deletes.select(aliased_columns(**MONTH_PARTITIONING))
        .distinct()
        .collect()
    ]
    unchanged_rows = table.read_sections(partitions, base_version).join(
        deletes, PRIMARY_KEY, "left_anti"
    )
    merged_rows = unchanged_rows.unionByName(inserts.select(GAME_LOGS.names))
    table.replace_sections(table.gathered(merged_rows), partitions, base_version)


def _get_changed_rows(latest_rows: DataFrame, stored_rows: DataFrame) -> DataFrame:
    """Return the rows in ``latest_rows`` that are new or differ from their stored version."""
    stored_values = filter_by_keys(stored_rows, latest_rows, PRIMARY_KEY).select(
        *PRIMARY_KEY,
        *aliased_columns(
            stored=line_values.sql(), stored_date="game_date", stored_at="created_at"
        ),
    )
    return (
        latest_rows.join(stored_values, PRIMARY_KEY, "left")
        .filter(~F.col("stored").eqNullSafe(line_values()))
        .selectExpr(
            *STAT_LINE_COLUMNS,
            "IF(stored IS NULL, received_at, stored_at) AS created_at",
            "IF(stored IS NULL, 'inserted', 'updated') AS action",
            "stored_date",
        )
    )
