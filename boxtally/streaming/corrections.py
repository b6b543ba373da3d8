"""Maintain the latest version of each stat line from a stream of staged rows."""

from pyspark.sql import DataFrame, SparkSession

from boxtally.functions.expression import aliased_columns
from boxtally.jobs.warehouse import QUARANTINE_SCHEMA
from boxtally.operators.cleaning import deduplicate_lines
from boxtally.operators.validation import (
    validate_staged_rows,
    get_invalid_rows,
    get_valid_rows,
)
from boxtally.schema import BIGINT, PRIMARY_KEY, STAT_LINE_TYPES, struct
from boxtally.sources.keyed_table import KeyedTable
from boxtally.sources.scratch import workspace
from boxtally.streaming.job import StreamingJob

LATEST_LINES_SCHEMA = struct(**STAT_LINE_TYPES, line_id=BIGINT, versions=BIGINT)


def open_quarantine_table(spark: SparkSession, path: str) -> KeyedTable:
    """Open the table of raw rows quarantined by ``apply_corrections``, with their violations."""
    return KeyedTable(spark, f"{path}/quarantine", QUARANTINE_SCHEMA, ["line_id"])


def apply_corrections(staged: DataFrame, path: str) -> StreamingJob:
    """Build a job that upserts the valid row with the highest ``line_id`` for each key.

    The ``versions`` column counts the valid rows received for that key.
    """
    table = KeyedTable(staged.sparkSession, path, LATEST_LINES_SCHEMA, PRIMARY_KEY)
    quarantine_table = open_quarantine_table(staged.sparkSession, path)

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        with workspace(batch_df.sparkSession) as materialize:
            validated_df = materialize(validate_staged_rows(batch_df))
            quarantine_table.upsert(get_invalid_rows(validated_df), batch_id)
            updates_df = get_valid_rows(validated_df).selectExpr(
                *STAT_LINE_TYPES, "line_id", "1L AS versions"
            )
            table.upsert(
                _merge_versions(updates_df.unionByName(table.read(keys=updates_df))),
                batch_id,
            )

    return StreamingJob(staged, upsert_batch, table.read, f"{path}/progress")


def _merge_versions(df: DataFrame) -> DataFrame:
    version_counts = df.groupBy(PRIMARY_KEY).agg(
        *aliased_columns(versions="sum(versions)")
    )
    return deduplicate_lines(df.drop("versions")).join(version_counts, PRIMARY_KEY)
