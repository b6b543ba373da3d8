"""Filter out team totals and header rows, and align the schemas of incoming batches."""

from collections import Counter
from collections.abc import Iterable
from datetime import datetime
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boxtally.distributed.groups import top_n_per_group
from boxtally.functions.conversions import cast_to_schema, to_integer
from boxtally.functions.dates import wall_time
from boxtally.functions.expression import SqlFunction
from boxtally.schema import PRIMARY_KEY, STAGED_ROWS


@SqlFunction
def names_a_player() -> str:
    """Check that ``person_id`` is a non-zero integer. Team totals use 0, a blank or a label."""
    return f"coalesce({to_integer.sql('string(person_id)')}, 0) != 0"


@SqlFunction
def names_a_game() -> str:
    """Check that ``game_id`` is neither null nor empty."""
    return "game_id IS NOT NULL AND game_id != ''"


def filter_valid_players(rows: DataFrame) -> DataFrame:
    """Drop team totals and header rows."""
    return rows.filter(names_a_player())


def filter_valid_games(rows: DataFrame) -> DataFrame:
    """Drop rows with a null or empty ``game_id``."""
    return rows.filter(names_a_game())


def deduplicate_lines(lines: DataFrame) -> DataFrame:
    """Keep the row with the highest ``line_id`` for each game and player."""
    return top_n_per_group(lines, PRIMARY_KEY, "line_id DESC")


def lowercase_columns(rows: DataFrame) -> DataFrame:
    """Lowercase the column names. Raises ``ValueError`` if any differ only in case."""
    names = [name.lower() for name in rows.columns]
    duplicates = sorted({name for name in names if names.count(name) > 1})
    if duplicates:
        raise ValueError(f"Columns differ only in case: {', '.join(duplicates)}")
    return rows.toDF(*names)


def union_batches(batches: Iterable[DataFrame]) -> DataFrame:
    """Union batches by case-insensitive column name, filling missing columns with null.

    Columns with conflicting types are cast to string, so no value is lost or reformatted.
    """
    batches = list(map(lowercase_columns, batches))
    type_counts = Counter(
        name for name, _ in {pair for batch in batches for pair in batch.dtypes}
    )

    def align_types(batch: DataFrame) -> DataFrame:
        conflicting_cols = [name for name in batch.columns if type_counts[name] > 1]
        return batch.withColumns(
            {
                name: F.col(_quote_identifier(name)).cast("string")
                for name in conflicting_cols
            }
        )

    return reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True),
        map(align_types, batches),
    )


def as_staged_rows(batches: Iterable[DataFrame], received_at: datetime) -> DataFrame:
    """Conform flat batches with arbitrary columns, given oldest first, to the staging schema.

    Each batch is cast to strings independently, so its schema does not affect the others. Missing
    columns become null. Columns not in the target table move into ``extras``, where validation
    detects them. Unless every batch has a ``line_id``, ids are generated in read order.
    """
    batches = list(map(lowercase_columns, batches))
    staged_df = union_batches(
        _cast_to_staged_schema(batch, received_at) for batch in batches
    )
    if all("line_id" in batch.columns for batch in batches):
        return staged_df
    return staged_df.withColumn("line_id", F.monotonically_increasing_id())


def _cast_to_staged_schema(batch: DataFrame, received_at: datetime) -> DataFrame:
    extra_cols = [name for name in batch.columns if name not in STAGED_ROWS.names]
    source_exprs = {"batch_id": "0", "received_at": wall_time.sql(received_at)}
    source_exprs |= {name: _quote_identifier(name) for name in batch.columns}
    if extra_cols:
        extras_struct = f"struct({', '.join(map(_quote_identifier, extra_cols))})"
        extras_json = f"to_json({extras_struct}, map('ignoreNullFields', 'false'))"
        source_exprs["extras"] = (
            f"map_entries(from_json({extras_json}, 'map<string, string>'))"
        )
    return batch.selectExpr(*cast_to_schema(STAGED_ROWS, source_exprs))


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"
