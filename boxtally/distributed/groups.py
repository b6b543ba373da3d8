"""Skew-tolerant per-group operations that avoid shuffling a whole group to one task."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Assumes narrow rows (a key and one or two numbers), totalling a few tens of megabytes.
MAX_BROADCAST_ROWS = 500_000


def broadcast_if_small(df: DataFrame, row_count: int) -> DataFrame:
    """Add a broadcast hint to a narrow DataFrame if ``row_count`` is within the broadcast limit."""
    return F.broadcast(df) if row_count <= MAX_BROADCAST_ROWS else df


def top_n_per_group(
    rows: DataFrame, keys: list[str], order: str, n: int = 1, place: str | None = None
) -> DataFrame:
    """Return the top ``n`` rows of each group, sorted by the SQL ordering ``order``.

    If given, ``place`` names an output column for the row number. Spark applies a limit of up to
    1,000 on ``row_number`` both before and after the shuffle, so each input partition shuffles at
    most ``n`` rows per group.
    """
    rank_col = place or "_place"
    window = f"PARTITION BY {', '.join(keys)} ORDER BY {order}"
    ranked_df = rows.selectExpr("*", f"row_number() OVER ({window}) AS {rank_col}")
    top_df = ranked_df.filter(f"{rank_col} <= {n:d}")
    return top_df if place else top_df.drop(rank_col)


def filter_by_keys(table: DataFrame, keys_df: DataFrame, keys: list[str]) -> DataFrame:
    """Semi-join a large table to the distinct keys in ``keys_df``.

    Use this before an outer or anti join to the table. Those would shuffle the whole table, whereas
    the semi join lets Spark broadcast the keys if there are few enough.
    """
    return look_up(table, keys_df.select(keys).distinct(), keys, "left_semi")


def filter_by_range(table: DataFrame, keys_df: DataFrame, column: str) -> DataFrame:
    """Filter a table to the min/max range of ``column`` in ``keys_df``, computed eagerly.

    For a column that increases over time, such as a game id, the scan can then skip older files.
    """
    min_value, max_value = keys_df.select(F.min(column), F.max(column)).first()
    return table.filter(F.col(column).between(min_value, max_value))


def look_up(
    rows: DataFrame, summary_df: DataFrame, keys: list[str], how: str = "left"
) -> DataFrame:
    """Join rows to a per-group summary using null-safe equality on the join keys.

    Adaptive query execution splits a skewed join only if both sides come directly from a shuffle.
    A plain join would reuse the partitioning from the summary's aggregation and prevent that. The
    null-safe comparison makes Spark reshuffle the small summary, which restores skew handling.
    """
    aliases = {key: f"_summary_{key}" for key in keys}
    join_condition = " AND ".join(
        f"{key} <=> {alias}" for key, alias in aliases.items()
    )
    joined_df = rows.join(
        summary_df.withColumnsRenamed(aliases), F.expr(join_condition), how
    )
    return joined_df.drop(*aliases.values())
