"""Point-in-time aggregates over prior days, to prevent data leakage in features and splits."""

from pyspark.sql import DataFrame

from boxtally.functions.expression import aliased_columns


def prior_days_window(keys: list[str], days: int | None = None) -> str:
    """Build a SQL window over a group's preceding rows in a table with one row per group and day.

    The frame covers the previous ``days`` rows, or all preceding rows by default. Partition size is
    bounded by the number of calendar days.
    """
    frame = f"ROWS BETWEEN {days or 'UNBOUNDED'} PRECEDING AND 1 PRECEDING"
    return f"OVER (PARTITION BY {', '.join(keys)} ORDER BY game_date {frame})"


def sum_prior_days(df: DataFrame, keys: list[str], **daily_aggs: str) -> DataFrame:
    """Sum each daily aggregate over all prior days, for each group and day in the input."""
    daily_df = df.groupBy(*keys, "game_date").agg(*aliased_columns(**daily_aggs))
    prior_sums = {
        name: f"coalesce(sum({name}) {prior_days_window(keys)}, 0)"
        for name in daily_aggs
    }
    return daily_df.select(*keys, "game_date", *aliased_columns(**prior_sums))
