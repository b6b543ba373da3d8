"""Ranking within a few very large groups, with any number of ties."""

from pyspark.sql import DataFrame

from boxtally.distributed.groups import look_up
from boxtally.distributed.ordered import OrderedGroups
from boxtally.functions.expression import aliased_columns
from boxtally.sources.scratch import stash


def with_rank_counts(df: DataFrame, keys: list[str], value_col: str) -> DataFrame:
    """Add counts of the values in each row's group that are ``below`` and ``at_most`` its value.

    ``group_size`` is the group's total count. Null values are not counted and get null in all three
    columns. Ties are aggregated before sorting.
    """
    df = stash(df)
    non_null_df = df.filter(f"{value_col} IS NOT NULL")
    value_counts_df = non_null_df.groupBy(*keys, value_col).agg(
        *aliased_columns(ties="count(*)")
    )
    group_sizes_df = non_null_df.groupBy(*keys).agg(
        *aliased_columns(group_size="count(*)")
    )
    cumulative_df = (
        OrderedGroups.of(value_counts_df, keys, [value_col])
        .running_sums(at_most="ties")
        .rows()
    )
    rank_counts_df = look_up(cumulative_df, group_sizes_df, keys).selectExpr(
        *keys, value_col, "at_most - ties AS below", "at_most", "group_size"
    )
    return look_up(df, rank_counts_df, [*keys, value_col])
