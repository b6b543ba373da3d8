"""Connected components by alternating star contractions.

The method is from Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). It needs a
polylogarithmic number of passes even on long chains, and never increases the edge count. Neighbours
are only aggregated with ``min``, so the cost of a high-degree node is linear in its degree.
"""

from pyspark.sql import DataFrame

from boxtally.distributed.groups import look_up
from boxtally.functions.expression import aliased_columns
from boxtally.sources.scratch import make_rolling_materializer


def connected_components(df: DataFrame) -> DataFrame:
    """Map each ``node`` in a two-column edge list to ``root``, the smallest node in its component.

    Root nodes have no row of their own in the result.
    """
    endpoint_cols = ", ".join(df.columns)
    oriented_df = df.selectExpr(
        f"greatest({endpoint_cols}) AS high", f"least({endpoint_cols}) AS low"
    )
    materialize = make_rolling_materializer(df.sparkSession)
    edges_df = materialize(oriented_df.filter("high != low").distinct())
    while not _is_star_forest(edges_df):
        edges_df = materialize(_small_star(_large_star(edges_df)))
    return edges_df.toDF("node", "root")


def _get_min_neighbours(edges_df: DataFrame) -> DataFrame:
    return edges_df.groupBy("high").agg(*aliased_columns(smallest="min(low)"))


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood."""
    parents_df = _get_min_neighbours(edges_df).withColumnRenamed("high", "low")
    joined_df = look_up(edges_df, parents_df, ["low"])
    return joined_df.selectExpr("high", "coalesce(smallest, low) AS low").distinct()


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    joined_df = look_up(edges_df, _get_min_neighbours(edges_df), ["high"])
    return joined_df.selectExpr(
        "IF(low = smallest, high, low) AS high", "smallest AS low"
    ).distinct()


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Return whether every node that has a smaller neighbour has exactly one edge."""
    endpoints_df = edges_df.selectExpr(
        "stack(2, high, true, low, false) AS (node, is_leaf)"
    )
    nodes_df = endpoints_df.groupBy("node").agg(
        *aliased_columns(unsettled="bool_or(is_leaf) AND count(*) > 1")
    )
    return nodes_df.filter("unsettled").isEmpty()
