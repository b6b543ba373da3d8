"""Tests for the skew-resistant distributed primitives against brute-force results."""

from random import Random

import numpy as np
import pyarrow as pa
import pytest

from boxtally.distributed import groups
from boxtally.distributed.components import connected_components
from boxtally.distributed.neighbours import nearest_neighbours
from boxtally.distributed.ordered import OrderedGroups
from boxtally.distributed.ridge import solve_ridge
from tests.compare import assert_same_rows, to_sorted_tuples


@pytest.mark.parametrize("direction", ["ASC", "DESC"])
def test_sliced_windows_match_native_windows(spark, tiny_slices, direction):
    df = spark.range(600).selectExpr(
        "IF(id % 3 = 0, NULL, id % 20) AS owner",
        "IF(id % 11 = 0, NULL, concat('é\"', id % 7)) AS day",
        "id",
        "nullif(hash(id) % 50, 3) AS score",
    )
    ordered_groups = OrderedGroups.of(
        df, ["owner"], ["day", "id"], descending=direction == "DESC"
    )
    assert ordered_groups.is_cut
    result = (
        ordered_groups.numbered("nth")
        .running_minima(low="score")
        .trailing(4, recent="sum(score)")
    )
    window = f"PARTITION BY owner ORDER BY day {direction}, id {direction}"
    expected_df = df.selectExpr(
        "*",
        f"count(*) OVER ({window}) AS nth",
        f"min(score) OVER ({window}) AS low",
        f"sum(score) OVER ({window} ROWS 3 PRECEDING) AS recent",
    )
    assert_same_rows(result.rows(), expected_df)


def test_only_large_groups_are_sliced(spark):
    row_count = 300_000
    uniform_df = spark.range(row_count).selectExpr("id % 1000 AS owner", "id")
    assert not OrderedGroups.of(uniform_df, ["owner"], ["id"]).is_cut
    skewed_df = uniform_df.selectExpr("IF(id % 3 = 0, -1, owner) AS owner", "id")
    slice_sizes_df = (
        OrderedGroups.of(skewed_df, ["owner"], ["id"])
        .sliced.groupBy("owner", "_slice")
        .count()
    )
    max_slice_size, unskewed_slice_count = slice_sizes_df.selectExpr(
        "max(count)", "count_if(owner >= 0)"
    ).first()
    assert max_slice_size < row_count / 10
    assert unskewed_slice_count == 1000


def test_aggregate_lookup_uses_skew_join_for_hot_key(spark, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "32k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "32k",
        }
    )
    df = spark.range(90_000).selectExpr(
        "IF(id % 3 = 0, 0, id) AS owner", "md5(string(id)) AS x"
    )
    joined_df = groups.look_up(df, df.groupBy("owner").count(), ["owner"])
    assert len(joined_df.toArrow()) == 90_000
    assert "skew=true" in joined_df._jdf.queryExecution().executedPlan().toString()


def test_connected_components_handles_long_chain_star_and_self_loop(spark):
    chain = list(range(200))
    Random(1).shuffle(chain)
    edges = [
        *zip(chain, chain[1:]),
        *((399, leaf) for leaf in range(300, 399)),
        (500, 500),
    ]
    components_df = connected_components(
        spark.createDataFrame(pa.table(list(zip(*edges)), ["a", "b"]))
    )
    assert to_sorted_tuples(components_df) == [(n, 0) for n in range(1, 200)] + [
        (n, 300) for n in range(301, 400)
    ]


def test_ridge_solution_is_within_tolerance_without_broadcasts(
    spark, configure, monkeypatch
):
    monkeypatch.setattr(groups, "MAX_BROADCAST_ROWS", 0)
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    rng = np.random.default_rng(3)
    weights = np.triu(rng.integers(0, 4, (12, 12)), 1)
    weights[0] *= 50
    weights += weights.T
    nodes, neighbours = weights.nonzero()
    targets = rng.normal(0, 30, len(nodes))
    edges = pa.table(
        [nodes, neighbours, weights[nodes, neighbours], targets],
        ["node", "neighbour", "weight", "target"],
    )
    actual = to_sorted_tuples(
        solve_ridge(spark.createDataFrame(edges), 2, "1e-3"), "node", "value"
    )
    expected = np.linalg.solve(
        np.diag(weights.sum(1) + 2) - weights, np.bincount(nodes, targets)
    )
    assert [value for _, value in actual] == pytest.approx(expected, abs=1e-3)


@pytest.mark.parametrize("size", [3, 900])
def test_nearest_neighbours_are_exact_with_duplicates_and_outliers(spark, size):
    points = np.random.default_rng(5).normal(size=(size, 4))
    points[::3] = points[0]
    points[1] *= 100
    points[size // 2 :, 3] = 0
    points_df = spark.createDataFrame(
        pa.table([np.arange(size), points.tolist()], ["id", "point"])
    )
    distances = np.linalg.norm(points[:, None] - points, axis=2) + np.diag(
        [np.inf] * size
    )
    nearest_ids = distances.argsort(axis=1, kind="stable")[:, : min(5, size - 1)]
    assert to_sorted_tuples(nearest_neighbours(points_df, 5, cell_size=16)) == [
        (
            point_id,
            rank + 1,
            neighbour_id,
            pytest.approx(distances[point_id, neighbour_id]),
        )
        for (point_id, rank), neighbour_id in np.ndenumerate(nearest_ids)
    ]
