"""Exact k-nearest-neighbour search in low dimensions, without comparing all pairs.

A k-d tree built from a sample partitions the space into cells with roughly equal point counts. The
distances within a point's own cell give an upper bound on its search radius, and only cells within
that radius are searched. The sample affects only the partitioning, never the result.
"""

import math
import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame

from boxtally.distributed.groups import top_n_per_group, look_up
from boxtally.functions.expression import aliased_columns
from boxtally.session import get_shuffle_partitions
from boxtally.sources.scratch import stash

CELL_SIZE = 1024
SAMPLES_PER_CELL = 16
# Limits the size of the collected sample and of the k-d tree sent to every task.
MAX_DEPTH = 17
# Number of distances a task holds in memory at once.
BLOCK_SIZE = 1_000_000

_CELL_POINT_SCHEMA = "id bigint, point array<double>, reach double, cell bigint"

# Pickle this module's helpers by value, so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def nearest_neighbours(
    points_df: DataFrame, k: int, cell_size: int = CELL_SIZE
) -> DataFrame:
    """Return the ``k`` nearest neighbours of each ``id`` and ``point``, breaking ties by id."""
    # Only the first k + 1 duplicates of a point can be neighbours. The rest reuse the neighbours of
    # the last retained duplicate, so heavily duplicated points cannot skew a cell.
    capped_df = stash(
        top_n_per_group(points_df.select("id", "point"), ["point"], "id", k + 1)
    )
    representatives_df = capped_df.groupBy("point").agg(
        *aliased_columns(stand_in="max(id)")
    )
    queries_df = look_up(points_df, representatives_df, ["point"]).selectExpr(
        "id", "least(id, stand_in) AS asker"
    )
    pairs_df = _find_candidate_pairs(capped_df, k, cell_size)
    nearest_df = top_n_per_group(
        pairs_df, ["asker"], "distance, neighbour", k, place="place"
    )
    joined_df = look_up(queries_df, nearest_df, ["asker"], "inner")
    return joined_df.select("id", "place", "neighbour", "distance")


def _find_candidate_pairs(points_df: DataFrame, k: int, cell_size: int) -> DataFrame:
    axes, thresholds = _build_kd_splits(points_df, cell_size)
    num_partitions = get_shuffle_partitions(points_df.sparkSession)

    def assign_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, cells = _find_cells_in_radius(
                _to_matrix(batch), batch["reach"].to_numpy(), axes, thresholds
            )
            yield batch.select(["id", "point", "reach"]).take(rows).append_column(
                "cell", cells
            )

    def compute_search_radius(cell: pa.Table) -> pa.Table:
        radii = np.full(len(cell), np.inf if len(cell) <= k else 0.0)
        rows, _, distances = _find_k_nearest(_to_matrix(cell), _to_matrix(cell), k + 1)
        np.maximum.at(radii, rows, distances * (1 + 1e-9))
        return cell.set_column(2, "reach", pa.array(radii))

    def search_cell(queries: pa.Table, candidates: pa.Table) -> pa.Table:
        rows, columns, distances = _find_k_nearest(
            _to_matrix(queries), _to_matrix(candidates), k + 1
        )
        pair_arrays = [
            queries["id"].take(rows),
            candidates["id"].take(columns),
            distances,
        ]
        within_radius = distances <= queries["reach"].to_numpy()[rows]
        return pa.table(pair_arrays, ["asker", "neighbour", "distance"]).filter(
            pa.array(within_radius)
        )

    def group_by_cell(df: DataFrame):
        return df.repartition(num_partitions, "cell").groupBy("cell")

    assigned_df = points_df.selectExpr("*", "0D AS reach").mapInArrow(
        assign_cells, _CELL_POINT_SCHEMA
    )
    indexed_df = stash(
        group_by_cell(assigned_df).applyInArrow(
            compute_search_radius, _CELL_POINT_SCHEMA
        )
    )
    return (
        group_by_cell(indexed_df.mapInArrow(assign_cells, _CELL_POINT_SCHEMA))
        .cogroup(group_by_cell(indexed_df))
        .applyInArrow(search_cell, "asker bigint, neighbour bigint, distance double")
        .filter("asker != neighbour")
    )


def _build_kd_splits(
    points_df: DataFrame, cell_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the k-d tree's split axes and thresholds. Node ``n`` has children ``2n``, ``2n + 1``."""
    num_points = points_df.count()
    num_cells = 2 ** min(
        math.ceil(math.log2(max(num_points / cell_size, 1))), MAX_DEPTH
    )
    axes = np.zeros(num_cells, dtype=int)
    thresholds = np.full(num_cells, np.inf)
    if num_cells == 1:
        return axes, thresholds
    sample_size = min(num_cells * SAMPLES_PER_CELL, num_points)
    node_samples = {
        1: _to_matrix(
            points_df.sample(sample_size / num_points, seed=0)
            .limit(2 * sample_size)
            .toArrow()
        )
    }
    for node in range(1, num_cells):
        sample = node_samples.pop(node)
        if len(sample) > 1:
            axes[node] = sample.var(axis=0).argmax()
            thresholds[node] = np.median(np.unique(sample[:, axes[node]]))
        right_mask = sample[:, axes[node]] > thresholds[node]
        node_samples[2 * node], node_samples[2 * node + 1] = (
            sample[~right_mask],
            sample[right_mask],
        )
    return axes, thresholds


def _find_cells_in_radius(
    points: np.ndarray, radii: np.ndarray, axes: np.ndarray, thresholds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Pair each point's row index with its own cell and every cell closer than its search radius."""
    rows = np.arange(len(points))
    nodes = np.ones(len(points), dtype=np.int64)
    cell_offsets = np.zeros_like(points)
    for _ in range(len(thresholds).bit_length() - 1):
        split_offsets = points[rows, axes[nodes]] - thresholds[nodes]
        near_children = 2 * nodes + (split_offsets > 0)
        far_offsets = cell_offsets.copy()
        far_offsets[np.arange(len(rows)), axes[nodes]] = split_offsets
        crosses_split = np.linalg.norm(far_offsets, axis=1) < radii[rows]
        rows = np.concatenate([rows, rows[crosses_split]])
        nodes = np.concatenate([near_children, near_children[crosses_split] ^ 1])
        cell_offsets = np.concatenate([cell_offsets, far_offsets[crosses_split]])
    return rows, nodes


def _find_k_nearest(
    queries: np.ndarray, candidates: np.ndarray, k: int
) -> tuple[np.ndarray, ...]:
    """Return query indices, candidate indices and distances for the ``k`` nearest, including ties."""
    pairs = [np.empty((0, 2), dtype=np.int64)]
    if not len(queries) or not len(candidates):
        return *pairs[0].T, np.empty(0)
    squared_norms = (candidates**2).sum(axis=1)
    kth = min(k, len(candidates)) - 1
    rows_per_block = max(BLOCK_SIZE // len(candidates), 1)
    for start in range(0, len(queries), rows_per_block):
        block = queries[start : start + rows_per_block]
        # Ranking by matrix product is fast but inexact; the tolerance covers its rounding error.
        scores = squared_norms - 2 * block @ candidates.T
        tolerance = 1e-12 * (squared_norms.max() + (block**2).sum(axis=1))
        cutoffs = np.partition(scores, kth, axis=1)[:, kth] + tolerance
        pairs.append(np.argwhere(scores <= cutoffs[:, None]) + (start, 0))
    rows, columns = np.concatenate(pairs).T
    return rows, columns, np.linalg.norm(queries[rows] - candidates[columns], axis=1)


def _to_matrix(batch: pa.Table | pa.RecordBatch) -> np.ndarray:
    values = pc.list_flatten(batch["point"]).to_numpy()
    return values.reshape(len(batch), -1 if len(batch) else 1)
