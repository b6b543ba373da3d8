"""Search one shard of vectors using a kd-tree over their Gaussian random projections.

The Gaussian distribution is 2-stable: after projection to m dimensions, a squared distance is the
true one times a chi-square variable with m degrees of freedom. Candidates are therefore verified
in order of increasing projected distance, stopping once a vector as close as the k-th best is
unlikely to be projected that far away. See Sun et al., "SRS: Solving c-Approximate
Nearest Neighbor Queries in High Dimensional Euclidean Space with a Tiny Index" (2014).
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

LEAF_SIZE = 64
# Size multiplier between successive batches of visited leaves and of verified neighbours.
GROWTH_FACTOR = 4
# Prevents rounding errors from ending a search early among equidistant vectors.
EPSILON = 1e-12


def chi_square_cdf(value: float, dof: int) -> float:
    """Return the probability that a chi-square variable is at most ``value``."""
    half = value / 2
    shapes = np.arange(dof % 2 / 2, dof / 2)
    base_term = math.erf(math.sqrt(half)) if dof % 2 else 1.0
    return base_term - sum(
        half**shape * math.exp(-half) / math.gamma(shape + 1) for shape in shapes
    )


def chi_square_quantile(probability: float, dof: int) -> float:
    """Compute the inverse of ``chi_square_cdf`` by bisection."""
    low, high = 0.0, 4.0 * dof + 100
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (
            (middle, high)
            if chi_square_cdf(middle, dof) < probability
            else (low, middle)
        )
    return high


@dataclass(frozen=True)
class Vectors:
    """Vectors with their ids, their norms and the projections of their unit vectors."""

    ids: np.ndarray
    values: np.ndarray
    norms: np.ndarray
    projected: np.ndarray

    @classmethod
    def of(
        cls, ids: np.ndarray, values: np.ndarray, projection: np.ndarray
    ) -> "Vectors":
        # Scaling by a power of two preserves cosines and avoids overflow or underflow when squaring.
        values = np.ldexp(
            values, -np.frexp(np.abs(values).max(axis=1, keepdims=True))[1]
        )
        norms = np.sqrt(np.einsum("ij,ij->i", values, values))
        return cls(ids, values, norms, values @ projection / norms[:, None])


class KdTree:
    """A balanced kd-tree, split at the median of each node's widest dimension."""

    def __init__(self, points: np.ndarray) -> None:
        leaves = self._split(points, np.arange(len(points)))
        self._lows = np.array([points[leaf].min(axis=0) for leaf in leaves])
        self._highs = np.array([points[leaf].max(axis=0) for leaf in leaves])
        # Pad all leaves to the same size with points at infinity.
        self._rows = np.zeros((len(leaves), max(map(len, leaves))), np.int64)
        self._points = np.full((*self._rows.shape, points.shape[1]), np.inf)
        for i, leaf in enumerate(leaves):
            self._rows[i, : len(leaf)], self._points[i, : len(leaf)] = (
                leaf,
                points[leaf],
            )

    def neighbours(self, point: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield all row indices and their squared distances, nearest first, in growing batches.

        Leaves are visited in order of bounding box distance. A row is yielded once it is closer
        than the bounding box of every unvisited leaf.
        """
        deltas = np.maximum(self._lows - point, point - self._highs).clip(0)
        lower_bounds = np.einsum("ij,ij->i", deltas, deltas)
        unvisited = lower_bounds.argsort()
        rows = np.empty(0, np.int64)
        distances = np.empty(0)
        n_leaves, n_rows = GROWTH_FACTOR, LEAF_SIZE
        while len(unvisited):
            leaves = unvisited[:n_leaves]
            unvisited = unvisited[n_leaves:]
            n_leaves = n_leaves * GROWTH_FACTOR
            deltas = (self._points[leaves] - point).reshape(-1, len(point))
            rows = np.append(rows, self._rows[leaves])
            distances = np.append(distances, np.einsum("ij,ij->i", deltas, deltas))
            is_ready = distances < (
                lower_bounds[unvisited[0]] if len(unvisited) else np.inf
            )
            pending = np.flatnonzero(is_ready)[distances[is_ready].argsort()]
            while len(pending):
                batch = pending[:n_rows]
                pending = pending[n_rows:]
                n_rows = max(n_rows, len(batch) * GROWTH_FACTOR)
                yield rows[batch], distances[batch]
            rows = rows[~is_ready]
            distances = distances[~is_ready]

    def _split(self, points: np.ndarray, indices: np.ndarray) -> list[np.ndarray]:
        if len(indices) <= LEAF_SIZE:
            return [indices]
        split_axis = np.ptp(points[indices], axis=0).argmax()
        left, right = np.array_split(
            indices[points[indices, split_axis].argsort(kind="stable")], 2
        )
        return self._split(points, left) + self._split(points, right)


class Shard:
    """Candidate vectors sorted by id, with a kd-tree over their projections."""

    def __init__(self, candidates: Vectors, k: int, confidence: float) -> None:
        self._candidates, self._k = candidates, k
        self._tree = KdTree(candidates.projected)
        self._quantile = chi_square_quantile(confidence, candidates.projected.shape[1])

    def search(self, queries: Vectors) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the query id, candidate id and cosine similarity of each query's top k results."""
        rows, scores = zip(*(self._best(queries, i) for i in range(len(queries.ids))))
        query_ids = np.repeat(queries.ids, list(map(len, rows)))
        return (
            query_ids,
            self._candidates.ids[np.concatenate(rows)],
            np.concatenate(scores),
        )

    def _best(
        self, queries: Vectors, query_index: int
    ) -> tuple[np.ndarray, np.ndarray]:
        candidates, k = self._candidates, self._k
        best_rows = np.empty(0, np.int64)
        best_scores = np.empty(0)
        max_distance = np.inf
        for rows, distances in self._tree.neighbours(queries.projected[query_index]):
            rows = rows[
                (distances <= max_distance)
                & (candidates.ids[rows] != queries.ids[query_index])
            ]
            dot_products = np.einsum(
                "ij,j->i",
                candidates.values.take(rows, axis=0),
                queries.values[query_index],
            )
            scores = dot_products / (
                candidates.norms[rows] * queries.norms[query_index]
            )
            meets_cutoff = scores >= (
                best_scores[-1] if len(best_scores) == k else -np.inf
            )
            rows = np.append(best_rows, rows[meets_cutoff])
            scores = np.append(best_scores, scores[meets_cutoff])
            top_k = np.lexsort((rows, -scores))[:k]
            best_rows = rows[top_k]
            best_scores = scores[top_k]
            if len(best_scores) == k:
                # The squared distance between unit vectors is 2 - 2 * cosine.
                max_distance = self._quantile * (2 - 2 * best_scores[-1] + EPSILON)
            if distances[-1] > max_distance:
                break
        return best_rows, best_scores
