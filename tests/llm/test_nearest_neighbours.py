"""Tests comparing approximate nearest neighbour search with brute-force results."""

import math

import numpy as np
import pytest

from boxtally.llm.nearest_neighbours import nearest_neighbours
from boxtally.llm.projected_search import KdTree, Shard, Vectors, chi_square_quantile
from tests.compare import to_sorted_tuples
from tests.llm.corpus import add_conflicting_columns, make_df

VECTORS_SCHEMA = "vec_id long, embedding array<double>"


def compute_cosine_similarities(embeddings):
    unit_vectors = embeddings / np.linalg.norm(embeddings, axis=1, keepdims=True)
    return unit_vectors @ unit_vectors.T - 9 * np.eye(len(embeddings))


@pytest.mark.parametrize(
    ("degrees", "quantile"), [(1, 3.841), (2, 5.991), (7, 14.067), (10, 18.307)]
)
def test_chi_square_quantiles_match_reference_values(degrees, quantile):
    assert chi_square_quantile(0.95, degrees) == pytest.approx(quantile, abs=1e-3)


def test_kd_tree_yields_all_points_in_distance_order():
    points = np.random.default_rng(0).normal(size=(1_001, 4))
    indices, distances = map(np.concatenate, zip(*KdTree(points).neighbours(points[0])))
    exact_distances = ((points - points[0]) ** 2).sum(axis=1)
    assert indices.tolist() == exact_distances.argsort().tolist()
    assert distances == pytest.approx(exact_distances[indices])


def test_early_stopping_confidence_controls_recall():
    rng = np.random.default_rng(1)
    embeddings = rng.normal(size=(2_000, 48))
    projection = rng.normal(size=(48, 6))
    vectors, queries = (
        Vectors.of(np.arange(n), embeddings[:n], projection) for n in (2_000, 100)
    )
    expected = {
        (q, v)
        for q, row in enumerate(compute_cosine_similarities(embeddings)[:100])
        for v in row.argsort()[-5:]
    }
    low_confidence_recall, high_confidence_recall = (
        len(expected & set(zip(*Shard(vectors, 5, confidence).search(queries)[:2])))
        / 500
        for confidence in (0.2, 0.98)
    )
    assert 0.2 <= low_confidence_recall < 0.7 and high_confidence_recall >= 0.96


@pytest.mark.parametrize("shard_numbers", [1 << 19, 1_200])
def test_meets_recall_target_with_exact_scores(spark, shard_numbers):
    rng = np.random.default_rng(2)
    embeddings = rng.normal(size=(1_500, 32)) * rng.uniform(0.1, 50, (1_500, 1))
    vectors = make_df(spark, list(enumerate(embeddings.tolist())), VECTORS_SCHEMA)
    queries = vectors.filter("vec_id % 15 = 0")
    neighbours = to_sorted_tuples(
        nearest_neighbours(vectors, queries, 5, shard_numbers=shard_numbers)
    )
    exact_scores = compute_cosine_similarities(embeddings)
    assert [row[:2] for row in neighbours] == [
        (q, r) for q in range(0, 1_500, 15) for r in range(1, 6)
    ]
    assert all(
        score == pytest.approx(exact_scores[q, v], abs=1e-14)
        for q, _, v, score in neighbours
    )
    assert (
        np.mean([v in exact_scores[q].argsort()[-5:] for q, _, v, _ in neighbours])
        >= 0.95
    )


def test_ties_between_duplicate_vectors_prefer_smaller_id(spark):
    vectors = make_df(
        spark, [(n, [0.3, 0.7, 0.1]) for n in reversed(range(500))], VECTORS_SCHEMA
    )
    neighbours = nearest_neighbours(
        vectors, vectors.filter("vec_id = 1"), 3, shard_numbers=600
    )
    assert to_sorted_tuples(neighbours, "rank", "vec_id") == [(1, 0), (2, 2), (3, 3)]


def test_ignores_invalid_vectors(spark):
    rows = [
        (0, [1.0, 0.0]),
        (1, [1e300, 1e300]),
        (1, [1e300, 1e300]),
        (2, [-1e-320, 0.0]),
    ]
    rows += [(2, [5.0, 0.0]), (None, [1.0, 0.0]), (3, [1.0, 0.0, 0.0])]
    rows += enumerate(
        [None, [], [0.0, -0.0], [1.0, None], [1.0, math.nan], [1.0, -math.inf]], 4
    )
    vectors = add_conflicting_columns(
        make_df(spark, rows, VECTORS_SCHEMA), "score", "rank", "length"
    )
    neighbours = nearest_neighbours(
        vectors, vectors.filter("vec_id IS NULL OR vec_id NOT IN (1, 2)"), 5
    )
    assert to_sorted_tuples(neighbours) == [
        (0, 1, 1, pytest.approx(0.5**0.5)),
        (0, 2, 2, -1.0),
    ]
    assert to_sorted_tuples(nearest_neighbours(vectors.limit(0), vectors, 5)) == []
    assert to_sorted_tuples(nearest_neighbours(vectors, vectors.limit(0), 5)) == []
