"""Tests for the quality classifier. Both high- and low-quality texts are synthetic."""

import math
import random

import numpy as np
import pyarrow as pa
import pytest

from boxtally.llm import quality
from boxtally.llm.quality import HASH_BITS, FtrlParams, fit_quality, score_quality
from boxtally.llm.training import training_sample
from tests.compare import to_sorted_tuples
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    add_conflicting_columns,
    make_documents,
    make_df,
    generate_words,
)

LABELS_SCHEMA = "doc_id long, quality int"


def generate_labelled_texts(count, seed):
    rng, examples = random.Random(seed), []
    for i in range(count):
        words = generate_words(rng, rng.randint(30, 120))
        spam_variants = [
            [word for word in words[:6] for _ in range(9)],
            [f"{word.upper()}!!!" for word in words],
            [
                word if position % 3 else "buy cheap pills"
                for position, word in enumerate(words)
            ],
        ]
        examples.append((" ".join(words if i % 2 else spam_variants[i % 3]), i % 2))
    return examples


def make_training_tables(spark, examples):
    labels = [(doc_id, label) for doc_id, (_, label) in enumerate(examples)]
    return make_documents(spark, [text for text, _ in examples]), make_df(
        spark, labels, LABELS_SCHEMA
    )


@pytest.fixture(scope="module")
def weights(spark):
    return fit_quality(
        *make_training_tables(spark, generate_labelled_texts(240, seed=1))
    )


def compute_holdout_accuracy(spark, weights):
    holdout = generate_labelled_texts(120, seed=2)
    scores = to_sorted_tuples(
        score_quality(make_training_tables(spark, holdout)[0], weights),
        "doc_id",
        "score",
    )
    return np.mean(
        [(score >= 0.7) == label for (_, score), (_, label) in zip(scores, holdout)]
    )


def test_classifies_holdout_texts_accurately(spark, weights):
    assert compute_holdout_accuracy(spark, weights) >= 0.98


def test_sharded_training_preserves_accuracy(spark, monkeypatch):
    monkeypatch.setattr(quality, "SHARD_BYTES", 50_000)
    weights = fit_quality(
        *make_training_tables(spark, generate_labelled_texts(480, seed=1))
    )
    assert compute_holdout_accuracy(spark, weights) >= 0.98


def test_updates_match_ftrl_proximal_reference():
    ftrl = FtrlParams(alpha=0.5, beta=1, l1=0.1, l2=0.1, passes_per_epoch=1)
    labels = [1, 1, 1, 0, 1]
    z = n = 0.0
    for label in labels:
        weight = (
            0
            if abs(z) <= 0.1
            else -(z - math.copysign(0.1, z)) / ((1 + n**0.5) / 0.5 + 0.1)
        )
        # A single-word text has four features, each with value 1/5.
        gradient = (1 / (1 + math.exp(-0.3 - 4 * weight / 5)) - label) / 5
        z += gradient - ((n + gradient**2) ** 0.5 - n**0.5) / 0.5 * weight
        n += gradient**2
    shard = pa.table({"text": ["word"] * 5, "label": labels, "order": range(5)})
    updates = ftrl.learn(np.zeros((2, 1 << HASH_BITS)), 0.3, shard).drop_columns("slot")
    assert updates.to_pylist() == [{"z": pytest.approx(z), "n": pytest.approx(n)}] * 4


def test_scores_long_text_without_truncation(spark, weights):
    clean_text = " ".join(generate_words(random.Random(3), 100_000))
    scored = score_quality(
        make_documents(spark, [clean_text, clean_text + " SPAM!!!" * 600_000]), weights
    )
    assert to_sorted_tuples(scored, "doc_id", "score >= 0.7") == [(0, True), (1, False)]


def test_edge_case_scores_are_independent_of_partitioning(spark, weights):
    docs = add_conflicting_columns(make_documents(spark, EDGE_CASE_TEXTS), "score")
    scores = dict(
        to_sorted_tuples(score_quality(docs.coalesce(1), weights), "doc_id", "score")
    )
    assert scores == dict(
        to_sorted_tuples(score_quality(docs.repartition(7), weights), "doc_id", "score")
    )
    assert all(0 <= score <= 1 for score in scores.values())
    assert scores[0] == scores[3] == 0.5
    assert_conflicting_columns_preserved(score_quality(docs, weights))


def test_training_sample_is_bounded_and_ignores_invalid_labels(spark):
    docs = make_documents(spark, ["a", "a", None, "b", "c"])
    rows = [(0, 1), (0, 1), (1, 1), (2, 0), (3, None), (4, 7), (None, 1), (99, 0)]
    columns = "quality", "text", "doc_id"
    labels = make_df(spark, rows, LABELS_SCHEMA)
    with training_sample(
        add_conflicting_columns(docs, "label"), labels, *columns, 9
    ) as sample:
        assert to_sorted_tuples(sample) == [("", 0), ("a", 1)]
    with training_sample(
        *make_training_tables(spark, generate_labelled_texts(40, seed=1)), *columns, 10
    ) as sample:
        assert sample.count() == 10


def test_handles_empty_training_set(spark):
    weights = fit_quality(*make_training_tables(spark, []))
    assert to_sorted_tuples(
        score_quality(make_documents(spark, ["any text"]), weights), "score"
    ) == [(0.5,)]
    assert to_sorted_tuples(score_quality(make_documents(spark, []), weights)) == []
