"""Shared classifier utilities: training data sampling and the logistic function."""

from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boxtally.distributed.groups import broadcast_if_small
from boxtally.llm.columns import column, as_valid_utf8
from boxtally.sources.scratch import workspace


@contextmanager
def training_sample(
    docs: DataFrame,
    labels: DataFrame,
    label: str,
    text: str,
    doc_id: str,
    max_rows: int,
) -> Iterator[DataFrame]:
    """Yield the distinct ``text`` and ``label`` pairs of at most ``max_rows`` documents.

    The sample is materialised for the duration of the ``with`` block. Documents are sampled by a
    hash of their id, so the result is independent of partitioning and unsampled texts are not
    shuffled. Labels are ignored if they are not 0 or 1, have a null id or match no document.
    Examples are deduplicated so that the model does not overfit to repeated ones.
    """
    texts = docs.select(column(doc_id).alias("id"), as_valid_utf8(text).alias("text"))
    sampled_labels = (
        labels.select(
            column(doc_id).alias("id"), column(label).try_cast("double").alias("label")
        )
        .filter("label IN (0, 1)")
        .join(texts.select("id").distinct(), "id", "left_semi")
        .orderBy(F.xxhash64("id"), "id", "label")
        .limit(max_rows)
    )
    examples = texts.join(broadcast_if_small(sampled_labels, max_rows), "id").select(
        "text", "label"
    )
    with workspace(docs.sparkSession) as materialise:
        yield materialise(examples.distinct())


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function, using ``tanh`` to avoid overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * logits)
