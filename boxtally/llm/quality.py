"""A quality classifier: logistic regression on hashed word n-grams, trained with FTRL.

The updates are FTRL-Proximal, from McMahan et al., "Ad Click Prediction: a View from the Trenches"
(2013). Sample shards are trained in parallel, and their states are averaged after each epoch.

Each text is represented as lowercased words and as word shapes, such as ``Aa,`` or ``A!!``, with a
special marker for a word that repeats the previous one. Shapes let the model detect low-quality
text made of unseen words. The features are unigram and bigram frequencies of both representations,
so scores do not drift with text length. The bias is the log odds of the labels, so a text with
very few words scores close to the positive class prior.
"""

import math
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boxtally.llm.batches import (
    batch_udf,
    slice_by_weight,
    get_lengths,
    offsets_to_row_indices,
)
from boxtally.llm.columns import as_valid_utf8
from boxtally.llm.training import sigmoid, training_sample
from boxtally.llm.words import Words, extend, hash_texts

MAX_TRAINING_ROWS = 20_000
SHARD_BYTES = 8 << 20
BATCH_BYTES = 2 << 20
HASH_BITS = 18
# Added to the word count when computing frequencies, to avoid overconfidence on short texts.
SMOOTHING_WORDS = 4

_SHAPE_RULES = {r"[\p{Ll}\p{Lo}\p{Lm}\pM]+": "a", r"[\p{Lu}\p{Lt}]+": "A", r"\pN+": "0"}
_NOTHING, _DITTO = np.uint64(0), np.uint64(1)


@dataclass(frozen=True)
class FtrlParams:
    """FTRL settings: learning rate ``alpha / (beta + sqrt(n))``, regularisation and iterations."""

    alpha: float = 1.0
    beta: float = 0.05
    l1: float = 0.001
    l2: float = 0.01
    epochs: int = 2
    passes_per_epoch: int = 3

    def weights(self, z: np.ndarray, n: np.ndarray) -> np.ndarray:
        """Compute FTRL weights from the accumulated gradients ``z`` and squared gradients ``n``."""
        soft_thresholded = np.clip(z, -self.l1, self.l1) - z
        return soft_thresholded / ((self.beta + np.sqrt(n)) / self.alpha + self.l2)

    def learn(self, state: np.ndarray, bias: float, shard: pa.Table) -> pa.Table:
        """Train on one shard and return the deltas to ``z`` and ``n``, the rows of ``state``."""
        shard = shard.sort_by("order")
        examples = list(
            zip(_to_sparse_vectors(shard["text"]), shard["label"].to_pylist())
        )
        z, n = state.copy()
        for (slots, values), label in examples * self.passes_per_epoch:
            prev_z, prev_n = z[slots], n[slots]
            weights = self.weights(prev_z, prev_n)
            gradient = (sigmoid(bias + weights @ values) - label) * values
            n[slots] = new_n = prev_n + gradient**2
            z[slots] = (
                prev_z
                + gradient
                - (np.sqrt(new_n) - np.sqrt(prev_n)) / self.alpha * weights
            )
        updated = np.flatnonzero(n != state[1])
        return pa.table(
            {
                "slot": updated,
                "z": (z - state[0])[updated],
                "n": (n - state[1])[updated],
            }
        )


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    text: str = "text",
    doc_id: str = "doc_id",
    max_rows: int = MAX_TRAINING_ROWS,
    ftrl: FtrlParams = FtrlParams(),
) -> np.ndarray:
    """Train on at most ``max_rows`` documents and return one weight per hash slot, then the bias.

    Features come from the text only. Null labels are ignored and examples are deduplicated; see
    ``training_sample``. With no examples, all weights are zero and every score is 0.5.
    """
    state = np.zeros((2, 1 << HASH_BITS))
    with training_sample(docs, labels, label, text, doc_id, max_rows) as sample:
        log_odds = "ln((count_if(label = 1) + 1) / (count_if(label = 0) + 1))"
        total_bytes, bias = sample.selectExpr(
            "sum(octet_length(text))", log_odds
        ).first()
        n_shards = math.ceil((total_bytes or 1) / SHARD_BYTES)
        hashed = sample.withColumn("order", F.xxhash64("text", "label"))
        shards = hashed.withColumn("shard", F.pmod("order", F.lit(n_shards))).groupBy(
            "shard"
        )
        for _ in range(ftrl.epochs):
            deltas = shards.applyInArrow(
                lambda shard: ftrl.learn(state, bias, shard),
                "slot long, z double, n double",
            )
            slots, *sums = deltas.groupBy("slot").sum("z", "n").toArrow().columns
            state[:, slots.to_numpy()] += (
                np.array([total.to_numpy() for total in sums]) / n_shards
            )
    return np.append(ftrl.weights(*state), bias)


def score_quality(
    docs: DataFrame, weights: np.ndarray, text: str = "text", score: str = "score"
) -> DataFrame:
    """Add a ``score`` column with each full text's probability of label 1, without a shuffle.

    Null, empty and blank texts are scored from the bias alone. Identical texts get identical
    scores. An existing score column is overwritten, and all other columns are preserved. Empty
    input produces empty output.
    """

    def quality_score(texts: pa.Array) -> pa.Array:
        slots, offsets = _hash_features(texts)
        sums = np.bincount(
            offsets_to_row_indices(offsets), weights[slots].sum(axis=0), len(texts)
        )
        return pa.array(
            sigmoid(weights[-1] + sums / (np.diff(offsets) + SMOOTHING_WORDS))
        )

    return docs.withColumn(
        score, batch_udf(quality_score, "double")(as_valid_utf8(text))
    )


def _hash_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return hash slots for the four n-grams ending at each word, and each text's word offsets."""
    words = Words.of(texts)
    shapes = words.vocabulary
    for pattern, replacement in _SHAPE_RULES.items():
        encoded = shapes.dictionary_encode()
        shapes = pc.replace_substring_regex(encoded.dictionary, pattern, replacement)
        shapes = shapes.take(encoded.indices)
    text_starts = words.offsets[:-1][np.diff(words.offsets) > 0]

    def lag(hashes: np.ndarray) -> np.ndarray:
        shifted = np.roll(hashes, 1)
        shifted[text_starts] = _NOTHING
        return shifted

    word = hash_texts(pc.utf8_lower(words.vocabulary))[words.codes]
    shape = np.where(word == lag(word), _DITTO, ~hash_texts(shapes)[words.codes])
    ngrams = (word, extend(word, lag(word)), shape, extend(shape, lag(shape)))
    slots = [
        (hashes >> np.uint64(64 - HASH_BITS)).astype(np.int32) for hashes in ngrams
    ]
    return np.stack(slots), words.offsets


def _to_sparse_vectors(texts: pa.ChunkedArray) -> list[tuple[np.ndarray, np.ndarray]]:
    """Convert each text to a sparse vector of distinct hash slots and smoothed frequencies."""
    vectors = []
    for batch_slice in slice_by_weight(get_lengths(texts), BATCH_BYTES):
        slots, offsets = _hash_features(texts[batch_slice].combine_chunks())
        for start, stop in pairwise(offsets):
            indices, counts = np.unique(slots[:, start:stop], return_counts=True)
            vectors.append(
                (indices.astype(np.intp), counts / (stop - start + SMOOTHING_WORDS))
            )
    return vectors
