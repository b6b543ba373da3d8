"""A toxicity classifier with a counterfactual fairness penalty on identity terms.

The model is a logistic regression on term frequencies, where a term is a word or a stem. Weights
are non-negative, so polite words cannot offset an insult. Spark counts the terms in the sample and
selects those associated with toxic texts. The weights of that lexicon are then fitted to minimise

    log loss + swap_penalty * (logit(sentence) - logit(swapped sentence))^2 + l1 * w + l2 * w^2 / 2

This is the counterfactual logit pairing of Garg et al., "Counterfactual Fairness in Text
Classification through Robustness" (2019). Without it, an identity term that appears mostly in
abusive training texts would itself become a predictor of toxicity.
"""

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from itertools import batched, chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from boxtally.llm.batches import batch_udf, lengths_to_offsets, split_batches_by_size
from boxtally.llm.columns import as_valid_utf8
from boxtally.llm.identity_terms import IDENTITY_GROUPS, generate_counterfactuals
from boxtally.llm.terms import Sparse, Terms
from boxtally.llm.training import sigmoid, training_sample

MAX_TRAINING_ROWS = 20_000
MAX_TERMS = 4_096
# Critical value of the G-test for independence of term and label, at p = 0.01.
MIN_G_STATISTIC = 6.63
# Maximum passage length, as a multiple of the median training text length.
PASSAGE_LENGTHS = 4
TERM_COUNT_BATCH_BYTES = 2 << 20
COUNTERFACTUALS_PER_BATCH = 256
STEPS, STEP_SIZES = 600, (0.5, 0.002)


@dataclass(frozen=True)
class ToxicityModel:
    """A linear model whose logit is ``bias`` plus the weighted sum of a text's term rates.

    A rate is a count per ``typical_words``, the median length of the training texts. Rates are
    smoothed by adding that many words to the text length, to avoid extreme values on short texts.
    """

    weights: dict[str, float]
    bias: float
    typical_words: int


@dataclass(frozen=True)
class Penalties:
    """Coefficients for the counterfactual swap penalty and for L1 and L2 regularisation."""

    swap: float = 1.0
    l1: float = 0.005
    l2: float = 0.05


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "toxic",
    text: str = "text",
    doc_id: str = "doc_id",
    identity_groups: Sequence[Sequence[str]] = IDENTITY_GROUPS,
    penalties: Penalties = Penalties(),
    max_rows: int = MAX_TRAINING_ROWS,
    max_terms: int = MAX_TERMS,
) -> ToxicityModel:
    """Fit at most ``max_terms`` weights on at most ``max_rows`` labelled documents.

    The two limits also bound the memory used by the final fit. Features come from the text only.
    Null labels are ignored and examples are deduplicated; see ``training_sample``. A single-class
    sample produces a bias-only model, and an empty sample produces a model that always scores 0.5.
    """
    with training_sample(docs, labels, label, text, doc_id, max_rows) as sample:
        lexicon = _select_toxic_terms(sample, max_terms)
        terms = lexicon["term"].combine_chunks()
        typical_words = round(
            sample.select(F.median(F.size(F.split("text", " ")))).first()[0] or 1
        )

        def term_rates(texts: pa.Array) -> pa.Array:
            matches = Terms.of(texts, terms)
            scales = _rate_per_occurrence(matches.n_words, typical_words)
            rates = replace(matches.counts, values=scales[matches.counts.rows])
            return pa.StructArray.from_arrays(rates.to_lists(), ["terms", "rates"])

        rates = batch_udf(term_rates, "terms array<int>, rates array<double>")("text")
        features = sample.withColumns(
            {"own": rates, "order": F.xxhash64("text", "label")}
        )
        examples = features.select("own.*", "label", "order").toArrow().sort_by("order")
        swaps = _swaps(sample, identity_groups, terms, typical_words).toArrow()
    *weights, bias = _minimise_loss(
        examples, swaps, lexicon["strength"].to_numpy(), penalties
    ).tolist()
    return ToxicityModel(
        {t: w for t, w in zip(terms.to_pylist(), weights) if w > 0}, bias, typical_words
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, text: str = "text", score: str = "score"
) -> DataFrame:
    """Add a ``score`` column with each full text's probability of being toxic, without a shuffle.

    Each text is split evenly into passages not much longer than the training texts and gets the
    maximum passage score, so a long benign text cannot dilute a toxic section. The trade-off is
    that each passage is another chance of a false positive, which matters if the labels were noisy.

    Null, empty and blank texts are scored from the bias alone. Identical texts get identical
    scores. An existing score column is overwritten, and all other columns are preserved. Empty
    input produces empty output.
    """
    terms = pa.array(list(model.weights), pa.string())
    weights = np.array(list(model.weights.values()))

    def toxicity_score(texts: pa.Array) -> pa.Array:
        matches = Terms.of(texts, terms)
        n_words = matches.n_words
        rows = matches.counts.rows
        n_passages = np.maximum(
            -(-n_words // (PASSAGE_LENGTHS * model.typical_words)), 1
        )
        offsets = lengths_to_offsets(n_passages)
        passage_ids = offsets[rows] + matches.places * n_passages[rows] // n_words[rows]
        sums = replace(matches.counts, n_rows=offsets[-1], rows=passage_ids).dot(
            weights
        )
        scales = _rate_per_occurrence(n_words / n_passages, model.typical_words)
        return pa.array(
            sigmoid(model.bias + np.maximum.reduceat(sums, offsets[:-1]) * scales)
        )

    return docs.withColumn(
        score, batch_udf(toxicity_score, "double")(as_valid_utf8(text))
    )


def _rate_per_occurrence(n_words: np.ndarray, typical_words: int) -> np.ndarray:
    return typical_words / (n_words + typical_words)


def _select_toxic_terms(sample: DataFrame, max_terms: int) -> pa.Table:
    """Select the terms most significantly overrepresented in toxic texts, using a G-test.

    A term's ``strength`` is the log ratio of its document frequencies in toxic and non-toxic texts.
    """
    n_texts, n_toxic = sample.select(
        F.count("*"), F.count_if(F.col("label") == 1)
    ).first()
    counts = sample.mapInArrow(_count_terms, "term string, texts long, toxic long")
    counts = counts.groupBy("term").agg(
        *(F.sum(name).alias(name) for name in ("texts", "toxic"))
    )
    texts, toxic = F.col("texts"), F.col("toxic")

    def log_likelihood(successes: Column, trials: Column) -> Column:
        parts = [
            n * F.ln(F.try_divide(n, trials)) for n in (successes, trials - successes)
        ]
        return F.zeroifnull(parts[0]) + F.zeroifnull(parts[1])

    alt_loglik = log_likelihood(toxic, texts) + log_likelihood(
        n_toxic - toxic, n_texts - texts
    )
    g_statistic = 2 * (alt_loglik - log_likelihood(F.lit(n_toxic), F.lit(n_texts)))
    strength = F.ln(
        toxic / (n_toxic + 1) * (n_texts - n_toxic + 1) / (texts - toxic + 1)
    )
    return (
        counts.filter((g_statistic >= MIN_G_STATISTIC) & (strength > 0))
        .orderBy(g_statistic.desc(), "term")
        .limit(max_terms)
        .select("term", strength.alias("strength"))
        .toArrow()
    )


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches_by_size(batches, "text", TERM_COUNT_BATCH_BYTES):
        matches = Terms.of(batch["text"])
        doc_terms = Sparse.from_lists(*matches.counts.to_lists())
        n_terms = len(matches.lexicon)
        doc_counts = np.bincount(doc_terms.columns, minlength=n_terms)
        toxic_counts = np.bincount(
            doc_terms.columns[batch["label"].to_numpy()[doc_terms.rows] == 1],
            minlength=n_terms,
        )
        yield pa.record_batch(
            {"term": matches.lexicon, "texts": doc_counts, "toxic": toxic_counts}
        )


def _swaps(
    sample: DataFrame,
    groups: Sequence[Sequence[str]],
    lexicon: pa.Array,
    typical_words: int,
) -> DataFrame:
    """Compute the term count deltas caused by swapping identity terms in the labelled sentences.

    Swaps with the same ``terms`` and ``changes`` are aggregated into one row. Its ``scale`` is the
    sum of the squared count-to-rate factors of their sentences.
    """
    identity_pattern = "|".join(re.escape(term) for group in groups for term in group)

    def swap_sentences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_size(batches, "text"):
            has_identity_term = pc.match_substring_regex(
                batch["text"], identity_pattern, ignore_case=True
            )
            texts = batch["text"].filter(has_identity_term).to_pylist()
            pairs = (
                pair
                for text in texts
                for pair in generate_counterfactuals(text, groups)
            )
            for pair_batch in batched(pairs, COUNTERFACTUALS_PER_BATCH):
                # Even rows are the original sentences, and odd rows are their counterfactuals.
                matches = Terms.of(
                    pa.array(list(chain.from_iterable(pair_batch))), lexicon
                )
                pair_ids, is_swapped = np.divmod(matches.counts.rows, 2)
                deltas = Sparse(
                    len(pair_batch),
                    pair_ids,
                    matches.counts.columns,
                    2.0 * is_swapped - 1,
                )
                scales = _rate_per_occurrence(matches.n_words[::2], typical_words) ** 2
                yield pa.record_batch(
                    [*deltas.to_lists(), scales], ["terms", "changes", "scale"]
                )

    return (
        sample.select("text")
        .mapInArrow(
            swap_sentences, "terms array<int>, changes array<double>, scale double"
        )
        .groupBy("terms", "changes")
        .agg(F.sum("scale").alias("scale"))
    )


def _minimise_loss(
    examples: pa.Table, swaps: pa.Table, strength: np.ndarray, penalties: Penalties
) -> np.ndarray:
    """Run projected Adam with a decaying learning rate, and return the weights, then the bias.

    L1 and L2 regularisation apply to each weight divided by its term's strength, so among
    correlated terms the weight goes to the one with the strongest evidence.
    """
    rates = Sparse.from_lists(examples["terms"], examples["rates"])
    deltas = Sparse.from_lists(swaps["terms"], swaps["changes"])
    labels = examples["label"].to_numpy()
    scales = swaps["scale"].to_numpy()
    n_terms = len(strength)

    def compute_gradient(weights: np.ndarray, bias: float) -> np.ndarray:
        errors = sigmoid(rates.dot(weights) + bias) - labels
        grad = rates.transposed_dot(errors, n_terms)
        grad += deltas.transposed_dot(
            2 * penalties.swap * scales * deltas.dot(weights), n_terms
        )
        grad += penalties.l1 / strength + penalties.l2 * weights / strength**2
        return np.append(grad, errors.sum() + penalties.l2 * bias)

    params, moment1, moment2 = np.zeros((3, n_terms + 1))
    for step, lr in enumerate(np.geomspace(*STEP_SIZES, STEPS), 1):
        grad = compute_gradient(params[:-1], params[-1])
        moment1 = 0.9 * moment1 + 0.1 * grad
        moment2 = 0.95 * moment2 + 0.05 * grad**2
        params -= (
            lr
            * moment1
            / (1 - 0.9**step)
            / (np.sqrt(moment2 / (1 - 0.95**step)) + 1e-9)
        )
        params[:-1] = np.maximum(params[:-1], 0)
    return params
