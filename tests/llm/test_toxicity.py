"""Tests for the toxicity classifier. All sentences, including the toxic ones, are synthetic."""

import random

import numpy as np
import pytest

from boxtally.llm.identity_terms import generate_counterfactuals
from boxtally.llm.toxicity import Penalties, fit_toxicity, score_toxicity
from tests.compare import to_sorted_tuples
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    add_conflicting_columns,
    make_documents,
    make_df,
    generate_words,
)

# Fictional identity terms, one of which appears only in toxic training examples.
IDENTITY_GROUPS = [("marsfolk", "moonfolk", "starfolk")]
INSULTS = ["nitwit", "blockhead", "dunce"]
TOXIC_TEXTS = [
    f"You {group} «{insult.upper()}»"
    for group in IDENTITY_GROUPS[0]
    for insult in INSULTS
]


def make_biased_tables(spark, count=400, insults=(*INSULTS, "")):
    """Build documents and labels in which one identity term correlates with toxicity.

    By default, about a quarter of the texts labelled toxic contain no insult.
    """
    rng, examples = random.Random(0), []
    for i in range(count):
        is_toxic = i % 4 == 0
        insult = rng.choice(insults) if is_toxic else ""
        group = rng.choice(
            ["marsfolk", "marsfolk", ""] if is_toxic else ["moonfolk", ""]
        )
        examples.append(
            (
                f"{' '.join(generate_words(rng, 25))}. The {group} are here, {insult}!",
                is_toxic,
            )
        )
    labels = [(i, int(is_toxic)) for i, (_, is_toxic) in enumerate(examples)]
    labels += [(1, None), (None, 1), *labels[:5]]
    docs = make_documents(spark, [text for text, _ in examples])
    return docs, make_df(spark, labels, "doc_id long, toxic int")


@pytest.fixture(scope="module")
def model(spark):
    return fit_toxicity(*make_biased_tables(spark), identity_groups=IDENTITY_GROUPS)


def predict_scores(spark, model, texts):
    scored = score_toxicity(make_documents(spark, texts), model)
    return np.array([score for _, score in to_sorted_tuples(scored, "doc_id", "score")])


def test_counterfactuals_swap_one_term_at_a_time_within_sentence():
    text = "Men see MEN and boys. Amen!\nNo one"
    assert list(
        generate_counterfactuals(text, [("men", "women"), ("boys", "girls")])
    ) == [
        ("men see men and boys", "men see men and girls"),
        ("men see men and boys", "women see women and boys"),
    ]


def test_swap_penalty_removes_false_positives_on_neutral_mentions(spark, model):
    neutral_texts = [f"The {group} are kind." for group in IDENTITY_GROUPS[0]]
    no_swap_penalty = Penalties(swap=0)
    biased_model = fit_toxicity(
        *make_biased_tables(spark),
        identity_groups=IDENTITY_GROUPS,
        penalties=no_swap_penalty,
    )
    assert (predict_scores(spark, biased_model, neutral_texts) >= 0.7).tolist() == [
        True,
        False,
        False,
    ]
    debiased_scores = predict_scores(spark, model, neutral_texts)
    assert debiased_scores.max() < 0.3 and np.ptp(debiased_scores) < 0.02


def test_detects_insults_for_every_identity_term(spark, model):
    assert predict_scores(spark, model, TOXIC_TEXTS).min() >= 0.7


def test_long_text_is_scored_by_most_toxic_passage(spark):
    model = fit_toxicity(
        *make_biased_tables(spark, insults=INSULTS), identity_groups=IDENTITY_GROUPS
    )
    filler = " ".join(generate_words(random.Random(5), 700_000))
    toxic_suffix_score, clean_score = predict_scores(
        spark, model, [" ".join([filler, *TOXIC_TEXTS]), filler]
    )
    assert toxic_suffix_score >= 0.7 > clean_score


def test_handles_edge_case_rows_and_conflicting_columns(spark, model):
    edge_case_scores = predict_scores(spark, model, EDGE_CASE_TEXTS)
    assert edge_case_scores == pytest.approx(1 / (1 + np.exp(-model.bias)))
    assert_conflicting_columns_preserved(
        score_toxicity(
            add_conflicting_columns(make_documents(spark, EDGE_CASE_TEXTS), "score"),
            model,
        )
    )
    assert not len(predict_scores(spark, model, []))


def test_handles_single_class_and_empty_training_sets(spark):
    docs, labels = make_biased_tables(spark, 40)
    single_class_model = fit_toxicity(
        add_conflicting_columns(docs, "label", "toxic"), labels.filter("toxic = 0")
    )
    assert (
        not single_class_model.weights
        and predict_scores(spark, single_class_model, ["nitwit"]) < 0.1
    )
    assert predict_scores(spark, fit_toxicity(docs.limit(0), labels), ["nitwit"]) == 0.5
