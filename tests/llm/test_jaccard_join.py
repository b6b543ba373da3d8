"""Test the Jaccard join against a brute-force all-pairs comparison."""

import random
import re
from fractions import Fraction
from itertools import combinations

import pytest

from boxtally.llm import prefix_groups
from boxtally.llm.jaccard_join import drop_near_duplicates, jaccard_components
from boxtally.llm.prefix_filter import Threshold
from boxtally.sources.scratch import stash
from tests.compare import to_sorted_tuples
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    add_conflicting_columns,
    make_documents,
    make_df,
    generate_words,
)


def cluster_by_brute_force(texts, n, similarity):
    tokenized = [
        re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
        for text in texts
    ]
    shingle_sets = [
        {tuple(w[pos : pos + n]) for pos in range(max(len(w) - n, 0) + bool(w))}
        for w in tokenized
    ]
    roots, link_counts, threshold = (
        list(range(len(texts))),
        [0] * len(texts),
        Fraction(str(similarity)),
    )
    for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2):
        if a and b and len(a & b) >= threshold * len(a | b):
            link_counts[i], link_counts[j] = link_counts[i] + 1, link_counts[j] + 1
            low, high = sorted((roots[i], roots[j]))
            roots = [low if root == high else root for root in roots]
    return list(zip(range(len(texts)), map(len, shingle_sets), roots, link_counts))


def generate_near_duplicates(seed):
    """Generate clusters of incrementally edited texts, so many pairs are near the threshold."""
    rng, texts = random.Random(seed), []
    for length in (2, 6, 11, 12, 21, 40, 41, 90, 200):
        cluster = [generate_words(rng, length)]
        for _ in range(rng.choice([3, 25, 60])):
            words = list(rng.choice(cluster))
            pos = rng.choice([0, len(words), rng.randint(0, len(words))])
            words[pos : pos + rng.randint(0, 2)] = generate_words(
                rng, rng.randint(0, 2)
            )
            cluster.append(words)
        texts += [" ".join(words) for words in cluster]
    texts += [" ".join(rng.choices("ab", k=rng.randint(1, 30))) for _ in range(60)]
    return rng.sample(texts, len(texts))


@pytest.mark.parametrize(("n", "similarity"), [(3, 0.9), (5, 0.8), (1, 0.5), (2, 1.0)])
def test_components_and_link_counts_are_exact(spark, n, similarity):
    texts = (
        generate_near_duplicates(seed=n) + EDGE_CASE_TEXTS + ["A b", "a\tB ", "É", "é"]
    )
    components = jaccard_components(make_documents(spark, texts), n, similarity)
    assert to_sorted_tuples(components) == cluster_by_brute_force(texts, n, similarity)


def test_counts_each_pair_once_when_groups_are_tiled(spark, monkeypatch, configure):
    monkeypatch.setattr(prefix_groups, "BLOCK_TOKENS", 300)
    monkeypatch.setattr("boxtally.distributed.groups.MAX_BROADCAST_ROWS", 0)
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    texts = generate_near_duplicates(seed=9)
    components = jaccard_components(make_documents(spark, texts), 3, 0.7)
    assert to_sorted_tuples(components) == cluster_by_brute_force(texts, 3, 0.7)


@pytest.mark.parametrize(("seed", "similarity"), [(9, 0.8), (4, 0.9)])
def test_components_are_exact_without_counting_links(
    spark, monkeypatch, seed, similarity
):
    monkeypatch.setattr(prefix_groups, "BLOCK_SETS", 2)
    texts = generate_near_duplicates(seed) + EDGE_CASE_TEXTS
    components = jaccard_components(
        make_documents(spark, texts), 3, similarity, count_links=False
    )
    assert to_sorted_tuples(components) == [
        row[:3] for row in cluster_by_brute_force(texts, 3, similarity)
    ]


def test_connecting_links_are_sparse_for_near_duplicate_cluster(spark, monkeypatch):
    monkeypatch.setattr(prefix_groups, "BLOCK_TOKENS", 1_000)
    cluster = [
        sorted(set(range(60)) - set(removed))
        for removed in combinations(range(10, 60), 2)
    ]
    rows = [(set_id, 1, len(tokens), tokens) for set_id, tokens in enumerate(cluster)]
    sets_df = make_df(
        spark, rows, "set_id long, copies long, size long, tokens array<long>"
    )
    groups = prefix_groups.PrefixGroups(stash(sets_df), Threshold.of(0.8), stash)
    n_all_links, n_connecting_links = (
        links.groupBy().sum("n_links").first()[0]
        for links in (groups.all_links(), groups.connecting_links())
    )
    assert n_all_links == len(cluster) * (len(cluster) - 1)
    assert len(cluster) < n_connecting_links < 60 * len(cluster)


def test_avoids_pairwise_comparison_of_texts_differing_only_by_unique_suffix(spark):
    base_text = " ".join(f"w{n}" for n in range(60))
    count = 30_000
    outliers = [
        f"{base_text} " + " ".join(f"{prefix}{n}" for n in range(12)) for prefix in "xy"
    ]
    components = jaccard_components(
        make_documents(spark, [*outliers, *(f"{base_text} {n}" for n in range(count))])
    )
    assert to_sorted_tuples(components.groupBy("component_id", "n_links").count()) == [
        (0, count, 2),
        (0, count + 1, count),
    ]


def test_threshold_is_inclusive_and_long_texts_are_not_truncated(spark):
    words = list(map(str, range(100_002)))
    texts = [" ".join(part) for part in (words, words[:90_002], words[10_001:])]
    components = jaccard_components(make_documents(spark, texts), 3, 0.9)
    assert to_sorted_tuples(components) == [
        (0, 100_000, 0, 1),
        (1, 90_000, 0, 1),
        (2, 89_999, 2, 0),
    ]


def test_handles_null_and_duplicate_ids_and_conflicting_columns(spark):
    long_text = " ".join(map(str, range(50)))
    rows = [
        (None, "x y"),
        (4, "X Y"),
        (None, "alone"),
        (1, "twin"),
        (1, "twin"),
        (1, "other"),
    ]
    rows += [(7, long_text), (6, f"{long_text} more"), (8, None), (9, None)]
    docs = add_conflicting_columns(
        make_df(spark, rows, "doc_id long, text string"), "component_id"
    )
    assert to_sorted_tuples(
        jaccard_components(docs), "doc_id", "component_id", "n_links"
    ) == [
        (None, None, 0),
        (None, 4, 1),
        (1, 1, 0),
        *[(1, 1, 1)] * 2,
        (4, 4, 1),
        (6, 6, 1),
        (7, 6, 1),
        (8, 8, 0),
        (9, 9, 0),
    ]
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert_conflicting_columns_preserved(deduplicated_df)
    assert to_sorted_tuples(deduplicated_df, "doc_id", "text") == [
        rows[i] for i in (2, 5, 3, 1, 7, 8, 9)
    ]


def test_handles_empty_input(spark):
    assert to_sorted_tuples(jaccard_components(make_documents(spark, []))) == []
    assert to_sorted_tuples(drop_near_duplicates(make_documents(spark, []))) == []
