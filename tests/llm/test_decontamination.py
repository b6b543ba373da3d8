"""Test decontamination against exhaustive alignment, using synthetic texts with random edits."""

import random

import numpy as np
import pyarrow as pa
import pytest

from boxtally.llm import qgram_search
from boxtally.llm.decontamination import drop_contaminated, find_contamination
from boxtally.llm.qgram_search import QGramIndex, normalise
from tests.compare import to_sorted_tuples
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    add_conflicting_columns,
    make_documents,
    make_df,
    generate_words,
)

ITEMS_SCHEMA = "item_id long, text string"
QUESTION = "Which river runs through the old town of Élanburg?"


def min_edit_distance(pattern, text):
    text_codes = np.array(list(map(ord, text)))
    offsets = np.arange(len(text) + 1)
    row = np.zeros_like(offsets)
    for character in pattern:
        row = np.append(
            row[0] + 1,
            np.minimum(row[1:] + 1, row[:-1] + (text_codes != ord(character))),
        )
        row = np.minimum.accumulate(row - offsets) + offsets
    return row.min()


def find_closest_passage(pattern, text, min_length, error_rate):
    """Return the minimum edit distance and its earliest end offset, or None if nothing matches.

    Exhaustively aligns the passages at every offset of ``pattern`` against ``text``.
    """
    pattern_codes, text_codes = (
        np.array(list(map(ord, string))) for string in (pattern, text)
    )
    offsets = np.arange(len(text) + 1)
    distances = np.zeros((len(pattern) + 1, len(offsets)), int)
    matches = []
    for length in range(1, len(pattern) + 1):
        substitution_costs = distances[:-1, :-1] + (
            text_codes != pattern_codes[length - 1 :, None]
        )
        distances = distances[:-1] + 1
        distances[:, 1:] = np.minimum(distances[:, 1:], substitution_costs)
        distances = np.minimum.accumulate(distances - offsets, axis=1) + offsets
        if (
            length >= min(min_length, len(pattern))
            and distances.min() <= length * error_rate + 1e-9
        ):
            matches.append((distances.min(), distances.min(axis=0).argmin()))
    return min(matches, default=None)


def apply_random_edits(rng, text, edits, alphabet):
    for _ in range(edits):
        pos = rng.randrange(len(text))
        char = rng.choice(alphabet)
        text = (
            text[:pos] + rng.choice(["", char, char + text[pos]]) + text[pos + 1 :]
            or char
        )
    return text


def collect_matches(spark, texts, items, **options):
    matches_df = find_contamination(
        make_documents(spark, texts), make_df(spark, items, ITEMS_SCHEMA), **options
    )
    return [
        [tuple(m.values()) for m in matches]
        for _, matches in to_sorted_tuples(matches_df, "doc_id", "matches")
    ]


@pytest.mark.parametrize(
    "alphabet", ["ab", "abcdé", "".join(map(chr, range(0x4E00, 0x5000)))]
)
@pytest.mark.parametrize(
    ("error_rate", "hits_at_once"), [(0, 10**6), (0.1, 500), (0.25, 10**6)]
)
def test_qgram_filter_has_no_false_negatives(
    monkeypatch, alphabet, error_rate, hits_at_once
):
    monkeypatch.setattr(qgram_search, "HITS_AT_ONCE", hits_at_once)
    rng = random.Random(4)

    def random_text(length):
        return "".join(rng.choices(alphabet, k=length))

    patterns = [random_text(length) for length in (3, 10, 19, 20, 47, 80, 131)]
    texts = [""]
    for pattern in patterns * 12:
        mutated = apply_random_edits(
            rng, pattern, rng.randint(0, len(pattern) // 5), alphabet
        )
        texts.append(
            random_text(rng.choice([0, 0, 5, 90]))
            + mutated
            + random_text(rng.choice([0, 40]))
        )
    texts += [patterns[-1][:70], patterns[-1][70:], patterns[-1][9:], patterns[-1][:-9]]
    min_edits = {}
    index = QGramIndex(patterns, error_rate)
    for text, pattern, edits, start, end in index.search(pa.array(texts)).T.tolist():
        assert min_edit_distance(patterns[pattern], texts[text][start:end]) <= edits
        min_edits[text, pattern] = min(edits, min_edits.get((text, pattern), edits))
    assert min_edits == {
        (t, p): edits
        for t, text in enumerate(texts)
        for p, pattern in enumerate(patterns)
        if (edits := min_edit_distance(pattern, text)) <= len(pattern) * error_rate
    }


@pytest.mark.parametrize(
    "alphabet", ["ab", "abcdé", "".join(map(chr, range(0x4E00, 0x5000)))]
)
@pytest.mark.parametrize(
    ("error_rate", "shortest"), [(0, 12), (0.1, 30), (0.1, 80), (0.25, 17)]
)
def test_finds_passages_at_any_offset_and_length(alphabet, error_rate, shortest):
    rng = random.Random(5)

    def random_text(length):
        return "".join(rng.choices(alphabet, k=length))

    patterns = [random_text(length) for length in (25, 81, 159, 290)]
    texts = [""]
    best_matches = {}
    for pattern in patterns * 8:
        length = min(len(pattern), rng.randint(shortest - 5, 2 * shortest))
        excerpt = pattern[rng.randint(0, len(pattern) - length) :][:length]
        mutated = apply_random_edits(
            rng, excerpt, rng.randint(0, length // 5), alphabet
        )
        texts.append(
            random_text(rng.choice([0, 30]))
            + mutated
            + random_text(rng.choice([0, 30]))
        )
    index = QGramIndex(patterns, error_rate, passage_length=shortest)
    for text, pattern, edits, _, end in index.search(pa.array(texts)).T.tolist():
        best_matches[text, pattern] = min(
            (edits, end), best_matches.get((text, pattern), (edits, end))
        )
    assert best_matches and best_matches == {
        (t, p): closest
        for t, text in enumerate(texts)
        for p, pattern in enumerate(patterns)
        if (closest := find_closest_passage(pattern, text, shortest, error_rate))
    }


@pytest.mark.parametrize("length", [100, 159, 160, 239, 1_000])
def test_finds_excerpt_at_every_offset(spark, length):
    item = " ".join(generate_words(random.Random(length), length))[: length - 1] + "."
    texts = [f"### {item[:60]} ###"] + [
        f"###{item[i : i + 80]}###" for i in range(length - 79)
    ]
    assert collect_matches(spark, texts, [(1, item)]) == [[]] + [[(1, 0, 3, 83)]] * (
        length - 79
    )


def test_edit_budget_scales_with_passage_length(spark):
    item = "".join(map(chr, range(0x4E00, 0x4E00 + 300)))
    texts = [item[40:94] + "#" * edits + item[94 + edits : 160] for edits in (12, 13)]
    assert collect_matches(spark, texts, [(1, item)]) == [[(1, 12, 0, 120)], []]


def test_leading_space_matches_regardless_of_previous_text():
    index = QGramIndex([normalise(QUESTION)], 0, passage_length=11)
    assert set(index.search(pa.array([" river runs ", "", " river runs "]))[0]) == {
        0,
        2,
    }


def test_normalizes_case_and_whitespace_and_reports_original_offsets(spark):
    unnormalized = QUESTION.upper().replace(" ", " \n\u00a0")
    texts = [
        f"🏀  {unnormalized} end",
        QUESTION.replace("river", "rivet"),
        QUESTION[:30],
        QUESTION * 2,
    ]
    assert normalise(unnormalized) == QUESTION.lower()
    assert collect_matches(spark, texts, [(1, QUESTION)]) == [
        [(1, 0, 3, 3 + len(unnormalized))],
        [(1, 1, 0, len(QUESTION))],
        [],
        [(1, 0, 0, len(QUESTION))],
    ]


def test_finds_long_item_excerpt_at_end_of_long_document(spark):
    item = " ".join(generate_words(random.Random(1), 2_000))
    filler = " ".join(generate_words(random.Random(2), 250_000))
    actual = collect_matches(spark, [filler + item[5_000:5_200], filler], [(8, item)])
    assert [[match[:2] for match in matches] for matches in actual] == [[(8, 0)], []]


def test_matches_are_independent_of_benchmark_block_size(spark):
    items = [(n, " ".join(generate_words(random.Random(n), 20))) for n in range(12)]
    texts = [f"{a} and {b}" for (_, a), (_, b) in zip(items, items[5:])] + ["nothing"]
    items += [(item_id, f"{text[:-3]}!") for item_id, text in items]
    single_block_matches = collect_matches(spark, texts, items)
    assert [len(matches) for matches in single_block_matches] == [2] * 7 + [0]
    assert (
        collect_matches(spark, texts, items, block_characters=1_000)
        == single_block_matches
    )


@pytest.mark.parametrize("broadcast_rows", [0, 100])
def test_multi_block_search_keeps_edge_case_rows_without_materializing_corpus(
    spark, configure, monkeypatch, broadcast_rows
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(
        "boxtally.distributed.groups.MAX_BROADCAST_ROWS", broadcast_rows
    )
    docs = add_conflicting_columns(
        make_documents(spark, [*EDGE_CASE_TEXTS, QUESTION, QUESTION]), "find", "key"
    )
    items = make_df(
        spark, [(None, QUESTION), (2, QUESTION), (3, None), (4, "brief")], ITEMS_SCHEMA
    )
    multi_block_df = find_contamination(docs, items, block_characters=40)
    single_block_df = find_contamination(docs, items)
    assert multi_block_df.columns == single_block_df.columns
    assert to_sorted_tuples(multi_block_df, "doc_id", "matches") == to_sorted_tuples(
        single_block_df, "doc_id", "matches"
    )
    assert_conflicting_columns_preserved(multi_block_df)
    assert spark.read.parquet(*multi_block_df.inputFiles()).count() == 1


def test_handles_edge_case_documents_and_items(spark):
    items = [
        (None, QUESTION),
        (2, QUESTION),
        (2, QUESTION),
        (3, None),
        (4, " "),
        (5, "twice"),
    ]
    actual = collect_matches(spark, [*EDGE_CASE_TEXTS, QUESTION, QUESTION], items)
    question_matches = [(item_id, 0, 0, len(QUESTION)) for item_id in (None, 2)]
    assert actual == [[]] * len(EDGE_CASE_TEXTS) + [question_matches] * 2
    assert (
        collect_matches(spark, [QUESTION], [])
        == collect_matches(spark, [QUESTION], items[3:])
        == [[]]
    )
    assert collect_matches(spark, [], items) == []


def test_drop_contaminated_preserves_columns(spark):
    docs = add_conflicting_columns(
        make_documents(spark, [QUESTION, "clean", None]), "matches"
    )
    clean_df = drop_contaminated(
        docs, add_conflicting_columns(make_df(spark, [(1, QUESTION)], ITEMS_SCHEMA))
    )
    assert clean_df.columns == docs.columns
    assert to_sorted_tuples(clean_df, "doc_id", "matches") == [(1, "mine"), (2, "mine")]
    assert_conflicting_columns_preserved(clean_df)
