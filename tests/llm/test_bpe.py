"""Test BPE against the tokenizers library, and its segment trees against a linear scan."""

import json
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from boxtally.llm import bpe
from boxtally.llm.batches import lengths_to_offsets
from boxtally.llm.merge_trees import Merges, MinSegmentTrees
from boxtally.llm.queries import BYTE_BPE, WORD_BPE
from boxtally.llm.tokenizer_input import resolve_tokenizer_path
from tests.compare import to_sorted_tuples
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    add_conflicting_columns,
    make_documents,
    make_df,
)

FRAGMENTS = st.sampled_from(
    [" ", "  ", "\n", "'s", "'LL", "<|endoftext|>", "\u00a0", "\u0301"]
)
TEXTS = st.lists(
    FRAGMENTS | st.text(st.characters(max_codepoint=0xFF)) | st.text()
).map("".join)


@pytest.fixture(scope="module", params=[WORD_BPE, BYTE_BPE])
def path(request):
    return resolve_tokenizer_path(request.param)


@pytest.fixture(scope="module")
def library(path):
    return Tokenizer.from_file(str(path))


@pytest.fixture(scope="module")
def tokenizer(path):
    return bpe.BpeTokenizer(path)


def round_trip_with_library(library, text):
    ids = library.encode(text or "", add_special_tokens=False).ids
    return ids, library.decode(ids, skip_special_tokens=False)


def apply_merges_naively(word, merges):
    ranks = {(left, right): rank for rank, (left, right, _) in enumerate(merges)}
    while candidates := [
        (ranks[pair], i) for i, pair in enumerate(pairwise(word)) if pair in ranks
    ]:
        rank, i = min(candidates)
        word = [*word[:i], merges[rank][2], *word[i + 2 :]]
    return word


def test_segment_tree_roots_track_minimum_after_updates():
    rng = np.random.default_rng(0)
    leaves = rng.integers(0, 99, (5, 16))
    tree_ids = np.arange(5)
    trees = MinSegmentTrees(leaves)
    for _ in range(200):
        positions = rng.integers(0, 16, 5)
        values = rng.integers(0, 99, 5)
        leaves[tree_ids, positions] = values
        trees.update(tree_ids * 16 + positions, values)
        assert trees.roots(tree_ids).tolist() == leaves.min(axis=1).tolist()


@settings(deadline=None)
@given(
    st.lists(st.lists(st.integers(0, 3), max_size=40), min_size=1),
    st.lists(st.tuples(*[st.integers(0, 5)] * 3), max_size=20),
)
def test_merges_leftmost_lowest_rank_pair_first(words, merges):
    symbols = np.array(sum(words, []), np.int32)
    tokens, offsets = Merges(merges).apply(
        symbols, lengths_to_offsets(np.array(list(map(len, words))))
    )
    actual = [tokens[start:stop].tolist() for start, stop in pairwise(offsets)]
    assert actual == [apply_merges_naively(word, merges) for word in words]


@settings(deadline=None, max_examples=150)
@given(st.lists(TEXTS, min_size=1, max_size=4))
def test_round_trip_matches_library_for_arbitrary_text(tokenizer, library, texts):
    actual = [
        tuple(row.values()) for row in tokenizer.round_trip(pa.array(texts)).to_pylist()
    ]
    assert actual == [round_trip_with_library(library, text) for text in texts]


def test_encode_matches_library_for_all_latin1_pairs(tokenizer, library):
    texts = [" ".join(chr(a) + chr(b) for b in range(0x100)) for a in range(0x100)]
    expected = [round_trip_with_library(library, text)[0] for text in texts]
    assert tokenizer.encode(pa.array(texts)).to_pylist() == expected


def test_handles_edge_case_texts_and_conflicting_columns(spark, path, library):
    texts = [*EDGE_CASE_TEXTS, "Many words here. " * 60_000]
    docs = add_conflicting_columns(make_documents(spark, texts), "token_ids", "decoded")
    expected = [
        (i, *round_trip_with_library(library, text)) for i, text in enumerate(texts)
    ]
    assert (
        to_sorted_tuples(bpe.round_trip(docs, path), "doc_id", "token_ids", "decoded")
        == expected
    )
    decoded_df = bpe.decode(
        bpe.encode(docs.filter(f"doc_id < {len(EDGE_CASE_TEXTS)}"), path), path
    )
    assert (
        to_sorted_tuples(decoded_df, "doc_id", "token_ids", "decoded") == expected[:-1]
    )
    assert_conflicting_columns_preserved(bpe.round_trip(docs.limit(2), path))
    assert to_sorted_tuples(bpe.round_trip(make_documents(spark, []), path)) == []


def test_replaces_invalid_utf8_bytes(spark, path, library):
    docs = spark.sql("SELECT string(X'61FF62') AS text")
    assert to_sorted_tuples(bpe.encode(docs, path), "token_ids") == [
        round_trip_with_library(library, "a\ufffdb")[:1]
    ]


def test_decode_skips_invalid_token_ids(spark, path, library):
    rows = [(0, None), (1, []), (2, [500, None, -1, 10**8, 127, 501])]
    decoded_df = bpe.decode(make_df(spark, rows, "n int, token_ids array<long>"), path)
    expected = [(0, ""), (1, ""), (2, library.decode([500, 127, 501]))]
    assert to_sorted_tuples(decoded_df, "n", "decoded") == expected


def test_applies_custom_config_and_rejects_unsupported_options(tmp_path):
    config = json.loads(resolve_tokenizer_path(WORD_BPE).read_text())
    config |= {"normalizer": {"type": "NFKD"}, "pre_tokenizer": {"type": "Whitespace"}}
    config_path = tmp_path / "changed.json"
    config_path.write_text(json.dumps(config))
    library = Tokenizer.from_file(str(config_path))
    expected = [
        round_trip_with_library(library, text)[0] for text in EDGE_CASE_TEXTS[1:]
    ]
    assert (
        bpe.BpeTokenizer(config_path).encode(pa.array(EDGE_CASE_TEXTS[1:])).to_pylist()
        == expected
    )
    config["model"]["dropout"] = 0.1
    config_path.write_text(json.dumps(config))
    with pytest.raises(ValueError, match="dropout"):
        bpe.BpeTokenizer(config_path)
