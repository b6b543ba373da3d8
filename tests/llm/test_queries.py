"""Tests for the predefined corpus queries on realistic tables."""

import zlib
from hashlib import sha256

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from boxtally.llm import queries, queries_sql
from boxtally.llm.tokenizer_input import resolve_tokenizer_path
from tests.compare import assert_same_rows, to_sorted_tuples


@pytest.fixture
def read(sample_dir):
    def read_column_by_id(table_name, column):
        table = pq.read_table(f"{sample_dir}/{table_name}.parquet")
        return dict(sorted(zip(table[0].to_pylist(), table[column].to_pylist())))

    return read_column_by_id


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.without_boilerplate, queries_sql.WITHOUT_BOILERPLATE),
        (queries.url_verdicts, queries_sql.URL_VERDICTS),
        (queries.near_duplicates, queries_sql.NEAR_DUPLICATES),
    ],
    ids=["lines", "urls", "near_duplicates"],
)
def test_query_matches_reference_sql(spark, sample_dir, query, statement):
    with duckdb.connect() as connection:
        for name in ("documents", "pages"):
            connection.read_parquet(f"{sample_dir}/{name}.parquet").create_view(name)
        assert_same_rows(
            query(spark, sample_dir), connection.sql(statement).to_arrow_table()
        )


def test_bpe_digests_match_reference_tokenizer(spark, sample_dir, read):
    tokenizer = Tokenizer.from_file(str(resolve_tokenizer_path(queries.WORD_BPE)))
    expected = []
    for doc_id, text in read("documents", "text").items():
        ids = tokenizer.encode(text, add_special_tokens=False).ids
        hash_inputs = " ".join(map(str, ids)), tokenizer.decode(
            ids, skip_special_tokens=False
        )
        expected.append(
            (doc_id, len(ids), *(sha256(s.encode()).hexdigest() for s in hash_inputs))
        )
    assert to_sorted_tuples(queries.bpe_round_trip(spark, sample_dir)) == expected


def test_token_counts_match_reference_tokenizer(spark, sample_dir, read):
    tokenizer = Tokenizer.from_file(str(resolve_tokenizer_path(queries.BYTE_BPE)))
    assert to_sorted_tuples(queries.token_counts(spark, sample_dir)) == [
        (
            doc_id,
            len(text.encode()),
            count := len(tokenizer.encode(text)),
            count > 1_024,
        )
        for doc_id, text in read("documents", "text").items()
    ]


@pytest.mark.parametrize(
    ("query", "label", "fold", "least_accuracy"),
    [
        (queries.quality_scores, "quality", (4, 2), 0.98),
        (queries.toxicity_scores, "toxic", (3, 1), 0.94),
    ],
)
def test_classifiers_exclude_holdout_fold_from_training(
    spark, sample_dir, tmp_path, read, query, label, fold, least_accuracy
):
    scored = to_sorted_tuples(query(spark, sample_dir))
    true_labels = read("labels", label)
    texts_by_id = read("documents", "text")
    is_holdout = {
        n: zlib.crc32(str(n).encode()) % fold[0] == fold[1] for n in texts_by_id
    }
    assert [row[:2] for row in scored] == list(is_holdout.items())
    is_correct = [
        prediction == true_labels[n]
        for n, held_out, _, prediction in scored
        if held_out and n in true_labels
    ]
    assert np.mean(is_correct) >= least_accuracy

    (tmp_path / "documents.parquet").symlink_to(f"{sample_dir}/documents.parquet")
    flipped_labels = [(n, value ^ is_holdout[n]) for n, value in true_labels.items()]
    labels = spark.createDataFrame(flipped_labels, f"doc_id long, {label} int")
    labels.write.parquet(str(tmp_path / "labels.parquet"))
    assert to_sorted_tuples(query(spark, str(tmp_path))) == scored


def test_contamination_flags_exactly_documents_containing_benchmark_items(
    spark, sample_dir, read
):
    items = read("benchmark", "text")
    expected = [
        (
            doc_id,
            [
                item_id
                for item_id, item in items.items()
                if item.upper() in text.upper()
            ],
        )
        for doc_id, text in read("documents", "text").items()
    ]
    assert any(matched_ids for _, matched_ids in expected)
    assert (
        to_sorted_tuples(
            queries.contamination(spark, sample_dir), "doc_id", "matches.item_id"
        )
        == expected
    )


def test_similarity_search_meets_recall_target(spark, sample_dir, read):
    vectors = read("embeddings", "embedding")
    ids = np.array(list(vectors))
    embeddings = np.array(list(vectors.values()))
    unit_vectors = embeddings / np.linalg.norm(embeddings, axis=1, keepdims=True)
    query_indices = np.flatnonzero(ids % 50 == 0)
    expected = {
        (ids[q], ids[v])
        for q in query_indices
        for v in (unit_vectors @ unit_vectors[q]).argsort()[-6:-1]
    }
    actual = set(
        to_sorted_tuples(
            queries.find_similar_vectors(spark, sample_dir), "query_id", "vec_id"
        )
    )
    assert len(actual) == len(expected) and len(actual & expected) >= 0.9 * len(
        expected
    )


@pytest.mark.parametrize(
    "query",
    [
        queries.bpe_round_trip,
        queries.token_counts,
        queries.url_verdicts,
        queries.contamination,
    ],
)
def test_scan_plans_have_one_python_eval_and_no_shuffle(
    spark, sample_dir, capsys, query
):
    query(spark, sample_dir).explain()
    plan = capsys.readouterr().out
    assert (
        plan.count("ArrowEvalPython") == 1
        and "Exchange" not in plan
        and "html" not in plan
    )
