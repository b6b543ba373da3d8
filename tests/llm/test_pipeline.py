"""Tests for the corpus pipeline on realistic documents and synthetic cases."""

import random

import pytest

import corpus_pipeline
from boxtally.llm.queries import read_table
from boxtally.sources.scratch import stash
from tests.compare import to_sorted_tuples
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    add_conflicting_columns,
    make_df,
    generate_words,
)

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="module")
def stages(spark, sample_dir):
    def run_stages(docs):
        results = {}
        for name, stage in corpus_pipeline.STAGES:
            results[name] = docs = stash(stage(spark, docs, sample_dir))
        return results

    return run_stages


def test_each_stage_applies_and_preserves_clean_documents(spark, sample_dir, stages):
    high_quality_labels = read_table(spark, sample_dir, "labels").filter("quality = 1")
    high_quality_docs = read_table(spark, sample_dir, "documents").join(
        high_quality_labels, "doc_id", "semi"
    )
    words = " ".join(
        text
        for (text,) in to_sorted_tuples(high_quality_docs.select("text").distinct())
    ).split()
    texts = [" ".join(words[i : 40 * 150 : 40]) for i in range(12)]
    (benchmark_text,) = to_sorted_tuples(
        read_table(spark, sample_dir, "benchmark"), "text"
    )[0]
    bad_texts_by_id = {
        20: "BUY!! NOW!! " * 60,
        21: texts[0],
        22: f"{texts[1]} and more",
        23: f"{texts[10]} {benchmark_text[:40]}x{benchmark_text[41:]}",
    }
    rows = [(n, f"Share this page\n{texts[n]}") for n in range(10)] + list(
        bad_texts_by_id.items()
    )
    docs = make_df(
        spark,
        [(n, text, "en", "site", len(text)) for n, text in rows],
        DOCUMENTS_SCHEMA,
    )
    results = stages(docs)

    ids_by_stage = {
        name: [n for (n,) in to_sorted_tuples(df, "doc_id")]
        for name, df in results.items()
    }
    assert [ids[10:] for ids in ids_by_stage.values()] == [
        [21, 22, 23],
        [21, 22, 23],
        [23],
        [],
        [],
    ]
    clean_rows = [(n, texts[n], "en", "site", len(texts[n])) for n in range(10)]
    assert to_sorted_tuples(results["decontamination"]) == clean_rows
    assert ids_by_stage["bpe_encoding"] == list(range(10))
    assert all(df.schema == docs.schema for df in list(results.values())[:-1])


def test_heavily_duplicated_document_keeps_one_intact_copy(spark, tmp_path):
    lines = [" ".join(generate_words(random.Random(n), 30)) for n in range(82)]
    bodies = [f"{first}\n{second}" for first, second in zip(lines[::2], lines[1::2])]
    pages = [f"Share this page\n{body}" for body in bodies + bodies[-1:] * 19]
    rows = [(n, text, "en", f"site {n % 2}", len(text)) for n, text in enumerate(pages)]
    docs = make_df(spark, rows, DOCUMENTS_SCHEMA)
    for stage in (
        corpus_pipeline.remove_boilerplate,
        corpus_pipeline.remove_near_duplicates,
    ):
        docs = stash(stage(spark, docs, str(tmp_path)))
    assert to_sorted_tuples(docs, "doc_id", "text") == list(enumerate(bodies))


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_edge_case_rows_and_conflicting_columns(
    spark, sample_dir, name, stage
):
    rows = [(n, text, None, None, None) for n, text in enumerate(EDGE_CASE_TEXTS)]
    rows += [rows[5], (None,) * 5, (99, "long text " * 200_000, "en", "site", 0)]
    docs = add_conflicting_columns(
        make_df(spark, rows, DOCUMENTS_SCHEMA),
        "score",
        "n_lines",
        "matches",
        "token_ids",
    )
    result = stash(stage(spark, docs, sample_dir))
    assert result.filter("doc_id IS NULL OR doc_id <= 3").count() == 5
    if stage is not corpus_pipeline.tokenize:
        assert result.columns == docs.columns
        assert set(to_sorted_tuples(result, "score", "n_lines", "matches")) == {
            ("mine",) * 3
        }
        assert_conflicting_columns_preserved(result)


def test_handles_empty_input(spark, stages):
    assert all(
        df.isEmpty() for df in stages(make_df(spark, [], DOCUMENTS_SCHEMA)).values()
    )


def test_full_pipeline_retains_most_of_realistic_corpus(spark, sample_dir):
    encoded = corpus_pipeline.run(spark, sample_dir)
    input_count = read_table(spark, sample_dir, "documents").count()
    assert (
        0.7 * input_count
        < encoded.count()
        == encoded.select("ids_sha256").distinct().count()
    )
    labels = read_table(spark, sample_dir, "labels")
    assert (
        to_sorted_tuples(encoded.join(labels, "doc_id").filter("quality = 0"), "doc_id")
        == []
    )
