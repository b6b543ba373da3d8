"""Convert raw documents to token ids: filter, clean, deduplicate, decontaminate and encode.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory containing
``documents``, ``labels`` and ``benchmark``. All stages but the last preserve the columns of
``docs``. See each stage's operator for edge-case handling. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boxtally.llm import bpe, queries
from boxtally.llm.columns import column, make_temp_column_names
from boxtally.llm.decontamination import drop_contaminated
from boxtally.llm.jaccard_join import drop_near_duplicates
from boxtally.llm.line_dedup import drop_boilerplate
from boxtally.llm.quality import score_quality
from boxtally.llm.tokenizer_input import resolve_tokenizer_path
from boxtally.sources.scratch import make_rolling_materializer


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a classifier trained on ``labels``. Null text is treated as empty."""
    (score_col,) = make_temp_column_names(docs, "score")
    scored_df = score_quality(
        docs, queries.train_quality_weights(spark, sf_dir), score=score_col
    )
    return scored_df.filter(F.col(score_col) >= queries.DECISION_THRESHOLD).drop(
        score_col
    )


def remove_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines repeated within a source and recompute ``n_chars``. No document is dropped."""
    count_cols = make_temp_column_names(docs, "n_lines", "n_dropped")
    cleaned_df = drop_boilerplate(docs, host="source", counts=count_cols).drop(
        *count_cols
    )
    return cleaned_df.withColumn("n_chars", F.length(column("text")).cast("long"))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id per cluster of exact or near duplicates, and all texts with no words."""
    return drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain benchmark text. Null and empty texts are kept."""
    return drop_contaminated(docs, queries.read_table(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return token ids with digests of the ids and decoded text. Null text yields no tokens."""
    encoded_df = bpe.round_trip(docs, resolve_tokenizer_path(queries.WORD_BPE))
    return encoded_df.select("doc_id", *queries.token_digests(), "token_ids")


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("line_dedup", remove_boilerplate),
    ("jaccard_join", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet.

    A stage's files are deleted once the next stage has written its output, so at most two copies
    exist at a time.
    """
    materialize = make_rolling_materializer(spark)
    docs = queries.read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
