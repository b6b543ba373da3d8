"""Queries that run each operator with production settings on a directory of ``<table>.parquet``.

Tokenizer files are loaded from the directory set in ``TOKENIZER_DIR``.
"""

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from boxtally.llm import bpe
from boxtally.llm.chat_audit import digest_chats
from boxtally.llm.chat_windows import format_chats
from boxtally.llm.decontamination import find_contamination
from boxtally.llm.jaccard_join import jaccard_components
from boxtally.llm.line_dedup import drop_boilerplate
from boxtally.llm.nearest_neighbours import nearest_neighbours
from boxtally.llm.quality import fit_quality, score_quality
from boxtally.llm.token_counts import count_tokens
from boxtally.llm.tokenizer_input import resolve_tokenizer_path
from boxtally.llm.toxicity import fit_toxicity, score_toxicity
from boxtally.llm.url_filter import ALLOW, BLOCK, Rule, apply_url_rules

WORD_BPE = "word_bpe_49k.json"
BYTE_BPE = "byte_bpe_50k.json"
CONTEXT_TOKENS = 1_024
DECISION_THRESHOLD = 0.7
# The fold of document ids held out from each classifier, as (number of folds, fold index).
QUALITY_FOLD, TOXICITY_FOLD = (4, 2), (3, 1)
QUERY_EVERY, NEIGHBOURS = 50, 5
URL_RULES = (
    Rule.site(ALLOW, "com", "/"),
    Rule.site(BLOCK, "example.com", "/en/"),
    Rule.site(ALLOW, "www.example.com", "/en/"),
    Rule.site(BLOCK, "net", "/es/"),
    Rule.site(BLOCK, "net", "/fr/"),
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document, and return digests of the token ids and decoded text."""
    encoded = bpe.round_trip(
        read_table(spark, data_dir, "documents"), resolve_tokenizer_path(WORD_BPE)
    )
    return encoded.select("doc_id", *token_digests())


def token_digests() -> list[Column]:
    """Return columns for the token count and SHA-256 digests of ``token_ids`` and ``decoded``."""
    joined_ids = F.array_join(F.col("token_ids").cast("array<string>"), " ")
    return [
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(joined_ids, 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    ]


def without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove boilerplate lines that repeat across many documents from the same source."""
    cleaned = drop_boilerplate(read_table(spark, data_dir, "documents"), host="source")
    return cleaned.select("doc_id", "source", "n_lines", "n_dropped", "text")


def train_quality_weights(spark: SparkSession, data_dir: str) -> np.ndarray:
    """Train the quality model on the labels outside the held-out fold."""
    labels = read_table(spark, data_dir, "labels").filter(~_in_fold(*QUALITY_FOLD))
    return fit_quality(read_table(spark, data_dir, "documents"), labels)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is of good quality."""
    docs = read_table(spark, data_dir, "documents")
    return _select_predictions(
        score_quality(docs, train_quality_weights(spark, data_dir)), QUALITY_FOLD
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the allow or block verdict and the matching rule for each page's URL."""
    verdicts = apply_url_rules(read_table(spark, data_dir, "pages"), URL_RULES)
    return verdicts.select("page_id", "host", "path", "rule", "verdict")


def chat_round_trip(turns: DataFrame) -> DataFrame:
    """Format conversations as windows, then compute each conversation's digest from its windows."""
    return digest_chats(format_chats(turns, resolve_tokenizer_path(BYTE_BPE)))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is toxic."""
    docs = read_table(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels").filter(~_in_fold(*TOXICITY_FOLD))
    return _select_predictions(
        score_toxicity(docs, fit_toxicity(docs, labels)), TOXICITY_FOLD
    )


def contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that overlap the benchmark, with the matched items and their positions."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    n_items = F.size("matches").cast("long")
    return find_contamination(docs, benchmark).select(
        "doc_id",
        (n_items > 0).alias("contaminated"),
        n_items.alias("n_items"),
        "matches",
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents, linking pairs whose 3-word shingles have Jaccard similarity >= 0.9."""
    return jaccard_components(
        read_table(spark, data_dir, "documents"), n=3, similarity=0.9
    )


def find_similar_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 5 nearest neighbours among all embeddings for each id divisible by 50."""
    vectors = read_table(spark, data_dir, "embeddings")
    queries = vectors.filter(F.col("vec_id") % QUERY_EVERY == 0)
    return nearest_neighbours(vectors, queries, NEIGHBOURS)


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes and tokens, and flag those that exceed the context length."""
    counts = count_tokens(
        read_table(spark, data_dir, "documents"), resolve_tokenizer_path(BYTE_BPE)
    )
    over_limit = F.col("n_tokens") > CONTEXT_TOKENS
    return counts.select(
        "doc_id", "n_bytes", "n_tokens", over_limit.alias("over_limit")
    )


def _in_fold(n_folds: int, fold: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % n_folds == fold


def _select_predictions(scored: DataFrame, held_out_fold: tuple[int, int]) -> DataFrame:
    predicted = (F.col("score") >= DECISION_THRESHOLD).cast("int")
    return scored.select(
        "doc_id",
        _in_fold(*held_out_fold).alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )
