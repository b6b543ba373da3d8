"""Approximate nearest neighbour search by cosine similarity for a table of query vectors.

Vectors are hash-partitioned by id into shards, and queries into blocks, so duplicate vectors do
not cause skew. Each task indexes one shard and searches it for one block of queries using
``projected_search``. No model fitting, collect or broadcast is required.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from boxtally.distributed.groups import top_n_per_group, look_up
from boxtally.functions.expression import aliased_columns
from boxtally.llm.columns import column
from boxtally.llm.projected_search import Shard, Vectors
from boxtally.session import get_shuffle_partitions
from boxtally.sources.scratch import stash

PROJECTED_DIMENSIONS = 10
CONFIDENCE = 0.98
# Target number of vector components per shard and per query block.
VALUES_PER_SHARD = 1 << 19


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    vector_col: str = "embedding",
    id_col: str = "vec_id",
    dimensions: int = PROJECTED_DIMENSIONS,
    confidence: float = CONFIDENCE,
    shard_numbers: int = VALUES_PER_SHARD,
    seed: int = 0,
) -> DataFrame:
    """Return each query's top ``k`` neighbours as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs need an integer id and a numeric array column. Every vector is indexed, and each
    true neighbour is found with probability at least ``confidence``, regardless of the data. The
    score is the double-precision cosine similarity of the original vectors. Ties are broken by
    ascending id. A query never matches its own id, and returns fewer than ``k`` rows only if there
    are not enough candidates.

    Rows with a null id are dropped, as are vectors that are null, empty or all zero or that contain
    a null or non-finite component. Only vectors of the same length are compared. Rows are
    deduplicated by id, keeping the vector that sorts first. Other columns are ignored. Empty input
    produces an empty result.
    """
    if not (k > 0 and dimensions > 0 and 0 < confidence < 1):
        raise ValueError("Expected k > 0, dimensions > 0 and 0 < confidence < 1")

    def search_shard(query_table: pa.Table, candidate_table: pa.Table) -> pa.Table:
        results = np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0)
        if len(query_table) and len(candidate_table):
            shape = candidate_table["length"][0].as_py(), dimensions
            projection = np.random.default_rng(seed).standard_normal(shape)
            shard = Shard(_project_vectors(candidate_table, projection), k, confidence)
            results = shard.search(_project_vectors(query_table, projection))
        return pa.table(results, ["query_id", "vec_id", "score"])

    candidates, queries = (
        _filter_valid_vectors(df, vector_col, id_col) for df in (vectors, queries)
    )
    n_partitions_sql = f"ceil(sum(length) / {shard_numbers:d})"
    shard_counts = candidates.groupBy("length").agg(
        *aliased_columns(shards=n_partitions_sql)
    )
    layout = stash(
        shard_counts.join(
            queries.groupBy("length").agg(*aliased_columns(blocks=n_partitions_sql)),
            "length",
        )
    )
    neighbours = (
        _partition_and_replicate(queries, layout, own="block", every="shard")
        .cogroup(
            _partition_and_replicate(candidates, layout, own="shard", every="block")
        )
        .applyInArrow(search_shard, "query_id long, vec_id long, score double")
    )
    ranked = top_n_per_group(
        neighbours, ["query_id"], "score DESC, vec_id", k, place="rank"
    )
    return ranked.select("query_id", "rank", "vec_id", "score")


def _filter_valid_vectors(df: DataFrame, vector_col: str, id_col: str) -> DataFrame:
    return (
        df.select(
            column(id_col).cast("long").alias("id"),
            column(vector_col).cast("array<double>").alias("vector"),
        )
        .filter("id IS NOT NULL AND exists(vector, x -> x != 0)")
        .filter("forall(vector, x -> abs(x) < double('inf'))")
        .withColumn("length", F.size("vector"))
    )


def _partition_and_replicate(
    df: DataFrame, layout: DataFrame, own: str, every: str
) -> GroupedData:
    """Hash-partition rows along the ``own`` axis and replicate them along the ``every`` axis."""
    tile_keys = ["length", "shard", "block"]
    return (
        look_up(top_n_per_group(df, ["id"], "vector"), layout, ["length"], "inner")
        .withColumn(own, F.expr(f"pmod(xxhash64(id), {own}s)"))
        .withColumn(every, F.expr(f"explode(sequence(0L, {every}s - 1))"))
        .select(*(F.col(name).alias(name) for name in (*tile_keys, "id", "vector")))
        .repartition(get_shuffle_partitions(df.sparkSession), *tile_keys)
        .groupBy(*tile_keys)
    )


def _project_vectors(table: pa.Table, projection: np.ndarray) -> Vectors:
    table = table.sort_by("id")
    values = (
        table["vector"].combine_chunks().flatten().to_numpy().reshape(len(table), -1)
    )
    return Vectors.of(table["id"].to_numpy(), values, projection)
