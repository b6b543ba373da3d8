"""Detect benchmark contamination: documents with exact or approximate matches of benchmark text.

The benchmark is indexed in blocks of bounded size. Each block's index is sent to the tasks that
scan the corpus, so a frequently matched item does not become a hot key. A single block needs no
shuffle. With multiple blocks, only the matches are materialised, then joined to the corpus once.
"""

import math
from collections.abc import Callable, Iterable
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from boxtally.distributed.groups import broadcast_if_small
from boxtally.llm.batches import to_list_array, batch_udf
from boxtally.llm.columns import column, as_valid_utf8, make_temp_column_names
from boxtally.llm.qgram_search import MAX_Q, QGramIndex, normalise
from boxtally.sources.scratch import stash, workspace

ERROR_RATE = 0.1
# About thirteen words, the conventional overlap threshold for contamination.
PASSAGE_LENGTH = 80
MIN_ITEM_LENGTH = 20
BLOCK_CHARACTERS = 2_000_000
BATCH_BYTES = 1 << 20

# Field order matters: sorting the structs puts each item's best match first.
_MATCH_FIELDS = ["item_id", "edits", "end", "length"]
_MATCHES_TYPE = f"array<struct<{', '.join(f'{name}: long' for name in _MATCH_FIELDS)}>>"


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    text: str = "text",
    matches: str = "matches",
    error_rate: float = ERROR_RATE,
    q: int = MAX_Q,
    passage_length: int = PASSAGE_LENGTH,
    min_item_length: int = MIN_ITEM_LENGTH,
    block_characters: int = BLOCK_CHARACTERS,
) -> DataFrame:
    """Add a ``matches`` column of the ``benchmark`` items (``item_id``, ``text``) found in each text.

    Case and whitespace are normalised before matching. A passage is any substring of an item with
    at least ``passage_length`` characters; a shorter item is a single passage. An item matches if
    some substring of the text is within ``error_rate`` edits per character of one of its passages.
    Each match reports the ``item_id`` and the ``edits``, ``start`` and ``end`` of the occurrence
    with the fewest edits. Ties are broken by earliest end, then shortest length. Positions are
    zero-based character offsets, with ``end`` exclusive.

    Items that are null or shorter than ``min_item_length`` are not evidence of contamination and
    never match. Rows with the same ``item_id``, including null, count as one item. A null or empty
    text has no matches. Duplicate documents are each searched. Other columns are preserved, but an
    existing ``matches`` column is overwritten. Empty ``docs`` produces no rows, and an empty
    ``benchmark`` produces no matches.
    """
    if not (0 <= error_rate < 1 and 1 <= q <= MAX_Q and passage_length > 0):
        raise ValueError(
            f"Expected 0 <= error_rate < 1, 1 <= q <= {MAX_Q}, passage_length > 0"
        )

    def build_search_expr(items: DataFrame) -> Column:
        patterns = [
            (item_id, pattern)
            for item_id, item_text in items.collect()
            if len(pattern := normalise(item_text)) >= max(min_item_length, 1)
        ]
        if not patterns:
            return _empty_matches()
        matcher = _build_matcher(patterns, error_rate, q, passage_length)
        return batch_udf(matcher, _MATCHES_TYPE, BATCH_BYTES)(as_valid_utf8(text))

    (raw_matches_col,) = make_temp_column_names(docs, "found")
    blocks = _blocks(benchmark, block_characters)
    if len(blocks) == 1:
        result = docs.withColumn(raw_matches_col, build_search_expr(blocks[0]))
    else:
        result = _with_all_matches(
            docs, text, map(build_search_expr, blocks), raw_matches_col
        )
    is_duplicate_item = (
        f"nth > 0 AND find.item_id <=> get({raw_matches_col}, nth - 1).item_id"
    )
    best_matches = (
        f"filter({raw_matches_col}, (find, nth) -> NOT ({is_duplicate_item}))"
    )
    match_struct = (
        "struct(f.item_id item_id, f.edits edits, f.end - f.length start, f.end end)"
    )
    return (
        result.withColumn(raw_matches_col, F.sort_array(raw_matches_col))
        .withColumn(matches, F.expr(f"transform({best_matches}, f -> {match_struct})"))
        .drop(raw_matches_col)
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, **options: object
) -> DataFrame:
    """Drop documents that have any ``find_contamination`` match. The schema is unchanged."""
    (matches_col,) = make_temp_column_names(docs, "matches")
    with_matches = find_contamination(docs, benchmark, matches=matches_col, **options)
    return with_matches.filter(F.size(matches_col) == 0).drop(matches_col)


def _empty_matches() -> Column:
    return F.array().cast(_MATCHES_TYPE)


def _with_all_matches(
    docs: DataFrame, text: str, search_exprs: Iterable[Column], output_col: str
) -> DataFrame:
    """Add the matches of all searches, run sequentially so only one index is in use at a time."""
    (join_key,) = make_temp_column_names(docs, "key")
    text_hash = F.unhex(F.sha2(as_valid_utf8(text), 256))
    with workspace(docs.sparkSession) as materialise:
        block_matches = [
            materialise(
                docs.select(
                    text_hash.alias(join_key), F.explode(search_expr).alias("find")
                ).distinct()
            )
            for search_expr in search_exprs
        ]
        all_matches = reduce(DataFrame.union, block_matches)
        matches_by_text = stash(
            all_matches.groupBy(join_key).agg(F.collect_list("find").alias(output_col))
        )
        matches_by_text = broadcast_if_small(matches_by_text, all_matches.count())
    joined = (
        docs.withColumn(join_key, text_hash)
        .join(matches_by_text, join_key, "left")
        .drop(join_key)
    )
    return joined.withColumn(output_col, F.coalesce(output_col, _empty_matches()))


def _blocks(benchmark: DataFrame, block_characters: int) -> list[DataFrame]:
    """Hash-partition the distinct items into one or more blocks of roughly ``block_characters``."""
    items = benchmark.select(
        column("item_id").cast("long").alias("item_id"),
        as_valid_utf8("text").alias("text"),
    ).distinct()
    total_characters = items.select(F.sum(F.length("text"))).first()[0] or 0
    n_blocks = max(1, math.ceil(total_characters / block_characters))
    bucket = F.pmod(F.xxhash64("item_id", "text"), n_blocks)
    return [items.filter(bucket == block_id) for block_id in range(n_blocks)]


def _build_matcher(
    block: list[tuple[int | None, str]], error_rate: float, q: int, passage_length: int
) -> Callable[[pa.Array], pa.Array]:
    item_ids, patterns = zip(*block)
    encoded_ids = pa.array(item_ids, pa.int64()).dictionary_encode(
        null_encoding="encode"
    )
    index = QGramIndex(patterns, error_rate, q, passage_length)

    def find_best_matches(texts: pa.Array) -> pa.Array:
        text_idx, pattern_idx, edits, start, end = index.search(texts)
        item_idx = encoded_ids.indices.to_numpy()[pattern_idx]
        order = np.lexsort((-start, end, edits, item_idx, text_idx))
        best = order[np.diff((text_idx << 32 | item_idx)[order], prepend=-1) > 0]
        fields = [
            encoded_ids.dictionary.take(item_idx[best]),
            edits[best],
            end[best],
            (end - start)[best],
        ]
        offsets = np.searchsorted(text_idx[best], np.arange(len(texts) + 1))
        return to_list_array(pa.StructArray.from_arrays(fields, _MATCH_FIELDS), offsets)

    return find_best_matches
