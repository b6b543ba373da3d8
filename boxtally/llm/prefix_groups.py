"""Partition sets with overlapping prefixes into tiles of bounded size.

The join key is a prefix shingle and a size band. All sets sharing a key go to the *group* of that
key's smallest set id, so a set is shuffled once per group rather than per shingle or candidate.
Large groups are split into *blocks*. A *tile* is one or two blocks, joined by ``prefix_filter``.
"""

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boxtally.distributed.components import connected_components
from boxtally.distributed.groups import look_up
from boxtally.functions.expression import aliased_columns
from boxtally.llm.prefix_filter import LINKS_SCHEMA, Threshold, link_tile
from boxtally.session import get_shuffle_partitions
from boxtally.sources.scratch import Materializer

# Approximate maximum number of tokens per block.
BLOCK_TOKENS = 500_000
# Split groups with many sets more finely than memory requires, to improve parallelism.
BLOCK_SETS, MAX_BLOCKS_FOR_TIME = 128, 16

_GROUP_KEY = ["leader", "band"]


@dataclass(frozen=True)
class _Pairing:
    """SQL expressions that list the blocks to compare a member with and number the tiles."""

    others: str
    tile_number: str


_ALL_BLOCKS_PAIRING = _Pairing(
    "sequence(0, last_block)", "second_block * (second_block + 1) DIV 2 + first_block"
)
_ADJACENT_BLOCKS_PAIRING = _Pairing(
    "sequence(greatest(block - 1, 0), least(block + 1, last_block))",
    "first_block + second_block",
)


class PrefixGroups:
    """Groups a materialised table of sets with ``set_id``, ``copies``, ``size`` and ``tokens``.

    Links are returned as the forests and counts from ``link_tile``, so a set may have several rows.
    """

    def __init__(
        self, sets: DataFrame, threshold: Threshold, materializer: Materializer
    ) -> None:
        self._sets = _with_prefixes(sets, threshold)
        self._threshold = threshold
        self._keep = materializer
        self._members = materializer(_members(self._sets)).withColumn(
            "settled", F.lit(False)
        )

    def all_links(self) -> DataFrame:
        """Return all links by comparing each block with every block in its group."""
        return self._verified(_assign_blocks(self._members))

    def connecting_links(self) -> DataFrame:
        """Return a subset of links that yields the same connected components as ``all_links``.

        The first pass compares each block only with itself and its two neighbours, which connects
        a cluster of near-duplicates. The sets in each group's largest component are then marked
        ``settled``, since further links between them are redundant. The second pass checks only
        pairs with at least one unsettled set.
        """
        blocks = _assign_blocks(self._members, small=True)
        links = self._verified(blocks, _ADJACENT_BLOCKS_PAIRING)
        pending_members = blocks.filter("last_block > 1").drop("settled", "last_block")
        if pending_members.isEmpty():
            return links
        roots = connected_components(links.select("set_id", "root")).toDF(
            "set_id", "root"
        )

        def with_root(df: DataFrame) -> DataFrame:
            return look_up(df, roots, ["set_id"]).withColumn(
                "root", F.coalesce("root", "set_id")
            )

        members = self._keep(
            with_root(pending_members.withColumnRenamed("block", "earlier_block"))
        )
        remaining_links = self._verified(
            _assign_blocks(self._keep(_mark_largest_component(members)))
        )
        return with_root(links.drop("root")).unionByName(remaining_links)

    def _verified(
        self, blocks: DataFrame, pairing: _Pairing = _ALL_BLOCKS_PAIRING
    ) -> DataFrame:
        """Return each set's verified links within the blocks selected by ``pairing``."""
        threshold = self._threshold
        n_partitions = get_shuffle_partitions(blocks.sparkSession)
        tile_columns = {
            "indexed": F.expr("IF(band = own_band, indexed, 0)"),
            "first_block": F.least("block", "other"),
            "second_block": F.greatest("block", "other"),
        }
        # Assign a group's tiles to tasks round-robin; hashing could put several in the same task.
        partition_sql = f"hash(leader, band) + {pairing.tile_number}"
        return self._keep(
            blocks.drop("weight", "settled")
            .join(self._sets, "set_id")
            .withColumn("other", F.expr(f"explode({pairing.others})"))
            .withColumns(tile_columns)
            .drop("other", "last_block", "own_band", "lowest_band")
            .withColumn("task", F.expr(f"int(pmod({partition_sql}, {n_partitions}))"))
            .repartitionById(n_partitions, "task")
            .groupBy("task", *_GROUP_KEY, "first_block", "second_block")
            .applyInArrow(lambda tile: link_tile(tile, threshold), LINKS_SCHEMA)
        )


def _with_prefixes(sets: DataFrame, threshold: Threshold) -> DataFrame:
    """Add each set's index and probe prefix lengths, and the size bands in which they are used.

    The ``indexed`` prefix is long enough to match larger sets and is used in the set's own band.
    The ``probed`` prefix is long enough to match smaller sets and is used in every band that may
    contain them.
    """
    min_overlap_sql = threshold.needed_with_any("size")
    band_width = max(math.log(threshold.total / threshold.shared), 0.01)
    return sets.select(
        "*",
        *aliased_columns(
            probed=f"size(tokens) + 1 - {min_overlap_sql}",
            indexed=f"greatest(size(tokens) + 1 - {threshold.needed_with_larger('size')}, 0)",
            own_band=f"floor(ln(size) / {band_width}D)",
            lowest_band=f"floor(ln({min_overlap_sql}) / {band_width}D)",
        ),
    )


def _members(sets: DataFrame) -> DataFrame:
    """Return one row per set and group, with the set's tokens assigned to that group in ``own``."""
    entries = (
        sets.withColumn("weight", F.size("tokens"))
        .selectExpr(
            "* EXCEPT (tokens)",
            "posexplode(slice(tokens, 1, probed)) AS (place, token)",
        )
        .withColumn("band", F.explode(F.sequence("lowest_band", "own_band")))
    )
    can_link = "count(*) > 1 AND bool_or(band = own_band AND place < indexed)"
    join_keys = entries.groupBy("token", "band").agg(
        *aliased_columns(leader="min(set_id)", can_link=can_link)
    )
    return (
        look_up(entries, join_keys.filter("can_link"), ["token", "band"], "inner")
        .groupBy(*_GROUP_KEY, "set_id", "weight")
        .agg(F.collect_list("token").alias("own"))
    )


def _mark_largest_component(members: DataFrame) -> DataFrame:
    """Mark members with their group's most frequent ``root`` as ``settled``."""
    component_sizes = members.groupBy(*_GROUP_KEY, "root").count()
    largest = component_sizes.groupBy(_GROUP_KEY).agg(
        *aliased_columns(largest="max(struct(count, root)).root")
    )
    marked = look_up(members, largest, _GROUP_KEY).withColumn(
        "settled", F.expr("root = largest")
    )
    return marked.drop("root", "largest")


def _assign_blocks(members: DataFrame, small: bool = False) -> DataFrame:
    """Assign each member a ``block`` and the ``last_block`` up to which it must be compared.

    Settled sets go in the later blocks and are compared only with the earlier blocks, which hold
    the unsettled sets. Fully settled groups are dropped. A set is replicated for every block it is
    compared with, so use ``small`` only when each block is paired with few others.
    """

    def build_block_count_sql(predicate: str) -> str:
        count = f"count_if({predicate})"
        weight = f"sum(IF({predicate}, weight, 0))"
        max_blocks = count if small else MAX_BLOCKS_FOR_TIME
        blocks_for_parallelism = f"least(ceil({count} / {BLOCK_SETS}), {max_blocks})"
        return f"greatest({blocks_for_parallelism}, least(ceil({weight} / {BLOCK_TOKENS}), {count}))"

    block_counts = aliased_columns(
        n_open=build_block_count_sql("NOT settled"),
        n_settled=build_block_count_sql("settled"),
    )
    groups = members.groupBy(_GROUP_KEY).agg(*block_counts).filter("n_open > 0")
    hash_sql = "xxhash64(set_id)"
    return look_up(members, groups, _GROUP_KEY, "inner").select(
        *members.columns,
        *aliased_columns(
            block=f"IF(settled, n_open + pmod({hash_sql}, n_settled), pmod({hash_sql}, n_open))",
            last_block="IF(settled, n_open, n_open + n_settled) - 1",
        ),
    )
