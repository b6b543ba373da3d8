"""An exact self-join of documents by the Jaccard similarity of their word n-grams.

The join uses prefix filtering: with shingles globally ordered by ascending frequency, two similar
sets must share a shingle within a short prefix of each. It runs in these steps:

1. Deduplicate documents with identical shingle sets, so duplicates are never paired.
2. Prune sets whose prefix contains only shingles unique to that set. This removes most sets.
3. Count the shingles of the remaining sets and sort each set, rarest first. Collapse sets of equal
   size that differ only in unique shingles, such as pages with a timestamp.
4. ``prefix_groups`` joins the sets on their prefix shingles, in tiles of bounded size.
5. ``prefix_filter`` verifies each pair in a single tile and returns a spanning forest and counts
   rather than the pairs themselves.
6. Merge the forests into connected components.

Shingles are compared by hash. A cluster of mutually similar texts is connected in linear time.
Counting its links is quadratic in the cluster size, distributed over as many tasks as needed.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from boxtally.distributed.components import connected_components
from boxtally.distributed.groups import broadcast_if_small, look_up
from boxtally.functions.expression import aliased_columns
from boxtally.llm.columns import column, as_valid_utf8, make_temp_column_names
from boxtally.llm.prefix_filter import Threshold
from boxtally.llm.prefix_groups import PrefixGroups
from boxtally.llm.shingles import Shingler
from boxtally.session import using_settings
from boxtally.sources.scratch import Materializer, stash, workspace

SHINGLE_WORDS = 5
SIMILARITY_THRESHOLD = 0.8
# Size of the sample of each set screened for unique shingles, as a multiple of its prefix length.
SCREENED_PREFIXES = 2
# Every step is materialised, so its shuffle files can be deleted without waiting for GC.
SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def jaccard_components(
    docs: DataFrame,
    n: int = SHINGLE_WORDS,
    similarity: float = SIMILARITY_THRESHOLD,
    text: str = "text",
    doc_id: str = "doc_id",
    count_links: bool = True,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``n_links`` for each document.

    Two documents are linked if the Jaccard similarity of their sets of ``n``-word shingles is at
    least ``similarity``; see ``Shingler``. ``component_id`` is the smallest id in the connected
    component, and ``n_links`` counts directly linked documents, including duplicates. Disabling
    ``count_links`` omits that column and computes the same components more cheaply.

    A text that is null or has no words has no shingles and no links. Every row is a document, so
    duplicate rows are linked to each other. A row with a null id is compared but never supplies
    the component id. Texts are never truncated. Other columns are ignored. Empty input produces
    empty output.
    """
    components = _compute_components(
        docs, Shingler(n), Threshold.of(similarity), text, doc_id, count_links
    )
    return (
        components.drop("text_key")
        if count_links
        else components.drop("text_key", "n_links")
    )


def drop_near_duplicates(
    docs: DataFrame,
    n: int = SHINGLE_WORDS,
    similarity: float = SIMILARITY_THRESHOLD,
    text: str = "text",
    doc_id: str = "doc_id",
) -> DataFrame:
    """Deduplicate each component from ``jaccard_components`` to one row with its smallest id.

    All unlinked rows are kept, including those without words, as are components in which every id
    is null. The schema is unchanged.
    """
    join_keys = make_temp_column_names(docs, "id", "text")
    threshold = Threshold.of(similarity)
    linked = _compute_components(
        docs, Shingler(n), threshold, text, doc_id, count_links=False
    )
    linked = stash(linked.filter("n_links > 0 AND component_id IS NOT NULL"))
    representatives = (
        linked.filter("doc_id = component_id")
        .groupBy("doc_id")
        .agg(*aliased_columns(text_key="min(text_key)", rows="count(*)"))
    )
    # If several rows share the representative's id, drop the whole component and restore one of them.
    to_drop = linked.join(
        representatives.filter("rows = 1"), ["doc_id", "text_key"], "left_anti"
    )
    keyed_docs = docs.withColumns(
        dict(zip(join_keys, _row_key(column(doc_id), F.xxhash64(as_valid_utf8(text)))))
    )

    def filter_docs(lookup_df: DataFrame, how: str) -> DataFrame:
        keys_df = stash(
            lookup_df.select(_row_key(F.col("doc_id"), F.col("text_key"))).toDF(
                *join_keys
            )
        )
        return keyed_docs.join(
            broadcast_if_small(keys_df, keys_df.count()), join_keys, how
        )

    restored = filter_docs(
        representatives.filter("rows > 1"), "left_semi"
    ).dropDuplicates(join_keys)
    return filter_docs(to_drop, "left_anti").union(restored).drop(*join_keys)


def _row_key(doc_id: Column, text_key: Column) -> list[Column]:
    """Build a composite join key that distinguishes rows even if their ids are null or duplicated."""
    return [F.xxhash64(doc_id).alias("id_key"), text_key.alias("text_key")]


def _compute_components(
    docs: DataFrame,
    shingler: Shingler,
    threshold: Threshold,
    text: str,
    doc_id: str,
    count_links: bool,
) -> DataFrame:
    """Compute components. Without ``count_links``, ``n_links`` only indicates whether links exist."""
    texts = docs.select(
        column(doc_id).alias("doc_id"), as_valid_utf8(text).alias("text")
    )
    texts = texts.withColumn("text_key", F.xxhash64("text"))
    summaries = texts.withColumn("summary", shingler.summary(F.col("text")))
    fingerprints = stash(summaries.select("doc_id", "text_key", "summary.*"))
    with using_settings(docs.sparkSession, SHUFFLE_CLEANUP_CONF), workspace(
        docs.sparkSession
    ) as materialise:
        sets = materialise(
            fingerprints.filter("size > 0")
            .groupBy("fingerprint", "check", "size")
            .agg(*aliased_columns(copies="count(*)", first_id="min(doc_id)"))
            .withColumn("set_id", F.monotonically_increasing_id())
        )
        candidates = materialise(
            _filter_candidate_sets(texts, sets, shingler, threshold)
        )
        sorted_sets = materialise(
            _sort_tokens_by_frequency(
                materialise(
                    _compute_shingles(
                        texts, fingerprints, candidates, shingler, materialise
                    )
                )
            )
        )
        assignments = materialise(_assign_representatives(sorted_sets, threshold))
        representatives = assignments.filter("set_id = stand_in").selectExpr(
            "set_id", "stands_for AS copies"
        )
        joined = sorted_sets.drop("copies").join(
            broadcast_if_small(representatives, assignments.count()), "set_id"
        )
        prefix_groups = PrefixGroups(materialise(joined), threshold, materialise)
        links = (
            prefix_groups.all_links()
            if count_links
            else prefix_groups.connecting_links()
        )
        set_components = stash(
            _assign_set_components(sets, assignments, links, materialise)
        )
    return look_up(
        fingerprints, set_components, ["fingerprint", "check", "size"]
    ).select(
        "doc_id",
        "text_key",
        *aliased_columns(
            n_shingles="size",
            component_id="coalesce(component_id, doc_id)",
            n_links="coalesce(n_links, 0)",
        ),
    )


def _filter_candidate_sets(
    texts: DataFrame, sets: DataFrame, shingler: Shingler, threshold: Threshold
) -> DataFrame:
    """Prune sets that provably have too many unique shingles to meet the threshold.

    Pruning only requires as many unique shingles as the prefix length, so a single hash range is
    sampled across all documents. Sets with too few in that range proceed to the full count.
    """
    sample_fraction = SCREENED_PREFIXES * (1 - threshold.shared / threshold.total)
    unique_counts = (
        texts.select(shingler.lowest(F.col("text"), sample_fraction).alias("low"))
        .select("low.fingerprint", F.explode("low.shingles").alias("shingle"))
        .groupBy("shingle")
        .agg(*aliased_columns(fingerprint="min(fingerprint)", last="max(fingerprint)"))
        .filter("fingerprint = last")
        .groupBy("fingerprint")
        .agg(*aliased_columns(unshared="count(*)"))
    )
    min_overlap = threshold.needed_with_any("size")
    return sets.join(unique_counts, "fingerprint", "left").filter(
        f"size - nvl(unshared, 0) >= {min_overlap}"
    )


def _compute_shingles(
    texts: DataFrame,
    fingerprints: DataFrame,
    sets: DataFrame,
    shingler: Shingler,
    materialise: Materializer,
) -> DataFrame:
    """Compute the shingles of each set from one representative document."""
    row_key = _row_key(F.col("doc_id"), F.col("text_key"))
    first_docs = sets.withColumnRenamed("first_id", "doc_id")
    representatives = look_up(
        fingerprints, first_docs, ["fingerprint", "check", "size", "doc_id"], "inner"
    )
    representatives = materialise(
        representatives.select(*row_key, "set_id", "size", "copies").distinct()
    )
    return (
        texts.select(*row_key, "text")
        .join(
            broadcast_if_small(representatives, representatives.count()),
            ["id_key", "text_key"],
        )
        .dropDuplicates(["set_id"])
        .select(
            "set_id",
            "size",
            "copies",
            shingler.shingles(F.col("text")).alias("shingles"),
        )
    )


def _sort_tokens_by_frequency(sets: DataFrame) -> DataFrame:
    """Replace each set's shingles with sorted ``tokens``, omitting shingles unique to that set.

    A token packs the frequency bucket, ``floor(4 * log2(count))``, above the shingle's low 55 bits.
    """
    set_shingles = sets.select("set_id", F.explode("shingles").alias("shingle"))
    frequencies = set_shingles.groupBy("shingle").count().filter("count > 1")
    token_expr = (
        "shiftleft(floor(4 * log2(count)), 55) | (shingle & (shiftleft(1L, 55) - 1))"
    )
    return (
        look_up(set_shingles, frequencies, ["shingle"], "inner")
        .groupBy("set_id")
        .agg(*aliased_columns(tokens=f"sort_array(collect_list({token_expr}))"))
        .join(sets.drop("shingles"), "set_id")
    )


def _assign_representatives(sets: DataFrame, threshold: Threshold) -> DataFrame:
    """Assign one representative (``stand_in``) to each group of sets with equal size and tokens.

    Sets that cannot meet the threshold are dropped. Sets in a group have the same neighbours, and
    are either all linked to each other or not at all. ``alike_links`` counts those intra-group
    links, and ``stands_for`` counts the documents in the group.
    """
    is_mutually_linked = f"size(tokens) >= {threshold.needed_with_larger('size')}"
    group_keys = {
        "digest": "xxhash64(tokens)",
        "check": "xxhash64(size, tokens)",
        "mutual": is_mutually_linked,
    }
    keyed_sets = sets.filter(
        f"size(tokens) >= {threshold.needed_with_any('size')}"
    ).select("set_id", "copies", *aliased_columns(**group_keys))
    groups = keyed_sets.groupBy(*group_keys).agg(
        *aliased_columns(stand_in="min(set_id)", stands_for="sum(copies)")
    )
    return look_up(keyed_sets, groups, list(group_keys), "inner").selectExpr(
        "set_id",
        "stand_in",
        "stands_for",
        "IF(mutual, stands_for - copies, 0) AS alike_links",
    )


def _assign_set_components(
    sets: DataFrame, assignments: DataFrame, links: DataFrame, materialise: Materializer
) -> DataFrame:
    """Return ``component_id`` and ``n_links`` for each set that has duplicates or neighbours."""
    roots = connected_components(links.select("set_id", "root")).toDF(
        "stand_in", "root"
    )
    link_counts = links.groupBy(*aliased_columns(stand_in="set_id")).agg(
        *aliased_columns(partners="sum(n_links)")
    )
    near_duplicates = (
        look_up(assignments, link_counts.join(roots, "stand_in", "left"), ["stand_in"])
        .select(
            "set_id",
            *aliased_columns(
                root="nvl(root, stand_in)", near="alike_links + nvl(partners, 0)"
            ),
        )
        .filter("near > 0")
    )
    linked = materialise(
        sets.join(near_duplicates, "set_id", "left")
        .withColumn("root", F.coalesce("root", "set_id"))
        .withColumn("n_links", F.expr("copies - 1 + nvl(near, 0)"))
        .filter("n_links > 0")
    )
    component_ids = linked.groupBy("root").agg(
        *aliased_columns(component_id="min(first_id)")
    )
    return look_up(linked, component_ids, ["root"]).select(
        "fingerprint", "check", "size", "component_id", "n_links"
    )
