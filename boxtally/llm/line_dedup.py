"""Remove boilerplate lines repeated across a site's pages, such as menus, footers and notices.

Lines are counted as 64-bit hashes with partial aggregation, so neither a large host nor a very
common line causes task skew. The texts themselves are shuffled at most once.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from boxtally.distributed.groups import broadcast_if_small, look_up
from boxtally.llm.columns import column, make_temp_column_names
from boxtally.sources.scratch import stash, workspace

BOILERPLATE_RATIO = 0.01
MIN_PAGES = 5


def drop_boilerplate(
    pages: DataFrame,
    host: str = "host",
    text: str = "text",
    page_id: str = "doc_id",
    max_ratio: float = BOILERPLATE_RATIO,
    min_pages: int = MIN_PAGES,
    counts: Sequence[str] = ("n_lines", "n_dropped"),
) -> DataFrame:
    """Remove lines that appear on more than ``max_ratio`` of their host's pages.

    A line must also appear on at least ``min_pages`` pages, so that small sites do not lose all
    their content. Lines are split on line feeds and compared after trimming spaces, tabs and
    carriage returns. Blank lines and lines exactly at the ratio are always kept, and line order is
    preserved. ``counts`` names two added columns: the original and the dropped line counts.

    Duplicate pages are not boilerplate: a host's pages with identical text count once, in both the
    line frequency and the page total. A page is left unchanged if only blank lines would remain.

    Each input row produces one output row, even if it is a duplicate or has a null id. Pages with
    a null host form one site. A null text stays null and has no lines. Other columns are preserved,
    except that those named in ``counts`` are overwritten. Empty input produces empty output.
    """
    page_text = column(text).cast("string")
    host_hash = F.xxhash64(column(host))
    id_key, text_key, dropped_col, lines_col = make_temp_column_names(
        pages, "id", "text", "dropped", "lines"
    )
    join_keys = {
        id_key: F.xxhash64(column(page_id)),
        text_key: F.xxhash64(host_hash, page_text),
    }
    hashed_pages = pages.select(
        *(key.alias(name) for name, key in join_keys.items()),
        host_hash.alias("site"),
        F.transform(F.split(page_text, "\n"), _line_hash).alias("lines"),
    )
    distinct_pages = hashed_pages.select("site", text_key, "lines").distinct()
    with workspace(pages.sparkSession) as materialise:
        boilerplate = materialise(
            _find_frequent_lines(materialise(distinct_pages), max_ratio, min_pages)
        )
        boilerplate = broadcast_if_small(boilerplate, boilerplate.count())
        drop_positions = stash(
            hashed_pages.withColumn("filled", F.size(F.array_compact("lines")))
            .select(
                *join_keys,
                "site",
                "filled",
                F.posexplode_outer("lines").alias("place", "line"),
            )
            .join(boilerplate, ["site", "line"], "left_semi")
            .groupBy(*join_keys, "filled")
            .agg(F.collect_set("place").alias(dropped_col))
            .filter(F.size(dropped_col) < F.col("filled"))
            .drop("filled")
        )
    content_positions = F.array_except(
        F.sequence(F.lit(0), F.size(lines_col) - 1), dropped_col
    )
    cleaned_text = F.array_join(
        F.transform(content_positions, lambda pos: F.get(lines_col, pos)), "\n"
    )
    return (
        pages.withColumns(join_keys)
        .join(
            broadcast_if_small(
                drop_positions, _sum_array_sizes(drop_positions, dropped_col)
            ),
            list(join_keys),
            "left",
        )
        .withColumn(lines_col, F.split(page_text, "\n"))
        .withColumn(
            text, F.when(F.isnull(dropped_col), page_text).otherwise(cleaned_text)
        )
        .withColumns(
            dict(
                zip(
                    counts,
                    (_array_size_or_zero(lines_col), _array_size_or_zero(dropped_col)),
                    strict=True,
                )
            )
        )
        .drop(*join_keys, dropped_col, lines_col)
    )


def _line_hash(line: Column) -> Column:
    """Hash the trimmed line, or return null if it is blank."""
    trimmed = F.btrim(line, F.lit(" \t\r"))
    return F.when(trimmed != "", F.xxhash64(trimmed))


def _find_frequent_lines(
    hashed_pages: DataFrame, max_ratio: float, min_pages: int
) -> DataFrame:
    site_totals = hashed_pages.groupBy("site").agg(F.count("*").alias("total"))
    line_counts = (
        hashed_pages.select("site", F.explode(F.array_distinct("lines")).alias("line"))
        .filter("line IS NOT NULL")
        .groupBy("site", "line")
        .agg(F.count("*").alias("pages"))
        .filter(F.col("pages") >= min_pages)
    )
    with_totals = look_up(line_counts, site_totals, ["site"], "inner")
    return with_totals.filter(F.col("pages") / F.col("total") > max_ratio).select(
        "site", "line"
    )


def _array_size_or_zero(array_col: str) -> Column:
    return F.coalesce(F.array_size(array_col), F.lit(0)).cast("long")


def _sum_array_sizes(df: DataFrame, array_col: str) -> int:
    return df.select(F.sum(_array_size_or_zero(array_col))).first()[0] or 0
