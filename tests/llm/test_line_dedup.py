"""Tests for removing boilerplate lines repeated across a host's pages."""

from boxtally.llm.line_dedup import drop_boilerplate
from tests.compare import to_sorted_tuples
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    add_conflicting_columns,
    make_df,
)

PAGES_SCHEMA = "doc_id long, host string, text string"


def run_line_dedup(spark, rows, **options):
    result = drop_boilerplate(make_df(spark, rows, PAGES_SCHEMA), **options)
    return to_sorted_tuples(result, "doc_id", "text", "n_lines", "n_dropped")


def test_line_frequency_is_computed_per_host(spark):
    rows = [
        (1, "a", "Menu\none\nhalf"),
        (2, "a", "two\n  Menu\r\n\nhalf\nMenu"),
        (3, "a", "Menu"),
        (4, "a", "own\nown\nown\n\nmenu"),
        *((n, "b", "Menu") for n in (5, 6, 7)),
        *((n, "b", None) for n in (8, 9, 10)),
    ]
    assert run_line_dedup(spark, rows, max_ratio=0.5, min_pages=2) == [
        (1, "one\nhalf", 3, 1),
        (2, "two\n\nhalf", 5, 2),
        (3, "Menu", 1, 0),
        (4, "own\nown\nown\n\nmenu", 5, 0),
        *((n, "Menu", 1, 0) for n in (5, 6, 7)),
        *((n, None, 0, 0) for n in (8, 9, 10)),
    ]


def test_duplicate_pages_count_once_in_line_frequency(spark):
    bodies = ["first\nsecond"] * 6 + [f"own {n}" for n in range(12)]
    rows = [(n, "h", f"Menu\n{body}") for n, body in enumerate(bodies)]
    assert [row[1] for row in run_line_dedup(spark, rows)] == bodies


def test_duplicate_pages_count_once_in_host_page_total(spark):
    rows = [(n, "h", f"Menu\n{n}" if n < 5 else "copy") for n in range(600)]
    assert [row[1] for row in run_line_dedup(spark, rows)] == [*"01234"] + [
        "copy"
    ] * 595


def test_page_with_only_boilerplate_is_unchanged(spark):
    texts = ["first\nsecond\nfirst" + "\n " * n for n in range(5)]
    rows = [(n, "h", text) for n, text in enumerate([*texts, "first\nown"])]
    unchanged_rows = [(n, text, 3 + n, 0) for n, text in enumerate(texts)]
    assert run_line_dedup(spark, rows) == [*unchanged_rows, (5, "own", 2, 1)]


def test_preserves_small_hosts_and_blank_lines(spark):
    rows = [(n, "small", "Hello") for n in range(4)] + [
        (n, "blank", " \n") for n in range(4, 12)
    ]
    assert [row[:2] for row in run_line_dedup(spark, rows)] == [
        (n, text) for n, _, text in rows
    ]


def test_distinct_pages_keep_blank_and_infrequent_lines(spark):
    texts_by_host = {
        "small": [f"Menu\n{n}" for n in range(4)],
        "blank": [f" \n{n}" for n in range(8)],
        "at the ratio": [*(f"Menu\n{n}" for n in range(5)), *"abcd", None],
        "above": [f"Menu\n{n}" for n in range(5)],
    }
    rows = [
        (n, host, text)
        for host, texts in texts_by_host.items()
        for n, text in enumerate(texts)
    ]
    result = drop_boilerplate(make_df(spark, rows, PAGES_SCHEMA), max_ratio=0.5)
    assert to_sorted_tuples(result.filter("n_dropped > 0"), "host") == [("above",)] * 5


def test_handles_null_and_duplicate_ids_and_hosts(spark):
    rows = [
        (None, None, "ad\nx"),
        (None, None, "y\nad"),
        (1, None, "ad\nz"),
        (1, None, "w\nad"),
    ]
    rows += [(2, "h", "ad"), (3, "h", ""), (4, "k", "same\n"), (4, "k", "same\n")]
    assert run_line_dedup(spark, rows, min_pages=2) == [
        (None, "x", 2, 1),
        (None, "y", 2, 1),
        (1, "w", 2, 1),
        (1, "z", 2, 1),
        (2, "ad", 1, 0),
        (3, "", 1, 0),
        *[(4, "same\n", 2, 0)] * 2,
    ]


def test_handles_long_pages_with_broadcast_disabled(spark, configure, monkeypatch):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr("boxtally.distributed.groups.MAX_BROADCAST_ROWS", 0)
    boilerplate = "\n".join(map(str, range(100_000)))
    rows = [(n, "h", f"{boilerplate}\nend {n}") for n in range(2)]
    expected = [(n, f"end {n}", 100_001, 100_000) for n in range(2)]
    assert run_line_dedup(spark, rows, min_pages=2) == expected


def test_handles_conflicting_columns_and_empty_input(spark):
    pages = add_conflicting_columns(
        make_df(spark, [(n, "h", f"ad\n{n}") for n in range(5)], PAGES_SCHEMA),
        "n_lines",
    )
    result = drop_boilerplate(pages)
    assert_conflicting_columns_preserved(result)
    assert to_sorted_tuples(result, "text", "n_lines") == [
        (str(n), 2) for n in range(5)
    ]
    assert run_line_dedup(spark, []) == []
