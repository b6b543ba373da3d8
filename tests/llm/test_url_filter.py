"""Tests for URL rules and the glob automaton, with regexes as a reference. All URLs are synthetic."""

import re

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from boxtally.llm.queries import URL_RULES
from boxtally.llm.shift_and import GlobAutomaton
from boxtally.llm.url_filter import ALLOW, BLOCK, Rule, apply_url_rules
from tests.compare import to_sorted_tuples
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    add_conflicting_columns,
    make_df,
)

GLOBS = st.lists(
    st.sampled_from(["a", "b", "é", "/", "?", "*", "**", r"\*"]), max_size=6
)


def glob_to_regex(glob):
    wildcards = {"*": "[^/]*", "?": "[^/]"}
    tokens = re.findall(r"\\.|\*+|.", glob)
    return "".join(
        ".*" if "**" in t else wildcards.get(t, re.escape(t[-1])) for t in tokens
    )


def run_url_filter(spark, urls, rules, **options):
    result = apply_url_rules(
        make_df(spark, list(enumerate(urls)), "n int, url string"), rules, **options
    )
    return [
        row[1:]
        for row in to_sorted_tuples(result, "n", "host", "path", "rule", "verdict")
    ]


@settings(deadline=None, max_examples=200)
@given(
    st.lists(GLOBS.map("".join), max_size=40),
    st.lists(st.text("abé/*🏀", max_size=7), min_size=1),
    st.integers(1, 130),
)
def test_automaton_finds_first_matching_glob(globs, texts, padding):
    globs = ["z" * padding, *globs]
    expected = [
        next(
            (
                n
                for n, glob in enumerate(globs)
                if re.fullmatch(glob_to_regex(glob), text)
            ),
            None,
        )
        for text in texts
    ]
    assert GlobAutomaton(globs).first_match(pa.array(texts)).to_pylist() == expected


def test_matches_large_rule_set_spanning_many_machine_words():
    automaton = GlobAutomaton([f"*.site{n}.test/**" for n in range(3_000)])
    urls = [f"www.site{n}.test/page" for n in range(0, 3_100, 3)]
    assert automaton.words > 500
    expected = [n if n < 3_000 else None for n in range(0, 3_100, 3)]
    assert automaton.first_match(pa.array(urls)).to_pylist() == expected


def test_parses_host_and_path_and_applies_longest_matching_rule(spark):
    cases = {
        "x://WWW.Example.COM/en/a?x#y": (
            "www.example.com",
            "/en/a",
            "www.example.com/en/",
            ALLOW,
        ),
        "http://a.b.example.com/en/": (
            "a.b.example.com",
            "/en/",
            "example.com/en/",
            BLOCK,
        ),
        "http://example.com/en": ("example.com", "/en", "com/", ALLOW),
        "http://example.com/EN/": ("example.com", "/EN/", "com/", ALLOW),
        "http://badexample.com/en/": ("badexample.com", "/en/", "com/", ALLOW),
        "http://example.com?/en/": ("example.com", "", None, ALLOW),
        "http://example.com:80/en/": ("example.com:80", "/en/", None, ALLOW),
        "x://net/es/\n://y": ("net", "/es/\n://y", "net/es/", BLOCK),
        "http://a.org/b.net/fr/": ("a.org", "/b.net/fr/", None, ALLOW),
        "http://É.NET/fr/é": ("É.net", "/fr/é", "net/fr/", BLOCK),
        **dict.fromkeys([None, "", "example.net/fr/", "://"], ("", "", None, ALLOW)),
    }
    assert run_url_filter(spark, list(cases), URL_RULES) == list(cases.values())


def test_optional_normalization_blocks_url_variants(spark):
    urls = ["x://com@a.net/es/", "x://a.net.:8080/es/", "x://a.net//./es/"]
    assert {row[3] for row in run_url_filter(spark, urls[1:], URL_RULES)} == {ALLOW}
    normalized = run_url_filter(spark, urls, URL_RULES, simplify=True)
    assert normalized == [("a.net", "/es/", "net/es/", BLOCK)] * 3


def test_handles_rule_ties_default_verdict_and_long_urls(spark):
    rules = [
        Rule.glob(ALLOW, "a.test/*"),
        Rule.glob(BLOCK, "*.test/x"),
        Rule.site(ALLOW, "b.test"),
    ]
    rules.append(Rule.glob(ALLOW, "**.pdf"))
    urls = [
        "a.test/x",
        "a.test/x",
        "a.test/y",
        "b.test",
        "b.tests",
        f"c/{'long/' * 4_000}.pdf",
    ]
    verdicts = [
        row[2:]
        for row in run_url_filter(
            spark, [f"x://{u}" for u in urls], rules, default=BLOCK
        )
    ]
    assert verdicts == [
        *[("*.test/x", BLOCK)] * 2,
        ("a.test/*", ALLOW),
        ("b.test", ALLOW),
        (None, BLOCK),
        ("**.pdf", ALLOW),
    ]


def test_handles_conflicting_columns_empty_inputs_and_invalid_verdict(spark):
    pages = add_conflicting_columns(
        make_df(spark, [("x://net/es/",)], "url string"), "host", "path", "rule"
    )
    assert_conflicting_columns_preserved(apply_url_rules(pages, URL_RULES))
    assert to_sorted_tuples(apply_url_rules(pages, URL_RULES), "host", "verdict") == [
        ("net", BLOCK)
    ]
    assert run_url_filter(spark, ["x://a/b"], []) == [("a", "/b", None, ALLOW)]
    assert run_url_filter(spark, [], URL_RULES) == []
    with pytest.raises(ValueError, match="verdict"):
        run_url_filter(spark, [], [Rule.glob("maybe", "*")])
