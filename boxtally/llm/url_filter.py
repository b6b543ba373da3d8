"""Allow or block pages using glob rules matched against the canonical URL (host and path)."""

from collections.abc import Sequence
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boxtally.llm.batches import batch_udf
from boxtally.llm.columns import as_valid_utf8, make_temp_column_names
from boxtally.llm.shift_and import GlobAutomaton, escape

ALLOW, BLOCK = "allow", "block"
_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"
# Host and path components that can be removed without changing which page the URL refers to.
_USER_DOT_OR_PORT = r"(?s)\A.*@|\.?(?::[0-9]*+)?\z"
_REDUNDANT_SEGMENT = r"/\.?(?=/)"


@dataclass(frozen=True)
class Rule:
    """An allow or block rule for URLs matching any of its globs (``GlobAutomaton`` syntax)."""

    verdict: str
    name: str
    globs: tuple[str, ...]

    @classmethod
    def glob(cls, verdict: str, pattern: str) -> "Rule":
        """Create a rule from a pattern such as ``*.example.com/**.pdf``, also used as its name."""
        return cls(verdict, pattern, (pattern,))

    @classmethod
    def site(cls, verdict: str, host: str, path: str = "") -> "Rule":
        """Create a rule for a lowercase host and its subdomains, limited to the ``path`` prefix."""
        suffixes = [f"{escape(path)}**"] if path else ["", "/**"]
        globs = (
            f"{prefix}{escape(host)}{suffix}"
            for prefix in ("", "*.")
            for suffix in suffixes
        )
        return cls(verdict, host + path, tuple(globs))


def apply_url_rules(
    pages: DataFrame,
    rules: Sequence[Rule],
    url_col: str = "url",
    default: str = ALLOW,
    simplify: bool = False,
) -> DataFrame:
    """Add each URL's ``host`` and ``path``, the matching ``rule`` and its ``verdict``.

    The host runs from the first ``://`` to the next ``/``, ``?`` or ``#``, with ASCII letters
    lowercased. The path runs from there to ``?`` or ``#``. ``simplify`` also strips user info, the
    port, a trailing dot and empty or ``.`` path segments, which could be used to bypass a rule.

    All rules are matched in a single pass, without a shuffle. The rule with the longest name takes
    precedence; ties go to block rules, then to the first listed. If no rule matches, ``rule`` is
    null and ``verdict`` is ``default``.

    A URL that is null, empty or missing ``://`` gets an empty host and path. Rows are not
    deduplicated. Existing columns are preserved, except that the four output columns are
    overwritten. Empty input produces empty output.
    """
    if not {default, *(rule.verdict for rule in rules)} <= {ALLOW, BLOCK}:
        raise ValueError(f"A verdict is either {ALLOW} or {BLOCK}")
    sorted_rules = sorted(
        rules, key=lambda rule: (-len(rule.name), rule.verdict != BLOCK)
    )
    automaton = GlobAutomaton([glob for rule in sorted_rules for glob in rule.globs])
    outcomes = pa.array(
        [(rule.name, rule.verdict) for rule in sorted_rules for _ in rule.globs],
        pa.struct({"rule": pa.string(), "verdict": pa.string()}),
    )

    def match_rules(urls: pa.Array) -> pa.Array:
        return outcomes.take(automaton.first_match(urls))

    host, path = (
        F.regexp_extract(as_valid_utf8(url_col), _HOST_AND_PATH, group)
        for group in (1, 2)
    )
    if simplify:
        host = F.regexp_replace(host, _USER_DOT_OR_PORT, "")
        path = F.regexp_replace(path, _REDUNDANT_SEGMENT, "")
    match_udf = batch_udf(match_rules, "rule string, verdict string")
    (outcome_col,) = make_temp_column_names(pages, "outcome")
    verdict = F.coalesce(F.col(outcome_col)["verdict"], F.lit(default))
    return (
        pages.withColumns(
            {"host": F.translate(host, ascii_uppercase, ascii_lowercase), "path": path}
        )
        .withColumn(outcome_col, match_udf(F.concat("host", "path")))
        .withColumns({"rule": F.col(outcome_col)["rule"], "verdict": verdict})
        .drop(outcome_col)
    )
