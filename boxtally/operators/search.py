"""Find players by part of their name.

A player is shown as in their newest row that matches. After a change of name, a search for the old
name therefore shows the team of that time.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boxtally.distributed.groups import top_n_per_group, look_up
from boxtally.distributed.ordered import OrderedGroups
from boxtally.functions.arrays import substrings
from boxtally.functions.expression import aliased_columns
from boxtally.functions.names import (
    fits_pattern,
    pattern_literals,
    player_label,
    position_or_blank,
    search_name,
    search_pattern,
)
from boxtally.operators.game_log import PLAYER_KEY
from boxtally.sources.scratch import stash

LATEST_FIRST = "game_date DESC NULLS FIRST, game_id DESC"
NAME_ORDER = ["family_name", "first_name", "person_id"]
NGRAM_LENGTH = 3

_PLAYER_COLUMNS = ["person_id", "first_name", "family_name", "team_tricode", "position"]


def get_latest_per_player(logs: DataFrame) -> DataFrame:
    """Each player's latest row. One that has no date yet counts as later than any dated one."""
    return top_n_per_group(logs, PLAYER_KEY, LATEST_FIRST)


def order_players(players: DataFrame, collation: str = "UTF8_BINARY") -> DataFrame:
    """Sort by family and first name: by code point, or as a dictionary does with ``UNICODE``."""
    family, first, person = NAME_ORDER
    return players.orderBy(
        F.collate(family, collation), F.collate(first, collation), person
    )


def build_player_index(logs: DataFrame, collation: str = "UTF8_BINARY") -> DataFrame:
    """Every player as in their latest row, labelled and sorted by name."""
    return order_players(
        _add_player_label(get_latest_per_player(logs).select(_PLAYER_COLUMNS)),
        collation,
    )


def search_players(logs: DataFrame, term: str) -> DataFrame:
    """The players whose full name contains ``term``, labelled and numbered in name order."""
    matching = (
        logs.withColumn("term", F.lit(term))
        .withColumn("pattern", search_pattern("term"))
        .filter(fits_pattern(search_name.sql(), "pattern"))
    )
    return _rank_and_label_matches(get_latest_per_player(matching)).select(
        *_PLAYER_COLUMNS, "label", "sort_position"
    )


def search_players_batch(logs: DataFrame, terms: DataFrame) -> DataFrame:
    """``search_players`` for a whole table of terms. Equal terms are searched once."""
    searches = _build_search_patterns(terms)
    found = look_up(
        searches,
        _rank_and_label_matches(_matches(logs, searches)),
        ["pattern"],
        "inner",
    )
    return found.select("term_id", "person_id", "label", "sort_position")


def get_first_matches(logs: DataFrame, terms: DataFrame) -> DataFrame:
    """The player that each term's result list starts with."""
    searches = _build_search_patterns(terms)
    first = top_n_per_group(
        _matches(logs, searches), ["pattern"], ", ".join(NAME_ORDER)
    )
    return look_up(searches, first, ["pattern"], "inner").select("term_id", "person_id")


def _build_search_patterns(terms: DataFrame) -> DataFrame:
    searches = terms.select("term_id", search_pattern("term").alias("pattern"))
    return searches.filter("pattern IS NOT NULL")


def _matches(logs: DataFrame, searches: DataFrame) -> DataFrame:
    """Each player's newest row that fits each pattern.

    Patterns are not tried on every name. A name can only fit if it contains each short fragment of
    the pattern's plain text, so the two sides are joined on the rarest such fragment. A pattern of
    wildcards alone has the empty fragment, which every name contains.
    """
    named_rows = logs.filter("first_name IS NOT NULL AND family_name IS NOT NULL")
    spellings = top_n_per_group(
        named_rows.select(*_PLAYER_COLUMNS, "game_date", "game_id"),
        NAME_ORDER[::-1],
        LATEST_FIRST,
    )
    pieces = ", ".join(
        substrings.sql("name", length + 1) for length in range(NGRAM_LENGTH)
    )
    offered = stash(spellings.withColumn("name", search_name())).selectExpr(
        "*", f"explode(array_distinct(concat(array(''), {pieces}))) AS fragment"
    )
    anchors = stash(
        _select_rarest_ngrams(searches.select("pattern").distinct(), offered)
    )
    fitting = offered.join(anchors, "fragment").filter(fits_pattern("name", "pattern"))
    return top_n_per_group(fitting, ["pattern", *PLAYER_KEY], LATEST_FIRST)


def _select_rarest_ngrams(patterns: DataFrame, offered: DataFrame) -> DataFrame:
    pieces = substrings.sql("literal", NGRAM_LENGTH)
    fragments = (
        f"flatten(transform({pattern_literals.sql('pattern')}, literal -> {pieces}))"
    )
    needed = patterns.selectExpr(
        "pattern", f"explode(array_union({fragments}, array(''))) AS fragment"
    )
    frequencies = offered.groupBy("fragment").agg(*aliased_columns(names="count(*)"))
    rated = look_up(needed, frequencies, ["fragment"])
    return top_n_per_group(rated, ["pattern"], "names NULLS FIRST, fragment").drop(
        "names"
    )


def _rank_and_label_matches(matches: DataFrame) -> DataFrame:
    cards = stash(matches.select("pattern", *_PLAYER_COLUMNS))
    in_order = OrderedGroups.of(cards, ["pattern"], NAME_ORDER)
    return _add_player_label(in_order.numbered("sort_position").rows())


def _add_player_label(cards: DataFrame) -> DataFrame:
    return cards.withColumns({"label": player_label(), "position": position_or_blank()})
