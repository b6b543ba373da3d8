"""SQL expressions for searching and displaying player names."""

from boxtally.functions.expression import SqlFunction


@SqlFunction
def search_name(first: str = "first_name", family: str = "family_name") -> str:
    """Return the lowercase full name, or null if either part is null so that it never matches."""
    return f"lower(concat({first}, ' ', {family}))"


@SqlFunction
def position_or_blank(position: str = "position") -> str:
    """Return the position, replacing null with the empty string used for bench players."""
    return f"coalesce({position}, '')"


@SqlFunction
def player_label() -> str:
    """Format a player as ``First Family (TEAM, POSITION)``, omitting a missing position."""
    team_and_position = (
        "concat_ws(', ', coalesce(team_tricode, ''), nullif(position, ''))"
    )
    return f"concat(first_name, ' ', family_name, ' (', {team_and_position}, ')')"


@SqlFunction
def search_pattern(term: str) -> str:
    """Build a substring search pattern for a term, or null if the term is empty.

    In a pattern, ``_`` matches any character, ``%`` matches zero or more characters, and a
    backslash escapes the next character.
    """
    return f"IF({term} = '', NULL, concat('%', lower({term}), '%'))"


@SqlFunction
def pattern_length(pattern: str) -> str:
    """Return the minimum length of a name that can match the pattern."""
    return rf"length(regexp_replace({pattern}, r'(?s)\\(.)|%', '$1'))"


@SqlFunction
def pattern_literals(pattern: str) -> str:
    """Extract the pattern's literal substrings, all of which a matching name must contain."""
    escaped_literals = rf"regexp_extract_all({pattern}, r'(?s)(?:\\.|[^%_\\])++', 0)"
    return rf"transform({escaped_literals}, stretch -> regexp_replace(stretch, r'(?s)\\(.)', '$1'))"


@SqlFunction
def fits_pattern(name: str, pattern: str) -> str:
    """Check whether a lowercase name matches a search pattern.

    Spark's ``LIKE`` rejects a backslash before an ordinary character and backtracks
    catastrophically on patterns with many ``%``, and both occur in user input. The pattern is
    instead translated to a regex in which each ``%`` opens an atomic group that commits to the
    first match of the text after it. Patterns are lowercase, so a wildcard preceded by ``Q`` can
    only be one that has just been regex-quoted.
    """
    quoted = rf"regexp_replace({pattern}, r'(?s)\\(.)|([^%_])', r'\\Q$1$2\\E')"
    regex_body = f"regexp_replace(regexp_replace({quoted}, '(?<!Q)_', '.'), '(?<!Q)%+', ')(?>.*?')"
    match_expr = rf"{name} RLIKE concat(r'(?s)\A(?>', {regex_body}, r'\z)')"
    return f"IF(length({name}) >= {pattern_length.sql(pattern)}, {match_expr}, false)"
