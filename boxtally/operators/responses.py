"""Parse box-score responses into player rows.

Player objects are parsed as string maps rather than typed structs. This allows case-insensitive
field matching and detection of unknown fields, and keeps one bad value from affecting the others.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from boxtally.distributed.groups import top_n_per_group
from boxtally.functions.conversions import to_type
from boxtally.functions.expression import SqlFunction, aliased_columns
from boxtally.operators.cleaning import names_a_game, names_a_player
from boxtally.operators.validation import row_faults
from boxtally.schema import AWAY_SIDE, HOME_SIDE, PLAYER_FIELDS, STAT_LINE_TYPES, TEXT

_STRICT_JSON_OPTIONS = (
    "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false',"
    " 'columnNameOfCorruptRecord', 'broken')"
)
KNOWN_FIELDS = f"array({', '.join(map(repr, PLAYER_FIELDS))})"

# The JSON parser reformats decimals and fails on very long numbers, so these are quoted before
# parsing in the rare payloads that contain them. Reformatting is harmless for percentages.
_LOSSY_NUMBER_PATTERN = (
    r':(?=\s*+(?:-0|-?\d++[.eE]))(?<!(?i:percentage)":)|:\s*+[-\d.]{999}'
)
_SKIP_PATTERNS = {
    "punctuation": r'[^"\d,\[-]++',
    "string": r'"(?:[^"\\]++|\\.)*+"',
    "array element": r"[,\[]\s*+[-+.\deE]*+",
    "short whole number": r"(?:0|-?[1-9]\d{0,99}+)(?![\d.eE])",
}
_JSON_NUMBER_PATTERN = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?(?=\s*+[,}])"
_NEXT_NUMBER_PATTERN = (
    rf"\G((?:{'|'.join(_SKIP_PATTERNS.values())})*+)({_JSON_NUMBER_PATTERN})"
)
_HAS_LOSSY_NUMBER_SQL = f"payload RLIKE r'{_LOSSY_NUMBER_PATTERN}'"
_QUOTE_NUMBERS_SQL = f"""regexp_replace(payload, r'{_NEXT_NUMBER_PATTERN}', '$1"$2"')"""
# Player object schemas: string values, variant values, or an empty struct that skips all fields.
_AS_TEXT = "map<string, string>"
_AS_JSON = "map<string, variant>"
_SKIPPED = "struct<>"


def deduplicate_fetches(responses: DataFrame) -> DataFrame:
    """Keep the earliest response per ``fetch_id``, without comparing payloads."""
    return top_n_per_group(responses, ["fetch_id"], "fetched_at")


@SqlFunction
def is_readable() -> str:
    """Compute the ``readable`` flag of ``parse_responses`` without materialising player values."""
    raw_valid_sql, quoted_valid_sql = (
        f"exists(array({_parse_payload_sql(json_sql, _SKIPPED)}), skim -> {_is_valid_payload_sql('skim.body', 'skim.broken')})"
        for json_sql in ("payload", _QUOTE_NUMBERS_SQL)
    )
    return f"error IS NULL AND ({raw_valid_sql} OR coalesce({_HAS_LOSSY_NUMBER_SQL}, false) AND {quoted_valid_sql})"


def parse_responses(responses: DataFrame) -> DataFrame:
    """Parse each payload once.

    Adds ``players`` (both teams' player objects, with the ``home_players`` first) and ``problem``:
    ``failed``, ``corrupt``, ``empty``, ``one_sided``, or null for a complete response. The first
    two are not ``readable`` and have no players. ``structured`` is used by ``explode_responses``.
    """
    lossless_json_sql = f"IF({_HAS_LOSSY_NUMBER_SQL}, {_QUOTE_NUMBERS_SQL}, payload)"
    body_sql = "get(body, 1)"
    problem_sql = """CASE
        WHEN error IS NOT NULL THEN 'failed'
        WHEN NOT readable THEN 'corrupt'
        WHEN size(players) = 0 THEN 'empty'
        WHEN home_players IN (0, size(players)) THEN 'one_sided'
    END"""
    # Parse inside a generator so the optimizer does not repeat the parse in downstream filters.
    return (
        responses.selectExpr(
            "*", f"IF(error IS NULL, {lossless_json_sql}, NULL) AS json"
        )
        .selectExpr("*", f"inline_outer(array({_parse_payload_sql('json', _AS_TEXT)}))")
        .selectExpr("*", f"{_is_valid_payload_sql('body', 'broken')} AS readable")
        .selectExpr(
            *responses.columns,
            "json",
            "readable",
            f"IF(readable, {_all_players_sql(body_sql)}, array()) AS players",
            f"IF(readable, size({_side_players_sql(body_sql, HOME_SIDE)}), 0) AS home_players",
        )
        .selectExpr(
            "* EXCEPT (json)",
            f"{problem_sql} AS problem",
            f"{_invalid_type_flags_sql()} AS structured",
        )
    )


def explode_responses(
    parsed: DataFrame, passthrough_columns: Sequence[str] = ()
) -> DataFrame:
    """Explode responses into one typed, validated row per player object.

    A response with no players yields one row with null player fields. ``asked_game_id`` is the
    requested game, while ``game_id`` comes from the player object. ``is_player`` and ``is_valid``
    flag which cleaning checks the row passes. ``passthrough_columns`` are copied from each
    response to its rows.
    """
    response_columns = [
        "fetch_id",
        "asked_game_id",
        "fetched_at",
        "error",
        "problem",
        "readable",
        *passthrough_columns,
    ]
    metadata_columns = [*response_columns, "side", "ordinal"]
    return _cast_and_validate(
        _extract_field_columns(
            _explode_player_objects(parsed, response_columns), metadata_columns
        ),
        metadata_columns,
    )


def get_player_rows(response_rows: DataFrame) -> DataFrame:
    """Return all player rows from ``explode_responses``, including team totals and duplicates."""
    return response_rows.filter("side IS NOT NULL").selectExpr(
        "fetch_id", "side", "ordinal", *PLAYER_FIELDS
    )


def get_unreadable_responses(response_rows: DataFrame) -> DataFrame:
    """Return the failed and corrupt responses from ``explode_responses`` output."""
    return response_rows.filter("NOT readable").selectExpr(
        "fetch_id", "asked_game_id AS game_id", "fetched_at", "problem", "error"
    )


def _parse_payload_sql(json_sql: str, player_type: str) -> str:
    """Build SQL that parses a payload into a struct of ``body`` and ``broken`` (corrupt record).

    The parser stops after the first JSON value. To detect trailing content, the payload is wrapped
    in two sentinels and must be the only value between them. The sentinels contain the payload's
    own hash, so the payload cannot forge them.
    """
    sentinel_sql = """'{"seal":', xxhash64(payload), '}'"""
    envelope_sql = f"""concat('{{"body":[', {sentinel_sql}, ',', {json_sql}, ',', {sentinel_sql}, ']}}')"""
    schema_ddl = (
        f"body array<struct<seal: string, {_sides_ddl(player_type)}>>, broken string"
    )
    return f"from_json({envelope_sql}, '{schema_ddl}', {_STRICT_JSON_OPTIONS})"


def _is_valid_payload_sql(body_sql: str, corrupt_record_sql: str) -> str:
    """Build a SQL predicate that validates the result of ``_parse_payload_sql``.

    There must be exactly one object between the sentinels, and every player must be an object.
    """
    sentinels_match_sql = " AND ".join(
        f"get({body_sql}, {i}).seal = string(xxhash64(payload))" for i in (0, 2)
    )
    payload_sql = f"get({body_sql}, 1)"
    return (
        f"coalesce({sentinels_match_sql} AND {corrupt_record_sql} IS NULL AND size({body_sql}) = 3 AND {payload_sql} IS NOT NULL"
        f" AND forall({_all_players_sql(payload_sql)}, player -> player IS NOT NULL), false)"
    )


def _sides_ddl(player_type: str) -> str:
    side_type = f"array<{player_type}>"
    return f"{HOME_SIDE}: {side_type}, {AWAY_SIDE}: {side_type}"


def _side_players_sql(body_sql: str, side: str) -> str:
    return f"coalesce({body_sql}.{side}, array())"


def _all_players_sql(body_sql: str) -> str:
    return f"concat({_side_players_sql(body_sql, HOME_SIDE)}, {_side_players_sql(body_sql, AWAY_SIDE)})"


def _explode_player_objects(
    parsed: DataFrame, response_columns: list[str]
) -> DataFrame:
    """Explode into one row per player object, with its values in ``cells``.

    ``names`` holds the lowercase field names. It is null in the common case where the object has
    exactly the known fields in order, so no lookup by name is needed.
    """
    lowercase_names_sql = (
        f"nullif(transform(map_keys(player), name -> lower(name)), {KNOWN_FIELDS})"
    )
    return (
        parsed.withColumnRenamed("game_id", "asked_game_id")
        .select(*response_columns, "players", "home_players", "structured")
        .selectExpr("* EXCEPT (players)", "posexplode_outer(players) AS (nth, player)")
        .selectExpr(
            *response_columns,
            "CASE nth < home_players WHEN true THEN 'home' WHEN false THEN 'away' END AS side",
            "1 + IF(nth < home_players, nth, nth - home_players) AS ordinal",
            "map_values(player) AS cells",
            f"IF(map_keys(player) = {KNOWN_FIELDS}, NULL, {lowercase_names_sql}) AS names",
            "get(structured, nth) AS structured",
        )
    )


def _invalid_type_flags_sql() -> str:
    """Build SQL that flags each player field whose value is a JSON boolean, array or object.

    Once parsed as text, these are indistinguishable from strings with the same content. The rare
    payloads that may contain one are reparsed as variants to preserve JSON types; for all others
    the result is null. If reparsing fails, e.g. on duplicate keys in a nested object, the flags
    fall back to a string heuristic.
    """
    heuristic_sql = (
        "startswith(cell, '[') OR startswith(cell, '{') OR cell IN ('true', 'false')"
    )
    needs_reparse_sql = f"exists(players, p -> exists(map_values(p), cell -> cell >= '[' AND ({heuristic_sql})))"
    type_check_sql = "schema_of_variant(cell) RLIKE '^(BOOLEAN|ARRAY|OBJECT)'"
    heuristic_flags_sql, variant_flags_sql = (
        f"transform({players_sql}, player -> transform(map_values(player), cell -> {condition}))"
        for players_sql, condition in (
            ("players", heuristic_sql),
            (_all_players_sql("typed"), type_check_sql),
        )
    )
    reparse_sql = f"from_json(json, 'struct<{_sides_ddl(_AS_JSON)}, broken: string>', {_STRICT_JSON_OPTIONS})"
    flags_sql = f"transform(array({reparse_sql}), typed -> IF(typed.broken IS NULL, {variant_flags_sql}, {heuristic_flags_sql}))"
    return f"IF({needs_reparse_sql}, {flags_sql}[0], NULL)"


def _extract_field_columns(
    player_objects: DataFrame, metadata_columns: list[str]
) -> DataFrame:
    """Extract each known field's first occurrence as a string; list the rest in ``unknown``."""

    def align_to_known_fields(array_column: str) -> str:
        first_occurrence_sql = (
            f"get({array_column}, int(array_position(names, known)) - 1)"
        )
        reordered_sql = f"transform({KNOWN_FIELDS}, known -> {first_occurrence_sql})"
        return f"IF(names IS NULL OR {array_column} IS NULL, {array_column}, {reordered_sql}) AS {array_column}"

    is_unknown_sql = f"NOT array_contains({KNOWN_FIELDS}, name) OR array_position(names, name) <= nth"
    aligned = player_objects.selectExpr(
        *metadata_columns,
        align_to_known_fields("cells"),
        align_to_known_fields("structured"),
        f"filter(names, (name, nth) -> {is_unknown_sql}) AS unknown",
    )
    field_exprs = (f"get(cells, {i}) AS {name}" for i, name in enumerate(PLAYER_FIELDS))
    return aligned.selectExpr("* EXCEPT (cells)", *field_exprs)


def _cast_and_validate(raw_rows: DataFrame, metadata_columns: list[str]) -> DataFrame:
    """Cast string columns to their schema types, recording a fault when a cast loses a value."""
    field_exprs, numeric_casts = {}, {}
    for i, name in enumerate(PLAYER_FIELDS):
        if STAT_LINE_TYPES[name] == TEXT:
            field_exprs[name] = f"IF(get(structured, {i}), NULL, {name})"
        else:
            field_exprs[name] = f"typed_{name}"
            numeric_casts[f"typed_{name}"] = to_type.sql(name, STAT_LINE_TYPES[name])
    rows_with_casts = raw_rows.select(
        "*", *aliased_columns(is_player=names_a_player.sql(), **numeric_casts)
    )
    return rows_with_casts.selectExpr(
        *metadata_columns,
        *(f"{expr} AS {name}" for name, expr in field_exprs.items()),
        "is_player",
        f"is_player AND {names_a_game.sql()} AS is_valid",
        f"{row_faults.sql(field_exprs, 'unknown')} AS faults",
    )
