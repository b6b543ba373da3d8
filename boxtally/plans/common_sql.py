"""DuckDB SQL fragments shared by the plans' reference queries."""

from boxtally.schema import (
    AWAY_SIDE,
    HOME_SIDE,
    MEASURE_LABELS,
    MEASURES,
    PERCENTAGE_COLUMNS,
    PLAYER_FIELDS,
    STAT_LINE_COLUMNS,
    STAT_LINE_TYPES,
    TEXT_LIMITS,
)


def expand_template(template: str, names: list[str], separator: str = ", ") -> str:
    """Substitute each name for ``#`` in the template and join the results."""
    return separator.join(template.replace("#", name) for name in names)


def cast_column(name: str) -> str:
    """Build SQL that casts a string column to its target type, yielding null if it is invalid."""
    type_name = STAT_LINE_TYPES[name].simpleString()
    cast_sql = f"TRY_CAST(trim({name}, ' ') AS {type_name})"
    if type_name == "string":
        return name
    if type_name == "date":
        date_sql = f"TRY_CAST(regexp_extract({name}, '^[0-9]{{4}}-[0-9][0-9]?-[0-9][0-9]?') AS DATE)"
        return f"if({name} LIKE '0000%', NULL, {date_sql})"
    if type_name == "double":
        pattern = " *[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)? *"
        return f"if(regexp_full_match({name}, '{pattern}') AND isfinite({cast_sql}), {cast_sql}, NULL)"
    return f"if(regexp_full_match({name}, ' *[+-]?[0-9]+ *'), {cast_sql}, NULL)"


def cast_columns(names: list[str]) -> str:
    """Build a select list that casts the columns to their target types."""
    return ", ".join(f"{cast_column(name)} AS {name}" for name in names)


def any_invalid_value(names: list[str]) -> str:
    """Build a predicate that is true if any string column fails its cast or is too long."""
    conditions = [
        f"({name} IS NOT NULL AND {cast_column(name)} IS NULL)" for name in names
    ]
    conditions += [
        f"coalesce(length({name}) > {limit}, false)"
        for name, limit in TEXT_LIMITS.items()
    ]
    return " OR ".join(conditions)


def season(day: str) -> str:
    """Build SQL for the season label of a date."""
    return f"strftime({day} - INTERVAL 9 MONTH, '%Y-') || strftime({day} + INTERVAL 3 MONTH, '%y')"


def _rounded_mean(name: str) -> str:
    mean = f"sum({name})::DOUBLE / count({name})"
    if name == "minutes_pg":
        mean = "sum(seconds)::DOUBLE / (60 * count(seconds))"
    elif name in PERCENTAGE_COLUMNS:
        mean = f"sum(round({name} * 1000000)) / (1000000 * count({name}))"
    return f"round_even({mean} * 100, 0) / 100 + 0 AS {name}"


ROUNDED_MEANS = ", ".join(map(_rounded_mean, MEASURES))
COLUMNS = ", ".join(STAT_LINE_COLUMNS)
ORDER_BY_NEWEST = "ORDER BY game_date DESC, game_id DESC"
ORDER_BY_NEWEST_NULLS_FIRST = "ORDER BY game_date DESC NULLS FIRST, game_id DESC"
UNPIVOTED_MEASURES = f"""
    unnest({list(MEASURE_LABELS.values())}) AS stat,
    unnest(range(1, 21))::INT AS stat_position,
    unnest([{", ".join(MEASURES)}]) AS avg"""

# lines: all stored rows with derived columns. recent: rows on or after opening day.
STAT_LINE_CTES = f"""
timed AS (
    SELECT * REPLACE ({expand_template("if(isfinite(#), #, NULL) AS #", PERCENTAGE_COLUMNS)}),
        CASE WHEN regexp_full_match(minutes, ' *[+-]?[0-9]+ *: *[+-]?[0-9]+ *')
            THEN TRY_CAST(split_part(minutes, ':', 1) AS BIGINT)::HUGEINT * 60
                + TRY_CAST(split_part(minutes, ':', 2) AS BIGINT) END AS seconds,
        coalesce(team_id = home_team_id, false) AS at_home
    FROM player_game_logs),
lines AS (
    SELECT *, seconds::DOUBLE / 60 AS minutes_pg, coalesce(seconds > 0, false) AS played,
        {season("game_date")} AS season, if(at_home, 'Home', 'Away') AS home_away,
        if(at_home, away_team_id, home_team_id) AS opponent_id,
        if(at_home,
            max(team_tricode) FILTER (team_id = away_team_id)
                OVER (PARTITION BY game_date, away_team_id),
            max(team_tricode) FILTER (team_id = home_team_id)
                OVER (PARTITION BY game_date, home_team_id)) AS opponent_tricode
    FROM timed),
dated AS (SELECT * FROM lines WHERE game_date IS NOT NULL),
recent AS (
    SELECT *, row_number() OVER (PARTITION BY person_id {ORDER_BY_NEWEST}) AS game_number
    FROM lines WHERE game_date >= DATE '2025-10-21')"""

# listed: the game list with parsed dates. finished: completed games eligible for loading.
GAME_LIST_CTES = f"""
listed AS (SELECT * REPLACE ({cast_column("game_date")} AS game_date) FROM game_list),
finished AS (
    SELECT DISTINCT league_id, season, game_id, game_date FROM listed
    WHERE game_id != '' AND game_date < DATE '2026-04-01')"""

_SIDE_IS_VALID = """(coalesce(json_type(body, '$.#'), 'NULL') = 'NULL' OR
    json_type(body, '$.#') = 'ARRAY' AND list_has_all(['OBJECT'], json_type(body, '$.#[*]')))"""

# responses: deduplicated fetches with a readable flag. objects: players from readable responses.
RESPONSE_CTES = f"""
bodies AS MATERIALIZED (
    SELECT DISTINCT *, if(error IS NULL AND json_valid(payload), payload, NULL) AS body
    FROM box_scores),
responses AS MATERIALIZED (
    SELECT fetch_id, game_id, fetched_at, error,
        coalesce(json_type(body) = 'OBJECT'
            AND {expand_template(_SIDE_IS_VALID, [HOME_SIDE, AWAY_SIDE], " AND ")}, false) AS readable,
        if(readable, json_extract(body, '$.{HOME_SIDE}[*]'), []) AS home,
        if(readable, json_extract(body, '$.{AWAY_SIDE}[*]'), []) AS away
    FROM bodies),
objects AS (
    SELECT fetch_id, game_id AS asked, fetched_at, 'home' AS side,
        generate_subscripts(home, 1) AS ordinal, unnest(home) AS player FROM responses
    UNION ALL
    SELECT fetch_id, game_id, fetched_at, 'away', generate_subscripts(away, 1), unnest(away)
    FROM responses)"""

_INVALID_JSON_TYPES = "['BOOLEAN', 'ARRAY', 'OBJECT']"
_HAS_INVALID_JSON_TYPE = (
    f"list_contains({_INVALID_JSON_TYPES}, kinds[list_position(keys, '#')])"
)

# players: player objects cast to the target types, with filter and validation flags.
PLAYER_CTES = f"""{RESPONSE_CTES},
opened AS (
    SELECT * EXCLUDE (player), [lower(key) FOR key IN json_keys(player)] AS keys,
        json_extract_string(player, '$.*') AS cells, json_type(player, '$.*') AS kinds
    FROM objects),
texts AS MATERIALIZED (
    SELECT * EXCLUDE (keys, cells, kinds),
        {expand_template(f"if({_HAS_INVALID_JSON_TYPE}, NULL, cells[list_position(keys, '#')]) AS #", PLAYER_FIELDS)},
        coalesce(cells[list_position(keys, 'game_id')], '') != '' AS has_game,
        len(list_intersect(keys, {PLAYER_FIELDS})) < len(keys)
            OR list_has_any(kinds, {_INVALID_JSON_TYPES}) AS misshapen
    FROM opened),
players AS MATERIALIZED (
    SELECT * REPLACE ({cast_columns(PLAYER_FIELDS)}),
        coalesce({cast_column("person_id")}, 0) != 0 AS is_player, is_player AND has_game AS is_valid,
        misshapen OR {any_invalid_value(PLAYER_FIELDS)} AS faulty
    FROM texts),
latest AS (
    SELECT game_id AS asked, max(fetch_id) AS fetch_id FROM responses WHERE readable GROUP BY 1)"""

# kept_text: staged rows with valid player and game IDs. kept: those rows cast to the target types.
STAGED_CTES = f"""
kept_text AS (SELECT * FROM staged_rows WHERE {cast_column("person_id")} != 0 AND game_id != ''),
kept AS MATERIALIZED (
    SELECT * REPLACE ({cast_columns(STAT_LINE_COLUMNS)}),
        coalesce(len(extras), 0) > 0 OR {any_invalid_value(STAT_LINE_COLUMNS)} AS faulty
    FROM kept_text),
winners AS (
    SELECT *, count(*) OVER (PARTITION BY game_id, person_id) AS versions FROM kept
    WHERE NOT faulty QUALIFY line_id = max(line_id) OVER (PARTITION BY game_id, person_id))"""
