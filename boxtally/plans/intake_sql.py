"""DuckDB reference queries for the intake plans."""

from boxtally.plans.common_sql import (
    GAME_LIST_CTES,
    PLAYER_CTES,
    RESPONSE_CTES,
    STAGED_CTES,
    cast_column,
)
from boxtally.schema import PLAYER_FIELDS, STAT_LINE_COLUMNS, TEXT_LIMITS

GAMES_TO_FETCH = f"""
WITH {GAME_LIST_CTES}
SELECT league_id, season, game_id, game_date, count(*) AS listings,
    count(*) OVER (PARTITION BY league_id, season, game_id) AS dates
FROM listed WHERE game_id != '' AND game_date < DATE '2026-04-01' GROUP BY 1, 2, 3, 4"""

PENDING_GAMES = f"""
WITH {GAME_LIST_CTES}
SELECT game_id, list(game_date ORDER BY game_date) AS dates FROM finished
WHERE league_id = '00' AND season = '2025-26'
    AND coalesce(game_date > (SELECT max(game_date) FROM player_game_logs), true)
GROUP BY 1"""

CLEAN_STAGED_ROWS = (
    f"WITH {STAGED_CTES} SELECT * EXCLUDE (extras, faulty) FROM kept WHERE NOT faulty"
)

BOX_SCORE_PLAYER_ROWS = f"""
WITH {PLAYER_CTES}
SELECT fetch_id, side, ordinal::INT AS ordinal, {", ".join(PLAYER_FIELDS)} FROM players"""

BOX_SCORE_ERRORS = f"""
WITH {RESPONSE_CTES},
judged AS (
    SELECT *, CASE WHEN error IS NOT NULL THEN 'failed' WHEN NOT readable THEN 'corrupt'
        WHEN len(home) + len(away) = 0 THEN 'empty'
        WHEN len(home) * len(away) = 0 THEN 'one_sided' END AS problem
    FROM responses)
SELECT fetch_id, game_id, fetched_at, problem, error,
    (SELECT min(fetch_id) FROM judged AS later WHERE later.game_id = judged.game_id
        AND later.fetch_id > judged.fetch_id AND later.problem IS NULL) AS recovered_by
FROM judged WHERE problem IS NOT NULL"""

BOX_SCORE_FIELD_DRIFT = f"""
WITH {RESPONSE_CTES},
opened AS (
    SELECT fetch_id, fetched_at, json_keys(player) AS keys, json_type(player, '$.*') AS kinds
    FROM objects),
fields AS (
    SELECT fetch_id, fetched_at, unnest(
        [{{field: key, kind: kinds[list_position(keys, key)]}} FOR key IN list_distinct(keys)],
        recursive := true)
    FROM opened)
SELECT field, list_contains({PLAYER_FIELDS}, lower(field)) AS known, count(*) AS objects,
    count(*) FILTER (kind = 'NULL') AS null_values, count(DISTINCT fetch_id) AS responses,
    min(fetched_at) AS first_seen, max(fetched_at) AS last_seen
FROM fields GROUP BY field"""

_KEY_CHECK_CTES = f"""{STAGED_CTES},
keyed AS (
    SELECT *, count(*) OVER (PARTITION BY batch_id, game_id, person_id) > 1 AS repeated,
        EXISTS (FROM player_game_logs AS old
            WHERE old.game_id = kept.game_id AND old.person_id = kept.person_id) AS is_stored
    FROM kept)"""

_VALUE_RULES = [
    *(
        ("too_long", name, f"length({name}) > {limit}")
        for name, limit in TEXT_LIMITS.items()
    ),
    *(
        ("bad_value", c, f"{c} IS NOT NULL AND {cast_column(c)} IS NULL")
        for c in STAT_LINE_COLUMNS
    ),
]
_VALUE_VIOLATIONS = " UNION ALL ".join(
    f"SELECT line_id, batch_id, '{rule}', '{name}', {name} FROM kept_text WHERE {condition}"
    for rule, name, condition in _VALUE_RULES
)

LOAD_VIOLATIONS = f"""
WITH {_KEY_CHECK_CTES}
SELECT line_id, batch_id, 'repeated_key' AS rule, '' AS column_name, NULL::VARCHAR AS value
FROM keyed WHERE repeated
UNION ALL SELECT line_id, batch_id, 'stored_key', '', NULL FROM keyed WHERE is_stored
UNION ALL SELECT DISTINCT line_id, batch_id, 'unknown_column',
    unnest([lower(coalesce(extra.name, '')) FOR extra IN extras]), NULL FROM kept
UNION ALL {_VALUE_VIOLATIONS}"""

BATCH_VERDICTS = f"""
WITH {_KEY_CHECK_CTES},
counts AS (
    SELECT batch_id, count(*) AS delivered, count(faulty) AS kept,
        count(*) FILTER (faulty OR repeated OR is_stored) AS violating
    FROM staged_rows LEFT JOIN keyed USING (line_id, batch_id) GROUP BY 1)
SELECT *, CASE WHEN kept = 0 THEN 'empty' WHEN violating > 0 THEN 'rejected'
    ELSE 'accepted' END AS verdict
FROM counts"""

INGEST_STAGE_COUNTS = f"""
WITH {GAME_LIST_CTES}, {PLAYER_CTES},
wanted AS (SELECT DISTINCT league_id, season, game_id AS asked FROM finished),
answered AS (FROM wanted JOIN latest USING (asked)),
fetched AS (FROM answered JOIN players USING (fetch_id)),
stages AS (
    SELECT league_id, season, 1 AS stage FROM listed
    UNION ALL SELECT league_id, season, 2 FROM listed WHERE game_date < DATE '2026-04-01'
    UNION ALL SELECT league_id, season, 3 FROM wanted
    UNION ALL SELECT league_id, season, 4 FROM answered
    UNION ALL SELECT league_id, season, 5 FROM fetched
    UNION ALL SELECT league_id, season, 6 FROM fetched WHERE is_player
    UNION ALL SELECT league_id, season, 7 FROM fetched WHERE is_valid
    UNION ALL SELECT league_id, season, 8
        FROM fetched LEFT JOIN finished USING (league_id, season, game_id) WHERE is_valid)
SELECT league_id, season,
    count(*) FILTER (stage = 1) AS listed_rows, count(*) FILTER (stage = 2) AS window_rows,
    count(*) FILTER (stage = 3) AS unique_games, count(*) FILTER (stage = 4) AS answered_games,
    count(*) FILTER (stage = 5) AS fetched_rows, count(*) FILTER (stage = 6) AS player_rows,
    count(*) FILTER (stage = 7) AS valid_rows, count(*) FILTER (stage = 8) AS dated_rows
FROM stages GROUP BY 1, 2"""

_FIELD_VIOLATIONS = " UNION ALL ".join(
    f"SELECT fetch_id, side, ordinal, '{rule}', '{name}', {name} FROM texts WHERE {condition}"
    for rule, name, condition in _VALUE_RULES
    if name in PLAYER_FIELDS
)

BOX_SCORE_VIOLATIONS = f"""
WITH {GAME_LIST_CTES}, {PLAYER_CTES},
offered AS (
    SELECT league_id, season, game_id, person_id, fetch_id, side, ordinal
    FROM (SELECT DISTINCT league_id, season, game_id AS asked FROM finished)
    JOIN latest USING (asked) JOIN players USING (fetch_id)
    LEFT JOIN finished USING (league_id, season, game_id) WHERE is_valid),
fields AS (
    SELECT *, list_contains({PLAYER_FIELDS}, key) AND list_position(keys, key) = nth AS known
    FROM (SELECT fetch_id, side, ordinal, keys, unnest(keys) AS key, unnest(cells) AS cell,
        unnest(kinds) AS kind, generate_subscripts(keys, 1) AS nth
        FROM opened SEMI JOIN (FROM texts WHERE misshapen) USING (fetch_id, side, ordinal))),
faults AS (
    SELECT DISTINCT fetch_id, side, ordinal, 'unknown_column' AS rule, key AS column_name,
        NULL::VARCHAR AS value FROM fields WHERE NOT known
    UNION ALL SELECT fetch_id, side, ordinal, 'bad_value', key, cell FROM fields
        WHERE known AND kind IN ('BOOLEAN', 'ARRAY', 'OBJECT')
    UNION ALL {_FIELD_VIOLATIONS})
SELECT * EXCLUDE (side, ordinal) FROM offered JOIN faults USING (fetch_id, side, ordinal)
UNION ALL SELECT * EXCLUDE (side, ordinal), 'repeated_key', '', NULL FROM offered
QUALIFY count(*) OVER (PARTITION BY league_id, season, game_id, person_id) > 1"""
