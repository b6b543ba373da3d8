"""DuckDB reference queries for the loading plans."""

from boxtally.plans.common_sql import (
    COLUMNS,
    STAT_LINE_CTES,
    GAME_LIST_CTES,
    PLAYER_CTES,
    ROUNDED_MEANS,
    STAGED_CTES,
    expand_template,
    season,
)
from boxtally.schema import STAT_LINE_COLUMNS

_SOURCE_CTES = f"{GAME_LIST_CTES}, {PLAYER_CTES}"
_CURRENT_SEASON_FILTER = "league_id = '00' AND season = '2025-26'"
_RUN_DAYS = ["2026-03-18", "2026-03-19", "2026-03-26", "2026-04-01"]
_REFRESH_DAYS = ["2026-03-28", "2026-03-29", "2026-03-30", "2026-03-31", "2026-04-01"]


def _build_load_ctes(
    name: str, game_filter: str, day: str = "2026-04-01", response_filter: str = "true"
) -> str:
    """Build CTEs that load games matching ``game_filter`` from responses matching ``response_filter``."""
    return f"""
{name}_games AS MATERIALIZED (FROM finished WHERE game_date < DATE '{day}' AND {game_filter}),
{name}_objects AS MATERIALIZED (
    FROM (SELECT DISTINCT league_id, season, game_id AS asked FROM {name}_games)
    JOIN players USING (asked) WHERE fetch_id IN (
        SELECT max(fetch_id) FROM responses WHERE readable AND {response_filter} GROUP BY game_id)),
{name} AS MATERIALIZED (
    SELECT league_id, season, {COLUMNS}, TIMESTAMP '{day} 13:00:00' AS created_at,
        faulty OR count(*) OVER (PARTITION BY league_id, season, game_id, person_id) > 1 AS bad
    FROM {name}_objects LEFT JOIN {name}_games USING (league_id, season, game_id) WHERE is_valid)"""


def _build_append_query(load: str, table: str) -> str:
    """Build a query that appends ``load`` to ``table`` only if the whole batch passes validation."""
    return f"""
FROM {table} UNION ALL SELECT {COLUMNS}, created_at FROM {load}
WHERE NOT EXISTS (FROM {load} WHERE bad)
    AND NOT EXISTS (FROM {load} JOIN {table} USING (game_id, person_id))"""


def _build_incremental_filter(table: str) -> str:
    return f"{_CURRENT_SEASON_FILTER} AND coalesce(game_date > (SELECT max(game_date) FROM {table}), true)"


def _build_daily_run_ctes(nth: int, day: str) -> str:
    load = f"load_{nth}"
    table_before = f"table_{nth}"
    table_after = f"table_{nth + 1}"
    return f"""
{_build_load_ctes(load, _build_incremental_filter(table_before), day, f"fetched_at <= TIMESTAMP '{day} 13:00:00'")},
{table_after} AS MATERIALIZED ({_build_append_query(load, table_before)}),
run_{nth} AS (
    SELECT DATE '{day}' AS run_date, (SELECT max(game_date) + 1 FROM {table_before}) AS start_date,
        (SELECT count(DISTINCT game_id) FROM {load}_games) AS games,
        CASE WHEN NOT EXISTS (FROM {load}_games) THEN 'no_games'
            WHEN NOT EXISTS (FROM {load}_objects) THEN 'no_rows'
            WHEN NOT EXISTS (FROM {load}) THEN 'no_valid_rows'
            WHEN count(*) = (SELECT count(*) FROM {table_before}) THEN 'rejected'
            ELSE 'loaded' END AS status,
        count(*) - (SELECT count(*) FROM {table_before}) AS rows_loaded, count(*) AS total_records,
        count(DISTINCT game_id) AS unique_games, count(DISTINCT person_id) AS unique_players
    FROM {table_after})"""


def _build_refresh_run_ctes(nth: int, day: str) -> str:
    previous_count = f"(SELECT total_records FROM run_{nth - 1})"
    return f"""
{_build_load_ctes(f"load_{nth}", _CURRENT_SEASON_FILTER, day, f"fetched_at <= TIMESTAMP '{day} 13:00:00'")},
run_{nth} AS MATERIALIZED (
    SELECT *, total_records AS held_records FROM (
        SELECT DATE '{day}' AS run_date, status,
            if(status = 'loaded', offered, {previous_count}) AS total_records,
            if(status = 'loaded', {previous_count}, 0) AS freed_records
        FROM (SELECT count(*) AS offered, if(offered = 0, 'empty',
            if(bool_or(bad), 'rejected', 'loaded')) AS status FROM load_{nth})))"""


_ACCEPTED_CTES = f"""{_SOURCE_CTES}, {_build_load_ctes("fresh", _CURRENT_SEASON_FILTER)},
accepted AS MATERIALIZED (
    SELECT {COLUMNS}, created_at FROM fresh WHERE NOT EXISTS (FROM fresh WHERE bad))"""

FULL_REFRESH = f"""
WITH {_ACCEPTED_CTES}
FROM accepted UNION ALL FROM player_game_logs WHERE NOT EXISTS (FROM accepted)"""

INCREMENTAL_LOAD = f"""
WITH {_SOURCE_CTES}, {_build_load_ctes("fresh", _build_incremental_filter("player_game_logs"))}
{_build_append_query("fresh", "player_game_logs")}"""

MISSING_GAMES_LOAD = f"""
WITH {_SOURCE_CTES},
{_build_load_ctes("fresh", f"{_CURRENT_SEASON_FILTER} AND game_id NOT IN (SELECT game_id FROM player_game_logs)")}
{_build_append_query("fresh", "player_game_logs")}"""

DAILY_RUNS = f"""
WITH {_SOURCE_CTES}, table_0 AS (FROM player_game_logs),
{", ".join(_build_daily_run_ctes(nth, day) for nth, day in enumerate(_RUN_DAYS))}
FROM run_0 UNION ALL FROM run_1 UNION ALL FROM run_2 UNION ALL FROM run_3"""

REFRESH_RETENTION = f"""
WITH {_SOURCE_CTES}, run_0 AS (SELECT count(*) AS total_records FROM player_game_logs),
{", ".join(_build_refresh_run_ctes(nth, day) for nth, day in enumerate(_REFRESH_DAYS, start=1))}
{" UNION ALL ".join(f"FROM run_{nth + 1}" for nth in range(len(_REFRESH_DAYS)))}"""

REPAIR_GAME_DATES = f"""
WITH {GAME_LIST_CTES},
games AS (
    SELECT game_id AS id, if(count(DISTINCT game_date) = 1, min(game_date), NULL) AS day
    FROM finished WHERE league_id = '00' GROUP BY 1),
owned AS (
    SELECT *, coalesce(
        (SELECT id FROM games WHERE id = game_id),
        (SELECT if(count(*) = 1, min(id), NULL) FROM games WHERE ltrim(id, '0') = game_id)) AS id
    FROM player_game_logs),
judged AS (
    SELECT *, day IS NOT NULL AND (id = game_id OR NOT EXISTS (FROM player_game_logs AS other
        WHERE other.game_id = owned.id AND other.person_id = owned.person_id)) AS takes
    FROM owned LEFT JOIN games USING (id))
SELECT * EXCLUDE (id, day, takes)
        REPLACE (if(takes, id, game_id) AS game_id, if(takes, day, game_date) AS game_date),
    CASE WHEN NOT takes THEN 'unresolved' WHEN id = game_id AND day = game_date THEN 'unchanged'
        ELSE 'repaired' END AS action
FROM judged"""

BACKFILL_LEAGUE_SEASONS = f"""
WITH {_SOURCE_CTES}, {_build_load_ctes("fresh", "true")},
pairs AS (
    SELECT league_id, season, count(DISTINCT game_id)
        FILTER (game_id != '' AND game_date < DATE '2026-04-01') AS games
    FROM listed GROUP BY 1, 2)
SELECT league_id, season, games, count(bad) AS load_rows,
    CASE WHEN load_rows = 0 THEN 'empty' WHEN bool_or(bad) THEN 'rejected'
        ELSE 'loaded' END AS status,
    if(status = 'loaded', load_rows, 0) AS stored_rows,
    if(status = 'loaded', count(DISTINCT person_id), 0) AS stored_players,
    if(status = 'loaded', coalesce(sum(points), 0), 0)::BIGINT AS stored_points
FROM pairs LEFT JOIN fresh USING (league_id, season) GROUP BY 1, 2, 3"""

REFRESH_TO_AVERAGES = f"""
WITH refreshed AS ({FULL_REFRESH}), {STAT_LINE_CTES.replace("player_game_logs", "refreshed")}
SELECT person_id, count(*) AS games, max(game_date) AS last_game_date, {ROUNDED_MEANS}
FROM recent GROUP BY 1"""

_CHANGED_COLUMNS = expand_template(
    "if(new.# IS DISTINCT FROM old.#, ['#'], [])", STAT_LINE_COLUMNS
)

REFRESH_CHANGES = f"""
WITH {_ACCEPTED_CTES},
old AS (FROM player_game_logs WHERE game_id IN (SELECT game_id FROM accepted))
SELECT game_id, person_id,
    CASE WHEN old.game_id IS NULL THEN 'added' WHEN new.game_id IS NULL THEN 'removed'
        ELSE 'changed' END AS change,
    if(change = 'changed', flatten([{_CHANGED_COLUMNS}]), []) AS changed_columns
FROM accepted AS new FULL JOIN old USING (game_id, person_id)
WHERE change != 'changed' OR len(changed_columns) > 0"""

APPEND_WITH_QUARANTINE = f"""
WITH {STAGED_CTES}
FROM player_game_logs UNION ALL
SELECT {COLUMNS}, received_at FROM kept ANTI JOIN player_game_logs USING (game_id, person_id)
QUALIFY count(*) OVER (PARTITION BY game_id, person_id) = 1 AND NOT faulty"""

UPSERT_CORRECTIONS = f"""
WITH {STAGED_CTES}
SELECT *, 'unchanged' AS action FROM player_game_logs ANTI JOIN winners USING (game_id, person_id)
UNION ALL
SELECT {expand_template("new.#", STAT_LINE_COLUMNS)}, if(old.game_id IS NULL, received_at, created_at),
    CASE WHEN old.game_id IS NULL THEN 'inserted'
        WHEN len(flatten([{_CHANGED_COLUMNS}])) > 0 THEN 'updated' ELSE 'unchanged' END
FROM winners AS new LEFT JOIN player_game_logs AS old USING (game_id, person_id)"""

_SUMS = expand_template(
    "coalesce(sum(#), 0)::BIGINT AS #", ["points", "rebounds_total", "assists"]
)

MAINTAIN_SEASON_TOTALS = f"""
SELECT person_id, {season("game_date")} AS season, count(*) AS games, {_SUMS}
FROM ({UPSERT_CORRECTIONS}) WHERE game_date IS NOT NULL GROUP BY 1, 2"""

SEASON_PARTITIONED_STORE = f"""
SELECT coalesce({season("game_date")}, 'unknown') AS season,
    coalesce(strftime(game_date, '%Y-%m'), 'unknown') AS game_month, count(*) AS total_records,
    count(DISTINCT game_id) AS unique_games, count(DISTINCT person_id) AS unique_players,
    coalesce(sum(points), 0)::BIGINT AS points
FROM player_game_logs GROUP BY 1, 2"""

DATABASE_ROUND_TRIP = "SELECT * FROM player_game_logs"
