"""DuckDB reference queries for the inventory plans that have exact results."""

from boxtally.plans.common_sql import (
    ORDER_BY_NEWEST_NULLS_FIRST,
    STAT_LINE_CTES,
    GAME_LIST_CTES,
    expand_template,
)
from boxtally.schema import COUNT_COLUMNS, MEASURES, SHOT_KINDS

LOAD_SUMMARY = """
SELECT count(*) AS total_records, count(DISTINCT game_id) AS unique_games,
    count(DISTINCT person_id) AS unique_players, max(game_date) AS latest_game_date,
    max(game_date) + 1 AS next_start_date
FROM player_game_logs"""

PLAYER_DIRECTORY = f"""
WITH players AS (
    SELECT person_id, first_name, family_name, team_id, team_tricode,
        coalesce(position, '') AS position, count(*) OVER career AS games,
        min(game_date) OVER career AS first_game_date, max(game_date) OVER career AS last_game_date
    FROM player_game_logs WINDOW career AS (PARTITION BY person_id)
    QUALIFY row_number() OVER (PARTITION BY person_id {ORDER_BY_NEWEST_NULLS_FIRST}) = 1)
SELECT *, if(first_name IS NULL OR family_name IS NULL, 0,
    count(*) OVER (PARTITION BY lower(first_name || ' ' || family_name)) - 1) AS namesakes
FROM players"""

_LATEST_NON_NULL = """first(# ORDER BY game_date DESC NULLS LAST, game_id DESC, person_id DESC)
    FILTER (# IS NOT NULL) AS #"""

TEAM_DIRECTORY = f"""
SELECT team_id, {expand_template(_LATEST_NON_NULL, ["team_name", "team_city", "team_tricode", "team_slug"])},
    list_sort(list_distinct(list(team_tricode))) AS tricodes,
    count(DISTINCT game_id) AS games, count(DISTINCT person_id) AS players
FROM player_game_logs WHERE team_id IS NOT NULL GROUP BY 1"""

GAME_COVERAGE_AUDIT = f"""
WITH {GAME_LIST_CTES},
expected AS (
    SELECT game_id, min(game_date) AS listed_date FROM finished WHERE league_id = '00' GROUP BY 1)
SELECT game_id, listed_date, min(game_date) AS stored_date, count(person_id) AS stored_rows,
    count(DISTINCT team_id) AS stored_teams,
    CASE WHEN stored_rows = 0 THEN 'missing' WHEN listed_date IS NULL THEN 'unlisted'
        WHEN stored_teams < 2 THEN 'one_sided'
        WHEN stored_date IS DISTINCT FROM listed_date THEN 'misdated' ELSE 'ok' END AS status
FROM expected FULL JOIN player_game_logs USING (game_id) GROUP BY 1, 2"""

_RULES = {
    "minutes": "minutes != '' AND seconds IS NULL",
    "points": "points != 2::BIGINT * field_goals_made + three_pointers_made + free_throws_made",
    "rebounds": "rebounds_total != rebounds_offensive::BIGINT + rebounds_defensive",
    "shots": expand_template("#_made > #_attempted", SHOT_KINDS, " OR "),
    "percentage": expand_template(
        "#_attempted > 0 AND abs(#_percentage - #_made / #_attempted) > 0.001",
        SHOT_KINDS,
        " OR ",
    ),
    "negative": expand_template(
        "# < 0", [name for name in COUNT_COLUMNS if name != "plus_minus_points"], " OR "
    ),
}

STAT_LINE_AUDIT = f"WITH {STAT_LINE_CTES} " + " UNION ALL ".join(
    f"SELECT game_id, person_id, '{rule}' AS rule FROM timed WHERE {violation_condition}"
    for rule, violation_condition in _RULES.items()
)

_STAT_VALUES_TEMPLATE = (
    "SELECT season, '#' AS stat, #::DOUBLE AS value FROM dated WHERE played"
)

APPROX_STAT_QUANTILES = f"""
WITH {STAT_LINE_CTES},
sorted AS (
    SELECT season, stat, count(*) AS value_count, list(value ORDER BY value) AS ascending
    FROM ({expand_template(_STAT_VALUES_TEMPLATE, MEASURES, " UNION ALL ")}) WHERE value IS NOT NULL GROUP BY 1, 2)
SELECT season, stat, mark AS "percent", value_count,
    ascending[(mark * value_count + 99) // 100] AS value
FROM (SELECT *, unnest([10, 25, 50, 75, 90, 99]) AS mark FROM sorted)"""
