"""DuckDB reference queries for the page plans."""

from boxtally.plans.common_sql import (
    UNPIVOTED_MEASURES,
    ORDER_BY_NEWEST_NULLS_FIRST,
    STAT_LINE_CTES,
    ORDER_BY_NEWEST,
    ROUNDED_MEANS,
)
from boxtally.schema import MEASURE_LABELS, MEASURES, STORED_MEASURES

_LOWER_FULL_NAME = "lower(first_name || ' ' || family_name)"
_ORDER_BY_NAME = "ORDER BY family_name, first_name, person_id"
_LABEL = """first_name || ' ' || family_name || ' (' || coalesce(team_tricode, '')
    || if(position != '', ', ' || position, '') || ')'"""


def _alias_with_labels(names: list[str]) -> str:
    return ", ".join(f'{name} AS "{MEASURE_LABELS[name]}"' for name in names)


PLAYER_SEARCH = f"""
WITH found AS (
    SELECT * FROM player_game_logs WHERE {_LOWER_FULL_NAME} LIKE '%or_a%'
    QUALIFY row_number() OVER (PARTITION BY person_id {ORDER_BY_NEWEST_NULLS_FIRST}) = 1)
SELECT person_id, first_name, family_name, team_tricode, coalesce(position, '') AS position,
    {_LABEL} AS label, row_number() OVER ({_ORDER_BY_NAME}) AS sort_position
FROM found"""

PLAYER_SEARCH_BATCH = rf"""
WITH found AS (
    SELECT * FROM search_terms JOIN player_game_logs
        ON term != '' AND {_LOWER_FULL_NAME} LIKE '%' || lower(term) || '%' ESCAPE '\'
    QUALIFY row_number() OVER (PARTITION BY term_id, person_id {ORDER_BY_NEWEST_NULLS_FIRST}) = 1)
SELECT term_id, person_id, {_LABEL} AS label,
    row_number() OVER (PARTITION BY term_id {_ORDER_BY_NAME}) AS sort_position
FROM found"""

PLAYER_INDEX = f"""
SELECT person_id, first_name, family_name, team_tricode, coalesce(position, '') AS position,
    {_LABEL} AS label
FROM player_game_logs QUALIFY row_number() OVER (PARTITION BY person_id {ORDER_BY_NEWEST_NULLS_FIRST}) = 1"""

GAME_LOG = f"""
WITH {STAT_LINE_CTES},
derived AS (SELECT person_id, game_id, game_number, opponent_tricode, minutes_pg FROM recent)
SELECT person_id, game_id, game_number::INT AS game_number, game_date, team_tricode AS team,
    opponent_tricode, team_id, home_team_id, minutes, {", ".join(STORED_MEASURES)}, minutes_pg
FROM player_game_logs JOIN derived USING (person_id, game_id)"""

GAME_LOG_DISPLAY = f"""
SELECT person_id, game_number, game_date AS "Date", team AS "Team", opponent_tricode AS "Opponent",
    {_alias_with_labels([*STORED_MEASURES, "minutes_pg"])}
FROM ({GAME_LOG})"""

SEASON_AVERAGES = f"""
WITH {STAT_LINE_CTES} SELECT person_id, count(*) AS games, {ROUNDED_MEANS} FROM recent GROUP BY 1"""

SEASON_AVERAGES_DISPLAY = (
    f"SELECT person_id, games, {UNPIVOTED_MEASURES} FROM ({SEASON_AVERAGES})"
)

HOME_AWAY_AVERAGES = f"""
WITH {STAT_LINE_CTES}
SELECT person_id, home_away, count(*) AS games, {ROUNDED_MEANS} FROM recent GROUP BY 1, 2"""

HOME_AWAY_DISPLAY = f"""
SELECT person_id, home_away, games, {_alias_with_labels(MEASURES)} FROM ({HOME_AWAY_AVERAGES})"""

LAST_FIVE_AVERAGES = f"""
WITH {STAT_LINE_CTES}
SELECT person_id, count(*) AS games, {ROUNDED_MEANS} FROM recent WHERE game_number <= 5
GROUP BY 1"""

OPPONENT_AVERAGES = f"""
WITH {STAT_LINE_CTES}
SELECT person_id, opponent_tricode, count(*) AS games_played, {ROUNDED_MEANS}
FROM recent WHERE opponent_tricode IS NOT NULL GROUP BY 1, 2"""

OPPONENT_CHOICES = f"""
WITH {STAT_LINE_CTES}
SELECT DISTINCT person_id, opponent_tricode,
    dense_rank() OVER (PARTITION BY person_id ORDER BY opponent_tricode)::INT AS sort_position
FROM recent WHERE opponent_tricode IS NOT NULL"""

PLAYER_REPORT = f"""
SELECT person_id, split, split_value, stat, stat_position, games, avg FROM (
    SELECT person_id, split, split_value, games, {UNPIVOTED_MEASURES} FROM (
        SELECT 'season' AS split, '' AS split_value, * FROM ({SEASON_AVERAGES})
        UNION ALL SELECT 'last_5', '', * FROM ({LAST_FIVE_AVERAGES})
        UNION ALL SELECT 'home_away', home_away, * EXCLUDE (home_away) FROM ({HOME_AWAY_AVERAGES})
        UNION ALL SELECT 'opponent', opponent_tricode, * EXCLUDE (opponent_tricode)
            FROM ({OPPONENT_AVERAGES})))"""

SEARCH_TO_REPORT = f"""
WITH report AS (
    SELECT *, min(split_value) FILTER (split = 'opponent') OVER (PARTITION BY person_id) AS shown
    FROM ({PLAYER_REPORT}))
SELECT term_id, person_id, shown AS opponent_tricode,
    coalesce(max(games) FILTER (split = 'opponent' AND split_value = shown), 0) AS opponent_games,
    stat,
    max(avg) FILTER (split = 'season') AS season_avg,
    max(avg) FILTER (split = 'home_away' AND split_value = 'Home') AS home_avg,
    max(avg) FILTER (split = 'home_away' AND split_value = 'Away') AS away_avg,
    max(avg) FILTER (split = 'last_5') AS last_five_avg,
    max(avg) FILTER (split = 'opponent' AND split_value = shown) AS opponent_avg
FROM ({PLAYER_SEARCH_BATCH}) JOIN report USING (person_id)
WHERE sort_position = 1 GROUP BY term_id, person_id, shown, stat"""

_REQUEST_CTES = f"""{STAT_LINE_CTES},
requested AS (
    SELECT request_id, lines.* FROM (SELECT DISTINCT * FROM stat_requests) AS asked JOIN lines
        ON lines.person_id = asked.person_id
        AND game_date >= coalesce(since_date, DATE '2025-10-21')
    WHERE asked.opponent_tricode IS NULL OR asked.opponent_tricode = lines.opponent_tricode)"""

REQUEST_AVERAGES = f"""
WITH {_REQUEST_CTES}
SELECT request_id, person_id, count(*) AS games, {ROUNDED_MEANS} FROM requested GROUP BY 1, 2"""

PLAYER_PAGES = f"""
WITH {STAT_LINE_CTES},
shown AS (
    SELECT request_id, lines.*, row_number() OVER (PARTITION BY request_id {ORDER_BY_NEWEST}) AS place,
        coalesce(asked.opponent_tricode,
            min(lines.opponent_tricode) OVER (PARTITION BY request_id)) AS chosen
    FROM (SELECT DISTINCT * FROM stat_requests) AS asked JOIN lines
        ON lines.person_id = asked.person_id
        AND game_date >= coalesce(since_date, DATE '2025-10-21')),
splits AS (
    SELECT *, unnest(['season', lower(home_away), if(place <= 5, 'last_5', NULL),
        if(opponent_tricode = chosen, 'opponent', NULL)]) AS split
    FROM shown)
SELECT request_id, split, person_id, if(split = 'opponent', chosen, NULL) AS opponent_tricode,
    count(*) AS games, {ROUNDED_MEANS}
FROM splits WHERE split IS NOT NULL GROUP BY 1, 2, 3, 4"""

REQUEST_LAST_GAMES = f"""
WITH {_REQUEST_CTES}
SELECT request_id, row_number() OVER (PARTITION BY request_id {ORDER_BY_NEWEST})::INT AS game_number,
    person_id, game_id, game_date, opponent_tricode AS opponent, minutes_pg, points,
    rebounds_total, assists
FROM requested QUALIFY game_number <= 5"""
