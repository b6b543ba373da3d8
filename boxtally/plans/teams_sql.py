"""DuckDB reference queries for the team plans."""

from boxtally.plans.common_sql import (
    STAT_LINE_CTES,
    ORDER_BY_NEWEST,
    expand_template,
    season,
)
from boxtally.schema import MEASURES

_TEAM_STATS = [
    "points",
    "field_goals_made",
    "field_goals_attempted",
    "rebounds_total",
    "assists",
    "turnovers",
]

# The results CTE has one row per team for each game with a non-null date and exactly two teams.
GAME_RESULT_CTES = """
sides AS (
    SELECT game_id, team_id, max(game_date) AS game_date, coalesce(sum(points), 0)::BIGINT AS score,
        coalesce(bool_or(team_id = home_team_id), false) AS hosts,
        list(person_id ORDER BY person_id) FILTER (trim(position, ' ') != '') AS starters
    FROM player_game_logs WHERE game_date IS NOT NULL AND team_id IS NOT NULL GROUP BY 1, 2
    QUALIFY count(*) OVER (PARTITION BY game_id) = 2),
results AS (
    SELECT own.* REPLACE (greatest(own.game_date, other.game_date) AS game_date),
        other.team_id AS opponent_id, other.hosts AS opponent_hosts,
        own.score - other.score AS margin
    FROM sides AS own JOIN sides AS other USING (game_id) WHERE own.team_id != other.team_id)"""

TEAM_GAME_TOTALS = f"""
WITH sides AS (
    SELECT game_id, team_id, max(game_date) AS game_date,
        if(bool_or(team_id = home_team_id), 'Home', 'Away') AS home_away, count(*) AS players,
        {expand_template("coalesce(sum(#), 0)::BIGINT AS #", _TEAM_STATS)}
    FROM player_game_logs WHERE team_id IS NOT NULL GROUP BY 1, 2)
SELECT *, if(count(*) OVER game = 2, sum(team_id) OVER game - team_id, NULL)::BIGINT AS opponent_id,
    if(count(*) OVER game = 2, sum(points) OVER game - points, NULL)::BIGINT AS opponent_points
FROM sides WINDOW game AS (PARTITION BY game_id)"""

TEAM_STANDINGS = f"""
WITH {GAME_RESULT_CTES},
records AS (
    SELECT {season("game_date")} AS season, team_id, count(*) FILTER (margin > 0) AS wins,
        count(*) FILTER (margin < 0) AS losses, count(*) FILTER (margin = 0) AS draws,
        sum(score)::BIGINT AS points_for, sum(score - margin)::BIGINT AS points_against,
        wins / count(*) AS win_share
    FROM results GROUP BY 1, 2)
SELECT *, row_number() OVER (
    PARTITION BY season ORDER BY win_share DESC, points_for - points_against DESC, team_id) AS place
FROM records"""

HEAD_TO_HEAD = f"""
WITH {GAME_RESULT_CTES}
SELECT team_id, opponent_id, count(*) AS games, count(*) FILTER (margin > 0) AS wins,
    count(*) FILTER (margin < 0) AS losses, avg(margin) AS avg_margin, max(game_date) AS last_date,
    first(margin {ORDER_BY_NEWEST}) AS last_margin
FROM results GROUP BY 1, 2"""

STARTING_LINEUP_RECORDS = f"""
WITH {GAME_RESULT_CTES}
SELECT team_id, array_to_string(starters, ',') AS lineup, count(*) AS games,
    count(*) FILTER (margin > 0) AS wins, avg(margin) AS avg_margin
FROM results WHERE len(starters) = 5 GROUP BY 1, 2"""

OPPONENT_ALLOWED_BY_POSITION = f"""
WITH {STAT_LINE_CTES},
allowed AS (
    SELECT opponent_id, position, count(*) AS player_games,
        {expand_template("avg(#) AS #", ["points", "rebounds_total", "assists", "three_pointers_made"])}
    FROM recent WHERE position IN ('G', 'F', 'C') AND opponent_id IS NOT NULL GROUP BY 1, 2)
SELECT *, if(points IS NULL, NULL, rank() OVER (PARTITION BY position ORDER BY points NULLS LAST))
    AS points_place
FROM allowed"""

TEAM_SPLIT_ROLLUP = f"""
WITH {STAT_LINE_CTES}
SELECT CASE grouping(season, team_id, home_away) WHEN 0 THEN 'venue' WHEN 1 THEN 'team'
        WHEN 3 THEN 'season' ELSE 'all' END AS level,
    season, team_id, home_away, count(*) AS player_games, {expand_template("avg(#) AS #", MEASURES)}
FROM dated WHERE team_id IS NOT NULL GROUP BY ROLLUP (season, team_id, home_away)
HAVING count(*) > 0"""
