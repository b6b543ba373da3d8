"""DuckDB reference queries for the player plans."""

from boxtally.plans.common_sql import STAT_LINE_CTES, GAME_LIST_CTES, expand_template
from boxtally.schema import MEASURES, SHOT_KINDS

_MAIN_STATS = ["points", "rebounds_total", "assists"]
_CAREER_WINDOW = "PARTITION BY person_id ORDER BY game_date, game_id"
_SHOOTING_PERCENTAGE_TEMPLATE = """if(sum(#_attempted + 0 * #_made) > 0,
    sum(#_made + 0 * #_attempted) / sum(#_attempted + 0 * #_made), NULL) AS #_percentage"""
_STAT_MEANS_TEMPLATE = """SELECT season, '#' AS stat, person_id, count(*) AS games,
    sum(#)::DOUBLE / count(*) AS average FROM dated WHERE # IS NOT NULL GROUP BY 1, 2, 3"""

PLAYER_SEASON_TOTALS = f"""
WITH {STAT_LINE_CTES}
SELECT person_id, season, count(*) AS games, count(*) FILTER (played) AS games_played,
    coalesce(sum(seconds), 0) / 60 AS total_minutes,
    {expand_template("coalesce(sum(#), 0)::BIGINT AS #", _MAIN_STATS)}, max(points) AS best_points,
    {expand_template(_SHOOTING_PERCENTAGE_TEMPLATE, SHOT_KINDS)}
FROM dated GROUP BY 1, 2"""

STAT_LEADERS = f"""
WITH {STAT_LINE_CTES},
means AS ({expand_template(_STAT_MEANS_TEMPLATE, [*_MAIN_STATS, "steals", "blocks", "three_pointers_made"], " UNION ALL ")})
SELECT season, stat, row_number()
    OVER (PARTITION BY season, stat ORDER BY average DESC, games DESC, person_id)::INT AS place,
    person_id, games, average
FROM means WHERE games >= 5 QUALIFY place <= 10"""

STAT_PERCENTILE_RANKS = f"""
WITH {STAT_LINE_CTES}, means AS ({expand_template(_STAT_MEANS_TEMPLATE, _MAIN_STATS, " UNION ALL ")})
SELECT season, stat, person_id, average,
    rank() OVER (PARTITION BY season, stat ORDER BY average DESC) AS place,
    cume_dist() OVER (PARTITION BY season, stat ORDER BY average) AS percentile
FROM means"""

OUTLIER_GAMES = f"""
WITH {STAT_LINE_CTES},
scored AS (
    SELECT person_id, game_id, season, points, count(*) OVER own AS n,
        sum(points) OVER own AS total, sum(points::HUGEINT * points) OVER own AS squares,
        avg(points) OVER own AS season_points, stddev_samp(points) OVER own AS deviation
    FROM dated WHERE played AND points IS NOT NULL WINDOW own AS (PARTITION BY person_id, season))
SELECT * EXCLUDE (n, total, squares), (points - season_points) / deviation AS z_score FROM scored
WHERE n >= 10 AND 4 * (n * points - total) * (n * points - total) * (n - 1)
    > 25 * n * (n * squares - total * total)"""

ROLLING_FIVE_AVERAGES = f"""
WITH {STAT_LINE_CTES}
SELECT person_id, game_id, game_date, count(*) OVER span AS games,
    {expand_template("avg(#) OVER span AS #", MEASURES)}
FROM dated WINDOW span AS ({_CAREER_WINDOW} ROWS 4 PRECEDING)"""

PLAYER_TEAM_STINTS = f"""
WITH {STAT_LINE_CTES},
marked AS (
    SELECT *, row_number() OVER ({_CAREER_WINDOW}) AS nth, nth - row_number()
        OVER (PARTITION BY person_id, team_id ORDER BY game_date, game_id) AS elsewhere
    FROM dated WHERE team_id IS NOT NULL)
SELECT person_id, row_number() OVER stints::INT AS stint, team_id, min(game_date) AS first_date,
    max(game_date) AS last_date, lead(min(game_date)) OVER stints AS next_start_date,
    count(*) AS games, avg(points) AS avg_points
FROM marked GROUP BY person_id, team_id, elsewhere
WINDOW stints AS (PARTITION BY person_id ORDER BY min(nth))"""

SCORING_STREAKS = f"""
WITH {STAT_LINE_CTES},
numbered AS (
    SELECT *, row_number() OVER ({_CAREER_WINDOW}) AS nth, count(*) OVER (PARTITION BY person_id) AS total
    FROM dated WHERE played),
hits AS (SELECT *, nth - row_number() OVER ({_CAREER_WINDOW}) AS run FROM numbered WHERE points >= 20)
SELECT person_id, count(*) AS longest, min(game_date) AS first_date, max(game_date) AS last_date,
    max(if(bool_or(nth = total), count(*), 0)) OVER (PARTITION BY person_id) AS current_length
FROM hits GROUP BY person_id, run
QUALIFY row_number() OVER (PARTITION BY person_id ORDER BY count(*) DESC, run) = 1"""

REST_DAY_AVERAGES = f"""
WITH {STAT_LINE_CTES},
gaps AS (SELECT *, game_date - lag(game_date) OVER ({_CAREER_WINDOW}) AS gap FROM dated WHERE played)
SELECT person_id,
    CASE WHEN gap IS NULL THEN 'first' WHEN gap = 0 THEN 'same_day' WHEN gap = 1 THEN 'back_to_back'
        WHEN gap = 2 THEN 'one_day' ELSE 'longer' END AS rest,
    count(*) AS games, {expand_template("avg(#) AS #", ["minutes_pg", *_MAIN_STATS])}
FROM gaps GROUP BY 1, 2"""

RECENT_FORM_MOVERS = f"""
WITH {STAT_LINE_CTES},
sums AS (
    SELECT person_id, sum(points) AS s, count(points) AS n,
        sum(points) FILTER (game_number <= 5) AS s5, count(points) FILTER (game_number <= 5) AS n5,
        (s5 * n - s * n5)::DOUBLE / (n * n5) AS change
    FROM recent GROUP BY 1 HAVING count(*) > 5)
SELECT if(change > 0, 'up', 'down') AS direction,
    row_number() OVER (PARTITION BY change > 0 ORDER BY abs(change) DESC, person_id)::INT AS place,
    person_id, s / n AS season_points, s5 / n5 AS last_five_points
FROM sums WHERE change != 0 QUALIFY place <= 25"""

SCORING_HIT_RATES = f"""
WITH {STAT_LINE_CTES},
splits AS (
    SELECT person_id, points,
        unnest(['season', lower(home_away), if(game_number <= 5, 'last_5', NULL)]) AS split
    FROM recent WHERE points IS NOT NULL)
SELECT person_id, split, threshold, count(*) AS games,
    count(*) FILTER (points >= threshold) AS hits, hits / games AS hit_rate
FROM (SELECT *, unnest([10, 20, 30]) AS threshold FROM splits WHERE split IS NOT NULL)
GROUP BY 1, 2, 3"""

_PRIOR_DAYS_WINDOW = (
    "ORDER BY game_date RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 DAY PRECEDING"
)

PREGAME_SPLITS = f"""
WITH {STAT_LINE_CTES},
spans AS (
    SELECT *, avg(points) OVER ({_CAREER_WINDOW} ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING) AS five
    FROM recent)
SELECT person_id, game_id, points, count(*) OVER (PARTITION BY person_id {_PRIOR_DAYS_WINDOW}) AS prior_games,
    avg(points) OVER (PARTITION BY person_id {_PRIOR_DAYS_WINDOW}) AS season_points,
    first_value(five) OVER (PARTITION BY person_id, game_date ORDER BY game_id) AS last_five_points,
    avg(points) OVER (PARTITION BY person_id, at_home {_PRIOR_DAYS_WINDOW}) AS venue_points,
    avg(points) FILTER (opponent_tricode IS NOT NULL)
        OVER (PARTITION BY person_id, opponent_tricode {_PRIOR_DAYS_WINDOW}) AS opponent_points
FROM spans"""

_SPLIT_ERRORS_TEMPLATE = """SELECT '#' AS split, count(*) AS games, avg(#_points - points) AS bias,
    avg(abs(#_points - points)) AS mean_absolute_error,
    sqrt(avg(pow(#_points - points, 2))) AS root_mean_squared_error FROM known GROUP BY 1"""

PREGAME_SPLIT_ERRORS = f"""
WITH known AS (FROM ({PREGAME_SPLITS}) WHERE COLUMNS('points') IS NOT NULL)
{expand_template(_SPLIT_ERRORS_TEMPLATE, ["season", "last_five", "venue", "opponent"], " UNION ALL ")}"""

NEXT_GAME_PREVIEWS = f"""
WITH {STAT_LINE_CTES}, {GAME_LIST_CTES},
upcoming AS (
    SELECT game_id, min(game_date) AS game_date, list(DISTINCT team_id) AS teams FROM listed
    WHERE league_id = '00' AND game_id != '' AND team_id IS NOT NULL
        AND game_date >= DATE '2026-04-01'
    GROUP BY 1 HAVING len(teams) = 2),
fixture AS (
    FROM (SELECT *, unnest(teams) AS team, unnest(list_reverse(teams)) AS opponent FROM upcoming)
    QUALIFY row_number() OVER (PARTITION BY team ORDER BY game_date, game_id) = 1),
rosters AS (SELECT person_id, team_id AS team FROM recent WHERE game_number = 1)
SELECT person_id, team AS team_id, fixture.game_id, fixture.game_date, opponent AS opponent_id,
    avg(points) AS season_points, avg(points) FILTER (game_number <= 5) AS last_five_points,
    avg(points) FILTER (at_home) AS home_points, avg(points) FILTER (NOT at_home) AS away_points,
    avg(points) FILTER (recent.opponent_id = opponent) AS opponent_points
FROM rosters JOIN fixture USING (team) JOIN recent USING (person_id) GROUP BY 1, 2, 3, 4, 5"""

TEAMMATE_ABSENCE_SPLITS = f"""
WITH {STAT_LINE_CTES}
SELECT own.person_id, mate.person_id AS teammate_id, count(*) FILTER (mate.played) AS games_with,
    count(*) FILTER (NOT mate.played) AS games_without,
    avg(own.points) FILTER (mate.played) AS points_with,
    avg(own.points) FILTER (NOT mate.played) AS points_without
FROM lines AS own JOIN lines AS mate USING (game_id, team_id)
WHERE own.played AND own.points IS NOT NULL AND own.person_id != mate.person_id
GROUP BY 1, 2 HAVING games_with > 0 AND games_without > 0"""
