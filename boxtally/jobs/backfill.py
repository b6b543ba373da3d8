"""Backfill all leagues and seasons in one run, accepting or rejecting each independently."""

from datetime import datetime

from pyspark.sql import DataFrame

from boxtally.functions.expression import aliased_columns
from boxtally.jobs.warehouse import Warehouse
from boxtally.operators.assembly import (
    gather_lines,
    rows_to_load,
    stage_counts,
    violations,
)
from boxtally.operators.responses import get_unreadable_responses
from boxtally.operators.schedule import filter_games_by_date
from boxtally.schema import LEAGUE_SEASON_KEY
from boxtally.sources.scratch import stash


def backfill(
    warehouse: Warehouse, game_list: DataFrame, responses: DataFrame, run_time: datetime
) -> DataFrame:
    """Overwrite each ``league_logs`` partition whose new rows pass validation.

    Returns a summary of every league and season, whether or not it was loaded. Responses are
    parsed in a single pass, regardless of the number of leagues and seasons.
    """
    run_id = f"backfill-{run_time:%Y%m%dT%H%M%S}"
    games = filter_games_by_date(game_list, before=run_time.date())
    lines = stash(gather_lines(games, responses))
    rows = rows_to_load(lines, run_time)
    warehouse.fetch_errors.record(run_id, get_unreadable_responses(lines).distinct())
    warehouse.violations.record(run_id, violations(rows))

    violation_counts = (
        warehouse.violations.of(run_id)
        .groupBy(LEAGUE_SEASON_KEY)
        .agg(*aliased_columns(faults="count(*)"))
    )
    status_expr = "IF(dated_rows = 0, 'empty', IF(faults > 0, 'rejected', 'loaded'))"
    load_statuses = stash(
        stage_counts(game_list, games, lines)
        .join(violation_counts, LEAGUE_SEASON_KEY, "left")
        .select(
            *LEAGUE_SEASON_KEY,
            *aliased_columns(
                games="unique_games", load_rows="dated_rows", status=status_expr
            ),
        )
    )
    accepted_rows = rows.join(
        load_statuses.filter("status = 'loaded'"), LEAGUE_SEASON_KEY, "left_semi"
    )
    warehouse.league_logs.replace_sections(accepted_rows)

    metric_exprs = {
        "stored_rows": "count(*)",
        "stored_players": "count(DISTINCT person_id)",
        "stored_points": "sum(points)",
    }
    # Spark reads an empty-string partition value back as null.
    stored_rows = warehouse.league_logs.read_with_sections().fillna(
        "", LEAGUE_SEASON_KEY
    )
    partition_metrics = stored_rows.groupBy(LEAGUE_SEASON_KEY).agg(
        *aliased_columns(**metric_exprs)
    )
    return load_statuses.join(partition_metrics, LEAGUE_SEASON_KEY, "left").fillna(
        0, list(metric_exprs)
    )
