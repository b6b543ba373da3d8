"""Jobs that publish averages for the stats page to serve."""

from datetime import date

from pyspark.sql import DataFrame

from boxtally.jobs.loads import Run, full_refresh, get_last_load_report
from boxtally.jobs.warehouse import Warehouse
from boxtally.operators.averages import averages, split_averages
from boxtally.operators.display import unpivot_averages
from boxtally.operators.game_log import PLAYER_KEY, filter_games_since

REPORT_COLUMNS = [
    "person_id",
    "split",
    "split_value",
    "stat",
    "stat_position",
    "games",
    "avg",
]


def publish_player_report(
    warehouse: Warehouse, logs: DataFrame, since: date
) -> DataFrame:
    """Overwrite the report of averages for all four splits, one row per player, split and stat."""
    report = unpivot_averages(split_averages(filter_games_since(logs, since)))
    return warehouse.publish("player_report", report.select(REPORT_COLUMNS))


def refresh_and_publish(
    warehouse: Warehouse,
    game_list: DataFrame,
    responses: DataFrame,
    run: Run,
    since: date,
) -> DataFrame:
    """Refresh the game logs, then publish season averages from the table's current contents.

    On a retry, the refresh is skipped if it was already committed.
    """
    last_load = get_last_load_report(warehouse)
    if not last_load or last_load.run != run.label("refresh"):
        full_refresh(warehouse, game_list, responses, run)
    games = filter_games_since(warehouse.game_logs.read(), since)
    report = averages(games, PLAYER_KEY, last_game_date="max(game_date)")
    return warehouse.publish("season_averages", report)
