"""Load box scores into the game-log table by full refresh, incremental load or missing-games load.

The three modes differ only in which games they select and whether they overwrite or append. Each
load is validated in full before the table is modified, and is then committed atomically.
"""

import logging
from dataclasses import asdict, dataclass
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boxtally.distributed.groups import filter_by_keys
from boxtally.functions.dates import season_for_date, wall_time
from boxtally.jobs.gathered import GatheredLines
from boxtally.jobs.warehouse import Warehouse
from boxtally.operators.assembly import (
    STAGES,
    gather_lines,
    rows_to_load,
    stage_counts,
    violations,
)
from boxtally.operators.audits import next_start_date, reload_changes, table_counts
from boxtally.operators.responses import get_unreadable_responses
from boxtally.operators.schedule import (
    get_distinct_game_ids,
    filter_games_by_date,
    filter_listings,
)
from boxtally.session import run_concurrently
from boxtally.sources.scratch import stash, workspace
from boxtally.sources.service import Service
from boxtally.sources.table import TableVersion

log = logging.getLogger(__name__)

MAIN_LEAGUE = "00"

# The status to report when a load has no rows left after the given stage.
_EMPTY_STATUS_BY_STAGE = {
    "unique_games": "no_games",
    "fetched_rows": "no_rows",
    "valid_rows": "no_valid_rows",
}


@dataclass(frozen=True)
class Run:
    """A load's run time, league and season. The season defaults to that of the run date."""

    time: datetime
    league_id: str = MAIN_LEAGUE
    season: str | None = None

    def __post_init__(self) -> None:
        object.__setattr__(self, "season", self.season or season_for_date(self.time))

    def label(self, job: str) -> str:
        """Return the run ID under which the job writes its audit records."""
        return f"{job}-{self.league_id}-{self.season}-{self.time:%Y%m%dT%H%M%S}"

    def listings(self, game_list: DataFrame) -> DataFrame:
        """Filter the game list to this run's league and season."""
        return filter_listings(game_list, self.league_id, self.season)

    def landed(self, responses: DataFrame) -> DataFrame:
        """Return the responses fetched at or before the run time."""
        return responses.filter(F.col("fetched_at") <= wall_time(self.time))

    def finished_games(
        self, game_list: DataFrame, start_date: date | None = None
    ) -> DataFrame:
        """Return listings dated before the run date, and on or after ``start_date`` if given."""
        return filter_games_by_date(
            self.listings(game_list), start_date, self.time.date()
        )


@dataclass(frozen=True)
class LoadReport:
    """The outcome of a load. ``run`` identifies its rows in ``fetch_errors`` and ``violations``.

    ``status`` is ``no_games``, ``no_rows``, ``no_valid_rows``, ``rejected`` or ``loaded``. Dates
    are ISO strings because the report is stored as JSON.
    """

    run: str
    run_date: str
    status: str
    start_date: str | None
    stages: dict[str, int]

    @property
    def rows_loaded(self) -> int:
        return self.stages["dated_rows"] if self.status == "loaded" else 0


@dataclass(frozen=True)
class _LoadScope:
    """A season's listings, the subset of games to load, and the start date of the load window."""

    listings: DataFrame
    games: DataFrame
    start: date | None = None


def full_refresh(
    warehouse: Warehouse,
    game_list: DataFrame,
    responses: DataFrame,
    run: Run,
    gathered: GatheredLines | None = None,
) -> LoadReport:
    """Overwrite the table with the season's finished games, picking up any corrections.

    The old data is cleaned up once the new version is complete; see ``Table`` for details.
    Refreshes that share the ``gathered`` cache parse an unchanged game only once, but each still
    validates and writes the whole season.
    """
    scope = _LoadScope(run.listings(game_list), run.finished_games(game_list))
    report = _run_load(warehouse, run, "refresh", scope, responses, gathered=gathered)
    warehouse.game_logs.free_replaced()
    log.info("The table holds %s", get_table_counts(warehouse))
    return report


def incremental_load(
    warehouse: Warehouse,
    game_list: DataFrame,
    responses: DataFrame,
    run: Run,
    job: str = "incremental",
) -> LoadReport:
    """Append games dated after the latest stored game date. Earlier gaps are not backfilled."""
    base_version = warehouse.game_logs.version()
    start_date = next_start_date(warehouse.game_logs.read(base_version))
    scope = _LoadScope(
        run.listings(game_list), run.finished_games(game_list, start_date), start_date
    )
    return _run_load(warehouse, run, job, scope, responses, append_to=base_version)


def missing_games_load(
    warehouse: Warehouse, game_list: DataFrame, responses: DataFrame, run: Run
) -> LoadReport:
    """Append finished games that have no stored rows, and record any that remain missing."""
    table = warehouse.game_logs
    base_version = table.version()
    with workspace(warehouse.spark) as materialize:
        missing_games = materialize(
            _find_missing_games(run.finished_games(game_list), table.read(base_version))
        )
        scope = _LoadScope(run.listings(game_list), missing_games)
        report = _run_load(
            warehouse, run, "missing", scope, responses, append_to=base_version
        )
        warehouse.missing_games.record(
            report.run,
            _find_missing_games(get_distinct_game_ids(missing_games), table.read()),
        )
    return report


def live_refresh(warehouse: Warehouse, service: Service, run: Run) -> LoadReport:
    """Fetch from the service and run ``full_refresh``, skipping games whose request fails."""
    game_list, responses = fetch_games(warehouse, service, run)
    return full_refresh(warehouse, game_list, responses, run)


def live_increment(warehouse: Warehouse, service: Service, run: Run) -> LoadReport:
    """Fetch only the new games from the service and run ``incremental_load``."""
    start_date = next_start_date(warehouse.game_logs.read())
    game_list, responses = fetch_games(warehouse, service, run, start_date)
    return incremental_load(warehouse, game_list, responses, run)


def fetch_games(
    warehouse: Warehouse, service: Service, run: Run, start_date: date | None = None
) -> tuple[DataFrame, DataFrame]:
    """Fetch the season's game list and a response for each finished game from ``start_date`` on.

    Every request is recorded in the warehouse's landing directory with its payload or error.
    """
    game_list = service.list_games(warehouse.spark, run.league_id, run.season)
    game_ids = get_distinct_game_ids(run.finished_games(game_list, start_date))
    return game_list, service.land_box_scores(game_ids, warehouse.landing)


def preview_refresh(
    stored_rows: DataFrame, game_list: DataFrame, responses: DataFrame, run: Run
) -> DataFrame:
    """Return the changes ``full_refresh`` would make to the games it covers; empty if rejected."""
    rows = stash(
        rows_to_load(gather_lines(run.finished_games(game_list), responses), run.time)
    )
    return reload_changes(
        rows if violations(rows).isEmpty() else rows.filter("false"), stored_rows
    )


def get_last_load_report(warehouse: Warehouse) -> LoadReport | None:
    """Return the last successful load's report, which is committed together with its rows."""
    commit_metadata = warehouse.game_logs.version().note
    return LoadReport(**commit_metadata["load"]) if "load" in commit_metadata else None


def get_table_counts(warehouse: Warehouse) -> dict[str, int]:
    """Return the row, game and player counts of the game-log table."""
    return table_counts(warehouse.game_logs.read()).first().asDict()


def _run_load(
    warehouse: Warehouse,
    run: Run,
    job: str,
    scope: _LoadScope,
    responses: DataFrame,
    append_to: TableVersion | None = None,
    gathered: GatheredLines | None = None,
) -> LoadReport:
    """Parse, validate and write a load, appending to ``append_to`` if given, else overwriting."""
    table = warehouse.game_logs
    run_id = run.label(job)
    with workspace(warehouse.spark) as materialize:
        if gathered:
            lines = gathered.of(scope.games, responses)
        else:
            lines = materialize(gather_lines(scope.games, responses))
        rows = rows_to_load(lines, run.time)
        stored_rows = table.read(append_to) if append_to else None
        counts, *_ = run_concurrently(
            warehouse.spark,
            lambda: stage_counts(scope.listings, scope.games, lines).first(),
            lambda: warehouse.fetch_errors.record(
                run_id, get_unreadable_responses(lines)
            ),
            lambda: warehouse.violations.record(run_id, violations(rows, stored_rows)),
        )
        counts_by_stage = {stage: counts[stage] if counts else 0 for stage in STAGES}
        status = _get_load_status(
            counts_by_stage, violated=warehouse.violations.has_rows(run_id)
        )
        start_date = scope.start and scope.start.isoformat()
        report = LoadReport(
            run_id, run.time.date().isoformat(), status, start_date, counts_by_stage
        )
        if report.rows_loaded and append_to:
            table.append(rows, append_to, note={"load": asdict(report)})
        elif report.rows_loaded:
            table.replace(rows, note={"load": asdict(report)})
    log.log(
        logging.WARNING if report.status == "rejected" else logging.INFO, "%s", report
    )
    return report


def _get_load_status(counts_by_stage: dict[str, int], violated: bool) -> str:
    for stage, status in _EMPTY_STATUS_BY_STAGE.items():
        if not counts_by_stage[stage]:
            return status
    return "rejected" if violated else "loaded"


def _find_missing_games(games: DataFrame, logs: DataFrame) -> DataFrame:
    stored_game_ids = filter_by_keys(
        logs.select("game_id"), games, ["game_id"]
    ).distinct()
    return games.join(stored_game_ids, "game_id", "left_anti")
