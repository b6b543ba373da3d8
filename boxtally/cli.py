"""Run the loads, the streaming jobs and any plan from the command line."""

import argparse
import inspect
import json
import logging
import os
from collections.abc import Callable, Sequence
from dataclasses import asdict
from datetime import date, datetime
from types import NoneType, UnionType
from typing import get_args, get_origin

from pyspark.sql import DataFrame, SparkSession

from boxtally import schema
from boxtally.jobs import daily, loads, staged
from boxtally.jobs.loads import MAIN_LEAGUE, LoadReport, Run
from boxtally.jobs.warehouse import Warehouse
from boxtally.operators.cleaning import as_staged_rows
from boxtally.operators.requests import player_page
from boxtally.plans import intake, inventory, loading, modelling, page, players, teams
from boxtally.plans.defaults import OPENING_DAY
from boxtally.session import build_session
from boxtally.sources.data_folder import DataFolder
from boxtally.sources.database import TABLE_NAME, Database, DatabaseTable
from boxtally.sources.fetch import Pace
from boxtally.sources.landing import (
    FORMAT_OPTIONS,
    read_raw,
    run_sql,
    read_landing_stream,
)
from boxtally.sources.service import RemoteService, make_http_source
from boxtally.streaming import corrections, ingest, views

PLANS = {
    name: plan
    for module in (page, intake, loading, inventory, players, teams, modelling)
    for name, plan in vars(module).items()
    if inspect.isfunction(plan)
    and plan.__module__ == module.__name__
    and not name.startswith("_")
}
LOADS = {
    "refresh": loads.full_refresh,
    "incremental": loads.incremental_load,
    "missing": loads.missing_games_load,
    "daily": daily.daily_run,
}
LIVE_LOADS = {"refresh": loads.live_refresh, "incremental": loads.live_increment}
# Each streaming view with the shape of the files that it reads.
VIEWS = {
    "season_averages": (views.season_averages, schema.GAME_LOGS),
    "last_games_averages": (views.last_games_averages, schema.GAME_LOGS),
    "player_directory": (views.player_directory, schema.GAME_LOGS),
    "game_scores": (views.game_scores, schema.GAME_LOGS),
    "player_workload": (views.player_workload, schema.GAME_LOGS),
    "fetch_health": (views.fetch_health, schema.BOX_SCORES),
    "corrections": (corrections.apply_corrections, schema.STAGED_ROWS),
}
# JDBC properties and the environment variables that they are read from.
DB_CREDENTIAL_ENV_VARS = {
    "user": "BOXTALLY_DB_USER",
    "password": "BOXTALLY_DB_PASSWORD",
}

_ARG_PARSERS = {
    str: str,
    int: int,
    float: float,
    date: date.fromisoformat,
    datetime: datetime.fromisoformat,
    Run: lambda text: Run(datetime.fromisoformat(text)),
}


def main(arguments: Sequence[str] | None = None) -> int:
    """Run one command. The exit status is 1 if a load was rejected."""
    options = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("boxtally").setLevel(logging.INFO)
    return options.command(build_session(), options) or 0


def _query(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a plan over a folder of tables."""
    _write_or_show(
        options.function(spark, options.data_dir, **_get_parameter_values(options)),
        options,
    )


def _page(spark: SparkSession, options: argparse.Namespace) -> None:
    """Show one player's games, averages and opponents."""
    logs = DataFolder(spark, options.data_dir).game_logs()
    shown = player_page(logs, options.player, options.since, options.opponent)
    for rows in (shown.log, shown.averages, shown.opponents):
        rows.show(options.show, truncate=False)


def _retired(spark: SparkSession, options: argparse.Namespace) -> None:
    """List the game-log folders that earlier runs left behind, for a retention job to clear."""
    for folder in Warehouse(spark, options.warehouse).game_logs.retired_folders():
        print(folder)


def _sql(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run SQL in which {logs} is the game-log table and :name a bound value."""
    parameters = dict(pair.split("=", 1) for pair in options.bind)
    logs = DataFolder(spark, options.data_dir).game_logs()
    _write_or_show(run_sql(logs, options.statement, parameters), options)


def _load(spark: SparkSession, options: argparse.Namespace) -> int:
    """Load landed box scores into a warehouse."""
    data = DataFolder(spark, options.data_dir, options.format)
    warehouse = Warehouse(spark, options.warehouse)
    load = LOADS[options.kind]
    return _report_exit_code(
        load(warehouse, data.game_list(), data.box_scores(), _run(options))
    )


def _live(spark: SparkSession, options: argparse.Namespace) -> int:
    """Load a warehouse straight from the statistics service."""
    sources = make_http_source(options.game_list_url), make_http_source(
        options.box_score_url
    )
    service = RemoteService(
        *sources, options.pages, Pace(options.pause, options.connections)
    )
    warehouse = Warehouse(spark, options.warehouse)
    return _report_exit_code(
        LIVE_LOADS[options.kind](warehouse, service, _run(options))
    )


def _stage(spark: SparkSession, options: argparse.Namespace) -> None:
    """Append or merge flat files of stat lines, and quarantine the rows that do not fit."""
    now = datetime.now()
    files = (read_raw(spark, path, options.format) for path in options.files)
    job = staged.merge_corrections if options.merge else staged.append_with_quarantine
    rows = as_staged_rows(files, now)
    job(Warehouse(spark, options.warehouse), rows, f"stage-{now:%Y%m%dT%H%M%S}")


def _ingest(spark: SparkSession, options: argparse.Namespace) -> None:
    """Load box scores into a warehouse as they land."""
    data = DataFolder(spark, options.data_dir, options.format)
    responses = read_landing_stream(
        spark, data.location("box_scores"), schema.BOX_SCORES, options.format
    )
    job = ingest.ingest_responses(
        responses, data.game_list, Warehouse(spark, options.warehouse)
    )
    job.start(options.every).awaitTermination()


def _view(spark: SparkSession, options: argparse.Namespace) -> None:
    """Keep a table current from a folder into which files land."""
    stream = read_landing_stream(spark, options.landing, options.shape, options.format)
    job = options.function(stream, options.table, **_get_parameter_values(options))
    job.start(options.every).awaitTermination()
    _write_or_show(job.read(), options)


def _export(spark: SparkSession, options: argparse.Namespace) -> None:
    """Copy the game logs to a relational database."""
    secrets = {
        key: os.environ[name]
        for key, name in DB_CREDENTIAL_ENV_VARS.items()
        if os.getenv(name)
    }
    table = DatabaseTable(spark, Database(options.jdbc_url, secrets), options.table)
    write = table.append if options.append else table.replace
    write(DataFolder(spark, options.data_dir).game_logs())


def _run(options: argparse.Namespace) -> Run:
    return Run(options.run_time or datetime.now(), options.league_id, options.season)


def _report_exit_code(report: LoadReport | None) -> int:
    print(json.dumps(report and asdict(report)))
    return int(bool(report) and report.status == "rejected")


def _write_or_show(rows: DataFrame, options: argparse.Namespace) -> None:
    if options.output:
        rows.write.parquet(options.output)
    else:
        rows.show(options.show, truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    output, run, landed, repeated = (
        argparse.ArgumentParser(add_help=False) for _ in range(4)
    )
    output.add_argument(
        "--output", help="a new folder for the whole result, as Parquet"
    )
    output.add_argument(
        "--show", type=int, default=20, help="rows to print without --output"
    )
    run.add_argument("--run-time", type=datetime.fromisoformat, help="default: now")
    run.add_argument("--league-id", default=MAIN_LEAGUE)
    run.add_argument("--season", help="default: that of the run time")
    landed.add_argument("--format", choices=FORMAT_OPTIONS, default="parquet")
    repeated.add_argument(
        "--every", help="keep running, at an interval such as '1 minute'"
    )

    parser = argparse.ArgumentParser(prog="boxtally", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def command(
        handler: Callable, *positional: str, parents=()
    ) -> argparse.ArgumentParser:
        added = _add_subcommand(
            commands, handler.__name__.lstrip("_"), handler, positional, parents
        )
        added.set_defaults(command=handler)
        return added

    plans = command(_query).add_subparsers(required=True, metavar="PLAN")
    for name, plan in PLANS.items():
        _add_parameter_options(
            _add_subcommand(plans, name, plan, ["data_dir"], [output]), plan
        )
    one_page = command(_page, "data_dir")
    one_page.add_argument("player", type=int)
    one_page.add_argument("--since", type=date.fromisoformat, default=OPENING_DAY)
    one_page.add_argument("--opponent", help="default: the first in the alphabet")
    one_page.add_argument(
        "--show", type=int, default=100, help="rows to print of each table"
    )
    command(_retired, "warehouse")
    sql = command(_sql, "data_dir", "statement", parents=[output])
    sql.add_argument("--bind", action="append", default=[], metavar="NAME=VALUE")
    load = command(_load, "data_dir", "warehouse", parents=[run, landed])
    load.add_argument("--kind", choices=LOADS, default="daily")
    live = command(_live, "game_list_url", "box_score_url", "warehouse", parents=[run])
    live.add_argument("--kind", choices=LIVE_LOADS, default="refresh")
    live.add_argument("--pages", type=int, default=1, help="of the game list")
    live.add_argument("--pause", type=float, default=Pace.pause)
    live.add_argument("--connections", type=int, default=Pace.connections)
    stage = command(_stage, "warehouse", parents=[landed])
    stage.add_argument("files", nargs="+", help="oldest first")
    stage.add_argument("--merge", action="store_true", help="also update stored rows")
    command(_ingest, "data_dir", "warehouse", parents=[landed, repeated])
    jobs = command(_view).add_subparsers(required=True, metavar="VIEW")
    for name, (view, shape) in VIEWS.items():
        job = _add_subcommand(
            jobs, name, view, ["landing", "table"], [landed, repeated, output]
        )
        job.set_defaults(shape=shape)
        _add_parameter_options(job, view)
    export = command(_export, "data_dir", "jdbc_url")
    export.add_argument("--table", default=TABLE_NAME)
    export.add_argument("--append", action="store_true")
    return parser


def _add_subcommand(
    choices, name: str, function: Callable, positional: Sequence[str], parents: Sequence
) -> argparse.ArgumentParser:
    purpose = inspect.getdoc(function).partition("\n")[0]
    parser = choices.add_parser(
        name, help=purpose, description=purpose, parents=parents
    )
    for argument in positional:
        parser.add_argument(argument)
    return parser


def _add_parameter_options(parser: argparse.ArgumentParser, function: Callable) -> None:
    """Give each of the function's optional parameters an option, if text can express its type."""
    offered = []
    for name, parameter in list(inspect.signature(function).parameters.items())[2:]:
        kind = parameter.annotation
        if isinstance(kind, UnionType):
            (kind,) = set(get_args(kind)) - {NoneType}
        if kind is bool:
            how = {"action": "store_true"}
        elif get_origin(kind):
            how = {"type": _ARG_PARSERS[get_args(kind)[0]], "nargs": "+"}
        elif kind in _ARG_PARSERS:
            how = {"type": _ARG_PARSERS[kind]}
        else:
            continue
        parser.add_argument(
            f"--{name.replace('_', '-')}", default=parameter.default, **how
        )
        offered.append(name)
    parser.set_defaults(function=function, offered=offered)


def _get_parameter_values(options: argparse.Namespace) -> dict[str, object]:
    return {name: getattr(options, name) for name in options.offered}
