"""Builders for small test tables. All names, games and responses are synthetic."""

import json
from datetime import date, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from boxtally import schema
from boxtally.sources.files import Folder

TABLE_SCHEMAS = {
    "player_game_logs": schema.GAME_LOGS,
    "game_list": schema.GAME_LIST,
    "box_scores": schema.BOX_SCORES,
    "staged_rows": schema.STAGED_ROWS,
    "stat_requests": schema.STAT_REQUESTS,
    "search_terms": schema.SEARCH_TERMS,
}


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed."""


def make_arrow_table(rows: list[dict], table_schema: StructType) -> pa.Table:
    """Build an Arrow table with the given schema. Missing fields are null."""
    return pa.Table.from_pylist(rows, to_arrow_schema(table_schema))


def table(
    spark: SparkSession, rows: list[dict], table_schema: StructType = schema.GAME_LOGS
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(rows, table_schema), table_schema)


def write_data_folder(folder: Path, **tables: list[dict]) -> str:
    """Write the given input tables to ``folder`` as Parquet and return its path."""
    for name, rows in tables.items():
        pq.write_table(
            make_arrow_table(rows, TABLE_SCHEMAS[name]), folder / f"{name}.parquet"
        )
    return str(folder)


def line(
    game_id: str, person_id: int, day: str | None = "2025-10-22", **values: object
) -> dict:
    """Build a stat line in its stored format."""
    game_date = date.fromisoformat(day) if day else None
    return {
        "game_id": game_id,
        "person_id": person_id,
        "game_date": game_date,
        **values,
    }


def make_listing(game_id: str | None, day: str | None, **values: object) -> dict:
    return {
        "game_id": game_id,
        "game_date": day,
        "league_id": "00",
        "season": "2025-26",
        **values,
    }


def make_staged_row(
    line_id: int, game_id: str | None, person_id: str | None, **values: object
) -> dict:
    return {
        "line_id": line_id,
        "batch_id": 1,
        "received_at": datetime(2026, 3, 30, 8, line_id % 60),
        "game_id": game_id,
        "person_id": person_id,
        "game_date": "2025-10-22",
        **values,
    }


def make_payload(game_id: str, home: list | None, away: list | None = None) -> str:
    """Build a JSON box score from each team's person ids or partial player objects."""

    def build_side(players: list | None) -> list | None:
        records = (
            p if isinstance(p, dict) else {"person_id": p} for p in players or []
        )
        return players and [{"game_id": game_id, "points": 10, **p} for p in records]

    return json.dumps(
        {schema.HOME_SIDE: build_side(home), schema.AWAY_SIDE: build_side(away)}
    )


def make_response(
    fetch_id: int,
    game_id: str,
    home: list | None = None,
    away: list | None = None,
    **overrides: object,
) -> dict:
    return {
        "fetch_id": fetch_id,
        "game_id": game_id,
        "fetched_at": datetime(2025, 10, 1, 4, fetch_id % 60),
        "payload": make_payload(game_id, home, away),
        **overrides,
    }


def crash_before_commit(monkeypatch: pytest.MonkeyPatch, table_name: str) -> None:
    """Make the next write to a table fail after writing its files but before committing."""
    original_create_text = Folder.create_text

    def create_text_or_crash(folder: Folder, name: str, text: str) -> None:
        if folder.path.endswith(f"/{table_name}/versions"):
            monkeypatch.setattr(Folder, "create_text", original_create_text)
            raise SimulatedCrash(table_name)
        original_create_text(folder, name, text)

    monkeypatch.setattr(Folder, "create_text", create_text_or_crash)
