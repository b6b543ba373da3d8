"""Tests for the CLI, run in-process with the test Spark session."""

import json

import pytest

from boxtally.cli import main
from boxtally.schema import BOX_SCORES, GAME_LIST
from tests.build import make_listing, make_response, table
from tests.compare import to_sorted_tuples

RUN_TIME = ["--run-time", "2025-10-25T13:00"]


@pytest.fixture
def landed(spark, tmp_path):
    listings = [
        make_listing("g", "2025-10-22"),
        make_listing("h", "2025-10-22", league_id="41"),
    ]
    responses = [make_response(1, "g", [1], [2]), make_response(2, "h", [3, 3])]
    table(spark, listings, GAME_LIST).write.parquet(str(tmp_path / "game_list.parquet"))
    table(spark, responses, BOX_SCORES).write.parquet(
        str(tmp_path / "box_scores.parquet")
    )
    return str(tmp_path)


def test_rejected_load_returns_nonzero_exit_code(landed, warehouse):
    args = ["load", landed, warehouse.root, "--kind", "refresh", "--league-id", "41"]
    assert main([*args, *RUN_TIME]) == 1


def test_flat_files_with_different_schemas_are_merged_in_order(warehouse, tmp_path):
    first_csv = tmp_path / "first.csv"
    second_csv = tmp_path / "second.csv"
    first_csv.write_text("GAME_ID,PERSON_ID,POINTS\n007,1,5\n007,2,lots\n007,0,5\n")
    second_csv.write_text("person_id,game_id,points,assists\n1,007,6,1\n")
    main(
        [
            "stage",
            warehouse.root,
            str(first_csv),
            str(second_csv),
            "--format",
            "csv",
            "--merge",
        ]
    )
    assert to_sorted_tuples(
        warehouse.game_logs.read(), "game_id", "points", "assists"
    ) == [("007", 6, 1)]
    assert to_sorted_tuples(warehouse.quarantine.read(), "points") == [("lots",)]


def test_extra_column_quarantines_only_affected_file(warehouse, tmp_path):
    valid_csv = tmp_path / "clean.csv"
    invalid_csv = tmp_path / "odd.csv"
    valid_csv.write_text("game_id,person_id\n007,1\n")
    invalid_csv.write_text("game_id,person_id,tips\n007,2,3\n")
    main(["stage", warehouse.root, str(valid_csv), str(invalid_csv), "--format", "csv"])
    assert to_sorted_tuples(warehouse.game_logs.read(), "game_id", "person_id") == [
        ("007", 1)
    ]
    assert to_sorted_tuples(warehouse.quarantine.read(), "person_id") == [("2",)]


def test_streaming_commands_process_available_data_and_exit(landed, warehouse, capsys):
    main(["ingest", landed, warehouse.root])
    assert to_sorted_tuples(warehouse.game_logs.read(), "person_id") == [(1,), (2,)]
    main(
        [
            "view",
            "fetch_health",
            f"{landed}/box_scores.parquet",
            warehouse.path("health"),
        ]
    )
    assert "2025-10-01" in capsys.readouterr().out
