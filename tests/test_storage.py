"""Tests for landing files, scratch storage, Table and KeyedTable."""

from datetime import date
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.errors import SparkRuntimeException

from boxtally.plans.intake import games_to_fetch
from boxtally.schema import INT, TEXT, struct
from boxtally.sources import files
from boxtally.sources.keyed_table import KeyedTable
from boxtally.sources.landing import run_sql
from boxtally.sources.scratch import (
    make_rolling_materializer,
    get_checkpoint_dir,
    stash,
    workspace,
)
from boxtally.sources.table import Table
from tests.build import line, table
from tests.compare import to_sorted_tuples

SAMPLE_SCHEMA = struct(name=TEXT, score=INT)
LANDING_DATA_BY_FORMAT = {
    "csv": 'game_id,game_date,league_id,season,team_id\n007,"2026-1-5, pm",00,2025-26,1\n,,00,x,\n',
    "json": '{"game_id": "007", "game_date": "2026-1-5", "league_id": "00", "season": "2025-26"}\n',
}


@pytest.fixture
def rows(spark):
    def make_df(**scores):
        return table(
            spark,
            [dict(zip(SAMPLE_SCHEMA.names, row)) for row in scores.items()],
            SAMPLE_SCHEMA,
        )

    return make_df


@pytest.fixture
def scores(spark, tmp_path):
    return Table(
        spark,
        str(tmp_path / "scores"),
        SAMPLE_SCHEMA,
        {"tens": "concat('0/', score div 10)"},
    )


@pytest.mark.parametrize("file_format", LANDING_DATA_BY_FORMAT)
def test_text_landing_files_preserve_leading_zeros(spark, tmp_path, file_format):
    (tmp_path / f"game_list.{file_format}").write_text(
        LANDING_DATA_BY_FORMAT[file_format]
    )
    games_df = games_to_fetch(
        spark, str(tmp_path), league_id="00", file_format=file_format
    )
    assert to_sorted_tuples(games_df) == [
        ("00", "2025-26", "007", date(2026, 1, 5), 1, 1)
    ]


def test_sql_parameters_are_bound_not_interpolated(spark):
    logs_df = table(
        spark, [line("g", 1, family_name="O'Hara"), line("g", 2, family_name="Zed")]
    )
    query = "SELECT person_id FROM {logs} WHERE family_name = :name"
    assert to_sorted_tuples(run_sql(logs_df, query, {"name": "O'Hara"})) == [(1,)]


def test_stash_writes_to_checkpoint_dir(spark, rows):
    assert all(
        get_checkpoint_dir(spark) in path for path in stash(rows(a=1)).inputFiles()
    )


def test_workspace_deletes_only_its_own_files(spark, rows):
    stashed_df = stash(rows(a=1))
    with workspace(spark) as materialize:
        file_uri, *_ = materialize(rows(b=2)).inputFiles()
        assert Path(urlparse(file_uri).path).exists()
    assert not Path(urlparse(file_uri).path).exists()
    assert to_sorted_tuples(stashed_df) == [("a", 1)]


def test_rolling_materializer_deletes_previous_result_only_after_successful_write(
    spark, rows
):
    input_df = stash(rows(a=1))
    materialize = make_rolling_materializer(spark)
    first_df = materialize(input_df)
    first_file = Path(urlparse(first_df.inputFiles()[0]).path)
    with pytest.raises(SparkRuntimeException):
        materialize(first_df.filter("raise_error(name) IS NULL"))
    assert first_file.exists()
    second_df = materialize(first_df.selectExpr("name", "score + 1 AS score"))
    assert not first_file.exists()
    assert (to_sorted_tuples(input_df), to_sorted_tuples(second_df)) == (
        [("a", 1)],
        [("a", 2)],
    )


def test_cluster_requires_configured_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=spark_context, conf={}))


def test_replace_retains_old_files_for_active_readers(scores, rows):
    assert scores.read().isEmpty()
    scores.append(rows(a=1))
    scores.append(rows(b=2).select("score", "name"))
    snapshot_df = scores.read()
    scores.replace(rows(c=3))
    assert to_sorted_tuples(snapshot_df) == [("a", 1), ("b", 2)]
    assert to_sorted_tuples(scores.read()) == [("c", 3)]
    assert len(scores.retired_folders()) == 2


def test_partition_overwrite_preserves_other_partition_files(scores, rows):
    scores.replace(rows(a=1, b=11, c=21))
    other_partitions = set(scores.version().folders[1:])
    scores.replace_sections(rows(d=2))
    assert other_partitions < set(scores.version().folders)
    scores.replace_sections(rows(), [{"tens": "0/1"}])
    assert to_sorted_tuples(scores.read_with_sections()) == [
        ("c", 21, "0/2"),
        ("d", 2, "0/0"),
    ]


def test_repeated_replace_retains_two_versions(scores, rows):
    for score in range(5):
        scores.replace(rows(a=score, b=11))
    assert scores.held_rows() == 4
    assert len(list(Path(scores.path).glob("versions/*.json"))) == 2
    scores.replace_sections(rows(a=9))
    scores.free_replaced()
    assert (scores.held_rows(), scores.retired_folders()) == (2, [])
    assert to_sorted_tuples(scores.read()) == [("a", 9), ("b", 11)]


def test_files_from_another_application_are_listed_but_not_deleted(
    scores, rows, monkeypatch
):
    scores.replace(rows(a=1))
    monkeypatch.setattr(files, "_MADE_HERE", set())
    for score in (2, 3):
        scores.replace(rows(a=score))
    scores.free_replaced()
    assert (scores.held_rows(), len(scores.retired_folders())) == (2, 1)


def test_write_with_stale_base_version_fails(scores, rows):
    base_version = scores.version()
    for _ in range(4):
        scores.replace(rows(a=1))
        with pytest.raises(FileExistsError):
            scores.append(rows(a=2), base_version)
    assert to_sorted_tuples(scores.read()) == [("a", 1)]


def test_keyed_table_upsert_is_idempotent_per_step(spark, rows, tmp_path):
    keyed_table = KeyedTable(spark, str(tmp_path), SAMPLE_SCHEMA, ["name"])
    for step, updates_df in [
        (0, rows(a=1, b=1)),
        (1, rows(b=2)),
        (1, rows(b=3)),
        (2, rows()),
    ]:
        keyed_table.upsert(updates_df, step)
    keyed_table.upsert(rows(c=4))
    assert keyed_table.last_step() == 2
    assert to_sorted_tuples(KeyedTable.open(spark, str(tmp_path)).read()) == [
        ("a", 1),
        ("b", 2),
        ("c", 4),
    ]


def test_single_key_batch_reads_and_rewrites_one_bucket(spark, rows, tmp_path):
    keyed_table = KeyedTable(spark, str(tmp_path), SAMPLE_SCHEMA, ["name"])
    keyed_table.upsert(rows(**{f"p{i}": i for i in range(200)}))
    files_before = set(keyed_table.read().inputFiles())
    lookup_df = keyed_table.read(keys=rows(p7=0))
    assert to_sorted_tuples(lookup_df) == [("p7", 7)]
    assert (len(lookup_df.inputFiles()), len(files_before)) == (1, 16)
    keyed_table.upsert(rows(p7=0))
    assert files_before - set(keyed_table.read().inputFiles()) == set(
        lookup_df.inputFiles()
    )
    assert keyed_table.read().count() == 200
