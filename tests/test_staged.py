"""Tests for appending, merging and aggregating staged rows."""

import pytest

from boxtally.jobs.staged import (
    AppendReport,
    append_with_quarantine,
    merge_corrections,
    with_merge_actions,
)
from boxtally.jobs.totals import SeasonTotals
from boxtally.schema import STAGED_ROWS
from tests.build import (
    SimulatedCrash,
    line,
    make_staged_row,
    crash_before_commit,
    table,
)
from tests.compare import to_sorted_tuples

EXISTING_ROWS = [
    line("old", 1, points=5),
    line("old", 2, points=6),
    line("spring", 1, "2025-03-01", points=7),
]


def test_append_accounts_for_every_row_and_rerun_appends_nothing(spark, warehouse):
    warehouse.game_logs.replace(table(spark, EXISTING_ROWS))
    rows = [
        make_staged_row(1, "new", "1"),
        make_staged_row(2, "new", "2"),
        make_staged_row(3, "new", " 02"),
        make_staged_row(4, "old", "1"),
        make_staged_row(5, "new", "3", points=" x"),
        make_staged_row(6, "new", "TOTALS"),
    ]
    batch_df = table(spark, rows, STAGED_ROWS)
    assert append_with_quarantine(warehouse, batch_df, "first") == AppendReport(1, 4, 1)
    assert to_sorted_tuples(
        warehouse.quarantine.of("first"), "line_id", "person_id", "faults.rule"
    ) == [
        (2, "2", ["repeated_key"]),
        (3, " 02", ["repeated_key"]),
        (4, "1", ["stored_key"]),
        (5, "3", ["bad_value"]),
    ]
    assert append_with_quarantine(warehouse, batch_df, "again").appended == 0
    assert warehouse.game_logs.read().count() == 4


def test_merge_recovers_from_crash_and_rewrites_only_affected_partitions(
    spark, warehouse, monkeypatch
):
    logs_table = warehouse.game_logs
    logs_table.replace(table(spark, EXISTING_ROWS))
    (march_partition,) = [
        partition_dir
        for partition_dir in logs_table.version().folders
        if "2025-03" in partition_dir
    ]
    rows = [
        make_staged_row(1, "old", "1", points="8"),
        make_staged_row(2, "old", "1", points="9", game_date="2025-12-01"),
        make_staged_row(3, "old", "1", points="bad"),
        make_staged_row(4, "old", "2", points="6"),
        make_staged_row(5, "new", "1"),
    ]
    batch_df = table(spark, rows, STAGED_ROWS)
    crash_before_commit(monkeypatch, "game_logs")
    with pytest.raises(SimulatedCrash):
        merge_corrections(warehouse, batch_df, "fixes")
    assert to_sorted_tuples(logs_table.read(), "points") == [(5,), (6,), (7,)]

    merge_corrections(warehouse, batch_df, "fixes")
    assert to_sorted_tuples(
        with_merge_actions(warehouse, "fixes"), "game_id", "points", "action"
    ) == [
        ("new", None, "inserted"),
        ("old", 6, "unchanged"),
        ("old", 9, "updated"),
        ("spring", 7, "unchanged"),
    ]
    assert to_sorted_tuples(warehouse.quarantine.read(), "line_id") == [(3,)]
    merged_version = logs_table.version()
    assert march_partition in merged_version.folders
    merge_corrections(warehouse, batch_df, "fixes")
    assert logs_table.version() == merged_version


def test_totals_retract_superseded_rows_regardless_of_batch_order(
    spark, tmp_path, monkeypatch
):
    totals = SeasonTotals(str(tmp_path), table(spark, EXISTING_ROWS))
    later_batch = [
        make_staged_row(8, "old", "1", points="20"),
        make_staged_row(9, "old", "2", game_date=None),
    ]
    earlier_batch = [
        make_staged_row(1, "old", "1", points="99"),
        make_staged_row(2, "spring", "1", points="1"),
    ]
    crash_before_commit(monkeypatch, "totals")
    with pytest.raises(SimulatedCrash):
        totals.build()
    totals.build()
    crash_before_commit(monkeypatch, "totals")
    with pytest.raises(SimulatedCrash):
        totals.apply(table(spark, earlier_batch, STAGED_ROWS))
    for batch in (later_batch, [], earlier_batch, later_batch):
        totals.apply(table(spark, batch, STAGED_ROWS))
    assert to_sorted_tuples(totals.read()) == [(1, "2025-26", 2, 21, 0, 0)]
