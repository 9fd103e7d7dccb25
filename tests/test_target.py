"""Tests for target snapshots under concurrent loads, rewrites and rollbacks."""

from __future__ import annotations

from functools import partial

import pytest

from cellferry import Layouts, LoadSpec, Target, TargetTable
from cellferry.errors import CommitConflictError, MissingInputError
from cellferry.plans.staged_loads import convert_lines
from cellferry.runtime import run_in_parallel
from cellferry.settings.batches import data_date_version
from cellferry.sinks import write_cell_files
from cellferry.store import LedgerEntry
from cellferry.store.history import build_cell_history, snapshot_diff
from cellferry.store.maintenance import compact, roll_back
from cellferry.store.reads import read_as_of, scan_key_range
from tests.helpers import (
    assert_sorted_cell_files,
    snapshot_folder,
    make_lines_df,
    rows,
    count_shuffles,
)

LAYOUTS = Layouts([LoadSpec("t", ["K", "A"])])


@pytest.fixture
def target(workspace):
    return Target.create(
        workspace, [TargetTable("t", ["cf"], ["2"], max_versions=2, ttl_days=10)]
    )


def load(target, data_date, *lines):
    return target.publish(
        convert_lines(
            make_lines_df(target.spark, ("t", data_date, lines)), LAYOUTS, target
        ).entries
    )


def get_values_by_key(cells_df) -> dict[str, str]:
    return dict(rows(cells_df, "row_key", "value"))


def test_target_must_be_created_exactly_once(workspace):
    with pytest.raises(MissingInputError):
        Target(workspace).snapshot()
    assert Target.create(workspace, []).current().count() == 0
    with pytest.raises(CommitConflictError):
        Target.create(workspace, [])


def test_concurrent_publishes_have_no_lost_updates(spark, target):
    entries = [
        LedgerEntry("t", f"201911{day:02d}", f"cells/{day}", 1) for day in range(1, 13)
    ]
    run_in_parallel(spark, *(partial(target.publish, [entry]) for entry in entries))
    snapshot = target.snapshot()
    assert [ledger_entry.snapshot for ledger_entry in snapshot.ledger] == list(
        range(1, 13)
    )
    assert {part.path for part in snapshot.parts} == {entry.path for entry in entries}


def test_load_preserves_existing_files_and_snapshot_isolation(target):
    (first_entry,) = load(target, "20191101", "1,a")
    files_before = snapshot_folder(first_entry.path)
    snapshot_df = target.current()
    load(target, "20191101", "1,b")
    assert (get_values_by_key(snapshot_df), get_values_by_key(target.current())) == (
        {"1": "a"},
        {"1": "b"},
    )
    assert snapshot_folder(first_entry.path) == files_before


def test_reads_ignore_values_superseded_by_rerun(target):
    load(target, "20191101", "1,z")
    load(target, "20191101", "1,a")
    load(target, "20191102", "1,a", "2,b")
    cells_df = target.stored()
    first_version = data_date_version("20191101")
    second_version = data_date_version("20191102")
    assert get_values_by_key(read_as_of(cells_df, first_version)) == {"1": "a"}
    assert rows(build_cell_history(cells_df), "row_key", "value", "version_count") == [
        ("1", "a", 2),
        ("2", "b", 1),
    ]
    assert rows(
        snapshot_diff(cells_df, first_version, second_version), "row_key", "change"
    ) == [("2", "added")]
    assert rows(scan_key_range(cells_df, "t", "cf", ["A"], having={"A": "z"})) == []
    assert rows(scan_key_range(cells_df, "t", "cf", ["A"], start="1", stop="2")) == [
        ("1", "a")
    ]


def test_compaction_preserves_current_values_and_is_idempotent(target):
    load(target, "20191001", "9,expired")
    for day in "123":
        load(target, f"2019110{day}", f"1,v{day}", "3,x")
    load(target, "20191103", "1,corrected")
    snapshot_before = target.snapshot()
    for _ in range(2):
        path = compact(target, now=data_date_version("20191104"))
        assert_sorted_cell_files(path, ["2"])
        assert [part.path for part in target.snapshot().parts] == [f"{path}/table=t"]
        assert rows(target.stored(), "row_key", "value") == [
            ("1", "corrected"),
            ("1", "v2"),
            ("3", "x"),
            ("3", "x"),
        ]
    assert get_values_by_key(target.current(snapshot=snapshot_before)) == {
        "1": "corrected",
        "3": "x",
        "9": "expired",
    }


@pytest.mark.parametrize("name", ["u", "", "~", "a b+/%终*"])
def test_single_table_compaction_and_read_skip_other_tables(spark, target, name):
    target.alter(TargetTable(name))
    (other_table_entry,) = load(target, "20191101", "1,a")
    lines_df = make_lines_df(
        spark, (name, "20191101", ["1,old"]), (name, "20191102", ["1,new"])
    )
    target.publish(
        convert_lines(lines_df, Layouts([LoadSpec(name, ["K", "A"])]), target).entries
    )
    compact(target, now=0, table=name)
    assert [part.table for part in target.snapshot().parts] == [name, "t"]
    assert target.snapshot().parts[1].path == other_table_entry.path
    current_df = target.current(name)
    assert (
        len(current_df.inputFiles()),
        count_shuffles(current_df),
        rows(current_df, "value"),
    ) == (1, 0, [("new",)])


def test_load_during_rewrite_is_preserved_and_takes_precedence(target):
    load(target, "20191101", "1,z")
    snapshot = target.snapshot()
    load(target, "20191101", "1,a", "2,b")
    target.rewrite(
        snapshot,
        partial(write_cell_files, target.stored(snapshot=snapshot)),
        merged=lambda table: True,
    )
    assert rows(target.current(), "row_key", "value") == [("1", "a"), ("2", "b")]


def test_rewrite_conflicts_with_concurrent_rollback(target):
    load(target, "20191101", "1,a")
    snapshot = target.snapshot()
    roll_back(target, "20191101")
    with pytest.raises(CommitConflictError):
        target.rewrite(
            snapshot, partial(write_cell_files, target.stored(snapshot=snapshot))
        )
    assert get_values_by_key(target.current()) == {}


def test_rolled_back_date_is_excluded_until_reloaded(target):
    load(target, "20191101", "1,old")
    load(target, "20191102", "1,bad", "2,bad", "3,bad")
    load(target, "20191103", "3,new")
    effects = rows(roll_back(target, "20191102"), "row_key", "effect")
    assert effects == [("1", "restored"), ("2", "deleted"), ("3", "unaffected")]
    assert get_values_by_key(target.current()) == {"1": "old", "3": "new"}
    load(target, "20191102", "2,good")
    compact(target, now=data_date_version("20191104"))
    assert get_values_by_key(target.current()) == {"1": "old", "2": "good", "3": "new"}
