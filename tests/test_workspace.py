"""Tests for atomic directory replacement and the session-level helpers."""

from __future__ import annotations

from functools import partial
from types import SimpleNamespace

import pytest

from cellferry import Workspace
from cellferry.errors import InvalidSettingsError, MissingInputError, TooManyRowsError
from cellferry.runtime import (
    collect_bounded,
    run_in_parallel,
    materialize,
    session_settings,
    get_checkpoint_dir,
)
from tests.helpers import snapshot_folder, to_local_path, rows


def test_replace_keeps_earlier_revisions_readable(spark, workspace):
    first_revision = workspace.replace("table", spark.range(1).write.parquet)
    snapshot_before = snapshot_folder(first_revision)
    second_revision = workspace.replace("table", spark.range(5, 6).write.parquet)
    assert workspace.revisions("table") == [first_revision, second_revision]
    assert rows(spark.read.parquet(workspace.current("table"))) == [(5,)]
    assert snapshot_folder(first_revision) == snapshot_before


def test_failed_write_leaves_revisions_unchanged_and_removes_draft(spark, workspace):
    def write_then_fail(path):
        spark.range(3).write.parquet(path)
        raise RuntimeError("stopped")

    first_revision = workspace.replace("table", spark.range(1).write.parquet)
    with pytest.raises(RuntimeError, match="stopped"):
        workspace.replace("table", write_then_fail)
    assert workspace.revisions("table") == [first_revision]
    assert workspace.entries("_drafts") == []


def test_current_raises_for_empty_or_missing_directory(workspace):
    to_local_path(workspace.path("table")).mkdir(parents=True)
    for directory in ("table", "other"):
        with pytest.raises(MissingInputError):
            workspace.current(directory)


def test_exactly_one_concurrent_writer_claims_directory(spark, workspace):
    for attempt in range(5):
        claimed = run_in_parallel(
            spark,
            *(
                partial(workspace.claim, f"claims/{attempt}", f"终{i}")
                for i in range(8)
            ),
        )
        assert claimed.count(True) == 1
        assert workspace.read_note(f"claims/{attempt}") == f"终{claimed.index(True)}"


def test_scratch_space_and_checkpoints_use_configured_checkpoint_dir(spark):
    checkpoint_dir = to_local_path(spark.conf.get("spark.checkpoint.dir"))
    assert to_local_path(Workspace.scratch(spark).root).parent == checkpoint_dir
    existing_checkpoints = set(checkpoint_dir.glob("*/rdd-*"))
    assert rows(materialize(spark.range(2))) == [(0,), (1,)]
    assert len(set(checkpoint_dir.glob("*/rdd-*")) - existing_checkpoints) == 1


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_configured_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(InvalidSettingsError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_checkpoint_dir_defaults_to_temp_dir_in_local_mode(tmp_path, monkeypatch):
    monkeypatch.setattr("tempfile.tempdir", str(tmp_path))
    captured_dirs = []
    context = SimpleNamespace(
        master="local[2]",
        getCheckpointDir=lambda: None,
        setCheckpointDir=captured_dirs.append,
    )
    assert captured_dirs == [
        get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))
    ]
    assert to_local_path(captured_dirs[0]).parent == tmp_path


def test_collect_bounded_raises_instead_of_truncating(spark):
    assert len(collect_bounded(spark.range(3), "rows", bound=3)) == 3
    with pytest.raises(TooManyRowsError):
        collect_bounded(spark.range(4), "rows", bound=3)


def test_settings_are_restored_after_a_failure(spark):
    overrides = {
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.legacy.javaCharsets": "true",
    }
    with pytest.raises(RuntimeError), session_settings(spark, overrides):
        assert spark.conf.get("spark.sql.shuffle.partitions") == "3"
        raise RuntimeError
    assert [spark.conf.get(name, None) for name in overrides] == ["8", None]


def test_run_in_parallel_propagates_exceptions(spark):
    with pytest.raises(ZeroDivisionError):
        run_in_parallel(spark, spark.range(1).count, lambda: 1 / 0)
