"""Tests for reading current cells from large files."""

from __future__ import annotations

from collections import Counter

import pytest

from cellferry import LoadSpec, Target, TargetTable, streaming
from cellferry.operators import merge
from cellferry.plans.source_loads import load_rows
from cellferry.runtime import session_settings
from tests.executions import record_executions
from tests.helpers import CELLS_SCHEMA, list_data_files, make_df, rows

SPEC = LoadSpec("t", ["id", "a", "b"])
SOURCE_SCHEMA = "id string, seq bigint, a string, b string"


def lower_size_thresholds(monkeypatch, target: Target, busy_cells: int) -> None:
    """Lower the size thresholds so that reading the target's files requires 16 tasks."""
    total_bytes = sum(
        file.stat().st_size
        for part in target.snapshot().parts
        for file in list_data_files(part.path)
    )
    monkeypatch.setattr(merge, "RANKED_BYTES", total_bytes // 16)
    monkeypatch.setattr(merge, "ROWS_PER_SALT", busy_cells)


@pytest.mark.parametrize("versions", [2, 1000], ids=["calm", "busy"])
def test_streaming_target_is_read_in_three_scans(
    spark, workspace, tmp_path, monkeypatch, versions
):
    num_keys = 10_000
    input_dir = workspace.path("inbox")
    initial_df = spark.range(num_keys).selectExpr(
        "string(id) AS id", "0L AS seq", "'old' AS a", "'old' AS b"
    )
    updates_df = spark.range(1, versions).selectExpr(
        "'7'", "id", "'new'", "string(NULL)"
    )
    initial_df.union(updates_df).write.parquet(input_dir)
    target = Target.create(workspace, [TargetTable("t", split_keys=list("123456789"))])
    job = streaming.StreamJob(workspace, "test")
    streaming.upsert_rows(
        streaming.arriving_files(spark, input_dir, SOURCE_SCHEMA),
        SPEC,
        "seq",
        target,
        job,
    ).awaitTermination()
    lower_size_thresholds(monkeypatch, target, busy_cells=500)
    with record_executions(spark, tmp_path) as metrics:
        current_df = target.current()
        actual = rows(current_df, "version", "value")
    assert actual == [(0, "old")] * (2 * num_keys - 1) + [(versions - 1, "new")]
    assert current_df.sparkSession is spark
    assert metrics.scanned.total() < 3.5 * target.stored().count()
    assert metrics.shuffled.total() < num_keys + 100


@pytest.mark.parametrize("listed_keys", [1, 100])
def test_large_read_matches_small_read_for_null_empty_and_duplicate_cells(
    spark, workspace, monkeypatch, listed_keys
):
    initial_cells = [
        ("t", key, family, qualifier, version, value)
        for key, num_versions in {
            None: 40,
            "": 30,
            "busy": 20,
            "calm": 1,
            "Calm": 1,
        }.items()
        for family in ("cf", None)
        for qualifier in ("a", "", None)
        for version in (None, *range(num_versions))
        for value in (None, "", "x", "x")
    ]
    make_df(spark, CELLS_SCHEMA, initial_cells).write.parquet(workspace.path("given"))
    target = Target.create(workspace, [TargetTable("t")], workspace.path("given"))
    batch = [
        ("busy", 1, "new", None),
        ("calm", 1, None, ""),
        ("new", 1, "a", "b"),
        (None, 1, "a", "b"),
    ]
    load_rows(make_df(spark, SOURCE_SCHEMA, batch * 2), SPEC, "20191101", target)
    load_rows(make_df(spark, SOURCE_SCHEMA, []), SPEC, "20191201", target)
    expected = rows(merge.current_cells(target.stored()))
    lower_size_thresholds(monkeypatch, target, busy_cells=100)
    monkeypatch.setattr(merge, "MAX_BUSY_KEYS", listed_keys, raising=False)
    assert len(expected) == 33
    assert rows(target.current()) == expected


def test_regular_rows_stay_colocated_and_wide_hot_row_spans_partitions(
    spark, workspace, monkeypatch
):
    key_expr = "if(id < 2000, string(id DIV 20), 'wide') AS row_key"
    cell_exprs = [
        "'t' AS table_name",
        key_expr,
        "'cf' AS family",
        "string(id) AS qualifier",
        "1L AS version",
        "'x' AS value",
    ]
    spark.range(4000).selectExpr(*cell_exprs).write.parquet(workspace.path("given"))
    target = Target.create(workspace, [TargetTable("t")], workspace.path("given"))
    load_rows(
        make_df(spark, SOURCE_SCHEMA, [("7", 1, "new", "new")]),
        SPEC,
        "20191101",
        target,
    )
    monkeypatch.setattr("cellferry.runtime._input_bytes", lambda df: 20 << 20)
    monkeypatch.setattr(merge, "ROWS_PER_SALT", 100)
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        partition_assignments = rows(
            target.current().selectExpr("row_key", "spark_partition_id()")
        )
    partitions_per_key = Counter(row_key for row_key, _ in set(partition_assignments))
    assert len(partition_assignments) == 4002
    assert partitions_per_key.pop("wide") == 8
    assert set(partitions_per_key.values()) == {1}
