"""Tests that tasks sorting cells stay small, even when the session is configured to use a single large task."""

from __future__ import annotations

from collections import Counter

import pyarrow.parquet as pq
import pytest

from cellferry import Layouts, LoadSpec, Target, TargetTable
from cellferry.operators.merge import current_cells
from cellferry.operators.rows import get_latest_records
from cellferry.plans.client_loads import load_dump_files
from cellferry.plans.source_loads import load_rows
from cellferry.plans.staged_loads import convert_lines
from cellferry.runtime import with_small_tasks
from cellferry.sinks.cell_files import estimate_num_files
from cellferry.sinks.dumps import export_encoded
from cellferry.sinks.staging import stage_lines
from cellferry.sources.staging import scan_batches, scan_lines
from cellferry.store import maintenance
from tests.executions import record_executions
from tests.helpers import assert_sorted_cell_files, list_data_files, rows

NUM_ROWS = 20_000
SPEC = LoadSpec("t", ["id", "text"])
LARGE_TASKS_CONF = {
    "spark.sql.files.maxPartitionBytes": "1g",
    "spark.sql.files.minPartitionNum": "1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1g",
    "spark.sql.adaptive.coalescePartitions.parallelismFirst": "false",
}


@pytest.fixture
def source(spark):
    """Yield 20 MB of poorly compressible rows under a large-task config, and check the config is left unchanged."""
    for name, value in LARGE_TASKS_CONF.items():
        spark.conf.set(name, value)
    text_expr = "array_join(transform(sequence(0, 7), part -> sha2(string(8 * id + part), 512)), '')"
    yield spark.range(NUM_ROWS).selectExpr("string(id) AS id", f"{text_expr} AS text")
    conf_after_test = {name: spark.conf.get(name) for name in LARGE_TASKS_CONF}
    for name in LARGE_TASKS_CONF:
        spark.conf.unset(name)
    assert conf_after_test == LARGE_TASKS_CONF


@pytest.fixture
def filled(source, workspace):
    cell_key_exprs = [
        "'t' AS table_name",
        "id AS row_key",
        "'cf' AS family",
        "'text' AS qualifier",
    ]
    source.selectExpr(*cell_key_exprs, "1L AS version", "text AS value").write.parquet(
        workspace.path("given")
    )
    return Target.create(workspace, [TargetTable("t")], workspace.path("given"))


@pytest.fixture
def lines(source):
    batch_exprs = ["'t' AS table_name", "'20191201' AS data_date"]
    return source.selectExpr(
        *batch_exprs, "bigint(id) AS line_id", "concat(id, ',', text) AS line"
    )


@pytest.fixture
def one_partition(spark):
    original_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", 1)
    yield
    spark.conf.set("spark.sql.shuffle.partitions", original_partitions)


def test_stored_cells_are_scanned_in_small_splits_within_the_callers_session(
    spark, filled
):
    cells_df = filled.stored()
    assert cells_df.sparkSession is spark
    assert cells_df.selectExpr("spark_partition_id()").distinct().count() > 1
    assert cells_df.count() == NUM_ROWS


def test_estimated_file_count_keeps_sort_tasks_under_one_gigabyte(spark):
    for num_cells in (10**8, 10**9):
        assert 250 * num_cells / estimate_num_files(spark, num_cells) < 1 << 30


def test_cells_per_file_stay_bounded_when_loading_wide_and_narrow_tables(
    spark, workspace, monkeypatch
):
    monkeypatch.setattr("cellferry.sinks.cell_files.MAX_CELLS_PER_TASK", 2_000)
    layouts = Layouts([SPEC, LoadSpec("wide", ["id", *(f"c{i}" for i in range(40))])])
    lines_df = spark.range(1000).selectExpr(
        "if(id < 100, 'wide', 't') AS table_name",
        "'20191201' AS data_date",
        "id AS line_id",
        "id || repeat(',x', if(id < 100, 40, 1)) AS line",
    )
    target = Target.create(workspace, [TargetTable("t"), TargetTable("wide")])
    _, wide_entry = convert_lines(lines_df, layouts, target).entries
    cells_per_file = [
        pq.read_metadata(file).num_rows for file in list_data_files(wide_entry.path)
    ]
    assert sum(cells_per_file) == 4_000
    assert max(cells_per_file) < 3_000


def test_rewrite_uses_small_tasks(filled):
    path = maintenance.apply_split_plan(filled, {"t": []})
    assert len(list_data_files(path)) > 1
    assert_sorted_cell_files(path)


def test_load_rows_uses_small_tasks(source, workspace):
    target = Target.create(workspace, [TargetTable("t")])
    entry = load_rows(source, SPEC, "20191201", target)
    assert len(list_data_files(entry.path)) > 1
    assert_sorted_cell_files(entry.path)
    assert target.current().count() == NUM_ROWS


def test_load_dump_files_uses_small_tasks(source, workspace):
    target = Target.create(workspace, [TargetTable("t")])
    entry = load_dump_files(
        export_encoded(source, workspace, "t"), SPEC, "20191201", target
    )
    assert len(list_data_files(entry.path)) > 1
    assert target.current().count() == NUM_ROWS


def test_lines_are_deduplicated_in_small_tasks(spark, lines, workspace, tmp_path):
    target = Target.create(workspace, [TargetTable("t")])
    with record_executions(spark, tmp_path) as metrics:
        (entry,) = convert_lines(lines, Layouts([SPEC]), target).entries
    assert entry.keys == NUM_ROWS
    assert metrics.largest_task < 0.75 * NUM_ROWS


def test_versions_are_ranked_in_small_tasks_despite_key_skew(
    spark, filled, one_partition, tmp_path
):
    cell_key_exprs = [
        "'t' AS table_name",
        "'0' AS row_key",
        "'cf' AS family",
        "'text' AS qualifier",
    ]
    hot_cell_df = spark.range(2 * NUM_ROWS).selectExpr(
        *cell_key_exprs, "id + 1 AS version", "'new' AS value"
    )
    current_df = current_cells(
        filled.stored().unionByName(hot_cell_df, allowMissingColumns=True)
    )
    with record_executions(spark, tmp_path) as metrics:
        assert rows(current_df.groupBy("version").count()) == [
            (1, NUM_ROWS - 1),
            (2 * NUM_ROWS, 1),
        ]
    assert current_df.sparkSession is spark
    assert metrics.largest_task < 0.75 * NUM_ROWS


def test_staging_uses_small_tasks_and_preserves_line_order(lines, workspace):
    ((batch, path),) = stage_lines(lines, Layouts([SPEC]), workspace).items()
    assert len(list_data_files(path)) > 1
    staged = scan_batches(workspace, Layouts([SPEC]), [batch]).orderBy("line_id")
    assert [
        row[0]
        for row in staged.selectExpr("int(substring_index(line, ',', 1))").collect()
    ] == list(range(NUM_ROWS))


def test_cells_overlapping_a_load_are_ranked_in_small_tasks(
    spark, source, filled, one_partition, tmp_path
):
    load_rows(source, SPEC, "20191201", filled)
    with record_executions(spark, tmp_path) as metrics:
        assert rows(filled.current().groupBy("load_no").count()) == [(1, NUM_ROWS)]
    assert metrics.largest_task < 0.75 * NUM_ROWS


def test_large_upload_is_scanned_in_small_splits_and_preserves_line_order(
    spark, source, workspace, tmp_path
):
    upload_path = tmp_path / "workspace" / "uploads" / "20191201" / "t.txt"
    upload_path.parent.mkdir(parents=True)
    upload_path.write_text("".join(f"{i},{'x' * 1000}\n" for i in range(NUM_ROWS)))
    lines_df = scan_lines(workspace, "uploads/{date}/{table}.txt", "t", "20191201")
    assert lines_df.sparkSession is spark
    assert lines_df.selectExpr("spark_partition_id()").distinct().count() > 1
    ids_df = lines_df.orderBy("line_id").selectExpr(
        "int(substring_index(line, ',', 1))"
    )
    assert [row[0] for row in ids_df.collect()] == list(range(NUM_ROWS))


def test_only_hot_keys_in_large_row_group_are_sorted_map_side(
    spark, source, workspace, tmp_path
):
    hot_key_df = spark.range(2 * NUM_ROWS).selectExpr(
        "'0' AS id", "string(id) AS text", "id + 1 AS turn"
    )
    superseded_df = spark.range(100).selectExpr(
        "string(id) AS id", "'old' AS text", "bigint(NULL) AS turn"
    )
    input_df = (
        source.selectExpr("*", "0L AS turn").union(hot_key_df).union(superseded_df)
    )
    pq.write_table(input_df.toArrow(), tmp_path / "given.parquet")
    assert pq.read_metadata(tmp_path / "given.parquet").num_row_groups == 1
    spec = LoadSpec("t", ["id", "text"], order_by=["turn"])
    target = Target.create(workspace, [TargetTable("t")])
    scanned_df = spark.read.parquet(str(tmp_path / "given.parquet"))
    with record_executions(spark, tmp_path) as metrics:
        entry = load_rows(scanned_df, spec, "20191201", target)
    latest_hot_key_rows = 1
    key_count_rows = NUM_ROWS
    latest_rows = NUM_ROWS
    unsorted_rows = (NUM_ROWS - 1) + 100
    assert sorted(filter(None, metrics.shuffled.values())) == [
        latest_hot_key_rows,
        key_count_rows,
        latest_rows,
        unsorted_rows,
    ]
    latest_df = with_small_tasks(get_latest_records(scanned_df, spec)).selectExpr(
        "spark_partition_id() AS task", "fields"
    )
    assert (
        max(Counter(latest_df.toArrow()["task"].to_pylist()).values()) < 0.75 * NUM_ROWS
    )
    assert_sorted_cell_files(entry.path)
    assert dict(rows(target.current(), "row_key", "value")) == dict(rows(source)) | {
        "0": str(2 * NUM_ROWS - 1)
    }
