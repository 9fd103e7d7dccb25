"""Tests for each job's scan and shuffle volume, including writes, relative to table size."""

from __future__ import annotations

import pytest

from cellferry.bank import (
    exports,
    learning,
    orders,
    reads,
    sizing,
    source_loads,
    steps,
    text_loads,
    upkeep,
)
from cellferry.bank.tables import read, read_catalog, create_seeded_target
from cellferry.plans.pending_cells import merge_pending
from tests.executions import record_executions


@pytest.fixture
def folder(tables):
    return tables("sf0.1")


def count_large_stages(rows_per_stage, table_row_count: int) -> int:
    """Count the stages that processed at least half the table's row count."""
    return sum(
        row_count >= table_row_count / 2 for row_count in rows_per_stage.values()
    )


# Write-only jobs are measured without reading their result. Range partitioning adds one scan to sample the keys.
@pytest.mark.parametrize(
    ("job", "table", "read_result", "scans", "shuffles"),
    [
        (exports.export_encoded, "risk_results", False, 1, 0),
        (orders.write_cell_files, "orders", False, 2, 1),
        (upkeep.compact_versions, "target_cells", False, 4, 1),
        (steps.replace_batch, "staged_lines", False, 3, 1),
        (reads.get_cell_history, "target_cells", True, 2, 1),
        (reads.find_stale_cells, "target_cells", True, 2, 1),
        (sizing.approx_split_keys, "target_cells", True, 2, 0),
        (learning.detect_shifted_lines, "target_cells", True, 1, 0),
        (learning.infer_column_mapping, "target_cells", False, 1, 0),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_full_scans_and_shuffles(
    spark, folder, tmp_path, job, table, read_result, scans, shuffles
):
    row_count = read(spark, folder, table).count()
    with record_executions(spark, tmp_path) as metrics:
        result_df = job(spark, folder)
        if read_result:
            result_df.write.format("noop").mode("append").save()
    assert (
        count_large_stages(metrics.scanned, row_count),
        count_large_stages(metrics.shuffled, row_count),
    ) == (scans, shuffles)


def test_merge_shuffles_target_once_and_preserves_history(spark, folder, tmp_path):
    target = create_seeded_target(spark, folder, read_catalog(spark, folder))
    before_df = target.stored().drop("value", "load_no", "ordinal")
    with record_executions(spark, tmp_path) as metrics:
        merge_pending(read(spark, folder, "pending_cells"), target)
    assert count_large_stages(metrics.shuffled, before_df.count()) == 1
    assert before_df.subtract(target.stored().select(before_df.columns)).isEmpty()


@pytest.mark.parametrize(
    "job",
    [
        source_loads.export_and_load,
        source_loads.export_stage_and_load,
        source_loads.run_daily_incremental_loads,
        text_loads.load_staged,
    ],
)
def test_load_shuffles_source_rows_and_read_avoids_full_shuffle(
    spark, folder, tmp_path_factory, job
):
    with record_executions(spark, tmp_path_factory.mktemp("load")) as load_metrics:
        result_df = job(spark, folder)
    with record_executions(spark, tmp_path_factory.mktemp("read")) as read_metrics:
        cell_count = result_df.count()
    assert (
        max(load_metrics.shuffled.values())
        <= read(spark, folder, "risk_results").count()
    )
    assert count_large_stages(read_metrics.shuffled, cell_count) == 0
