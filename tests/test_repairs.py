"""Tests for catch-up loads, repairs from a full copy, and split key changes."""

from __future__ import annotations

import zlib
from bisect import bisect_right
from collections import defaultdict
from dataclasses import replace
from datetime import datetime

import pytest

from cellferry import Batch, Layouts, LoadSpec, Target, TargetTable
from cellferry.bank import upkeep
from cellferry.plans.staged_loads import load_batches_strictly, stage_uploads
from tests.helpers import (
    CELLS_SCHEMA,
    connect_duckdb,
    make_df,
    make_lines_df,
    rows,
    values,
)

SPEC = LoadSpec("t", ["id", "name", "amt"], time_column="time", order_by=["seq"])
SOURCE_SCHEMA = "id string, seq int, name string, amt int, time timestamp_ntz, written timestamp_ntz"
MIDNIGHT = datetime(2019, 10, 1)
MID_MONTH = datetime(2019, 10, 15)
NEXT_MONTH = datetime(2019, 11, 1)
VERSION = Batch("t", "20191201").version


def create_target_with_cells(workspace, *cells) -> Target:
    make_df(
        workspace.spark, CELLS_SCHEMA, [("t", *cell) for cell in cells]
    ).write.parquet(workspace.path("given"))
    return Target.create(
        workspace, [TargetTable("t", ["cf", "other"], ["c"])], workspace.path("given")
    )


def test_failed_batch_does_not_block_other_batches(spark, workspace):
    target = create_target_with_cells(workspace)
    layouts = Layouts([SPEC])
    lines_df = make_lines_df(
        spark, ("t", "20191101", ["1,a,1"]), ("t", "20191102", ["1,b,2", "short"])
    )
    result = load_batches_strictly(
        stage_uploads(lines_df, layouts, workspace), layouts, target
    )
    assert result.rejected == {Batch("t", "20191102"): 1}
    assert values(target.current()) == {("1", "name"): "a", ("1", "amt"): "1"}


@pytest.mark.parametrize("data", ["sf0.01", "awkward", "empty"])
def test_apply_split_plan_matches_brute_force_reference(spark, tables, data):
    connection = connect_duckdb(tables(data))
    expected = []
    for table, split_keys in connection.sql(
        "SELECT table_name, split_keys FROM target_tables ORDER BY 1"
    ).fetchall():
        query = "SELECT DISTINCT row_key, family, qualifier, version, value FROM target_cells WHERE table_name = ?"
        cells = connection.execute(query, [table]).fetchall()
        keys = sorted({cell[0] for cell in cells})
        split_keys = (
            [keys[i * len(keys) // 16] for i in range(1, 16)]
            if len(keys) >= 16
            else split_keys
        )
        cells_by_range = defaultdict(list)
        for cell in cells:
            cells_by_range[bisect_right(split_keys, cell[0])].append(cell)
        for range_id, start_key in enumerate([None, *split_keys]):
            range_keys = {cell[0] for cell in cells_by_range[range_id]}
            checksum = (
                sum(
                    zlib.crc32("\x1f".join(map(str, cell)).encode())
                    for cell in cells_by_range[range_id]
                )
                % 2**32
            )
            key_bounds = min(range_keys, default=None), max(range_keys, default=None)
            expected.append(
                (
                    table,
                    range_id,
                    start_key,
                    *key_bounds,
                    len(range_keys),
                    len(cells_by_range[range_id]),
                    checksum,
                )
            )
    assert rows(upkeep.apply_split_plan(spark, tables(data))) == expected
