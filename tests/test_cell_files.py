"""Tests for the on-disk layout of cell files."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from cellferry import Layouts, LoadSpec
from cellferry.bank.tables import RISK_RESULTS
from cellferry.operators import to_cells
from cellferry.sinks import write_cell_files, write_record_files
from cellferry.sinks.cell_files import MAX_CELLS_PER_TASK, estimate_num_files
from cellferry.sources import read_cell_files
from cellferry.sources.cell_files import build_manifest, read_ranged_cells
from tests.helpers import (
    CELLS_SCHEMA,
    assert_sorted_cell_files,
    list_data_files,
    read_parquet_rows,
    make_df,
    rows,
)

SPLIT_KEYS = ["3", "6", "～"]


@pytest.mark.parametrize("num_files", [None, 1, 5])
@pytest.mark.parametrize("split_keys", [[], SPLIT_KEYS])
def test_wide_records_produce_sorted_disjoint_files(
    spark, tmp_path, split_keys, num_files
):
    keys_df = make_df(
        spark, "row_key string", zip([*map(str, range(300)), "😀", "～", "a"])
    ).repartition(4)
    records_df = keys_df.withColumns(
        {
            "table_name": F.lit(RISK_RESULTS.table),
            "fields": F.array_repeat("row_key", 68),
        }
    )
    path = str(tmp_path / "cells")
    write_record_files(records_df, Layouts([RISK_RESULTS]), path, split_keys, num_files)
    assert_sorted_cell_files(path, split_keys)
    assert read_cell_files(spark, path).filter("value = row_key").count() == 303 * 67


@pytest.mark.parametrize("split_keys", [[], SPLIT_KEYS])
def test_cells_with_constant_family_produce_sorted_files(spark, tmp_path, split_keys):
    cells_df = to_cells(
        spark.range(500)
        .selectExpr("id AS row_key", "id AS z", "id AS a")
        .repartition(4),
        "cf",
        "za",
    )
    path = str(tmp_path / "cells")
    write_cell_files(cells_df, path, split_keys, num_files=3)
    assert_sorted_cell_files(path, split_keys, disjoint_keys=False)
    assert rows(read_cell_files(spark, path), *cells_df.columns) == rows(cells_df)


def test_hot_cell_versions_are_split_across_files_in_descending_order(spark, tmp_path):
    cells_df = make_df(
        spark,
        CELLS_SCHEMA,
        [("t", "hot", "cf", "q", version, "x") for version in range(1000)],
    )
    path = str(tmp_path / "cells")
    write_cell_files(cells_df, path, num_files=4)
    assert_sorted_cell_files(path, disjoint_keys=False)
    assert max(len(read_parquet_rows(file)) for file in list_data_files(path)) < 400


def test_file_count_scales_with_cell_count(spark):
    assert estimate_num_files(spark, 0) == 1
    assert (
        estimate_num_files(spark, MAX_CELLS_PER_TASK - 1)
        == spark.sparkContext.defaultParallelism
    )
    assert 10**13 / estimate_num_files(spark, 10**13) <= MAX_CELLS_PER_TASK


def test_column_family_names_round_trip(spark, tmp_path):
    cells_df = make_df(
        spark,
        CELLS_SCHEMA,
        [
            ("t", "1", family, "q", 1, "x")
            for family in ("", "01", "cf", "CF", "a/b", "族")
        ],
    )
    write_cell_files(cells_df, str(tmp_path / "cells"))
    assert rows(
        read_ranged_cells(spark, str(tmp_path / "cells")), *cells_df.columns
    ) == rows(cells_df)


def test_manifest_describes_each_written_range(spark, tmp_path):
    lines_df = make_df(
        spark,
        "table_name string, row_key string, line string",
        [("t", k, f"{k},终,") for k in "1247"],
    )
    path = str(tmp_path / "cells")
    write_record_files(
        lines_df, Layouts([LoadSpec("t", ["K", "A", "B"])]), path, SPLIT_KEYS
    )
    assert rows(build_manifest(read_ranged_cells(spark, path), ["range_id"])) == [
        (0, "1", "2", 2, 4, 6),
        (1, "4", "4", 1, 2, 3),
        (2, "7", "7", 1, 2, 3),
    ]
