"""Write sorted cell files as Parquet, partitioned by column family and key range.

Each file is sorted by row key and qualifier in ascending byte order, then by descending version,
and no file crosses a split key. A key range can span any number of files, so its size never limits
parallelism. Table and family are also stored as data columns, which adds negligible overhead and
lets a single scan read the files of many loads.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cellferry.operators.cells import explode_fields
from cellferry.operators.merge import PRECEDENCE_COLUMNS
from cellferry.operators.ordering import assign_key_ranges, partition_by_range
from cellferry.runtime import with_small_tasks
from cellferry.settings import Catalog, Layouts
from cellferry.workspace import (
    BATCH_FOLDER,
    Workspace,
    make_batch_partition_column,
    make_partition_column,
    encode_partition_label,
    decode_partition_label,
)

# Target number of cells per write task. Sorting uses about 250 bytes of memory per cell.
MAX_CELLS_PER_TASK = 1_500_000
MIN_CELLS_PER_TASK = 10_000

_TABLE_FOLDER = "table"
_FAMILY_FOLDER = "column_family"
_RANGE_FOLDER = re.compile(f".*/{_FAMILY_FOLDER}=([^/]*)/range_id=([0-9]+)")


def estimate_num_files(spark: SparkSession, cell_count: int) -> int:
    """Estimate ``num_files`` from a known cell count, since Spark only sees the rows before they are exploded."""
    parallelism = min(
        spark.sparkContext.defaultParallelism, cell_count // MIN_CELLS_PER_TASK
    )
    return max(parallelism, cell_count // MAX_CELLS_PER_TASK + 1)


def write_cell_files(
    cells: DataFrame,
    path: str,
    split_keys: Sequence[str] | Catalog = (),
    num_files: int | None = None,
    apart_by: Sequence[str] = (),
) -> None:
    """Sort cells from any tables and families and write them to a new directory with a single shuffle.

    Range partitioning also uses the qualifier and version, so a skewed row key is distributed
    across multiple tasks. The ``apart_by`` columns further partition the output within each
    key range.
    """
    table_cols = [name for name in ("table_name",) if name in cells.columns]
    partitioned_df = partition_by_range(
        with_small_tasks(cells),
        [*table_cols, "family", *apart_by, *_file_sort_order(cells)],
        num_files,
    )
    write_prepartitioned_cells(partitioned_df, path, split_keys, apart_by)


def write_prepartitioned_cells(
    cells: DataFrame,
    path: str,
    split_keys: Sequence[str] | Catalog = (),
    apart_by: Sequence[str] = (),
) -> None:
    """Like :func:`write_cell_files` without the shuffle, for cells already range-partitioned in file sort order."""
    partition_exprs = (
        {_TABLE_FOLDER: encode_partition_label("table_name")}
        if "table_name" in cells.columns
        else {}
    )
    output_df = _with_partition_columns(cells, split_keys, partition_exprs)
    _write(output_df, [*partition_exprs, _FAMILY_FOLDER, "range_id", *apart_by], path)


def write_record_files(
    records: DataFrame,
    layouts: Layouts,
    path: str,
    split_keys: Sequence[str] | Catalog = (),
    num_files: int | None = None,
) -> None:
    """Explode records into cells and write them to a new directory with a single shuffle.

    Records are exploded after the shuffle, so a 68-column table shuffles one row per key instead
    of 67. With one record per key, the files' key ranges don't overlap.

    Args:
        records: Rows with ``table_name``, ``row_key`` and either ``fields`` or an unparsed ``line``.
            ``version``, ``load_no`` and ``ordinal`` are propagated to the cells if present. With a
            ``data_date`` column, the output is partitioned for :meth:`Workspace.replace_batches`.
        layouts: The qualifiers and column family of each table.
        path: The output directory to create.
        split_keys: The key range boundaries.
        num_files: The number of write tasks; by default Spark derives it from the data size.
    """
    _write(
        *sorted_record_cells(with_small_tasks(records), layouts, split_keys, num_files),
        path=path,
    )


def sorted_record_cells(
    records: DataFrame,
    layouts: Layouts,
    split_keys: Sequence[str] | Catalog = (),
    num_files: int | None = None,
) -> tuple[DataFrame, list[str]]:
    """Return the sorted cells and partition column names for :func:`write_record_files`."""
    if "data_date" in records.columns:
        group_cols = ["table_name", "data_date"]
        partition_exprs = {BATCH_FOLDER: make_batch_partition_column("row_key")}
    else:
        group_cols = ["table_name"]
        partition_exprs = {_TABLE_FOLDER: encode_partition_label("table_name")}
    precedence_cols = [name for name in PRECEDENCE_COLUMNS if name in records.columns]
    fields = F.col("fields") if "fields" in records.columns else layouts.fields
    partitioned_df = partition_by_range(
        records, [*group_cols, "row_key", *precedence_cols[:1]], num_files
    ).select(
        *group_cols,
        "row_key",
        layouts.family.alias("family"),
        *precedence_cols,
        fields.alias("fields"),
    )
    partition_cols = [*partition_exprs, _FAMILY_FOLDER, "range_id"]
    # Exploding sorted records yields sorted cells, so the writer's own sort runs in linear time.
    sorted_df = (
        _with_partition_columns(partitioned_df, split_keys, partition_exprs)
        .drop("data_date")
        .sortWithinPartitions(*partition_cols, "row_key")
    )
    return explode_fields(sorted_df, layouts.slots), partition_cols


def list_table_folders(workspace: Workspace, path: str) -> dict[str, str]:
    """Map each table to its partition directory, for cell files written without data dates."""
    labels = {
        entry.name: entry.name.removeprefix(f"{_TABLE_FOLDER}=")
        for entry in workspace.entries(path)
    }
    return {
        decode_partition_label(label): f"{path}/{folder}"
        for folder, label in labels.items()
    }


def list_range_folders(workspace: Workspace, path: str) -> dict[tuple[str, int], str]:
    """Map each ``(family, range_id)`` to its directory. ``path`` is a table or single key range directory."""
    nested_paths = (
        key_range.path
        for family in workspace.entries(path)
        for key_range in workspace.entries(family.path)
    )
    range_paths = [path] if _RANGE_FOLDER.fullmatch(path) else nested_paths
    return {
        (decode_partition_label(match[1]), int(match[2])): match[0]
        for match in map(_RANGE_FOLDER.fullmatch, range_paths)
    }


def _with_partition_columns(
    df: DataFrame, split_keys: Sequence[str] | Catalog, parent_exprs: dict[str, Column]
) -> DataFrame:
    partition_exprs = {
        **parent_exprs,
        _FAMILY_FOLDER: encode_partition_label("family"),
        "range_id": F.col("range_id"),
    }
    return assign_key_ranges(df, split_keys).withColumns(
        {
            name: make_partition_column(expr, "row_key")
            for name, expr in partition_exprs.items()
        }
    )


def _file_sort_order(cells: DataFrame) -> list[str | Column]:
    return [
        "row_key",
        "qualifier",
        *([F.desc("version")] if "version" in cells.columns else []),
    ]


def _write(cells: DataFrame, partition_cols: Sequence[str], path: str) -> None:
    sorted_df = cells.sortWithinPartitions(*partition_cols, *_file_sort_order(cells))
    sorted_df.write.partitionBy(*partition_cols).parquet(path, compression="zstd")
