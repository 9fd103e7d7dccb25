"""Cell version resolution and upsert semantics for wide-column tables.

The highest ``version`` takes precedence. When present, ``load_no`` and then ``ordinal`` break ties,
so later loads override earlier ones and, within a load, later rows override earlier ones.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellferry.operators.dedup import dedup_last
from cellferry.operators.skew import (
    MAX_BUSY_KEYS,
    ROWS_PER_SALT,
    busy_keys,
    with_salt_count,
)
from cellferry.runtime import (
    with_shuffle_partitions,
    bind_to_session,
    materialize,
    estimate_partitions,
    estimate_partitions_if_large,
)

ROW_COLUMNS = ("table_name", "row_key", "family")
CELL_KEY_COLUMNS = (*ROW_COLUMNS, "qualifier")
VERSIONED_CELL = (*CELL_KEY_COLUMNS, "version", "value")
PRECEDENCE_COLUMNS = ("version", "load_no", "ordinal")

# The bitmap of overlapping rows has at most 2 ** 20 words of 64 bits.
BITMAP_WORD_BITS = 20

# Target bytes of cell files per task when ranking versions.
RANKED_BYTES = 4 << 20

_CELLS_PER_SAMPLED_CELL = 16


def get_cell_key_columns(cells: DataFrame) -> list[str]:
    """Return the columns that identify a cell. The row key is first because it decides most sort comparisons."""
    return [
        "row_key",
        "qualifier",
        *(name for name in ("family", "table_name") if name in cells.columns),
    ]


def get_precedence_columns(cells: DataFrame) -> list[str]:
    """Return the columns of ``cells`` that determine version precedence."""
    return [name for name in PRECEDENCE_COLUMNS if name in cells.columns]


def with_load_no(df: DataFrame, load_no: int) -> DataFrame:
    """Add a ``load_no`` column identifying the load that wrote the cells or records."""
    return df.withColumn("load_no", F.lit(load_no).cast("long"))


def latest_version_agg(cells: DataFrame, condition: Column | None = None) -> Column:
    """Build an aggregate that selects the latest ``version`` and ``value`` among rows matching ``condition``."""
    version_struct = F.expr(
        f"struct({', '.join(get_precedence_columns(cells))}, value)"
    )
    return F.max(
        version_struct if condition is None else F.when(condition, version_struct)
    )


def current_cells(cells: DataFrame) -> DataFrame:
    """Return the latest version of each cell. Large files get more partitions, regardless of the session setting."""
    return _dedup_cells(cells, estimate_partitions(cells, RANKED_BYTES))


def current_cells_from_files(merged: DataFrame, other_cells: DataFrame) -> DataFrame:
    """Compute :func:`current_cells` over two DataFrames. Cells must be unique within each ``file`` of ``merged``.

    A key-only scan finds rows that overlap across files or inputs and flags them in a fixed-size bitmap
    that is safe to broadcast. Only flagged rows of ``merged`` are shuffled. False positives are
    shuffled too, which doesn't affect the result.

    For large files the scan runs eagerly with its own partition count and also detects hot keys. All
    other rows are then sorted only after the shuffle.
    """
    row_hash = F.xxhash64(*ROW_COLUMNS)
    all_cells = merged.unionByName(other_cells.withColumn("file", F.lit(0)))
    num_partitions = estimate_partitions_if_large(all_cells, RANKED_BYTES)
    has_overlap = (F.min("file") < F.max("file")).alias("contested")
    if num_partitions:
        counts_df = (
            all_cells.groupBy(*ROW_COLUMNS)
            .agg(has_overlap, F.count("*").alias("cells"))
            .withColumn("row", row_hash)
        )
        overlapping_or_hot_df = materialize(
            with_shuffle_partitions(
                counts_df.filter(f"contested OR cells > {ROWS_PER_SALT}"),
                num_partitions,
            )
        )
        row_stats_df = bind_to_session(overlapping_or_hot_df, merged.sparkSession)
        deduplicate = partial(
            _dedup_cells_by_row, busy_row_keys=_find_hot_row_keys(overlapping_or_hot_df)
        )
    else:
        row_stats_df = all_cells.groupBy(row_hash.alias("row")).agg(has_overlap)
        deduplicate = _dedup_cells
    overlapping_df = row_stats_df.filter("contested").withColumn(
        "_word", F.shiftrightunsigned("row", 64 - BITMAP_WORD_BITS)
    )
    partitioned_df = (
        overlapping_df.repartition(num_partitions, "_word")
        if num_partitions
        else overlapping_df
    )
    bitmap_df = partitioned_df.groupBy("_word").agg(
        F.expr("bit_or(shiftleft(1L, int(row & 63))) AS _marks")
    )
    indexed_cells = merged.withColumn(
        "_word", F.shiftrightunsigned(row_hash, 64 - BITMAP_WORD_BITS)
    )
    joined_df = indexed_cells.join(F.broadcast(bitmap_df), "_word", "left")
    is_flagged = F.bit_get("_marks", row_hash.bitwiseAND(63).cast("int")).eqNullSafe(1)
    flagged_cells, unique_cells = (
        joined_df.filter(predicate).select(other_cells.columns)
        for predicate in (is_flagged, ~is_flagged)
    )
    return deduplicate(other_cells.union(flagged_cells), num_partitions).union(
        unique_cells
    )


def dedup_versions(cells: DataFrame) -> DataFrame:
    """Deduplicate to one row per cell and version."""
    return dedup_last(
        cells,
        [*get_cell_key_columns(cells), "version"],
        [*get_precedence_columns(cells)[1:], "value"],
    )


def bulk_merge(
    target_cells: DataFrame,
    batch_cells: DataFrame,
    families: Sequence[str] | None = None,
    keep_versions: bool = False,
) -> DataFrame:
    """Upsert a batch of cells into a target in a single shuffle.

    The highest version wins and the batch wins ties, so backfills never overwrite newer data but
    corrected reruns take effect. Target cells absent from the batch are preserved. If ``families`` is
    given, a batch cell in any other family raises an error. ``keep_versions`` retains superseded versions.
    """
    if families is not None:
        unknown_family_error = F.raise_error(
            F.concat(F.lit("the target has no family "), "family")
        )
        batch_cells = batch_cells.filter(
            F.when(F.col("family").isin(list(families)), True).otherwise(
                unknown_family_error
            )
        )
    all_cells = target_cells.withColumn("_is_batch", F.lit(False)).unionByName(
        batch_cells.withColumn("_is_batch", F.lit(True)), allowMissingColumns=True
    )
    version, *tie_breakers = get_precedence_columns(all_cells)
    key_columns = (
        [*get_cell_key_columns(all_cells), version]
        if keep_versions
        else get_cell_key_columns(all_cells)
    )
    return dedup_last(
        all_cells, key_columns, [version, "_is_batch", *tie_breakers]
    ).drop("_is_batch")


def _dedup_cells(cells: DataFrame, num_partitions: int | None) -> DataFrame:
    key_columns = get_cell_key_columns(cells)
    order_by = get_precedence_columns(cells)
    if num_partitions:
        # Spark does no map-side reduction before an explicit repartition, so deduplicate hot keys separately.
        hot_cells, regular_cells = _split_by_skew(cells)
        cells = regular_cells.unionByName(
            dedup_last(hot_cells, key_columns, order_by)
        ).repartition(num_partitions, *key_columns)
    return dedup_last(cells, key_columns, order_by)


def _split_by_skew(cells: DataFrame) -> list[DataFrame]:
    """Split cells into those with hot row keys and the rest. Hot keys are found by sampling; no cell is dropped."""
    sample_df = cells.filter(
        F.xxhash64(*get_cell_key_columns(cells), *get_precedence_columns(cells))
        % _CELLS_PER_SAMPLED_CELL
        == 0
    )
    hot_keys = busy_keys(
        sample_df, ["row_key"], ROWS_PER_SALT // _CELLS_PER_SAMPLED_CELL
    )
    cells_with_salt_count = with_salt_count(cells, ["row_key"], hot_keys)
    return [
        cells_with_salt_count.filter(predicate).drop("_salts")
        for predicate in ("_salts > 1", "_salts = 1")
    ]


def _find_hot_row_keys(counted: DataFrame) -> list[str | None]:
    """Return the row keys with the most ``cells``.

    As with :func:`busy_keys`, the list is bounded and affects only performance.
    """
    hot_rows = (
        counted.filter(f"cells > {ROWS_PER_SALT}")
        .orderBy(F.desc("cells"), "row")
        .limit(MAX_BUSY_KEYS)
    )
    return [row.row_key for row in hot_rows.collect()]


def _dedup_cells_by_row(
    cells: DataFrame, num_partitions: int, busy_row_keys: list[str | None]
) -> DataFrame:
    """Deduplicate like :func:`_dedup_cells` when hot keys are known, so each remaining row fits in one task.

    A row's cells are shuffled to the same partition, so its key compresses equally well at any partition
    count. The hot-key filter is pushed down to the scan, which skips non-matching data in sorted files.
    """
    key_columns = get_cell_key_columns(cells)
    order_by = get_precedence_columns(cells)
    is_hot = F.col("row_key").isin(
        [row_key for row_key in busy_row_keys if row_key is not None]
    )
    if None in busy_row_keys:
        is_hot |= F.isnull("row_key")
    regular_cells = cells.filter(~is_hot.eqNullSafe(True)).repartition(
        num_partitions, *ROW_COLUMNS
    )
    return dedup_last(regular_cells, key_columns, order_by).union(
        dedup_last(cells.filter(is_hot), key_columns, order_by)
    )
