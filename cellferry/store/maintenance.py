"""Target maintenance: compaction, split key changes and load rollback."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellferry.errors import OutputValidationError
from cellferry.operators.merge import CELL_KEY_COLUMNS
from cellferry.runtime import with_small_tasks, small_task_session
from cellferry.settings import Catalog
from cellferry.settings.batches import data_date_version
from cellferry.sources.cell_files import read_ranged_cells
from cellferry.store.history import compute_rollback_effects
from cellferry.store.rewrites import write_retained
from cellferry.store.target import SCAN_BYTES, Target


def compact(
    target: Target, now: int, table: str | None = None, num_files: int | None = None
) -> str:
    """Compact all parts, or those that may contain ``table``, into one folder of retained versions.

    Returns the new folder's path. Readers switch to it atomically, and loads can run concurrently.
    """
    snapshot = target.snapshot().narrowed_to(table)
    catalog = snapshot.catalog
    cells = target.stored(snapshot=snapshot)
    single_version_tables = {
        target_table.name for target_table in catalog if target_table.max_versions == 1
    }
    write_fn = partial(
        write_retained,
        cells,
        ranges=catalog,
        retention=catalog,
        now=now,
        num_files=num_files,
    )
    return target.rewrite(
        snapshot, write_fn, merged=lambda name: name in single_version_tables
    )


def apply_split_plan(
    target: Target, plan: Mapping[str, Sequence[str]], num_files: int | None = None
) -> str:
    """Apply new split keys and rewrite all distinct versions of the affected tables into the new key ranges.

    Files and split keys are committed atomically, after the files pass validation. Returns the new folder's path.

    Raises:
        UnknownTable: A table in the plan doesn't exist in the target.
        BadSettings: Split keys are empty or not strictly ascending.
        OutputValidationError: A cell was lost, changed or written to the wrong range. Nothing is committed.
    """
    snapshot = target.snapshot().narrowed_to(plan)
    altered_tables = [
        replace(snapshot.catalog[table], split_keys=split_keys)
        for table, split_keys in plan.items()
    ]
    catalog = Catalog([*snapshot.tables, *altered_tables])
    cells = target.stored(snapshot=snapshot)

    def write_and_validate(path: str) -> None:
        write_retained(cells, path, catalog, num_files=num_files)
        written_df = read_ranged_cells(
            small_task_session(target.spark, SCAN_BYTES), path
        )
        if mismatch_count := with_small_tasks(
            _find_mismatched_versions(cells, written_df, catalog)
        ).count():
            raise OutputValidationError(
                f"{mismatch_count} cell version(s) were lost, changed or written to the wrong key range"
            )

    return target.rewrite(snapshot, write_and_validate, altered=altered_tables)


def roll_back(target: Target, data_date: str) -> DataFrame:
    """Roll back a data date in all tables and return the result of :func:`compute_rollback_effects`."""
    version = data_date_version(data_date)
    previous_snapshot = target.snapshot(target.withdraw(version).number - 1)
    return compute_rollback_effects(target.stored(snapshot=previous_snapshot), version)


def _find_mismatched_versions(
    source_df: DataFrame, written_df: DataFrame, catalog: Catalog
) -> DataFrame:
    """Return versions not written exactly once with the expected range and value. Only hashes are shuffled."""
    version_hash = F.xxhash64(*CELL_KEY_COLUMNS, "version").alias("version")
    value_hash = F.xxhash64("value")
    in_range_hash = F.when(F.col("range_id") == catalog.range_id, value_hash)
    old_df = source_df.select(version_hash, value_hash.alias("old"))
    new_df = written_df.select(version_hash, in_range_hash.alias("new"), "range_id")
    # A version written by multiple loads has multiple source values, only one of which is retained.
    is_valid = F.expr(
        "count(range_id) = 1 AND max(new) BETWEEN min(old) AND max(old) AS sound"
    )
    return (
        old_df.unionByName(new_df, allowMissingColumns=True)
        .groupBy("version")
        .agg(is_valid)
        .filter("sound IS NOT TRUE")
    )
