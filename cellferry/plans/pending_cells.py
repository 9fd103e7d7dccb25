"""Jobs for externally converted cell files that have not been merged yet.

These *pending* cells have a ``file_id`` (their source file) and a ``cell_id`` (their position in it).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellferry.operators.dedup import dedup_last
from cellferry.operators.merge import (
    CELL_KEY_COLUMNS,
    VERSIONED_CELL,
    get_cell_key_columns,
    latest_version_agg,
    with_load_no,
)
from cellferry.runtime import run_in_parallel
from cellferry.settings import Catalog, TargetTable
from cellferry.sinks.cell_files import write_cell_files
from cellferry.sinks.reports import report
from cellferry.sources.cell_files import build_manifest, read_ranged_cells
from cellferry.store import Target
from cellferry.store.rewrites import touched_by, write_retained
from cellferry.workspace import Workspace

REFUSAL_REPORT = "refused_cells"


def merge_pending(
    pending_df: DataFrame,
    target: Target,
    keep_versions: bool = True,
    num_files: int | None = None,
) -> str:
    """Upsert pending cells, publish the merged key ranges as one sorted directory and return its path.

    Among pending rows with the same version, the highest ``cell_id`` wins. Cells of unknown tables
    or column families are rejected and reported. Files in unaffected key ranges are left unchanged.
    If ``keep_versions`` is false, only the latest version of each cell is written. Superseded
    versions then exist only in earlier snapshots, and a rollback cannot restore them.
    """
    full_snapshot = target.snapshot()
    catalog = full_snapshot.catalog
    accepted_df = with_load_no(
        _with_ordinal(pending_df.filter(catalog.refusal.isNull())),
        full_snapshot.next_load_no,
    )
    snapshot, existing_df, untouched = touched_by(accepted_df, target, full_snapshot)
    compacted_tables = [] if keep_versions else [table.name for table in catalog]
    retention = Catalog(map(TargetTable, compacted_tables))

    def write(path: str) -> None:
        run_in_parallel(
            target.spark,
            lambda: write_retained(
                existing_df.unionByName(accepted_df),
                path,
                catalog,
                retention,
                num_files=num_files,
            ),
            lambda: _report_refusals(pending_df, catalog, target.workspace),
        )

    return target.rewrite(
        snapshot,
        write,
        merged=lambda table: table in compacted_tables,
        beside=untouched,
    )


def preview_merge(
    pending_df: DataFrame, existing_df: DataFrame, catalog: Catalog
) -> DataFrame:
    """Return the merge action for each pending cell as a dry run, using a single shuffle.

    The ``action`` is ``refused``, ``insert``, ``stale`` (the target's version is newer), ``same``
    or ``update``.
    """
    combined_df = _with_ordinal(pending_df).withColumn("is_new", F.lit(True))
    combined_df = combined_df.unionByName(
        existing_df.withColumn("is_new", F.lit(False)), allowMissingColumns=True
    )
    comparison_df = combined_df.groupBy(get_cell_key_columns(combined_df)).agg(
        latest_version_agg(combined_df, ~F.col("is_new")).alias("old"),
        latest_version_agg(combined_df, F.col("is_new")).alias("new"),
    )
    merge_action = F.expr("""CASE WHEN old IS NULL THEN 'insert'
                WHEN new.version < old.version THEN 'stale'
                WHEN new.value = old.value THEN 'same'
                ELSE 'update' END""")
    return (
        comparison_df.filter("new IS NOT NULL")
        .withColumn(
            "action",
            F.when(catalog.refusal.isNull(), merge_action).otherwise("refused"),
        )
        .selectExpr(
            *CELL_KEY_COLUMNS,
            "action",
            "old.version AS old_version",
            "old.value AS old_value",
            "new.version AS new_version",
            "new.value AS new_value",
        )
    )


def split_pending(
    pending_df: DataFrame, catalog: Catalog, workspace: Workspace
) -> DataFrame:
    """Split each pending file by column family and key range, and return a manifest of the sorted splits.

    If a file contains duplicates of a cell version, the last row is kept. A large split spans several
    output files. Cells of unknown tables or column families are rejected and reported.
    """
    accepted_df = pending_df.filter(catalog.refusal.isNull())
    deduped_df = dedup_last(
        accepted_df,
        [*get_cell_key_columns(pending_df), "version", "file_id"],
        "cell_id",
    )
    cells = deduped_df.withColumnRenamed("cell_id", "ordinal")
    path, _ = run_in_parallel(
        workspace.spark,
        lambda: workspace.replace(
            "pieces",
            lambda tmp_path: write_cell_files(
                cells, tmp_path, catalog, apart_by=["file_id"]
            ),
        ),
        lambda: _report_refusals(pending_df, catalog, workspace),
    )
    written_df = read_ranged_cells(workspace.spark, path, "file_id bigint")
    return build_manifest(written_df, ["table_name", "file_id", "family", "range_id"])


def _with_ordinal(pending_df: DataFrame) -> DataFrame:
    return pending_df.selectExpr(*VERSIONED_CELL, "cell_id AS ordinal")


def _report_refusals(
    pending_df: DataFrame, catalog: Catalog, workspace: Workspace
) -> str:
    counts = (
        pending_df.groupBy("table_name", "family")
        .count()
        .withColumn("reason", catalog.refusal)
    )
    return report(counts.filter("reason IS NOT NULL"), workspace, REFUSAL_REPORT)
