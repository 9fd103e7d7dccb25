"""The final two steps of every load: writing a batch's cell files and publishing them to the target."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellferry.functions.dates import data_date_to_version
from cellferry.operators.merge import with_load_no
from cellferry.settings import Batch, Layouts, LoadSpec
from cellferry.settings.batches import folder_name
from cellferry.sinks.cell_files import write_cell_files, write_record_files
from cellferry.sources.cell_files import read_cell_files, read_ranged_cells
from cellferry.store import LedgerEntry, Target
from cellferry.workspace import Workspace


def write_batches(
    records: DataFrame,
    layouts: Layouts,
    target: Target,
    expected_batches: Iterable[Batch] = (),
    num_files: int | None = None,
) -> list[LedgerEntry]:
    """Overwrite the dated output directory of every batch in ``records``, in one job, without publishing.

    Cells are versioned by data date and partitioned by the target's split keys. Any of the
    ``expected_batches`` that have no records are overwritten with empty output.
    """
    snapshot = target.snapshot()
    load_no = snapshot.next_load_no
    versioned_df = with_load_no(records, load_no).withColumn(
        "version", data_date_to_version(F.col("data_date"))
    )

    def get_output_template(table: str) -> str:
        layouts[table].check_folders()
        return layouts[table].output_path

    def write(path: str) -> None:
        write_record_files(versioned_df, layouts, path, snapshot.catalog, num_files)

    paths = target.workspace.replace_batches(
        get_output_template, write, expected_batches
    )
    return [
        LedgerEntry(batch.table, batch.data_date, path, load_no)
        for batch, path in paths.items()
    ]


def write_undated(
    records: DataFrame,
    spec: LoadSpec,
    workspace: Workspace,
    split_keys: Sequence[str] = (),
    num_files: int | None = None,
) -> DataFrame:
    """Overwrite ``undated/<table>`` with the records' sorted cells and return the written cells."""
    path = workspace.replace(
        f"undated/{folder_name(spec.table)}",
        lambda tmp_path: write_record_files(
            records, Layouts([spec]), tmp_path, split_keys, num_files
        ),
    )
    return read_cell_files(workspace.spark, path)


def publish_converted_batch(
    entry: LedgerEntry, spec: LoadSpec, target: Target
) -> LedgerEntry:
    """Publish previously converted files to a target that may have changed since the conversion.

    The column family and key ranges are revalidated against the current catalog. Files that still
    match are published unchanged. If a key now belongs to another range, the batch is rewritten first.
    """
    snapshot = target.snapshot()
    catalog = snapshot.catalog
    catalog.require(spec)
    cells = read_ranged_cells(target.spark, entry.path)
    if not cells.filter(F.col("range_id") != catalog.range_id).isEmpty():
        load_no = snapshot.next_load_no
        updated_cells = with_load_no(cells.drop("range_id"), load_no)
        path = target.workspace.replace(
            entry.batch.folder(spec.output_path),
            lambda tmp_path: write_cell_files(updated_cells, tmp_path, catalog),
        )
        entry = replace(entry, path=path, load_no=load_no)
    return target.publish([entry])[0]
