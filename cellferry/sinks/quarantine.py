"""Write rejected rows to quarantine folders so that they are never silently dropped."""

from __future__ import annotations

import logging
from collections.abc import Iterable

from pyspark.sql import DataFrame

from cellferry.settings import Batch
from cellferry.workspace import BATCH_FOLDER, Workspace, make_batch_partition_column

_QUARANTINE_WARNING = "rows were set aside; see %s"

logger = logging.getLogger(__name__)


def quarantine_folder(category: str, batch: Batch | None = None) -> str:
    """Return the quarantine folder for a category of rejected rows, optionally scoped to one batch."""
    return (
        batch.folder(_folder_template(category)) if batch else f"quarantine/{category}"
    )


def quarantine(
    rejected_df: DataFrame,
    workspace: Workspace,
    category: str,
    batch: Batch | None = None,
) -> str:
    """Overwrite a quarantine folder with ``rejected_df`` as Parquet and return the output path."""
    path = workspace.replace(
        quarantine_folder(category, batch), rejected_df.write.parquet
    )
    if workspace.has_rows(path):
        logger.warning(_QUARANTINE_WARNING, path)
    return path


def quarantine_by_batch(
    rejected_df: DataFrame | None,
    workspace: Workspace,
    category: str,
    rerun_batches: Iterable[Batch] = (),
) -> dict[Batch, str]:
    """Quarantine rows, partitioned by ``table_name`` and ``data_date``. Pass None if there are no rows.

    Existing quarantine output for ``rerun_batches`` is cleared even if they have no rejected rows in this run.
    """
    stale_batches = {
        batch
        for batch in rerun_batches
        if workspace.exists(quarantine_folder(category, batch))
    }

    def write(path: str) -> None:
        if rejected_df is not None:
            rejected_df.withColumn(
                BATCH_FOLDER, make_batch_partition_column("data_date")
            ).write.partitionBy(BATCH_FOLDER).parquet(path)

    paths = workspace.replace_batches(
        lambda table: _folder_template(category), write, stale_batches
    )
    if any(workspace.entries(path) for path in paths.values()):
        logger.warning(_QUARANTINE_WARNING, workspace.path(quarantine_folder(category)))
    return paths


def _folder_template(category: str) -> str:
    return f"quarantine/{category}/{{table}}/{{date}}"
