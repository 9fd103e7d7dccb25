"""Load jobs that read a typed source table, which may be any DataFrame or a JDBC extract."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame

from cellferry.errors import InvalidSettingsError
from cellferry.functions.dates import as_data_date, next_day
from cellferry.functions.text import NULL_MARKER
from cellferry.operators.rows import date_window, has_key, get_latest_records
from cellferry.plans.batch_files import write_batches
from cellferry.plans.staged_loads import load_staged
from cellferry.runtime import run_in_parallel
from cellferry.settings import Batch, Layouts, LoadSpec
from cellferry.settings.batches import folder_name
from cellferry.sinks.quarantine import quarantine
from cellferry.sinks.staging import replace_batch, stage_records
from cellferry.sources.jdbc import Slices, jdbc_extract
from cellferry.store import LedgerEntry, Target
from cellferry.workspace import Workspace

EXTRACT_TEMPLATE = "extracts/{table}/{date}"


def land_extract(
    spec: LoadSpec,
    data_date: str,
    workspace: Workspace,
    url: str,
    slices: Slices | None = None,
    **options: str,
) -> DataFrame:
    """Run the table's export statement over JDBC and save the result as a dated Parquet batch.

    This reads the database only once, so downstream steps and retried tasks all see the same rows.
    """
    if spec.statement is None:
        raise InvalidSettingsError(f"{spec.table}: there is no export statement")
    extract_df = jdbc_extract(
        workspace.spark, url, spec.statement, slices, spec.window(data_date), **options
    )
    if spec.by_position:
        extract_df = extract_df.toDF(*spec.columns)
    path = replace_batch(
        extract_df, workspace, EXTRACT_TEMPLATE, spec.table, data_date, "parquet"
    )
    return workspace.spark.read.parquet(path)


def load_rows(
    source: DataFrame, spec: LoadSpec, data_date: str, target: Target
) -> LedgerEntry:
    """Load all of ``source`` as one batch, upserting the latest row per key as sorted cell files.

    A null produces no cell, so any existing value is preserved. Rows without a key are quarantined.
    Rerunning a date overwrites its output directory, and the new cells supersede the old ones.
    """
    batch = Batch(spec.table, data_date)
    target.snapshot().catalog.require(spec)
    records = get_latest_records(source, spec).withColumns(batch.as_columns())
    entries, _ = run_in_parallel(
        target.spark,
        lambda: write_batches(records, Layouts([spec]), target, [batch]),
        lambda: _quarantine_keyless_rows(source, spec, batch, target.workspace),
    )
    return target.publish(entries)[0]


def export_and_load(
    source: DataFrame, spec: LoadSpec, data_date: str, target: Target
) -> LedgerEntry:
    """Run an incremental load by applying :func:`load_rows` to the window ending on ``data_date``.

    Without a ``time_column``, the source is assumed to be already filtered to the window.
    """
    return load_rows(
        _filter_to_window(source, spec, data_date), spec, data_date, target
    )


def export_stage_and_load(
    source: DataFrame,
    spec: LoadSpec,
    data_date: str,
    target: Target,
    null_value: str = NULL_MARKER,
) -> LedgerEntry:
    """Run an incremental load by staging the window's latest rows as text, then loading the staged files.

    Text can't represent null, so ``null_value`` is loaded as a regular value and overwrites older ones.
    Rows containing the delimiter or a line break are quarantined rather than loaded with misaligned fields.
    """
    batch = Batch(spec.table, data_date)
    target.snapshot().catalog.require(spec)
    filtered_df = _filter_to_window(source, spec, data_date)
    records = get_latest_records(filtered_df, spec).withColumns(batch.as_columns())
    run_in_parallel(
        target.spark,
        lambda: stage_records(
            records, Layouts([spec]), target.workspace, null_value, [batch]
        ),
        lambda: _quarantine_keyless_rows(filtered_df, spec, batch, target.workspace),
    )
    return load_staged(replace(spec, unique_key=True), data_date, target, headers=False)


def load_daily_batches(
    source: DataFrame, spec: LoadSpec, target: Target, data_date: str | None = None
) -> list[LedgerEntry]:
    """Backfill the source's history as gap-free daily batches, or rerun only ``data_date``.

    Each row belongs to the batch dated the day after its timestamp. Regardless of the number of
    days, the source is shuffled in one job and all batches are published together.
    """
    data_date_col = as_data_date(next_day(spec.time))
    if data_date is not None:
        return [
            export_and_load(
                source,
                replace(spec, months=None, days=1, closed="left"),
                data_date,
                target,
            )
        ]
    target.snapshot().catalog.require(spec)
    records = get_latest_records(source, spec, data_date=data_date_col)
    entries, _ = run_in_parallel(
        target.spark,
        lambda: write_batches(records, Layouts([spec]), target),
        lambda: quarantine_unbatchable_rows(
            source, spec, data_date_col, target.workspace
        ),
    )
    return target.publish(entries)


def quarantine_unbatchable_rows(
    source: DataFrame, spec: LoadSpec, data_date: Column, workspace: Workspace
) -> str:
    """Quarantine rows that can't be assigned to a batch because they lack a key or a data date."""
    unbatchable_df = source.filter(data_date.isNull() | ~has_key(source, spec))
    return quarantine(
        unbatchable_df, workspace, f"unplaced_rows/{folder_name(spec.table)}"
    )


def _quarantine_keyless_rows(
    df: DataFrame, spec: LoadSpec, batch: Batch, workspace: Workspace
) -> str:
    return quarantine(df.filter(~has_key(df, spec)), workspace, "keyless_rows", batch)


def _filter_to_window(source: DataFrame, spec: LoadSpec, data_date: str) -> DataFrame:
    if spec.time_column is None:
        return source
    return date_window(
        source, spec.time_column, data_date, spec.months, spec.days, spec.closed
    )
