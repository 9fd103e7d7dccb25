"""Load jobs for delimited text: strict single-batch loads, backfills, reruns and resumed loads."""

from __future__ import annotations

import logging
from collections.abc import Iterable
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellferry.errors import InvalidLinesError, UnknownFamilyError, UnknownTableError
from cellferry.operators.lines import get_latest_lines
from cellferry.plans.batch_files import write_batches
from cellferry.runtime import cached, collect_bounded, run_in_parallel, with_small_tasks
from cellferry.settings import Batch, Catalog, Layouts, LoadSpec
from cellferry.settings.batches import BATCH_KEY_COLUMNS, in_batches
from cellferry.sinks.cell_files import estimate_num_files
from cellferry.sinks.quarantine import quarantine_by_batch, quarantine_folder
from cellferry.sinks.reports import report
from cellferry.sinks.staging import stage_lines
from cellferry.sources.staging import scan_batches, scan_lines
from cellferry.store import LedgerEntry, Target
from cellferry.workspace import Workspace

BAD_LINES = "bad_lines"

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class ConversionResult:
    """The result of :func:`convert_lines`.

    Attributes:
        entries: Ledger entries for the batches that are ready to publish, sorted by table and date.
        rejected: The number of lines quarantined after deduplication, for each batch that has any.
    """

    entries: list[LedgerEntry]
    rejected: dict[Batch, int]


def convert_lines(
    lines: DataFrame,
    layouts: Layouts,
    target: Target,
    strict: bool = False,
    headers: bool = True,
    expected: Iterable[Batch] = (),
) -> ConversionResult:
    """Write cell files for every batch in ``lines`` in a single pass, without publishing them.

    Args:
        lines: Input lines for any number of batches. Tables without settings are skipped.
        layouts: The per-table load settings.
        target: Provides the workspace and the key ranges.
        strict: Whether to reject the whole batch if the latest line for any key is invalid. The
            line is quarantined in either case.
        headers: Whether to drop lines that equal the joined column names.
        expected: Batches to write even if they have no lines, in which case they are empty.
    """
    with cached(
        get_latest_lines(with_small_tasks(lines), layouts, headers)
    ) as latest_lines:
        batch_counts = latest_lines.groupBy(*BATCH_KEY_COLUMNS).agg(
            F.expr("count_if(reason IS NULL)"), F.expr("count_if(reason != 'header')")
        )
        key_counts = dict.fromkeys(expected, 0)
        rejected_counts = {}
        for table, data_date, valid_count, invalid_count in collect_bounded(
            batch_counts, "batches"
        ):
            key_counts[Batch(table, data_date)] = valid_count
            if invalid_count:
                rejected_counts[Batch(table, data_date)] = invalid_count
        accepted = [
            batch for batch in key_counts if not (strict and batch in rejected_counts)
        ]
        cell_counts = {
            batch: key_counts[batch] * len(layouts[batch.table].qualifiers)
            for batch in accepted
        }
        # Records are distributed evenly across tasks, so size the task count for the widest table.
        max_qualifiers = max(
            (
                len(layouts[batch.table].qualifiers)
                for batch in accepted
                if key_counts[batch]
            ),
            default=0,
        )
        num_files = estimate_num_files(
            target.spark, max_qualifiers * sum(key_counts[batch] for batch in accepted)
        )
        records = latest_lines.filter(F.col("reason").isNull() & in_batches(accepted))
        invalid_lines = (
            latest_lines.filter("reason != 'header'") if rejected_counts else None
        )
        entries, _ = run_in_parallel(
            target.spark,
            lambda: (
                write_batches(records, layouts, target, accepted, num_files)
                if accepted
                else []
            ),
            lambda: quarantine_by_batch(
                invalid_lines, target.workspace, BAD_LINES, key_counts
            ),
        )
    entries_with_counts = [
        replace(entry, keys=key_counts[entry.batch], cells=cell_counts[entry.batch])
        for entry in entries
    ]
    return ConversionResult(entries_with_counts, rejected_counts)


def convert_staged(
    spec: LoadSpec, data_date: str, target: Target, headers: bool = True
) -> LedgerEntry:
    """Convert one staged batch to cell files like :func:`load_staged`, without publishing it."""
    batch = Batch(spec.table, data_date)
    target.snapshot().catalog.require(spec)
    lines = scan_lines(target.workspace, spec.input_path, spec.table, data_date)
    conversion = convert_lines(
        lines, Layouts([spec]), target, strict=True, headers=headers, expected=[batch]
    )
    if conversion.rejected:
        folder = target.workspace.current(quarantine_folder(BAD_LINES, batch))
        raise InvalidLinesError(
            f"{batch} was not loaded: {conversion.rejected[batch]} bad line(s), kept in {folder}"
        )
    return conversion.entries[0]


def load_staged(
    spec: LoadSpec, data_date: str, target: Target, headers: bool = True
) -> LedgerEntry:
    """Load one staged batch: keep the latest line per key, write sorted cell files and upsert them.

    The staged files are not modified. Extra fields are ignored.

    Raises:
        InvalidArgumentError: The data date is malformed.
        UnknownTableError: The table does not exist in the target.
        UnknownFamilyError: The column family does not exist in the target.
        MissingInputError: Nothing is staged for the batch.
        InvalidLinesError: A deduplicated line has an empty key or too few fields. Nothing is loaded.
    """
    return target.publish([convert_staged(spec, data_date, target, headers)])[0]


def stage_uploads(
    lines: DataFrame,
    layouts: Layouts,
    workspace: Workspace,
    batches: Iterable[Batch] | None = None,
) -> list[Batch]:
    """Overwrite the staged text of each uploaded batch, dropping headers, and return the batches.

    A header-only upload produces an empty batch. If ``batches`` is given, only those batches are
    staged, and any that have no lines are truncated.
    """
    batches = (
        Batch.found_in(lines.filter(layouts.configured))
        if batches is None
        else list(batches)
    )
    return list(
        stage_lines(
            lines.filter(in_batches(batches) & ~layouts.is_header),
            layouts,
            workspace,
            batches,
        )
    )


def stage_and_load(
    lines: DataFrame,
    layouts: Layouts,
    target: Target,
    batches: Iterable[Batch] | None = None,
) -> list[LedgerEntry]:
    """Stage uploaded batches and load them from the staged files, quarantining invalid lines.

    Rerunning a previously loaded batch overwrites its staging and output directories. Its cells
    take precedence over those of the earlier run, but not over those of newer dates. Cells written
    only by the earlier run remain in the target.
    """
    staged_batches = stage_uploads(lines, layouts, target.workspace, batches)
    return load_batches(staged_batches, layouts, target)


def load_batches(
    batches: Iterable[Batch], layouts: Layouts, target: Target, headers: bool = True
) -> list[LedgerEntry]:
    """Load staged batches in a single pass and publish them together, quarantining invalid lines."""
    batches = list(batches)
    catalog = target.snapshot().catalog
    for batch in batches:
        catalog.require(layouts[batch.table])
    lines = scan_batches(target.workspace, layouts, batches)
    return target.publish(
        convert_lines(lines, layouts, target, headers=headers, expected=batches).entries
    )


def load_batches_strictly(
    batches: Iterable[Batch], layouts: Layouts, target: Target
) -> ConversionResult:
    """Like :func:`load_batches`, but reject any batch that has invalid lines after deduplication.

    The other batches are published and returned in ``entries``; failed ones are listed in ``rejected``.
    """
    batches = list(batches)
    catalog = target.snapshot().catalog
    for batch in batches:
        catalog.require(layouts[batch.table])
    lines = scan_batches(target.workspace, layouts, batches)
    conversion = convert_lines(lines, layouts, target, strict=True, expected=batches)
    return replace(conversion, entries=target.publish(conversion.entries))


def skip_reason(layouts: Layouts, catalog: Catalog) -> Column:
    """Return why a row's table is skipped (``no_settings``, ``unknown_table``, ``unknown_family``), or null."""
    return (
        F.when(~layouts.configured, "no_settings")
        .when(~catalog.listed, UnknownTableError.status)
        .when(~layouts.setting(catalog.accepts, "boolean"), UnknownFamilyError.status)
    )


def backfill(lines: DataFrame, layouts: Layouts, target: Target) -> list[LedgerEntry]:
    """Load every batch of every table that the target accepts, and publish them together.

    Cell versions are derived from the data dates, so batch order does not matter. Invalid lines
    are quarantined and skipped tables are reported.
    """
    catalog = target.snapshot().catalog
    skipped_lines = lines.withColumn("reason", skip_reason(layouts, catalog)).filter(
        "reason IS NOT NULL"
    )
    conversion, _ = run_in_parallel(
        target.spark,
        lambda: convert_lines(lines, Layouts(filter(catalog.accepts, layouts)), target),
        lambda: report(
            skipped_lines.groupBy("table_name", "reason").count(),
            target.workspace,
            "skipped_tables",
        ),
    )
    return target.publish(conversion.entries)


def convert_pending(
    lines: DataFrame, spec: LoadSpec, target: Target
) -> list[LedgerEntry]:
    """Write cell files for a table's batches not yet in the ledger and return their entries, oldest first."""
    snapshot = target.snapshot()
    snapshot.catalog.require(spec)
    committed_dates = sorted(
        {entry.data_date for entry in snapshot.ledger if entry.table == spec.table}
    )
    if committed_dates:
        logger.info(
            "%s: skipping the committed batches %s",
            spec.table,
            ", ".join(committed_dates),
        )
    return convert_lines(
        lines.filter(~F.col("data_date").isin(committed_dates)), Layouts([spec]), target
    ).entries


def resume(lines: DataFrame, spec: LoadSpec, target: Target) -> list[LedgerEntry]:
    """Load a table's uncommitted batches, publishing them one at a time by ascending date.

    Each batch is committed atomically with its ledger entry, so the job is safe to retry after an
    interruption at any point. Files that were written but not published are overwritten.
    """
    return [
        target.publish([entry])[0] for entry in convert_pending(lines, spec, target)
    ]
