"""Load the output of native database tools: tab-separated client spools and code-page dumps."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from cellferry.errors import InvalidSettingsError, MissingInputError
from cellferry.functions.codepages import SIMPLIFIED_CHINESE
from cellferry.functions.printing import find_fields
from cellferry.operators.dedup import dedup_last
from cellferry.operators.lines import redelimit
from cellferry.plans.batch_files import write_batches, write_undated
from cellferry.plans.staged_loads import load_batches
from cellferry.runtime import cached, collect_bounded, run_in_parallel, with_small_tasks
from cellferry.settings import Batch, Layouts, LoadSpec
from cellferry.settings.batches import BATCH_KEY_COLUMNS, folder_name
from cellferry.sinks.quarantine import quarantine, quarantine_by_batch
from cellferry.sinks.reports import report
from cellferry.sinks.staging import stage_lines
from cellferry.sources.dumps import parse_dump_records, read_dump
from cellferry.sources.folders import read_folders
from cellferry.sources.spools import (
    SPOOL_DELIMITER,
    arrange_fields,
    bind_by_header,
    get_spool_body_lines,
    classify_spool_headers,
)
from cellferry.store import LedgerEntry, Target
from cellferry.workspace import Workspace

SPOOL_REPORT = "spool_headers"
DAMAGED_RECORDS = "damaged_records"

logger = logging.getLogger(__name__)


def load_spools(
    lines: DataFrame, layouts: Layouts, target: Target
) -> list[LedgerEntry]:
    """Stage spools with their table's delimiter in place of tabs, then load the staged batches.

    Fields are mapped by position, so a spool is accepted only if its header exactly matches the
    configured columns; the ``spool_headers`` report explains each rejection. Escape sequences are
    not decoded, and a delimiter inside a value shifts the following fields.
    :func:`load_spools_by_header` has neither limitation.
    """
    accepted_headers, batches = _validate_spool_headers(lines, layouts, target, "exact")
    redelimited_df = redelimit(
        get_spool_body_lines(lines, accepted_headers),
        SPOOL_DELIMITER,
        layouts.delimiter,
    )
    staged_batches = stage_lines(redelimited_df, layouts, target.workspace, batches)
    return load_batches(staged_batches, layouts, target, headers=False)


def load_spools_by_header(
    lines: DataFrame, layouts: Layouts, target: Target
) -> list[LedgerEntry]:
    """Load spools that may have schema drift, mapping fields to columns by header name.

    Nulls produce no cell and escape sequences are decoded. The ``spool_headers`` report lists each
    spool's reordered, missing and unknown columns. Lines that can't be mapped are quarantined.
    """
    accepted_headers, batches = _validate_spool_headers(
        lines, layouts, target, "exact", "drifted"
    )
    parsed_df = bind_by_header(lines, accepted_headers)
    latest_df = dedup_last(
        parsed_df.filter("reason IS NULL").drop("reason"),
        ["row_key", *BATCH_KEY_COLUMNS],
        "line_id",
    )
    rejected_df = parsed_df.filter("reason IS NOT NULL").drop("places", "row_key")
    entries, _ = run_in_parallel(
        target.spark,
        lambda: write_batches(arrange_fields(latest_df), layouts, target, batches),
        lambda: quarantine_by_batch(
            rejected_df, target.workspace, "unbound_lines", batches
        ),
    )
    return target.publish(entries)


def dump_to_records(
    dump_df: DataFrame,
    spec: LoadSpec,
    workspace: Workspace,
    encoding: str = SIMPLIFIED_CHINESE,
) -> DataFrame:
    """Return the latest valid record per key from a dump with ``record_id`` and ``raw_bytes`` columns.

    Corrupt records are quarantined with their raw bytes and a reason, and never supersede valid ones.
    """
    parsed_df = parse_dump_records(dump_df, len(spec.columns), encoding)
    corrupt_df = parsed_df.filter("reason IS NOT NULL").select(
        "record_id", "raw_bytes", "reason"
    )
    quarantine(corrupt_df, workspace, f"{DAMAGED_RECORDS}/{folder_name(spec.table)}")
    valid_df = parsed_df.filter("reason IS NULL").select(
        "row_key", "record_id", "fields"
    )
    return dedup_last(valid_df, "row_key", "record_id").withColumn(
        "table_name", F.lit(spec.table)
    )


def load_dump(
    dump_df: DataFrame,
    spec: LoadSpec,
    workspace: Workspace,
    encoding: str = SIMPLIFIED_CHINESE,
) -> DataFrame:
    """Convert a code-page dump to sorted UTF-8 cell files, and return their cells.

    A null produces no cell, but a quoted empty string does.
    """
    return write_undated(
        dump_to_records(dump_df, spec, workspace, encoding), spec, workspace
    )


def load_dump_files(
    path: str,
    spec: LoadSpec,
    data_date: str,
    target: Target,
    encoding: str = SIMPLIFIED_CHINESE,
    columns: Sequence[str] | None = None,
) -> LedgerEntry:
    """Load a code-page dump file or directory as one batch.

    ``columns`` lists the dump's fields in order, key first, if they differ from the spec's columns.
    Deduplication keeps the entire valid record with the highest ``order_by`` per key, comparing
    numbers numerically. Ties go to the last record in file order. A null produces no cell, but a
    quoted empty string does. Corrupt and keyless records are quarantined with their raw bytes,
    and never supersede valid ones.

    Raises:
        InvalidArgumentError: The data date is malformed.
        UnknownTableError: The table does not exist in the target.
        UnknownFamilyError: The column family does not exist in the target.
        InvalidSettingsError: The dump lacks a spec or ``order_by`` column, or doesn't start with the key.
        MissingInputError: ``path`` does not exist.
    """
    batch = Batch(spec.table, data_date)
    workspace = target.workspace
    target.snapshot().catalog.require(spec)
    if not path or not workspace.exists(path):
        raise MissingInputError(f"there is no dump at {path!r}")
    columns = list(columns or spec.columns)
    if columns[0].lower() != spec.key.lower():
        raise InvalidSettingsError(
            f"{spec.table}: a dump's first column must be the key"
        )
    parsed_df = read_dump(target.spark, workspace.path(path), len(columns), encoding)
    order_cols = [
        expr
        for field in _field_expressions(columns, spec.order_by)
        for expr in (field.try_cast("decimal(38,12)"), field)
    ]
    is_valid = F.col("reason").isNull()
    # Each corrupt record gets a unique deduplication key, so one pass feeds both the load and the quarantine.
    classified_df = parsed_df.select(
        F.when(is_valid, F.col("row_key")).alias("row_key"),
        F.when(~is_valid, F.struct("record_id", "raw_bytes", "reason")).alias(
            "damaged"
        ),
        F.struct(*order_cols, "record_id").alias("rank"),
        F.array(*_field_expressions(columns, spec.columns)).alias("fields"),
    )
    with cached(
        dedup_last(
            with_small_tasks(classified_df), ["row_key", "damaged"], "rank"
        ).drop("rank")
    ) as latest_df:
        # The quarantine write populates the cache. If run in parallel, both jobs would try to populate it.
        quarantine(
            latest_df.filter("damaged IS NOT NULL").select("damaged.*"),
            workspace,
            DAMAGED_RECORDS,
            batch,
        )
        records = latest_df.filter("damaged IS NULL").withColumns(batch.as_columns())
        entries = write_batches(records, Layouts([spec]), target, [batch])
    return target.publish(entries)[0]


def _field_expressions(columns: Sequence[str], names: Sequence[str]) -> list[Column]:
    """Return expressions that extract the named dump columns from the ``fields`` array."""
    schema = StructType([StructField(column, StringType()) for column in columns])
    return [
        F.get("fields", columns.index(field.name))
        for field in find_fields(schema, names)
    ]


def _validate_spool_headers(
    lines: DataFrame, layouts: Layouts, target: Target, *statuses: str
) -> tuple[DataFrame, list[Batch]]:
    """Write a report of all spool headers, and return the headers and batches matching one of ``statuses``."""
    classified_df = classify_spool_headers(lines, layouts).withColumn(
        "accepted", F.col("status").isin(*statuses)
    )
    report_path = report(classified_df, target.workspace, SPOOL_REPORT)
    headers = read_folders(target.spark, classified_df.schema, [report_path])
    catalog, batches = target.snapshot().catalog, []
    for table, data_date, is_accepted, spool_count in collect_bounded(
        headers.groupBy(*BATCH_KEY_COLUMNS, "accepted").count(), "batches"
    ):
        if is_accepted:
            catalog.require(layouts[table])
            batches.append(Batch(table, data_date))
        else:
            logger.warning(
                "%s/%s: refused %d spool(s); see %s",
                table,
                data_date,
                spool_count,
                report_path,
            )
    return headers.filter("accepted"), batches
