"""Export jobs that write text files or auxiliary tables instead of loading the target."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cellferry.errors import InvalidSettingsError
from cellferry.functions.dates import as_data_date, month_start, next_month
from cellferry.functions.literals import quote_identifier
from cellferry.operators.dedup import dedup_last
from cellferry.operators.lines import get_keyed_lines
from cellferry.operators.ordering import sort_by_row_key
from cellferry.operators.rows import get_latest_records
from cellferry.operators.skew import broadcast_if_small
from cellferry.plans.source_loads import quarantine_unbatchable_rows
from cellferry.runtime import cached, run_in_parallel
from cellferry.settings import Batch, Layouts, LoadSpec
from cellferry.settings.batches import folder_name
from cellferry.sinks.quarantine import quarantine
from cellferry.sinks.staging import stage_records
from cellferry.sources.folders import read_folders
from cellferry.store.reads import read_current_records, read_typed_rows
from cellferry.workspace import Workspace, make_partition_column, encode_partition_label

UNDATED = "undated"


def stage_monthly_batches(
    source: DataFrame, spec: LoadSpec, workspace: Workspace
) -> list[Batch]:
    """Stage the source's history as monthly batches, each dated the first day of the following month.

    Each batch holds the latest row per key, with nulls written as empty fields. Rows that would
    misalign fields and rows without a key or timestamp are quarantined.
    """
    data_date_col = as_data_date(next_month(spec.time))
    records = get_latest_records(source, spec, data_date=data_date_col)
    staged_batches, _ = run_in_parallel(
        workspace.spark,
        lambda: stage_records(records, Layouts([spec]), workspace),
        lambda: quarantine_unbatchable_rows(source, spec, data_date_col, workspace),
    )
    return list(staged_batches)


def stage_target(
    cells: DataFrame, layouts: Layouts, workspace: Workspace, data_date: str
) -> list[Batch]:
    """Export each configured table's current cells as one staged batch, ready to be loaded elsewhere.

    A missing cell becomes an empty field. Rows that wouldn't round-trip are quarantined.
    """
    batches = [Batch(spec.table, data_date) for spec in layouts]
    records = (
        read_current_records(cells, layouts)
        .drop("other_cells")
        .withColumn("data_date", F.lit(data_date))
    )
    return list(stage_records(records, layouts, workspace, expected=batches))


def find_missed_rows(
    source: DataFrame, spec: LoadSpec, written_at_col: str
) -> DataFrame:
    """Return the distinct source rows missed by monthly exports with exclusive window bounds.

    Adds the ``data_date`` of the export that should have included the row, and the ``reason``:
    ``no_time``, ``on_bound`` (exactly midnight on the first of a month) or ``late``
    (``written_at_col`` shows that the row arrived in the database after that export).
    """
    if conflicting_cols := {"reason", "data_date", "export"}.intersection(
        name.lower() for name in source.columns
    ):
        raise InvalidSettingsError(
            f"rename the source columns {sorted(conflicting_cols)}, which this job would overwrite"
        )
    reason = miss_reason(spec, written_at_col)
    missed_df = source.filter(reason.isNotNull()).distinct()
    return missed_df.withColumns(
        {"reason": reason, "data_date": as_data_date(next_month(spec.time))}
    )


def miss_reason(spec: LoadSpec, written_at_col: str) -> Column:
    """Return the reason :func:`find_missed_rows` reports for a row, or null if it was not missed."""
    event_time = spec.time
    return (
        F.when(event_time.isNull(), "no_time")
        .when(event_time == month_start(event_time), "on_bound")
        .when(F.col(quote_identifier(written_at_col)) >= next_month(event_time), "late")
    )


def write_missed_rows(
    source: DataFrame, spec: LoadSpec, written_at_col: str, workspace: Workspace
) -> DataFrame:
    """Write the full rows from :func:`find_missed_rows` for a backfill.

    The output is partitioned by data date, with a separate partition for undated rows.
    """
    missed_df = find_missed_rows(source, spec, written_at_col)
    writer = missed_df.withColumn(
        "export", F.coalesce("data_date", F.lit(UNDATED))
    ).write.partitionBy("export")
    path = workspace.replace(f"catch_up/{folder_name(spec.table)}", writer.parquet)
    return read_folders(workspace.spark, missed_df.schema, [path])


def write_sorted_lines(
    lines: DataFrame,
    layouts: Layouts,
    workspace: Workspace,
    num_files: int | None = None,
) -> DataFrame:
    """Write the latest line per key across all dates to files with disjoint, ascending key ranges per table.

    ``num_files`` is the total number of key ranges across all tables. Returns the written lines with
    ``sort_position``: a line's 1-based position in its file plus the line count of the table's earlier files.
    """
    keyed_df = get_keyed_lines(lines, layouts).select(
        "table_name", "row_key", "data_date", "line_id", "line"
    )
    latest_df = dedup_last(
        keyed_df, ["row_key", "table_name"], ["data_date", "line_id"]
    ).drop("data_date", "line_id")
    output_df = latest_df.withColumn(
        "table", make_partition_column(encode_partition_label("table_name"), "row_key")
    )
    writer = sort_by_row_key(output_df, num_files, within=["table"]).write.partitionBy(
        "table"
    )
    path = workspace.replace("sorted_lines", writer.parquet)

    written_df = read_folders(workspace.spark, latest_df.schema, [path]).selectExpr(
        "*", "_metadata.file_name AS file", "_metadata.row_index AS place"
    )
    cumulative_window = Window.partitionBy("table_name").orderBy("first_key")
    offsets = (
        written_df.groupBy("table_name", "file")
        .agg(F.min("row_key").alias("first_key"), F.count("*").alias("lines"))
        .select(
            "table_name",
            "file",
            (F.sum("lines").over(cumulative_window) - F.col("lines")).alias(
                "lines_before"
            ),
        )
    )
    return written_df.join(
        broadcast_if_small(offsets), ["table_name", "file"]
    ).selectExpr(
        "table_name", "row_key", "lines_before + place + 1 AS sort_position", "line"
    )


def write_typed_table(
    cells: DataFrame, spec: LoadSpec, schema: StructType, workspace: Workspace
) -> DataFrame:
    """Overwrite ``typed/<table>`` with the output of :func:`read_typed_rows` and return the written rows.

    ``bad_values`` counts the values in each row that can't be cast to their type; those are quarantined.
    """
    table_dir = folder_name(spec.table)
    with cached(read_typed_rows(cells, spec.table, spec.family, schema)) as typed_df:
        output_df = typed_df.withColumn("bad_values", F.size("misfits")).drop("misfits")
        path, _ = run_in_parallel(
            workspace.spark,
            lambda: workspace.replace(f"typed/{table_dir}", output_df.write.parquet),
            lambda: quarantine(
                typed_df.select("row_key", F.inline("misfits")),
                workspace,
                f"misfit_values/{table_dir}",
            ),
        )
    return read_folders(workspace.spark, output_df.schema, [path])
