"""Write headerless UTF-8 text to the staging area, with one folder per table and data date."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellferry.functions.printing import format_fields
from cellferry.functions.text import guard_line
from cellferry.operators.lines import join_fields
from cellferry.operators.ordering import partition_by_range
from cellferry.runtime import cached, run_in_parallel, with_small_tasks
from cellferry.settings import Batch, Layouts, LoadSpec
from cellferry.sinks.quarantine import quarantine_by_batch
from cellferry.workspace import BATCH_FOLDER, Workspace, make_batch_partition_column


def replace_batch(
    df: DataFrame,
    workspace: Workspace,
    path_template: str,
    table: str,
    data_date: str,
    file_format: str,
) -> str:
    """Overwrite a batch's folder with ``df``, even if ``df`` is empty."""
    folder = Batch(table, data_date).folder(path_template)
    return workspace.replace(folder, df.write.format(file_format).save)


def stage_delimited(
    df: DataFrame,
    workspace: Workspace,
    path_template: str,
    table: str,
    data_date: str,
    delimiter: str = ",",
    null_value: str = "",
) -> str:
    """Stage all columns of ``df`` as one batch of unquoted lines and return the output path.

    A value that would shift fields or split the line fails the job and leaves the folder
    unchanged. Use :func:`stage_records` to quarantine such rows instead.
    """
    layouts = Layouts([LoadSpec(table, df.columns, delimiter=delimiter)])
    records_df = df.select(
        F.lit(table).alias("table_name"),
        format_fields(df.schema.fields).alias("fields"),
    )
    error_expr = F.raise_error(
        F.concat(
            F.lit("cannot stage a value that holds a "), "reason", F.lit(": "), "line"
        )
    )
    line = F.when(F.col("reason").isNull(), guard_line(F.col("line"))).otherwise(
        error_expr
    )
    lines_df = join_fields(records_df, layouts, null_value).select(line.alias("line"))
    return replace_batch(lines_df, workspace, path_template, table, data_date, "text")


def stage_lines(
    lines: DataFrame,
    layouts: Layouts,
    workspace: Workspace,
    expected: Iterable[Batch] = (),
    num_files: int | None = None,
) -> dict[Batch, str]:
    """Overwrite the staged text of every batch in ``lines`` in a single job.

    If a ``line_id`` column is present, files and lines are written in that order, so each key's last
    line is still last when read back. A large batch spans multiple files and tasks. Batches in
    ``expected`` that have no lines are overwritten with empty output.
    """
    sort_columns = [BATCH_FOLDER]
    batched_df = lines.withColumn(BATCH_FOLDER, make_batch_partition_column("line"))
    if "line_id" in lines.columns:
        sort_columns.append("line_id")
        batched_df = partition_by_range(
            with_small_tasks(batched_df), sort_columns, num_files
        )
    text_df = batched_df.sortWithinPartitions(*sort_columns).select(
        BATCH_FOLDER, guard_line(F.col("line")).alias("line")
    )
    writer = text_df.write.partitionBy(BATCH_FOLDER)
    return workspace.replace_batches(
        lambda table: layouts[table].input_path, writer.text, expected
    )


def stage_records(
    records: DataFrame,
    layouts: Layouts,
    workspace: Workspace,
    null_value: str = "",
    expected: Iterable[Batch] = (),
) -> dict[Batch, str]:
    """Stage dated records as lines, quarantining those that would not round-trip."""
    with cached(
        join_fields(records, layouts, null_value).transform(_drop_fields_of_valid_rows)
    ) as lines_df:
        batches = {*expected, *Batch.found_in(lines_df)}
        rejected_df = lines_df.filter("reason IS NOT NULL").drop("line")
        staged_paths, _ = run_in_parallel(
            workspace.spark,
            lambda: stage_lines(
                lines_df.filter("reason IS NULL"), layouts, workspace, batches
            ),
            lambda: quarantine_by_batch(rejected_df, workspace, "unsafe_rows", batches),
        )
    return staged_paths


def _drop_fields_of_valid_rows(lines: DataFrame) -> DataFrame:
    """Set ``fields`` to null for valid rows to reduce the cache size, since only quarantined rows need it."""
    return lines.withColumn(
        "fields", F.when(F.col("reason").isNotNull(), F.col("fields"))
    )
