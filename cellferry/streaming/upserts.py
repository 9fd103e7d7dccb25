"""Streaming upserts. Each micro-batch is written as sorted cell files and published in one commit.

Cells carry their own precedence columns, so these queries need no state or watermark, and arrival
order doesn't matter. Each commit also records the micro-batch ID, which makes writes idempotent:
a committed micro-batch that is replayed after a restart is skipped.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import replace
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cellferry.functions.dates import data_date_to_version
from cellferry.functions.literals import quote_identifier
from cellferry.operators.dedup import dedup_last
from cellferry.operators.merge import with_load_no
from cellferry.operators.rows import has_key, get_latest_records
from cellferry.plans.staged_loads import skip_reason
from cellferry.runtime import run_in_parallel
from cellferry.settings import Layouts, LoadSpec
from cellferry.settings.batches import BATCH_KEY_COLUMNS
from cellferry.sinks.cell_files import (
    estimate_num_files,
    list_table_folders,
    write_record_files,
)
from cellferry.sinks.quarantine import quarantine
from cellferry.store import Part, Snapshot, Target
from cellferry.streaming.job import StreamJob


def upsert_lines(
    lines: DataFrame, layouts: Layouts, target: Target, job: StreamJob
) -> StreamingQuery:
    """Upsert a stream of staged lines. For each key, the latest data date wins, then the highest ``line_id``.

    Invalid lines and lines for tables that can't be loaded are quarantined on arrival, so unlike in a
    batch load, they never supersede other lines.
    """

    def split_batch(
        batch_df: DataFrame, snapshot: Snapshot
    ) -> tuple[DataFrame, DataFrame]:
        reason = F.coalesce(
            skip_reason(layouts, snapshot.catalog),
            F.when(layouts.is_header, "header"),
            layouts.fault,
        )
        classified_df = batch_df.withColumn("reason", reason)
        valid_df = classified_df.filter("reason IS NULL").select(
            layouts.key.alias("row_key"),
            *BATCH_KEY_COLUMNS,
            F.col("line_id").alias("ordinal"),
            "line",
        )
        deduped_df = dedup_last(valid_df, ["row_key", *BATCH_KEY_COLUMNS], "ordinal")
        records = deduped_df.withColumn(
            "version", data_date_to_version(F.col("data_date"))
        ).drop("data_date")
        return records, classified_df.filter("reason != 'header'")

    return _start_upsert_stream(lines, split_batch, layouts, layouts.width, target, job)


def upsert_rows(
    rows: DataFrame, spec: LoadSpec, version: str, target: Target, job: StreamJob
) -> StreamingQuery:
    """Upsert a stream of typed rows, using the integer column named by ``version`` as the cell version.

    Nulls produce no cells, so a later null doesn't overwrite an earlier value. Rows without a key or a
    version are quarantined.
    """

    def split_batch(batch_df: DataFrame, _: Snapshot) -> tuple[DataFrame, DataFrame]:
        version_expr = F.col(quote_identifier(version)).cast("long")
        records = get_latest_records(batch_df, spec, version=version_expr)
        return records, batch_df.filter(
            version_expr.isNull() | ~has_key(batch_df, spec)
        )

    target.snapshot().catalog.require(spec)
    return _start_upsert_stream(
        rows, split_batch, Layouts([spec]), F.lit(len(spec.columns)), target, job
    )


def _start_upsert_stream(
    stream_df: DataFrame,
    split_batch: Callable[[DataFrame, Snapshot], tuple[DataFrame, DataFrame]],
    layouts: Layouts,
    num_fields: Column,
    target: Target,
    job: StreamJob,
) -> StreamingQuery:
    """Start an upsert query. ``split_batch`` returns records with ``num_fields`` fields and the rejected rows."""

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Unlike the job name, the query ID changes when a new checkpoint resets batch IDs to 0.
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        snapshot = target.snapshot()
        progress = snapshot.streams.get(
            query_id, {"load_no": snapshot.next_load_no, "increment": -1}
        )
        if batch_id <= progress["increment"]:
            return
        # A micro-batch's size in bytes isn't available, so estimate from its row count.
        num_files = estimate_num_files(
            batch_df.sparkSession,
            batch_df.agg(F.max(num_fields) * F.count(num_fields)).first()[0] or 0,
        )
        records, rejected_df = split_batch(batch_df, snapshot)
        # All micro-batches share one load_no, so ties between them are broken by each row's ordinal.
        output_df = with_load_no(records, progress["load_no"])
        folder = job.folder(f"increments/{batch_id:08d}")
        write_fn = partial(
            write_record_files,
            output_df,
            layouts,
            split_keys=snapshot.catalog,
            num_files=num_files,
        )
        path, _ = run_in_parallel(
            batch_df.sparkSession,
            lambda: job.workspace.replace(folder, write_fn),
            lambda: quarantine(rejected_df, job.workspace, folder),
        )
        table_folders = list_table_folders(job.workspace, path)
        parts = tuple(
            Part(table_path, table, whole_records=True)
            for table, table_path in table_folders.items()
        )
        new_progress = {query_id: {**progress, "increment": batch_id}}
        target.commit(
            lambda base: replace(
                base, parts=base.parts + parts, streams={**base.streams, **new_progress}
            )
        )

    return job.start(stream_df.writeStream.foreachBatch(upsert_batch))
