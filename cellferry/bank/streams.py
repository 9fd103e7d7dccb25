"""The bank's Structured Streaming jobs. Each takes a streaming DataFrame and returns the started query."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from cellferry import streaming
from cellferry.bank.tables import (
    EVALUATION_KEY,
    RISK_RESULTS,
    read_catalog,
    read_layouts,
)
from cellferry.store import Target
from cellferry.streaming import StreamJob


def stream_staged_upsert(
    lines: DataFrame, data_dir: str, target: Target, job: StreamJob
) -> StreamingQuery:
    """Upsert a stream of staged lines, keeping the target consistent across late batches and restarts."""
    return streaming.upsert_lines(
        lines, read_layouts(target.spark, data_dir), target, job
    )


def stream_source_upsert(
    results: DataFrame, target: Target, job: StreamJob
) -> StreamingQuery:
    """Upsert a stream of risk results, using the evaluation's sequence number as the cell version."""
    return streaming.upsert_rows(results, RISK_RESULTS, "seq_no", target, job)


def stream_daily_staging(results: DataFrame, job: StreamJob) -> StreamingQuery:
    """Stage each evaluation exactly once in its daily batch. Read the output with ``read_daily_lines``."""
    return streaming.stage_daily(results, RISK_RESULTS, EVALUATION_KEY, job)


def stream_control_totals(results: DataFrame, job: StreamJob) -> StreamingQuery:
    """Maintain control totals per transaction day and channel to reconcile loads. Read them with ``read_table``."""
    totals = streaming.control_totals(
        results, EVALUATION_KEY, "trn_time", "channel", "trn_amt", "time_stamp"
    )
    return streaming.keep_table(totals.withColumnRenamed("day", "trn_day"), job)


def stream_range_growth(
    cells: DataFrame, data_dir: str, job: StreamJob
) -> StreamingQuery:
    """Track incoming volume per key range to detect hotspots early. Read the output with ``read_table``."""
    return streaming.keep_table(
        streaming.range_growth(cells, read_catalog(cells.sparkSession, data_dir)), job
    )
