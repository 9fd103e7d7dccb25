"""Streaming loads and monitors for incoming files, with exactly-once semantics across restarts."""

from cellferry.streaming.job import StreamJob, arriving_files
from cellferry.streaming.monitors import (
    control_totals,
    keep_table,
    range_growth,
    read_table,
)
from cellferry.streaming.staging import read_daily_lines, stage_daily
from cellferry.streaming.upserts import upsert_lines, upsert_rows

__all__ = [
    "StreamJob",
    "arriving_files",
    "control_totals",
    "keep_table",
    "range_growth",
    "read_daily_lines",
    "read_table",
    "stage_daily",
    "upsert_lines",
    "upsert_rows",
]
