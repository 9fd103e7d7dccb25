"""Streaming aggregates for reconciling and sizing loads."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cellferry.operators.cells import CELL_TEXT_COLUMNS
from cellferry.operators.ordering import assign_key_ranges
from cellferry.settings import Catalog
from cellferry.streaming.job import StreamJob
from cellferry.streaming.repeats import drop_exact_duplicates


def control_totals(
    rows: DataFrame,
    dedup_keys: Sequence[str],
    time_col: str,
    group_col: str,
    amount_col: str,
    written_at_col: str,
) -> DataFrame:
    """Count and sum deduplicated records, grouped by the ``day`` of ``time_col`` and by ``group_col``.

    ``late_count`` counts records written after their event date, which that day's export would
    miss. Rows with a null event time are dropped, and a null in ``group_col`` is treated as an
    empty string. Supports both streaming and batch DataFrames.
    """
    records = rows.filter(F.col(time_col).isNotNull()).select(
        F.struct(*dedup_keys).alias("record"),
        F.col(time_col).cast("date").alias("day"),
        F.coalesce(group_col, F.lit("")).alias(group_col),
        F.col(amount_col).alias("amount"),
        F.col(written_at_col).alias("written_at"),
    )
    return (
        drop_exact_duplicates(records, "record")
        .groupBy("day", group_col)
        .agg(
            F.expr("count(*) AS record_count"),
            F.expr("coalesce(sum(amount), 0) AS total_amt"),
            F.expr("count_if(date(written_at) > day) AS late_count"),
            F.expr("max(written_at) AS last_written"),
        )
    )


def range_growth(cells: DataFrame, catalog: Catalog) -> DataFrame:
    """Compute the incoming cell count, byte count and min/max version for each key range of the target."""
    size_sql = " + ".join(f"bigint(octet_length({name}))" for name in CELL_TEXT_COLUMNS)
    return (
        assign_key_ranges(cells.filter(catalog.refusal.isNull()), catalog)
        .groupBy("table_name", "range_id")
        .agg(
            F.expr("count(*) AS cell_count"),
            F.expr(f"sum({size_sql}) AS byte_count"),
            F.expr("min(version) AS min_version"),
            F.expr("max(version) AS max_version"),
        )
    )


def keep_table(aggregate_df: DataFrame, job: StreamJob) -> StreamingQuery:
    """Materialize a streaming aggregate as a table that is overwritten on every micro-batch.

    The results come from the query's state, so replaying a write is idempotent.
    """

    def overwrite_table(batch_df: DataFrame, _: int) -> None:
        job.workspace.replace(job.folder("table"), batch_df.write.parquet)

    return job.start(
        aggregate_df.writeStream.outputMode("complete").foreachBatch(overwrite_table)
    )


def read_table(job: StreamJob) -> DataFrame:
    """Read the latest aggregate written by :func:`keep_table`."""
    return job.workspace.spark.read.parquet(job.workspace.current(job.folder("table")))
