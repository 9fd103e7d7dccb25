"""Stage a stream of source rows as daily batches in a database client's text format."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cellferry.functions.dates import as_data_date, next_day
from cellferry.functions.literals import create_constant_df
from cellferry.functions.printing import find_fields, format_fields
from cellferry.functions.text import (
    NULL_MARKER,
    client_escape,
    guard_line,
    unguard_line,
)
from cellferry.operators.rows import has_key
from cellferry.settings import LoadSpec
from cellferry.sources.spools import SPOOL_DELIMITER
from cellferry.streaming.job import StreamJob
from cellferry.streaming.repeats import drop_exact_duplicates

STAGED = "staged"
QUARANTINED = "quarantined"


def stage_daily(
    rows: DataFrame,
    spec: LoadSpec,
    dedup_keys: Sequence[str],
    job: StreamJob,
    writers_per_date: int | None = None,
) -> StreamingQuery:
    """Append each record exactly once to the partition for the day after its event time, even if it is late.

    Lines are tab-separated, with nulls written as the null marker and values escaped to keep fields
    aligned. Rows without a key or an event time go to ``area=quarantined`` in the same commit.

    Args:
        rows: The streaming DataFrame of source rows.
        spec: Defines the columns to stage and the event time column.
        dedup_keys: The columns that identify duplicate records.
        job: The stream's name and trigger.
        writers_per_date: Maximum number of files a micro-batch adds to each date partition. Setting it
            costs a second shuffle. By default, every task writes its own rows for each date.
    """
    data_date = as_data_date(next_day(spec.time))
    fields = F.transform(
        format_fields(find_fields(rows.schema, spec.columns)), client_escape
    )
    lines = rows.select(
        F.struct(*dedup_keys).alias("record"),
        F.when(has_key(rows, spec) & data_date.isNotNull(), STAGED)
        .otherwise(QUARANTINED)
        .alias("area"),
        data_date.alias("data_date"),
        F.array_join(fields, SPOOL_DELIMITER, NULL_MARKER).alias("line"),
    ).withColumn("line", guard_line(F.col("line")))
    deduped_df = drop_exact_duplicates(lines, "record")
    if writers_per_date:
        deduped_df = deduped_df.repartition(
            "data_date", F.pmod(F.xxhash64("record"), F.lit(writers_per_date))
        )
    writer = (
        deduped_df.drop("record")
        .writeStream.format("text")
        .partitionBy("area", "data_date")
    )
    return job.start(writer.option("path", job.workspace.path(job.folder("lines"))))


def read_daily_lines(job: StreamJob, area: str = STAGED) -> DataFrame:
    """Read the ``data_date`` and ``line`` of all records that :func:`stage_daily` has committed to ``area``."""
    workspace = job.workspace
    folder = job.folder("lines")
    lines = workspace.spark.read.schema(
        "value string, area string, data_date string"
    ).text(workspace.path(folder))
    if not lines.inputFiles():
        return create_constant_df(workspace.spark, [], "data_date string, line string")
    return lines.filter(F.col("area") == area).select(
        "data_date", unguard_line(F.col("value")).alias("line")
    )
