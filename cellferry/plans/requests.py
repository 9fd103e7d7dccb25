"""Process a queue of load requests, each an unvalidated table name and data date."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from cellferry.errors import (
    InvalidArgumentError,
    InvalidLinesError,
    InvalidSettingsError,
    LoadError,
    MissingInputError,
)
from cellferry.functions.literals import create_constant_df
from cellferry.plans.staged_loads import convert_lines
from cellferry.runtime import collect_bounded
from cellferry.settings import Batch, Layouts
from cellferry.settings.batches import BATCH_KEY_COLUMNS, in_batches, parse_data_date
from cellferry.store import Target

LOADED = "loaded"


def process_load_requests(
    requests: DataFrame, lines: DataFrame, layouts: Layouts, target: Target
) -> DataFrame:
    """Load the requested batches in strict mode, adding each request's ``status``, ``key_count`` and ``cell_count``.

    The status is ``loaded`` or that of the error a standalone load would raise. A failed request
    changes nothing and doesn't block the others. All valid requests share one pass over the lines,
    and duplicate requests are processed once.
    """
    catalog = target.snapshot().catalog
    results, valid_batches = {}, []
    for table, data_date in _collect_distinct_requests(requests):
        try:
            batch = Batch(table, data_date)
            catalog.require(layouts[table])
        except LoadError as error:
            results[table, data_date] = {"status": error.status}
        else:
            results[table, data_date] = {"status": MissingInputError.status}
            valid_batches.append(batch)

    conversion = convert_lines(
        lines.filter(in_batches(valid_batches)), layouts, target, strict=True
    )
    for batch in conversion.rejected:
        results[batch.table, batch.data_date] = {"status": InvalidLinesError.status}
    for entry in target.publish(conversion.entries):
        results[entry.table, entry.data_date] = {
            "status": LOADED,
            "key_count": entry.keys,
            "cell_count": entry.cells,
        }

    results_df = create_constant_df(
        target.spark,
        [
            dict(zip(BATCH_KEY_COLUMNS, batch_key), **result)
            for batch_key, result in results.items()
        ],
        "table_name string, data_date string, status string, key_count bigint, cell_count bigint",
    )
    defaults = {"status": InvalidArgumentError.status, "key_count": 0, "cell_count": 0}
    return requests.join(
        F.broadcast(results_df), list(BATCH_KEY_COLUMNS), "left"
    ).fillna(defaults)


def with_request_windows(
    requests: DataFrame, layouts: Layouts, timestamps_by_table: Mapping[str, DataFrame]
) -> DataFrame:
    """Add each valid request's date window and counts of the source rows it includes or misses.

    Adds ``date_begin``, ``date_end``, ``rows_inside`` and ``rows_on_begin``. The last counts rows at
    exactly midnight on ``date_begin``, which exclusive bounds miss. An invalid lookback period
    leaves all but ``date_end`` null.

    Args:
        requests: The load requests. Those with a malformed date or an unconfigured table are dropped.
        layouts: The table settings that define each lookback period.
        timestamps_by_table: For each table with a source, a DataFrame of just its time column. Other
            tables get null counts. Each source is aggregated to daily counts, regardless of how
            many requests refer to it.
    """
    windows_df = _build_date_windows(requests.filter(layouts.configured), layouts)
    daily_counts = reduce(
        DataFrame.union,
        (_count_rows_per_day(table, df) for table, df in timestamps_by_table.items()),
    )
    window_counts = (
        windows_df.filter(F.col("table_name").isin(list(timestamps_by_table)))
        .selectExpr(
            "*",
            "explode(sequence(unix_date(date_begin), unix_date(date_end) - 1)) AS day",
        )
        .join(daily_counts, ["table_name", "day"], "left")
        .groupBy(*BATCH_KEY_COLUMNS)
        .agg(
            F.expr("coalesce(sum(rows), 0) AS rows"),
            F.expr(
                "coalesce(sum(at_midnight) FILTER (WHERE day = unix_date(date_begin)), 0) AS rows_on_begin"
            ),
        )
        .selectExpr(
            *BATCH_KEY_COLUMNS, "rows - rows_on_begin AS rows_inside", "rows_on_begin"
        )
    )
    return requests.join(F.broadcast(windows_df), list(BATCH_KEY_COLUMNS)).join(
        F.broadcast(window_counts), list(BATCH_KEY_COLUMNS), "left"
    )


def _collect_distinct_requests(requests: DataFrame) -> list[Row]:
    """Collect the distinct requests, enforcing a limit that also bounds the per-request broadcast DataFrames."""
    return collect_bounded(
        requests.select(*BATCH_KEY_COLUMNS).dropna().distinct(), "distinct loader calls"
    )


def _build_date_windows(requests: DataFrame, layouts: Layouts) -> DataFrame:
    """Build the date window for each distinct request with a valid data date."""
    windows = []
    for table, data_date in _collect_distinct_requests(requests):
        try:
            begin = layouts[table].window(data_date).begin.isoformat()
        except InvalidArgumentError:
            continue
        except InvalidSettingsError:
            begin = None
        end = parse_data_date(data_date).isoformat()
        windows.append(
            {
                "table_name": table,
                "data_date": data_date,
                "date_begin": begin,
                "date_end": end,
            }
        )
    schema = "table_name string, data_date string, date_begin date, date_end date"
    return create_constant_df(requests.sparkSession, windows, schema)


def _count_rows_per_day(table: str, timestamps_df: DataFrame) -> DataFrame:
    return (
        timestamps_df.toDF("time")
        .groupBy(
            F.lit(table).alias("table_name"), F.expr("unix_date(date(time)) AS day")
        )
        .agg(
            F.count("*").alias("rows"),
            F.expr("count_if(time = date(time)) AS at_midnight"),
        )
    )
