"""Convert typed source rows to text records with the row key first."""

from __future__ import annotations

import operator
from collections.abc import Callable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellferry.errors import InvalidArgumentError
from cellferry.functions.literals import quote_identifier
from cellferry.functions.printing import (
    find_fields,
    format_columns_sql,
    format_fields,
    format_key,
)
from cellferry.operators.dedup import dedup_last
from cellferry.operators.skew import busy_keys, with_salt_count
from cellferry.runtime import estimate_partitions, reads_large_files
from cellferry.settings import DateWindow, LoadSpec

# Target bytes of source files per deduplication task.
RANKED_BYTES = 4 << 20


def date_window(
    df: DataFrame,
    column: str,
    data_date: str,
    months: int | None = None,
    days: int | None = None,
    closed: str = "neither",
) -> DataFrame:
    """Filter to rows whose ``column`` falls in the window ending on ``data_date``.

    ``closed`` sets which bounds are inclusive: ``neither``, ``left``, ``right`` or ``both``. Exclusive
    bounds miss rows at exactly midnight between two batches; ``left`` leaves no gap. Rows with null
    timestamps are dropped. The bounds are literals, so the filter is pushed down to the scan.
    """
    if closed not in ("neither", "left", "right", "both"):
        raise InvalidArgumentError(
            f"closed must be neither, left, right or both, not {closed!r}"
        )
    window = DateWindow.ending(data_date, months, days)
    time_col = F.col(quote_identifier(column))
    begin, end = (
        F.lit(day.isoformat()).cast("date") for day in (window.begin, window.end)
    )
    after_begin = time_col >= begin if closed in ("left", "both") else time_col > begin
    before_end = time_col <= end if closed in ("right", "both") else time_col < end
    return df.filter(after_begin & before_end)


def project_key_first(
    df: DataFrame,
    key: str,
    columns: Sequence[str],
    formatters: Mapping[str, Callable[[Column], Column]] | None = None,
) -> DataFrame:
    """Select ``key`` as ``row_key``, then ``columns`` under their given names, all formatted as strings.

    ``formatters`` transforms selected columns before formatting, e.g. from a timestamp to a date.
    """
    if formatters:
        df = df.withColumns(
            {
                name: convert(F.col(quote_identifier(name)))
                for name, convert in formatters.items()
            }
        )
    fields = find_fields(df.schema, [key, *columns])
    aliases = map(quote_identifier, ["row_key", *columns])
    return df.selectExpr(
        *(
            f"{expr} AS {alias}"
            for expr, alias in zip(format_columns_sql(fields), aliases)
        )
    )


def has_key(source: DataFrame, spec: LoadSpec) -> Column:
    """Return a predicate that checks for a non-null, non-empty key, as the target requires."""
    key = format_key(*find_fields(source.schema, [spec.key]))
    return key.isNotNull() & (key != "")


def get_latest_rows(
    source: DataFrame, spec: LoadSpec, columns: Sequence[str]
) -> DataFrame:
    """Return the latest source row per key with its key, ordering columns and ``columns``, preserving types."""
    key, *order_cols = (
        field.name for field in find_fields(source.schema, [spec.key, *spec.order_by])
    )
    selected_cols = map(quote_identifier, dict.fromkeys([key, *order_cols, *columns]))
    return dedup_last(
        source.filter(has_key(source, spec)).select(*selected_cols), key, order_cols
    )


def get_latest_records(
    source: DataFrame, spec: LoadSpec, **group_cols: Column
) -> DataFrame:
    """Return the latest source row per key as a record of ``spec.table``.

    ``group_cols`` adds columns, such as ``data_date``, to both the output and the deduplication key.
    Rows with a missing key or a null in any of these columns are dropped.

    Ordering columns keep their types during deduplication, since as strings 9 would sort after 10.

    A scan can't split a Parquet row group, so rows from large files are sorted only after the shuffle.
    Hot keys are the exception: an extra pass detects them, and they are deduplicated map-side first.
    """
    fields = find_fields(source.schema, spec.columns)
    order_cols = {
        f"_order_{i}": F.col(quote_identifier(name))
        for i, name in enumerate(spec.order_by)
    }
    is_valid = reduce(
        operator.and_,
        (column.isNotNull() for column in group_cols.values()),
        has_key(source, spec),
    )
    valid_df = source.filter(is_valid)
    row_key = format_key(fields[0])
    dedup_keys = ["row_key", *group_cols]
    record_cols = [
        row_key.alias("row_key"),
        format_fields(fields).alias("fields"),
        *(column.alias(name) for name, column in {**group_cols, **order_cols}.items()),
    ]
    records = valid_df.select(record_cols)
    if not spec.unique_key:
        if reads_large_files(source):
            with_salts_df = with_salt_count(
                valid_df,
                [row_key, *group_cols.values()],
                busy_keys(records, dedup_keys),
            )
            skewed_df, non_skewed_df = (
                with_salts_df.filter(condition).select(record_cols)
                for condition in ("_salts > 1", "_salts = 1")
            )
            records = non_skewed_df.union(
                dedup_last(skewed_df, dedup_keys, list(order_cols))
            )
            num_partitions = estimate_partitions(source, RANKED_BYTES)
            records = (
                records.repartition(num_partitions, *dedup_keys)
                if num_partitions
                else records.repartition(*dedup_keys)
            )
        records = dedup_last(records, dedup_keys, list(order_cols))
    return records.drop(*order_cols).withColumn("table_name", F.lit(spec.table))
