"""Parse spools: tab-separated database client output that starts with a header line.

A spool consists of the lines that share ``spool_id``, ``table_name`` and ``data_date``. Spools grow in both
size and number, so headers are attached to their lines with a salted join rather than a broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellferry.functions.evaluation import evaluate_once
from cellferry.functions.text import (
    NULL_MARKER,
    ascii_lower,
    client_unescape,
    is_missing,
    split_fields,
)
from cellferry.operators.skew import lookup_join
from cellferry.settings import Layouts

SPOOL_KEY_COLUMNS = ("spool_id", "table_name", "data_date")
SPOOL_DELIMITER = "\t"


def classify_spool_headers(lines: DataFrame, layouts: Layouts) -> DataFrame:
    """Compare each spool's header with its table's configured columns, returning one row per spool.

    Name matching ignores ASCII case. For duplicate names, the first occurrence is used.

    Returns:
        The spool key, ``header_id``, ``header_width``, ``line_count`` (excluding the header), ``places``
        (each configured column's 1-based header position, or 0 if absent), the ``moved``, ``missing`` and
        ``unknown`` columns, and a ``status``: ``no_settings``, ``no_key``, ``drifted`` or ``exact``.
    """
    headers_df = lines.groupBy(*SPOOL_KEY_COLUMNS).agg(
        F.min(F.struct("line_id", "line")).alias("header"),
        (F.count("*") - 1).alias("line_count"),
    )
    header_names = split_fields(ascii_lower(F.col("header.line")), SPOOL_DELIMITER)
    names_df = headers_df.withColumns(
        {"names": header_names, "wanted": F.transform(layouts.columns, ascii_lower)}
    )
    positions_df = names_df.withColumn(
        "places", F.transform("wanted", lambda name: F.array_position("names", name))
    )

    def get_header_position(index: Column) -> Column:
        return F.get("places", index)

    return positions_df.select(
        *SPOOL_KEY_COLUMNS,
        F.col("header.line_id").alias("header_id"),
        F.size("names").alias("header_width"),
        "line_count",
        F.col("places").cast("array<int>"),
        F.filter(
            layouts.columns,
            lambda _, index: ~get_header_position(index).isin(0, index + 1),
        ).alias("moved"),
        F.filter(
            layouts.columns, lambda _, index: get_header_position(index) == 0
        ).alias("missing"),
        F.array_except("names", "wanted").alias("unknown"),
        F.when(~layouts.configured, "no_settings")
        .when(F.get("places", 0) == 0, "no_key")
        .when(F.col("names") != F.col("wanted"), "drifted")
        .otherwise("exact")
        .alias("status"),
    )


def get_spool_body_lines(
    lines: DataFrame, headers: DataFrame, *header_columns: str
) -> DataFrame:
    """Return the non-header lines of each spool in ``headers``, joined with the given ``header_columns``."""
    lookup_df = headers.select(*SPOOL_KEY_COLUMNS, "header_id", *header_columns)
    return (
        lookup_join(lines, lookup_df, SPOOL_KEY_COLUMNS, ["line_id"])
        .filter("line_id != header_id")
        .drop("header_id")
    )


def bind_by_header(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Return the body lines of the spools in ``headers``, adding ``row_key``, ``places`` and ``reason``.

    ``reason`` is ``field_count`` if the line and header have different field counts, ``no_key`` if the key is
    empty or the null marker, and null otherwise. Every header must contain the key column.
    """
    body_df = get_spool_body_lines(lines, headers, "header_width", "places")
    fields = split_fields(F.col("line"), SPOOL_DELIMITER)
    key = F.get(fields, F.get("places", 0) - 1)
    reason = F.when(F.size(fields) != F.col("header_width"), "field_count").when(
        is_missing(key), "no_key"
    )
    return body_df.withColumns(
        {"row_key": client_unescape(key), "reason": reason}
    ).drop("header_width")


def arrange_fields(body_lines: DataFrame) -> DataFrame:
    """Replace ``line`` and ``places`` with ``fields`` in configured order, decoding null markers and escapes."""

    def parse_field(position: Column) -> Column:
        field = F.get("_raw", position - 1)
        return F.when(field != NULL_MARKER, client_unescape(field))

    split_df = body_lines.withColumn(
        "_raw", evaluate_once(split_fields(F.col("line"), SPOOL_DELIMITER))
    )
    return split_df.withColumn("fields", F.transform("places", parse_field)).drop(
        "line", "places", "_raw"
    )
