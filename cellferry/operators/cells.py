"""Explode rows into one cell per value."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellferry.functions.literals import constant
from cellferry.functions.printing import find_fields, format_fields, format_key
from cellferry.settings.layouts import SLOTS_TYPE, qualifier_slots

CELL_TEXT_COLUMNS = ("row_key", "family", "qualifier", "value")


def explode_fields(
    records: DataFrame, slots: Column, null_value: str | None = None
) -> DataFrame:
    """Explode ``fields`` into one row of ``qualifier`` and ``value`` per slot, in the order of ``slots``.

    Null fields are dropped unless ``null_value`` provides a replacement. Unlike an unpivot, this
    keeps the query plan size independent of the number of columns.
    """
    value = F.get("fields", F.col("field_no"))
    if null_value is not None:
        value = F.coalesce(value, F.lit(null_value))
    return (
        records.select("*", F.inline(slots))
        .withColumn("value", value)
        .filter("value IS NOT NULL")
        .drop("fields", "field_no")
    )


def to_cells(
    rows: DataFrame,
    family: str,
    qualifiers: Sequence[str],
    version: int | None = None,
    binary: bool = False,
    null_value: str | None = None,
) -> DataFrame:
    """Convert each row to one cell per qualifier, without a shuffle.

    Args:
        rows: DataFrame with ``row_key`` and one column per qualifier. A null or empty key raises an error.
        family: Column family for all cells.
        qualifiers: Columns to convert to cells. Empty strings are kept as regular values.
        version: Version for all cells. If omitted, the result has no ``version`` column.
        binary: Whether to return the key, family, qualifier and value as UTF-8 bytes.
        null_value: Replacement string for nulls. If omitted, nulls produce no cell.
    """
    columns = ["row_key", *qualifiers]
    fields = find_fields(rows.schema, columns)
    key = format_key(fields[0])
    validated_df = rows.filter(
        F.when(key != "", True).otherwise(
            F.raise_error("a row has a null or empty key")
        )
    )
    records = validated_df.select(
        key.alias("row_key"),
        F.lit(family).alias("family"),
        format_fields(fields).alias("fields"),
    )
    cells = explode_fields(
        records, constant(qualifier_slots(columns), SLOTS_TYPE), null_value
    )
    if binary:
        cells = cells.selectExpr(
            *(f"CAST({name} AS BINARY) AS {name}" for name in CELL_TEXT_COLUMNS)
        )
    return (
        cells
        if version is None
        else cells.withColumn("version", F.lit(version).cast("long"))
    )
