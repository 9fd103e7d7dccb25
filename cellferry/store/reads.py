"""Read cells as rows: point-in-time views, range scans, lookups and typed tables.

Each reader takes a DataFrame of stored versions, such as :meth:`Target.stored`, and pre-aggregates
it within each task before shuffling, so a key with many versions doesn't cause skew.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from cellferry.functions.evaluation import evaluate_once
from cellferry.functions.literals import quote_identifier
from cellferry.functions.printing import parse_formatted
from cellferry.functions.text import NULL_MARKER, is_missing
from cellferry.operators.merge import (
    current_cells,
    latest_version_agg,
    get_precedence_columns,
)
from cellferry.operators.skew import lookup_join
from cellferry.settings import Layouts


def filter_family_cells(cells: DataFrame, table: str, family: str) -> DataFrame:
    """Filter cells to one table and column family."""
    return cells.filter((F.col("table_name") == table) & (F.col("family") == family))


def read_as_of(cells: DataFrame, version: int) -> DataFrame:
    """Return each cell as of ``version``, excluding cells first written later."""
    return current_cells(cells.filter(F.col("version") <= version))


def read_current_rows(
    cells: DataFrame, columns: Mapping[str, tuple[str, str]]
) -> DataFrame:
    """Pivot one table's cells to one row per key, in a single shuffle.

    ``columns`` maps each output column to the family and qualifier whose current value it holds.
    """
    agg_exprs = (
        latest_version_agg(
            cells, (F.col("family") == family) & (F.col("qualifier") == qualifier)
        )["value"].alias(name)
        for name, (family, qualifier) in columns.items()
    )
    return (
        cells.groupBy("row_key").agg(*agg_exprs)
        if columns
        else cells.select("row_key").distinct()
    )


def read_current_records(cells: DataFrame, layouts: Layouts) -> DataFrame:
    """Rebuild one record per key from the current cells in its table's configured family.

    ``fields`` follows the configured column order, with null for missing cells. Cells with any other
    qualifier are only counted, in ``other_cells``, so the configuration bounds the record size.
    """
    family_cells = cells.filter(
        layouts.configured & (F.col("family") == layouts.family)
    )
    current_df = current_cells(
        family_cells.select(
            "table_name",
            "row_key",
            "qualifier",
            *get_precedence_columns(cells),
            "value",
        )
    )
    field_index = F.array_position(layouts.columns, F.col("qualifier")).cast("int") - 1
    rows = (
        current_df.withColumn("field_no", field_index)
        .groupBy("row_key", "table_name")
        .agg(
            F.expr(
                "map_from_entries(collect_list(if(field_no > 0, struct(field_no, value), NULL))) AS known"
            ),
            F.expr("count_if(field_no <= 0) AS other_cells"),
        )
    )
    field_map = F.col("known")
    fields = F.transform(
        layouts.columns,
        lambda _, i: F.when(i == 0, F.col("row_key")).otherwise(field_map[i]),
    )
    return rows.withColumn("known", evaluate_once(field_map)).select(
        "table_name", "row_key", fields.alias("fields"), "other_cells"
    )


def scan_key_range(
    cells: DataFrame,
    table: str,
    family: str,
    qualifiers: Sequence[str],
    start: str | None = None,
    stop: str | None = None,
    having: Mapping[str, str] | None = None,
) -> DataFrame:
    """Return the current values of ``qualifiers`` for row keys in ``[start, stop)``.

    ``having`` keeps only keys whose current value for each given qualifier equals the given string;
    older versions never match. Keys with none of the referenced cells are omitted. Key bounds and
    qualifier filters are pushed down to the scan.
    """
    having = having or {}
    aliases = {
        name: f"_value_{i}"
        for i, name in enumerate(dict.fromkeys([*qualifiers, *having]))
    }
    filtered_df = filter_family_cells(cells, table, family).filter(
        F.col("qualifier").isin(list(aliases))
    )
    if start is not None:
        filtered_df = filtered_df.filter(F.col("row_key") >= start)
    if stop is not None:
        filtered_df = filtered_df.filter(F.col("row_key") < stop)
    rows = read_current_rows(
        filtered_df, {alias: (family, name) for name, alias in aliases.items()}
    )
    for name, value in having.items():
        rows = rows.filter(F.col(aliases[name]) == value)
    return rows.select(
        "row_key", *(F.col(aliases[name]).alias(name) for name in qualifiers)
    )


def lookup_rows(
    facts_df: DataFrame,
    join_key: str,
    cells: DataFrame,
    table: str,
    columns: Mapping[str, tuple[str, str]],
) -> DataFrame:
    """Left join ``facts_df`` to a table's current values, using ``join_key`` cast to string as the row key.

    Adds ``found``, which indicates whether the table has any cell for that key, and ``columns`` as in
    :func:`read_current_rows`. Both sides may be large; hot keys, including null, are salted.
    """
    current_df = read_current_rows(cells.filter(F.col("table_name") == table), columns)
    lookup_df = current_df.withColumnRenamed("row_key", "_row_key").withColumn(
        "found", F.lit(True)
    )
    keyed_df = facts_df.withColumn(
        "_row_key", F.col(quote_identifier(join_key)).cast("string")
    )
    fact_columns = [quote_identifier(name) for name in facts_df.columns]
    return lookup_join(keyed_df, lookup_df, ["_row_key"], fact_columns, "left").select(
        *fact_columns,
        F.col("found").isNotNull().alias("found"),
        *map(quote_identifier, columns),
    )


def read_typed_rows(
    cells: DataFrame, table: str, family: str, schema: StructType
) -> DataFrame:
    """Rebuild typed rows, using each upper-cased field name in ``schema`` as the qualifier.

    Missing cells and the null marker become null, as do empty strings in non-string columns.
    Any other value that can't be parsed as its type becomes null and is reported in ``misfits``.
    """
    rows = read_current_rows(
        filter_family_cells(cells, table, family),
        {field.name: (family, field.name.upper()) for field in schema},
    )
    typed_columns, error_exprs = [], []
    for field in schema:
        raw_value = F.col(quote_identifier(field.name))
        if isinstance(field.dataType, StringType):
            typed_columns.append(
                F.when(raw_value != NULL_MARKER, raw_value).alias(field.name)
            )
        else:
            parsed_value = parse_formatted(raw_value, field.dataType)
            typed_columns.append(parsed_value.alias(field.name))
            parse_error = F.struct(
                F.lit(field.name.upper()).alias("qualifier"), raw_value.alias("value")
            )
            error_exprs.append(
                F.when(parsed_value.isNull() & ~is_missing(raw_value), parse_error)
            )
    parse_errors = F.array_compact(
        F.array(*error_exprs).cast("array<struct<qualifier: string, value: string>>")
    )
    return rows.select("row_key", *typed_columns, parse_errors.alias("misfits"))
