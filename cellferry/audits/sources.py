"""Audits of typed source tables: export issues and source-to-target reconciliation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from cellferry.functions.codepages import (
    QUOTE,
    SIMPLIFIED_CHINESE,
    fits_code_page,
    with_transcoded,
)
from cellferry.functions.evaluation import evaluate_once
from cellferry.functions.literals import constant
from cellferry.functions.printing import format_fields
from cellferry.functions.text import NULL_MARKER, has_line_break
from cellferry.operators.rows import get_latest_records
from cellferry.settings import Layouts, LoadSpec
from cellferry.store.reads import read_current_records

# One code per column that differs between two records: m (missing), e (extra) or c (changed).
_MISMATCH_CODES_SQL = """concat_ws('', zip_with(coalesce(expected, array()), coalesce(stored, array()), (want, have) ->
    CASE WHEN want <=> have THEN NULL WHEN have IS NULL THEN 'm' WHEN want IS NULL THEN 'e' ELSE 'c' END))"""


def count_export_issues(
    source: DataFrame, encoding: str = SIMPLIFIED_CHINESE
) -> DataFrame:
    """Count the values in each string column that are null or could be mistaken for null, or that
    contain delimiters, quotes, line breaks or characters outside the code page.
    """
    string_fields = [
        field for field in source.schema if isinstance(field.dataType, StringType)
    ]
    value = F.col("value")
    checks = {
        "null_count": value.isNull(),
        "empty_count": value == "",
        "null_word_count": value == NULL_MARKER,
        "comma_count": value.contains(","),
        "pipe_count": value.contains("|"),
        "tab_count": value.contains("\t"),
        "quote_count": value.contains(QUOTE),
        "line_break_count": has_line_break(value),
        "unmappable_count": ~fits_code_page(value, encoding),
    }
    values = source.select(
        F.posexplode(format_fields(string_fields)).alias("column_no", "value")
    )
    # Add one row per column that triggers no check, so every column is reported even for an empty table.
    placeholder_rows = source.sparkSession.range(
        len(string_fields), numPartitions=1
    ).selectExpr("int(id)", "'x'")
    counts = (
        with_transcoded(values.union(placeholder_rows), **checks)
        .groupBy("column_no")
        .agg(*(F.expr(f"count_if({name}) AS {name}") for name in checks))
    )
    column_names = constant(
        [field.name.lower() for field in string_fields], "array<string>"
    )
    return counts.select(
        F.get(column_names, F.col("column_no")).alias("column_name"), *checks
    )


def reconcile(source: DataFrame, spec: LoadSpec, target_cells: DataFrame) -> DataFrame:
    """Return the keys whose current cells differ from what loading the latest source rows would write.

    ``missing_cells`` exist only in the source, ``extra_cells`` only in the target, and ``changed_cells``
    differ in value. The ``state`` is ``not_loaded``, ``orphan`` (absent from the source) or ``differs``.
    Both sides are joined as one record per key, so the source is never exploded and the join has no skew.
    """
    expected = get_latest_records(source, spec).selectExpr(
        "row_key", "slice(fields, 2, size(fields)) AS expected"
    )
    stored = read_current_records(target_cells, Layouts([spec])).selectExpr(
        "row_key", "slice(fields, 2, size(fields)) AS stored", "other_cells"
    )
    compared = expected.join(stored, "row_key", "full").withColumn(
        "faults", evaluate_once(F.expr(_MISMATCH_CODES_SQL))
    )

    def build_count_sql(mismatch_code: str) -> str:
        return f"bigint(length(faults) - length(replace(faults, '{mismatch_code}')))"

    return compared.filter("faults != '' OR other_cells > 0").selectExpr(
        "row_key",
        "CASE WHEN stored IS NULL THEN 'not_loaded' WHEN expected IS NULL THEN 'orphan' ELSE 'differs' END AS state",
        f"{build_count_sql('m')} AS missing_cells",
        f"{build_count_sql('e')} + coalesce(other_cells, 0) AS extra_cells",
        f"{build_count_sql('c')} AS changed_cells",
    )
