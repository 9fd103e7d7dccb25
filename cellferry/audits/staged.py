"""Pre-load data quality checks for staged text."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from cellferry.functions.literals import constant
from cellferry.functions.printing import find_fields, is_well_formed, get_type_category
from cellferry.functions.text import is_missing
from cellferry.operators.cells import explode_fields
from cellferry.operators.lines import get_data_lines
from cellferry.operators.skew import lookup_join
from cellferry.settings import Layouts, LoadSpec
from cellferry.settings.batches import BATCH_KEY_COLUMNS

_BATCH_KEY = ("row_key", *BATCH_KEY_COLUMNS)


def find_invalid_lines(lines: DataFrame, layouts: Layouts) -> DataFrame:
    """Return the lines that cannot be loaded as is, with ``reason``, ``field_count`` and ``fatal``.

    The reason is ``no_settings``, ``header``, ``blank``, ``empty_key``, ``too_few`` or ``too_many``.
    A line is fatal if it would fail a strict load: it can't be loaded and is the last line for its key.
    """
    reason = F.coalesce(
        F.when(~layouts.configured, "no_settings").when(layouts.is_header, "header"),
        layouts.fault,
        F.when(layouts.field_count > layouts.width, "too_many"),
    )
    invalid = lines.withColumns(
        {"reason": reason, "field_count": layouts.field_count}
    ).filter("reason IS NOT NULL")
    # Only ids are shuffled by key, and the join key is the unique line id, so hot keys don't cause skew.
    fatal_ids = (
        get_data_lines(lines, layouts)
        .groupBy(*_BATCH_KEY)
        .agg(
            F.max("line_id").alias("line_id"),
            F.max_by(layouts.fault.isNotNull(), "line_id").alias("fatal"),
        )
        .filter("fatal")
        .select("line_id", "fatal")
    )
    return invalid.join(fatal_ids, "line_id", "left").selectExpr(
        "line_id",
        *BATCH_KEY_COLUMNS,
        "reason",
        "field_count",
        "fatal IS NOT NULL AS fatal",
        "line",
    )


def audit_batches(lines: DataFrame, layouts: Layouts) -> DataFrame:
    """Break down each batch's line count into header, superseded, rejected and loadable lines.

    ``truncated_lines`` are loadable lines with extra fields, and ``cell_count`` is the number of
    cells a load would write. The line text is never shuffled.
    """
    key_stats = (
        lines.filter(layouts.configured)
        .groupBy(
            F.when(~layouts.is_header, layouts.key).alias("row_key"), *BATCH_KEY_COLUMNS
        )
        .agg(
            F.count("*").alias("lines"),
            F.max_by(layouts.field_count - layouts.width, "line_id").alias("surplus"),
        )
    )
    batch_totals = key_stats.groupBy(*BATCH_KEY_COLUMNS).agg(
        F.expr("sum(lines) AS line_count"),
        F.expr("sum(if(row_key IS NULL, lines, 0)) AS header_lines"),
        F.expr("sum(if(row_key IS NULL, 0, lines - 1)) AS superseded_lines"),
        F.expr(
            "count_if(row_key = '' OR (row_key != '' AND surplus < 0)) AS rejected_lines"
        ),
        F.expr("count_if(row_key != '' AND surplus >= 0) AS loadable_lines"),
        F.expr("count_if(row_key != '' AND surplus > 0) AS truncated_lines"),
    )
    return batch_totals.withColumn(
        "cell_count", F.col("loadable_lines") * (layouts.width - 1)
    )


def find_duplicate_key_conflicts(lines: DataFrame, layouts: Layouts) -> DataFrame:
    """Find columns with conflicting values among a batch's loadable lines for the same key.

    In these columns, deduplicating to the last line loses information. Only lines with duplicate
    keys are exploded into fields, and the join is salted for hot keys.
    """
    valid_lines = get_data_lines(lines, layouts).filter(layouts.fault.isNull())
    duplicate_keys = valid_lines.groupBy(*_BATCH_KEY).count().filter("count > 1")
    records = lookup_join(valid_lines, duplicate_keys, _BATCH_KEY, ["line_id"]).select(
        *_BATCH_KEY, "line_id", layouts.fields.alias("fields")
    )
    value_stats = (
        explode_fields(records, layouts.slots)
        .groupBy(*_BATCH_KEY, "qualifier", "value")
        .agg(
            F.count("*").alias("lines"),
            F.min("line_id").alias("first_id"),
            F.max("line_id").alias("last_id"),
        )
    )
    column_stats = value_stats.groupBy(*_BATCH_KEY, "qualifier").agg(
        F.sum("lines").alias("line_count"),
        F.count("*").alias("distinct_values"),
        F.min_by("value", "first_id").alias("first_value"),
        F.max_by("value", "last_id").alias("last_value"),
    )
    return column_stats.filter("distinct_values > 1").select(
        *BATCH_KEY_COLUMNS,
        "row_key",
        "qualifier",
        "line_count",
        "distinct_values",
        "first_value",
        "last_value",
    )


def find_type_mismatches(
    lines: DataFrame, spec: LoadSpec, schema: StructType
) -> DataFrame:
    """Find fields in a table's lines whose format doesn't match the source column's data type.

    Every line with enough fields is checked, superseded or not, and missing values always pass.
    ``expected`` holds the expected type category.
    """
    layouts = Layouts([spec])
    non_string_fields = [
        (field_index, field.dataType)
        for field_index, field in enumerate(find_fields(schema, spec.columns))
        if not isinstance(field.dataType, StringType)
    ]
    types = list(dict.fromkeys(dtype for _, dtype in non_string_fields))
    field_specs = constant(
        [
            {
                "field_no": i,
                "qualifier": spec.columns[i],
                "expected": get_type_category(dtype),
                "type_no": types.index(dtype),
            }
            for i, dtype in non_string_fields
        ],
        "array<struct<field_no: int, qualifier: string, expected: string, type_no: int>>",
    )
    value = F.col("value")
    checks = (
        F.when(F.col("type_no") == i, is_well_formed(value, dtype))
        for i, dtype in enumerate(types)
    )
    records = (
        get_data_lines(lines, layouts)
        .filter(layouts.field_count >= layouts.width)
        .select("line_id", "data_date", "row_key", layouts.fields.alias("fields"))
    )
    return (
        explode_fields(records, field_specs)
        .filter(~is_missing(value) & ~F.coalesce(*checks, F.lit(True)))
        .select("line_id", "qualifier", "data_date", "row_key", "expected", "value")
    )


def profile_columns(lines: DataFrame, layouts: Layouts) -> DataFrame:
    """Compute exact column statistics for each batch, using only lines with the expected field count.

    ``missing_change`` is the change in the missing value rate since the table's previous batch,
    which helps detect drift in an export.
    """
    group_keys = [*BATCH_KEY_COLUMNS, "field_no"]
    value_counts = (
        get_data_lines(lines, layouts)
        .filter(layouts.field_count == layouts.width)
        .select(
            *BATCH_KEY_COLUMNS, F.posexplode(layouts.fields).alias("field_no", "field")
        )
        .groupBy(
            *group_keys,
            F.when(~is_missing(F.col("field")), F.col("field")).alias("value"),
        )
        .agg(F.count("*").alias("lines"))
    )
    profiles = value_counts.groupBy(*reversed(group_keys)).agg(
        F.expr("sum(lines) AS value_count"),
        F.expr("sum(if(value IS NULL, lines, 0)) AS missing_count"),
        F.expr("count(value) AS distinct_count"),
        F.expr("bigint(max(octet_length(value))) AS max_bytes"),
        F.expr("min(value) AS min_value"),
        F.expr("max(value) AS max_value"),
    )
    missing_rate = F.col("missing_count") / F.col("value_count")
    column_window = Window.partitionBy("table_name", "field_no").orderBy("data_date")
    return profiles.select(
        *BATCH_KEY_COLUMNS,
        F.get(layouts.columns, F.col("field_no")).alias("qualifier"),
        *profiles.columns[len(group_keys) :],
        (missing_rate - F.lag(missing_rate).over(column_window)).alias(
            "missing_change"
        ),
    )
