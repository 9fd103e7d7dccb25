"""Format typed values as cell strings and parse them back.

Integers are formatted as plain digits, decimals with their scale, floats without scientific notation and
timestamps as ``yyyy-MM-dd HH:mm:ss``. Keys also retain fractional seconds, so distinct keys stay
distinct. Formatting is independent of locale and session time zone: zone-aware timestamps use UTC.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegralType,
    MapType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from cellferry.errors import InvalidSettingsError
from cellferry.functions.literals import quote_identifier

# Regex for the string format of each type category.
FORMAT_PATTERNS = {
    "integer": r"\A-?[0-9]+\z",
    "decimal": r"\A-?[0-9]+(\.[0-9]{1,%d})?\z",
    "timestamp": r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z",
    "date": r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z",
}

_TIMESTAMP_TYPES = (TimestampType, TimestampNTZType)


def find_fields(schema: StructType, names: Sequence[str]) -> list[StructField]:
    """Resolve ``names`` to schema fields case-insensitively, as in SQL, preferring an exact match."""
    fields_by_name = {field.name: field for field in schema}
    fields_by_lower_name = {field.name.lower(): field for field in schema}
    missing_columns = [
        name for name in names if name.lower() not in fields_by_lower_name
    ]
    if missing_columns:
        raise InvalidSettingsError(f"the source lacks the columns {missing_columns}")
    return [
        fields_by_name.get(name) or fields_by_lower_name[name.lower()] for name in names
    ]


def format_column_sql(field: StructField, is_key: bool = False) -> str:
    """Build SQL that formats a column as a string, preserving nulls. Binary becomes hex and nested types JSON."""
    column = quote_identifier(field.name)
    if isinstance(field.dataType, TimestampType):
        column = f"timestampadd(MICROSECOND, unix_micros({column}), TIMESTAMP_NTZ '1970-01-01 00:00:00')"
    text = f"CAST({column} AS STRING)"
    if isinstance(field.dataType, _TIMESTAMP_TYPES) and not is_key:
        return f"substring_index({text}, '.', 1)"
    if isinstance(field.dataType, (FloatType, DoubleType)):
        return f"if(contains({text}, 'E'), concat(if({column} < 0, '-', ''), {_expand_scientific_notation(column)}), {text})"
    if isinstance(field.dataType, BinaryType):
        return f"hex({column})"
    if isinstance(field.dataType, (ArrayType, MapType, StructType)):
        return f"to_json({column}, map('timeZone', 'UTC'))"
    return text


def format_key(field: StructField) -> Column:
    """Format a key column as a string."""
    return F.expr(format_column_sql(field, is_key=True))


def format_columns_sql(fields: Sequence[StructField]) -> list[str]:
    """Build a SQL formatting expression for each column, treating the first as the key."""
    return [
        format_column_sql(field, is_key=index == 0)
        for index, field in enumerate(fields)
    ]


def format_fields(fields: Sequence[StructField]) -> Column:
    """Format columns as a single string array, treating the first as the key."""
    return F.expr(
        f"CAST(array({', '.join(format_columns_sql(fields))}) AS ARRAY<STRING>)"
    )


def _expand_scientific_notation(number_sql: str) -> str:
    """Build SQL that converts an absolute value Spark formats like ``1.25E7`` to plain decimal notation."""
    text = f"CAST(abs({number_sql}) AS STRING)"
    digits = f"trim(TRAILING '0' FROM replace(substring_index({text}, 'E', 1), '.'))"
    point_pos = f"(int(substring_index({text}, 'E', -1)) + 1)"
    large_sql = f"concat(rpad({digits}, {point_pos}, '0'), '.', coalesce(nullif(substr({digits}, {point_pos} + 1), ''), '0'))"
    return f"if({point_pos} > 0, {large_sql}, concat('0.', repeat('0', -{point_pos}), {digits}))"


def as_money(amount: Column) -> Column:
    """Round a floating-point amount to two decimal places, half away from zero; null on overflow."""
    return amount.try_cast("decimal(18,2)")


def get_type_category(data_type: DataType) -> str:
    """Return the formatting category of a data type, such as ``integer`` or ``string``."""
    if isinstance(data_type, DecimalType):
        return "decimal" if data_type.scale else "integer"
    if isinstance(data_type, IntegralType):
        return "integer"
    return (
        "timestamp" if isinstance(data_type, _TIMESTAMP_TYPES) else data_type.typeName()
    )


def is_well_formed(text: Column, data_type: DataType) -> Column:
    """Check whether the text matches the string format of ``data_type``. Numbers may be of any length."""
    category = get_type_category(data_type)
    if category == "integer":
        return text.rlike(FORMAT_PATTERNS[category])
    if category == "decimal":
        return text.rlike(FORMAT_PATTERNS[category] % data_type.scale)
    is_castable = text.try_cast(data_type).isNotNull()
    return (
        text.rlike(FORMAT_PATTERNS[category]) & is_castable
        if category in FORMAT_PATTERNS
        else is_castable
    )


def parse_formatted(text: Column, data_type: DataType) -> Column:
    """Parse formatted text as ``data_type``; null if it is malformed or overflows the type."""
    is_valid = is_well_formed(text, data_type)
    if isinstance(data_type, DecimalType):
        integer_digits = F.length(F.ltrim(F.substring_index(text, ".", 1), F.lit("-")))
        is_valid &= integer_digits <= max(data_type.precision - data_type.scale, 1)
    if isinstance(data_type, TimestampType):
        text = F.concat(text, F.lit("Z"))
    return F.when(is_valid, text.try_cast(data_type))
