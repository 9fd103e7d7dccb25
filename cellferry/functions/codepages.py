"""Legacy code page conversion and parsing of quoted CSV records from database dumps.

Spark supports these code pages only when two compatibility settings are enabled. Expressions
capture the settings at analysis time, so add them to a DataFrame with :func:`with_transcoded`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellferry.errors import InvalidArgumentError
from cellferry.functions.text import literal_pattern
from cellferry.runtime import session_settings

# Simplified Chinese encoding used by database dumps (code page 1383).
SIMPLIFIED_CHINESE = "GB2312"

# Decoders substitute this character for bytes that are invalid in the code page.
REPLACEMENT_CHARACTER = chr(0xFFFD)

QUOTE = '"'

_LEGACY_CHARSET_CONF = {
    "spark.sql.legacy.javaCharsets": "true",
    "spark.sql.legacy.codingErrorAction": "true",
}


def with_transcoded(df: DataFrame, **columns: Column) -> DataFrame:
    """Add columns that encode or decode with any JVM charset, then restore the session configuration."""
    with session_settings(df.sparkSession, _LEGACY_CHARSET_CONF):
        return df.withColumns(columns)


def fits_code_page(text: Column, encoding: str) -> Column:
    """Check whether the code page can encode every character. ASCII text skips the round trip."""
    is_ascii = F.octet_length(text) == F.length(text)
    return is_ascii | (F.decode(F.encode(text, encoding), encoding) == text)


def check_dump_delimiter(delimiter: str) -> None:
    """Reject delimiters that could conflict with quoting or multi-byte characters."""
    if (
        len(delimiter) != 1
        or not delimiter.isascii()
        or delimiter.isalnum()
        or delimiter in '"\r\n.-'
    ):
        raise InvalidArgumentError(f"a dump cannot be delimited by {delimiter!r}")


def unquote_field(field: Column) -> Column:
    """Strip enclosing quotes and unescape doubled quotes. An empty, unquoted field becomes null."""
    unquoted = F.replace(
        field.substr(F.lit(2), F.length(field) - 2), F.lit(2 * QUOTE), F.lit(QUOTE)
    )
    return F.when(field.startswith(QUOTE), unquoted).when(field != "", field)


def leading_fields(record: Column, delimiter: str) -> Column:
    """Extract a record's raw fields, stopping before the first that is neither fully quoted nor free of quotes.

    The record is valid if and only if joining the fields reproduces it. The regex never backtracks,
    so long values match in linear time without growing the stack.
    """
    separator = literal_pattern(delimiter)
    pattern = rf'\G("(?:[^"]++|"")*+"|[^"{separator}]*+){separator}'
    return F.regexp_extract_all(F.concat(record, F.lit(delimiter)), F.lit(pattern), 1)


def split_records(text: Column, delimiter: str) -> Column:
    """Split a file's contents into raw records, without their trailing line feeds.

    Line breaks inside quotes do not end a record. A record with malformed quoting ends at the end of
    its line, so it never consumes the valid records that follow.
    """
    separator = literal_pattern(delimiter)
    field_pattern = rf'(?:"(?:[^"]++|"")*+"|[^"\n{separator}]*+)'
    record_pattern = (
        rf"\G(?!\z)({field_pattern}(?:{separator}{field_pattern})*+|[^\n]*+)(?:\n|\z)"
    )
    return F.regexp_extract_all(text, F.lit(record_pattern), 1)
