"""Column expressions for delimited text with literal delimiters, no quoting and no trimming."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

# Represents null in database client output.
NULL_MARKER = "NULL"

# Escape sequences a database client uses for characters that would break its tab-separated output.
# The backslash must come first to avoid double escaping.
CLIENT_ESCAPES = {"\\": "\\\\", "\t": "\\t", "\n": "\\n", "\r": "\\r"}

# Text readers strip a byte order mark (BOM) at the start of a file, which would alter a row key. Lines
# starting with a BOM get a guard prefix: a Unicode noncharacter, which is reserved for internal use.
BYTE_ORDER_MARK = chr(0xFEFF)
LINE_GUARD = chr(0xFDD0)


def literal_pattern(delimiter: str) -> str:
    """Return a regex that matches ``delimiter`` literally.

    Backslash escaping lets the JVM split on a single character without compiling a pattern.
    """
    return "".join(
        f"\\{char}" if char.isascii() and not char.isalnum() else char
        for char in delimiter
    )


def split_fields(line: Column, delimiter: str) -> Column:
    """Split a line into fields, keeping trailing empty fields."""
    return F.split(line, literal_pattern(delimiter), -1)


def first_field(line: Column, delimiter: Column) -> Column:
    """Return the text before the first delimiter, or the whole line if there is none."""
    return F.call_function("substring_index", line, delimiter, F.lit(1))


def count_fields(line: Column, delimiter: Column) -> Column:
    """Count the fields in a line without splitting it."""
    delimiter_bytes = F.octet_length(line) - F.octet_length(F.replace(line, delimiter))
    return (delimiter_bytes / F.octet_length(delimiter)).cast("int") + 1


def has_line_break(text: Column) -> Column:
    """Check whether the text contains a carriage return or line feed."""
    return text.contains("\n") | text.contains("\r")


def is_missing(field: Column) -> Column:
    """Check whether a field represents a source null: an empty string or ``NULL_MARKER``."""
    return field.isin("", NULL_MARKER)


def ascii_lower(text: Column) -> Column:
    """Lowercase A to Z, leaving all other characters unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def client_escape(value: Column) -> Column:
    """Escape backslashes, tabs, line feeds and carriage returns with a backslash."""
    for char, escape in CLIENT_ESCAPES.items():
        value = F.replace(value, F.lit(char), F.lit(escape))
    return value


def client_unescape(field: Column) -> Column:
    """Unescape tabs, line feeds and backslashes from left to right, leaving other backslashes unchanged."""

    def unescape_segment(segment: Column) -> Column:
        return F.replace(
            F.replace(segment, F.lit("\\t"), F.lit("\t")), F.lit("\\n"), F.lit("\n")
        )

    unescaped = F.array_join(
        F.transform(split_fields(field, "\\\\"), unescape_segment), "\\"
    )
    return F.when(field.contains("\\"), unescaped).otherwise(field)


def guard_line(line: Column) -> Column:
    """Prefix ``LINE_GUARD`` where needed so the line round-trips even as the first line of a text file."""
    needs_guard = line.startswith(BYTE_ORDER_MARK) | line.startswith(LINE_GUARD)
    return F.when(needs_guard, F.concat(F.lit(LINE_GUARD), line)).otherwise(line)


def unguard_line(line: Column) -> Column:
    """Remove the prefix added by :func:`guard_line`."""
    return F.when(line.startswith(LINE_GUARD), F.substr(line, F.lit(2))).otherwise(line)
