"""Parse and serialize delimited lines. Quotes are treated as literal characters and nothing is trimmed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellferry.errors import InvalidArgumentError
from cellferry.functions.literals import quote_identifier
from cellferry.functions.text import (
    count_fields,
    first_field,
    has_line_break,
    split_fields,
)
from cellferry.operators.dedup import dedup_last
from cellferry.settings import Layouts
from cellferry.settings.batches import BATCH_KEY_COLUMNS


def redelimit(lines: DataFrame, old: str = "\t", new: str | Column = ",") -> DataFrame:
    """Replace every ``old`` delimiter with ``new``. Occurrences of ``new`` inside values are not escaped."""
    _check_delimiter(old)
    return lines.withColumn("line", F.replace("line", F.lit(old), F.lit(new)))


def extract_row_key(lines: DataFrame, delimiter: str | Column) -> DataFrame:
    """Add each line's first field as ``row_key``, without normalization: ``1`` and ``01`` are distinct keys."""
    _check_delimiter(delimiter)
    return lines.withColumn("row_key", first_field(F.col("line"), F.lit(delimiter)))


def parse_fields(
    lines: DataFrame,
    columns: Sequence[str],
    delimiter: str,
    on_short: str = "error",
    on_long: str = "truncate",
    header: bool = False,
) -> DataFrame:
    """Replace ``line`` with ``row_key``, one column per non-key field and ``field_count``.

    Args:
        lines: DataFrame with a ``line`` column. Other columns are preserved.
        columns: Field names, starting with the key.
        delimiter: Literal field separator.
        on_short: Policy for too few fields: ``error``, ``drop`` or ``pad`` with nulls. A line with an
            empty key raises under ``error`` and is dropped otherwise.
        on_long: Policy for too many fields: ``truncate``, ``drop`` or ``error``.
        header: Whether to drop header lines, which equal the column names joined by the delimiter.
    """
    _check_delimiter(delimiter)
    if on_short not in ("error", "drop", "pad") or on_long not in (
        "truncate",
        "drop",
        "error",
    ):
        raise InvalidArgumentError(
            f"unknown way to treat lines: {on_short=}, {on_long=}"
        )
    line = F.col("line")
    field_count = count_fields(line, F.lit(delimiter))

    def apply_policy(policy: str, message: str) -> Column:
        if policy == "error":
            return F.raise_error(F.concat(F.lit(f"{message}: "), line))
        return F.lit(policy != "drop")

    # Validate in a filter, because an unused column would be pruned and never raise.
    valid_lines = lines.filter(
        F.when(F.lit(header) & (line == delimiter.join(columns)), False)
        .when(
            (line == "") | line.startswith(delimiter),
            apply_policy(on_short.replace("pad", "drop"), "empty key"),
        )
        .when(field_count < len(columns), apply_policy(on_short, "too few fields"))
        .when(field_count > len(columns), apply_policy(on_long, "too many fields"))
        .otherwise(True)
    )
    quoted_names = map(quote_identifier, ["row_key", *columns[1:]])
    return valid_lines.withColumn("line", split_fields(line, delimiter)).selectExpr(
        *(
            quote_identifier(name)
            for name in lines.columns
            if name not in ("line", "row_key")
        ),
        *(
            f"get(line, {field_no}) AS {name}"
            for field_no, name in enumerate(quoted_names)
        ),
        "size(line) AS field_count",
    )


def get_data_lines(lines: DataFrame, layouts: Layouts) -> DataFrame:
    """Return the non-header lines of configured tables, with ``row_key`` added."""
    return extract_row_key(
        lines.filter(layouts.configured & ~layouts.is_header), layouts.delimiter
    )


def get_keyed_lines(lines: DataFrame, layouts: Layouts) -> DataFrame:
    """Return the lines from :func:`get_data_lines` that have a non-empty key."""
    return get_data_lines(lines, layouts).filter(F.col("row_key") != "")


def get_latest_lines(
    lines: DataFrame, layouts: Layouts, detect_headers: bool = True
) -> DataFrame:
    """Return the last line per batch and key, with a rejection ``reason`` that is null for valid lines.

    Validation runs after deduplication, so a malformed line superseded by a later one is ignored.
    Headers get a null key and the reason ``header``, so header-only batches still appear in the
    result. If ``detect_headers`` is false, headers are treated as data.
    """
    row_key = F.when(~layouts.is_header, layouts.key) if detect_headers else layouts.key
    keyed_lines = lines.filter(layouts.configured).select(
        *BATCH_KEY_COLUMNS, row_key.alias("row_key"), "line_id", "line"
    )
    reason = F.when(F.col("row_key").isNull(), "header").otherwise(layouts.fault)
    if not all(spec.unique_key for spec in layouts):
        keyed_lines = dedup_last(
            keyed_lines, ["row_key", *BATCH_KEY_COLUMNS], "line_id"
        )
    return keyed_lines.withColumn("reason", reason)


def join_fields(
    records: DataFrame, layouts: Layouts, null_value: str = ""
) -> DataFrame:
    """Add each record's serialized ``line`` and a rejection ``reason`` that is null if it round-trips.

    Re-splitting the line also detects values that end with part of a multi-character delimiter.
    """
    null_text = F.lit(null_value)
    line = F.call_function("array_join", F.col("fields"), layouts.delimiter, null_text)
    expected_fields = F.transform("fields", lambda field: F.coalesce(field, null_text))
    reason = (
        F.when(has_line_break(F.col("line")), "line_break")
        .when(layouts.field_count != F.size("fields"), "delimiter")
        .when(
            (F.length(layouts.delimiter) > 1) & (layouts.fields != expected_fields),
            "delimiter",
        )
    )
    return records.withColumn("line", line).withColumn("reason", reason)


def _check_delimiter(delimiter: str | Column) -> None:
    if isinstance(delimiter, str) and not delimiter:
        raise InvalidArgumentError("the delimiter is empty")
