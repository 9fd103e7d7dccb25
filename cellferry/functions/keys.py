"""Row key expressions: key range lookup and helpers for building composite keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cellferry.functions.literals import constant
from cellferry.functions.text import ascii_lower

KEY_SEPARATOR = "|"


def find_range_id(key: Column, split_keys: Column, max_split_keys: int) -> Column:
    """Return the range ID of ``key``: the number of ascending ``split_keys`` at or below it in UTF-8 byte order.

    Uses binary search, so a table with 16,000 ranges needs 14 comparisons per key.
    ``max_split_keys`` is an upper bound on the array length. A null array maps to range 0.
    """
    if not max_split_keys:
        return F.lit(0)

    def advance(index: Column, step: Column) -> Column:
        next_index = index + step
        return F.when(
            F.try_element_at(split_keys, next_index) <= key, next_index
        ).otherwise(index)

    steps = [1 << bit for bit in reversed(range(max_split_keys.bit_length()))]
    return F.aggregate(constant(steps, "array<int>"), F.lit(0), advance)


def composite_key(*parts: Column) -> Column:
    """Concatenate the parts into a pipe-delimited row key; null if any part is null."""
    separator = F.lit(KEY_SEPARATOR)
    tokens = [token for part in parts for token in (separator, part.cast("string"))]
    return F.concat(*tokens[1:])


def reversed_time(timestamp: Column) -> Column:
    """Format a timestamp as ``yyyyMMddHHmmss`` with each digit d replaced by 9 - d, so the newest sorts first."""
    return F.translate(
        F.substring_index(timestamp.cast("string"), ".", 1),
        "0123456789-: ",
        "9876543210",
    )


def normalize_key(key: Column) -> Column:
    """Trim surrounding spaces, then strip leading zeros and lowercase ASCII letters."""
    return ascii_lower(F.ltrim(F.trim(key), F.lit("0")))
