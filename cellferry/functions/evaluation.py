"""Prevent expensive expressions from being evaluated more than once per row."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def evaluate_once(expr: Column) -> Column:
    """Wrap ``expr`` in a single-row generator. A projection can contain only one such column.

    Catalyst inlines a regular column's expression into every filter and lambda that references it,
    so it is re-evaluated per reference or per array element. Generators are never inlined.
    """
    return F.explode(F.array(expr))
