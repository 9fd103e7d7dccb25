"""Embed settings in the query plan as literals so they can be applied without a join."""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def constant(value: Any, data_type: str) -> Column:
    """Build a single literal from a nested list or dict. Catalyst constant-folds the JSON parsing."""
    return F.from_json(F.lit(json.dumps(value)), data_type, {"mode": "FAILFAST"})


def lookup_by_table(values_by_table: Mapping[str, Any], data_type: str) -> Column:
    """Look up each row's ``table_name`` in ``values_by_table``; null if there is no entry.

    The lookup is a linear scan, which is faster than a join for the tens or hundreds of tables in one job.
    """
    return constant(dict(values_by_table), f"map<string, {data_type}>")[
        F.col("table_name")
    ]


def create_constant_df(
    spark: SparkSession, rows: Sequence[Mapping[str, Any]], schema: str
) -> DataFrame:
    """Create a small DataFrame of settings or per-batch metrics without using a Python worker."""
    return spark.range(1, numPartitions=1).select(
        F.inline(constant(rows, f"array<struct<{schema}>>"))
    )


def quote_identifier(name: str) -> str:
    """Quote a column name with backticks so dots and spaces are treated literally."""
    return "`" + name.replace("`", "``") + "`"
