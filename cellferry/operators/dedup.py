"""Deduplicate rows by key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from cellferry.functions.literals import quote_identifier


def dedup_last(
    df: DataFrame, key: str | Sequence[str], order_by: str | Sequence[str]
) -> DataFrame:
    """Keep the row with the highest ``order_by`` for each ``key``, without combining fields across rows.

    Nulls sort lowest, and ties are broken by the remaining columns in descending order, so the result
    doesn't depend on partitioning.

    Spark optimizes the ``row_number() = 1`` filter with a partial window group limit: each task keeps
    only its top row per key before the shuffle, so even a heavily skewed key shuffles just one row
    per task. On wide rows this is several times faster than aggregating with ``max(struct(...))``.
    """
    keys = [key] if isinstance(key, str) else list(key)
    sort_columns = [order_by] if isinstance(order_by, str) else list(order_by)
    sort_columns += [
        name for name in df.columns if name not in keys and name not in sort_columns
    ]
    partition_sql = ", ".join(map(quote_identifier, keys))
    order_sql = ", ".join(
        f"{quote_identifier(name)} DESC" for name in sort_columns or keys
    )
    ranked_df = df.selectExpr(
        "*",
        f"row_number() OVER (PARTITION BY {partition_sql} ORDER BY {order_sql}) AS _rank",
    )
    return ranked_df.filter("_rank = 1").drop("_rank")
