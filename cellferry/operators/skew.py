"""Salted joins for tables skewed by a few hot keys.

Spark's built-in skew handling doesn't apply when the other side is an aggregate over the join key or
when the next step groups by that key. Both are typical of lookups in a wide-column table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellferry.runtime import materialize_with_counts

ROWS_PER_SALT = 20_000
MAX_SALTS = 20_000
MAX_BUSY_KEYS = 50_000
MAX_BROADCAST_ROWS = 1_000_000


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Materialize a narrow DataFrame and broadcast it if it has few enough rows; otherwise joins shuffle it."""
    df, counts = materialize_with_counts(df, rows="true")
    return F.broadcast(df) if counts["rows"] <= MAX_BROADCAST_ROWS else df


def busy_keys(
    df: DataFrame,
    keys: Sequence[str],
    rows_per_salt: int = ROWS_PER_SALT,
    counted: bool = False,
) -> DataFrame:
    """Return the hash of each hot key and its number of salt buckets, ``_salts``.

    The result has two numeric columns and at most ``MAX_BUSY_KEYS`` rows, so it is safe to broadcast.
    It only affects partitioning: an unlisted key is still processed in full, and is either small
    or accounts for at most ``1 / MAX_BUSY_KEYS`` of the table. Set ``counted`` if ``df`` is
    already aggregated to one row per key with a ``count`` column.
    """
    key_hash = F.xxhash64(*keys).alias("_key_hash")
    return (
        (df.select(key_hash, "count") if counted else df.groupBy(key_hash).count())
        .filter(f"count > {rows_per_salt}")
        .orderBy(F.desc("count"), "_key_hash")
        .limit(MAX_BUSY_KEYS)
        .selectExpr(
            "_key_hash", f"least(ceil(count / {rows_per_salt}), {MAX_SALTS}) AS _salts"
        )
    )


def with_salt_count(df: DataFrame, keys: Sequence[str], busy: DataFrame) -> DataFrame:
    """Add the salt bucket count ``_salts``, which defaults to 1 for keys not listed by :func:`busy_keys`."""
    joined_df = df.withColumn("_key_hash", F.xxhash64(*keys)).join(
        F.broadcast(busy), "_key_hash", "left"
    )
    return joined_df.drop("_key_hash").fillna({"_salts": 1})


def lookup_join(
    fact_df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    salt_cols: Sequence[str],
    how: str = "inner",
    busy: DataFrame | None = None,
) -> DataFrame:
    """Join ``fact_df`` to a ``lookup_df`` of any size with one row per key, salting hot keys.

    Args:
        fact_df: The potentially skewed side. It is read twice and must not change between reads.
        lookup_df: The side whose rows are replicated once per salt, for hot keys only.
        keys: The join keys, which must have the same names on both sides.
        salt_cols: Columns of ``fact_df`` that vary within a key. The salt is derived from their
            hash, so a retried task sends every row to the same partition.
        how: ``inner`` or ``left``.
        busy: Precomputed :func:`busy_keys`, if available from a cheaper DataFrame than ``fact_df``.
    """
    if busy is None:
        busy = busy_keys(fact_df, keys)
    salted_df = with_salt_count(fact_df, keys, busy).withColumn(
        "_salt", F.pmod(F.xxhash64(*salt_cols), "_salts")
    )
    replicated_df = with_salt_count(lookup_df, keys, busy).selectExpr(
        "*", "explode(sequence(0L, _salts - 1)) AS _salt"
    )
    return (
        salted_df.drop("_salts")
        .join(replicated_df.drop("_salts"), [*keys, "_salt"], how)
        .drop("_salt")
    )
