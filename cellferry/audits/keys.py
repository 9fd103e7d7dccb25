"""Row key audits: near-duplicate detection and parent chain resolution."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellferry.functions.keys import normalize_key
from cellferry.operators.skew import MAX_BROADCAST_ROWS, lookup_join
from cellferry.runtime import materialize, materialize_with_counts


def find_near_duplicate_keys(staged: DataFrame, stored: DataFrame) -> DataFrame:
    """Find keys within a table that differ only in case, surrounding spaces or leading zeros.

    The store treats these keys as distinct, so one record may be split across several rows. Both
    inputs need ``table_name`` and ``row_key`` and may contain duplicates. ``variants`` counts the
    keys that share the same normalized key (``plain_key``).
    """
    key_occurrences = stored.selectExpr(
        "table_name", "row_key", "true AS is_stored"
    ).union(staged.selectExpr("table_name", "row_key", "false AS is_stored"))
    distinct_keys = materialize(
        key_occurrences.groupBy("table_name", "row_key")
        .agg(
            F.expr("bool_or(is_stored) AS in_target"),
            F.expr("bool_or(NOT is_stored) AS in_staged"),
        )
        .withColumn("plain_key", normalize_key(F.col("row_key")))
    )
    join_keys = ["table_name", "plain_key"]
    duplicate_groups = (
        distinct_keys.groupBy(join_keys)
        .agg(F.count("*").alias("variants"))
        .filter("variants > 1")
    )
    return lookup_join(distinct_keys, duplicate_groups, join_keys, ["row_key"]).select(
        "table_name", "row_key", "plain_key", "variants", "in_target", "in_staged"
    )


def resolve_parent_chains(edges: DataFrame) -> DataFrame:
    """Resolve each ``row_key`` to its root by following ``parent`` references, with no depth limit.

    ``edges`` has one row per key, with a null parent for root keys. The ``state`` is ``rooted`` if
    the path ends at a root key, ``dangling`` if it ends at a key whose parent doesn't exist, and
    ``loop`` if it enters a cycle. ``root`` is the last key on the path and ``depth`` is the number
    of edges to it; both are null for a cycle.

    Uses pointer jumping: each iteration doubles the length of every unresolved path, so a chain of
    a million edges takes twenty iterations. If an iteration resolves no path, the rest must lead
    into cycles, since any acyclic chain would have had a key close enough to its end to resolve.
    """
    edges = materialize(edges.select("row_key", "parent"))
    parent_lookup = edges.selectExpr("row_key AS reached", "parent IS NULL AS is_root")
    initial_paths = edges.filter("parent IS NOT NULL").selectExpr(
        "row_key", "parent AS reached"
    )
    paths, counts = _checkpoint_and_count(
        lookup_join(
            initial_paths, parent_lookup, ["reached"], ["row_key"], "left"
        ).selectExpr(
            "row_key",
            "CASE WHEN is_root IS NULL THEN 'dangling' WHEN is_root THEN 'rooted' END AS state",
            "if(is_root IS NULL, row_key, reached) AS reached",
            "if(is_root IS NULL, 0L, 1L) AS depth",
        )
    )
    resolved = paths.filter("state IS NOT NULL")
    while counts["open"] and counts["closed"]:
        paths, counts = _checkpoint_and_count(
            _extend_paths(paths.filter("state IS NULL"), resolved, counts["open"])
        )
        resolved = resolved.union(paths.filter("state IS NOT NULL"))

    roots = edges.filter("parent IS NULL").selectExpr(
        "row_key", "'rooted' AS state", "row_key AS root", "0 AS depth"
    )
    cyclic_paths = paths.filter("state IS NULL").selectExpr(
        "row_key", "'loop'", "string(NULL)", "int(NULL)"
    )
    return roots.union(
        resolved.selectExpr("row_key", "state", "reached", "int(depth)")
    ).union(cyclic_paths)


def _extend_paths(
    unresolved: DataFrame, resolved: DataFrame, unresolved_count: int
) -> DataFrame:
    """Extend each unresolved path with the path that starts at its current endpoint.

    Many paths may share an endpoint, so the join is salted to handle skew. Once few unresolved paths
    remain, they are broadcast instead, which avoids shuffling the resolved ones.
    """
    next_paths = resolved.union(unresolved).selectExpr(
        "row_key AS reached",
        "state AS next_state",
        "reached AS next_reached",
        "depth AS further",
    )
    if unresolved_count <= MAX_BROADCAST_ROWS:
        # Without rebalancing, the union would double the number of partitions in every iteration.
        joined = (
            F.broadcast(unresolved)
            .join(next_paths, "reached")
            .hint("rebalance", "row_key")
        )
    else:
        joined = lookup_join(unresolved, next_paths, ["reached"], ["row_key"])
    return joined.selectExpr(
        "row_key",
        "next_state AS state",
        "next_reached AS reached",
        "depth + further AS depth",
    )


def _checkpoint_and_count(paths: DataFrame) -> tuple[DataFrame, dict[str, int]]:
    """Truncate an iteration's lineage and count its unresolved (``open``) and resolved (``closed``) paths."""
    return materialize_with_counts(
        paths, open="state IS NULL", closed="state IS NOT NULL"
    )
