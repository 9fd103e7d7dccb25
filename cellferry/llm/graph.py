"""Cluster similar items without enumerating all pairs, using only DataFrame operations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellferry.llm.scratch import ScratchSpace, broadcast_table_if_small

TILE_KEY = ["bucket", "tile_row", "tile_column"]


def find_connected_components(
    scratch: ScratchSpace, input_edges: DataFrame
) -> DataFrame:
    """Run distributed union-find over ``input_edges``, two columns of integer node ids.

    Each iteration attaches every root to its smallest neighbour, compresses paths and contracts edges.
    A root that is not merged in one iteration is merged in the next, so the iteration count is logarithmic.

    Returns:
        A table of ``node`` and ``root``, the smallest node of its component. Roots have no row.
    """
    edges = scratch.table(_orient_edges(input_edges))
    forest = None
    while forest is None or not edges.isEmpty():
        merges = _compress_paths(
            scratch,
            edges.groupBy(F.col("high").alias("node")).agg(F.min("low").alias("root")),
        )
        stale_tables = [edges] if forest is None else [edges, forest, merges]
        forest = (
            merges
            if forest is None
            else scratch.table(map_to_roots(forest, merges, "root").unionByName(merges))
        )
        edges = scratch.table(
            _orient_edges(
                map_to_roots(map_to_roots(edges, merges, "high"), merges, "low")
            )
        )
        scratch.discard(*stale_tables)
    return forest


def map_to_roots(df: DataFrame, forest: DataFrame, column: str) -> DataFrame:
    """Replace the nodes in ``column`` with their roots."""
    parents = forest.select(F.col("node").alias(column), F.col("root").alias("_root"))
    return (
        df.join(parents, column, "left")
        .withColumn(column, F.coalesce("_root", column))
        .select(*df.columns)
    )


def find_unresolved_members(
    scratch: ScratchSpace, members: DataFrame, tile_size: int
) -> DataFrame:
    """Return the members of buckets that have more than one label and so still need comparisons.

    Args:
        members: ``bucket``, ``node`` and ``label``. Nodes with the same label are known to be connected.
        tile_size: The average number of members on each side of a tile. See :func:`assign_tiles`.

    Returns:
        A table of those rows. ``loose`` flags rows whose label is not their bucket's most frequent one.
    """
    buckets = (
        members.groupBy("bucket", "label")
        .count()
        .groupBy("bucket")
        .agg(
            F.sum("count").alias("size"),
            F.max(F.struct("count", "label")).alias("main"),
        )
        .filter("size > main.count")
        .selectExpr(
            "bucket",
            "main.label AS main_label",
            f"ceil((size - main.count) / {tile_size}) AS tile_rows",
            f"ceil(size / {tile_size}) AS tile_columns",
        )
    )
    unresolved = members.join(
        broadcast_table_if_small(scratch.table(buckets)), "bucket"
    )
    return scratch.table(
        unresolved.withColumn("loose", F.col("label") != F.col("main_label")).drop(
            "main_label"
        )
    )


def assign_tiles(members: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Tile the output of :func:`find_unresolved_members` and return both sides of a join on ``TILE_KEY``.

    Each ``loose`` member is paired with each member of its bucket in exactly one tile. Members with
    the main label are never paired with each other, so a huge bucket of connected duplicates needs
    no comparisons, and any other bucket is split across as many tasks as it needs.
    """

    def replicate_across_tiles(
        df: DataFrame, hash_axis: str, explode_axis: str
    ) -> DataFrame:
        hashed_index = F.pmod(F.xxhash64("node"), f"{hash_axis}s").alias(hash_axis)
        exploded_index = F.explode(
            F.sequence(F.lit(0).cast("long"), F.col(f"{explode_axis}s") - 1)
        ).alias(explode_axis)
        return df.select("*", hashed_index, exploded_index).drop(
            "tile_rows", "tile_columns"
        )

    return replicate_across_tiles(
        members.filter("loose"), "tile_row", "tile_column"
    ), replicate_across_tiles(members, "tile_column", "tile_row")


def _orient_edges(edges: DataFrame) -> DataFrame:
    endpoints = edges.columns
    return (
        edges.select(
            F.greatest(*endpoints).alias("high"), F.least(*endpoints).alias("low")
        )
        .filter("high > low")
        .distinct()
    )


def _compress_paths(scratch: ScratchSpace, parents: DataFrame) -> DataFrame:
    """Apply pointer jumping until every node points directly to its root."""
    forest = scratch.table(parents)
    while not forest.join(
        forest.select(F.col("node").alias("root")), "root", "left_semi"
    ).isEmpty():
        previous_forest = forest
        forest = scratch.table(map_to_roots(forest, forest, "root"))
        scratch.discard(previous_forest)
    return forest
