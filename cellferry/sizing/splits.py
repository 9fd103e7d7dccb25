"""Plan split keys. Input DataFrames have ``table_name`` and ``row_key`` and may contain duplicate keys.

Rows are aggregated per key before the global sort, so hot keys do not cause task skew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cellferry.functions.literals import lookup_by_table
from cellferry.operators.ordering import assign_key_ranges, with_positions
from cellferry.runtime import collect_bounded, materialize
from cellferry.settings import Catalog

_RANGE_KEY_COLUMNS = ["table_name", "range_id"]

# The key intervals [low, high) that contain the key at ``position``, one per bisection level.
_BISECTION_EXPR = """aggregate(
    sequence(0, int(ceil(log2(group_size)))),
    array(named_struct('low', 0L, 'high', group_size)),
    (path, level) -> array_append(path, if(
        position < (path[level].low + path[level].high) DIV 2,
        named_struct('low', path[level].low, 'high', (path[level].low + path[level].high) DIV 2),
        named_struct('low', (path[level].low + path[level].high) DIV 2, 'high', path[level].high))))"""


def plan_splits_by_key_count(keys: DataFrame, ranges: int = 16) -> DataFrame:
    """Return split keys that divide each table into ``ranges`` ranges whose key counts differ by at most one.

    ``keys_below`` is the number of distinct keys below each split key. Tables with too few keys get no splits.
    """
    ranked_df = with_positions(
        keys.select("table_name", "row_key").distinct(), ["table_name"], ["row_key"]
    )
    return (
        ranked_df.withColumn(
            "split_no",
            F.expr(f"int((position * {ranges} + group_size - 1) DIV group_size)"),
        )
        .filter(
            f"group_size >= {ranges} AND split_no > 0 AND position = (split_no * group_size) DIV {ranges}"
        )
        .selectExpr(
            "table_name", "split_no", "row_key AS split_key", "position AS keys_below"
        )
    )


def plan_splits_by_row_count(
    cells: DataFrame, ranges: int = 16, error: float = 0.008
) -> DataFrame:
    """Return split keys that balance each table's ``stored_rows`` as evenly as key boundaries allow.

    Split n is a key with a row within ``error`` of the table's n / ``ranges`` quantile, so a key that
    spans several quantiles is repeated. Spark's quantile sketches only support numeric values, so each
    partition sorts its own keys and samples every k-th one. The rank error is less than
    k rows per partition, and k is chosen per table to keep the total within ``error``.
    """
    keys_df = cells.select("table_name", "row_key")
    partition_counts_df = keys_df.groupBy("table_name", F.spark_partition_id()).count()
    table_sizes = collect_bounded(
        partition_counts_df.groupBy("table_name").agg(F.sum("count"), F.count("*")),
        "tables",
    )
    stride = lookup_by_table(
        {
            table: max(1, int(error / 2 * num_rows / num_partitions))
            for table, num_rows, num_partitions in table_sizes
        },
        "bigint",
    )
    indexed_df = keys_df.sortWithinPartitions("table_name", "row_key").withColumn(
        "place", F.monotonically_increasing_id()
    )
    sample_counts_df = (
        indexed_df.filter(F.col("place") % stride == 0)
        .groupBy("table_name", "row_key")
        .count()
    )
    return (
        with_positions(sample_counts_df, ["table_name"], ["row_key"], "count")
        .selectExpr(
            "*",
            f"int((weight_before * {ranges}) DIV group_weight) + 1 AS first_mark",
            f"least(int(((weight_before + count) * {ranges}) DIV group_weight), {ranges - 1}) AS last_mark",
        )
        .filter("first_mark <= last_mark")
        .selectExpr(
            "table_name",
            "explode(sequence(first_mark, last_mark)) AS split_no",
            "row_key AS split_key",
        )
        .withColumn(
            "stored_rows",
            lookup_by_table(
                {table: num_rows for table, num_rows, _ in table_sizes}, "bigint"
            ),
        )
    )


def split_oversized_ranges(
    cells: DataFrame, catalog: Catalog, parts: int = 64
) -> DataFrame:
    """Bisect key ranges by key count until each has at most 1 / ``parts`` of its table's rows or a single key.

    Returns all resulting ranges, including empty ones, with ``key_count``, ``stored_rows`` and the
    bisection ``depth``. The first range starts at the empty string.
    """
    key_counts_df = (
        cells.filter(catalog.listed).groupBy("table_name", "row_key").count()
    )
    ranked_df = materialize(
        with_positions(
            assign_key_ranges(key_counts_df, catalog),
            _RANGE_KEY_COLUMNS,
            ["row_key"],
            "count",
        )
    )
    sizes_df = (
        ranked_df.filter("position = 0")
        .select(*_RANGE_KEY_COLUMNS, "group_size", "group_weight")
        .withColumn(
            "table_rows", F.sum("group_weight").over(Window.partitionBy("table_name"))
        )
    )
    starts_df = catalog.ranges(cells.sparkSession).selectExpr(
        *_RANGE_KEY_COLUMNS,
        "coalesce(start_key, '') AS start_key",
        "0L AS position",
        "0L AS weight_before",
        "0 AS depth",
    )
    # The broadcast has one row per catalog range, and a table has at most a few thousand split points.
    bounds_df = starts_df.unionByName(
        _find_bisection_keys(ranked_df, sizes_df, parts)
    ).join(F.broadcast(sizes_df), _RANGE_KEY_COLUMNS, "left")
    table_window = Window.partitionBy("table_name").orderBy("start_key")
    next_split = F.lead(
        F.expr("if(depth > 0, struct(position, weight_before, depth), NULL)")
    ).over(table_window)
    return bounds_df.withColumns(
        {"end_key": F.lead("start_key").over(table_window), "next_cut": next_split}
    ).selectExpr(
        "table_name",
        "start_key",
        "end_key",
        "coalesce(next_cut.position, group_size, 0) - position AS key_count",
        "coalesce(next_cut.weight_before, group_weight, 0) - weight_before AS stored_rows",
        "greatest(depth, next_cut.depth) AS depth",
    )


def _find_bisection_keys(
    ranked_keys: DataFrame, range_sizes: DataFrame, parts: int
) -> DataFrame:
    """Find the split keys that recursive bisection would produce, without iterating.

    A quantile boundary falls after every 1 / ``parts`` of a table's rows. Any oversized interval must contain
    one, and the bisection intervals around a boundary key depend only on its position. This leaves at
    most ``parts`` candidates per table and depth, whose actual sizes are resolved with a single join.
    """
    boundary_keys_df = ranked_keys.join(
        F.broadcast(range_sizes.select(*_RANGE_KEY_COLUMNS, "table_rows")),
        _RANGE_KEY_COLUMNS,
    ).filter(
        f"((weight_before + count) * {parts}) DIV table_rows > (weight_before * {parts}) DIV table_rows"
    )
    probes_df = (
        boundary_keys_df.selectExpr(
            *_RANGE_KEY_COLUMNS,
            "table_rows",
            f"posexplode({_BISECTION_EXPR}) AS (level, stretch)",
        )
        .selectExpr(
            *_RANGE_KEY_COLUMNS, "table_rows", "level + 1 AS depth", "stretch.*"
        )
        .filter("high - low > 1")
        .selectExpr(
            "*", "explode(array(low, (low + high) DIV 2, high - 1)) AS position"
        )
    )
    intervals_df = (
        ranked_keys.join(F.broadcast(probes_df), [*_RANGE_KEY_COLUMNS, "position"])
        .groupBy(*_RANGE_KEY_COLUMNS, "table_rows", "depth", "low", "high")
        .agg(
            F.expr("max(weight_before + count) - min(weight_before) AS rows"),
            F.expr(
                "max(if(position = (low + high) DIV 2, struct(row_key, position, weight_before), NULL)) AS cut"
            ),
        )
    )
    return intervals_df.filter(f"rows * {parts} > table_rows").selectExpr(
        *_RANGE_KEY_COLUMNS,
        "cut.row_key AS start_key",
        "cut.position",
        "cut.weight_before",
        "depth",
    )
