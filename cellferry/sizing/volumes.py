"""Data volume statistics: keys per batch, hot keys and value sizes. Only aggregates are shuffled."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cellferry.operators.ordering import assign_key_ranges
from cellferry.operators.skew import broadcast_if_small
from cellferry.settings import Catalog
from cellferry.settings.batches import BATCH_KEY_COLUMNS

# 2 ** 14 registers give a standard error of 0.8 percent in about 16 KB per sketch.
SKETCH_BITS = 14

# Hash buckets per hot-key share. With 40, collisions add about 1/40 of the hot-key threshold to each bucket.
COUNTERS_PER_SHARE = 40


def compute_range_volumes(keyed_lines: DataFrame, catalog: Catalog) -> DataFrame:
    """Compute the exact ``line_count`` and ``key_count`` for each key range, including empty ranges."""
    key_counts_df = (
        keyed_lines.filter(catalog.listed).groupBy("table_name", "row_key").count()
    )
    volumes_df = (
        assign_key_ranges(key_counts_df, catalog)
        .groupBy("table_name", "range_id")
        .agg(F.sum("count").alias("line_count"), F.count("*").alias("key_count"))
    )
    # Safe to broadcast: there is at most one row per catalog range.
    ranges_df = catalog.ranges(keyed_lines.sparkSession).join(
        F.broadcast(volumes_df), ["table_name", "range_id"], "left"
    )
    return ranges_df.fillna(0, ["line_count", "key_count"])


def compute_batch_sizes(keyed_lines: DataFrame) -> DataFrame:
    """Compute each batch's exact ``line_count``, and estimate ``batch_keys`` and the table's ``keys_so_far``.

    The estimates use one HyperLogLog sketch per batch, merged cumulatively in date order.
    """
    sketches_df = keyed_lines.groupBy(*BATCH_KEY_COLUMNS).agg(
        F.count("*").alias("line_count"),
        F.hll_sketch_agg("row_key", SKETCH_BITS).alias("sketch"),
    )
    cumulative_window = Window.partitionBy("table_name").orderBy("data_date")
    return sketches_df.select(
        *BATCH_KEY_COLUMNS,
        "line_count",
        F.hll_sketch_estimate("sketch").alias("batch_keys"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch").over(cumulative_window)).alias(
            "keys_so_far"
        ),
    )


def find_hot_keys(cells: DataFrame, one_in: int = 100) -> DataFrame:
    """Return the keys that account for at least 1 / ``one_in`` of their table's rows, with their ``key_rows``.

    The first pass counts rows in a few thousand hash buckets per table. A hot key makes its bucket
    hot, and a table has at most ``one_in`` hot buckets. The second pass counts only the keys in
    those buckets, which gives an exact result without shuffling all of the table's keys.
    """
    bucket = F.pmod(F.xxhash64("row_key"), F.lit(one_in * COUNTERS_PER_SHARE))
    keys_df = cells.select("table_name", "row_key", bucket.alias("counter"))
    hot_buckets_df = (
        keys_df.groupBy("table_name", "counter")
        .count()
        .withColumn(
            "stored_rows", F.sum("count").over(Window.partitionBy("table_name"))
        )
        .filter(f"count * {one_in} >= stored_rows")
        .drop("count")
    )
    return (
        keys_df.join(broadcast_if_small(hot_buckets_df), ["table_name", "counter"])
        .groupBy("table_name", "row_key", "stored_rows")
        .agg(F.count("*").alias("key_rows"))
        .filter(f"key_rows * {one_in} >= stored_rows")
        .select("table_name", "row_key", "key_rows", "stored_rows")
    )


def compute_value_size_stats(
    cells: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Compute the count, total, maximum and percentiles of value sizes in bytes, per family and qualifier.

    Sizes have low cardinality, so a histogram is as small as a quantile sketch, faster to
    build and exact.
    """
    group_columns = ["table_name", "family", "qualifier"]
    group_window = Window.partitionBy(group_columns)
    histogram_df = (
        cells.groupBy(*group_columns, F.expr("bigint(octet_length(value)) AS bytes"))
        .count()
        .withColumns(
            {
                "up_to": F.sum("count").over(group_window.orderBy("bytes")),
                "rows": F.sum("count").over(group_window),
            }
        )
    )
    return histogram_df.groupBy(group_columns).agg(
        F.expr("sum(count) AS stored_rows"),
        F.expr("sum(count * bytes) AS total_bytes"),
        F.expr("max(bytes) AS max_bytes"),
        *(
            F.expr(f"min(if(up_to * 100 >= rows * {p}, bytes, NULL)) AS p{p}_bytes")
            for p in percentiles
        ),
    )
