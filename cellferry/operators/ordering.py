"""Global ordering without a single-task bottleneck: range partitioning, sorting and row numbering."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cellferry.functions.keys import find_range_id
from cellferry.functions.literals import constant
from cellferry.operators.skew import broadcast_if_small
from cellferry.runtime import materialize
from cellferry.settings.catalog import Catalog, check_split_keys


def partition_by_range(
    df: DataFrame, order_by: Sequence[str | Column], num_partitions: int | None
) -> DataFrame:
    """Range-partition ``df`` on ``order_by``. Spark chooses the partition count unless one is given."""
    return (
        df.repartitionByRange(num_partitions, *order_by)
        if num_partitions
        else df.repartitionByRange(*order_by)
    )


def sort_by_row_key(
    df: DataFrame, num_partitions: int | None = None, within: Sequence[str] = ()
) -> DataFrame:
    """Sort by ``within`` and then ``row_key`` in UTF-8 byte order, e.g. 1, 10, 2, B, a.

    Output partitions are sorted and cover disjoint, ascending key ranges.
    """
    order_by = [*within, "row_key"]
    return partition_by_range(df, order_by, num_partitions).sortWithinPartitions(
        *order_by
    )


def assign_key_ranges(df: DataFrame, split_keys: Sequence[str] | Catalog) -> DataFrame:
    """Add ``range_id``, the number of split keys less than or equal to ``row_key``, without a shuffle.

    If ``split_keys`` is a catalog, each row uses the split keys of its own table.
    """
    if isinstance(split_keys, Catalog):
        return df.withColumn("range_id", split_keys.range_id)
    check_split_keys(split_keys)
    keys = constant(list(split_keys), "array<string>")
    return df.withColumn(
        "range_id", find_range_id(F.col("row_key"), keys, len(split_keys))
    )


def with_positions(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[str | Column],
    weight_column: str | None = None,
) -> DataFrame:
    """Number the rows of each group by ``order_by``, scaling to groups of any size.

    Adds a zero-based ``position`` and ``group_size``, plus ``weight_before`` and ``group_weight``
    if ``weight_column`` is given. The ``group_by`` columns must not be null.

    A window over an entire group would run in a single task. Instead, rows are range-partitioned, numbered
    within each sorted partition, and offset by the totals of the preceding partitions. Range boundaries
    are sampled, so the partitions are materialized to ensure totals and rows use the same boundaries.
    """
    sorted_df = df.repartitionByRange(*group_by, *order_by).sortWithinPartitions(
        *group_by, *order_by
    )
    indexed_df = materialize(
        sorted_df.withColumns(
            {"_slice": F.spark_partition_id(), "_id": F.monotonically_increasing_id()}
        )
    )
    slice_keys = [*group_by, "_slice"]
    group_window = Window.partitionBy(*group_by)
    cumulative_window = group_window.orderBy("_slice")
    offsets_df = (
        indexed_df.groupBy(slice_keys)
        .agg(
            F.count("*").alias("rows"),
            F.sum(weight_column or F.lit(1)).alias("weight"),
            F.min("_id").alias("first_id"),
        )
        .select(
            *slice_keys,
            (
                F.sum("rows").over(cumulative_window)
                - F.col("rows")
                - F.col("first_id")
            ).alias("position"),
            (F.sum("weight").over(cumulative_window) - F.col("weight")).alias(
                "weight_before"
            ),
            F.sum("rows").over(group_window).alias("group_size"),
            F.sum("weight").over(group_window).alias("group_weight"),
        )
    )
    numbered_df = indexed_df.join(
        broadcast_if_small(offsets_df), slice_keys
    ).withColumn("position", F.col("position") + F.col("_id"))
    if weight_column is None:
        return numbered_df.drop("_slice", "_id", "weight_before", "group_weight")

    # Hash partitioning would assign several slices to one task and leave other tasks empty.
    partitioned_df = numbered_df.repartitionById(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), "_slice"
    )
    preceding_window = (
        Window.partitionBy(slice_keys)
        .orderBy("_id")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    weight_before = F.col("weight_before") + F.coalesce(
        F.sum(weight_column).over(preceding_window), F.lit(0)
    )
    return partitioned_df.withColumn("weight_before", weight_before).drop(
        "_slice", "_id"
    )
