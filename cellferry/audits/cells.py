"""Cell audits: pre-load validation of cell files and checksums of the target."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cellferry.operators.merge import current_cells
from cellferry.operators.ordering import assign_key_ranges
from cellferry.settings import Catalog

# The ASCII unit separator, used to join a cell's fields before hashing.
DIGEST_SEPARATOR = "\x1f"
CHECKSUM_MODULUS = 2**32

_FILE_KEY = ("table_name", "file_id")
_ID_BITS = 64


def validate_cell_files(
    pending_cells: DataFrame, catalog: Catalog, block_bits: int = 16
) -> DataFrame:
    """Check pending files for sort order, duplicate cells and unknown families, returning one row per file.

    A file is ``valid`` if its cells are strictly ascending by key, family and qualifier and all their
    families exist in the target. ``range_count`` is the number of key ranges the file has cells in.
    """
    key_counts = pending_cells.groupBy(*_FILE_KEY, "row_key").agg(
        F.count("*").alias("cells"), F.count(catalog.refusal).alias("refused")
    )
    file_stats = (
        assign_key_ranges(key_counts, catalog)
        .groupBy(*_FILE_KEY)
        .agg(
            F.sum("cells").alias("cell_count"),
            F.sum("refused").alias("unknown_family"),
            F.min("row_key").alias("min_key"),
            F.max("row_key").alias("max_key"),
            F.when(catalog.listed, F.count_distinct("range_id").cast("int")).alias(
                "range_count"
            ),
        )
    )
    return file_stats.join(
        _count_order_violations(pending_cells, block_bits), list(_FILE_KEY)
    ).selectExpr(
        *_FILE_KEY,
        "cell_count",
        "out_of_order",
        "repeated_cells",
        "unknown_family",
        "min_key",
        "max_key",
        "range_count",
        "out_of_order + repeated_cells + unknown_family = 0 AS valid",
    )


def _count_order_violations(pending_cells: DataFrame, block_bits: int) -> DataFrame:
    """Count the rows in each file that sort before or equal to the previous row.

    A file may be too large for one task, so this uses a tree aggregation: adjacent rows are compared
    within blocks of ids, each block is reduced to its first and last cell, and the step repeats on
    the blocks. Ids are unique, so no window partition holds more than ``2 ** block_bits`` rows.
    """
    segments = pending_cells.selectExpr(
        *_FILE_KEY,
        "cell_id AS place",
        "struct(row_key, family, qualifier) AS first_cell",
        "struct(row_key, family, qualifier) AS last_cell",
        "0L AS out_of_order",
        "0L AS repeated_cells",
    )
    block_window = Window.partitionBy(*_FILE_KEY, "block").orderBy("place")
    for covered_bits in range(block_bits, _ID_BITS + block_bits, block_bits):
        block_id = (
            F.shiftright("place", block_bits) if covered_bits < _ID_BITS else F.lit(0)
        )
        segments = (
            segments.withColumn("block", block_id)
            .withColumn("before", F.lag("last_cell").over(block_window))
            .groupBy(*_FILE_KEY, "block")
            .agg(
                F.expr("min_by(first_cell, place) AS first_cell"),
                F.expr("max_by(last_cell, place) AS last_cell"),
                F.expr(
                    "sum(out_of_order) + count_if(first_cell < before) AS out_of_order"
                ),
                F.expr(
                    "sum(repeated_cells) + count_if(first_cell = before) AS repeated_cells"
                ),
            )
            .withColumnRenamed("block", "place")
        )
    return segments.select(*_FILE_KEY, "out_of_order", "repeated_cells")


def compute_range_checksums(cells: DataFrame, catalog: Catalog) -> DataFrame:
    """Compute a checksum of each key range's current cells, to compare copies without transferring data.

    The checksum is the sum of the cells' CRC-32 digests, so it is independent of order and partitioning.
    Versions are excluded, so reloading the same value does not change it.
    """
    digest = F.crc32(
        F.concat_ws(DIGEST_SEPARATOR, "row_key", "family", "qualifier", "value").cast(
            "binary"
        )
    )
    key_digests = (
        current_cells(cells.filter(catalog.listed))
        .groupBy("table_name", "row_key")
        .agg(
            F.count("*").alias("cells"),
            F.sum(digest.cast("decimal(18,0)")).alias("digests"),
        )
    )
    return (
        assign_key_ranges(key_digests, catalog)
        .groupBy("table_name", "range_id")
        .agg(
            F.count("*").alias("key_count"),
            F.sum("cells").alias("cell_count"),
            F.pmod(F.sum("digests"), F.lit(CHECKSUM_MODULUS))
            .cast("long")
            .alias("checksum"),
        )
    )
