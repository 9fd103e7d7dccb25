"""Read sorted cell files and build their manifests."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellferry.sources.folders import read_folders

CELL_FILE_SCHEMA = (
    "table_name string, row_key string, family string, qualifier string, "
    "version bigint, value string, load_no bigint, ordinal bigint"
)


def read_cell_files(spark: SparkSession, *paths: str) -> DataFrame:
    """Read any number of cell folders in a single scan. Columns missing from a file are null.

    The files are sorted, so their statistics enable data skipping for filters on table, family or key.
    """
    return read_folders(spark, CELL_FILE_SCHEMA, paths)


def read_ranged_cells(
    spark: SparkSession, path: str, *partition_column_defs: str
) -> DataFrame:
    """Read one cell folder, including its ``range_id`` partition column.

    ``partition_column_defs`` declares additional partition columns as ``"name type"`` strings.
    """
    column_defs = [
        *CELL_FILE_SCHEMA.split(", "),
        "range_id int",
        *partition_column_defs,
    ]
    return (
        spark.read.schema(", ".join(column_defs))
        .parquet(path)
        .select([ddl.split()[0] for ddl in column_defs])
    )


def build_manifest(cells: DataFrame, group_columns: Sequence[str]) -> DataFrame:
    """Compute the key range, key count, cell count and total value bytes for each group of cells."""
    key_stats_df = cells.groupBy(*group_columns, "row_key").agg(
        F.count("*").alias("cells"), F.sum(F.octet_length("value")).alias("bytes")
    )
    return key_stats_df.groupBy(*group_columns).agg(
        F.min("row_key").alias("first_key"),
        F.max("row_key").alias("last_key"),
        F.count("*").alias("key_count"),
        F.sum("cells").alias("cell_count"),
        F.sum("bytes").alias("value_bytes"),
    )
