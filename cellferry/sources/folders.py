"""Read Parquet folders written by a job."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def read_folders(
    spark: SparkSession, schema: StructType | str, paths: Iterable[str]
) -> DataFrame:
    """Recursively read all Parquet files under ``paths`` in a single scan.

    Because the schema is explicit, empty folders or an empty path list produce an empty DataFrame.
    """
    return spark.read.schema(schema).option("recursiveFileLookup", True).parquet(*paths)
