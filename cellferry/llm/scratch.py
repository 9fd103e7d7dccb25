"""Intermediate tables on the cluster's shared storage, which truncate lineage and survive executor loss."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellferry.runtime import session_settings, get_checkpoint_dir

MAX_BROADCAST_ROWS = 1_000_000
MAX_BROADCAST_BYTES = 16 << 20

SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

# Shuffle files are not needed once a table is written, and mitigating join skew is worth an extra exchange.
_WRITE_SETTINGS = {
    **SHUFFLE_CLEANUP_SETTINGS,
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}


class ScratchSpace:
    """Context manager for the Parquet tables of one operator call. Deletes all but the results on exit.

    Operators materialize aggregates before joining them, because Spark can split a skewed join
    key across tasks only when neither side has just been grouped by it.
    """

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        self._new_path = spark._jvm.org.apache.hadoop.fs.Path
        self._root = self._new_path(get_checkpoint_dir(spark))
        self._files = self._root.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self._tables: dict[DataFrame, object] = {}

    def __enter__(self) -> ScratchSpace:
        return self

    def __exit__(self, *_) -> None:
        self.discard(*self._tables)

    def table(self, df: DataFrame) -> DataFrame:
        """Materialize ``df`` as Parquet and return a DataFrame that reads it back."""
        path = self._new_path(self._root, f"corpus-{uuid.uuid4().hex}")
        with session_settings(self._spark, _WRITE_SETTINGS):
            df.write.parquet(path.toString())
        table = self._spark.read.schema(df.schema).parquet(path.toString())
        self._tables[table] = path
        return table

    def result(self, df: DataFrame) -> DataFrame:
        """Materialize ``df`` like :meth:`table`, but keep its files until the application exits."""
        table = self.table(df)
        self._files.deleteOnExit(self._tables.pop(table))
        return table

    def discard(self, *tables: DataFrame) -> None:
        """Delete tables written by this instance. They must not be read afterwards."""
        for table in tables:
            self._files.delete(self._tables.pop(table), True)


def broadcast_table_if_small(table: DataFrame) -> DataFrame:
    """Add a broadcast hint to a materialized table within the byte and row limits; otherwise joins shuffle it."""
    file_bytes = table._jdf.queryExecution().analyzed().stats().sizeInBytes()
    can_broadcast = (
        file_bytes <= MAX_BROADCAST_BYTES and table.count() <= MAX_BROADCAST_ROWS
    )
    return F.broadcast(table) if can_broadcast else table
