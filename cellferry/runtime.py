"""Spark helpers for session setup, task sizing, checkpointing and collecting small results."""

from __future__ import annotations

import tempfile
import threading
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Row, SparkSession

from cellferry.errors import InvalidSettingsError, TooManyRowsError

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
MAX_COLLECTED_ROWS = 100_000
MAX_THREADS = 16

# Target compressed bytes per task. Cells grow about 50x when they are decompressed for sorting.
TASK_BYTES = 8 << 20

_SIZED_CACHE_PARTITIONS = {
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"
}
_INITIAL_PARTITIONS = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
_settings_lock = threading.RLock()


def build_session(
    app_name: str = "cellferry",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Return a session with the recommended settings; any other session works as well."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**SESSION_DEFAULTS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the folder that all executors can reach, as named by ``spark.checkpoint.dir``.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir is None:
        if sc.master.partition("[")[0] != "local":
            raise InvalidSettingsError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="cellferry-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to shared storage so that it survives executor loss."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def materialize_with_counts(
    df: DataFrame, **conditions: str
) -> tuple[DataFrame, dict[str, int]]:
    """Checkpoint ``df`` with :func:`materialize` and count the rows matching each named SQL condition."""
    checkpointed_df = materialize(df)
    counts = checkpointed_df.selectExpr(
        *(f"count_if({condition}) AS {name}" for name, condition in conditions.items())
    )
    return checkpointed_df, counts.first().asDict()


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist ``df`` within the context. Lineage is preserved, so lost blocks are recomputed."""
    with session_settings(df.sparkSession, _SIZED_CACHE_PARTITIONS):
        df.persist()
    try:
        yield df
    finally:
        df.unpersist()


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override Spark SQL settings, restoring the previous values on exit."""
    with _settings_lock:
        previous_settings = {name: spark.conf.get(name, None) for name in settings}
        try:
            for name, value in settings.items():
                spark.conf.set(name, value)
            yield
        finally:
            for name, value in previous_settings.items():
                if value is None:
                    spark.conf.unset(name)
                else:
                    spark.conf.set(name, value)


def small_task_session(
    spark: SparkSession, task_bytes: int = TASK_BYTES
) -> SparkSession:
    """Clone a session, limiting each task's file or shuffle input to about ``task_bytes``."""
    cloned_session = SparkSession(
        spark.sparkContext, spark._jsparkSession.cloneSession()
    )
    size_limits = {
        "spark.sql.files.maxPartitionBytes": task_bytes,
        "spark.sql.files.openCostInBytes": task_bytes // 8,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": task_bytes,
    }
    parse_bytes = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
    for name, limit in size_limits.items():
        cloned_session.conf.set(
            name, min(parse_bytes(cloned_session.conf.get(name)), limit)
        )
    # Don't split files within the limit: splits without a row group make range partitioning sample twice.
    cloned_session.conf.set("spark.sql.files.minPartitionNum", 1)
    return cloned_session


def bind_to_session(df: DataFrame, spark: SparkSession) -> DataFrame:
    """Bind ``df`` to another session. Its scans keep the input splits of the session that created them."""
    return spark.range(0).select().limit(0).unionByName(df, allowMissingColumns=True)


def with_small_tasks(df: DataFrame) -> DataFrame:
    """Prepare ``df`` for a write, scaling shuffle partitions with the input size to keep tasks small.

    The settings apply to a cloned session, so the caller's session and its other jobs are unaffected.
    """
    spark = small_task_session(df.sparkSession)
    # AQE coalesces small partitions but doesn't split large ones, and rows are larger in a shuffle than in files.
    num_partitions = 8 * _input_bytes(df) // TASK_BYTES
    if num_partitions > _get_shuffle_partitions(spark):
        spark.conf.set(_INITIAL_PARTITIONS, num_partitions)
        spark.conf.set("spark.sql.shuffle.partitions", num_partitions)
    return bind_to_session(df, spark)


def with_shuffle_partitions(df: DataFrame, num_partitions: int) -> DataFrame:
    """Configure ``df`` to use exactly ``num_partitions`` shuffle partitions, preserving map-side aggregation."""
    spark = small_task_session(df.sparkSession)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    spark.conf.set("spark.sql.shuffle.partitions", num_partitions)
    return bind_to_session(df, spark)


def estimate_partitions(df: DataFrame, task_bytes: int) -> int | None:
    """Return the partition count for about ``task_bytes`` of input per task, or None if the session has enough."""
    num_partitions = _input_bytes(df) // task_bytes
    return (
        num_partitions
        if num_partitions > _get_shuffle_partitions(df.sparkSession)
        else None
    )


def reads_large_files(df: DataFrame) -> bool:
    """Return whether the input files of ``df`` could contain a Parquet row group far too large for one task."""
    return _input_bytes(df) > 2 * TASK_BYTES


def estimate_partitions_if_large(df: DataFrame, task_bytes: int) -> int | None:
    """Like :func:`estimate_partitions`, but large inputs fall back to the session's count, capped at one per MiB."""
    if not reads_large_files(df):
        return estimate_partitions(df, task_bytes)
    return estimate_partitions(df, task_bytes) or min(
        _get_shuffle_partitions(df.sparkSession), _input_bytes(df) >> 20
    )


def _get_shuffle_partitions(spark: SparkSession) -> int:
    return int(
        spark.conf.get(_INITIAL_PARTITIONS, None)
        or spark.conf.get("spark.sql.shuffle.partitions")
    )


def _input_bytes(df: DataFrame) -> int:
    """Return the total size in bytes of the files that ``df`` reads."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    sources = (leaves.apply(index) for index in range(leaves.size()))
    return sum(
        source.stats().sizeInBytes() for source in sources if _is_file_relation(source)
    )


def _is_file_relation(source: Any) -> bool:
    return (
        source.nodeName() == "LogicalRelation"
        and source.relation().getClass().getSimpleName() == "HadoopFsRelation"
    )


def collect_bounded(
    df: DataFrame, description: str, bound: int = MAX_COLLECTED_ROWS
) -> list[Row]:
    """Collect settings or per-batch metrics to the driver. Raise rather than truncate above ``bound`` rows."""
    rows = df.limit(bound + 1).collect()
    if len(rows) > bound:
        raise TooManyRowsError(f"expected at most {bound} {description}")
    return rows


def run_in_parallel(spark: SparkSession, *tasks: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions or file operations concurrently and return their results.

    All tasks finish before the first failure is raised, so no writes continue in the background.
    """
    if len(tasks) < 2:
        return [task() for task in tasks]
    inherit_properties = inheritable_thread_target(spark)
    with ThreadPoolExecutor(min(len(tasks), MAX_THREADS)) as pool:
        futures = [pool.submit(inherit_properties(task)) for task in tasks]
    return [future.result() for future in futures]
