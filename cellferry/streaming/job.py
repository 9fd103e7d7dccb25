"""Shared streaming setup: file sources, checkpoints and triggers."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from cellferry.runtime import session_settings
from cellferry.settings.batches import folder_name
from cellferry.workspace import Workspace

MICRO_BATCH_BYTES = 64 << 30

_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"

# There is no watermark, so state is never evicted and must be stored on disk rather than on the heap.
_ROCKSDB_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def arriving_files(
    spark: SparkSession,
    input_path: str,
    schema: StructType | str,
    max_bytes_per_trigger: int = MICRO_BATCH_BYTES,
) -> DataFrame:
    """Stream the Parquet files arriving in ``input_path`` in micro-batches of bounded size."""
    return (
        spark.readStream.schema(schema)
        .option("maxBytesPerTrigger", max_bytes_per_trigger)
        .parquet(input_path)
    )


@dataclass(frozen=True)
class StreamJob:
    """A named streaming job. Restarting it under the same name resumes from its checkpoint.

    Attributes:
        workspace: Where its checkpoint and output are stored.
        name: Job name, unique within the workspace.
        interval: Processing-time trigger interval, such as ``"1 minute"``. If unset, the query
            processes all available data and then stops.
        partitions: The number of state partitions, fixed on the first run. Defaults to the
            session's number of shuffle partitions.
    """

    workspace: Workspace
    name: str
    interval: str | None = None
    partitions: int | None = None

    @property
    def partition_count(self) -> int:
        """``partitions``, or the session's number of shuffle partitions if unset."""
        return self.partitions or int(
            self.workspace.spark.conf.get(_SHUFFLE_PARTITIONS_KEY)
        )

    def folder(self, subfolder: str) -> str:
        """Return the workspace-relative path of one of this job's subfolders."""
        return f"streams/{folder_name(self.name)}/{subfolder}"

    def start(self, writer: DataStreamWriter) -> StreamingQuery:
        """Start a configured writer with this job's checkpoint location and trigger."""
        writer = writer.option(
            "checkpointLocation", self.workspace.path(self.folder("progress"))
        )
        writer = (
            writer.trigger(processingTime=self.interval)
            if self.interval
            else writer.trigger(availableNow=True)
        )
        # The query copies the session config at startup, so temporary overrides are enough.
        with session_settings(
            self.workspace.spark,
            _ROCKSDB_STATE_STORE_CONF
            | {_SHUFFLE_PARTITIONS_KEY: str(self.partition_count)},
        ):
            return writer.start()
