"""Python worker setup: distribute this library to executors and limit the Arrow batch size."""

from __future__ import annotations

import io
import uuid
import zipfile
from pathlib import Path
from weakref import WeakSet

from pyspark import SparkContext
from pyspark.sql import SparkSession

from cellferry.runtime import get_checkpoint_dir

BATCH_BYTES = 12 << 20

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
# For narrow numeric rows the per-batch row limit is enough, and Spark can skip the size check after each row.
NARROW_ROW_SETTINGS = {_BATCH_BYTES_SETTING: str(2**31 - 1)}

_PACKAGE_ROOT = Path(__file__).parents[1]
_shipped_contexts: WeakSet[SparkContext] = WeakSet()


def prepare_workers(spark: SparkSession) -> None:
    """Configure a session to run this package's functions on Python workers.

    Each Arrow batch is copied several times off-heap, so the batch size is lowered to ``BATCH_BYTES``
    unless the session already sets it. The setting is not restored, because results are evaluated lazily.
    """
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, BATCH_BYTES)
    _ship_library(spark)


def _ship_library(spark: SparkSession) -> None:
    """Add the library to the executors' Python path, once per application.

    Skipped if the library was imported from an archive, as with ``--py-files``, since executors already have it.
    """
    if spark.sparkContext in _shipped_contexts or not _PACKAGE_ROOT.is_dir():
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for module in sorted(_PACKAGE_ROOT.rglob("*.py")):
            archive.writestr(
                module.relative_to(_PACKAGE_ROOT.parent).as_posix(), module.read_bytes()
            )
    path = spark._jvm.org.apache.hadoop.fs.Path(
        get_checkpoint_dir(spark), f"{_PACKAGE_ROOT.name}-{uuid.uuid4().hex}.zip"
    )
    fs = path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())
    stream = fs.create(path, False)
    try:
        stream.write(zip_buffer.getvalue())
    finally:
        stream.close()
    fs.deleteOnExit(path)
    spark.sparkContext.addPyFile(fs.makeQualified(path).toString())
    _shipped_contexts.add(spark.sparkContext)
