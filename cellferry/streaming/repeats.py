"""Streaming deduplication that handles arbitrarily late data and heavily duplicated records."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def drop_exact_duplicates(df: DataFrame, dedup_key: str) -> DataFrame:
    """Keep one row per value of ``dedup_key``. Rows that share a key must be exact duplicates.

    Stateful deduplication doesn't pre-aggregate before its shuffle, so a hot key could send much of
    a micro-batch to one task. To avoid this skew, each input task first deduplicates within its Arrow
    batches, which is stateless. The state store holds only the distinct keys.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = pa.table({"identity": batch[dedup_key]}).flatten()
            indexed_keys = keys.append_column("row", pa.array(np.arange(len(batch))))
            first_indices = indexed_keys.group_by(
                keys.column_names, use_threads=False
            ).aggregate([("row", "min")])
            yield batch.take(first_indices["row_min"].combine_chunks())

    return (
        df.mapInArrow(deduplicate_batches, df.schema) if df.isStreaming else df
    ).dropDuplicates([dedup_key])
