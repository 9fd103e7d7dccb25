"""Look up 64-bit keys in a table that may be too large to broadcast.

A bounded cache stores the most frequently used entry per slot, and a bounded Bloom filter identifies
which other keys may be in the table. Tasks resolve most lookups locally with these two structures. The
remaining keys are shuffled as packed arrays to the matching table bucket for an exact lookup.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellferry.llm.arrays import to_list_array, run_offsets
from cellferry.llm.scratch import SHUFFLE_CLEANUP_SETTINGS
from cellferry.llm.words import mix64
from cellferry.runtime import session_settings

MAX_FILTER_BITS = 23

_KEYS_PER_FILTER_WORD = 8
_FILTER_PROBES = 3
_FILTER_SEGMENTS = 64
_BLOCK_ROWS = 500_000

# Looking up a precomputed bit mask is several times faster than setting a key's bits individually.
_PATTERN_SEEDS = mix64(np.arange(1, (1 << 14) + 1, dtype=np.uint64))
_PATTERNS = np.bitwise_or.reduce(
    [1 << (_PATTERN_SEEDS >> 6 * probe & 63) for probe in range(_FILTER_PROBES)]
)


class BloomFilter(NamedTuple):
    """A Bloom filter built on the executors. It has no false negatives; false positives rise as it saturates.

    A key's high bits select a word, and its low bits select the bit mask within that word.
    """

    words: np.ndarray

    @classmethod
    def of(
        cls, table: DataFrame, n_keys: int, max_bits: int = MAX_FILTER_BITS
    ) -> BloomFilter:
        """Build a filter of at most ``2 ** max_bits`` 8-byte words from a flat or packed table's ``key`` column."""
        size = 1 << min(max_bits, (n_keys // _KEYS_PER_FILTER_WORD + 1).bit_length())

        def bucket_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for block in blocks(batches):
                keys = block["key"].to_numpy().view(np.uint64)
                yield pa.record_batch(
                    pack_by_bucket(keys, min(size, _FILTER_SEGMENTS), key=keys)
                )

        def build_segments(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            segment_size = max(size // _FILTER_SEGMENTS, 1)
            segments = {}
            for batch in batches:
                for segment, packed_keys in zip(
                    batch["bucket"].to_pylist(), batch["key"]
                ):
                    keys = packed_keys.values.to_numpy().view(np.uint64)
                    if segment not in segments:
                        segments[segment] = np.zeros(segment_size, np.uint64)
                    np.bitwise_or.at(
                        segments[segment],
                        _slot_indices(keys, size) - segment * segment_size,
                        _bloom_masks(keys),
                    )
            for segment, words in segments.items():
                yield pa.record_batch(
                    {"start": [segment * segment_size], "words": [words.tobytes()]}
                )

        num_partitions = min(
            _FILTER_SEGMENTS, table.sparkSession.sparkContext.defaultParallelism
        )
        bucketed_df = table.select("key").mapInArrow(
            bucket_keys, "bucket int, key array<long>"
        )
        bloom_filter = cls(np.zeros(size, np.uint64))
        with session_settings(table.sparkSession, SHUFFLE_CLEANUP_SETTINGS):
            segments_df = bucketed_df.repartitionById(
                num_partitions, "bucket"
            ).mapInArrow(build_segments, "start long, words binary")
            for start, words in segments_df.collect():
                bloom_filter.words[start : start + len(words) // 8] = np.frombuffer(
                    words, np.uint64
                )
        return bloom_filter

    def may_have(self, keys: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the keys that may be in the table."""
        masks = _bloom_masks(keys)
        return self.words.take(_slot_indices(keys, len(self.words))) & masks == masks


class WeightCache(NamedTuple):
    """A direct-mapped cache of a flat or packed table with ``key``, ``weight`` and ``uses`` columns.

    A key's high bits determine its slot.
    """

    keys: np.ndarray
    weights: np.ndarray
    known: BloomFilter

    @classmethod
    def of(cls, table: DataFrame, n_keys: int, max_bits: int) -> WeightCache:
        """Build a cache of at most ``2 ** max_bits`` 16-byte slots, plus a Bloom filter at most twice as large."""
        size = 1 << min(max_bits, n_keys.bit_length() + 1)
        n_buckets = min(size, _FILTER_SEGMENTS)

        def bucket_candidates(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for block in blocks(batches):
                keys, weights, use_counts = _select_most_used_per_slot(
                    size, *(column.to_numpy() for column in block.columns)
                )
                yield pa.record_batch(
                    pack_by_bucket(
                        keys, n_buckets, key=keys, weight=weights, uses=use_counts
                    )
                )

        def select_entries(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            most_used = np.empty(0, np.int64), np.empty(0), np.empty(0, np.int64)
            for batch in batches:
                candidates = (
                    column.flatten().to_numpy() for column in batch.columns[1:]
                )
                most_used = _select_most_used_per_slot(
                    size, *map(np.concatenate, zip(most_used, candidates))
                )
            yield pa.record_batch(list(most_used[:2]), ["key", "weight"])

        num_partitions = min(
            n_buckets, table.sparkSession.sparkContext.defaultParallelism
        )
        schema = "bucket int, key array<long>, weight array<double>, uses array<long>"
        bucketed_df = (
            table.select("key", "weight", "uses")
            .mapInArrow(bucket_candidates, schema)
            .repartitionById(num_partitions, "bucket")
        )
        bloom_filter = BloomFilter.of(table, n_keys, min(max_bits + 2, MAX_FILTER_BITS))
        cache = cls(np.zeros(size, np.uint64), np.zeros(size), bloom_filter)
        with session_settings(table.sparkSession, SHUFFLE_CLEANUP_SETTINGS):
            entries = bucketed_df.mapInArrow(
                select_entries, "key long, weight double"
            ).toArrow()
        for batch in entries.to_batches():
            keys = batch["key"].to_numpy().view(np.uint64)
            slots = _slot_indices(keys, size)
            cache.keys[slots], cache.weights[slots] = keys, batch["weight"].to_numpy()
        return cache

    def look_up(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each key's cached weight (0 on a miss) and the indices of keys that need a table lookup."""
        slots = _slot_indices(keys, len(self.keys))
        miss_indices = np.flatnonzero(self.keys.take(slots) != keys)
        # Point all cache misses at one slot to avoid loading unused weights from memory.
        slots[miss_indices] = 0
        weights = self.weights.take(slots)
        weights[miss_indices] = 0
        return weights, miss_indices.compress(
            self.known.may_have(keys.take(miss_indices))
        )


def blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Combine small batches so each bucket gets many rows at once. Flatten packed arrays to one row per entry."""
    buffer, num_rows = [], 0
    for batch in batches:
        if pa.types.is_list(batch["key"].type):
            batch = pa.record_batch(
                [column.flatten() for column in batch.columns], batch.column_names
            )
        buffer.append(batch)
        num_rows += len(batch)
        if num_rows >= _BLOCK_ROWS:
            yield pa.Table.from_batches(buffer)
            buffer, num_rows = [], 0
    if num_rows:
        yield pa.Table.from_batches(buffer)


def assign_buckets(keys: np.ndarray, n_buckets: int) -> np.ndarray:
    """Assign each key to one of ``n_buckets`` equal ranges of the unsigned 64-bit key space."""
    return ((keys.view(np.uint64) >> 32) * n_buckets >> 32).astype(np.int32)


def pack_by_bucket(
    keys: np.ndarray,
    n_buckets: int,
    pack: Callable[..., pa.Array] = to_list_array,
    **columns: np.ndarray,
) -> dict[str, np.ndarray | pa.Array]:
    """Group each column's values by key ``bucket``, preserving order. Groups are packed as arrays by default."""
    buckets = assign_buckets(keys, n_buckets)
    order = np.argsort(buckets.astype(np.min_scalar_type(n_buckets)), kind="stable")
    offsets = run_offsets(buckets[order])
    signed_columns = {
        name: column.view(np.int64) if column.dtype == np.uint64 else column
        for name, column in columns.items()
    }
    return {"bucket": buckets[order[offsets[:-1]]]} | {
        name: pack(column[order], offsets) for name, column in signed_columns.items()
    }


def _slot_indices(keys: np.ndarray, size: int) -> np.ndarray:
    return (keys.view(np.uint64) >> (65 - size.bit_length())).view(np.int64)


def _bloom_masks(keys: np.ndarray) -> np.ndarray:
    return _PATTERNS.take(keys.view(np.int64) & (len(_PATTERNS) - 1))


def _select_most_used_per_slot(
    size: int, keys: np.ndarray, weights: np.ndarray, use_counts: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the most frequently used entry for each slot, breaking ties arbitrarily."""
    slots = _slot_indices(keys, size)
    order = np.argsort((slots << 32) - np.minimum(use_counts, 0xFFFFFFFF))
    top_indices = order[run_offsets(slots[order])[:-1]]
    return keys[top_indices], weights[top_indices], use_counts[top_indices]
