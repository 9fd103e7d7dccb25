"""Helpers for converting between Arrow batches and flat NumPy arrays inside a task.

Variable-length sequences are stored as one array of values plus ``offsets``, where sequence
``i`` is ``values[offsets[i]:offsets[i + 1]]``.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 1 << 20


def iter_chunks(
    batches: Iterable[pa.RecordBatch], size: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches on row boundaries into chunks of about ``size`` bytes of ``text``, to bound memory use."""
    for batch in batches:
        yield from slices(batch, raw_bytes(batch["text"])[1], size)
    pa.default_memory_pool().release_unused()


def slices(
    batch: pa.RecordBatch, offsets: np.ndarray, size: int
) -> Iterator[pa.RecordBatch]:
    """Split a batch on row boundaries into slices of about ``size`` values of the column described by ``offsets``."""
    start = 0
    while start < len(batch):
        stop = max(
            start + 1, int(np.searchsorted(offsets, offsets[start] + size, "right")) - 1
        )
        yield batch.slice(start, stop - start)
        start = stop


def raw_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and offsets of a binary column that has no nulls. The bytes aren't copied."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert sequence lengths to offsets."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the sequence that contains each value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def parent_indices_at(offsets: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return the index of the sequence that contains each of the given positions."""
    return np.searchsorted(offsets, positions, "right") - 1


def ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for every start and length pair."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the offsets of the runs of consecutive equal values."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def value_counts(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct values in ascending order, and their counts."""
    sorted_values = np.sort(values)
    offsets = run_offsets(sorted_values)
    return sorted_values[offsets[:-1]], np.diff(offsets)


def factorize(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct values in order of appearance, and each value's index into them."""
    encoded = pa.array(values).dictionary_encode()
    return encoded.dictionary.to_numpy(), encoded.indices.to_numpy().astype(np.int64)


def index_in(values: np.ndarray, value_set: np.ndarray) -> np.ndarray:
    """Return the index of each value in ``value_set``, or -1 if it is absent."""
    return (
        pc.index_in(pa.array(values), pa.array(value_set))
        .fill_null(-1)
        .to_numpy()
        .astype(np.int64)
    )


class BloomFilter:
    """A Bloom filter for uniformly distributed 64-bit keys, capped at ``MAX_BYTES``.

    It has no false negatives, but the false positive rate rises when it is over capacity.
    """

    MAX_BYTES = 64 << 20

    _BYTES_PER_KEY = 4
    _PROBES = 6

    def __init__(self, expected_keys: int) -> None:
        self._bytes = np.zeros(
            min(
                1 << (self._BYTES_PER_KEY * expected_keys).bit_length(), self.MAX_BYTES
            ),
            np.uint8,
        )

    def add(self, keys: np.ndarray) -> None:
        """Add keys to the filter."""
        for probe in range(self._PROBES):
            np.bitwise_or.at(self._bytes, *self._places(keys, probe))

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Return the indices of the keys that may be in the filter."""
        candidates = np.arange(len(keys))
        for probe in range(self._PROBES):
            byte_indices, masks = self._places(keys[candidates], probe)
            candidates = candidates[self._bytes[byte_indices] & masks > 0]
        return candidates

    def _places(self, keys: np.ndarray, probe: int) -> tuple[np.ndarray, np.ndarray]:
        bit_indices = (keys + probe * (keys >> 32 | 1)).view(np.int64) & (
            8 * len(self._bytes) - 1
        )
        return bit_indices >> 3, 1 << (bit_indices.astype(np.uint8) & 7)


class InvertedIndex:
    """An index from uniformly distributed 64-bit keys to their positions, optimized for lookups that mostly miss."""

    _SHIFT = 64 - 22

    def __init__(self, keys: np.ndarray) -> None:
        self._entries = np.argsort(keys, kind="stable")
        self._keys = keys[self._entries]
        self._used = np.zeros(1 << (64 - self._SHIFT), bool)
        self._used[keys >> self._SHIFT] = True

    def join(self, probe_keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions in ``probe_keys`` and in the indexed keys of every matching pair."""
        candidates = np.flatnonzero(
            self._used[(probe_keys >> self._SHIFT).view(np.int64)]
        )
        starts = np.searchsorted(self._keys, probe_keys[candidates], "left")
        counts = np.searchsorted(self._keys, probe_keys[candidates], "right") - starts
        return np.repeat(candidates, counts), self._entries[ranges(starts, counts)]
