"""Vectorized tokenization and 64-bit hashing of words and word shingles."""

from __future__ import annotations

import re
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from cellferry.llm.arrays import lengths_to_offsets, ranges, raw_bytes

# Constants from the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_2 = np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def _build_translation_table(separator_pattern: bytes) -> bytes:
    """Build a byte translation table that lowercases A-Z and maps separators to spaces."""
    return re.sub(separator_pattern, b" ", bytes(range(256)).lower())


WHITESPACE_TABLE = _build_translation_table(rb"[\t-\r]")
ASCII_PUNCTUATION_TABLE = _build_translation_table(rb"[^0-9a-z\x80-\xff]")


class Words(NamedTuple):
    """A tokenized text column. ``starts`` and ``ends`` are byte offsets from the start of the first text."""

    hashes: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit integers."""
    values = values ^ (values >> 30)
    values *= _MIX_1
    values ^= values >> 27
    values *= _MIX_2
    values ^= values >> 31
    return values


def uint64_windows(data: bytes) -> np.ndarray:
    """Return the 8-byte window at each offset of ``data`` as a little-endian integer, zero-padded at the end."""
    return np.ndarray(len(data), "<u8", data + bytes(8), strides=(1,))


def split_words(texts: pa.Array, translation_table: bytes) -> Words:
    """Split texts on the separators in ``translation_table`` and hash each word, ignoring ASCII case."""
    data, text_offsets = raw_bytes(texts)
    normalized = data.tobytes().translate(translation_table)
    starts, ends = _word_bounds(normalized, text_offsets)
    return Words(
        _hash_spans(normalized, starts, ends - starts),
        np.searchsorted(starts, text_offsets),
        starts,
        ends,
    )


def count_words(texts: pa.Array) -> np.ndarray:
    """Count the whitespace-separated words in each text."""
    data, text_offsets = raw_bytes(texts)
    starts, _ = _word_bounds(data.tobytes().translate(WHITESPACE_TABLE), text_offsets)
    return np.diff(np.searchsorted(starts, text_offsets))


def hash_shingles(hashes: np.ndarray, size: int) -> np.ndarray:
    """Return one hash per shingle of ``size`` consecutive words, indexed by its first word."""
    num_shingles = max(len(hashes) - size + 1, 0)
    combined = hashes[:num_shingles]
    for offset in range(1, size):
        combined = combined * GOLDEN_RATIO_64 + hashes[offset : offset + num_shingles]
    return mix64(combined)


def _word_bounds(
    normalized: bytes, text_offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    in_word = np.frombuffer(normalized, np.uint8) != ord(" ")
    continues_word = np.zeros(len(in_word) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[text_offsets] = False
    return (
        np.flatnonzero(in_word & ~continues_word[:-1]),
        np.flatnonzero(in_word & ~continues_word[1:]) + 1,
    )


def _hash_spans(data: bytes, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Sum the hashes of each span's 8-byte chunks, salting the first by span length and the rest by offset."""
    windows = uint64_windows(data)
    hashes = mix64(
        (windows[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
        + lengths.view(np.uint64) * GOLDEN_RATIO_64
    )
    long_spans = np.flatnonzero(lengths > 8)
    if len(long_spans):
        num_extra_chunks = (lengths[long_spans] - 1) // 8
        span_indices = np.repeat(long_spans, num_extra_chunks)
        chunk_offsets = 8 * ranges(1, num_extra_chunks)
        chunks = (
            windows[starts[span_indices] + chunk_offsets]
            & _LOW_BYTE_MASKS[np.minimum(lengths[span_indices] - chunk_offsets, 8)]
        )
        hashes[long_spans] += np.add.reduceat(
            mix64(chunks + chunk_offsets.view(np.uint64) * _MIX_1),
            lengths_to_offsets(num_extra_chunks)[:-1],
        )
    return hashes
