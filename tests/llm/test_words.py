"""Tests for the shared word hashing and array helpers."""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cellferry.llm.arrays import InvertedIndex, iter_chunks
from cellferry.llm.words import (
    ASCII_PUNCTUATION_TABLE,
    WHITESPACE_TABLE,
    count_words,
    mix64,
    split_words,
)

TEXTS_STRATEGY = st.lists(st.text("aAbbbbbb \t\n\x00.éÉ终", max_size=60), max_size=6)


@pytest.mark.parametrize(
    ("folding", "pattern"),
    [
        (WHITESPACE_TABLE, rb"[^ \t-\r]+"),
        (ASCII_PUNCTUATION_TABLE, rb"[0-9a-z\x80-\xff]+"),
    ],
)
@settings(max_examples=300)
@given(TEXTS_STRATEGY)
def test_hashes_are_equal_if_and_only_if_words_are_equal(folding, pattern, texts):
    column = pa.array([b"skipped", *(text.encode() for text in texts)])[1:]
    words = split_words(column, folding)
    expected = [re.findall(pattern, text.encode().lower()) for text in texts]
    assert np.diff(words.offsets).tolist() == [len(doc_words) for doc_words in expected]
    pairs = set(zip(sum(expected, []), words.hashes.tolist()))
    assert (
        len(pairs)
        == len({word for word, _ in pairs})
        == len({word_hash for _, word_hash in pairs})
    )
    assert count_words(column).tolist() == [
        len(text.encode().split()) for text in texts
    ]


def test_chunking_does_not_split_or_drop_rows():
    texts = [b"", b"aaaa", b"b" * 50, b"cc", b"", b"dd", b"eeeeee"]
    chunks = [
        chunk["text"].to_pylist()
        for chunk in iter_chunks([pa.record_batch({"text": texts})], 6)
    ]
    assert chunks == [texts[:2], texts[2:3], texts[3:6], texts[6:]]


def test_inverted_index_returns_all_entries_for_key():
    index = InvertedIndex(mix64(np.array([5, 7, 5], np.uint64)))
    probe_indices, entry_indices = index.join(mix64(np.array([7, 6, 5], np.uint64)))
    assert list(zip(probe_indices, entry_indices)) == [(0, 1), (2, 0), (2, 2)]
