"""Token sequences and the n-gram context keys used for language model lookups."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from cellferry.llm.words import WHITESPACE_TABLE, GOLDEN_RATIO_64, mix64, split_words

END_TOKEN = np.uint64(0x454E444F46444F42)


class Tokens(NamedTuple):
    """Each text's word hashes followed by ``END_TOKEN``, which also serves as the next text's start token.

    Token hashes are even, and are also the keys of the corresponding single-token contexts.
    """

    hashes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Tokens:
        """Tokenize texts on whitespace."""
        words = split_words(texts, WHITESPACE_TABLE)
        hashes = np.insert(words.hashes & ~np.uint64(1), words.offsets[1:], END_TOKEN)
        return cls(hashes, words.offsets + np.arange(len(words.offsets)))

    def levels(self, max_depth: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield every token's context key and n-gram key (context plus token) for depths 1 to ``max_depth``.

        Near the start of a text, contexts extend into the previous text. No model contains such contexts.
        """
        keys = self.hashes
        for _ in range(max_depth):
            context_keys = np.roll(keys, 1)
            keys = combine_ngram_keys(context_keys, keys)
            yield context_keys, keys


def combine_ngram_keys(context_keys: np.ndarray, suffix_keys: np.ndarray) -> np.ndarray:
    """Compute n-gram keys, which are always odd, from the keys of their (n-1)-token prefixes and suffixes."""
    return mix64(context_keys * GOLDEN_RATIO_64 + suffix_keys) | np.uint64(1)
