"""Count a unigram tokenizer's tokens without materializing them.

The best segmentation of a word's prefix doesn't depend on what follows it, so each task inserts
its distinct pre-tokens into a trie where each node caches the forward score and token count of
its prefix. A pre-token's token count is stored at its last node.
"""

from __future__ import annotations

import math
from array import array
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame

from cellferry.llm.arrays import iter_chunks
from cellferry.llm.documents import select_texts

WORD_START = "▁"
MAX_TRIE_NODES = 500_000

_UNKNOWN_PENALTY = 10.0
_CODE_POINT_BITS = 21


@dataclass(frozen=True)
class Vocabulary:
    """Subword pieces and their log probabilities.

    An unknown character counts as one token, or as one token per byte with ``byte_fallback``.
    """

    scores: Mapping[str, float]
    byte_fallback: bool = False

    @classmethod
    def from_sentencepiece(cls, path: str) -> Vocabulary:
        """Load a SentencePiece model. BPE scores are merge ranks, converted to log probabilities by Zipf's law."""
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        special_checks = (
            model.is_control,
            model.is_unknown,
            model.is_unused,
            model.is_byte,
        )
        regular_ids = [
            piece_id
            for piece_id in range(len(model))
            if not any(check(piece_id) for check in special_checks)
        ]
        scores = [model.get_score(piece_id) for piece_id in regular_ids]
        if all(score.is_integer() for score in scores):
            normalizer = sum(1 / rank for rank in range(1, len(scores) + 1))
            scores = [
                -math.log(rank * normalizer) for rank in range(1, len(scores) + 1)
            ]
        return cls(
            dict(zip(map(model.id_to_piece, regular_ids), scores)),
            any(map(model.is_byte, range(len(model)))),
        )


def count_tokens(
    docs: DataFrame, vocabulary: Vocabulary, max_trie_nodes: int = MAX_TRIE_NODES
) -> DataFrame:
    """Count the tokens in each text's most likely segmentation, without a shuffle.

    A pre-token, prefixed with ``WORD_START``, begins at the start of a text and at each space. Null and
    empty texts have none. Ties between equally likely segmentations go to the one with the fewest pieces.
    Texts are never truncated. Duplicate rows and null ids each produce an output row, extra columns
    are ignored, and empty input gives an empty result.

    Args:
        max_trie_nodes: Size above which a task resets its trie. Does not affect results.

    Returns:
        One row per input row: ``doc_id``, ``n_pre_tokens`` and ``n_tokens``.
    """
    broadcast_vocabulary = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def count_partition_tokens(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        trie = PrefixTrie(broadcast_vocabulary.value, max_trie_nodes)
        for chunk in iter_chunks(batches, 8 << 20):
            word_lists = pc.split_pattern(
                pc.replace_substring(chunk["text"], WORD_START, " "), " "
            )
            encoded = word_lists.flatten().dictionary_encode()
            distinct_pre_tokens = (
                WORD_START + word.decode(errors="replace")
                for word in encoded.dictionary.to_pylist()
            )
            token_counts = np.fromiter(map(trie.insert, distinct_pre_tokens), np.int64)[
                encoded.indices.to_numpy()
            ]
            offsets = word_lists.offsets.to_numpy()
            has_text = pc.binary_length(chunk["text"]).to_numpy() > 0
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    "n_pre_tokens": np.diff(offsets).astype(np.int64) * has_text,
                    "n_tokens": np.add.reduceat(token_counts, offsets[:-1]) * has_text,
                }
            )

    return select_texts(docs).mapInArrow(
        count_partition_tokens, "doc_id long, n_pre_tokens long, n_tokens long"
    )


class PrefixTrie:
    """Trie of pre-tokens that caches the score and token count of each prefix's best segmentation."""

    def __init__(self, vocabulary: Vocabulary, max_nodes: int = MAX_TRIE_NODES) -> None:
        # Index every suffix of each piece, so the search for longer pieces can stop at the first miss.
        suffixes = {
            piece[start:]: -math.inf
            for piece in vocabulary.scores
            for start in range(1, len(piece))
        }
        self._endings = suffixes | dict(vocabulary.scores)
        self._unknown_score = (
            min(vocabulary.scores.values(), default=0.0) - _UNKNOWN_PENALTY
        )
        self._byte_fallback = vocabulary.byte_fallback
        self._max_nodes = max_nodes
        self._clear()

    def __len__(self) -> int:
        return len(self._children)

    def insert(self, pre_token: str) -> int:
        """Insert a pre-token, creating any missing nodes, and return its token count."""
        if len(self._children) > self._max_nodes:
            self._clear()
        children, node, path = self._children, 0, [0]
        for character in pre_token:
            edge = node << _CODE_POINT_BITS | ord(character)
            node = children.get(edge)
            if node is None:
                node = children[edge] = self._new_node(pre_token, path)
            path.append(node)
        return self._counts[node]

    def _clear(self) -> None:
        self._children: dict[int, int] = {}
        self._scores, self._counts = array("d", [0.0]), array("q", [0])

    def _new_node(self, pre_token: str, path: list[int]) -> int:
        """Create a node with one Viterbi step: choose the best last piece, given the nodes of all shorter prefixes."""
        scores = self._scores
        counts = self._counts
        suffixes = self._endings
        end = len(path)
        best_score = -math.inf
        best_count = 0
        last_char = pre_token[end - 1]
        if suffixes.get(last_char, -math.inf) == -math.inf:
            best_score = scores[path[-1]] + self._unknown_score
            best_count = counts[path[-1]] + (
                len(last_char.encode()) if self._byte_fallback else 1
            )
        for start in range(end - 1, -1, -1):
            score = suffixes.get(pre_token[start:end])
            if score is None:
                break
            score += scores[path[start]]
            if (
                score > best_score
                or score == best_score
                and counts[path[start]] < best_count
            ):
                best_score = score
                best_count = counts[path[start]] + 1
        scores.append(best_score)
        counts.append(best_count)
        return len(counts) - 1
