"""Detect benchmark passages in a corpus with a prefix-filtered containment join.

Each item is split into overlapping windows of words, and a window is the set of its shingles at their
offsets. A document that contains the window contains all of them, so the prefix only needs a single
token: the shingle that is rarest in the corpus. Only that token is joined with the documents' shingles.
Length and position filters then narrow down the candidate matches, which are verified word by word.

Regardless of benchmark size, the corpus is read twice and never shuffled: once to count the benchmark's
shingles, and once to extract the words around prefix tokens. Both passes are prefiltered with Bloom filters
of bounded size. The benchmark is then joined with the excerpts in blocks of bounded size, broadcast one at a time.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from functools import lru_cache, partial, reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellferry.errors import InvalidSettingsError
from cellferry.llm.arrays import (
    BloomFilter,
    InvertedIndex,
    iter_chunks,
    to_list_array,
    lengths_to_offsets,
    parent_indices_at,
    parent_indices,
    ranges,
    run_offsets,
    slices,
    value_counts,
)
from cellferry.llm.documents import select_keyed_texts, utf8, exclude_rejected
from cellferry.llm.scratch import ScratchSpace, broadcast_table_if_small
from cellferry.llm.words import (
    ASCII_PUNCTUATION_TABLE,
    Words,
    hash_shingles,
    split_words,
)

SHINGLE_WORDS = 4
BLOCK_BYTES = 8 << 20

_BYTES_PER_WORD = 5
_SEARCH_CHUNK_WORDS = 1 << 16
_EXCERPTS_SCHEMA = (
    "row_key long, doc_id long, n_words long, positions array<long>, words array<long>"
)
_FINDINGS_SCHEMA = (
    "row_key long, spans array<struct<start long, end long>>, items array<string>"
)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Find the spans of words in each document that match a benchmark window.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. An item
    with fewer words than ``window`` is one window, and an item without words or text has none. Items
    may share an id. An item with a null id still matches but isn't listed. Null text has no words.
    Texts are never truncated. Duplicate rows and null ids each get an output row, extra columns
    are ignored, and empty input produces an empty result.

    Args:
        benchmark: Benchmark items, with columns ``item_id`` and ``text``.
        block_bytes: How much benchmark text is searched for at once. It has no effect on results.

    Returns:
        Per input row: ``doc_id``, ``n_words``, ``n_hit``, ``spans`` (the ranges of matched words,
        zero-based and end-exclusive) and ``items`` (the ids of the matched items, sorted as strings).
    """
    with ScratchSpace(docs.sparkSession) as scratch:
        word_counts, findings = _search_blocks(
            scratch, docs, benchmark, window, block_bytes
        )
        spans = _merge_spans(F.collect_set("spans")).alias("spans")
        items = F.sort_array(F.array_distinct(F.flatten(F.collect_set("items")))).alias(
            "items"
        )
        merged_findings = scratch.table(findings.groupBy("row_key").agg(spans, items))
        report = scratch.result(
            word_counts.join(
                broadcast_table_if_small(merged_findings), "row_key", "left"
            )
        )
    report = report.withColumns(
        {name: F.coalesce(name, F.array()) for name in ("spans", "items")}
    )
    n_hit = "aggregate(spans, 0L, (sum, span) -> sum + span.end - span.start) AS n_hit"
    return report.selectExpr("doc_id", "n_words", n_hit, "spans", "items")


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return the rows in which :func:`find_contamination` finds no matches.

    Null and empty texts are kept. Duplicate rows are kept or dropped together, all columns are
    preserved regardless of their names, and empty input produces an empty result.
    """
    with ScratchSpace(docs.sparkSession) as scratch:
        _, findings = _search_blocks(scratch, docs, benchmark, window, block_bytes)
        return exclude_rejected(
            docs, scratch.result(findings.select("row_key").distinct())
        )


def _search_blocks(
    scratch: ScratchSpace,
    docs: DataFrame,
    benchmark: DataFrame,
    window: int,
    block_bytes: int,
) -> tuple[DataFrame, DataFrame]:
    """Return each input row's word count, and a row of findings for every block that matches it."""
    if window < 1 or block_bytes < 1:
        raise InvalidSettingsError("window and block_bytes must be positive")
    texts = select_keyed_texts(docs)
    items = benchmark.select(
        F.col("item_id").cast("string").alias("item_id"), utf8().alias("text")
    ).distinct()
    items = scratch.table(items.filter("length(text) > 0"))
    total_bytes = (
        items.selectExpr(
            "sum(length(text) + coalesce(octet_length(item_id), 0))"
        ).first()[0]
        or 1
    )
    n_blocks = math.ceil(total_bytes / block_bytes)

    @lru_cache(maxsize=1)
    def load_block(block_id: int) -> _BenchmarkBlock:
        return _BenchmarkBlock(
            items.filter(
                F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks)) == block_id
            ).toArrow(),
            window,
        )

    prefilter = _TokenPrefilter(
        map(load_block, range(n_blocks)),
        _BenchmarkBlock.vocabulary,
        total_bytes // _BYTES_PER_WORD,
    )
    with _map_with_broadcast(
        texts.select("text"), _count_tokens, prefilter, "token long, count long"
    ) as partial_counts:
        counts = scratch.table(
            partial_counts.groupBy("token").agg(F.sum("count").alias("count"))
        )

    @lru_cache(maxsize=1)
    def load_indexed_block(block_id: int) -> _BenchmarkBlock:
        block = load_block(block_id)
        block.choose_prefixes(_lookup_shingle_counts(block.vocabulary(), counts))
        return block

    prefilter = _TokenPrefilter(
        map(load_indexed_block, range(n_blocks)),
        lambda block: block.prefix_tokens,
        total_bytes // _BYTES_PER_WORD,
    )
    with _map_with_broadcast(
        texts, partial(_extract_excerpts, window=window), prefilter, _EXCERPTS_SCHEMA
    ) as extracted:
        excerpts = scratch.table(extracted)
    block_findings = []
    for block_id in range(n_blocks):
        with _map_with_broadcast(
            excerpts.filter("size(words) > 0"),
            _search_excerpts,
            load_indexed_block(block_id),
            _FINDINGS_SCHEMA,
        ) as findings:
            block_findings.append(scratch.table(findings.filter("size(spans) > 0")))
    return excerpts.select("row_key", "doc_id", "n_words"), reduce(
        DataFrame.unionByName, block_findings
    )


@contextmanager
def _map_with_broadcast(
    rows: DataFrame, task: Callable, value: object, schema: str
) -> Iterator[DataFrame]:
    """Yield ``rows`` mapped by ``task``, passing ``value`` as a broadcast variable that is destroyed on exit."""
    shared = rows.sparkSession.sparkContext.broadcast(value)
    try:
        yield rows.mapInArrow(partial(task, shared=shared), schema)
    finally:
        shared.destroy()


def _merge_spans(span_lists: Column) -> Column:
    """Merge overlapping or adjacent spans.

    Starts and ends are sorted independently, so there is a gap wherever an end precedes the next start.
    """
    spans = F.flatten(span_lists)

    def merge_sorted(pairs: Column) -> Column:
        first = F.filter(
            pairs,
            lambda pair, i: F.coalesce(
                F.get(pairs, i - 1)["end"] < pair["start"], F.lit(True)
            ),
        )
        last = F.filter(
            pairs,
            lambda pair, i: F.coalesce(
                pair["end"] < F.get(pairs, i + 1)["start"], F.lit(True)
            ),
        )
        return F.zip_with(first["start"], last["end"], _span)

    return F.transform(
        F.array(
            F.zip_with(F.sort_array(spans["start"]), F.sort_array(spans["end"]), _span)
        ),
        merge_sorted,
    )[0]


def _span(start: Column, end: Column) -> Column:
    return F.struct(start.alias("start"), end.alias("end"))


class _BenchmarkBlock:
    """The distinct windows of a block of benchmark items, and the index of their prefix tokens."""

    def __init__(self, items: pa.Table, window: int) -> None:
        words = split_words(items["text"].combine_chunks(), ASCII_PUNCTUATION_TABLE)
        n_words = np.diff(words.offsets)
        sizes = np.minimum(n_words, window)
        windows_per_item = np.where(n_words > 0, n_words - sizes + 1, 0)
        starts = ranges(words.offsets[:-1], windows_per_item)
        sizes = np.repeat(sizes, windows_per_item)
        hashes = _shingles_at(words.hashes, starts, sizes)
        self.window_hashes, unique_indices = np.unique(hashes, return_index=True)
        self.starts = starts[unique_indices]
        self.sizes = sizes[unique_indices]
        self.words = words.hashes
        self.occurrences = InvertedIndex(hashes)
        self.item_of_occurrence = parent_indices(lengths_to_offsets(windows_per_item))
        self.item_ids = items["item_id"].combine_chunks()
        self.widths = np.unique(np.minimum(self.sizes, SHINGLE_WORDS)).tolist()
        self.prefixes = self.prefix_tokens = self.prefix_offsets = None

    def tokens_by_offset(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield every window's first shingle, then its second and so on, with offsets. Short windows repeat their last."""
        widths = np.minimum(self.sizes, SHINGLE_WORDS)
        for offset in range(int((self.sizes - widths).max(initial=0)) + 1):
            offsets = np.minimum(offset, self.sizes - widths)
            yield _shingles_at(self.words, self.starts + offsets, widths), offsets

    def vocabulary(self) -> np.ndarray:
        """Return the distinct shingle hashes of all windows, in ascending order."""
        return value_counts(
            np.concatenate([tokens for tokens, _ in self.tokens_by_offset()])
        )[0]

    def choose_prefixes(self, counts: np.ndarray) -> None:
        """Index every window by its rarest shingle, given the corpus count of each shingle in the vocabulary."""
        vocabulary = self.vocabulary()
        rarest_tokens, self.prefix_offsets = np.zeros_like(
            self.window_hashes
        ), np.zeros_like(self.starts)
        min_counts = np.full(len(rarest_tokens), np.inf)
        for tokens, offsets in self.tokens_by_offset():
            token_counts = counts[np.searchsorted(vocabulary, tokens)]
            is_rarer = token_counts < min_counts
            (
                rarest_tokens[is_rarer],
                self.prefix_offsets[is_rarer],
                min_counts[is_rarer],
            ) = (tokens[is_rarer], offsets[is_rarer], token_counts[is_rarer])
        self.prefix_tokens, self.prefixes = rarest_tokens, InvertedIndex(rarest_tokens)

    def contained(
        self, hashes: np.ndarray, passage_offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start position and window index of every match that lies within a single passage."""
        candidates = [
            self.prefixes.join(hash_shingles(hashes, width)) for width in self.widths
        ]
        positions, windows = np.hstack([np.empty((2, 0), np.int64), *candidates])
        passage_indices = parent_indices_at(passage_offsets, positions)
        starts = positions - self.prefix_offsets[windows]
        in_bounds = (starts >= passage_offsets[passage_indices]) & (
            starts + self.sizes[windows] <= passage_offsets[passage_indices + 1]
        )
        starts = starts[in_bounds]
        windows = windows[in_bounds]
        for offset in range(int(self.sizes[windows].max(initial=0))):
            offsets = np.minimum(offset, self.sizes[windows] - 1)
            is_match = (
                hashes[starts + offsets] == self.words[self.starts[windows] + offsets]
            )
            starts = starts[is_match]
            windows = windows[is_match]
        return starts, windows

    def items_per_doc(
        self, doc_indices: np.ndarray, windows: np.ndarray, n_docs: int
    ) -> pa.ListArray:
        """Return, for each document, the non-null ids of the items whose windows it matched."""
        pairs, _ = value_counts(doc_indices << 32 | windows)
        pair_indices, occurrence_indices = self.occurrences.join(
            self.window_hashes[pairs & 0xFFFFFFFF]
        )
        matches, _ = value_counts(
            pairs[pair_indices] >> 32 << 32
            | self.item_of_occurrence[occurrence_indices]
        )
        ids = self.item_ids.take(matches & 0xFFFFFFFF)
        matches_with_id = matches[ids.is_valid().to_numpy(zero_copy_only=False)]
        return to_list_array(
            ids.drop_null(),
            np.searchsorted(matches_with_id >> 32, np.arange(n_docs + 1)),
        )


class _TokenPrefilter:
    """A Bloom filter over selected tokens from every block. The exact join removes its false positives."""

    def __init__(
        self,
        blocks: Iterable[_BenchmarkBlock],
        get_tokens: Callable[[_BenchmarkBlock], np.ndarray],
        expected: int,
    ) -> None:
        self._filter = BloomFilter(expected)
        self._widths = set()
        for block in blocks:
            self._filter.add(get_tokens(block))
            self._widths.update(block.widths)

    def passing(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Return the start position and hash of every shingle that passes the filter and lies within one text."""
        positions = [np.empty(0, np.int64)]
        tokens = [np.empty(0, np.uint64)]
        for width in self._widths:
            hashes = hash_shingles(words.hashes, width)
            candidates = self._filter.find(hashes)
            positions.append(
                candidates[
                    candidates + width
                    <= words.offsets[parent_indices_at(words.offsets, candidates) + 1]
                ]
            )
            tokens.append(hashes[positions[-1]])
        return np.concatenate(positions), np.concatenate(tokens)


def _shingles_at(
    hashes: np.ndarray, starts: np.ndarray, sizes: np.ndarray
) -> np.ndarray:
    shingle_hashes = np.zeros(len(starts), np.uint64)
    for size in np.unique(sizes).tolist():
        shingle_hashes[sizes == size] = hash_shingles(hashes, size)[
            starts[sizes == size]
        ]
    return shingle_hashes


def _count_tokens(
    batches: Iterator[pa.RecordBatch], shared: Broadcast[_TokenPrefilter]
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches):
        tokens, counts = value_counts(
            shared.value.passing(split_words(chunk["text"], ASCII_PUNCTUATION_TABLE))[1]
        )
        yield pa.record_batch({"token": tokens.view(np.int64), "count": counts})


def _lookup_shingle_counts(vocabulary: np.ndarray, counts: DataFrame) -> np.ndarray:
    """Return the corpus count of each shingle in a block's vocabulary."""

    def lookup_counts(
        batches: Iterator[pa.RecordBatch], shared: Broadcast[InvertedIndex]
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row_indices, vocab_indices = shared.value.join(
                batch["token"].to_numpy().view(np.uint64)
            )
            yield pa.record_batch(
                {"entry": vocab_indices, "count": batch["count"].take(row_indices)}
            )

    with _map_with_broadcast(
        counts, lookup_counts, InvertedIndex(vocabulary), "entry long, count long"
    ) as block_counts_df:
        block_counts = block_counts_df.toArrow()
    return np.bincount(
        block_counts["entry"].to_numpy(),
        block_counts["count"].to_numpy(),
        len(vocabulary),
    )


def _extract_excerpts(
    batches: Iterator[pa.RecordBatch], shared: Broadcast[_TokenPrefilter], window: int
) -> Iterator[pa.RecordBatch]:
    """Extract from each document all words that could share a window with one of its prefix tokens."""
    for chunk in iter_chunks(batches):
        words = split_words(chunk["text"], ASCII_PUNCTUATION_TABLE)
        hits, _ = shared.value.passing(words)
        doc_indices = parent_indices_at(words.offsets, hits)
        count_per_word = partial(np.bincount, minlength=len(words.hashes) + 1)
        start_counts = count_per_word(
            np.maximum(hits - window + 1, words.offsets[doc_indices])
        )
        end_counts = count_per_word(
            np.minimum(hits + window, words.offsets[doc_indices + 1])
        )
        word_indices = np.flatnonzero(np.cumsum(start_counts - end_counts))
        offsets = np.searchsorted(word_indices, words.offsets)
        yield pa.record_batch(
            {
                "row_key": chunk["row_key"],
                "doc_id": chunk["doc_id"],
                "n_words": np.diff(words.offsets),
                "positions": to_list_array(
                    word_indices - words.offsets[parent_indices(offsets)], offsets
                ),
                "words": to_list_array(
                    words.hashes[word_indices].view(np.int64), offsets
                ),
            }
        )


def _search_excerpts(
    batches: Iterator[pa.RecordBatch], shared: Broadcast[_BenchmarkBlock]
) -> Iterator[pa.RecordBatch]:
    block = shared.value
    for batch in batches:
        for rows in slices(
            batch, batch["words"].offsets.to_numpy(), _SEARCH_CHUNK_WORDS
        ):
            positions, hashes = (
                rows[name].flatten().to_numpy() for name in ("positions", "words")
            )
            doc_indices = parent_indices(rows["words"].offsets.to_numpy())
            passage_offsets = run_offsets(
                (doc_indices << 32 | positions) - np.arange(len(positions))
            )
            starts, windows = block.contained(hashes.view(np.uint64), passage_offsets)
            yield pa.record_batch(
                {
                    "row_key": rows["row_key"],
                    "spans": _spans_per_doc(
                        doc_indices[starts],
                        positions[starts],
                        block.sizes[windows],
                        len(rows),
                    ),
                    "items": block.items_per_doc(
                        doc_indices[starts], windows, len(rows)
                    ),
                }
            )


def _spans_per_doc(
    doc_indices: np.ndarray, starts: np.ndarray, sizes: np.ndarray, n_docs: int
) -> pa.ListArray:
    starts, ends = np.sort(doc_indices << 32 | starts), np.sort(
        doc_indices << 32 | starts + sizes
    )
    gaps = np.ones(len(starts) + 1, bool)
    gaps[1:-1] = ends[:-1] < starts[1:]
    starts, ends = starts[gaps[:-1]], ends[gaps[1:]]
    spans = pa.StructArray.from_arrays(
        [starts & 0xFFFFFFFF, ends & 0xFFFFFFFF], ["start", "end"]
    )
    return to_list_array(spans, np.searchsorted(starts >> 32, np.arange(n_docs + 1)))
