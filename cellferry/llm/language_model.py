"""A probabilistic suffix tree over words: a variable-order Markov model with context lengths learned from the corpus.

A context is retained if its next-word distribution diverges enough from that of its parent, the context one
word shorter. Divergence uses a leave-one-out estimate to avoid overfitting. This requires a word that
follows the context at least three times, and every such context is tested.

A retained context ``s`` is interpolated with its parent, using the smoothing share ``m`` that predicts best::

    P(w | s) = m × (count(s, w) - 1) / Σ (count(s, ·) - 1)  +  (1 - m) × P(w | parent of s)

The root uses add-one smoothing and treats all unseen words as a single unknown word. A token is
scored using the longest retained suffix of its history. Its log probability is a sum of terms along
that suffix's path in the tree. Contexts and terms grow with the corpus and stay in distributed
tables. Only Bloom filters and the most frequent contexts and terms, all of bounded size, are broadcast. Other
terms are bucketed once and looked up for a subset of the texts at a time, which limits shuffle disk usage.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cellferry.errors import InvalidSettingsError
from cellferry.llm.arrays import (
    iter_chunks,
    factorize,
    index_in,
    raw_bytes,
    run_offsets,
    value_counts,
)
from cellferry.llm.documents import select_keyed_texts, select_texts
from cellferry.llm.scratch import MAX_BROADCAST_ROWS, ScratchSpace
from cellferry.llm.shipping import NARROW_ROW_SETTINGS
from cellferry.llm.suffix_tree import END_TOKEN, Tokens, combine_ngram_keys
from cellferry.llm.weight_table import (
    BloomFilter,
    WeightCache,
    blocks,
    assign_buckets,
    pack_by_bucket,
)
from cellferry.runtime import session_settings

# Candidate interpolation weights for a context, and the minimum total gain in nats required to retain it.
SMOOTHING_SHARES = np.array([0.02, 0.05, 0.1, 0.2, 0.35, 0.5, 0.65, 0.8, 0.95])
MIN_EVIDENCE = 3.0

CACHE_BITS = 21

_SHARD_BYTES = 6 << 20
# Small enough for a chunk's arrays to stay in the CPU cache between steps.
_CHUNK_BYTES = 256 << 10
_WORDS_PER_TALLY = 1_000_000
_MIN_DOCS_PER_TASK = 5_000
_TOKENS_PER_BUCKET = 500_000
_BACKOFF_MASK = 0x4241434B4F464621

_TERMS_PER_BUCKET = 500_000
_LOOKUPS_PER_BUCKET = 4_000_000
# Approximate shuffle size of one lookup request and its result.
_LOOKUP_BYTES = 24
_MIN_LOOKUPS_PER_PASS = 2_000_000
_DOCS_PER_SAMPLED_DOC = 64

_JOIN_BYTES = 16 << 20
_PARTITION_BYTES_SETTING = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
_FIT_SETTINGS = {
    # Use a shuffled hash join, which avoids sorting, when all partitions of one side are within this size.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": str(_JOIN_BYTES),
    # Hashes are high-cardinality and unsorted, so dictionaries and statistics are costly and save little I/O.
    "parquet.enable.dictionary": "false",
    "parquet.column.statistics.enabled": "false",
    "parquet.size.statistics.enabled": "false",
}

_PACKED_TERMS_SCHEMA = (
    "bucket int, key array<long>, weight array<double>, uses array<long>"
)
_LOCAL_SUMS_TYPE = "struct<doc_id long, n_tokens long, n_known long, word_terms double, context_terms double>"
_LOOKUP_REQUEST_SCHEMA = (
    f"bucket int, key binary, asker binary, row_key long, own {_LOCAL_SUMS_TYPE}"
)
_SUM_TYPES = {"n_known": "long", "word_terms": "double", "context_terms": "double"}
_PACKED_SUM_FIELDS = ", ".join(
    f"{name} array<{dtype}>" for name, dtype in _SUM_TYPES.items()
)
_LOOKUP_RESULT_SCHEMA = f"bucket int, asker array<long>, {_PACKED_SUM_FIELDS}, row_key long, own {_LOCAL_SUMS_TYPE}"
_TOTALS_SCHEMA = f"row_key long, n_known long, word_terms double, context_terms double, own {_LOCAL_SUMS_TYPE}"


@dataclass(frozen=True)
class LanguageModel:
    """A fitted suffix tree language model.

    Attributes:
        contexts: The key ``context``, the ``depth`` and the smoothing ``share`` of every retained context.
        terms: ``key``, ``weight`` and ``uses``. An even key is a word, with weight log10(count + 1). An odd
            key is either an n-gram, with the log10 ratio of its probability to its backoff probability, or
            a context, with its log10 backoff weight.
        max_depth: The maximum context length tested, in tokens.
        n_tokens: The number of training tokens.
        n_words: The number of distinct training tokens.
    """

    contexts: DataFrame
    terms: DataFrame
    max_depth: int
    n_tokens: int
    n_words: int


def fit_language_model(
    docs: DataFrame,
    max_depth: int = 3,
    min_share: float = 0.0,
    min_divergence: float = 0.01,
) -> LanguageModel:
    """Fit a language model on every token of every row, including duplicates.

    Texts are split on ASCII whitespace, A-Z is lowercased, and an end token is appended. A null or
    empty text has only the end token. A model fitted on no rows gives every text probability 1.

    Args:
        max_depth: The maximum context length, in tokens.
        min_share: The minimum fraction of tokens a context must precede. By default only divergence is used.
        min_divergence: The minimum divergence of a context from its parent, in nats per token.
    """
    if max_depth < 0 or not 0 <= min_share <= 1:
        raise InvalidSettingsError(
            "max_depth must not be negative, and min_share must be from 0 to 1"
        )
    spark = docs.sparkSession
    cores = spark.sparkContext.defaultParallelism
    # Coalesce because tiny partitions gain nothing from map-side aggregation.
    texts = (
        select_texts(docs)
        .select("text")
        .coalesce(max(cores, docs.count() // _MIN_DOCS_PER_TASK))
    )
    with ScratchSpace(spark) as scratch, session_settings(spark, _fit_settings(spark)):
        # Counts are already aggregated per task, so repartition first to skip Spark's map-side aggregation.
        partial_counts = texts.mapInArrow(
            _count_word_frequencies, "key long, count long"
        ).repartition("key")
        words = scratch.result(
            partial_counts.groupBy("key").agg(F.sum("count").alias("count"))
        )
        n_tokens, n_words = words.selectExpr(
            "coalesce(sum(count), 0)", "count(*)"
        ).first()
        n_buckets = max(cores, n_tokens // _TOKENS_PER_BUCKET)
        # Totals at each depth sum to at most n_tokens, so the frequent contexts are few enough to broadcast.
        is_frequent = F.col("total") > n_tokens // MAX_BROADCAST_ROWS

        level = words.filter("count > 1").selectExpr(
            "*",
            f"{n_tokens}L AS total",
            f"(count + 1) / {n_tokens + n_words + 1}L AS probability",
        )
        terms = [words.selectExpr("key", "log10(count + 1) AS weight", "count AS uses")]
        contexts = [
            level.selectExpr("key AS context", "0 AS depth", "0D AS share").limit(0)
        ]
        temp_tables = []
        prune = partial(
            _with_pruned_share,
            min_divergence=min_divergence,
            min_total=min_share * n_tokens,
        )
        for depth in range(1, max_depth + 1):
            parent_filter = spark.sparkContext.broadcast(
                BloomFilter.of(level, level.count())
            )
            counts = scratch.table(
                _count_repeated_ngrams(texts, depth, n_buckets, parent_filter)
            )
            parent_filter.destroy()
            entries = _write_with_parent_stats(scratch, counts, level, is_frequent)
            scratch.discard(*temp_tables)
            level = scratch.table(
                _smooth_probabilities(prune(_with_best_share(entries, is_frequent)))
            )
            temp_tables = [level]
            scratch.discard(entries)
            shares = scratch.result(
                level.filter("share > 0").select("context", "total", "share")
            )
            terms.append(
                scratch.result(
                    level.filter("weight > 0").select("key", "weight", "count")
                )
            )
            terms.append(
                shares.selectExpr(
                    f"(context ^ {_BACKOFF_MASK}L) | 1L", "log10(1 - share)", "total"
                )
            )
            contexts.append(shares.select("context", F.lit(depth), "share"))
    tables = (reduce(DataFrame.union, parts) for parts in (contexts, terms))
    return LanguageModel(*tables, max_depth, n_tokens, n_words)


def score_documents(
    docs: DataFrame, model: LanguageModel, cache_bits: int = CACHE_BITS
) -> DataFrame:
    """Score each document. A null or empty text is scored as a single end token.

    Texts are never truncated. Duplicate rows and rows with null ids are preserved, extra columns
    are ignored, and empty input gives an empty result.

    Args:
        cache_bits: Limits the broadcast cache of frequent terms to ``2 ** cache_bits`` slots. It has no
            effect on results.

    Returns:
        Per input row: ``doc_id``, ``n_tokens``, ``n_known`` (tokens seen in training), and the text's log10
        probability under the unigram model (``base_score``) and the full tree (``score``).
    """
    spark = docs.sparkSession
    texts = select_keyed_texts(docs)
    cores = spark.sparkContext.defaultParallelism
    n_terms = model.terms.count()
    n_buckets = max(cores, n_terms // _TERMS_PER_BUCKET)
    with ScratchSpace(spark) as scratch, ExitStack() as stack:
        # Transferring data to Python has a high per-row cost, so all later steps read the terms as packed arrays.
        with session_settings(model.terms.sparkSession, NARROW_ROW_SETTINGS):
            terms = stack.enter_context(_cache_bucketed_terms(model.terms, n_buckets))
        broadcast_cache = spark.sparkContext.broadcast(
            WeightCache.of(terms, n_terms, cache_bits)
        )
        build_requests = partial(
            _build_lookup_requests, shared=broadcast_cache, max_depth=model.max_depth
        )
        n_passes, lookups_per_pass = _plan_scoring_passes(texts, build_requests)
        n_doc_partitions = max(cores, lookups_per_pass // _LOOKUPS_PER_BUCKET)
        if n_doc_partitions > n_buckets:
            n_buckets, terms = n_doc_partitions, stack.enter_context(
                _cache_bucketed_terms(terms, n_doc_partitions)
            )
        subsets = (
            texts.filter(F.pmod("row_key", F.lit(n_passes)) == pass_index)
            for pass_index in range(n_passes)
        )
        lookups = (
            subset.mapInArrow(
                partial(build_requests, n_buckets=n_buckets), _LOOKUP_REQUEST_SCHEMA
            )
            for subset in subsets
        )
        totals = reduce(
            DataFrame.union,
            [
                scratch.result(
                    _sum_term_weights(requests, terms, n_buckets, n_doc_partitions)
                )
                for requests in lookups
            ],
        )
    broadcast_cache.destroy()
    base_score = F.expr("word_terms / repeats") - F.col("n_tokens") * float(
        np.log10(model.n_tokens + model.n_words + 1)
    )
    return totals.withColumn("row", F.explode(F.sequence(F.lit(1), "repeats"))).select(
        "doc_id",
        "n_tokens",
        F.expr("n_known DIV repeats AS n_known"),
        base_score.alias("base_score"),
        (base_score + F.expr("context_terms / repeats")).alias("score"),
    )


def _fit_settings(spark: SparkSession) -> dict[str, str]:
    """Return Spark settings for fitting. Shuffled hash joins need an advisory partition size within their threshold."""
    parse_bytes = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
    partition_bytes = min(
        parse_bytes(spark.conf.get(_PARTITION_BYTES_SETTING)), _JOIN_BYTES
    )
    return {**_FIT_SETTINGS, _PARTITION_BYTES_SETTING: str(partition_bytes)}


def _count_word_frequencies(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield a task's partial word counts as ``key`` and ``count``, flushing whenever the buffer reaches its limit."""

    def merge_counts(
        partial_counts: list[tuple[np.ndarray, np.ndarray]],
    ) -> pa.RecordBatch:
        keys, counts = map(np.concatenate, zip(*partial_counts))
        order, keys = _sort_keys(keys)
        starts = run_offsets(keys)[:-1]
        return pa.record_batch(
            {
                "key": keys[starts].view(np.int64),
                "count": np.add.reduceat(counts[order], starts),
            }
        )

    buffer, n_words = [], 0
    for shard in iter_chunks(batches, _SHARD_BYTES):
        keys, counts = value_counts(
            np.concatenate(
                [Tokens.of(chunk["text"]).hashes for chunk in _iter_shard_chunks(shard)]
            )
        )
        buffer.append((keys, counts))
        n_words += len(keys)
        if n_words >= _WORDS_PER_TALLY:
            yield merge_counts(buffer)
            buffer, n_words = [], 0
    if buffer:
        yield merge_counts(buffer)


def _iter_shard_chunks(shard: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    return iter_chunks([shard], _CHUNK_BYTES)


def _count_repeated_ngrams(
    texts: DataFrame, depth: int, n_buckets: int, parent_filter: Broadcast
) -> DataFrame:
    """Return ``key``, ``context``, ``suffix`` and ``count`` for n-grams of ``depth + 1`` tokens seen at least twice.

    The suffix is the key of the same word after the parent context, and identifies that word.
    Singletons only contribute to their context's total, which the parent level has already counted.
    N-grams are bucketed by their own key to avoid skew from frequent words or contexts. An n-gram is only
    needed if its context and suffix are both in the parent level, so ``parent_filter`` is applied before the shuffle.
    """

    def extract_candidates(chunk: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        tokens = Tokens.of(chunk["text"])
        _, keys = [(None, tokens.hashes), *tokens.levels(depth - 1)][-1]
        in_parent_level = parent_filter.value.may_have(keys)
        # An end token on its own marks the start of the next text, but longer contexts must not cross it.
        is_context = (
            in_parent_level
            if depth == 1
            else in_parent_level & (tokens.hashes != END_TOKEN)
        )
        positions = np.flatnonzero(in_parent_level & np.roll(is_context, 1))
        return keys[positions - 1], keys[positions]

    def bucket_partial_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for shard in iter_chunks(batches, _SHARD_BYTES):
            keys, *columns = _aggregate_counts(
                *map(
                    np.concatenate,
                    zip(*map(extract_candidates, _iter_shard_chunks(shard))),
                )
            )
            buckets = ((keys >> 32) * n_buckets >> 32).view(np.int64)
            offsets = run_offsets(buckets)
            packed = [_pack_binary(column, offsets) for column in columns]
            yield pa.record_batch(
                [buckets[offsets[:-1]], *packed],
                ["bucket", "context", "suffix", "count"],
            )

    def merge_and_drop_singletons(bucket: pa.Table) -> pa.Table:
        columns = _aggregate_counts(
            *(
                _unpack_binary(packed_column).view(np.uint64)
                for packed_column in bucket.columns[1:]
            )
        )
        is_repeated = columns[-1] > 1
        return pa.table(
            [column[is_repeated].view(np.int64) for column in columns],
            ["key", "context", "suffix", "count"],
        )

    partial_counts = texts.mapInArrow(
        bucket_partial_counts,
        "bucket long, context binary, suffix binary, count binary",
    )
    return partial_counts.groupBy("bucket").applyInArrow(
        merge_and_drop_singletons, "key long, context long, suffix long, count long"
    )


def _pack_binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack sequences into binary values, which Spark copies in bulk, whereas it copies arrays element by element."""
    buffers = [
        None,
        pa.array(offsets * values.itemsize, pa.int32()).buffers()[1],
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def _unpack_binary(packed_column: pa.ChunkedArray) -> np.ndarray:
    """Unpack binary values into a flat int64 array."""
    return raw_bytes(packed_column.combine_chunks())[0].view(np.int64)


def _aggregate_counts(
    contexts: np.ndarray, suffixes: np.ndarray, counts: np.ndarray | None = None
) -> tuple[np.ndarray, ...]:
    """Return the key, context, suffix and total count of each distinct n-gram, sorted by key. Counts default to 1."""
    keys = combine_ngram_keys(contexts, suffixes)
    order, keys = _sort_keys(keys)
    offsets = run_offsets(keys)
    starts = offsets[:-1]
    first_indices = order[starts]
    sums = (
        np.diff(offsets) if counts is None else np.add.reduceat(counts[order], starts)
    )
    return keys[starts], contexts[first_indices], suffixes[first_indices], sums


def _sort_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort uniformly distributed hash keys, returning the sort indices and the sorted keys.

    A value sort is several times faster than argsort, so each index is stored in its key's low bits.
    Keys that differ only in those bits are reordered by a second sort of the nearly sorted array.
    """
    index_mask = np.uint64((1 << len(keys).bit_length()) - 1)
    order = (
        np.sort(keys & ~index_mask | np.arange(len(keys), dtype=np.uint64)) & index_mask
    ).view(np.int64)
    keys = keys[order]
    if (keys[1:] < keys[:-1]).any():
        corrected_order = np.argsort(keys, kind="stable")
        return order[corrected_order], keys[corrected_order]
    return order, keys


def _write_with_parent_stats(
    scratch: ScratchSpace,
    counts: DataFrame,
    parent_level: DataFrame,
    is_frequent: Column,
) -> DataFrame:
    """Write the counts of contexts that can diverge, joined with their totals and each word's parent statistics.

    A context is itself a shorter n-gram, so ``parent_level`` holds its total under ``key``, as well
    as the statistics of each ``suffix``. The ``counts`` table is discarded as a side effect.

    Frequent contexts have many rows, so they use broadcast joins. Rare contexts are grouped in a single shuffle.
    """
    aggregates = {"repeats": F.sum(F.col("count") - 1), "most": F.max("count")}
    totals = parent_level.filter("count > 2").selectExpr(
        "key AS context", "count AS total"
    )
    grouped = counts.join(F.broadcast(totals.filter(is_frequent)), "context").groupBy(
        totals.columns
    )
    contexts = scratch.table(
        grouped.agg(*(expr.alias(name) for name, expr in aggregates.items()))
    )
    frequent, remaining = (
        counts.join(F.broadcast(contexts), "context", how)
        for how in ("inner", "left_anti")
    )
    rare = _with_context_aggregates(
        remaining.join(totals.filter(~is_frequent), "context"), aggregates
    )
    parent_stats = parent_level.selectExpr(
        "key AS suffix",
        "(count - 1) / (total - 1) AS parent_rate",
        "probability AS inherited",
    )
    # Materialize between the two joins so their shuffle files aren't on disk at the same time.
    candidates = scratch.table(
        frequent.unionByName(rare).filter("most > 2").drop("most")
    )
    scratch.discard(counts, contexts)
    entries = scratch.table(candidates.join(parent_stats, "suffix"))
    scratch.discard(candidates)
    return entries


def _with_context_aggregates(
    rows: DataFrame, aggregates: dict[str, Column]
) -> DataFrame:
    return rows.withColumns(
        {
            name: expr.over(Window.partitionBy("context"))
            for name, expr in aggregates.items()
        }
    )


def _with_best_share(entries: DataFrame, is_frequent: Column) -> DataFrame:
    """Add each context's ``first_word``, and its ``best`` smoothing share with the leave-one-out gain."""
    ratio = F.expr("if(count > 2, (count - 2) / (repeats - 1) / parent_rate, NULL)")
    gains, candidates = {}, []
    for index, share in enumerate(SMOOTHING_SHARES.tolist()):
        gains[f"above_backoff_{index}"] = F.col("count") * F.log1p(
            share / (1 - share) * ratio
        )
        gain = F.col("total") * F.log(F.lit(1 - share)) + F.col(
            f"above_backoff_{index}"
        )
        candidates.append(F.struct(gain.alias("gain"), F.lit(share).alias("share")))
    aggregates = {name: F.sum(gain) for name, gain in gains.items()} | {
        "first_word": F.min("suffix")
    }
    best = F.greatest(*candidates).alias("best")

    frequent = entries.filter(is_frequent)
    contexts = frequent.filter("count > 2").groupBy("context", "total")
    context_stats = contexts.agg(
        *(expr.alias(name) for name, expr in aggregates.items())
    )
    # Most rare contexts have only one repeated word, so they can be evaluated from that row without a shuffle.
    is_single_word = F.expr("repeats = count - 1")
    single_word = entries.filter(~is_frequent & is_single_word).withColumns(
        {**gains, "first_word": F.col("suffix")}
    )
    # Repartition first to avoid shuffling the inputs of every sum with each row.
    rare = _with_context_aggregates(
        entries.filter(~is_frequent & ~is_single_word).repartition("context"),
        aggregates,
    )
    return frequent.join(
        F.broadcast(context_stats.select("context", "first_word", best)), "context"
    ).unionByName(
        single_word.unionByName(rare).select(*entries.columns, "first_word", best)
    )


def _with_pruned_share(
    entries: DataFrame, min_divergence: float, min_total: float
) -> DataFrame:
    """Add ``share``: the best smoothing share if the context meets the gain and count thresholds, otherwise 0."""
    min_gain = F.greatest(min_divergence * F.col("total"), F.lit(MIN_EVIDENCE))
    is_retained = (F.col("best.gain") >= min_gain) & (F.col("total") >= min_total)
    return entries.withColumn(
        "share", F.when(is_retained, F.col("best.share")).otherwise(0.0)
    )


def _smooth_probabilities(entries: DataFrame) -> DataFrame:
    """Build a tree level with each entry's ``probability`` and ``weight``, and ``share`` on one row per context."""
    context_prob = F.expr("share * (count - 1) / repeats")
    backoff_prob = F.expr("(1 - share) * inherited")
    ngram_columns = (context_prob + backoff_prob).alias("probability"), F.log10(
        1 + context_prob / backoff_prob
    ).alias("weight")
    context_columns = (
        F.expr(f"CASE WHEN suffix = first_word THEN {name} END AS {name}")
        for name in ("context", "share")
    )
    return entries.select("key", "count", "total", *ngram_columns, *context_columns)


def _plan_scoring_passes(
    texts: DataFrame, build_requests: Callable[..., Iterator[pa.RecordBatch]]
) -> tuple[int, int]:
    """Return the number of passes and lookups per pass, chosen so no pass shuffles more than the total text size.

    Cache misses are estimated from a sample. This only affects performance: each text is scored in exactly one pass.
    """
    sample = texts.filter(F.pmod("row_key", F.lit(_DOCS_PER_SAMPLED_DOC)) == 0)

    def measure_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n_lookups = sum(
                len(raw_bytes(requests["key"])[0]) // 8
                for requests in build_requests([batch], n_buckets=1)
            )
            yield pa.record_batch({"lookups": [n_lookups], "bytes": [batch.nbytes]})

    totals = (
        F.coalesce(F.sum(name), F.lit(0)) * _DOCS_PER_SAMPLED_DOC
        for name in ("lookups", "bytes")
    )
    n_lookups, text_bytes = (
        sample.mapInArrow(measure_batches, "lookups long, bytes long")
        .agg(*totals)
        .first()
    )
    n_passes = n_lookups // max(text_bytes // _LOOKUP_BYTES, _MIN_LOOKUPS_PER_PASS) + 1
    return n_passes, n_lookups // n_passes


@contextmanager
def _cache_bucketed_terms(terms: DataFrame, n_buckets: int) -> Iterator[DataFrame]:
    """Pack the terms by bucket and persist them for all passes. Lineage is preserved, so lost blocks are recomputed."""

    def pack_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            keys, weights, uses = (column.to_numpy() for column in block.columns)
            yield pa.record_batch(
                pack_by_bucket(keys, n_buckets, key=keys, weight=weights, uses=uses)
            )

    packed_terms = terms.select("key", "weight", "uses").mapInArrow(
        pack_terms, _PACKED_TERMS_SCHEMA
    )
    bucketed_terms = packed_terms.repartition(n_buckets, "bucket").persist(
        StorageLevel.DISK_ONLY
    )
    try:
        # Spark only uses a cached DataFrame's partitioning once it is materialized.
        bucketed_terms.count()
        yield bucketed_terms
    finally:
        bucketed_terms.unpersist()


def _sum_term_weights(
    lookups: DataFrame, terms: DataFrame, n_buckets: int, n_doc_partitions: int
) -> DataFrame:
    """Return the number of input rows (``repeats``) and their summed term weights for each ``row_key``.

    A larger model spreads a document's lookups over more buckets. Results therefore stay packed until they
    reach the document's partition, one of ``n_doc_partitions`` ranges of ``row_key``, and are merged into one row.
    """
    cogrouped = (
        lookups.repartition(n_buckets, "bucket")
        .groupBy("bucket")
        .cogroup(terms.drop("uses").groupBy("bucket"))
    )
    results = cogrouped.applyInArrow(
        lambda requests, bucket_terms: _resolve_lookups(
            requests, bucket_terms, n_doc_partitions
        ),
        _LOOKUP_RESULT_SCHEMA,
    )
    totals = results.repartitionById(n_doc_partitions, "bucket").mapInArrow(
        _aggregate_lookup_results, _TOTALS_SCHEMA
    )
    return totals.groupBy("row_key").agg(
        F.count("own").alias("repeats"),
        F.max("own.doc_id").alias("doc_id"),
        F.max("own.n_tokens").alias("n_tokens"),
        *(F.sum(F.coalesce(f"own.{name}", name)).alias(name) for name in _SUM_TYPES),
    )


def _probe_cache(
    chunk: pa.RecordBatch, cache: WeightCache, max_depth: int
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return per-document sums of cached weights, the keys that missed the cache, and each miss's ``row_key``."""
    tokens = Tokens.of(chunk["text"])
    sum_per_doc = partial(np.add.reduceat, indices=tokens.offsets[:-1])
    lengths = np.diff(tokens.offsets)
    word_terms, misses = cache.look_up(tokens.hashes)
    context_terms = np.zeros(len(word_terms))
    miss_keys = [tokens.hashes[misses]]
    miss_positions = [misses]
    for contexts, ngram_keys in tokens.levels(max_depth):
        # A context without a backoff term was not retained, so it cannot have an n-gram term either.
        backoff_keys = contexts ^ _BACKOFF_MASK | 1
        candidates = np.flatnonzero(cache.known.may_have(backoff_keys))
        for keys in (backoff_keys[candidates], ngram_keys[candidates]):
            weights, misses = cache.look_up(keys)
            context_terms[candidates] += weights
            miss_keys.append(keys[misses])
            miss_positions.append(candidates[misses])
    local_sums = {
        "doc_id": chunk["doc_id"],
        "n_tokens": lengths,
        "n_known": sum_per_doc(word_terms > 0, dtype=np.int64),
        "word_terms": sum_per_doc(word_terms),
        "context_terms": sum_per_doc(context_terms),
    }
    doc_indices = np.arange(len(chunk), dtype=np.min_scalar_type(len(chunk)))
    miss_docs = np.repeat(doc_indices, lengths).take(np.concatenate(miss_positions))
    order = np.argsort(miss_docs, kind="stable")
    row_keys = chunk["row_key"].to_numpy()
    return (
        pa.record_batch(local_sums).to_struct_array(),
        np.concatenate(miss_keys)[order],
        row_keys.take(miss_docs[order]),
    )


def _build_lookup_requests(
    batches: Iterator[pa.RecordBatch], shared: Broadcast, max_depth: int, n_buckets: int
) -> Iterator[pa.RecordBatch]:
    """Yield a row per document with its locally computed sums, and a row per bucket with the keys to look up."""
    for shard in iter_chunks(batches, _SHARD_BYTES):
        sums, keys, requesters = zip(
            *(
                _probe_cache(chunk, shared.value, max_depth)
                for chunk in _iter_shard_chunks(shard)
            )
        )
        local_sums = pa.concat_arrays(sums)
        keys = np.concatenate(keys)
        row_keys = shard["row_key"]
        buckets = assign_buckets(row_keys.to_numpy(), n_buckets)
        empty = pa.repeat(b"", len(shard))
        yield pa.record_batch(
            {
                "bucket": buckets,
                "key": empty,
                "asker": empty,
                "row_key": row_keys,
                "own": local_sums,
            }
        )

        requests = pack_by_bucket(
            keys, n_buckets, _pack_binary, key=keys, asker=np.concatenate(requesters)
        )
        make_nulls = partial(pa.nulls, len(requests["bucket"]))
        yield pa.record_batch(
            {
                **requests,
                "row_key": make_nulls(pa.int64()),
                "own": make_nulls(local_sums.type),
            }
        )


def _resolve_lookups(
    lookups: pa.Table, terms: pa.Table, n_doc_partitions: int
) -> pa.Table:
    """Sum one bucket's requested weights per document, packed by document partition. Local sums pass through."""
    term_keys = _flatten_to_numpy(terms["key"])
    indices = index_in(_unpack_binary(lookups["key"]), term_keys)
    requesters = _unpack_binary(lookups["asker"])[indices >= 0]
    indices = indices[indices >= 0]
    starts = run_offsets(requesters)[:-1]
    is_word = ~term_keys[indices] & 1
    weights = _flatten_to_numpy(terms["weight"])[indices]
    sums = (
        np.add.reduceat(values, starts)
        for values in (is_word, weights * is_word, weights * (1 - is_word))
    )
    packed_results = pack_by_bucket(
        requesters[starts],
        n_doc_partitions,
        asker=requesters[starts],
        **dict(zip(_SUM_TYPES, sums)),
    )

    local_sums = lookups.select(["row_key", "own"]).filter(
        lookups["row_key"].is_valid()
    )
    local_sums = local_sums.append_column(
        "bucket",
        pa.array(assign_buckets(local_sums["row_key"].to_numpy(), n_doc_partitions)),
    )
    return pa.concat_tables(
        [pa.table(packed_results), local_sums], promote_options="default"
    )


def _aggregate_lookup_results(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Pass through the local sums, then yield one row per document with the totals of its lookup results."""
    names = ["row_key", *_SUM_TYPES, "own"]
    totals = [*np.empty((2, 0), np.int64), *np.empty((2, 0))]
    for batch in batches:
        results = (batch[name].flatten().to_numpy() for name in ("asker", *_SUM_TYPES))
        requesters, *sums = map(np.concatenate, zip(totals, results))
        row_keys, doc_indices = factorize(requesters)
        totals = [
            row_keys,
            *(np.bincount(doc_indices, values).astype(values.dtype) for values in sums),
        ]

        local_sums = batch.select(["row_key", "own"]).filter(
            batch["row_key"].is_valid()
        )
        yield pa.record_batch(
            [
                local_sums["row_key"],
                *(np.zeros(len(local_sums), column.dtype) for column in sums),
                local_sums["own"],
            ],
            names,
        )
    if len(totals[0]):
        yield pa.record_batch(
            [*totals, pa.nulls(len(totals[0]), local_sums["own"].type)], names
        )


def _flatten_to_numpy(packed_column: pa.ChunkedArray) -> np.ndarray:
    return packed_column.combine_chunks().flatten().to_numpy()
