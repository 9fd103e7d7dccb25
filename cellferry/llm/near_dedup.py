"""Near-duplicate detection using an inverted index join on MinHash signature coordinates.

1. Documents with identical shingle sets are collapsed into one *node*.
2. Each node is indexed under every (coordinate, value) pair of its signature. Two nodes that collide
   in ``min_matches`` coordinates must share one of their rarest pairs, so only these *prefix* posting
   lists are merged. The long lists are skipped, and only probed for the resulting candidates.
3. Candidate pairs with enough collisions are verified against their full shingle sets.

Pairs are only materialized inside tasks, which return spanning forests. Nodes are first compared in
bounded *blocks* around a *pivot*, the node in their posting lists with the highest total bucket
frequency. This resolves most lists in linear time, regardless of duplicate group size. The remaining
lists are searched in tiles using signatures only, and texts are shuffled again only for the nodes
that collide there.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellferry.errors import InvalidSettingsError
from cellferry.llm.arrays import (
    iter_chunks,
    factorize,
    to_list_array,
    lengths_to_offsets,
    ranges,
    value_counts,
)
from cellferry.llm.documents import (
    select_keyed_texts,
    deduplicate_by_row_key,
    exclude_rejected,
)
from cellferry.llm.graph import (
    TILE_KEY,
    find_connected_components,
    assign_tiles,
    map_to_roots,
    find_unresolved_members,
)
from cellferry.llm.scratch import ScratchSpace, broadcast_table_if_small
from cellferry.llm.words import WHITESPACE_TABLE, mix64, hash_shingles, split_words

NUM_PERMUTATIONS = 64

_PERMUTATIONS = mix64(np.arange(1, NUM_PERMUTATIONS + 1, dtype=np.uint64)) | np.uint64(
    1
)
_SKETCH_SCHEMA = "row_key long, doc_id long, n_bytes long, n_shingles long, digest binary, signature array<long>"


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity thresholds and task sizing for near-duplicate detection.

    Attributes:
        shingle_words: Words per shingle. A shorter document has a single shingle of all its words.
        min_percent: Minimum Jaccard similarity of two shingle sets, as a percentage.
        miss_rate: Probability that a pair exactly at the threshold has too few collisions to be detected.
        block_rows: Documents per block and per side of a tile. Does not affect results.
        block_bytes: Bytes of text per block. Does not affect results.
    """

    shingle_words: int = 5
    min_percent: int = 80
    miss_rate: float = 1e-6
    block_rows: int = 512
    block_bytes: int = 4 << 20

    def __post_init__(self) -> None:
        if (
            min(self.shingle_words, self.block_rows, self.block_bytes) < 1
            or not 0 < self.min_percent <= 100
        ):
            raise InvalidSettingsError(
                "sizes must be positive, and min_percent from 1 to 100"
            )

    @property
    def min_matches(self) -> int:
        """The highest collision threshold that keeps the false negative rate within ``miss_rate``."""
        p_match, p_miss = self.min_percent / 100, 0.0
        for matches in range(NUM_PERMUTATIONS):
            p_miss += (
                math.comb(NUM_PERMUTATIONS, matches)
                * p_match**matches
                * (1 - p_match) ** (NUM_PERMUTATIONS - matches)
            )
            if p_miss > self.miss_rate:
                return max(matches, 1)
        return NUM_PERMUTATIONS


def find_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Group documents into the connected components of their similarity graph.

    Words are split on ASCII whitespace, and A-Z are lowercased. Texts that are null or have no words
    match nothing. A row with a null ``doc_id`` can match, but non-null ids take precedence as the group id.
    Texts are never truncated. Duplicate rows and null ids each produce an output row, extra columns
    are ignored, and empty input gives an empty result.

    Returns:
        One row per input row: ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in its group)
        and ``kept`` (whether the row has that id).
    """
    component_id = F.coalesce("first.doc_id", "doc_id")
    is_kept = component_id.eqNullSafe(F.col("doc_id")).alias("kept")
    with ScratchSpace(docs.sparkSession) as scratch:
        grouped = _assign_duplicate_groups(scratch, docs, similarity)
        return scratch.result(
            grouped.select(
                "doc_id", "n_shingles", component_id.alias("component_id"), is_kept
            )
        )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep exactly one row, with the smallest id, from each group found by :func:`find_near_duplicates`.

    Ties between duplicate rows, or different texts with that id, are broken by hash. Texts that are null
    or have no words belong to no group and are always kept. All columns are preserved regardless of
    their names, and empty input gives an empty result.
    """
    with ScratchSpace(docs.sparkSession) as scratch:
        duplicate_keys = scratch.result(
            _assign_duplicate_groups(scratch, docs, similarity)
            .filter("n_shingles > 0")
            .groupBy("row_key", F.expr("row_key = first.row_key AS is_first"))
            .count()
            .filter("count > 1 OR NOT is_first")
        )
        return exclude_rejected(docs, duplicate_keys).union(
            deduplicate_by_row_key(
                docs, scratch.result(duplicate_keys.filter("is_first"))
            )
        )


def _assign_duplicate_groups(
    scratch: ScratchSpace, docs: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return each row's sketch joined with its group's representative document.

    The ``first`` column holds the representative's ``doc_id`` and ``row_key``, or null for rows without words.
    """
    texts = select_keyed_texts(docs)
    sketches = scratch.table(
        texts.mapInArrow(
            partial(_compute_sketches, size=similarity.shingle_words), _SKETCH_SCHEMA
        )
    )
    nodes = scratch.table(
        sketches.filter("n_shingles > 0")
        .groupBy("digest")
        .agg(
            F.min("row_key").alias("node"),
            F.min(
                F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", "row_key")
            ).alias("rank"),
            F.max("n_bytes").alias("n_bytes"),
            F.first("signature").alias("signature"),
        )
    )
    forest = find_connected_components(
        scratch, _build_similarity_edges(scratch, nodes, texts, similarity)
    )
    node_roots = scratch.table(
        map_to_roots(nodes.select("digest", "node", "rank"), forest, "node")
    )
    representatives = scratch.table(
        node_roots.groupBy("node").agg(F.min("rank").alias("first"))
    )
    return sketches.join(node_roots.join(representatives, "node"), "digest", "left")


def _build_similarity_edges(
    scratch: ScratchSpace,
    nodes: DataFrame,
    texts: DataFrame,
    similarity: SimilarityConfig,
) -> DataFrame:
    """Return edges that yield the same connected components as the full set of similar pairs."""
    prefixes = _prefixes(scratch, nodes, similarity.min_matches)
    postings = prefixes.select("node", "typical", F.explode("buckets").alias("bucket"))
    assignments = _assign_blocks(scratch, prefixes, postings, similarity)
    candidate_ids = broadcast_table_if_small(scratch.table(assignments.select("node")))
    candidate_texts = (
        texts.selectExpr("row_key AS node", "text")
        .join(candidate_ids, "node", "left_semi")
        .distinct()
    )
    candidates = scratch.table(assignments.join(candidate_texts, "node"))
    content = candidates.select("node", "signature", "prefix", "text")

    def verify_candidates(group_members: DataFrame) -> DataFrame:
        groups = group_members.join(content, "node").groupBy("meeting")
        return groups.applyInArrow(
            lambda rows: _cluster_block_pair(rows, similarity), "node long, label long"
        )

    block_members = assignments.selectExpr(
        "block AS meeting", "node", "node AS side", "node = home AS leads"
    )
    pivots = assignments.selectExpr(
        "block AS meeting", "home AS node", "home AS side", "true AS leads"
    )
    intra_block_edges = scratch.table(
        verify_candidates(block_members.unionByName(pivots).distinct())
    )

    labelled_nodes = assignments.join(intra_block_edges, "node", "left").withColumn(
        "label", F.coalesce("label", "node")
    )
    cross_block_edges = verify_candidates(
        _plan_cross_block_comparisons(
            scratch, postings, scratch.table(labelled_nodes), similarity
        )
    )
    return intra_block_edges.unionByName(cross_block_edges)


def _prefixes(scratch: ScratchSpace, nodes: DataFrame, min_matches: int) -> DataFrame:
    """Return the nodes with enough shared coordinates, each with its prefix as ``buckets`` and as a bitmask.

    (coordinate, value) pairs unique to one node rank as the rarest, and need no posting list.
    """
    postings = nodes.select(
        "node", F.posexplode("signature").alias("coordinate", "value")
    )
    postings = postings.select(
        "node", "coordinate", F.xxhash64("coordinate", "value").alias("bucket")
    )
    shared_buckets = scratch.table(
        postings.groupBy("bucket").count().filter("count > 1")
    )
    prefixes = (
        postings.join(broadcast_table_if_small(shared_buckets), "bucket")
        .groupBy("node")
        .agg(
            F.collect_list(F.struct("count", "coordinate", "bucket")).alias("pairs"),
            F.sum("count").alias("typical"),
        )
        .filter(F.size("pairs") >= min_matches)
        .selectExpr(
            "node",
            "typical",
            f"slice(sort_array(pairs), 1, size(pairs) - {min_matches - 1}) AS rarest",
        )
        .selectExpr(
            "node",
            "typical",
            "rarest.bucket AS buckets",
            "aggregate(rarest.coordinate, 0L, (mask, bit) -> mask | shiftleft(1L, bit)) AS prefix",
        )
    )
    compact_signature = (
        "transform(signature, value -> smallint(hash(value) >> 16)) AS signature"
    )
    candidates = nodes.join(broadcast_table_if_small(scratch.table(prefixes)), "node")
    return scratch.table(
        candidates.selectExpr(
            "node", "typical", "buckets", "prefix", "n_bytes", compact_signature
        )
    )


def _assign_blocks(
    scratch: ScratchSpace,
    prefixes: DataFrame,
    postings: DataFrame,
    similarity: SimilarityConfig,
) -> DataFrame:
    """Assign each node that shares a posting list to a pivot (``home``) and to one of that pivot's blocks.

    The pivot is the node in its posting lists with the highest total bucket frequency (``typical``).
    """
    pivot = F.max(F.struct("typical", "node")).alias("leader")
    bucket_pivots = scratch.table(
        postings.groupBy("bucket")
        .agg(pivot, F.count("*").alias("size"))
        .filter("size > 1")
    )
    node_pivots = (
        postings.join(bucket_pivots, "bucket")
        .groupBy("node")
        .agg(F.max("leader")["node"].alias("home"))
    )
    assigned_nodes = scratch.table(
        prefixes.join(node_pivots, "node").drop("buckets", "typical")
    )
    n_blocks = F.greatest(
        F.count("*") / similarity.block_rows, F.sum("n_bytes") / similarity.block_bytes
    )
    block_counts = scratch.table(
        assigned_nodes.groupBy("home").agg(F.ceil(n_blocks).alias("blocks"))
    )
    block_id = F.xxhash64("home", F.pmod("node", "blocks")).alias("block")
    return scratch.table(
        assigned_nodes.join(block_counts, "home").select(
            "node", "home", block_id, "signature", "prefix"
        )
    )


def _plan_cross_block_comparisons(
    scratch: ScratchSpace,
    postings: DataFrame,
    labelled_nodes: DataFrame,
    similarity: SimilarityConfig,
) -> DataFrame:
    """Build one comparison group (``meeting``) per block pair, holding only its colliding, unconnected nodes."""
    members = scratch.table(
        postings.join(labelled_nodes, "node").select("bucket", "node", "label", "block")
    )
    cross_block_buckets = (
        members.groupBy("bucket")
        .agg((F.min("block") < F.max("block")).alias("spread"))
        .filter("spread")
    )
    cross_block_members = members.join(
        broadcast_table_if_small(scratch.table(cross_block_buckets)),
        "bucket",
        "left_semi",
    )
    unresolved = find_unresolved_members(
        scratch, cross_block_members, similarity.block_rows
    )
    probe_side, build_side = assign_tiles(
        unresolved.join(labelled_nodes.select("node", "signature", "prefix"), "node")
    )
    collisions = (
        probe_side.withColumn("probes", F.lit(True))
        .unionByName(build_side.withColumn("probes", F.lit(False)))
        .groupBy(*TILE_KEY)
        .applyInArrow(
            lambda rows: _find_colliding_blocks(rows, similarity.min_matches),
            "side long, other long, nodes array<long>",
        )
    )
    block_pair_key = F.xxhash64(
        F.least("side", "other"), F.greatest("side", "other")
    ).alias("meeting")
    candidates = collisions.groupBy("side", "other").agg(
        F.array_distinct(F.flatten(F.collect_set("nodes"))).alias("nodes")
    )
    return scratch.table(
        candidates.select(
            block_pair_key,
            F.explode("nodes").alias("node"),
            "side",
            F.lit(False).alias("leads"),
        )
    )


def _shingle_sets(texts: pa.Array, size: int) -> list[np.ndarray]:
    words = split_words(texts, WHITESPACE_TABLE)
    hashes = hash_shingles(words.hashes, size)
    return [
        (
            value_counts(hashes[start : end - size + 1])[0]
            if end - start >= size
            else hash_shingles(words.hashes[start:end], end - start)
        )
        for start, end in zip(words.offsets[:-1].tolist(), words.offsets[1:].tolist())
    ]


def _compute_sketches(
    batches: Iterator[pa.RecordBatch], size: int
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches, 1 << 18):
        shingle_sets = _shingle_sets(chunk["text"], size)
        sizes = np.array([len(shingles) for shingles in shingle_sets])
        all_shingles, starts = (
            np.concatenate(shingle_sets),
            lengths_to_offsets(sizes)[:-1][sizes > 0],
        )
        signatures = np.stack(
            [
                np.minimum.reduceat(all_shingles * factor, starts)
                for factor in _PERMUTATIONS
            ],
            axis=1,
        )
        yield pa.record_batch(
            {
                "row_key": chunk["row_key"],
                "doc_id": chunk["doc_id"],
                "n_bytes": pc.binary_length(chunk["text"]).cast(pa.int64()),
                "n_shingles": sizes,
                "digest": [
                    xxhash.xxh3_128_digest(shingles) for shingles in shingle_sets
                ],
                "signature": to_list_array(
                    signatures.view(np.int64).ravel(),
                    lengths_to_offsets(NUM_PERMUTATIONS * (sizes > 0)),
                ),
            }
        )


class _PrefixLists:
    """Prefix posting lists for a bounded group of rows, each stored as a bitset."""

    def __init__(self, rows: pa.Table, min_matches: int) -> None:
        self._min_matches = min_matches
        self._signatures = (
            rows["signature"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(-1, NUM_PERMUTATIONS)
        )
        in_prefix = (
            rows["prefix"].to_numpy()[:, None] >> np.arange(NUM_PERMUTATIONS) & 1 > 0
        )
        bucket_keys = self._signatures.astype(np.int64) * NUM_PERMUTATIONS + np.arange(
            NUM_PERMUTATIONS
        )
        self._prefixes = [
            keys[mask].tolist() for keys, mask in zip(bucket_keys, in_prefix)
        ]
        self._lists: dict[int, int] = defaultdict(int)
        for row, prefix in enumerate(self._prefixes):
            for key in prefix:
                self._lists[key] |= 1 << row

    def colliding(self, row: int, eligible: np.ndarray) -> np.ndarray:
        """Return the indices of eligible rows that collide with ``row`` in at least ``min_matches`` coordinates.

        Merges the row's prefix lists to find candidates, then counts collisions over their full signatures.
        """
        merged = 0
        for key in self._prefixes[row]:
            merged |= self._lists[key]
        bits = np.frombuffer(
            merged.to_bytes(len(eligible) // 8 + 1, "little"), np.uint8
        )
        candidates = np.flatnonzero(
            np.unpackbits(bits, count=len(eligible), bitorder="little") & eligible
        )
        collisions = np.count_nonzero(
            self._signatures[candidates] == self._signatures[row], axis=1
        )
        return candidates[collisions >= self._min_matches]


def _cluster_block_pair(rows: pa.Table, similarity: SimilarityConfig) -> pa.Table:
    """Verify candidate pairs across the sides of a comparison group, and label non-root nodes with their root."""
    rows = rows.sort_by([("leads", "descending"), ("node", "ascending")])
    nodes = rows["node"].to_numpy()
    sides = rows["side"].to_numpy()
    index = _PrefixLists(rows, similarity.min_matches)
    text_chunks = (chunk["text"] for chunk in iter_chunks(rows.to_batches()))
    shingle_sets = [
        shingles
        for texts in text_chunks
        for shingles in _shingle_sets(texts, similarity.shingle_words)
    ]
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    offsets = lengths_to_offsets(sizes)
    distinct_shingles, shingle_ids = factorize(np.concatenate(shingle_sets))
    last_seen_row = np.full(len(distinct_shingles), -1, np.int32)
    row_indices = np.arange(len(rows))
    roots = row_indices.copy()
    for row in range(len(rows) - 1):
        candidates = index.colliding(
            row, (row_indices > row) & (roots != roots[row]) & (sides != sides[row])
        )
        if not len(candidates):
            continue
        last_seen_row[shingle_ids[offsets[row] : offsets[row + 1]]] = row
        is_shared = (
            last_seen_row[shingle_ids[ranges(offsets[candidates], sizes[candidates])]]
            == row
        )
        overlap = np.add.reduceat(
            is_shared, lengths_to_offsets(sizes[candidates])[:-1], dtype=np.int64
        )
        matches = candidates[
            100 * overlap
            >= similarity.min_percent * (sizes[row] + sizes[candidates] - overlap)
        ]
        roots_to_merge = np.append(roots[matches], roots[row])
        roots[np.isin(roots, roots_to_merge)] = roots_to_merge.min()
    is_non_root = roots != row_indices
    return pa.table({"node": nodes[is_non_root], "label": nodes[roots[is_non_root]]})


def _find_colliding_blocks(rows: pa.Table, min_matches: int) -> pa.Table:
    """Find a tile's ``nodes`` in block ``side`` that collide with an unconnected node in block ``other``."""
    nodes, labels, is_probe = (
        rows[name].to_numpy() for name in ("node", "label", "probes")
    )
    block_ids, block_codes = factorize(rows["block"].to_numpy())
    index = _PrefixLists(rows, min_matches)
    has_collision = np.zeros((len(rows), len(block_ids)), bool)
    for row in np.flatnonzero(is_probe).tolist():
        candidates = index.colliding(
            row, ~is_probe & (labels != labels[row]) & (block_codes != block_codes[row])
        )
        has_collision[row, block_codes[candidates]] = has_collision[
            candidates, block_codes[row]
        ] = True
    nodes_by_pair = defaultdict(set)
    for row, other in zip(*np.nonzero(has_collision)):
        nodes_by_pair[block_ids[block_codes[row]], block_ids[other]].add(nodes[row])
    schema = pa.schema(
        {"side": pa.int64(), "other": pa.int64(), "nodes": pa.list_(pa.int64())}
    )
    records = [
        {"side": side, "other": other, "nodes": sorted(members)}
        for (side, other), members in nodes_by_pair.items()
    ]
    return pa.Table.from_pylist(records, schema)
