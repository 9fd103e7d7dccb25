"""Remove exact and near-duplicate lines across a corpus. No Python runs on the executors.

Each line gets a MinHash signature of its character shingles, and lines that match in a signature band
share an LSH bucket. Any two lines in a bucket end up in the same connected component if their exact Jaccard
similarity meets the threshold. Most pairs are never generated: members are first compared with the
bucket's most frequent line (the pivot), and only those still unconnected are compared with the rest.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cellferry.errors import InvalidSettingsError
from cellferry.functions.evaluation import evaluate_once
from cellferry.llm.documents import unique_column_name, row_key
from cellferry.llm.graph import (
    TILE_KEY,
    find_connected_components,
    assign_tiles,
    map_to_roots,
    find_unresolved_members,
)
from cellferry.llm.scratch import ScratchSpace, broadcast_table_if_small

_TRIM_CHARS = " \t\r"
_SHINGLES_PER_ROW = 16
_PARITY_WORDS = [f"parity{i}" for i in range(16)]


@dataclass(frozen=True)
class LineSimilarity:
    """Similarity threshold and MinHash LSH settings for line deduplication.

    With the default bands, a pair at the threshold shares a bucket with probability 0.993, and a pair
    at similarity 0.9 with probability 0.9999. Identical lines always share a bucket.

    Attributes:
        shingle_chars: Shingle length in UTF-16 code units. A shorter line forms a single shingle.
        min_percent: Minimum Jaccard similarity between two lines' shingle sets, as a percentage.
        bands: Number of LSH bands. Each line is assigned to one bucket per band.
        rows: Number of MinHash values per band.
        tile_side: Lines per side of a comparison tile, the unit of work in a large bucket. Does not affect results.
    """

    shingle_chars: int = 10
    min_percent: int = 80
    bands: int = 7
    rows: int = 3
    tile_side: int = 512

    def __post_init__(self) -> None:
        if (
            min(self.shingle_chars, self.bands, self.rows, self.tile_side) < 1
            or not 0 < self.min_percent <= 100
        ):
            raise InvalidSettingsError(
                "sizes must be positive, and min_percent from 1 to 100"
            )


def dedup_lines(
    docs: DataFrame,
    similarity: LineSimilarity = LineSimilarity(),
    removed: str = "n_removed",
) -> DataFrame:
    """Deduplicate similar lines, keeping the first in each cluster by ``doc_id`` and then line number.

    Lines are split on line feeds and compared after trimming spaces, tabs and carriage returns. Blank
    lines and null texts are always preserved. A null ``doc_id`` sorts last, and ties between different
    texts with the same id are broken by a hash. Duplicate rows count as one document and keep the
    same lines. Lines are never truncated for comparison, and empty input produces an empty result.

    Returns:
        All input rows and columns with ``text`` rewritten, plus the number of removed lines in
        the column named by ``removed``, which overwrites any input column of that name.
    """
    with ScratchSpace(docs.sparkSession) as scratch:
        duplicates = scratch.result(_find_duplicate_lines(scratch, docs, similarity))
    key_col = unique_column_name()
    line_numbers_col = unique_column_name()
    joined = docs.join(
        broadcast_table_if_small(duplicates).toDF(key_col, line_numbers_col),
        row_key() == F.col(key_col),
        "left",
    )
    deduped_text = F.when(F.col(line_numbers_col).isNull(), F.col("text")).otherwise(
        _remove_lines(F.col("text"), F.col(line_numbers_col))
    )
    return joined.withColumns(
        {
            "text": deduped_text,
            removed: F.coalesce(F.array_size(line_numbers_col), F.lit(0)),
        }
    ).drop(key_col, line_numbers_col)


def _find_duplicate_lines(
    scratch: ScratchSpace, docs: DataFrame, similarity: LineSimilarity
) -> DataFrame:
    """Return the ``line_numbers`` to remove for each ``row_key``. A ``node`` is the hash of a line's content."""
    lines = _explode_lines(docs)
    line_buckets = scratch.table(_compute_lsh_buckets(lines, similarity))
    members = _find_bucket_members(scratch, line_buckets)
    candidate_nodes = (
        members.selectExpr("node", "true AS in_bucket")
        .unionByName(
            line_buckets.filter("copies > 1").selectExpr("node", "false AS in_bucket")
        )
        .groupBy("node")
        .agg(F.max("in_bucket").alias("in_bucket"))
    )
    candidate_lines = lines.join(
        broadcast_table_if_small(scratch.table(candidate_nodes)), "node"
    )
    scratch.discard(line_buckets)
    occurrences = scratch.table(
        candidate_lines.withColumn(
            "line", F.when(F.col("in_bucket"), F.col("line"))
        ).drop("in_bucket")
    )
    texts = scratch.table(
        occurrences.filter("line IS NOT NULL").select("node", "line").distinct()
    )
    components = find_connected_components(
        scratch, _build_similarity_edges(scratch, members, texts, similarity)
    )

    sort_key = F.struct(
        F.isnull("doc_id").alias("unnamed"), "doc_id", "row_key", "line_no"
    )
    clustered = scratch.table(
        map_to_roots(
            occurrences.select("node", sort_key.alias("place")), components, "node"
        )
    )
    first_occurrences = scratch.table(
        clustered.groupBy("node").agg(F.min("place").alias("first"))
    )
    return (
        clustered.join(first_occurrences, "node")
        .filter("place != first")
        .groupBy(F.col("place.row_key").alias("row_key"))
        .agg(F.collect_set("place.line_no").alias("line_numbers"))
    )


def _explode_lines(docs: DataFrame) -> DataFrame:
    keyed_docs = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), row_key().alias("row_key"), "text"
    )
    exploded = keyed_docs.select(
        "doc_id",
        "row_key",
        F.posexplode(F.split("text", "\n")).alias("line_no", "line"),
    )
    # Trimming scans the whole line, so skip it for lines with no leading or trailing whitespace.
    line = F.col("line")
    needs_trim = reduce(
        or_, (line.startswith(char) | line.endswith(char) for char in _TRIM_CHARS)
    )
    trimmed = exploded.withColumn(
        "line", F.when(needs_trim, F.btrim(line, F.lit(_TRIM_CHARS))).otherwise(line)
    )
    return trimmed.filter("line != ''").withColumn("node", F.xxhash64("line"))


def _compute_lsh_buckets(lines: DataFrame, similarity: LineSimilarity) -> DataFrame:
    """Return ``node``, ``copies`` and the LSH ``buckets`` for each distinct line.

    MinHash value j is the minimum shingle hash after an XOR with a mask derived from j. Each row holds
    several shingles, which keeps the computation in generated code and reduces aggregate updates.
    """
    shingle_bytes = 2 * similarity.shingle_chars
    num_hashes = similarity.bands * similarity.rows
    shingle_offsets = range(_SHINGLES_PER_ROW)
    shingle_hashes = (
        lines.select("node", evaluate_once(_code_units("line")).alias("units"))
        .selectExpr(
            "node", "units", f"greatest(length(units) - {shingle_bytes - 1}, 1) AS last"
        )
        .selectExpr(
            "*", f"explode(sequence(1, last, {2 * len(shingle_offsets)})) AS start"
        )
        .selectExpr(
            "node",
            "start",
            *(
                f"hash(substring(units, least(start + {2 * i}, last), {shingle_bytes})) AS h{i}"
                for i in shingle_offsets
            ),
        )
    )
    xor_masks = [(j << 32) // num_hashes - (1 << 31) for j in range(num_hashes)]
    signature = [
        F.min(
            F.expr(
                f"least({', '.join(f'h{i} ^ int({mask})' for i in shingle_offsets)})"
            )
        )
        for mask in xor_masks
    ]
    buckets = [
        F.xxhash64(F.lit(band), *signature[band :: similarity.bands])
        for band in range(similarity.bands)
    ]
    copies = F.count_if(F.col("start") == 1)
    return shingle_hashes.groupBy("node").agg(
        copies.alias("copies"), F.array(*buckets).alias("buckets")
    )


def _find_bucket_members(scratch: ScratchSpace, line_buckets: DataFrame) -> DataFrame:
    """Return ``bucket``, ``node`` and ``copies`` for buckets with more than one distinct line."""
    entries = line_buckets.select(
        F.explode("buckets").alias("bucket"), "node", "copies"
    )
    shared_buckets = scratch.table(
        entries.groupBy("bucket").count().filter("count > 1").select("bucket")
    )
    return scratch.table(
        entries.join(broadcast_table_if_small(shared_buckets), "bucket")
    )


def _build_similarity_edges(
    scratch: ScratchSpace,
    members: DataFrame,
    texts: DataFrame,
    similarity: LineSimilarity,
) -> DataFrame:
    """Return verified edges that give the same connected components as comparing all pairs in each bucket."""
    pivot_key = F.struct("copies", "node")
    pivots = scratch.table(
        members.groupBy("bucket").agg(F.max(pivot_key).alias("pivot"))
    )
    non_pivots = scratch.table(
        members.join(pivots, "bucket").filter("node != pivot.node").drop("copies")
    )
    pivot_pairs = non_pivots.selectExpr(
        "node", "pivot.node AS other", "pivot"
    ).distinct()
    pivot_edges = scratch.table(
        _verify_pairs(scratch.table(pivot_pairs), texts, similarity)
    )

    # Each pivot has now been compared with its whole bucket, so only non-pivot members remain.
    labels = scratch.table(
        pivot_edges.groupBy("node").agg(F.max("pivot")["node"].alias("label"))
    )
    labelled = non_pivots.join(labels, "node", "left").select(
        "bucket", "node", F.coalesce("label", "node").alias("label")
    )
    unresolved = find_unresolved_members(
        scratch, scratch.table(labelled), similarity.tile_side
    )
    remaining_edges = _verify_pairs(
        scratch.table(_find_candidate_pairs(scratch, unresolved, texts, similarity)),
        texts,
        similarity,
    )
    return pivot_edges.select("node", "other").unionByName(remaining_edges)


def _find_candidate_pairs(
    scratch: ScratchSpace,
    members: DataFrame,
    texts: DataFrame,
    similarity: LineSimilarity,
) -> DataFrame:
    """Return unconnected pairs that pass the parity sketch filter, each only from its first shared bucket."""
    sketches = scratch.table(
        _compute_parity_sketches(texts.join(members, "node", "left_semi"), similarity)
    )
    preceding_window = (
        Window.partitionBy("node")
        .orderBy("bucket")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    enriched = members.withColumn(
        "earlier", F.collect_list("bucket").over(preceding_window)
    ).join(broadcast_table_if_small(sketches), "node")
    loose_members, all_members = assign_tiles(enriched)
    hamming_distance = " + ".join(
        f"bit_count(a.{word} ^ b.{word})" for word in _PARITY_WORDS
    )
    min_percent = similarity.min_percent
    return (
        loose_members.alias("a")
        .join(all_members.alias("b").hint("merge"), TILE_KEY)
        .filter("a.label != b.label AND (a.node < b.node OR NOT b.loose)")
        .filter(
            f"{100 + min_percent} * greatest({hamming_distance}, abs(a.size - b.size)) <= {100 - min_percent} * (a.size + b.size)"
        )
        .filter("NOT arrays_overlap(a.earlier, b.earlier)")
        .selectExpr("a.node", "b.node AS other")
    )


def _compute_parity_sketches(texts: DataFrame, similarity: LineSimilarity) -> DataFrame:
    """Compute each line's shingle set ``size`` and parity sketch, in which every shingle toggles one bit.

    The Hamming distance between two sketches is a lower bound on the size of the sets' symmetric difference.
    """
    word_idx = f"pmod(shingle >> 6, {len(_PARITY_WORDS)})"
    bit_mask = "shiftleft(1L, int(shingle & 63))"
    parity_exprs = [
        f"bit_xor(if({word_idx} = {i}, {bit_mask}, 0L)) AS {name}"
        for i, name in enumerate(_PARITY_WORDS)
    ]
    return (
        texts.select(
            "node", F.explode(_shingle_set("line", similarity)).alias("shingle")
        )
        .groupBy("node")
        .agg(F.count("*").alias("size"), *map(F.expr, parity_exprs))
    )


def _verify_pairs(
    pairs: DataFrame, texts: DataFrame, similarity: LineSimilarity
) -> DataFrame:
    """Filter ``pairs`` to rows where the exact Jaccard similarity of ``node`` and ``other`` meets the threshold."""
    with_texts = pairs.join(texts, "node").join(
        texts.toDF("other", "other_line"), "other"
    )
    with_shingles = with_texts.withColumns(
        {
            "a": _shingle_set("line", similarity),
            "b": _shingle_set("other_line", similarity),
        }
    )
    is_similar = F.expr(
        f"{100 + similarity.min_percent}L * size(array_union(a, b)) <= 100L * (size(a) + size(b))"
    )
    return (
        with_shingles.select(*pairs.columns, evaluate_once(is_similar).alias("similar"))
        .filter("similar")
        .drop("similar")
    )


def _code_units(line_col: str) -> Column:
    """Encode a line as two-byte UTF-16 code units, so slicing a shingle takes constant time at any line length."""
    return F.coalesce(F.encode(line_col, "UTF-16BE"), F.lit(b""))


def _shingle_set(line_col: str, similarity: LineSimilarity) -> Column:
    shingle_bytes = 2 * similarity.shingle_chars

    def hash_shingles(code_units: Column) -> Column:
        starts = F.sequence(
            F.lit(1),
            F.greatest(F.length(code_units) - (shingle_bytes - 1), F.lit(1)),
            F.lit(2),
        )
        return F.transform(
            starts,
            lambda start: F.xxhash64(
                F.substring(code_units, start, F.lit(shingle_bytes))
            ),
        )

    return F.array_distinct(
        F.transform(F.array(_code_units(line_col)), hash_shingles)[0]
    )


def _remove_lines(text: Column, line_numbers: Column) -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        remaining_indices = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), line_numbers
        )
        return F.concat_ws(
            "\n", F.transform(remaining_indices, lambda idx: F.get(lines, idx))
        )

    return F.transform(F.array(F.split(text, "\n")), join_remaining_lines)[0]
