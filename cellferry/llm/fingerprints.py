"""Fingerprint documents with Merkle trees: equal root hashes mean equal texts, and differing subtrees locate edits.

Each text is split into sections, paragraphs and sentences. Every byte belongs to exactly one
sentence, and a paragraph includes its trailing newlines. A section ends at a blank line or at a
boundary determined by the paragraph's digest (content-defined chunking), so an insertion does not
shift later section boundaries.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator, Sequence
from functools import partial
from hashlib import sha256
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cellferry.llm.arrays import iter_chunks
from cellferry.llm.documents import select_texts, utf8

PARAGRAPHS_PER_SECTION = 8

_PARAGRAPH = re.compile(rb"[^\n]+\n*|\n+")
_SENTENCE = re.compile(rb"[^.!?]+[.!?]*\s*|[.!?]+\s*")
_SUMMARY_SCHEMA = "doc_id long, n_chars long, fingerprint string, n_paragraphs long, sections array<binary>"
_COMPARISON_SCHEMA = "struct<fingerprint string, likeness double, edits array<struct<start long, end long>>>"


class MerkleNode(NamedTuple):
    """A Merkle tree node covering the byte range ``[start, end)``."""

    digest: bytes
    start: int
    end: int
    children: Sequence[MerkleNode]


def fingerprint(
    docs: DataFrame, versions: Sequence[str] = (), keep: Sequence[str] = ()
) -> DataFrame:
    """Fingerprint each text and compare it with other versions in the same row, without a shuffle.

    Null texts and versions are treated as empty. Two empty texts have a ``likeness`` of 1.
    Texts are never truncated. Duplicate rows and rows with null IDs are preserved, extra columns
    are ignored, and an empty input produces an empty result.

    Args:
        versions: Text columns to compare with ``text``.
        keep: Columns to pass through to the result.

    Returns:
        One row per input row with ``doc_id``, ``n_chars``, ``fingerprint`` (the hex-encoded root hash),
        ``n_paragraphs`` and ``sections`` (the section digests). Each version column becomes a struct of
        its ``fingerprint``, ``likeness`` (the fraction of both texts' bytes in matching subtrees)
        and ``edits`` (the spans of ``text``, in code points, that are missing from that version).
    """
    version_cols = [f"version{i}" for i in range(len(versions))]
    passthrough_cols = [f"kept{i}" for i in range(len(keep))]
    texts_df = select_texts(
        docs,
        *(utf8(name).alias(alias) for name, alias in zip(versions, version_cols)),
        *(F.col(name).alias(alias) for name, alias in zip(keep, passthrough_cols)),
    )
    schema = StructType.fromDDL(
        ", ".join(
            [
                _SUMMARY_SCHEMA,
                *(f"{alias} {_COMPARISON_SCHEMA}" for alias in version_cols),
            ]
        )
    )
    map_fn = partial(
        _fingerprint_batches,
        versions=version_cols,
        carried=passthrough_cols,
        schema=to_arrow_schema(schema),
    )
    result_df = texts_df.mapInArrow(
        map_fn,
        StructType([*schema, *(texts_df.schema[alias] for alias in passthrough_cols)]),
    )
    return result_df.withColumnsRenamed(
        dict(zip([*version_cols, *passthrough_cols], [*versions, *keep]))
    )


def build_merkle_tree(text: bytes) -> MerkleNode:
    """Build the Merkle tree for a text. Each level has its own hash prefix for domain separation."""
    sections, paragraphs, offset = [], [], 0
    for paragraph in _PARAGRAPH.findall(text):
        sentences = []
        for sentence in _SENTENCE.findall(paragraph):
            start, offset = offset, offset + len(sentence)
            sentences.append(
                MerkleNode(sha256(b"s" + sentence).digest(), start, offset, ())
            )
        paragraphs.append(_build_branch(b"p", sentences))
        if (
            offset == len(text)
            or paragraph.endswith(b"\n\n")
            or paragraphs[-1].digest[0] % PARAGRAPHS_PER_SECTION == 0
        ):
            sections.append(_build_branch(b"S", paragraphs))
            paragraphs = []
    return _build_branch(b"D", sections)


def find_differing_leaves(
    left_tree: MerkleNode, right_tree: MerkleNode
) -> tuple[list[MerkleNode], list[MerkleNode]]:
    """Return each tree's sentence nodes that have no match in the other, skipping identical subtrees."""
    left, right = [left_tree], [right_tree]
    while True:
        left, right = _find_unmatched_nodes(left, right), _find_unmatched_nodes(
            right, left
        )
        if not any(node.children for node in left + right):
            return left, right
        left, right = (
            [child for node in nodes for child in node.children]
            for nodes in (left, right)
        )


def _build_branch(tag: bytes, children: Sequence[MerkleNode]) -> MerkleNode:
    start, end = (children[0].start, children[-1].end) if children else (0, 0)
    return MerkleNode(
        sha256(tag + b"".join([child.digest for child in children])).digest(),
        start,
        end,
        children,
    )


def _find_unmatched_nodes(
    nodes: Sequence[MerkleNode], candidates: Sequence[MerkleNode]
) -> list[MerkleNode]:
    digest_counts = Counter([candidate.digest for candidate in candidates])
    unmatched = []
    for node in nodes:
        if digest_counts.get(node.digest):
            digest_counts[node.digest] -= 1
        else:
            unmatched.append(node)
    return unmatched


def _compare(text: bytes, tree: MerkleNode, version: MerkleNode) -> dict:
    text_only, version_only = find_differing_leaves(tree, version)
    differing_bytes = sum(leaf.end - leaf.start for leaf in text_only + version_only)
    return {
        "fingerprint": version.digest.hex(),
        "likeness": 1 - differing_bytes / max(tree.end + version.end, 1),
        "edits": _character_spans(text, text_only),
    }


def _character_spans(text: bytes, leaves: Sequence[MerkleNode]) -> list[dict]:
    """Merge adjacent leaves into spans and convert their byte offsets to code point offsets."""
    byte_offsets = sorted(
        {leaf.start for leaf in leaves} ^ {leaf.end for leaf in leaves}
    )
    char_offsets, char_count = [], 0
    for prev_offset, offset in zip([0, *byte_offsets], byte_offsets):
        char_count += _char_length(text[prev_offset:offset])
        char_offsets.append(char_count)
    return [
        {"start": start, "end": end}
        for start, end in zip(char_offsets[::2], char_offsets[1::2])
    ]


def _char_length(text: bytes) -> int:
    return len(text.decode(errors="replace"))


def _fingerprint_batches(
    batches: Iterator[pa.RecordBatch],
    versions: Sequence[str],
    carried: Sequence[str],
    schema: pa.Schema,
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches):
        rows = chunk.select(["doc_id", "text", *versions]).to_pylist()
        trees = {
            text: build_merkle_tree(text)
            for text in {row[name] for row in rows for name in ("text", *versions)}
        }
        for row in rows:
            text, tree = row["text"], trees[row["text"]]
            row.update(
                {name: _compare(text, tree, trees[row[name]]) for name in versions}
            )
            row.update(
                n_chars=_char_length(text),
                fingerprint=tree.digest.hex(),
                n_paragraphs=sum(len(section.children) for section in tree.children),
                sections=[section.digest for section in tree.children],
            )
        result_batch = pa.RecordBatch.from_pylist(rows, schema)
        yield pa.record_batch(
            [*result_batch.columns, *(chunk[name] for name in carried)],
            [*schema.names, *carried],
        )
