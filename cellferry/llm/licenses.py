"""Detect licenses and license notices in documents.

Templates and documents are reduced to winnowed fingerprints of their letters and digits. An inverted
index of template fingerprints yields candidate templates and diagonals (the word offset between the
template and the document). Banded local alignment around each diagonal then gives coverage and span.
When inserted clauses shift parts of a license text onto distant diagonals, those parts are chained.
"""

from __future__ import annotations

import re
from collections import defaultdict, deque
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellferry.errors import InvalidSettingsError
from cellferry.llm.arrays import (
    InvertedIndex,
    iter_chunks,
    lengths_to_offsets,
    parent_indices_at,
    parent_indices,
    raw_bytes,
    run_offsets,
)
from cellferry.llm.documents import select_texts
from cellferry.llm.license_templates import COMMON_LICENSES, Template
from cellferry.llm.words import (
    ASCII_PUNCTUATION_TABLE,
    GOLDEN_RATIO_64,
    Words,
    uint64_windows,
    split_words,
)

GRAM_BYTES = 10
WINDOW_GRAMS = 8
MAX_BAND = 16

_MIN_SHARED_FINGERPRINTS = 0.15
_MATCH, _MISMATCH, _GAP = 2, -1, -1
_MATCH_TYPE = pa.struct(
    {
        "license": pa.string(),
        "coverage": pa.float64(),
        "start": pa.int64(),
        "end": pa.int64(),
    }
)


class Alignment(NamedTuple):
    """A local alignment spanning document words ``start`` to ``end`` (exclusive).

    Bit i of ``matched`` is set if template word i matched. ``clauses`` holds the insertions longer than the band.
    """

    score: int
    start: int
    end: int
    matched: int
    clauses: tuple[range, ...] = ()

    def positions(self) -> set[int]:
        """Return the word positions in the span, excluding inserted clauses, which may contain their own matches."""
        return set(range(self.start, self.end)).difference(*self.clauses)


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = COMMON_LICENSES,
    min_coverage: float = 0.8,
) -> DataFrame:
    """Find all template matches, ignoring case, punctuation and line breaks. Requires no shuffle.

    Overlapping matches are resolved by alignment score, then coverage, then template order. Templates
    longer than ``MAX_BAND`` words may be interrupted by clauses of any length; the words of a shorter
    notice must be close together to avoid chance matches. Null and empty texts have no matches.
    Texts are never truncated. Duplicate rows and rows with null ids are preserved, extra columns
    are ignored, and empty input produces an empty result.

    Args:
        min_coverage: Minimum fraction of a template's words that a match must contain, in order.

    Returns:
        One row per input row with ``doc_id``, its distinct ``licenses`` sorted alphabetically, and its ``matches``
        in text order. Each match has ``license``, ``coverage``, and ``start`` and ``end`` offsets in code points.
    """
    broadcast_scanner = docs.sparkSession.sparkContext.broadcast(
        LicenseScanner(templates, min_coverage)
    )

    def scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches, 1 << 17):
            matches = pa.array(
                broadcast_scanner.value.scan(chunk["text"]), pa.list_(_MATCH_TYPE)
            )
            yield pa.record_batch({"doc_id": chunk["doc_id"], "matches": matches})

    schema = "doc_id long, matches array<struct<license string, coverage double, start long, end long>>"
    licenses = F.sort_array(F.array_distinct("matches.license")).alias("licenses")
    return (
        select_texts(docs)
        .mapInArrow(scan_batches, schema)
        .select("doc_id", licenses, "matches")
    )


def winnow(stream: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions and hashes of the k-grams with the minimum hash in at least one window.

    Two streams with ``GRAM_BYTES + WINDOW_GRAMS - 1`` consecutive bytes in common always share a fingerprint.
    """
    num_grams = len(stream) - GRAM_BYTES + 1
    if num_grams < WINDOW_GRAMS:
        return np.empty(0, np.int64), np.empty(0, np.uint64)
    byte_windows = uint64_windows(stream)
    hashes = byte_windows[:num_grams] * GOLDEN_RATIO_64
    hashes = (
        (hashes ^ hashes >> 32) + byte_windows[GRAM_BYTES - 8 :][:num_grams]
    ) * GOLDEN_RATIO_64
    ranks = (hashes >> 32).astype(np.uint32)
    window_minima = np.pad(_sliding_extreme(np.minimum, ranks), WINDOW_GRAMS - 1)
    positions = np.flatnonzero(ranks == _sliding_extreme(np.maximum, window_minima))
    return positions, hashes[positions]


def align(
    template: Sequence[int], words: Sequence[int | None], diagonal: int, band: int
) -> Alignment:
    """Run Smith-Waterman within ``band`` cells of ``diagonal``, the template's expected start position in ``words``."""
    empty_cell = best_cell = (0, 0, 0, 0)
    prev_cells = [empty_cell] * (2 * band + 2)
    for row, template_word in enumerate(template):
        cells = [empty_cell] * len(prev_cells)
        band_start = diagonal + row - band
        for position in range(
            max(band_start, 0), min(band_start + 2 * band + 1, len(words))
        ):
            band_offset = position - band_start
            score, start, end, matched = prev_cells[band_offset]
            if words[position] == template_word:
                diagonal_move = (
                    score + _MATCH,
                    start if score else position,
                    position + 1,
                    matched | 1 << row,
                )
            else:
                diagonal_move = (score + _MISMATCH, start, end, matched)
            score, *rest = max(prev_cells[band_offset + 1], cells[band_offset - 1])
            cell = max(diagonal_move, (score + _GAP, *rest))
            if cell[0] > 0:
                cells[band_offset], best_cell = cell, max(best_cell, cell)
        prev_cells = cells
    return Alignment(*best_cell)


def chain_alignments(
    template: Sequence[int], words: Sequence[int | None], band: int
) -> Iterator[Alignment]:
    """Yield the best alignment ending at each pair of matching words, across all diagonals.

    Scoring follows :func:`align`, except that the insertion penalty is capped at the cost of ``band`` words.
    """
    rows_by_word = defaultdict(list)
    for row, word in enumerate(template):
        rows_by_word[word].append(row)
    # The insertion penalty is constant beyond the band, so only the best alignment per template word is needed.
    within_band, beyond_band = deque(), {}
    for position, word in enumerate(words):
        while within_band and position - within_band[0][1].end > band:
            row, evicted = within_band.popleft()
            if row not in beyond_band or evicted[:2] > beyond_band[row][:2]:
                beyond_band[row] = evicted
        new_alignments = []
        for row in rows_by_word.get(word, ()):
            score = 0
            prev = Alignment(0, position, position, 0)
            for candidate_row, candidate in (*within_band, *beyond_band.items()):
                if candidate_row < row:
                    chain_score = candidate.score + _GAP * max(
                        row - candidate_row - 1, min(position - candidate.end, band)
                    )
                    if (chain_score, candidate.start) > (score, prev.start):
                        score, prev = chain_score, candidate
            clauses = prev.clauses + (
                (range(prev.end, position),) if position - prev.end > band else ()
            )
            match = Alignment(
                score + _MATCH,
                prev.start,
                position + 1,
                prev.matched | 1 << row,
                clauses,
            )
            new_alignments.append((row, match))
            yield match
        within_band.extend(new_alignments)


class LicenseScanner:
    """Matches texts against a fingerprint index of license templates."""

    def __init__(self, templates: Sequence[Template], min_coverage: float) -> None:
        if not templates:
            raise InvalidSettingsError("there must be at least one template")
        self._licenses = [template.license for template in templates]
        self._min_coverage = min_coverage
        self._required = [_required_word_mask(template.text) for template in templates]
        words, word_indices, hashes = zip(
            *(
                _compute_fingerprints(pa.array([template.text.encode()]))
                for template in templates
            )
        )
        self._sizes = [len(template_hashes) for template_hashes in hashes]
        if not all(self._sizes):
            raise InvalidSettingsError(
                f"a template needs at least {GRAM_BYTES + WINDOW_GRAMS - 1} letters and digits"
            )
        self._words = [template_words.hashes.tolist() for template_words in words]
        self._index = InvertedIndex(np.concatenate(hashes))
        self._template_of_entry = parent_indices(lengths_to_offsets(self._sizes))
        self._place_of_entry = np.concatenate(word_indices)

    def scan(self, texts: pa.Array) -> list[list[dict]]:
        """Return the license matches for each text."""
        words, word_indices, hashes = _compute_fingerprints(texts)
        probes, entries = self._index.join(hashes)
        doc_indices = parent_indices_at(words.offsets, word_indices[probes])
        pair_keys = doc_indices * len(self._words) + self._template_of_entry[entries]
        diagonals = (
            word_indices[probes]
            - words.offsets[doc_indices]
            - self._place_of_entry[entries]
        )
        order = np.lexsort((diagonals, pair_keys))
        run_bounds = run_offsets(pair_keys[order]).tolist()
        matches_by_doc: list[list[tuple[int, Alignment]]] = [
            [] for _ in range(len(texts))
        ]
        for start, end in zip(run_bounds, run_bounds[1:]):
            doc_idx, template_idx = divmod(
                int(pair_keys[order[start]]), len(self._words)
            )
            if end - start >= _MIN_SHARED_FINGERPRINTS * self._sizes[template_idx]:
                doc_words = words.hashes[
                    words.offsets[doc_idx] : words.offsets[doc_idx + 1]
                ].tolist()
                matches_by_doc[doc_idx] += [
                    (template_idx, match)
                    for match in self._aligned(
                        template_idx, doc_words, diagonals[order[start:end]]
                    )
                ]
        return [
            (
                self._reported(self._best(matches), texts, words, doc_idx)
                if matches
                else []
            )
            for doc_idx, matches in enumerate(matches_by_doc)
        ]

    def _aligned(
        self, template_idx: int, words: list[int | None], diagonals: np.ndarray
    ) -> Iterator[Alignment]:
        """Align around diagonals with enough fingerprint hits, most frequent first. Masks matched spans in ``words``."""
        template_words = self._words[template_idx]
        required_mask = self._required[template_idx]
        band = min(MAX_BAND, 2 + len(template_words) // 4)
        if len(template_words) > MAX_BAND and diagonals[-1] - diagonals[0] > band:
            yield from self._chained(template_idx, words.copy(), band)
        unique_diagonals, counts = np.unique(diagonals, return_counts=True)
        unique_diagonals = unique_diagonals[np.argsort(-counts, kind="stable")]
        support = np.searchsorted(
            diagonals, unique_diagonals + band, "right"
        ) - np.searchsorted(diagonals, unique_diagonals - band)
        for diagonal in unique_diagonals[
            support >= _MIN_SHARED_FINGERPRINTS * self._sizes[template_idx]
        ].tolist():
            while (match := align(template_words, words, diagonal, band)).score:
                if self._coverage(template_idx, match) < self._min_coverage:
                    break
                words[match.start : match.end] = [None] * (match.end - match.start)
                if match.matched & required_mask == required_mask:
                    yield match

    def _chained(
        self, template_idx: int, words: list[int | None], band: int
    ) -> Iterator[Alignment]:
        """Yield alignments chained across diagonals, best first, while the unmasked words can reach the minimum coverage."""
        template_words = self._words[template_idx]
        required_mask = self._required[template_idx]
        while (
            sum(map(set(words).__contains__, template_words)) / len(template_words)
            >= self._min_coverage
        ):
            candidates = [
                chain
                for chain in chain_alignments(template_words, words, band)
                if self._coverage(template_idx, chain) >= self._min_coverage
            ]
            if not candidates:
                return
            spans = []
            for match in sorted(
                candidates, key=lambda chain: (-chain.score, chain.end - chain.start)
            ):
                if all(
                    match.end <= start or end <= match.start for start, end in spans
                ):
                    spans.append((match.start, match.end))
                    for position in match.positions():
                        words[position] = None
                    if match.matched & required_mask == required_mask:
                        yield match

    def _coverage(self, template_idx: int, match: Alignment) -> float:
        return match.matched.bit_count() / len(self._words[template_idx])

    def _best(
        self, matches: list[tuple[int, Alignment]]
    ) -> list[tuple[int, Alignment]]:
        used_positions, selected = set(), []
        for template_idx, match in sorted(
            matches, key=lambda item: (-item[1].score, -self._coverage(*item), item[0])
        ):
            if used_positions.isdisjoint(positions := match.positions()):
                used_positions.update(positions)
                selected.append((template_idx, match))
        return sorted(selected, key=lambda item: item[1].start)

    def _reported(
        self,
        matches: list[tuple[int, Alignment]],
        texts: pa.Array,
        words: Words,
        doc_idx: int,
    ) -> list[dict]:
        data, offsets = raw_bytes(texts)
        code_point_offsets = lengths_to_offsets(
            data[offsets[doc_idx] : offsets[doc_idx + 1]] & 0xC0 != 0x80
        )
        return [
            {
                "license": self._licenses[template_idx],
                "coverage": self._coverage(template_idx, match),
                "start": code_point_offsets[
                    words.starts[words.offsets[doc_idx] + match.start]
                    - offsets[doc_idx]
                ],
                "end": code_point_offsets[
                    words.ends[words.offsets[doc_idx] + match.end - 1]
                    - offsets[doc_idx]
                ],
            }
            for template_idx, match in matches
        ]


def _sliding_extreme(reducer: np.ufunc, values: np.ndarray) -> np.ndarray:
    """Compute the sliding minimum or maximum over ``WINDOW_GRAMS`` values by repeatedly doubling the window."""
    width = 1
    while width < WINDOW_GRAMS:
        step = min(width, WINDOW_GRAMS - width)
        values = reducer(values[:-step], values[step:])
        width = width + step
    return values


def _compute_fingerprints(texts: pa.Array) -> tuple[Words, np.ndarray, np.ndarray]:
    """Return the tokenized words, the word index at which each fingerprint starts, and the fingerprint hashes."""
    words = split_words(texts, ASCII_PUNCTUATION_TABLE)
    normalized = np.frombuffer(
        raw_bytes(texts)[0].tobytes().translate(ASCII_PUNCTUATION_TABLE), np.uint8
    )
    positions, hashes = winnow(normalized[normalized != ord(" ")].tobytes())
    return (
        words,
        parent_indices(lengths_to_offsets(words.ends - words.starts))[positions],
        hashes,
    )


def _required_word_mask(text: str) -> int:
    """Return a bitmask of the template's required words, which are enclosed in braces."""
    mask = position = 0
    for part_idx, part in enumerate(re.split("[{}]", text)):
        num_words = len(part.encode().translate(ASCII_PUNCTUATION_TABLE).split())
        mask |= part_idx % 2 * ((1 << num_words) - 1) << position
        position += num_words
    return mask
