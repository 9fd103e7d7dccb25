"""Tests for line deduplication against a brute-force pairwise comparison."""

from __future__ import annotations

import random
from functools import cache

import pytest

from cellferry.llm import scratch
from cellferry.llm.line_dedup import LineSimilarity, dedup_lines
from tests.helpers import rows
from tests.llm.corpus import (
    make_documents_df,
    replace_random_words,
    groups_of,
    make_edge_case_rows,
    sort_rows,
    make_random_text,
)


@cache
def get_shingles(line: str) -> frozenset[str]:
    return frozenset(line[start : start + 10] for start in range(max(len(line) - 9, 1)))


def is_similar(one: str, other: str) -> bool:
    n_shared = len(get_shingles(one) & get_shingles(other))
    return 100 * n_shared >= 80 * (
        len(get_shingles(one)) + len(get_shingles(other)) - n_shared
    )


def brute_force_line_dedup(docs: list[tuple]) -> list[tuple]:
    groups = groups_of(
        {line.strip(" \t\r") for _, text in docs for line in text.split("\n")} - {""},
        is_similar,
    )
    seen, result = set(), []
    for doc_id, text in sorted(docs):
        retained_lines = []
        for line in text.split("\n"):
            if line.strip(" \t\r") not in seen:
                retained_lines.append(line)
                seen |= groups.get(line.strip(" \t\r"), set())
        result.append(
            (
                doc_id,
                "\n".join(retained_lines),
                text.count("\n") + 1 - len(retained_lines),
            )
        )
    return result


@pytest.mark.parametrize(("tile_side", "broadcast_rows"), [(512, 10**6), (5, -1)])
def test_matches_brute_force_with_enough_lsh_bands(
    spark, monkeypatch, tile_side, broadcast_rows
):
    monkeypatch.setattr(scratch, "MAX_BROADCAST_ROWS", broadcast_rows)
    rng = random.Random(5)
    lines = ["", " ", "Home", "Home\r", "home", "=" * 30, "=" * 50, "终" * 12] * 20
    for group_size, n_words in ((3, 8), (120, 35), (10, 1500)):
        original = make_random_text(rng, n_words)
        lines += [
            replace_random_words(rng, original, rng.randint(1, 1 + n_words // 16))
            for _ in range(group_size)
        ]
    rng.shuffle(lines)
    docs = [(doc_id, "\n".join(lines[doc_id::60])) for doc_id in range(60)]
    deduped_df = dedup_lines(
        make_documents_df(spark, docs),
        LineSimilarity(bands=16, rows=1, tile_side=tile_side),
    )
    assert rows(deduped_df, "doc_id", "text", "n_removed") == brute_force_line_dedup(
        docs
    )


def test_default_bands_have_high_recall_and_no_false_positives_near_threshold(spark):
    rng = random.Random(6)
    originals = [make_random_text(rng, rng.randint(15, 30)) for _ in range(1500)]
    pairs = [(line, replace_random_words(rng, line, 1)) for line in originals]
    deduped_df = dedup_lines(
        make_documents_df(spark, enumerate("\n".join(pair) for pair in pairs))
    )
    actual_ids = {
        doc_id
        for doc_id, n_removed in rows(deduped_df, "doc_id", "n_removed")
        if n_removed
    }
    expected_ids = {doc_id for doc_id, pair in enumerate(pairs) if is_similar(*pair)}
    assert 300 < len(expected_ids) < 1200
    assert actual_ids <= expected_ids and len(actual_ids) >= 0.99 * len(expected_ids)


def test_edge_case_rows_are_unchanged_and_null_ids_rank_last(spark):
    docs_df = make_documents_df(
        spark, [*make_edge_case_rows(), (None, "tie"), (7, "tie")]
    )
    deduped_df = dedup_lines(docs_df, removed="count")
    assert deduped_df.columns == docs_df.columns
    unchanged = [
        (doc_id, text, 0, "extra")
        for doc_id, text in [*make_edge_case_rows(), (7, "tie")]
    ]
    assert rows(deduped_df, "doc_id", "text", "count", "line") == sort_rows(
        [*unchanged, (None, "", 1, "extra")]
    )
