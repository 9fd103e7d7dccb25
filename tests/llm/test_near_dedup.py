"""Tests for near-duplicate detection against a brute-force pairwise comparison."""

from __future__ import annotations

import random

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from cellferry.llm import jobs, scratch
from cellferry.llm.near_dedup import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicates,
)
from tests.helpers import make_df, rows
from tests.llm.corpus import (
    make_documents_df,
    replace_random_words,
    groups_of,
    make_edge_case_rows,
    sort_rows,
    make_random_text,
    split_words,
)


def brute_force_near_dedup(docs: list[tuple], min_percent: int) -> list[tuple]:
    shingle_sets = [
        frozenset(
            hash(tuple(words[start : start + 5]))
            for start in range(max(len(words) - 4, bool(words)))
        )
        for words in (split_words(text) for _, text in docs)
    ]

    def is_similar(i: int, j: int) -> bool:
        a, b = sorted((shingle_sets[i], shingle_sets[j]), key=len)
        return (
            bool(a)
            and 100 * len(a) >= min_percent * len(b)
            and 100 * len(a & b) >= min_percent * len(a | b)
        )

    groups = groups_of(range(len(docs)), is_similar)
    group_ids = [
        min({docs[i][0] for i in group} - {None}, default=None)
        for group in groups.values()
    ]
    return sort_rows(
        (doc_id, len(shingles), group_id, doc_id == group_id)
        for (doc_id, _), shingles, group_id in zip(docs, shingle_sets, group_ids)
    )


def families() -> list[tuple]:
    """Build documents with groups near the similarity threshold, chained edits, short duplicates and a shared passage."""
    rng = random.Random(3)
    texts = ["One  two", "one\nTWO ", "two one", "É a b c d", "é a b c d"]
    for group_size in (2, 7, 150):
        original = make_random_text(rng, 120)
        texts += [
            replace_random_words(rng, original, rng.randint(1, 3))
            for _ in range(group_size)
        ]
    for _ in range(25):
        texts.append(replace_random_words(rng, texts[-1], 1))
    passage = make_random_text(rng, 70)
    boundary_case_words = make_random_text(rng, 24).split()
    texts += [
        f"{passage} {make_random_text(rng, rng.randint(3, 40))}" for _ in range(40)
    ] + [texts[20]] * 30
    texts += [
        " ".join(boundary_case_words),
        " ".join(boundary_case_words[:21]),
        " ".join(boundary_case_words[4:]),
    ]
    return [
        *zip(rng.sample(range(1000), len(texts)), texts),
        (None, texts[20]),
        *make_edge_case_rows(),
    ]


@pytest.mark.parametrize(
    ("percent", "block_rows", "broadcast_rows"), [(85, 512, 10**6), (80, 6, -1)]
)
def test_groups_match_brute_force_across_block_sizes_and_broadcast_limits(
    spark, monkeypatch, percent, block_rows, broadcast_rows
):
    monkeypatch.setattr(scratch, "MAX_BROADCAST_ROWS", broadcast_rows)
    groups_df = find_near_duplicates(
        make_documents_df(spark, families()),
        SimilarityConfig(min_percent=percent, block_rows=block_rows),
    )
    assert rows(groups_df) == brute_force_near_dedup(families(), percent)


def test_job_matches_brute_force_on_sample_documents(spark, tables):
    docs = pq.read_table(f"{tables('sf0.01')}/documents.parquet").to_pydict()
    expected = brute_force_near_dedup(list(zip(docs["doc_id"], docs["text"])), 85)
    assert rows(jobs.near_duplicate_groups(spark, tables("sf0.01"))) == expected


def test_dedup_keeps_lowest_id_per_group_and_preserves_columns(spark):
    docs_df = make_documents_df(
        spark, [(3, "a b"), (2, "A B"), (None, "a b"), (4, None), (5, "")]
    )
    deduped_df = drop_near_duplicates(docs_df)
    assert (deduped_df.columns, rows(deduped_df, "doc_id")) == (
        docs_df.columns,
        [(2,), (4,), (5,)],
    )


def test_dedup_keeps_one_of_identical_or_tied_rows_regardless_of_partitioning(spark):
    null_text_rows = [(7, None, "a"), (7, None, "a")]
    input_rows = [(1, "a b", source) for source in "abcabc"] + [
        (2, "c d", "a"),
        (2, "C D", "b"),
        (3, "c d", "c"),
    ]
    input_rows += [
        (None, "e", "a"),
        (None, "E", None),
        (None, "E", None),
        *null_text_rows,
    ]
    docs_df = make_df(
        spark, "doc_id long, text string, row string", input_rows
    ).withColumn("a.b", F.create_map(F.lit(1), "row"))
    coalesced_df = drop_near_duplicates(docs_df.coalesce(1))
    reordered_df = drop_near_duplicates(docs_df.orderBy(F.desc("row")))
    assert coalesced_df.dtypes == docs_df.dtypes
    assert rows(coalesced_df, "doc_id") == [(None,), (1,), (2,), (7,), (7,)]
    assert (
        set(rows(coalesced_df, "doc_id", "text", "row"))
        == set(rows(reordered_df, "doc_id", "text", "row"))
        <= set(input_rows)
    )


def test_min_matches_scales_with_similarity_threshold():
    assert [
        SimilarityConfig(min_percent=percent).min_matches
        for percent in (1, 80, 85, 100)
    ] == [1, 34, 39, 64]
