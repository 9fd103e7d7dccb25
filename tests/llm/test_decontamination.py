"""Test benchmark overlap detection against a brute-force n-gram search."""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from cellferry.llm import jobs
from cellferry.llm.arrays import BloomFilter
from cellferry.llm.decontamination import decontaminate, find_contamination
from tests.executions import record_executions
from tests.helpers import make_df, rows
from tests.llm.corpus import (
    make_documents_df,
    make_edge_case_rows,
    sort_rows,
    make_random_text,
)

ITEMS_SCHEMA = "item_id long, text string"


def brute_force_overlap(
    docs: list[tuple], items: list[tuple], size: int = 10
) -> list[tuple]:
    def tokenize(text: str | None) -> tuple[bytes, ...]:
        return tuple(re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower()))

    ngram_index = defaultdict(set)
    for item_id, words in ((item_id, tokenize(text)) for item_id, text in items):
        for start in range(max(len(words) - size + 1, bool(words))):
            ngram_index[words[start : start + size]].add(item_id)
    lengths = {len(ngram) for ngram in ngram_index}
    result = []
    for doc_id, words in ((doc_id, tokenize(text)) for doc_id, text in docs):
        matched_positions, matched_item_ids = set(), set()
        for length in lengths:
            for start in range(len(words) - length + 1):
                if words[start : start + length] in ngram_index:
                    matched_positions.update(range(start, start + length))
                    matched_item_ids |= ngram_index[words[start : start + length]]
        next_positions = {position + 1 for position in matched_positions}
        spans = list(
            zip(
                sorted(matched_positions - next_positions),
                sorted(next_positions - matched_positions),
            )
        )
        result.append(
            (
                doc_id,
                len(words),
                len(matched_positions),
                spans,
                sorted(map(str, matched_item_ids - {None})),
            )
        )
    return sort_rows(result)


@pytest.mark.parametrize(("window", "block_bytes"), [(10, 1 << 20), (6, 700)])
def test_contamination_matches_brute_force_with_single_or_multiple_blocks(
    spark, window, block_bytes
):
    rng = random.Random(2)

    def make_text(n_words: int) -> str:
        return "".join(
            rng.choice(["a", "A", "é", "7"]) + rng.choice([" ", ", ", "_", "\n"])
            for _ in range(n_words)
        )

    items = [(item_id, make_text(rng.randint(5, 25))) for item_id in range(30)]
    items += [
        (3, make_text(12)),
        (None, make_text(12)),
        (40, None),
        (41, "?!"),
        (42, "X"),
        (43, "é 7 é"),
    ]
    items += [items[0], (44, items[1][1])]
    docs = [(doc_id, make_text(rng.randint(0, 60))) for doc_id in range(150)]
    docs += [
        (200 + index, f"{make_text(3)}{content} {make_text(2)}")
        for index, (_, content) in enumerate(items)
    ] + make_edge_case_rows()
    result_df = find_contamination(
        make_documents_df(spark, docs),
        make_df(spark, ITEMS_SCHEMA, items),
        window,
        block_bytes,
    )
    assert rows(result_df) == brute_force_overlap(docs, items, window)


@pytest.mark.parametrize("filter_bytes", [BloomFilter.MAX_BYTES, 64])
def test_multiple_blocks_scan_corpus_twice_and_tolerate_saturated_bloom_filter(
    spark, monkeypatch, tmp_path, filter_bytes
):
    monkeypatch.setattr(BloomFilter, "MAX_BYTES", filter_bytes)
    rng = random.Random(4)
    items = [(item_id, make_random_text(rng, 18)) for item_id in range(12)]

    def sample_excerpt() -> str:
        return " ".join(
            rng.choice(items)[1].split()[rng.randint(0, 8) :][: rng.randint(7, 12)]
        )

    docs = [
        (
            doc_id,
            f"{sample_excerpt()} {make_random_text(rng, rng.randint(0, 30))} {sample_excerpt()}",
        )
        for doc_id in range(60)
    ]
    make_documents_df(spark, docs).write.parquet(f"{tmp_path}/docs")
    with record_executions(spark, tmp_path) as metrics:
        actual = rows(
            find_contamination(
                spark.read.parquet(f"{tmp_path}/docs"),
                make_df(spark, ITEMS_SCHEMA, items),
                10,
                600,
            )
        )
    assert actual == brute_force_overlap(docs, items)
    read_schemas = (node["metadata"].get("ReadSchema", "") for node in metrics.nodes())
    corpus_schemas = [schema for schema in read_schemas if "text:string" in schema]
    assert corpus_schemas == [
        "struct<text:string>",
        "struct<doc_id:bigint,text:string>",
    ]


def test_benchmark_overlap_job_matches_brute_force_on_sample_tables(spark, tables):
    data_dir = tables("sf0.01")
    docs, items = (
        pq.read_table(f"{data_dir}/{name}.parquet").to_pydict()
        for name in ("documents", "benchmark")
    )
    expected = brute_force_overlap(
        list(zip(docs["doc_id"], docs["text"])),
        list(zip(items["item_id"], items["text"])),
    )
    assert rows(jobs.benchmark_overlap(spark, data_dir)) == [
        (
            doc_id,
            n_words,
            n_matched,
            len(ids),
            hashlib.sha256(",".join(ids).encode()).hexdigest(),
            n_matched > 0,
        )
        for doc_id, n_words, n_matched, _, ids in expected
    ]


@pytest.mark.parametrize(
    ("items", "kept"), [([(1, "b c")], [2, 3, 4]), ([], [1, 2, 3, 4])]
)
def test_decontaminate_drops_only_contaminated_documents(spark, items, kept):
    docs_df = (
        make_documents_df(spark, [(1, "a B, c"), (2, "a b"), (3, "c"), (4, None)])
        .coalesce(1)
        .sortWithinPartitions("doc_id")
    )
    result_df = decontaminate(docs_df, make_df(spark, ITEMS_SCHEMA, items))
    assert (result_df.columns, rows(result_df, "doc_id")) == (
        docs_df.columns,
        list(zip(kept)),
    )
