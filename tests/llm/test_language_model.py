"""Tests for the suffix tree language model against a dictionary-based reference implementation."""

from __future__ import annotations

import math
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from cellferry.llm import jobs, language_model
from cellferry.llm.language_model import (
    MIN_EVIDENCE,
    SMOOTHING_SHARES,
    fit_language_model,
    score_documents,
)
from cellferry.runtime import session_settings
from tests.executions import record_executions
from tests.helpers import rows
from tests.llm.corpus import (
    make_documents_df,
    make_edge_case_rows,
    sort_rows,
    split_words,
)

END_TOKEN = None


class ReferenceLanguageModel:
    def __init__(self, texts, min_share: float = 0.0) -> None:
        self.counts = defaultdict(Counter)
        for text in texts:
            for history, token in self.events(text):
                for start in range(len(history) + 1):
                    self.counts[history[start:]][token] += 1
        self.totals = {
            context: counts.total() for context, counts in self.counts.items()
        }
        min_count = min_share * self.totals[()]
        frequent_contexts = [
            context
            for context, total in self.totals.items()
            if context and total >= min_count
        ]
        self.shares = {
            context: self.best_share(context) for context in frequent_contexts
        }

    @staticmethod
    def events(text):
        tokens = (END_TOKEN, *split_words(text), END_TOKEN)
        return [(tokens[max(i - 3, 0) : i], tokens[i]) for i in range(1, len(tokens))]

    def repeats(self, context) -> int:
        return self.totals[context] - len(self.counts[context])

    def best_share(self, context) -> float:
        def likelihood_ratio(token, count: int) -> float:
            backoff_prob = (self.counts[context[1:]][token] - 1) / (
                self.totals[context[1:]] - 1
            )
            return (count - 2) / (self.repeats(context) - 1) / backoff_prob

        ratios = [
            (count, likelihood_ratio(token, count) if count > 2 else 0)
            for token, count in self.counts[context].items()
        ]
        gain, share = max(
            (sum(n * math.log(m * r + 1 - m) for n, r in ratios), m)
            for m in SMOOTHING_SHARES.tolist()
        )
        return share if gain >= max(0.01 * self.totals[context], MIN_EVIDENCE) else 0

    def retained(self) -> list[tuple]:
        return sorted(
            (len(context), share) for context, share in self.shares.items() if share
        )

    def probability(self, context, token) -> float:
        if not context:
            return (self.counts[()][token] + 1) / (
                self.totals[()] + len(self.counts[()]) + 1
            )
        share = self.shares.get(context, 0)
        weighted_prob = share and share * max(
            self.counts[context][token] - 1, 0
        ) / self.repeats(context)
        return weighted_prob + (1 - share) * self.probability(context[1:], token)

    def scored(self, doc_id, text) -> tuple:
        events = self.events(text)
        base_score = sum(math.log10(self.probability((), token)) for _, token in events)
        score = sum(math.log10(self.probability(*event)) for event in events)
        return (
            doc_id,
            len(events),
            sum(token in self.counts[()] for _, token in events),
            base_score,
            score,
        )


def assert_scores(actual: list[tuple], expected: list[tuple]) -> None:
    assert [row[:3] for row in actual] == [row[:3] for row in expected]
    for column in (3, 4):
        assert [row[column] for row in actual] == pytest.approx(
            [row[column] for row in expected]
        )


def make_markov_text(rng: random.Random) -> str:
    """Generate text in which most words are determined by the previous two."""
    word_ids = [0, rng.randrange(5)]
    for _ in range(rng.randrange(40)):
        word_ids.append(
            (word_ids[-1] + word_ids[-2]) % 5
            if rng.random() < 0.8
            else int(rng.paretovariate(0.5))
        )
    return " ".join(f"{rng.choice('wW')}{word_id}" for word_id in word_ids)


def test_scores_match_reference_with_cached_or_joined_terms(spark):
    rng = random.Random(0)
    train_docs = [
        *enumerate(make_markov_text(rng) for _ in range(400)),
        *make_edge_case_rows(),
    ]
    eval_docs = [
        *train_docs[380:],
        *((1000 + i, make_markov_text(rng)) for i in range(40)),
    ]
    reference = ReferenceLanguageModel((text for _, text in train_docs), 2e-4)
    model = fit_language_model(make_documents_df(spark, train_docs), min_share=2e-4)
    retained = rows(model.contexts, "depth", "share")
    assert retained == reference.retained() and retained[-1][0] >= 2
    for cache_bits in (2, 21):
        actual = rows(
            score_documents(make_documents_df(spark, eval_docs), model, cache_bits)
        )
        assert_scores(actual, sort_rows(reference.scored(*doc) for doc in eval_docs))
    tokens = [*reference.counts[()], b"unseen"]
    assert sum(
        reference.probability((b"w0", b"w1", b"w1"), token) for token in tokens
    ) == pytest.approx(1)


def test_retains_rare_but_predictive_context(spark):
    train_docs = list(
        enumerate(["filler " * 4000] * 100 + ["a b c"] * 3 + ["x b y"] * 9)
    )
    eval_docs = [(1, "a b c"), (2, "a b y"), (3, "x b y")]
    reference = ReferenceLanguageModel(text for _, text in train_docs)
    assert (
        reference.shares[b"a", b"b"]
        and reference.totals[b"a", b"b"] < 1e-5 * reference.totals[()]
    )
    model = fit_language_model(make_documents_df(spark, train_docs))
    for cache_bits in (2, 21):
        actual = rows(
            score_documents(make_documents_df(spark, eval_docs), model, cache_bits)
        )
        assert_scores(actual, [reference.scored(*doc) for doc in eval_docs])
    assert rows(model.contexts, "depth", "share") == reference.retained()


def test_empty_model_treats_all_tokens_as_unknown(spark):
    model = fit_language_model(make_documents_df(spark, []))
    assert rows(score_documents(make_documents_df(spark, [(1, "a b")]), model)) == [
        (1, 3, 0, 0, 0)
    ]


def test_job_matches_reference_and_beats_unigram_baseline_on_held_out_documents(
    spark, tables
):
    docs = [
        (doc["doc_id"], doc["text"])
        for doc in pq.read_table(f"{tables('sf0.01')}/documents.parquet").to_pylist()
    ]
    reference = ReferenceLanguageModel(
        text for doc_id, text in docs if zlib.crc32(str(doc_id).encode()) % 7 != 2
    )
    scored_rows = sorted(jobs.language_model_scores(spark, tables("sf0.01")).collect())
    actual = [
        (row.doc_id, row.n_tokens, row.n_known, row.base_score, row.score)
        for row in scored_rows
    ]
    assert_scores(actual, sort_rows(reference.scored(*doc) for doc in docs))
    assert {row.train_tokens for row in scored_rows} == {reference.totals[()]}
    gains = [row.score - row.base_score for row in scored_rows if row.held_out]
    assert sum(gain > 0 for gain in gains) > 0.9 * len(gains)


def test_lookups_are_shuffled_in_batches_and_multiple_passes_preserve_scores(
    spark, tmp_path, monkeypatch
):
    rng = random.Random(1)
    texts = [
        " ".join(f"w{rng.randrange(3000)}" for _ in range(400)) for _ in range(100)
    ]
    docs = [*enumerate(texts * 3), (0, texts[0])]
    reference = ReferenceLanguageModel(text for _, text in docs)
    model = fit_language_model(make_documents_df(spark, docs))
    expected = sort_rows(reference.scored(*doc) for doc in docs)
    with record_executions(spark, tmp_path) as executions:
        assert_scores(
            rows(score_documents(make_documents_df(spark, docs), model, cache_bits=2)),
            expected,
        )
    assert max(executions.shuffled.values()) < model.n_tokens / 2

    monkeypatch.setattr(language_model, "_MIN_LOOKUPS_PER_PASS", 3 * model.n_tokens)
    scores_df = score_documents(make_documents_df(spark, docs), model, cache_bits=2)
    assert len({file.rpartition("/")[0] for file in scores_df.inputFiles()}) > 1
    assert_scores(rows(scores_df), expected)


def make_repeated_random_texts() -> list[tuple]:
    rng = random.Random(2)
    return list(
        enumerate(
            [" ".join(f"w{rng.randrange(3000)}" for _ in range(40)) for _ in range(700)]
            * 3
        )
    )


def test_shuffled_rows_per_document_stay_bounded_with_more_buckets(
    spark, tmp_path, monkeypatch
):
    docs = make_repeated_random_texts()
    reference = ReferenceLanguageModel(text for _, text in docs)
    model = fit_language_model(make_documents_df(spark, docs))
    monkeypatch.setattr(language_model, "_TERMS_PER_BUCKET", model.terms.count() // 30)
    with record_executions(spark, tmp_path) as executions:
        actual = rows(
            score_documents(make_documents_df(spark, docs), model, cache_bits=2)
        )
    assert_scores(actual, sort_rows(reference.scored(*doc) for doc in docs))
    assert max(executions.shuffled.values()) < 3 * len(docs)


def test_additional_passes_do_not_rescan_terms(spark, tmp_path_factory, monkeypatch):
    docs_df = make_documents_df(spark, make_repeated_random_texts())
    model = fit_language_model(docs_df, max_depth=1)
    scan_counts = []
    for lookups_per_pass in (100 * model.n_tokens, model.n_tokens):
        monkeypatch.setattr(language_model, "_MIN_LOOKUPS_PER_PASS", lookups_per_pass)
        with record_executions(spark, tmp_path_factory.mktemp("scoring")) as executions:
            scores_df = score_documents(docs_df, model, cache_bits=2)
        scan_counts.append(sum(executions.scanned.values()) // model.terms.count())
    assert len({file.rpartition("/")[0] for file in scores_df.inputFiles()}) > 1
    assert scan_counts[0] == scan_counts[1]


def test_contexts_too_rare_to_broadcast_match_reference(spark, monkeypatch):
    monkeypatch.setattr(language_model, "MAX_BROADCAST_ROWS", 50)
    rng = random.Random(3)
    docs = [
        *enumerate(make_markov_text(rng) for _ in range(400)),
        *make_edge_case_rows(),
    ]
    reference = ReferenceLanguageModel(text for _, text in docs)
    model = fit_language_model(make_documents_df(spark, docs))
    totals = [
        reference.totals[context]
        for context, share in reference.shares.items()
        if share
    ]
    assert min(totals) <= model.n_tokens // 50 < max(totals)
    assert rows(model.contexts, "depth", "share") == reference.retained()
    assert_scores(
        rows(score_documents(make_documents_df(spark, docs), model)),
        sort_rows(reference.scored(*doc) for doc in docs),
    )


def test_scoring_scans_terms_only_for_counting_and_packing(spark, tmp_path):
    model = fit_language_model(
        make_documents_df(spark, make_repeated_random_texts()), max_depth=1
    )
    with record_executions(spark, tmp_path) as executions:
        score_documents(make_documents_df(spark, [(1, "w1 w2")]), model)
    assert sum(executions.scanned.values()) // model.terms.count() == 2


def test_small_model_matches_reference_when_lookup_volume_adds_buckets(
    spark, monkeypatch
):
    docs = make_repeated_random_texts()
    reference = ReferenceLanguageModel(text for _, text in docs)
    model = fit_language_model(make_documents_df(spark, docs))
    monkeypatch.setattr(
        language_model,
        "_LOOKUPS_PER_BUCKET",
        model.n_tokens // spark.sparkContext.defaultParallelism,
    )
    actual = rows(score_documents(make_documents_df(spark, docs), model, cache_bits=2))
    assert_scores(actual, sort_rows(reference.scored(*doc) for doc in docs))


def test_fit_avoids_sort_merge_joins_and_extra_shuffles_for_single_word_contexts(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(language_model, "MAX_BROADCAST_ROWS", 1)
    n_words = 2000
    docs = list(enumerate([" ".join(f"w{i}" for i in range(n_words))] * 3))
    with session_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    ), record_executions(spark, tmp_path) as executions:
        model = fit_language_model(make_documents_df(spark, docs), max_depth=1)
    assert rows(model.contexts, "depth", "share") == [(1, 0.95)] * (n_words + 1)
    # Expect one shuffle for the word count and one for each side of the context and suffix joins.
    assert sum(n_rows >= n_words for n_rows in executions.shuffled.values()) == 5
    assert "SortMergeJoin" not in {node["nodeName"] for node in executions.nodes()}
    assert all(
        spark.conf.get(name, None) is None for name in language_model._FIT_SETTINGS
    )


def test_task_aggregates_word_counts_across_batches_up_to_limit(monkeypatch):
    batches = [pa.record_batch({"text": [b"a b A a b"]})] * 3
    assert [
        sorted(batch["count"].to_pylist())
        for batch in language_model._count_word_frequencies(batches)
    ] == [[3, 6, 9]]
    monkeypatch.setattr(language_model, "_WORDS_PER_TALLY", 6)
    partial_counts = [
        sorted(batch["count"].to_pylist())
        for batch in language_model._count_word_frequencies(batches)
    ]
    assert partial_counts == [[2, 4, 6], [1, 2, 3]]


def test_contexts_do_not_cross_document_boundaries_with_saturated_bloom_filters(
    spark, monkeypatch
):
    saturated_filter = language_model.BloomFilter(np.full(2, 2**64 - 1, np.uint64))
    monkeypatch.setattr(language_model.BloomFilter, "of", lambda *_: saturated_filter)
    docs = list(enumerate(["a b", "c", "", "c d a", "", "", "b"] * 30))
    coalesced_df = (
        make_documents_df(spark, docs).coalesce(1).sortWithinPartitions("doc_id")
    )
    reference = ReferenceLanguageModel(text for _, text in docs)
    model = fit_language_model(coalesced_df)
    assert rows(model.contexts, "depth", "share") == reference.retained()
    assert_scores(
        rows(score_documents(coalesced_df, model, cache_bits=2)),
        sort_rows(reference.scored(*doc) for doc in docs),
    )


@pytest.mark.parametrize(
    "keys", [[], [7], [3, 1, 3, 2**64 - 1, 1, 2**64 - 3], [2**63, 2**20, 2**63]]
)
def test_sorts_keys_that_differ_only_in_low_bits(keys):
    order, sorted_keys = language_model._sort_keys(np.array(keys, np.uint64))
    assert sorted_keys.tolist() == [keys[i] for i in order] == sorted(keys)
    assert sorted(order) == list(range(len(keys)))
