"""Tests for mixing domains to target weights, using three synthetic languages."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest

from cellferry.errors import InvalidSettingsError
from cellferry.llm import jobs
from cellferry.llm.domains import fit_domains
from cellferry.llm.mixing import fit_mixture, resample_documents, compute_mixing_rates
from tests.helpers import make_df, rows
from tests.llm.corpus import (
    make_documents_df,
    make_edge_case_rows,
    sort_rows,
    make_random_text,
    split_words,
)

DOMAIN_ALPHABETS = {"big": "abcdef", "middle": "ghijkl", "small": "mnopqr"}
DOMAINS = ["big"] * 420 + ["middle"] * 150 + ["small"] * 30
LABELS_SCHEMA = "doc_id long, domain string"


@pytest.fixture(scope="module")
def corpus(spark):
    rng = random.Random(0)
    docs_df = make_documents_df(
        spark,
        enumerate(
            make_random_text(rng, rng.randint(20, 60), DOMAIN_ALPHABETS[domain])
            for domain in DOMAINS
        ),
    )
    labels_df = make_df(
        spark,
        LABELS_SCHEMA,
        [*enumerate(DOMAINS), (0, "big"), (1, None), (None, "big")],
    )
    return docs_df, fit_domains(docs_df, labels_df, max_examples=300)


def compute_expected_shares(rates_df) -> np.ndarray:
    rate_rows = rates_df.collect()
    return sum(
        row.rate * row.n_tokens * np.array(row.posteriors) for row in rate_rows
    ) / sum(row.n_tokens for row in rate_rows)


def test_expected_shares_and_sample_match_target_weights(corpus):
    docs_df, classifier = corpus
    mixture = fit_mixture(
        docs_df, classifier, {"big": 5, "middle": 4, "small": 1, "absent": 7}
    )
    rates_df = compute_mixing_rates(docs_df, mixture)
    assert rows(rates_df, "doc_id", "domain") == list(enumerate(DOMAINS))
    assert compute_expected_shares(rates_df) == pytest.approx([0.5, 0.4, 0.1], abs=1e-4)
    sample = rows(resample_documents(docs_df, mixture), "doc_id", "copy_no")
    assert sample == [
        (doc_id, copy_no)
        for doc_id, copies in rows(rates_df, "doc_id", "copies")
        for copy_no in range(copies)
    ]
    assert list(
        Counter(DOMAINS[doc_id] for doc_id, _ in sample).values()
    ) == pytest.approx([300, 240, 60], rel=0.15)


def test_rates_stay_within_bounds_when_targets_are_infeasible(corpus):
    docs_df, classifier = corpus
    mixture = fit_mixture(
        docs_df, classifier, {"middle": 1, "small": 1}, max_rate=3, max_steps=12
    )
    rate_rows = rows(
        compute_mixing_rates(docs_df, mixture),
        "doc_id",
        "n_tokens",
        "posteriors",
        "rate",
    )
    _, token_counts, posteriors, rates = map(np.array, zip(*rate_rows))
    assert (np.median(rates[:420]), rates.min(), rates[570:].min(), rates.max()) == (
        0,
        0,
        3,
        3,
    )

    # Run the same accelerated projected gradient descent locally, with all rates in one vector.
    domain_tokens = posteriors.T * token_counts
    target_tokens = token_counts.sum() * np.array([0, 0.5, 0.5])
    reference_rates = np.ones(600)
    previous_rates = np.ones(600)
    for step in range(12):
        lookahead = reference_rates + max(step - 1, 0) / (step + 2) * (
            reference_rates - previous_rates
        )
        gradient = posteriors @ np.linalg.solve(
            domain_tokens @ posteriors, domain_tokens @ lookahead - target_tokens
        )
        previous_rates = reference_rates
        reference_rates = np.clip(lookahead - gradient, 0, 3)
    assert rates == pytest.approx(reference_rates, abs=1e-4)
    assert mixture.reached[1] == pytest.approx(mixture.wanted[1], rel=0.03)


def test_edge_case_rows_get_valid_rates_and_rates_default_to_one_without_labels(
    spark, corpus
):
    docs_df = make_documents_df(spark, make_edge_case_rows())
    rates_df = compute_mixing_rates(
        docs_df, fit_mixture(docs_df, corpus[1], {"big": 1, "small": 1}, max_steps=2)
    )
    assert rows(
        rates_df.filter("rate BETWEEN 0 AND 4"), "doc_id", "n_tokens"
    ) == sort_rows(
        (doc_id, len(split_words(text))) for doc_id, text in make_edge_case_rows()
    )
    identity_mixture = fit_mixture(
        docs_df, fit_domains(docs_df, make_df(spark, LABELS_SCHEMA, [])), {"big": 1}
    )
    assert set(
        rows(
            compute_mixing_rates(docs_df, identity_mixture), "domain", "rate", "copies"
        )
    ) == {(None, 1, 1)}
    assert rows(resample_documents(docs_df, identity_mixture).drop("copy_no")) == rows(
        docs_df
    )


def test_rejects_negative_weight(corpus):
    with pytest.raises(InvalidSettingsError):
        fit_mixture(*corpus, {"big": -1})


def test_job_meets_target_weights_and_predicts_language_of_unlabelled_documents(
    spark, tables
):
    data_dir = tables("sf0.01")
    rates_df = jobs.compute_sampling_rates(spark, data_dir)
    weights = [weight for _, weight in sorted(jobs.DOMAIN_WEIGHTS.items())]
    assert compute_expected_shares(rates_df) == pytest.approx(weights, abs=1e-4)
    docs_df, labels_df = (
        jobs.read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    unlabelled_df = docs_df.join(labels_df, "doc_id", "anti")
    predictions = rows(
        rates_df.join(unlabelled_df, "doc_id").filter(
            f"domain != '{jobs.LOW_QUALITY}'"
        ),
        "domain",
        "lang",
    )
    assert len(predictions) > 450 and sum(
        domain == lang for domain, lang in predictions
    ) > 0.99 * len(predictions)
