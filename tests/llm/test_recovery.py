"""Test that jobs return the same rows when shuffle output is repeatedly lost and recomputed."""

from __future__ import annotations

import pytest

import corpus_pipeline
from cellferry.llm import jobs
from tests.executions import simulate_shuffle_loss
from tests.helpers import rows


def approx_if_float(value: object) -> object:
    return pytest.approx(value, rel=1e-12) if isinstance(value, float) else value


@pytest.mark.parametrize(
    "job",
    [jobs.archived_pages, jobs.language_model_scores, corpus_pipeline.run_pipeline],
)
def test_results_are_unchanged_after_shuffle_loss(spark, tables, job):
    expected = rows(job(spark, tables("sf0.001")))
    with simulate_shuffle_loss(spark) as shuffle_losses:
        actual = rows(job(spark, tables("sf0.001")))
    assert shuffle_losses and expected
    assert actual == [tuple(map(approx_if_float, row)) for row in expected]
