"""Resample a corpus to match a target token distribution across domains.

A classifier assigns each document a probability for every domain. A document sampled
``rate`` times adds ``rate * tokens * probability`` to each domain's expected token count. Projected
gradient descent finds one nonnegative sampling rate per document that minimises the squared distance
between these totals and the targets.

The rates are never stored or collected. Each step updates a rate by a linear function of the document's
probabilities, so tasks replay the few previous steps and return only the domain totals.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellferry.errors import InvalidSettingsError
from cellferry.functions.evaluation import evaluate_once
from cellferry.llm.arrays import iter_chunks, to_list_array
from cellferry.llm.documents import (
    unique_column_name,
    select_keyed_texts,
    row_key,
    utf8,
)
from cellferry.llm.domains import DomainClassifier
from cellferry.llm.scratch import ScratchSpace
from cellferry.llm.shipping import prepare_workers
from cellferry.llm.words import count_words

_PROFILE_SCHEMA = (
    "row_key long, doc_id long, n_tokens long, posteriors array<double>, rate double"
)


@dataclass(frozen=True)
class Mixture:
    """A fitted model that assigns a sampling rate to any document.

    Attributes:
        wanted: Target token count for each of the classifier's domains.
        reached: Expected token count per domain after resampling the corpus used for fitting.
    """

    classifier: DomainClassifier
    start: float
    max_rate: float
    steps: tuple[np.ndarray, ...] = ()
    wanted: tuple[float, ...] = ()
    reached: tuple[float, ...] = ()

    def rates(self, posteriors: np.ndarray) -> np.ndarray:
        """Compute sampling rates from domain probabilities by replaying the gradient descent steps."""
        rates = prev_rates = np.full(len(posteriors), self.start)
        for step_number, step in enumerate(self.steps):
            prev_rates, rates = rates, np.clip(
                _nesterov_extrapolate(rates, prev_rates, step_number)
                - posteriors @ step,
                0,
                self.max_rate,
            )
        return rates


def fit_mixture(
    docs: DataFrame,
    classifier: DomainClassifier,
    targets: Mapping[str, float],
    size: float = 1.0,
    max_rate: float = 4.0,
    tolerance: float = 1e-4,
    max_steps: int = 50,
) -> Mixture:
    """Fit sampling rates over all documents. Tokens are whitespace-delimited words; null and empty texts have none.

    Args:
        targets: Weight per domain. Weights of domains known to the classifier are normalized to sum to 1, and
            its other domains get 0. If none of the domains are known, every document keeps the rate ``size``.
        size: Token count of the mixture as a multiple of the corpus token count.
        max_rate: Maximum sampling rate per document. Infeasible targets are matched as closely as this cap allows.
        tolerance: Stop once every domain's error is within this fraction of the mixture size, or the totals stop changing.
        max_steps: Maximum number of gradient descent steps, each of which is one pass over the probabilities.
    """
    if min(targets.values(), default=0) < 0 or not 0 < size <= max_rate:
        raise InvalidSettingsError(
            "weights must not be negative, and size must be positive and at most max_rate"
        )
    mixture = Mixture(classifier, float(size), float(max_rate))
    weights = np.array([targets.get(domain, 0.0) for domain in classifier.domains])
    if not weights.any():
        return mixture
    with ScratchSpace(docs.sparkSession) as scratch:
        profiles = scratch.table(
            _profile_documents(docs, mixture)
            .select("n_tokens", "posteriors")
            .filter("n_tokens > 0")
        )
        gram_matrix = _sum_statistic(
            profiles, lambda tokens, posteriors: (posteriors.T * tokens) @ posteriors
        )
        if not len(gram_matrix):
            return mixture
        gram_matrix = gram_matrix.reshape(len(weights), -1)
        totals = prev_totals = size * gram_matrix.sum(axis=1)
        target_totals = totals.sum() * weights / weights.sum()
        abs_tolerance = tolerance * totals.sum()
        # Preconditioning with the inverse Gram matrix gives the loss unit curvature, so a step size of 1 is safe.
        preconditioner = np.linalg.inv(
            gram_matrix + 1e-9 * gram_matrix.sum() * np.eye(len(weights))
        )
        for step_number in range(max_steps):
            mixture = replace(
                mixture,
                steps=(
                    *mixture.steps,
                    preconditioner
                    @ (
                        _nesterov_extrapolate(totals, prev_totals, step_number)
                        - target_totals
                    ),
                ),
            )
            prev_totals, totals = totals, _sum_statistic(
                profiles, partial(_expected_tokens, mixture)
            )
            if (
                abs(totals - target_totals).max() <= abs_tolerance
                or abs(totals - prev_totals).max() <= abs_tolerance / 100
            ):
                break
    return replace(mixture, wanted=tuple(target_totals), reached=tuple(totals))


def compute_mixing_rates(docs: DataFrame, mixture: Mixture) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, the most likely ``domain``, ``posteriors``, ``rate`` and ``copies`` per input row.

    ``copies`` is the rate stochastically rounded using a hash of the document, so it equals the rate in expectation.
    Ties resolve to the first domain, and ``domain`` is null if the classifier has none. Null texts are treated as empty.
    Texts are never truncated. Duplicate rows and rows with null ids are preserved, extra columns
    are ignored, and empty input produces an empty result.
    """
    domains = F.array(*map(F.lit, mixture.classifier.domains)).cast("array<string>")
    predicted_domain = F.get(
        domains, F.expr("int(array_position(posteriors, array_max(posteriors))) - 1")
    )
    copies = _copy_count(F.col("rate"), F.col("row_key"))
    return _profile_documents(docs, mixture).select(
        "doc_id",
        "n_tokens",
        predicted_domain.alias("domain"),
        "posteriors",
        "rate",
        copies.alias("copies"),
    )


def resample_documents(
    docs: DataFrame, mixture: Mixture, copy_number_col: str = "copy_no"
) -> DataFrame:
    """Emit each row the number of times given by :func:`compute_mixing_rates`, without a shuffle.

    Copies are numbered from 0 in the column named by ``copy_number_col``, which overwrites any input column of that name.
    All other columns are preserved. Duplicate rows get the same number of copies, and empty input produces an empty result.
    """
    prepare_workers(docs.sparkSession)

    @F.arrow_udf("double")
    def compute_rates(text_batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for chunk in iter_chunks(
            pa.record_batch({"text": texts}) for texts in text_batches
        ):
            yield pa.array(mixture.rates(mixture.classifier.posteriors(chunk["text"])))

    copies_col = unique_column_name()
    sampled = docs.withColumn(
        copies_col, evaluate_once(_copy_count(compute_rates(utf8()), row_key()))
    ).filter(F.col(copies_col) > 0)
    return sampled.withColumn(
        copy_number_col, F.explode(F.sequence(F.lit(0), F.col(copies_col) - 1))
    ).drop(copies_col)


def _nesterov_extrapolate(
    now: np.ndarray, previous: np.ndarray, step_number: int
) -> np.ndarray:
    """Apply Nesterov momentum. The extrapolation is linear, so it works for both totals and rates."""
    return now + max(step_number - 1, 0) / (step_number + 2) * (now - previous)


def _copy_count(rate: Column, key: Column) -> Column:
    uniform = F.shiftrightunsigned(key, 32) / 2.0**32
    return F.floor(rate + uniform).cast("int")


def _expected_tokens(
    mixture: Mixture, tokens: np.ndarray, posteriors: np.ndarray
) -> np.ndarray:
    return (mixture.rates(posteriors) * tokens) @ posteriors


def _profile_documents(docs: DataFrame, mixture: Mixture) -> DataFrame:
    def profile_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            posteriors = mixture.classifier.posteriors(chunk["text"])
            yield pa.record_batch(
                {
                    "row_key": chunk["row_key"],
                    "doc_id": chunk["doc_id"],
                    "n_tokens": count_words(chunk["text"]),
                    "posteriors": to_list_array(
                        posteriors.ravel(),
                        posteriors.shape[1] * np.arange(len(chunk) + 1),
                    ),
                    "rate": mixture.rates(posteriors),
                }
            )

    return select_keyed_texts(docs).mapInArrow(profile_batches, _PROFILE_SCHEMA)


def _sum_statistic(
    profiles: DataFrame, statistic: Callable[[np.ndarray, np.ndarray], np.ndarray]
) -> np.ndarray:
    """Return the flattened sum of ``statistic(tokens, posteriors)`` over all batches, or an empty array for empty input."""

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            posteriors = (
                batch["posteriors"].flatten().to_numpy().reshape(len(batch), -1)
            )
            values = statistic(batch["n_tokens"].to_numpy(), posteriors).ravel()
            yield pa.record_batch({"cell": np.arange(len(values)), "value": values})

    cell_sums = (
        profiles.mapInArrow(compute_partial_sums, "cell long, value double")
        .groupBy("cell")
        .sum("value")
        .collect()
    )
    return np.array([value for _, value in sorted(cell_sums)])
