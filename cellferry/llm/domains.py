"""A classifier that predicts a text's probability for each domain, such as a language or a source type."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellferry.llm.arrays import iter_chunks, to_list_array, parent_indices, raw_bytes
from cellferry.llm.documents import sample_labelled_docs
from cellferry.llm.words import mix64

_PAIR_BUCKETS = 488
_LENGTH_CLASSES = 24
_NUM_FEATURES = _PAIR_BUCKETS + _LENGTH_CLASSES
_BUCKET_OF_PAIR = (mix64(np.arange(1 << 16, dtype=np.uint64)) % _PAIR_BUCKETS).astype(
    np.int16
)
_TRAINING_STEPS = 300
_L2_PENALTY = 0.01


@dataclass(frozen=True)
class DomainClassifier:
    """Softmax regression on a text's byte bigrams and length; ``weights`` has a column per domain."""

    domains: tuple[str, ...]
    centre: np.ndarray
    weights: np.ndarray

    def posteriors(self, texts: pa.Array) -> np.ndarray:
        """Return one row of domain probabilities per text."""
        return _softmax((_extract_features(texts) - self.centre) @ self.weights)


def fit_domains(
    docs: DataFrame, labels: DataFrame, max_examples: int = 10_000
) -> DomainClassifier:
    """Train on a sample of labelled documents. The classes are the domains in the sample, which may be empty.

    Args:
        labels: Columns ``doc_id`` and ``domain``. Rows with a null are ignored, and duplicates count once.
        max_examples: The maximum sample size.
    """
    domain_labels = labels.select("doc_id", F.col("domain").cast("string"))
    featurized = sample_labelled_docs(
        docs, domain_labels, "domain", max_examples
    ).mapInArrow(_featurize_batches, "doc_id long, label string, features array<float>")
    sample = (
        featurized.groupBy("doc_id", "label")
        .agg(F.min("features").alias("features"))
        .toArrow()
    )
    if not len(sample):
        return DomainClassifier(
            (), np.zeros(_NUM_FEATURES), np.zeros((_NUM_FEATURES, 0))
        )
    sample = sample.sort_by([("doc_id", "ascending"), ("label", "ascending")])
    domains, classes = np.unique(sample["label"].to_numpy(), return_inverse=True)
    features = (
        sample["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, _NUM_FEATURES)
    )
    centre = features.mean(axis=0) * (np.arange(_NUM_FEATURES) < _PAIR_BUCKETS)
    return DomainClassifier(
        tuple(domains), centre, _fit_weights(features - centre, classes, len(domains))
    )


def _featurize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches):
        features = to_list_array(
            _extract_features(chunk["text"]).ravel(),
            _NUM_FEATURES * np.arange(len(chunk) + 1),
        )
        yield pa.record_batch(
            {"doc_id": chunk["doc_id"], "label": chunk["label"], "features": features}
        )


def _extract_features(texts: pa.Array) -> np.ndarray:
    """Return the square roots of hashed byte bigram frequencies, plus a log-length indicator in place of an intercept."""
    data, offsets = raw_bytes(texts)
    lengths = np.diff(offsets)
    next_bytes = np.roll(data, -1)
    next_bytes[offsets[1:][lengths > 0] - 1] = 0
    flat_indices = (
        parent_indices(offsets) * _NUM_FEATURES
        + _BUCKET_OF_PAIR[data.astype(np.uint16) << 8 | next_bytes]
    )
    counts = np.bincount(flat_indices, minlength=len(texts) * _NUM_FEATURES).reshape(
        -1, _NUM_FEATURES
    )
    features = np.sqrt(counts / np.maximum(lengths, 1)[:, None], dtype=np.float32)
    length_class = np.minimum(
        np.log2(lengths + 1).astype(np.int64), _LENGTH_CLASSES - 1
    )
    features[np.arange(len(texts)), _PAIR_BUCKETS + length_class] = 0.5
    return features


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True, initial=-np.inf))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def _fit_weights(
    features: np.ndarray, classes: np.ndarray, n_classes: int
) -> np.ndarray:
    """Fit weights by Nesterov accelerated gradient descent, with a step size set by the gradient's Lipschitz bound."""
    targets = np.eye(n_classes, dtype=np.float32)[classes]
    step_size = 1 / (np.linalg.eigvalsh(features.T @ features)[-1] / 2 + _L2_PENALTY)
    weights = prev_weights = np.zeros((_NUM_FEATURES, n_classes), np.float32)
    for iteration in range(_TRAINING_STEPS):
        lookahead = weights + iteration / (iteration + 3) * (weights - prev_weights)
        gradient = (
            features.T @ (_softmax(features @ lookahead) - targets)
            + _L2_PENALTY * lookahead
        )
        prev_weights = weights
        weights = lookahead - step_size * gradient
    return weights.astype(float)
