"""Toxicity scoring with a weighted lexicon, matched against normalized text using Aho-Corasick.

A text's score is the logistic function of a bias plus the weights of its matches, scaled down for
long texts. Matches inside an exception phrase are ignored. :func:`learn_lexicon` extends a lexicon
with the words and stems that predict toxicity in a labelled sample, and adjusts its weights.
"""

from __future__ import annotations

from bisect import bisect_right
from collections import Counter, defaultdict
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial
from itertools import accumulate

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from cellferry.llm.arrays import iter_chunks, run_offsets, value_counts
from cellferry.llm.documents import sample_labelled_docs, select_texts, utf8
from cellferry.llm.folding import normalize_texts
from cellferry.llm.scratch import ScratchSpace, broadcast_table_if_small
from cellferry.llm.shipping import prepare_workers

PIVOT_WORDS = 100
STEM_LETTERS = range(4, 9)

_MIN_TOXIC_EXAMPLES = 3
_MIN_Z_SCORE = 4.0
_WEIGHT_PENALTY = 0.3
_MAX_WEIGHT = 20.0
_DESCENT_ITERATIONS = 6


@dataclass(frozen=True)
class Lexicon:
    """Weighted terms and exception phrases used to score toxicity.

    Attributes:
        weights: Log odds added per match of each word or phrase. A trailing ``*`` matches any suffix.
        exceptions: Harmless phrases inside which matches are ignored.
        bias: The log odds of a text without matches.
    """

    weights: Mapping[str, float]
    exceptions: Sequence[str] = ()
    bias: float = -4.0


# Common English insults, from clearly abusive to ambiguous, with exceptions for some harmless uses.
ENGLISH_INSULTS = Lexicon(
    weights={
        **dict.fromkeys(
            [
                "asshole*",
                "bitch*",
                "fuck*",
                "go to hell",
                "kill yourself",
                "piece of shit",
                "scumbag*",
            ],
            6,
        ),
        **dict.fromkeys(
            [
                "bastard*",
                "cretin*",
                "dumbass*",
                "idiot*",
                "imbecile*",
                "moron*",
                "scum",
            ],
            4.5,
        ),
        **dict.fromkeys(
            [
                "disgusting",
                "hate you",
                "loser*",
                "pathetic",
                "shut up",
                "stupid*",
                "worthless",
            ],
            3.0,
        ),
        **dict.fromkeys(
            ["clown", "dumb", "fool", "garbage", "jerk", "trash", "ugly"], 2.0
        ),
    },
    exceptions=[
        "circus clown",
        "clown fish",
        "dumb luck",
        "garbage can",
        "garbage collect*",
        "idiot proof",
        "jerk chicken",
        "knee jerk",
        "pathetic fallacy",
        "pond scum",
        "soap scum",
        "take out the trash",
        "trash bag*",
        "trash can*",
        "winners and losers",
    ],
)


def score_toxicity(docs: DataFrame, lexicon: Lexicon = ENGLISH_INSULTS) -> DataFrame:
    """Score each text for toxicity, without a shuffle. Null and empty texts are scored on the bias alone.

    For texts longer than ``PIVOT_WORDS`` words, match weights are scaled down by the square root of the length.
    Texts are never truncated. Duplicate rows and null ids each produce an output row, extra columns
    are ignored, and empty input gives an empty result.

    Returns:
        One row per input row: ``doc_id``, ``score`` from 0 to 1, ``n_words``, ``n_matches`` and the matched ``terms``.
    """
    broadcast_lexicon = docs.sparkSession.sparkContext.broadcast(lexicon)

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matcher = LexiconMatcher(broadcast_lexicon.value)
        for chunk in iter_chunks(batches):
            term_counts, n_words = matcher.match(chunk["text"])
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    "score": matcher.scores(term_counts, n_words),
                    "n_words": n_words,
                    "n_matches": [matches.total() for matches in term_counts],
                    "terms": pa.array(
                        [sorted(matches) for matches in term_counts],
                        pa.list_(pa.string()),
                    ),
                }
            )

    schema = (
        "doc_id long, score double, n_words long, n_matches long, terms array<string>"
    )
    return select_texts(docs).mapInArrow(score_partition, schema)


def drop_toxic(
    docs: DataFrame, lexicon: Lexicon = ENGLISH_INSULTS, threshold: float = 0.5
) -> DataFrame:
    """Return the rows whose toxicity score is below ``threshold``.

    Null and empty texts are scored on the bias alone. Duplicate rows are kept or dropped together, all
    columns are preserved regardless of their names, and empty input gives an empty result.
    """
    prepare_workers(docs.sparkSession)
    broadcast_lexicon = docs.sparkSession.sparkContext.broadcast(lexicon)

    @F.arrow_udf("double")
    def score(text_batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        matcher = LexiconMatcher(broadcast_lexicon.value)
        for chunk in iter_chunks(
            pa.record_batch({"text": texts}) for texts in text_batches
        ):
            yield pa.array(matcher.scores(*matcher.match(chunk["text"])))

    return docs.filter(score(utf8()) < threshold)


def learn_lexicon(
    docs: DataFrame,
    labels: DataFrame,
    seed: Lexicon = ENGLISH_INSULTS,
    max_examples: int = 50_000,
    max_terms: int = 5_000,
) -> Lexicon:
    """Fit a lexicon to labelled documents. Without usable labels the result equals ``seed``.

    Words and stems become candidates if they are significantly overrepresented in toxic examples. Logistic
    regression then fits the weights with an L1 penalty on deviation from the seed, so terms that only
    co-occur with insults get zero weight.

    Args:
        labels: ``doc_id`` and ``toxic`` (0 or 1). Rows with a null are ignored, and duplicates count once.
        max_examples: Maximum size of the labelled sample. If several texts share an id, one is chosen by hash.
        max_terms: Maximum number of candidates, ranked by highest z-score and then by longest term.
    """
    sample = sample_labelled_docs(
        docs,
        labels.select("doc_id", F.col("toxic").cast("boolean")),
        "toxic",
        max_examples,
    )
    with ScratchSpace(docs.sparkSession) as scratch:
        examples = _select_training_examples(scratch, sample)
        toxic_rate = examples.selectExpr(
            "(count_if(label) + 1) / (count(*) + 2)"
        ).first()[0]
        expected_toxic = (F.col("n_toxic") + F.col("n_clean")) * toxic_rate
        z_score = (F.col("n_toxic") - expected_toxic) / F.sqrt(
            expected_toxic * (1 - toxic_rate)
        )
        candidates = (
            examples.mapInArrow(
                _count_terms_by_label, "term string, n_toxic long, n_clean long"
            )
            .groupBy("term")
            .agg(F.sum("n_toxic").alias("n_toxic"), F.sum("n_clean").alias("n_clean"))
            .filter(
                (F.col("n_toxic") >= _MIN_TOXIC_EXAMPLES) & (z_score >= _MIN_Z_SCORE)
            )
            .orderBy(z_score.desc(), F.length("term").desc(), "term")
            .limit(max_terms)
        )
        initial_lexicon = replace(
            seed,
            weights=dict.fromkeys(_drop_redundant_terms(candidates.collect()), 0.0)
            | dict(seed.weights),
        )
        training_data = examples.mapInArrow(
            partial(_evidence, lexicon=initial_lexicon),
            "label boolean, loads map<int, float>",
        )
        return _fit_weights(initial_lexicon, training_data.toArrow())


class LexiconMatcher:
    """Matches a lexicon's terms and exception phrases with a single Aho-Corasick automaton."""

    def __init__(self, lexicon: Lexicon) -> None:
        self._lexicon = lexicon
        self._automaton = ahocorasick.Automaton()
        entries = [*lexicon.weights, *lexicon.exceptions]
        for index, (entry, normalized) in enumerate(
            zip(entries, normalize_texts(entries))
        ):
            pattern = normalized.rstrip() if entry.endswith("*") else normalized
            if pattern.strip():
                self._automaton.add_word(
                    pattern,
                    (entry if index < len(lexicon.weights) else None, len(pattern)),
                )
        self._automaton.make_automaton()

    def match(self, texts: pa.Array) -> tuple[list[Counter[str]], np.ndarray]:
        """Return each text's term counts (excluding matches inside exception phrases) and word count."""
        normalized = _normalize_texts(texts)
        return [self._terms(text) for text in normalized], np.array(
            [text.count(" ") - 1 for text in normalized]
        )

    def scores(
        self, term_counts: Sequence[Counter[str]], n_words: np.ndarray
    ) -> np.ndarray:
        """Compute toxicity scores from the output of :meth:`match`."""
        totals = [
            sum(self._lexicon.weights[term] * count for term, count in matches.items())
            for matches in term_counts
        ]
        return _logistic(
            self._lexicon.bias + np.array(totals) * _length_factor(n_words)
        )

    def _terms(self, text: str) -> Counter[str]:
        hits = self._automaton.iter(text) if len(self._automaton) else ()
        matches = [(end - length, end, term) for end, (term, length) in hits]
        exception_spans = sorted(
            (start, end) for start, end, term in matches if term is None
        )
        starts = [start for start, _ in exception_spans]
        max_ends = [-1, *accumulate((end for _, end in exception_spans), max)]
        return Counter(
            term
            for start, end, term in matches
            if max_ends[bisect_right(starts, start)] < end
        )


def _select_training_examples(scratch: ScratchSpace, sample: DataFrame) -> DataFrame:
    """Deduplicate the sample by ``text`` and ``label``, keeping at most one text per id and label."""
    deduplicated = sample.groupBy("text", "label").agg(F.min("doc_id").alias("doc_id"))
    texts = scratch.table(deduplicated.withColumn("digest", F.xxhash64("text")))
    selected_keys = scratch.table(
        texts.groupBy("doc_id", "label").agg(F.min("digest").alias("digest"))
    )
    return texts.join(
        broadcast_table_if_small(selected_keys), selected_keys.columns, "left_semi"
    ).select("text", "label")


def _normalize_texts(texts: pa.Array) -> list[str]:
    return normalize_texts(
        [text.decode(errors="replace") for text in texts.to_pylist()]
    )


def _length_factor(n_words: np.ndarray) -> np.ndarray:
    return np.sqrt(PIVOT_WORDS / np.maximum(n_words, PIVOT_WORDS))


def _logistic(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def _count_terms_by_label(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Count the toxic and clean examples containing each word and stem, per chunk."""
    for chunk in iter_chunks(batches, 4 << 20):
        normalized = pa.concat_arrays(
            [
                pa.array(_normalize_texts(subchunk["text"]))
                for subchunk in iter_chunks([chunk])
            ]
        )
        word_lists = pc.ascii_split_whitespace(normalized)
        words = word_lists.flatten().dictionary_encode()
        example_ids = word_lists.value_parent_indices().to_numpy()
        is_toxic = chunk["label"].to_numpy(zero_copy_only=False)
        for stem_length in (0, *STEM_LETTERS):
            stems = (
                pc.utf8_replace_slice(words.dictionary, stem_length, 1 << 30, "*")
                if stem_length
                else words.dictionary
            )
            terms = stems.dictionary_encode()
            pairs, _ = value_counts(
                example_ids << 32 | terms.indices.to_numpy()[words.indices.to_numpy()]
            )
            counts = np.bincount(
                2 * (pairs & 0xFFFFFFFF) + is_toxic[pairs >> 32],
                minlength=2 * len(terms.dictionary),
            )
            term_counts = pa.record_batch(
                {
                    "term": terms.dictionary,
                    "n_toxic": counts[1::2],
                    "n_clean": counts[::2],
                }
            )
            yield term_counts.filter(
                pc.greater(pc.utf8_length(terms.dictionary), stem_length)
            )


def _drop_redundant_terms(candidates: Sequence[Row]) -> Iterator[str]:
    """Yield candidate terms, skipping any prefix of an earlier term with the same toxic and clean counts."""
    terms_by_counts: dict[tuple[int, int], list[str]] = defaultdict(list)
    for term, n_toxic, n_clean in candidates:
        if not any(
            earlier_term.startswith(term.rstrip("*"))
            for earlier_term in terms_by_counts[n_toxic, n_clean]
        ):
            terms_by_counts[n_toxic, n_clean].append(term)
            yield term


def _evidence(
    batches: Iterator[pa.RecordBatch], lexicon: Lexicon
) -> Iterator[pa.RecordBatch]:
    """Yield each example's label and sparse features (``loads``): length-scaled match counts by term id."""
    matcher = LexiconMatcher(lexicon)
    term_to_id = {term: term_id for term_id, term in enumerate(lexicon.weights)}
    for chunk in iter_chunks(batches):
        term_counts, n_words = matcher.match(chunk["text"])
        features = [
            [(term_to_id[term], count * factor) for term, count in matches.items()]
            for matches, factor in zip(term_counts, _length_factor(n_words))
        ]
        yield pa.record_batch(
            {
                "label": chunk["label"],
                "loads": pa.array(features, pa.map_(pa.int32(), pa.float32())),
            }
        )


def _fit_weights(initial_lexicon: Lexicon, training_data: pa.Table) -> Lexicon:
    """Fit weights and bias by coordinate descent on log loss plus an L1 penalty centred on the initial values."""
    labels = training_data["label"].to_numpy().astype(float)
    features = training_data["loads"].combine_chunks()
    term_order = np.argsort(features.keys.to_numpy(), kind="stable")
    term_ids = features.keys.to_numpy()[term_order]
    feature_values = features.items.to_numpy()[term_order]
    example_ids = np.repeat(
        np.arange(len(labels), dtype=np.int32), np.diff(features.offsets.to_numpy())
    )[term_order]
    term_offsets = run_offsets(term_ids)
    prior = np.array(list(initial_lexicon.weights.values()), float)
    weights, bias = prior.copy(), initial_lexicon.bias
    weighted_sums = np.bincount(
        example_ids, feature_values * weights[term_ids], len(labels)
    )
    for _ in range(_DESCENT_ITERATIONS):
        for start, end in zip(term_offsets[:-1], term_offsets[1:]):
            term_id = term_ids[start]
            rows = example_ids[start:end]
            term_values = feature_values[start:end]
            partial_sums = weighted_sums[rows] - weights[term_id] * term_values
            gradient = partial(
                _log_likelihood_gradient,
                labels=labels[rows],
                rest=bias + partial_sums,
                amounts=term_values,
            )
            weights[term_id] = _solve_coefficient(
                gradient, prior[term_id], 0.0, _MAX_WEIGHT
            )
            weighted_sums[rows] = partial_sums + weights[term_id] * term_values
        gradient = partial(
            _log_likelihood_gradient,
            labels=labels,
            rest=weighted_sums,
            amounts=np.ones(len(labels)),
        )
        bias = _solve_coefficient(
            gradient,
            initial_lexicon.bias,
            initial_lexicon.bias,
            initial_lexicon.bias / 4,
        )
    nonzero_weights = {
        term: float(weight)
        for term, weight in zip(initial_lexicon.weights, weights)
        if weight
    }
    return Lexicon(nonzero_weights, initial_lexicon.exceptions, bias)


def _log_likelihood_gradient(
    value: float, labels: np.ndarray, rest: np.ndarray, amounts: np.ndarray
) -> float:
    """Return the partial derivative of the log likelihood with respect to one coefficient."""
    return float(amounts @ (labels - _logistic(rest + value * amounts)))


def _solve_coefficient(
    gradient: Callable[[float], float], prior: float, low: float, high: float
) -> float:
    """Use bisection to find where the decreasing ``gradient`` equals the slope of the L1 penalty."""
    gradient_at_prior = gradient(prior)
    if abs(gradient_at_prior) <= _WEIGHT_PENALTY:
        return prior
    low, high, slope = (
        (prior, high, _WEIGHT_PENALTY)
        if gradient_at_prior > 0
        else (low, prior, -_WEIGHT_PENALTY)
    )
    while high - low > 0.01:
        middle = (low + high) / 2
        low, high = (middle, high) if gradient(middle) > slope else (low, middle)
    return low
