"""Tests for toxicity scoring. The insults and labels are synthetic test data."""

from __future__ import annotations

import math
import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cellferry.llm import jobs
from cellferry.llm.folding import normalize_texts
from cellferry.llm.toxicity import (
    ENGLISH_INSULTS,
    Lexicon,
    LexiconMatcher,
    drop_toxic,
    learn_lexicon,
    score_toxicity,
)
from tests.helpers import make_df, rows
from tests.llm.corpus import (
    make_documents_df,
    make_edge_case_rows,
    sort_rows,
    make_random_text,
)

LABELS_SCHEMA = "doc_id long, toxic int"


def count_lexicon_terms(
    text: str, lexicon: Lexicon = ENGLISH_INSULTS
) -> dict[str, int]:
    (term_counts,), _ = LexiconMatcher(lexicon).match(pa.array([text.encode()]))
    return dict(term_counts)


@pytest.mark.parametrize(
    "disguise",
    ["IDIOT", "1d107", "іdіоt", "ìdíöt", "id​iot", "ｉｄｉｏｔ", "id!ot", "𝐢𝐝𝐢𝐨𝐭!"],
)
def test_normalizes_obfuscated_spellings(disguise):
    assert normalize_texts([f"You,\n{disguise}", ""]) == [" you idiot ", " "]


def test_terms_match_whole_words_or_stems_but_not_inside_exceptions():
    assert (
        count_lexicon_terms(
            "An oxymoron, a scumble and the garbage-collector by the trash can."
        )
        == {}
    )
    assert count_lexicon_terms("Morons! Tr4sh, trash bags, $cum scum.") == {
        "moron*": 1,
        "trash": 1,
        "scum": 2,
    }
    assert count_lexicon_terms("trash", Lexicon({})) == {}


@settings(max_examples=200)
@given(st.lists(st.sampled_from(["a", "ab", "b", "c"]), max_size=12))
def test_automaton_counts_match_brute_force_scan(words):
    excluded_positions = {
        i + offset
        for i in range(len(words))
        if words[i : i + 2] == ["c", "b"]
        for offset in (0, 1)
    }
    expected = {
        "a*": sum(word.startswith("a") for word in words),
        "b": sum(
            word == "b" and i not in excluded_positions for i, word in enumerate(words)
        ),
        "b b": sum(words[i : i + 2] == ["b", "b"] for i in range(len(words))),
    }
    actual = count_lexicon_terms(
        " ".join(words), Lexicon(dict.fromkeys(expected, 1.0), ["c b"])
    )
    assert actual == {term: count for term, count in expected.items() if count}


def test_scoring_handles_edge_case_rows_and_normalizes_by_text_length(spark):
    docs_df = make_documents_df(
        spark, [*make_edge_case_rows(), (1, "idiot"), (2, "so " * 399 + "idiot")]
    )
    log_odds = {1: -4 + 4.5, 2: -4 + 4.5 / 2}
    scores = rows(score_toxicity(docs_df), "doc_id", "score")
    assert [doc_id for doc_id, _ in scores] == [
        doc_id for (doc_id,) in rows(docs_df, "doc_id")
    ]
    expected = [1 / (1 + math.exp(-log_odds.get(doc_id, -4))) for doc_id, _ in scores]
    assert [score for _, score in scores] == pytest.approx(expected)
    filtered_df = drop_toxic(docs_df)
    assert filtered_df.columns == docs_df.columns
    assert rows(filtered_df.filter("NOT doc_id <=> 2"), "doc_id", "text") == sort_rows(
        make_edge_case_rows()
    )


def test_learn_lexicon_adds_stems_ignores_cooccurring_words_and_drops_benign_seed_terms(
    spark,
):
    rng = random.Random(0)
    docs = [
        (
            doc_id,
            f"{make_random_text(rng, 40)} zorpa{make_random_text(rng, 1)} {'besides' * (doc_id < 10)}",
        )
        for doc_id in range(60)
    ]
    docs += [
        (doc_id, f"{make_random_text(rng, 40)} clown clown clown")
        for doc_id in range(60, 200)
    ]
    labels = [(doc_id, int(doc_id < 60)) for doc_id in range(200)] + [
        (0, 1),
        (None, 1),
        (9006, None),
        (9001, 0),
        (777, 1),
    ]
    lexicon = learn_lexicon(
        make_documents_df(spark, docs + make_edge_case_rows()),
        make_df(spark, LABELS_SCHEMA, labels),
    )
    unseen_df = make_documents_df(
        spark, enumerate(["you z0rpaling", "besides clown clown clown", "idiot idiot"])
    )
    assert rows(drop_toxic(unseen_df, lexicon), "doc_id") == [(1,)]


def test_rows_with_same_id_count_as_one_training_example(spark):
    rng = random.Random(2)
    docs = [(0, f"{make_random_text(rng, 20)} zorpa") for _ in range(300)] + [
        (doc_id, make_random_text(rng, 20)) for doc_id in range(1, 100)
    ]
    labels_df = make_df(
        spark, LABELS_SCHEMA, [(doc_id, int(doc_id == 0)) for doc_id in range(100)]
    )
    assert (
        learn_lexicon(
            make_documents_df(spark, docs), labels_df, max_examples=100
        ).weights
        == ENGLISH_INSULTS.weights
    )


def test_seed_lexicon_is_unchanged_without_labels(spark):
    assert (
        learn_lexicon(
            make_documents_df(spark, make_edge_case_rows()),
            make_df(spark, LABELS_SCHEMA, []),
        )
        == ENGLISH_INSULTS
    )


def test_held_out_precision_and_recall_on_sample_labels(spark, tables):
    data_dir = tables("sf0.1")
    predictions_df = jobs.toxicity_scores(spark, data_dir).join(
        jobs.read_table(spark, data_dir, "labels"), "doc_id"
    )
    outcomes = rows(predictions_df.filter("held_out"), "predicted", "toxic")
    true_pos, false_pos, false_neg = map(outcomes.count, [(1, 1), (1, 0), (0, 1)])
    assert (
        true_pos / (true_pos + false_pos) >= 0.95
        and true_pos / (true_pos + false_neg) >= 0.9
    )
