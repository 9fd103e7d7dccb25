"""Tests for token counting against an independent unigram tokenizer."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest
import sentencepiece
from tokenizers.models import Unigram

from cellferry.llm import jobs
from cellferry.llm.token_counts import WORD_START, PrefixTrie, Vocabulary, count_tokens
from tests.helpers import rows
from tests.llm.corpus import make_documents_df, make_edge_case_rows, sort_rows


@pytest.fixture(scope="module")
def model_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], jobs.TOKENIZER_FILE)


def count_with_reference_tokenizer(docs, vocabulary: Vocabulary) -> list[tuple]:
    min_score = min(vocabulary.scores.values())
    special_tokens = [
        ("<unk>", min_score),
        *((f"<0x{byte:02X}>", min_score) for byte in range(256)),
    ]
    model = Unigram(
        [*special_tokens, *vocabulary.scores.items()], 0, byte_fallback=True
    )
    doc_words = [
        (doc_id, text.replace(WORD_START, " ").split(" ") if text else [])
        for doc_id, text in docs
    ]
    return sort_rows(
        (
            doc_id,
            len(words),
            sum(len(model.tokenize(WORD_START + word)) for word in words),
        )
        for doc_id, words in doc_words
    )


def test_trie_scores_shared_prefixes_once_and_prefers_fewer_tokens_on_ties():
    trie = PrefixTrie(Vocabulary({"a": -1, "b": -1, "c": -1, "ab": -2, "abc": -5}))
    assert [trie.insert(word) for word in ("abc", "ab", "abca", "ab终", "abc")] == [
        2,
        1,
        3,
        2,
        2,
    ]
    assert len(trie) == 5


@pytest.mark.parametrize("max_trie_nodes", [20, 10**6])
def test_edge_case_counts_match_reference_regardless_of_trie_size(
    spark, model_file, max_trie_nodes
):
    vocabulary = Vocabulary.from_sentencepiece(model_file)
    counts_df = count_tokens(
        make_documents_df(spark, make_edge_case_rows()), vocabulary, max_trie_nodes
    )
    assert rows(counts_df) == count_with_reference_tokenizer(
        make_edge_case_rows(), vocabulary
    )


def test_job_matches_reference_tokenizer_and_approximates_sentencepiece_bpe(
    spark, tables, model_file
):
    docs = pq.read_table(f"{tables('sf0.01')}/documents.parquet").to_pydict()
    actual = rows(jobs.count_document_tokens(spark, tables("sf0.01")))
    assert actual == count_with_reference_tokenizer(
        zip(docs["doc_id"], docs["text"]), Vocabulary.from_sentencepiece(model_file)
    )
    bpe_token_ids = sentencepiece.SentencePieceProcessor(model_file=model_file).encode(
        docs["text"]
    )
    assert sum(n_tokens for _, _, n_tokens in actual) == pytest.approx(
        sum(map(len, bpe_token_ids)), rel=0.03
    )
