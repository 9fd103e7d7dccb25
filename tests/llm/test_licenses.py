"""Tests for license scanning, including property-based checks of winnowing and alignment."""

from __future__ import annotations

import random
import re

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cellferry.errors import InvalidSettingsError
from cellferry.llm import jobs
from cellferry.llm.license_templates import COMMON_LICENSES, Template
from cellferry.llm.licenses import (
    GRAM_BYTES,
    WINDOW_GRAMS,
    LicenseScanner,
    align,
    scan_licenses,
    winnow,
)
from tests.helpers import rows
from tests.llm.corpus import (
    make_documents_df,
    make_edge_case_rows,
    sort_rows,
    make_random_text,
)

SCANNER = LicenseScanner(COMMON_LICENSES, 0.8)
SEQUENCE_STRATEGY = st.lists(st.integers(0, 3), max_size=12)
GUARANTEED_MATCH_BYTES = GRAM_BYTES + WINDOW_GRAMS - 1
FULL_TEXT_TEMPLATES = [
    template for template in COMMON_LICENSES if len(template.text.split()) > 20
]


def render_license_text(template: Template) -> str:
    return re.sub("[{}]", "", template.text).strip("\n ./")


def render_with_inserted_clauses(
    template: Template, lengths: list[int], clause_suffix: str = ""
) -> str:
    """Render the license text with evenly spaced synthetic clauses of the given lengths."""
    rng = random.Random(0)
    words = render_license_text(template).split()
    for i, length in enumerate(lengths, 1):
        words[
            len(words) * i // (len(lengths) + 1)
        ] += f" {make_random_text(rng, length)}{clause_suffix}"
    return " ".join(words)


def scanned(text: str) -> list[tuple]:
    (matches,) = SCANNER.scan(pa.array([text.encode()]))
    return [
        (
            match["license"],
            round(match["coverage"], 2),
            text[match["start"] : match["end"]],
        )
        for match in matches
    ]


@settings(max_examples=200)
@given(
    st.binary(max_size=30),
    st.binary(min_size=GUARANTEED_MATCH_BYTES, max_size=GUARANTEED_MATCH_BYTES),
    st.binary(max_size=30),
)
def test_common_substring_of_guaranteed_length_shares_a_fingerprint(
    prefix, shared, suffix
):
    assert set(winnow(shared)[1]) & set(winnow(prefix + shared + suffix)[1])


@settings(max_examples=300)
@given(SEQUENCE_STRATEGY, SEQUENCE_STRATEGY)
def test_full_width_banded_alignment_matches_smith_waterman_score(template, words):
    scores = {}
    for row, template_word in enumerate(template):
        for column, word in enumerate(words):
            gap = (
                max(scores.get((row - 1, column), 0), scores.get((row, column - 1), 0))
                - 1
            )
            scores[row, column] = max(
                0,
                gap,
                scores.get((row - 1, column - 1), 0)
                + (2 if word == template_word else -1),
            )
    assert align(template, words, 0, 12).score == max(scores.values(), default=0)


@pytest.mark.parametrize(
    "template", COMMON_LICENSES, ids=lambda template: template.license
)
def test_detects_each_template_with_exact_span(template):
    rng, notice = random.Random(0), render_license_text(template).upper().replace(
        " ", "\n# "
    )
    assert scanned(
        f"终 {make_random_text(rng, 30)}. {notice}. {make_random_text(rng, 30)}"
    ) == [(template.license, 1, notice)]


def test_insertions_and_deletions_reduce_coverage_until_no_match():
    words = render_license_text(COMMON_LICENSES[0]).split()
    edited_text = " ".join(
        [
            *words[:20],
            "by the Example Company and its friends",
            *words[20:50],
            *words[58:],
        ]
    )
    assert scanned(edited_text) == [("MIT", 0.91, edited_text)]
    assert scanned(" ".join(words[:50])) == []


@pytest.mark.parametrize(
    "template", FULL_TEXT_TEMPLATES, ids=lambda template: template.license
)
@pytest.mark.parametrize("lengths", [[17], [60], [3000], [40, 200]])
def test_detects_full_text_across_inserted_clauses_of_any_length(template, lengths):
    rng = random.Random(1)
    text = render_with_inserted_clauses(template, lengths)
    assert scanned(
        f"{make_random_text(rng, 30)} {text} {make_random_text(rng, 30)}"
    ) == [(template.license, 1, text)]


def test_chaining_separates_adjacent_copies_and_preserves_nested_notices():
    full_text = render_license_text(COMMON_LICENSES[0])
    split_text = render_with_inserted_clauses(
        COMMON_LICENSES[0], [30], " All rights reserved"
    )
    split_matches = [
        ("MIT", 1, split_text),
        ("all-rights-reserved", 1, "All rights reserved"),
    ]
    assert scanned(f"{split_text} {full_text} {split_text} {split_text}") == [
        *split_matches,
        ("MIT", 1, full_text),
        *split_matches,
        *split_matches,
    ]


def test_reordered_sections_and_fragmented_notices_do_not_match():
    words = render_license_text(COMMON_LICENSES[0]).split()
    clause = make_random_text(random.Random(0), 40)
    assert scanned(" ".join([*words[45:], clause, *words[:45]])) == []
    assert scanned(f"Licensed under the Apache {clause} License, Version 2.0") == []


def test_ignores_notices_missing_required_words_and_matches_every_repeat():
    assert (
        scanned(
            "Licensed under the Apache License, Version 1.1. Released under the Foo License."
        )
        == []
    )
    assert (
        scanned("All rights reserved. " * 300)
        == [("all-rights-reserved", 1, "All rights reserved")] * 300
    )


@pytest.mark.parametrize("templates", [[], [Template("short", "MIT")]])
def test_rejects_unmatchable_templates(templates):
    with pytest.raises(InvalidSettingsError):
        LicenseScanner(templates, 0.8)


def test_detects_license_at_end_of_long_text_and_none_in_edge_case_rows(spark):
    docs = [
        *make_edge_case_rows(),
        (1, make_random_text(random.Random(0), 50_000) + " under the MIT license"),
    ]
    expected = [(doc_id, ["MIT"] * (doc_id == 1)) for doc_id, _ in docs]
    assert rows(
        scan_licenses(make_documents_df(spark, docs)), "doc_id", "licenses"
    ) == sort_rows(expected)


def test_job_flags_exactly_the_documents_with_license_notices(spark, tables):
    docs = pq.read_table(f"{tables('sf0.01')}/documents.parquet").to_pylist()
    notice_pattern = re.compile("(icensed|Released) under|rights reserved")
    expected = sorted(
        (doc["doc_id"],) for doc in docs if notice_pattern.search(doc["text"])
    )
    assert (
        rows(
            jobs.detect_licenses(spark, tables("sf0.01")).filter("size(licenses) > 0"),
            "doc_id",
        )
        == expected
        != []
    )
