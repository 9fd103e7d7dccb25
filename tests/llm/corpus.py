"""Helpers for building small test corpora. All texts, insults and labels are synthetic."""

from __future__ import annotations

import random
from collections.abc import Callable, Hashable, Iterable
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.helpers import make_df

# Column names that the operators use internally.
CONFLICTING_COLUMNS = "row_key node line line_no score label key count bucket digest rate copies items content first".split()


def make_random_text(
    rng: random.Random, n_words: int, alphabet: str = "bcdfghkmnpqrvwxz"
) -> str:
    """Generate random words from a vocabulary large enough that no two texts share a passage."""
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 11))) for _ in range(n_words)
    )


def replace_random_words(rng: random.Random, text: str, n_edits: int) -> str:
    """Return the text with ``n_edits`` randomly chosen words replaced."""
    words = text.split(" ")
    for position in rng.sample(range(len(words)), n_edits):
        words[position] = make_random_text(rng, 1)
    return " ".join(words)


def make_edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return rows with nulls, empty and very long texts, unusual characters, extreme IDs, and duplicate rows and IDs."""
    rng = random.Random(1)
    duplicate_text = make_random_text(rng, 12)
    return [
        (9001, None),
        (9002, ""),
        (9003, " \t\r\n\x0b\x0c\n"),
        (9004, "x"),
        (9005, "Ünï\xa0cödé 终 😀 a\x00b ▁ İ z. !?"),
        (9006, make_random_text(rng, 40_000)),
        (9007, "y" * 30_000),
        (9008, duplicate_text),
        (9008, duplicate_text),
        (9009, make_random_text(rng, 9)),
        (9009, make_random_text(rng, 9)),
        (None, make_random_text(rng, 15)),
        (None, None),
        (-(2**63), make_random_text(rng, 7)),
        (2**63 - 1, make_random_text(rng, 7)),
    ]


def make_documents_df(spark, rows: Iterable[tuple]) -> DataFrame:
    """Create a multi-partition DataFrame of ``(doc_id, text)`` rows, with extra columns that clash with internal names."""
    docs_df = make_df(spark, "doc_id long, text string", rows).repartition(3)
    return docs_df.withColumns({name: F.lit("extra") for name in CONFLICTING_COLUMNS})


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort tuples in the same order as ``helpers.rows``."""
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def split_words(text: str | None) -> list[bytes]:
    """Split text on ASCII whitespace, lowercasing only A-Z."""
    return (text or "").encode().lower().split()


def groups_of(
    nodes: Iterable[Hashable], has_edge: Callable[[Hashable, Hashable], bool]
) -> dict[Hashable, set]:
    """Map each node to its connected component using brute-force pairwise comparison."""
    components = {node: {node} for node in nodes}
    for left, right in combinations(list(components), 2):
        if components[left] is not components[right] and has_edge(left, right):
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return components
