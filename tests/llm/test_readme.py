"""Test that the README's corpus example works as written."""

from __future__ import annotations

import re

from tests.helpers import rows
from tests.test_readme import README


def test_corpus_example(spark):
    namespace = {"spark": spark}
    exec(
        re.search(r"```python\n(from cellferry\.llm.*?)```", README, re.DOTALL)[1],
        namespace,
    )
    assert rows(namespace["cleaned"], "doc_id", "text") == [
        (1, "A first page.\nHome | About"),
        (2, "Another."),
    ]
