"""Tests that the README examples run as written."""

from __future__ import annotations

import re
from pathlib import Path
from tests.helpers import values

README = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")


def get_first_code_block(language: str) -> str:
    return re.search(rf"```{language}\n(.*?)```", README, re.DOTALL)[1]


def test_quick_start(spark, monkeypatch):
    monkeypatch.setattr("cellferry.build_session", lambda: spark)
    namespace = {}
    exec(get_first_code_block("python"), namespace)
    assert values(namespace["target"].current("payments")) == {("7", "PAYEE"): "Bo"}
