"""Normalize obfuscated spellings, such as ``1d10t`` or Cyrillic homoglyphs, to plain lowercase words."""

from __future__ import annotations

import sys
import unicodedata
from collections.abc import Sequence
from functools import cache

import numpy as np

# Maps each Latin letter to the digits, symbols, and Cyrillic and Greek letters used in its place.
# A "1" may stand for "i" or "l", so both letters are normalized to "i".
CONFUSABLES = {
    "a": "4@аАαΑ",
    "b": "8ВΒ",
    "c": "сС",
    "d": "ԁ",
    "e": "3€еЕεΕ",
    "g": "9",
    "h": "һНΗ",
    "i": "1lLіІιΙ",
    "j": "јЈ",
    "k": "кКκΚ",
    "m": "мМΜ",
    "n": "ηΝ",
    "o": "0оОοΟ",
    "p": "рРρΡ",
    "s": "5$ѕЅ",
    "t": "7тТτΤ",
    "u": "υ",
    "v": "ν",
    "x": "хХχΧ",
    "y": "уУΥ",
    "z": "Ζ",
}

_INVISIBLE = 0
_TEXT_END = ord("\n")
_SPACE = ord(" ")


def normalize_texts(texts: Sequence[str]) -> list[str]:
    """Return each text as normalized words, separated and surrounded by single spaces.

    Accents and invisible characters are removed, styled letters become plain, and an exclamation mark
    between two letters becomes ``i``. Any other non-alphanumeric character is a word separator.
    """
    code_points = np.frombuffer(
        "".join(f" {text} \n" for text in texts).encode("utf-32-le", "replace"),
        np.uint32,
    )
    normalized = _build_normalization_table()[code_points]
    normalized[np.cumsum([len(text) + 3 for text in texts], dtype=np.int64) - 1] = (
        _TEXT_END
    )
    exclamations = np.flatnonzero(code_points == ord("!"))
    normalized[
        exclamations[
            (normalized[exclamations - 1] > _SPACE)
            & (normalized[exclamations + 1] > _SPACE)
        ]
    ] = ord("i")
    normalized = normalized[normalized != _INVISIBLE]
    normalized = normalized[(normalized != _SPACE) | (np.roll(normalized, 1) != _SPACE)]
    return normalized.tobytes().decode("utf-32-le").split("\n")[:-1]


@cache
def _build_normalization_table() -> np.ndarray:
    """Map every code point to its normalized form. Only the first two Unicode planes need normalizing."""
    variant_to_letter = {
        variant: letter
        for letter, variants in CONFUSABLES.items()
        for variant in variants
    }

    def normalize_character(character: str) -> int:
        if unicodedata.category(character) in ("Mn", "Me", "Cf"):
            return _INVISIBLE
        base = (
            unicodedata.normalize("NFKD", character)[0]
            if character.isalnum()
            else character
        )
        return ord(
            variant_to_letter.get(base, base.lower()[0] if base.isalnum() else " ")
        )

    table = np.arange(sys.maxunicode + 1, dtype=np.uint32)
    table[:0x20000] = [normalize_character(chr(code)) for code in range(0x20000)]
    return table
