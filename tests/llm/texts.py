"""Synthetic text data and helpers for tests."""

from __future__ import annotations

import random
import re
import string

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "x",
    "\n\nstarts and ends with line feeds\n\n",
    "ÀÉÎ ß İ ǅ Σίσυφος ПРИВЕТ 日本語のテキスト 😀 e\u0301",
    "no\u00a0break\u2003and\u0085other \u00a0 spaces  \n  here\x00\x1f",
    "it's 1,234.50 <|endoftext|> isn't it?! (yes).",
    "y" * 20_000,
]

_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def ascii_lower(text: str) -> str:
    return text.translate(_ASCII_LOWER)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", ascii_lower(text or ""))


def random_words(count: int, seed: object) -> list[str]:
    rng = random.Random(str(seed))
    return [
        "".join(rng.choices("bdfkoprtuéz", k=rng.randint(4, 12))) for _ in range(count)
    ]


def random_text(count: int, seed: object) -> str:
    return " ".join(random_words(count, seed))
