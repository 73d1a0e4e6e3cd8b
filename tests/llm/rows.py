"""Small texts, made up for the tests, that hold odd cases, copies and near copies."""

from __future__ import annotations

import random

FIRST, LAST = ("ka", "mo", "ri", "tu", "se", "lo", "ne", "vi", "ba", "fe"), ("ra", "den", "s", "lith", "por", "", "wen", "ka")
VOCABULARY = [a + b + c for a in FIRST for b in ("", *FIRST) for c in LAST]


def prose(seed: int, n: int) -> list[str]:
    """So many words, the same for the same seed."""
    pick = random.Random(seed)
    return [pick.choice(VOCABULARY) for _ in range(n)]


def odd_texts() -> list[str | None]:
    """Null, empty, blank, short, multilingual, repetitive and very long texts, with ties."""
    return [
        None, "", " ", "\n\t ", "one", "one two three four", "One  two\tthree four", "one two three four five", "a\u00a0b  c\x0bd",
        "día ñandú über 東京 🙂 z", "<|endoftext|> x  <|im_end|>\n", "w " * 300, " ".join(prose(1, 30_000)), "x" * 5000, "a | b | c | d",
        "Two lines.\nTwo lines.\n\nTwo lines.", "trailing space ", " leading", "tab\tand\r\nlines\n",
    ]


def documents(spark, texts, first_id: int = 1):
    """Rows (doc_id, text) with further columns whose names clash with common internal ones."""
    rows = [(first_id + k, t, k, "x", None) for k, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, block long, hub string, size int")
