"""Spelling variants against a comparison of all pairs of words."""

from __future__ import annotations

import random
import re
import zlib
from collections import Counter

from rows import documents, odd_texts, prose

from bronzewing.llm.spelling import misspelt_words, near_words, spelling_variants


def one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return any(b[:i] + b[i + 1 :] == a for i in range(len(b))) and len(b) == len(a) + 1


def made_up_words() -> dict[str, int]:
    """Words with typos at every place, repeated letters, ends that begin other words, and very long ones."""
    pick, words = random.Random(2), {}
    base = ["abcdefg", "aaaaaaa", "aaaaaaaa", "banana" * 2, "ñandúes", "straßenbahn", "abcdefgh", "abcdefghi", "x" * 32, "x" * 33,
            "x" * 600, "y" * 31 + "z" * 3, "y" * 31 + "z"]
    for w in base:
        words[w] = pick.choice([20, 300, 5000])
        for _ in range(25):
            k, c = pick.randrange(len(w)), pick.choice("abxyzñ")
            words.setdefault(pick.choice([w[:k] + c + w[k + 1 :], w[:k] + c + w[k:], w[:k] + w[k + 1 :]]), pick.choice([2, 3, 20, 21]))
    for _ in range(300):
        words.setdefault("".join(pick.choice("ab") for _ in range(pick.randrange(7, 10))), pick.choice([2, 2, 25, 400]))
    return {w: n for w, n in words.items() if len(w) >= 7}


def test_near_words_and_forms_match_all_pairs(spark):
    words = made_up_words()
    near = {w: [u for u in words if one_edit(w, u)] for w in words}
    table = spark.createDataFrame(list(words.items()), "word string, n long").repartition(5)
    assert {(r.word, r.near, r.near_n) for r in near_words(table).collect()} == {(w, u, words[u]) for w in near for u in near[w]}

    best = {w: min(near[w], key=lambda u: (-words[u], u)) for w in words if near[w]}
    forms = {w: u for w, u in best.items() if words[u] >= 10 * words[w]}

    def root(w):
        return root(forms[w]) if w in forms else w

    want = {(w, forms.get(w), root(w), n, len(near[w]), words.get(forms.get(w))) for w, n in words.items()}
    rows = spelling_variants(table).collect()
    assert {tuple(r) for r in rows} == want and len(rows) == len(words)
    assert any(root(w) != forms.get(w, w) for w in words)


def test_words_of_odd_texts(spark):
    texts = odd_texts() + [" ".join(prose(1, 3000)), "ÀÉÎ×÷ABCDEFG abcdef abcdefg1hijklmno"]
    want: Counter = Counter()
    for k, text in enumerate(texts):
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            run = re.sub("[A-Z]", lambda m: m[0].lower(), run)
            h = zlib.crc32(f"{k + 1}:{run}".encode())
            if h % 31 == 0:
                run = run[: h % len(run)] + run[h % len(run) + 1 :]
            want[run] += len(run) >= 7
    got = {r.word: r.n for r in misspelt_words(documents(spark, texts)).collect()}
    assert got == {w: n for w, n in want.items() if n}


def test_no_words(spark):
    assert spelling_variants(spark.createDataFrame([], "word string, n long")).count() == 0
    assert misspelt_words(documents(spark, [])).count() == 0
