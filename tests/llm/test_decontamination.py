"""Benchmark passages in documents, against a plain search of every window."""

from __future__ import annotations

import hashlib
import re

from rows import documents, odd_texts, prose

from bronzewing.llm.decontamination import (
    benchmark_hits,
    contaminated_documents,
    item_terms,
    positional_index,
    proximity_matches,
)


def split(text: str | None) -> list[str]:
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


def plain_search(texts, items) -> dict:
    """Brute force: (words, words hit, items found) of each text."""
    out = {}
    for k, text in enumerate(texts):
        own, hit, found = split(text), set(), set()
        for item_id, item in items:
            w = split(item)
            size = min(10, len(w))
            runs = {tuple(w[i : i + size]) for i in range(len(w) - size + 1)} if w else set()
            for i in range(len(own) - size + 1):
                if tuple(own[i : i + size]) in runs:
                    hit.update(range(i, i + size))
                    found.add(str(item_id))
        out[k + 1] = (len(own), len(hit), sorted(found))
    return out


def cases():
    """Made-up items and documents that quote, overlap, reword and nearly quote them."""
    a, b = prose(1, 40), prose(2, 25)
    items = [(7, " ".join(a)), (10, " ".join(b)), (9, " ".join(a[30:] + b[:12])), (3, "short item"), (4, ""), (5, None),
             (6, "w " * 12), (2, "Ñandú, ÉL dijo: no"), (7, " ".join(prose(3, 15)))]
    texts = odd_texts() + [
        " ".join(prose(4, 50) + a[5:15] + prose(5, 20)),
        " ".join(prose(4, 50) + a[5:14] + prose(5, 20)),
        "; ".join(a).upper(),
        " ".join(a[20:] + b + a[:12] + a[:12]),
        "a SHORT item, short-item short. item",
        "ñandú ÉL Ñandú ÉL dijo no",
        " ".join(a[:5] + ["gap"] + a[5:12]),
        " ".join(reversed(a)),
    ]
    return texts, items


def test_hits_match_a_plain_search(spark):
    texts, items = cases()
    found = contaminated_documents(documents(spark, texts), spark.createDataFrame(items, "item_id long, text string"))
    rows = found.collect()
    assert {r.doc_id: (r.n_words, r.n_hit, sorted(r["items"])) for r in rows} == plain_search(texts, items)
    assert len(rows) == len(texts) and all(r.contaminated == (r.n_hit > 0) for r in rows)


def test_copies_of_one_quoting_document_are_all_found(spark):
    item = prose(1, 30)
    texts = [" ".join(prose(k + 100, 3) + item[3:20]) for k in range(500)]
    found = contaminated_documents(documents(spark, texts), spark.createDataFrame([(1, " ".join(item))], "item_id int, text string"))
    assert {(r.n_words, r.n_hit) for r in found.collect()} == {(20, 17)} and found.count() == 500


def test_empty_tables(spark):
    none = spark.createDataFrame([], "item_id long, text string")
    one = spark.createDataFrame([(1, "a b c")], "item_id long, text string")
    assert contaminated_documents(documents(spark, []), one).count() == 0
    assert [r.n_hit for r in contaminated_documents(documents(spark, ["a b c"]), none).collect()] == [0]


def test_reworded_items_are_near(spark):
    item = prose(1, 10)
    apart = [w for k, word in enumerate(item) for w in (word, *prose(20 + k, 15))]
    texts = [" ".join(reversed(item)), " ".join(apart), " ".join(prose(8, 80))]
    terms = item_terms(spark.createDataFrame([(1, " ".join(item))], "item_id long, text string")).cache()
    near = proximity_matches(positional_index(documents(spark, texts)), terms, within=12).select("doc_id").distinct()
    assert [r.doc_id for r in near.collect()] == [1]


def test_the_report_on_stored_tables(spark, small):
    docs = [(r.doc_id, r.text) for r in spark.read.parquet(f"{small}/documents.parquet").select("doc_id", "text").collect()]
    items = [tuple(r) for r in spark.read.parquet(f"{small}/benchmark.parquet").select("item_id", "text").collect()]
    want = plain_search([t for _, t in docs], items)
    want = {i: (*want[k + 1][:2], len(want[k + 1][2]), hashlib.sha256(",".join(want[k + 1][2]).encode()).hexdigest())
            for k, (i, _) in enumerate(docs)}
    got = {r.doc_id: (r.n_words, r.n_hit, r.n_items, r.items_sha256) for r in benchmark_hits(spark, small).collect()}
    assert got == want and any(w[1] for w in want.values())
