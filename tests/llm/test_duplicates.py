"""Exact copies, near copies and repeated passages against brute-force versions."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
from pyspark.sql import functions as F
from rows import documents, odd_texts, prose

from bronzewing.llm import near_duplicates
from bronzewing.llm import repeated_passages as repeated_passages_module
from bronzewing.llm.components import connected_components
from bronzewing.llm.exact_dedup import exact_duplicates, without_exact_copies
from bronzewing.llm.near_duplicates import linked_within, similar_documents, without_near_copies
from bronzewing.llm.repeated_passages import repeated_passages, without_repeated_passages


def test_exact_copies_match_grouping_by_text(spark):
    same_prefix = ["p " * 300 + tail for tail in ("a", "b", "a", "  a")]
    texts = odd_texts() * 2 + same_prefix
    groups: dict[str, list[int]] = {}
    for k, t in enumerate(texts):
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]+", " ", t or ""), []).append(k + 1)
    want = {(i, ids[0], len(ids), i == ids[0], hashlib.sha256(t.encode()).hexdigest()) for t, ids in groups.items() for i in ids}
    docs = documents(spark, texts)
    assert {tuple(r) for r in exact_duplicates(docs, hash_all=True).collect()} == want
    kept = without_exact_copies(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {w[0] for w in want if w[3]}


def test_exact_copies_of_an_empty_table(spark):
    assert exact_duplicates(documents(spark, [])).count() == 0


def shingles(text: str | None) -> set:
    """Brute force: the distinct runs of five words."""
    w = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return {tuple(w[i : i + 5]) for i in range(len(w) - 4)} or ({tuple(w)} if w else set())


def components(texts) -> dict[int, tuple[int, int]]:
    """Brute force: each document's set size and component, from all pairs."""
    sets = [shingles(t) for t in texts]
    root = list(range(len(texts)))
    for _ in texts:
        for a, x in enumerate(sets):
            for b in range(a):
                if x and sets[b] and 100 * len(x & sets[b]) >= 80 * len(x | sets[b]):
                    root[a] = root[b] = min(root[a], root[b])
    return {k + 1: (len(s), root[k] + 1) for k, s in enumerate(sets)}


def edited_copies(n: int) -> list[str]:
    """Copies of one text with up to four words changed, some of them linked only through others."""
    pick, base = random.Random(5), prose(7, 150)
    out = []
    for _ in range(n):
        words = list(base)
        for _ in range(pick.randrange(5)):
            words[pick.randrange(len(words))] = f"new{pick.random():.6f}"
        out.append(" ".join(words))
    return out


def test_near_copies_match_all_pairs_however_groups_are_split(spark):
    texts = odd_texts() + edited_copies(40) + [" ".join(prose(k, 60)) for k in range(20)] + ["One two THREE four", "one two three five"]
    want = components(texts)
    for block_bytes in (8 << 20, 2000):
        found = similar_documents(documents(spark, texts), block_bytes=block_bytes)
        assert {r.doc_id: (r.n_shingles, r.component_id) for r in found.collect()} == want
    kept = without_near_copies(documents(spark, texts))
    assert {r.doc_id for r in kept.collect()} == {c for _, c in want.values()}


def test_chains_are_linked_in_any_order():
    pick = random.Random(3)
    for n in (5, 6, 9, 30):
        for _ in range(60):
            ids = pick.sample(range(n), n)
            found = linked_within(ids, [np.arange(10 * k, 10 * k + 100, dtype=np.uint32) for k in ids], ids)
            assert len(found) == n - 1 and all(abs(a - b) == 1 for a, b in found)


def test_no_block_holds_a_large_group_of_unlinked_texts(spark, monkeypatch):
    pick, lines = random.Random(8), [" ".join(prose(k, 12)) for k in range(5)]
    texts = [" ".join([*pick.sample(lines, 3), *prose(900 + k, 6)]) for k in range(150)] + edited_copies(10)
    largest, links = [], near_duplicates._links

    def measured(rows):
        sizes = rows.groupBy("hub", "block").agg({"shingles": "count"}).toDF("hub", "block", "n")
        largest.append(max((r.n for r in sizes.collect()), default=0))
        return links(rows)

    monkeypatch.setattr(near_duplicates, "_links", measured)
    found = similar_documents(documents(spark, texts), block_bytes=1500)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found.collect()} == components(texts)
    assert len(largest) == 2 and max(largest) <= 15


def test_each_two_parts_of_a_large_group_meet_in_a_small_block(spark):
    rows = spark.range(1, 101).selectExpr("1L as hub", "id as doc_id", "10L as n_shingles", "cast('' as binary) as sketch")
    links = spark.createDataFrame([], "node long, component long")
    blocks: dict[int, set] = {}
    for r in near_duplicates._paired(rows, links, 2000).collect():
        blocks.setdefault(r.block, set()).add(r.doc_id)
    assert max(map(len, blocks.values())) < 80
    assert {(a, b) for x in blocks.values() for a in x for b in x} == {(a, b) for a in range(1, 101) for b in range(1, 101)}


def test_near_copies_without_rows_or_ids(spark):
    assert similar_documents(documents(spark, [])).count() == 0
    rows = spark.createDataFrame([(None, "a b c d e f"), (1, "a b c d e f")], "doc_id long, text string")
    assert {tuple(r) for r in similar_documents(rows).collect()} == {(None, 2, None), (1, 2, 1)}


def test_components_of_a_long_path_and_a_star(spark):
    links = [(k, k + 1) for k in range(1, 60)] + [(100, k) for k in range(101, 140)] + [(7, 7)]
    found = connected_components(spark.createDataFrame(links, "a long, b long"))
    assert {tuple(r) for r in found.collect()} == {(k, 1) for k in range(1, 61)} | {(k, 100) for k in range(100, 140)}


def test_passages_of_fifty_words_are_found_and_kept_once(spark):
    for length, repeats in ((50, True), (70, True), (49, False)):
        passage = prose(99, length)
        texts = [" ".join([*prose(100 + k, 30 + k), f"b{k}", *passage, f"e{k}", *prose(200 + k, 40)]) for k in range(30)]
        docs = documents(spark, [*texts, *odd_texts()[:11], " ".join(prose(500, 400))])
        found = repeated_passages(docs).collect()
        if not repeats:
            assert found == []
            continue
        spans = {(r.doc_id, r.first_word, r.end_word) for r in found}
        assert spans == {(k + 1, 31 + k, 31 + k + length) for k in range(30)}
        assert {r.doc_id for r in found if r.earlier} == set(range(2, 31))
        left = {r.doc_id: r.text for r in without_repeated_passages(docs).collect()}
        assert left[1] == texts[0]
        assert left[5] == texts[4].replace(" " + " ".join(passage), "")


def test_a_passage_is_found_among_many_copies_of_most_of_it(spark):
    notice, lead = prose(77, 45), prose(78, 5)
    texts = [" ".join([*prose(1000 + k, 30), *(lead if k in (20, 170) else prose(3000 + k, 5)), *notice, *prose(5000 + k, 30)]) for k in range(200)]
    for group_rows in (50_000, 20):
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 10)
        try:
            found = repeated_passages(documents(spark, texts), group_rows=group_rows).collect()
        finally:
            spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
        assert {tuple(r) for r in found} == {(21, 30, 80, False), (171, 30, 80, True)}


def test_a_notice_of_forty_nine_words_in_many_documents_is_no_passage(spark):
    notice = prose(77, 49)
    texts = [" ".join([*prose(1000 + k, 30), f"b{k}", *notice, f"e{k}", *prose(9000 + k, 30)]) for k in range(4000)]
    docs = documents(spark, texts)
    assert repeated_passages(docs).count() == 0 and repeated_passages(docs, group_rows=500).count() == 0


def shared_words(texts) -> set:
    """Brute force: (text number, word number) of all words in runs of 50 that another text has."""
    where: dict[tuple, set] = {}
    split = [t.split() for t in texts]
    for k, w in enumerate(split):
        for i in range(len(w) - 49):
            where.setdefault(tuple(w[i : i + 50]), set()).add((k + 1, i))
    shared = [spots for spots in where.values() if len({k for k, _ in spots}) > 1]
    return {(k, i + j) for spots in shared for k, i in spots for j in range(50)}


def test_passages_match_a_comparison_of_all_runs(spark):
    pick, base = random.Random(8), prose(3, 400)
    texts = []
    for k in range(120):  # pieces of one text, some with an edit, in pairs and in crowds
        begin, size = pick.choice([0, 40, 41, 300]), pick.randrange(45, 100)
        piece = base[begin : begin + size]
        if k % 3 == 0:
            piece[pick.randrange(len(piece))] = "edit"
        texts.append(" ".join([*prose(500 + k, pick.randrange(20)), *piece, *prose(800 + k, pick.randrange(20)), *piece[: pick.choice([0, 60])]]))
    texts += [" ".join(prose(2000 + k // 2, 80)[k % 2 * 9 :]) for k in range(40)]
    for group_rows in (50_000, 30):
        found = repeated_passages(documents(spark, texts), group_rows=group_rows).collect()
        assert {(r.doc_id, i) for r in found for i in range(r.first_word, r.end_word)} == shared_words(texts)


def test_copies_of_one_passage_are_shared_out_among_tasks(spark, monkeypatch):
    largest, compared = [], repeated_passages_module._compared

    def measured(suffixes, *rest):
        sizes = suffixes.groupBy(F.spark_partition_id()).count()
        largest.append(max(r["count"] for r in sizes.collect()))
        return compared(suffixes, *rest)

    monkeypatch.setattr(repeated_passages_module, "_compared", measured)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        found = repeated_passages(documents(spark, [" ".join(prose(9, 50))] * 300)).collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert {tuple(r) for r in found} == {(k, 0, 50, k > 1) for k in range(1, 301)}
    assert largest[0] < 200


def test_every_word_of_a_repeated_text_stays_somewhere(spark):
    base = prose(3, 300)
    texts = [" ".join(base[k * 20 : k * 20 + 120]) for k in range(10)][::-1]
    docs = documents(spark, texts)
    left = " ".join(r.text for r in without_repeated_passages(docs).collect())
    assert set(left.split()) == set(" ".join(texts).split())
    assert without_repeated_passages(docs).columns == docs.columns
    assert repeated_passages(documents(spark, [])).count() == 0
