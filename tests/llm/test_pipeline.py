"""The corpus pipeline from stored tables to packed sequences, on documents made up for the test."""

from __future__ import annotations

import random

import numpy as np
from rows import prose

import corpus_pipeline
from bronzewing.llm.packing import tokenizer_file


def corpus() -> tuple[dict[int, str], dict[int, int]]:
    """Texts and toxicity labels: plain ones, insults, copies, edited copies and a shared passage."""
    pick, texts, labels = random.Random(6), {}, {}
    for k in range(400):
        words = prose(k, 60)
        labels[k] = int(k % 4 == 0)
        if labels[k]:
            for _ in range(3):
                words.insert(pick.randrange(60), pick.choice(["you stupid wurgle", "filthy gronkbag", "you gronkbag"]))
        texts[k] = " ".join(words)
    passage = " ".join(prose(900, 80))
    first, other = (" ".join(prose(k, 150)) for k in (901, 902))
    texts |= {1001: texts[1], 1002: texts[2].replace(" ", "  "), 1003: texts[3] + " edited", 1004: f"{passage} {first}",
              1005: f"{other} {passage} end", 1006: ""}
    return texts, labels


def test_each_stage_takes_effect(spark, scratch):
    from tokenizers import Tokenizer

    texts, labels = corpus()
    rows = [(k, t, "en", "made up", len(t)) for k, t in texts.items()]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(k, 1, y) for k, y in labels.items()], "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")

    pieces: dict[int, list] = {}
    for r in corpus_pipeline.run(spark, scratch).collect():
        pieces.setdefault(r.doc_id, []).append((r.start, r.token_ids))
    tokenizer = Tokenizer.from_file(tokenizer_file())
    ids = {k: np.frombuffer(b"".join(x for _, x in sorted(p)), dtype="<u4")[:-1].tolist() for k, p in pieces.items()}
    left = {k: tokenizer.decode(x) for k, x in ids.items()}

    want = {k: t for k, t in texts.items() if not labels.get(k) and k not in (1001, 1002, 1003)}
    want[1005] = " ".join([*prose(902, 150), "end"])
    assert left == want
