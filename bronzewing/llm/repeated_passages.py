"""Passages that repeat across documents, found with a sparse suffix array.

Suffixes (the text from some word on) are kept only where the hash of the next 25
words is the smallest of 26 neighbouring places. The choice depends on the words
alone, so two copies of a passage of 50 words keep a suffix at the same place, with
at least 25 words of the passage after it. Suffixes are sorted; neighbours with equal next
words are compared and their match is extended to the left and right. Where more than two
suffixes begin alike, every 50 words around them are looked up among all, so no passage is missed.
Tasks take ranges of suffixes, so common words are shared out. Where such suffixes are
in several tasks or steps, each settles what it can and passes on one document for
each 50 words; those are grouped once more at the end.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from bronzewing.llm.tables import documents, stored
from bronzewing.llm.words import Words, binary_array, hashed_runs, mixed, word_slices

MIN_WORDS = 50
KEY_WORDS = 25
SIDE_WORDS = MIN_WORDS - KEY_WORDS
HASH_BYTES = 5
GROUP_ROWS = 50_000


def _chosen(keys: np.ndarray, text: np.ndarray) -> np.ndarray:
    """Places whose key is the smallest of some 26 neighbouring ones in the same text (the first of equals)."""
    chosen = []
    if not len(text):
        return np.zeros(0, dtype=np.int64)
    begins = np.flatnonzero(np.concatenate([[True], text[1:] != text[:-1]]))
    for begin, end in zip(begins, [*begins[1:], len(text)], strict=True):
        own = keys[begin:end]
        width = min(SIDE_WORDS + 1, len(own))
        least = np.lib.stride_tricks.sliding_window_view(own, width).argmin(axis=1)
        chosen.append(begin + np.unique(least + np.arange(len(least))))
    return np.concatenate(chosen)


def _windows(words: Words, places: np.ndarray, text: np.ndarray) -> np.ndarray:
    """For each place the hashes of the 26 runs of 50 words around its key, by how many words stand before it.

    A hash has 40 bits, next to the 64 of the key that only equal suffixes share; 0 is a run that the text doesn't have.
    """
    runs = hashed_runs(words.hash, MIN_WORDS)
    begins = places[:, None] - np.arange(SIDE_WORDS + 1)
    inside = (begins >= words.first[text][:, None]) & (begins + MIN_WORDS <= words.first[text + 1][:, None])
    if not len(runs):
        return np.zeros(begins.shape, dtype="<u8")
    return np.where(inside, runs[np.clip(begins, 0, len(runs) - 1)] >> np.uint64(24) | np.uint64(1), 0).astype("<u8")


def kept_suffixes(docs: DataFrame) -> DataFrame:
    """(suffix, doc_id, place, windows) of each suffix kept; suffix is the hash of its first 25 words."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, words in word_slices(batches, "text"):
            text = words.text_of_word()
            keys = hashed_runs(words.hash, KEY_WORDS)
            whole = np.flatnonzero(text[: len(keys)] == text[KEY_WORDS - 1 :]) if len(keys) else np.zeros(0, dtype=np.int64)
            places = whole[_chosen(keys[whole], text[whole])]
            owner = text[places]
            yield pa.record_batch(
                {
                    "suffix": pa.array(keys[places].view(np.int64)),
                    "doc_id": part["doc_id"].take(pa.array(owner)),
                    "place": pa.array((places - words.first[owner]).astype(np.int32)),
                    "windows": binary_array(
                        _windows(words, places, owner).view(np.uint8).reshape(-1, 8)[:, :HASH_BYTES].ravel(),
                        np.arange(len(places) + 1) * (SIDE_WORDS + 1) * HASH_BYTES,
                    ),
                }
            )

    return docs.mapInArrow(read, "suffix long, doc_id long, place int, windows binary")


def neighbours(docs: np.ndarray, place: np.ndarray, windows: np.ndarray) -> np.ndarray:
    """Compare each even row with the next one, whose key is the same, and extend the match to both sides.

    Returns rows as ``matches`` does.
    """
    one, two = windows[::2], windows[1::2]
    same = (one == two) & (one != 0) & (docs[::2] != docs[1::2])[:, None]
    met = np.flatnonzero(same.any(axis=1))
    longest = SIDE_WORDS - same[met, ::-1].argmax(axis=1)  # words before the key that both have
    fewest = same[met].argmax(axis=1)
    out = []
    for row, other in ((2 * met, 2 * met + 1), (2 * met + 1, 2 * met)):
        none = np.zeros(len(met), dtype=np.int64)
        begin, end = place[row] - longest, place[row] - fewest + MIN_WORDS
        out.append(np.stack([docs[row], begin, end, (docs[row] > docs[other]).astype(np.int64), none, none]))
    return np.concatenate(out, axis=1)


def matches(suffix: np.ndarray, docs: np.ndarray, place: np.ndarray, windows: np.ndarray, goes_on: np.ndarray) -> np.ndarray:
    """The words around each key that another document has: rows of doc_id, begin, end, again, window, last.

    For keys with many suffixes: the one that shares most words before the key needn't be near in
    the order of the words after it, so each run of 50 words is looked up among all.

    again tells whether an earlier document has them, by id. Repeats within one document
    don't count. If a key goes on elsewhere, the first document with each 50 words comes
    with again = -1, the hash of these words and the last document that has them here.
    """
    row, before = np.nonzero(windows)
    # equal words have their key at the same place, so the place is part of the hash; it spreads texts of one repeated word
    window, doc = mixed(suffix.view(np.uint64)[row] + mixed(windows[row, before] + before.astype(np.uint64))), docs[row]
    order = np.lexsort((doc, window))
    row, before, window, doc = row[order], before[order], window[order], doc[order]
    new = np.flatnonzero(np.concatenate([[True], window[1:] != window[:-1]])) if len(row) else row
    sizes = np.diff(np.append(new, len(row)))
    least, most = np.repeat(doc[new], sizes), np.repeat(doc[new + sizes - 1], sizes)
    begin = place[row].astype(np.int64) - before
    out = []
    for again, which in ((0, (doc == least) & (least < most) & ~goes_on[row]), (1, doc > least)):
        low, high = np.full(len(docs), np.iinfo(np.int64).max), np.full(len(docs), -1)
        np.minimum.at(low, row[which], begin[which])
        np.maximum.at(high, row[which], begin[which] + MIN_WORDS)
        found = np.flatnonzero(high >= 0)
        none = np.zeros(len(found), dtype=np.int64)
        out.append(np.stack([docs[found], low[found], high[found], none + again, none, none]))
    which = (doc == least) & goes_on[row]
    out.append(np.stack([doc[which], begin[which], begin[which] + MIN_WORDS, np.full(which.sum(), -1), window[which].view(np.int64), most[which]]))
    return np.concatenate(out, axis=1)


def _compared(suffixes: DataFrame, group_rows: int) -> DataFrame:
    """(doc_id, begin, end, again) of the repeated words around each suffix; suffixes come sorted by key."""
    names = ["doc_id", "begin", "end", "again", "window", "last"]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        size, parted = 0, set()  # keys that may also be in other tasks or steps
        for batch in batches:
            if not parted and batch.num_rows:
                parted.add(batch["suffix"][0].as_py())
            held.append(batch)
            size += batch.num_rows
            if size >= group_rows:
                table = pa.Table.from_batches(held).combine_chunks()
                keys = table["suffix"].to_numpy()
                whole = int(np.searchsorted(keys, keys[-1]))  # the last key may go on
                if whole == 0:  # one key fills the table
                    parted.add(int(keys[0]))
                    whole = len(keys)
                yield found(table.slice(0, whole), parted)
                held = table.slice(whole).to_batches()
                size = sum(map(len, held))
        if size:
            table = pa.Table.from_batches(held).combine_chunks()
            yield found(table, parted | {table["suffix"][-1].as_py()})

    def found(table: pa.Table, parted: set[int]) -> pa.RecordBatch:
        keys = table["suffix"].to_numpy()
        goes_on = np.isin(keys, np.array(list(parted), dtype=np.int64))
        same = np.concatenate([[False], keys[1:] == keys[:-1], [False]])
        met = np.flatnonzero(same[1:] | same[:-1] | goes_on)
        table = table.take(pa.array(met)).combine_chunks()
        data = np.frombuffer(b"".join(table["windows"].to_pylist()), dtype=np.uint8).reshape(-1, HASH_BYTES)
        windows = np.zeros((len(data), 8), dtype=np.uint8)
        windows[:, :HASH_BYTES] = data
        windows = windows.view("<u8").reshape(-1, SIDE_WORDS + 1).astype(np.uint64)
        keys, docs, place = (table[c].to_numpy() for c in ("suffix", "doc_id", "place"))
        begins = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else met
        sizes = np.diff(np.append(begins, len(keys)))
        two = np.repeat(sizes == 2, sizes) & ~goes_on[met]
        out = [neighbours(docs[two], place[two].astype(np.int64), windows[two])]
        out.append(matches(keys[~two], docs[~two], place[~two], windows[~two], goes_on[met][~two]))
        return pa.record_batch([pa.array(x) for x in np.concatenate(out, axis=1)], names=names)

    rows = stored(suffixes.mapInArrow(read, ", ".join(f"{x} long" for x in names)), "repeated-words")
    alike = Window.partitionBy("window")
    parted = rows.where("again = -1").withColumn("least", F.min("doc_id").over(alike)).withColumn("most", F.max("last").over(alike))
    parted = parted.where("least < most").withColumn("again", (F.col("doc_id") > F.col("least")).cast("long"))
    return rows.where("again >= 0").select(names[:4]).unionByName(parted.select(names[:4]))


def _spans(docs: DataFrame, id_col: str, text_col: str, group_rows: int = GROUP_ROWS) -> DataFrame:
    """(doc_id, spans, cuts) of documents with repeats: all repeated words, and those that an earlier document has."""
    docs = docs.where(F.col(id_col).isNotNull()).select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    found = _compared(kept_suffixes(docs).repartitionByRange("suffix", "doc_id", "place").sortWithinPartitions("suffix"), group_rows)
    span = F.struct("begin", "end")
    sets = found.groupBy("doc_id").agg(
        F.array_sort(F.collect_set(span)).alias("spans"), F.array_sort(F.collect_set(F.when(F.col("again") == 1, span))).alias("cuts")
    )
    return sets.select("doc_id", _joined("spans").alias("spans"), _joined("cuts").alias("cuts"))


def repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", group_rows: int = GROUP_ROWS) -> DataFrame:
    """(doc_id, first_word, end_word, earlier) of each passage of 50 words or more that another document has.

    Words are numbered from 0 in each text, end_word isn't included, and case doesn't
    count. earlier tells whether a document with a smaller id has words of the passage.
    Shorter, empty and null texts have none, and rows with a null id are left out. Ids
    are integers and taken to be unique. Other columns aren't read.
    """
    rows = _spans(docs, id_col, text_col, group_rows).select("doc_id", "cuts", F.explode("spans").alias("span"))
    earlier = F.exists("cuts", lambda c: (c["begin"] < F.col("span.end")) & (c["end"] > F.col("span.begin")))
    return rows.select("doc_id", F.col("span.begin").alias("first_word"), F.col("span.end").alias("end_word"), earlier.alias("earlier"))


def _joined(spans: str):
    """Sorted spans with those that overlap or touch made one."""
    return F.expr(
        f"""aggregate({spans}, cast(array() as array<struct<begin: bigint, end: bigint>>), (done, x) ->
            if(size(done) > 0 and x.begin <= element_at(done, -1).end,
               concat(slice(done, 1, size(done) - 1),
                      array(named_struct('begin', element_at(done, -1).begin, 'end', greatest(element_at(done, -1).end, x.end)))),
               concat(done, array(x))))"""
    )


def without_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents, columns unchanged, less the passages that an earlier document has.

    Each passage stays in the document with the smallest id. A text keeps its other words and the white
    space before them; a document whose words all go stays with an empty text.
    """
    pairs = F.transform("cuts", lambda c: F.array(c["begin"], c["end"]))
    cuts = stored(_spans(docs, id_col, text_col).where("size(cuts) > 0").select(F.col("doc_id").alias("_cut_id"), pairs.alias("_cuts")), "cuts")

    @F.pandas_udf("string")
    def cut(texts, cuts):
        return texts.combine(cuts, _without)

    marked = docs.join(cuts, docs[id_col] == cuts["_cut_id"], "left").drop("_cut_id")
    text = F.when(F.col("_cuts").isNull(), F.col(text_col)).otherwise(cut(F.col(text_col), F.col("_cuts")))
    return marked.withColumn(text_col, text).drop("_cuts").select(*docs.columns)


def _without(text: str | None, cuts) -> str | None:
    """The text less the words of the given ranges and the white space before each of them."""
    if text is None or cuts is None:
        return text
    data = text.encode()
    buffer = np.frombuffer(data, dtype=np.uint8)
    words = Words(buffer, np.array([0, len(buffer)]))
    kept, at = [], 0
    for begin, end in cuts:
        from_byte = int(words.end[begin - 1]) if begin else 0
        kept.append(data[at:from_byte])
        at = int(words.end[end - 1])
    return b"".join([*kept, data[at:]]).decode()


def passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passages of 50 words or more that occur more than once in the documents."""
    return repeated_passages(documents(spark, data_dir))
