"""SentencePiece encoding and decoding as joins with the model's table of pieces.

Texts fall into units that no piece reaches across: a run of letters or of other
characters, with the spaces before it. Each common unit is encoded once: its substrings,
no longer than the longest piece, are joined with the piece table, and the matches (the
unit's lattice) are grouped and folded into its ids by higher-order functions. Tasks then look
the units of their texts up, and merge the rare ones on the spot with the same table.

Two folds follow the two kinds of model. Unigram models take the path with the highest
sum of scores (Viterbi). Byte-pair models apply merges in order of score, for which the
sum of scores would give other ids than the model's.
"""

from __future__ import annotations

import heapq
import re
from collections.abc import Iterator
from itertools import chain, repeat
from operator import concat

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bronzewing.llm.packing import tokenizer_file
from bronzewing.llm.tables import documents, stored, text_or_empty
from bronzewing.llm.words import list_array, slices

SPACE = "▁"
COMMON_SHARE = 1 << 20
COMMON_LENGTH = 60
KEPT_WORDS = 1_000_000
NO_PIECE = float("-inf")
BYTE_PIECE = re.compile("<0x[0-9A-F]{2}>")
WORD = re.compile(f"{SPACE}*[^{SPACE}\n]+|{SPACE}+|\n")
UNIT = regex.compile(rf"{SPACE}*[\p{{L}}\p{{M}}]+|{SPACE}*[^\p{{L}}\p{{M}}{SPACE}\n]+|{SPACE}+|\n")


def piece_table(spark: SparkSession, model: str) -> DataFrame:
    """(piece, id, score) of a SentencePiece model's file: its normal pieces and its 256 bytes."""
    from sentencepiece import SentencePieceProcessor

    pieces = SentencePieceProcessor(model_file=model)
    usable = [k for k in range(len(pieces)) if not (pieces.is_control(k) or pieces.is_unknown(k) or pieces.is_unused(k))]
    rows = pd.DataFrame({"piece": [pieces.id_to_piece(k) for k in usable], "id": usable, "score": [pieces.get_score(k) for k in usable]})
    return spark.createDataFrame(rows, "piece string, id int, score double")


def unit_pattern(pieces: list[str]) -> regex.Pattern | re.Pattern:
    """How texts are split: into units if every piece lies within one, else into words."""
    return UNIT if all(UNIT.fullmatch(p) for p in pieces) else WORD


def units_of(text: Column, pattern: str = UNIT.pattern) -> Column:
    """The text's units, each with the spaces before it as ▁; a new line is a unit of its own.

    A leading space is added to texts that aren't empty.
    """
    marked = F.concat(F.lit(SPACE), F.translate(text, " ", SPACE))
    return F.when(text == "", F.array()).otherwise(F.regexp_extract_all(marked, F.lit(pattern), F.lit(0)))


def lattice(words: DataFrame, pieces: DataFrame) -> DataFrame:
    """(word, edges): for each distinct word the pieces in it, as (begin, end, id, score) in order.

    The piece table has a fixed size, some 32,000 short rows, and is broadcast.
    """
    longest = pieces.agg(F.max(F.length("piece"))).first()[0] or 1
    begins = F.explode(F.sequence(F.lit(0), F.length("word") - 1)).alias("begin")
    spans = words.select("word", begins).select(
        "word", "begin", F.explode(F.sequence(F.col("begin") + 1, F.least(F.col("begin") + longest, F.length("word")))).alias("end")
    )
    spans = spans.withColumn("piece", F.substring("word", F.col("begin") + 1, F.col("end") - F.col("begin")))
    normal = F.broadcast(pieces.where(~F.rlike("piece", F.lit("^<0x[0-9A-F]{2}>$"))))
    edge = F.struct("begin", "end", "id", "score")
    # a left join keeps characters that no piece covers
    single = F.col("end") == F.col("begin") + 1
    return spans.join(normal, "piece", "left").where(F.col("id").isNotNull() | single).groupBy("word").agg(F.sort_array(F.collect_list(edge)).alias("edges"))


def merged_ids(lattices: DataFrame) -> DataFrame:
    """(word, ids) by byte-pair merges, for words of up to 60 characters that all have a piece.

    The places where a word is cut are bits of one number, at first all. Each step removes
    the cut within the best piece that joins two neighbours; the first of equals.
    """
    inner = "(shiftleft(1L, e.end) - shiftleft(2L, e.begin))"
    ends = "getbit(cuts, e.begin) = 1 and getbit(cuts, e.end) = 1"
    fold = f"""aggregate(
        sequence(1, length(word)),
        shiftleft(2L, length(word)) - 1,
        (cuts, step) -> coalesce(
            get(transform(filter(joins, e -> {ends} and bit_count(cuts & {inner}) = 1), e -> cuts & ~{inner}), 0), cuts))"""
    chosen = f"transform(filter(edges, e -> {ends} and cuts & {inner} = 0), e -> e.id)"
    joins = "array_sort(transform(filter(edges, e -> e.end > e.begin + 1), e -> struct(-e.score as cost, e.begin as begin, e.end as end)))"
    whole = lattices.where(F.length("word") <= COMMON_LENGTH).where("not exists(edges, e -> e.id is null)")
    return whole.withColumn("joins", F.expr(joins)).withColumn("cuts", F.expr(fold)).select("word", F.expr(chosen).alias("ids"))


def viterbi_ids(lattices: DataFrame, unknown: int = 0, penalty: float = -1e4) -> DataFrame:
    """(word, ids) of the path with the highest sum of scores.

    The edges come by begin, so the best path to a place is known before edges that leave it.
    Characters without a piece become the unknown id.
    """
    best = "array<struct<score: double, ids: array<int>>>"
    fold = f"""aggregate(
        edges,
        cast(transform(sequence(0, length(word)), i -> if(i = 0, named_struct('score', 0D, 'ids', array()), null)) as {best}),
        (paths, e) -> transform(paths, (p, i) ->
            if(i = e.end and (p is null or paths[e.begin].score + coalesce(e.score, {penalty}) > p.score),
               named_struct('score', paths[e.begin].score + coalesce(e.score, {penalty}),
                            'ids', concat(paths[e.begin].ids, array(coalesce(e.id, {unknown})))), p)),
        paths -> element_at(paths, -1).ids)"""
    return lattices.select("word", F.expr(fold).alias("ids"))


def merged(unit: str, scores: dict[str, float]) -> list[str]:
    """The parts left when a unit's neighbouring parts are merged into pieces, highest score first."""
    if len(unit) > COMMON_LENGTH:
        return _merged_long(unit, scores)
    parts, score = list(unit), scores.get
    joins = [*map(score, map(concat, unit, unit[1:]), repeat(NO_PIECE))]
    while joins and (best := max(joins)) > NO_PIECE:
        k = joins.index(best)
        parts[k] += parts.pop(k + 1)
        del joins[k]
        if k:
            joins[k - 1] = score(parts[k - 1] + parts[k], NO_PIECE)
        if k < len(joins):
            joins[k] = score(parts[k] + parts[k + 1], NO_PIECE)
    return parts


def _merged_long(unit: str, scores: dict[str, float]) -> list[str]:
    """The same with a heap, as looking through all joins at each merge would take too long."""
    size = len(unit)
    end, before = list(range(1, size + 1)), list(range(-1, size))
    heap = [(-scores[x], k, k + 1, k + 2) for k in range(size - 1) if (x := unit[k : k + 2]) in scores]
    heapq.heapify(heap)
    while heap:
        _, a, middle, b = heapq.heappop(heap)
        if end[a] != middle or end[middle] != b:
            continue  # one of the two has been merged with another
        end[a], end[middle], before[b] = b, 0, a
        if b < size and (x := unit[a : end[b]]) in scores:
            heapq.heappush(heap, (-scores[x], a, b, end[b]))
        if a and (x := unit[before[a] : b]) in scores:
            heapq.heappush(heap, (-scores[x], before[a], a, b))
    parts, a = [], 0
    while a < size:
        parts.append(unit[a : end[a]])
        a = end[a]
    return parts


class WordTable:
    """The ids of words, put together from their units.

    Those of common units are given; others are merged when first met.
    """

    def __init__(self, common: pa.Table, pieces: list[tuple[str, int, float]]):
        self.bytes = {int(p[3:5], 16): k for p, k, _ in pieces if BYTE_PIECE.fullmatch(p)}
        normal = [x for x in pieces if not BYTE_PIECE.fullmatch(x[0])]
        self.pieces, self.scores = {p: k for p, k, _ in normal}, {p: score for p, _, score in normal}
        self.split = unit_pattern(list(self.pieces)).findall
        self.common = dict(zip(common["word"].to_pylist(), common["ids"].to_pylist(), strict=True))
        self.reset()

    def reset(self) -> None:
        """Forget the words that were met, to bound the memory they take."""
        self.places: dict[str, int] = {}
        self.ids, self.ends = np.zeros(0, dtype=np.int32), np.zeros(1, dtype=np.int64)

    def _unit_ids(self, unit: str) -> list[int]:
        """A rare unit's ids; characters without a piece become their UTF-8 bytes."""
        parts = merged(unit, self.scores)
        ids = [*map(self.pieces.get, parts)]
        if None not in ids:
            return ids
        return [k for known, x in zip(ids, parts, strict=True) for k in ([known] if known is not None else [self.bytes[c] for c in x.encode()])]

    def _add(self, words: list[str]) -> None:
        ids, ends = [], []
        for word in words:
            # most words are letters after a space, which is one unit
            for unit in (word,) if word[1:].isalpha() else self.split(word):
                ids += self.common.get(unit) or self._unit_ids(unit)
            ends.append(len(ids))
        self.places.update(zip(words, range(len(self.places), len(self.places) + len(words)), strict=True))
        self.ends = np.concatenate([self.ends, self.ends[-1] + np.array(ends, dtype=np.int64)])
        self.ids = np.concatenate([self.ids, np.array(ids, dtype=np.int32)])

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts on end, and how many each has."""
        if len(self.places) > KEPT_WORDS:
            self.reset()
        words = [WORD.findall(SPACE + x.replace(" ", SPACE)) if x else [] for x in texts]
        flat = list(chain.from_iterable(words))
        if new := set(flat).difference(self.places):
            self._add(list(new))
        place = np.fromiter(map(self.places.__getitem__, flat), dtype=np.int64, count=len(flat))
        begins, sizes = self.ends[place], self.ends[place + 1] - self.ends[place]
        total = np.concatenate([[0], np.cumsum(sizes)])
        ids = self.ids[np.arange(total[-1]) + np.repeat(begins - total[:-1], sizes)]
        return ids, np.diff(total[np.cumsum([len(x) for x in words], dtype=np.int64)], prepend=0)


def common_units(texts: DataFrame, pattern: str = UNIT.pattern) -> DataFrame:
    """The units that make up at least one in 2**20 of those that occur twice or more.

    There can't be more than 2**20 of them, however large the corpus, and longer ones than
    60 characters are left out, so they can be sent to every executor.
    """
    units = texts.select(F.explode(units_of(F.col("text"), pattern)).alias("word"))
    counts = stored(units.groupBy("word").agg(F.count(F.lit(1)).alias("n")).where("n > 1"), "unit-counts")
    total = counts.agg(F.sum("n")).first()[0] or 0
    return counts.where((F.col("n") * COMMON_SHARE >= total) & (F.length("word") <= COMMON_LENGTH)).select("word")


def encode(docs: DataFrame, pieces: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, ids): each text's piece ids under a byte-pair model with byte fallback.

    The common units are encoded once for the whole corpus, by joins. Each task looks its
    texts' units up in that table and merges the others itself, so no text and no list of
    words is shuffled. Empty and null texts have no ids. Repeated rows are encoded each.
    Other columns aren't read.
    """
    rows = docs.select(F.col(id_col).alias("doc_id"), text_or_empty(text_col).alias("text"))
    table = [(r.piece, r.id, r.score) for r in pieces.collect()]
    pattern = unit_pattern([p for p, _, _ in table if not BYTE_PIECE.fullmatch(p)]).pattern
    common = merged_ids(lattice(common_units(rows, pattern), pieces)).toArrow()
    shared = docs.sparkSession.sparkContext.broadcast((common, table))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = WordTable(*shared.value)
        for batch in batches:
            for part in slices(batch, "text"):
                ids, counts = words.encode(part["text"].to_pylist())
                offsets = np.concatenate([[0], np.cumsum(counts)])
                yield pa.record_batch({"doc_id": part["doc_id"], "ids": list_array(ids, offsets, pa.int32())})

    return rows.mapInArrow(read, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, ids array<int>")


def decode(encoded: DataFrame, pieces: DataFrame) -> DataFrame:
    """(doc_id, text) of rows (doc_id, ids): the texts that the ids stand for, one for each row.

    Repeated rows, and rows that share an id but not their text, come back as they are.
    """
    is_byte = F.rlike("piece", F.lit("^<0x[0-9A-F]{2}>$"))
    content = F.when(is_byte, F.substring("piece", 4, 2)).otherwise(F.hex(F.encode(F.translate("piece", SPACE, " "), "UTF-8")))
    table = F.broadcast(pieces.select(F.col("id").alias("_piece_id"), content.alias("content")))
    rows = encoded.groupBy("doc_id", F.xxhash64("ids").alias("_key")).agg(F.first("ids").alias("ids"), F.count(F.lit(1)).cast("int").alias("_copies"))
    parts = rows.select("doc_id", "_key", "_copies", F.posexplode_outer("ids").alias("place", "_piece_id")).join(table, "_piece_id", "left")
    joined = parts.groupBy("doc_id", "_key", "_copies").agg(F.sort_array(F.collect_list(F.struct("place", "content"))).alias("parts"))
    text = F.decode(F.unhex(F.array_join("parts.content", "")), "UTF-8")
    joined = joined.select("doc_id", "_copies", F.substring(text, 2, 2**31 - 1).alias("text"))
    return joined.select("doc_id", F.explode(F.array_repeat("text", F.col("_copies"))).alias("text"))


def piece_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """The SentencePiece ids of every document."""
    return encode(documents(spark, data_dir), piece_table(spark, tokenizer_file("piece_bpe_32k.model")))
