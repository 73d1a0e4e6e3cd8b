"""Toxic documents, found by a support vector machine with a subsequence string kernel.

The kernel of two words sums over the three-letter subsequences they share, gaps
allowed and discounted, so an insult with inserted, dropped or spaced-out letters
stays close to the plain one. The machine learns on labelled sentences. They say that a
text holds an insult somewhere, not where, so words that explain the toxic sentences are
picked first, and the model then looks for more of them and for its own mistakes.

Nyström landmarks (typical insults and ordinary words) stand for all words. As
the kernel is a sum over subsequences, the trained function is one weight for each
subsequence, which makes scoring a table lookup.
"""

from __future__ import annotations

import math
import pickle
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations
from sys import intern
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bronzewing.llm.tables import documents, table
from bronzewing.llm.words import Words, buffers, slices

SYMBOLS = 48
REACH = 5  # letters from the first to the last of a subsequence, less one
DECAY = 0.7
LONGEST = 16
LANDMARKS = 128
MAX_LABELLED = 3000
THRESHOLD = 0.7


def _symbols() -> np.ndarray:
    """A symbol for each byte; -1 for those left out: white space, punctuation and UTF-8 lead bytes of Latin letters."""
    out = np.full(256, -1, dtype=np.int16)
    out[97:123] = out[65:91] = np.arange(26)
    out[48:58] = 26
    out[128:192] = 27 + np.arange(64) % (SYMBOLS - 27)
    out[0xC6:] = 27 + np.arange(256 - 0xC6) % (SYMBOLS - 27)
    return out


SYMBOL = _symbols()
PATTERNS = [(i, j) for j in range(2, REACH + 1) for i in range(1, j)]


@dataclass
class Pieces:
    """Stretches of letters to score: where each begins among the letters, its length and its text."""

    letters: np.ndarray
    begin: np.ndarray
    size: np.ndarray
    text: np.ndarray


def pieces_of(data: np.ndarray, offsets: np.ndarray) -> Pieces:
    """The words of the texts without punctuation, letters spelt out one by one joined, long words in overlapping parts."""
    words = Words(data, offsets)
    keep = SYMBOL[data] >= 0
    place = np.concatenate([[0], np.cumsum(keep)])
    begin, end, text = place[words.start], place[words.end], words.text_of_word()
    single = (end - begin == 1) & (words.end - words.start <= 2) & (data[words.start] < 128) if len(begin) else np.zeros(0, dtype=bool)
    run = np.flatnonzero(single & np.concatenate([[True], ~single[:-1] | (text[1:] != text[:-1])])) if len(begin) else np.zeros(0, dtype=np.int64)
    last = np.flatnonzero(single & np.concatenate([~single[1:] | (text[1:] != text[:-1]), [True]])) if len(begin) else run
    spelt = last - run >= 2
    begin, end = np.concatenate([begin, begin[run[spelt]]]), np.concatenate([end, end[last[spelt]]])
    text = np.concatenate([text, text[run[spelt]]])
    parts = np.maximum(1, -(-(end - begin - LONGEST // 2) // (LONGEST // 2)))
    of = np.repeat(np.arange(len(begin)), parts)
    step = np.arange(len(of)) - np.repeat(np.cumsum(parts) - parts, parts)
    at = begin[of] + step * (LONGEST // 2)
    size = np.minimum(end[of] - at, LONGEST)
    use = size >= 3
    return Pieces(SYMBOL[data[keep]].astype(np.int32), at[use], size[use], text[of][use])


def subsequences(pieces: Pieces) -> Iterator[tuple[np.ndarray, np.ndarray, float]]:
    """Groups of (piece numbers, subsequence codes, weight), weights scaled so that each piece has norm 1."""
    for size in np.unique(pieces.size):
        rows = np.flatnonzero(pieces.size == size)
        shapes = [(k, i, j) for k in range(size) for i, j in PATTERNS if k + j < size]
        norm = sum(DECAY ** (2 * j) for _, _, j in shapes) ** 0.5
        letters = pieces.letters[pieces.begin[rows][:, None] + np.arange(size)].T.copy()
        for k, i, j in shapes:
            yield rows, (letters[k] * SYMBOLS + letters[k + i]) * SYMBOLS + letters[k + j], DECAY**j / norm


def kernel_sums(pieces: Pieces, weights: np.ndarray) -> np.ndarray:
    """The weighted sum over each piece's subsequences; weights has a row, or a number, for each code."""
    out = np.zeros((len(pieces.begin), *weights.shape[1:]), dtype=np.float32)
    for rows, codes, weight in subsequences(pieces):
        out[rows] += weight * weights[codes]
    return out


def _terms(terms: list[str]) -> Pieces:
    """Terms as pieces, one each: the first part of long ones."""
    data, offsets = buffers(pa.array(terms))
    found = pieces_of(data, offsets)
    first = np.searchsorted(found.text, np.arange(len(terms)))
    return Pieces(found.letters, found.begin[first], found.size[first], np.arange(len(terms)))


def _embed(pieces: Pieces) -> np.ndarray:
    """Each piece's subsequence weights as a dense row."""
    out = np.zeros((SYMBOLS**3, len(pieces.begin)), dtype=np.float32)
    for rows, codes, weight in subsequences(pieces):
        np.add.at(out, (codes, rows), weight)
    return out


def _svm(x: np.ndarray, y: np.ndarray, weight: np.ndarray, rounds: int = 30, cost: float = 10.0) -> np.ndarray:
    """Weights of a linear machine with squared hinge loss, by Newton steps; the last is the intercept."""
    x = np.concatenate([x, np.ones((len(x), 1))], axis=1).astype(np.float64)
    w, eye = np.zeros(x.shape[1]), np.eye(x.shape[1])
    eye[-1, -1] = 1e-3
    for _ in range(rounds):
        miss = y * (x @ w) < 1
        a = x[miss] * (cost * weight[miss])[:, None]
        new = np.linalg.solve(eye + a.T @ x[miss], a.T @ y[miss])
        if np.allclose(new, w, atol=1e-6):
            break
        w = new
    return w


@dataclass
class ToxicityModel:
    """A weight for each subsequence, an intercept, and the line from the highest value in a text to its log-odds."""

    weights: np.ndarray
    intercept: float
    slope: float
    shift: float

    def text_values(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """The highest value among each text's pieces; -2 where that is less or there is none."""
        pieces = pieces_of(data, offsets)
        out = np.full(len(offsets) - 1, -2.0, dtype=np.float32)
        np.maximum.at(out, pieces.text, kernel_sums(pieces, self.weights) + np.float32(self.intercept))
        return out

    def scores(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """The probability that each text is toxic."""
        return 1 / (1 + np.exp(-(self.slope * self.text_values(data, offsets).astype(np.float64) + self.shift)))


def _letters_only(text: str) -> set[str]:
    """The text's distinct words as the model sees them: lower case, without punctuation."""
    words = ("".join(c for c in w if c.isalnum()) for w in text.lower().split())
    return {intern(w) for w in words if 3 <= len(w) <= LONGEST}


def _fragments(words: set[str]) -> set[str]:
    """The words and all stretches of five letters in them."""
    return words.union(w[k : k + 5] for w in words for k in range(len(w) - 4))


def _distinct(texts: list[set[str]]) -> list[set[str]]:
    """The word sets less near copies: those that share three of four words, chosen by hash, with an earlier set."""
    seen: set[tuple[str, ...]] = set()
    kept = []
    for words in texts:
        chosen = sorted(sorted(words, key=lambda w: (crc32(w.encode()), w))[:4])
        threes = set(combinations(chosen, 3)) or {tuple(chosen)}
        if not threes & seen:
            kept.append(words)
        seen |= threes
    return kept


def _insults(toxic: list[set[str]], clean: set[str], n_clean: int) -> set[str]:
    """The words of toxic texts that hold a fragment which no clean text has and several toxic ones do.

    Several means so many that not one of all fragments is likely to miss the clean texts by
    chance: four at least, or three if no other fragment explains them.
    Fragments are first counted by hash, so that only frequent ones take memory.
    """
    texts = _distinct(toxic)
    rough = np.zeros(1 << 22, dtype=np.uint16)
    for words in texts:
        np.add.at(rough, [crc32(f.encode()) % len(rough) for f in _fragments(words - clean)], 1)
    counts = Counter(f for x in texts for f in _fragments(x - clean) if rough[crc32(f.encode()) % len(rough)] >= 3)
    share = len(texts) / max(1, len(texts) + n_clean)
    several = math.ceil(math.log(max(len(counts), 2)) / -math.log(min(max(share, 0.01), 0.99)))
    for word in clean:
        for fragment in _fragments({word}):
            counts.pop(fragment, None)
    picked = {f for f, n in counts.items() if n >= max(4, several)}
    rest = Counter(f for x in texts if picked.isdisjoint(own := _fragments(x - clean)) for f in own if f in counts)
    picked |= {f for f, n in rest.items() if n >= max(3, several)}
    return {w for x in toxic for w in x - clean if not picked.isdisjoint(_fragments({w}))}


def fit_toxicity(texts: list[str], labels: list[int], rounds: int = 5) -> ToxicityModel:
    """Learn from labelled texts. Without toxic ones, every text gets a score near 0."""
    seen = dict(zip(texts, labels, strict=True))
    toxic = [_letters_only(t) for t, label in seen.items() if label]
    clean_counts = Counter(w for t, label in seen.items() if not label for w in _letters_only(t))
    clean = set(clean_counts)
    insults = _insults(toxic, clean, len(seen) - len(toxic))
    weights, intercept = np.zeros(SYMBOLS**3, dtype=np.float32), -1.0
    if insults and clean:
        vocabulary = sorted(clean)
        pieces = _terms(vocabulary)
        ordinary = [w for w, _ in clean_counts.most_common(2000)]
        hard: list[str] = []
        often = Counter(w for x in toxic for w in x)
        for _ in range(rounds):
            bad = sorted(insults, key=lambda w: (-often[w], w))
            landmarks = [*bad[: LANDMARKS // 2], *hard[: LANDMARKS // 4]]
            landmarks += [w for w in ordinary if w not in landmarks][: LANDMARKS - len(landmarks)]
            table = _embed(_terms(landmarks))
            values, vectors = np.linalg.eigh((table.T @ table).astype(np.float64))
            use = values > 1e-4
            root = vectors[:, use] / np.sqrt(values[use])
            words = [*bad, *dict.fromkeys([*ordinary, *hard])]
            y = np.where(np.arange(len(words)) < len(bad), 1.0, -1.0)
            weight = np.sqrt([often[w] if k < len(bad) else clean_counts[w] for k, w in enumerate(words)])
            weight[y > 0] *= max(1.0, weight[y < 0].sum() / weight[y > 0].sum() / 4)
            w = _svm(kernel_sums(_terms(words), table) @ root, y, weight)
            weights, intercept = (table @ (root @ w[:-1])).astype(np.float32), float(w[-1])
            mistaken = kernel_sums(pieces, weights) + intercept
            hard = list(dict.fromkeys([*hard, *(vocabulary[k] for k in np.argsort(-mistaken)[:500] if mistaken[k] > -0.9)]))
            unexplained = [x - clean for x in toxic if not x & insults]
            for words_left in (sorted(x) for x in unexplained if x):
                value = kernel_sums(_terms(words_left), weights) + intercept
                if value.max() > 0:
                    insults.add(words_left[int(value.argmax())])
    model = ToxicityModel(weights, intercept, 1.0, 0.0)
    parts = slices(pa.record_batch({"text": pa.array(list(seen), pa.string())}), "text")
    highest = np.concatenate([np.zeros(0), *(model.text_values(*buffers(part["text"])) for part in parts)])
    y = np.array(list(seen.values()), dtype=np.float64)
    # 0.5 lies midway between the highest clean texts and the lowest toxic ones, outliers aside
    low = np.quantile(highest[y == 0], 0.995) if (y == 0).any() else -1.0
    high = np.quantile(highest[y == 1], 0.1) if (y == 1).any() else 1.0
    middle, width = max((low + high) / 2, low + 0.1), max(high - low, 0.2)
    model.slope, model.shift = 8.0 / width, -8.0 / width * middle
    return model


def held_out(doc_id: Column) -> Column:
    """Whether a document's label is kept from training: a third of all, by a hash of the id."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1


def labelled_sample(docs: DataFrame, labels: DataFrame, most: int = MAX_LABELLED) -> DataFrame:
    """(text, toxic) of up to so many toxic and as many other labelled documents, spread by a hash of the id."""
    usable = labels.where(F.col("toxic").isin(0, 1) & ~held_out(F.col("doc_id"))).select("doc_id", "toxic")
    picked = [usable.where(F.col("toxic") == k).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most) for k in (0, 1)]
    return docs.join(F.broadcast(picked[0].unionByName(picked[1])), "doc_id").select("text", "toxic").where("text is not null")


def score_toxicity(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, score) of every row: the probability, from the whole text, that it is toxic.

    Empty and null texts and texts without a word of three letters get the lowest score.
    Rows that repeat are scored each; other columns aren't read.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    kind = docs.schema[id_col].dataType.simpleString()

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                yield pa.record_batch({"doc_id": part["doc_id"], "score": pa.array(shared.value.scores(*buffers(part["text"])))})

    source = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    return source.mapInArrow(read, f"doc_id {kind}, score double")


def without_toxic(docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD, text_col: str = "text") -> DataFrame:
    """The documents, columns unchanged, less those with a score of the threshold or more."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, text_col):
                yield part.filter(pa.array(shared.value.scores(*buffers(part[text_col])) < threshold))

    return docs.mapInArrow(read, docs.schema)


def trained_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """The model learnt from the labelled documents that aren't held out.

    One task learns from the sample, which has a bounded number of rows, so the driver
    receives the model only.
    """

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [(x, y) for batch in batches for x, y in zip(batch["text"].to_pylist(), batch["toxic"].to_pylist(), strict=True)]
        rows.sort()  # shuffled rows come in any order
        yield pa.record_batch({"model": [pickle.dumps(fit_toxicity([x for x, _ in rows], [y for _, y in rows]))]})

    sample = labelled_sample(documents(spark, data_dir), table(spark, data_dir, "labels"))
    found = sample.repartition(1).mapInArrow(learn, "model binary").first()
    return pickle.loads(found.model) if found else fit_toxicity([], [])


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is to be toxic, and whether its label was held out."""
    scored = score_toxicity(documents(spark, data_dir), trained_model(spark, data_dir))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
