"""Packing token ids into training sequences by powers of two.

Each document is cut into pieces whose lengths are powers of two: as many of the
longest as fit, then at most one of each shorter length. A piece is a sequence of
its own. All sequences of one length form a bucket, so batches need no padding,
and no sequence holds text of two documents.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bronzewing.llm.tables import documents
from bronzewing.llm.words import binary_array, slices

MAX_TOKENS = 2048
END_ID = 1
#: How byte-level tokenizers cut a text before they merge bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def byte_characters() -> dict[str, int]:
    """The characters by which byte-level tokenizers write the 256 bytes: printable ones stand for themselves."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + k): b for k, b in enumerate(others)}


class TextEncoder:
    """Token ids of whole texts under a byte-level tokenizer's file.

    Where the ids of merged tokens rise in the order of their merges, as is usual, they say all that
    there is to know of the merges, and the faster of two libraries gives the same ids from them.
    """

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            config = json.load(file)
        vocabulary, merges = config["model"]["vocab"], config["model"]["merges"]
        order = [vocabulary["".join(m if isinstance(m, list) else m.split(" "))] for m in merges]
        self.special = {t["content"]: t["id"] for t in config["added_tokens"]}
        usual = {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}
        split = config["pre_tokenizer"] or {}
        if order == sorted(order) and not config["normalizer"] and usual == {k: split.get(k) for k in usual}:
            import tiktoken

            of = byte_characters()
            ranks = {bytes(map(of.__getitem__, token)): k for token, k in vocabulary.items() if token not in self.special}
            encoding = tiktoken.Encoding(path, pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=self.special)
            self._plain, self._marked = encoding.encode_ordinary, lambda text: encoding.encode(text, allowed_special="all")
        else:
            from tokenizers import Tokenizer

            tokenizer = Tokenizer.from_file(path)
            self._plain = self._marked = lambda text: tokenizer.encode(text, add_special_tokens=False).ids

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts on end, and how many each has."""
        found = [(self._marked if any(s in x for s in self.special) else self._plain)(x) for x in texts]
        counts = np.fromiter(map(len, found), dtype=np.int64, count=len(found))
        return np.fromiter(chain.from_iterable(found), dtype=np.uint32, count=counts.sum()), counts


@lru_cache(maxsize=1)
def _encoder(path: str) -> TextEncoder:
    return TextEncoder(path)


def binary_lengths(tokens: int, longest: int = MAX_TOKENS) -> list[int]:
    """The lengths of a document's pieces: powers of two up to the longest, longest first."""
    rest = tokens % longest
    return [longest] * (tokens // longest) + [1 << k for k in range(longest.bit_length() - 2, -1, -1) if rest >> k & 1]


def pack(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text", longest: int = MAX_TOKENS) -> DataFrame:
    """One row per piece: doc_id, start, length, token_ids, doc_tokens, sequence_id, offset, bucket.

    token_ids holds the piece's ids, little-endian and unsigned, of 32 bits. Every
    document ends with the id 1, so an empty or null text is one piece of one token.
    longest must be a power of two. bucket is the sequence's length: writing the rows
    partitioned by it gives files of equal sequences. Rows that repeat an id are packed
    each for itself. sequence_id tells sequences of one result apart; another
    partitioning of the input numbers them differently. tokenizer is the path of a
    byte-level tokenizer's file, which each machine can read.
    """
    if longest & (longest - 1):
        raise ValueError("the longest sequence must be a power of two")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(tokenizer)
        for batch in batches:
            for part in slices(batch, "text"):
                ids, counts = encoder.encode([x or "" for x in part["text"].to_pylist()])
                yield pieces(part["doc_id"], np.insert(ids, np.cumsum(counts), END_ID).astype("<u4"), counts + 1)

    def pieces(docs: pa.Array, ids: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
        lengths = [binary_lengths(int(n), longest) for n in counts]
        of = np.repeat(np.arange(len(counts)), [len(x) for x in lengths])
        flat = np.concatenate(lengths).astype(np.int64)
        begins = np.concatenate([[0], np.cumsum(flat)])
        first = np.concatenate([[0], np.cumsum(counts)])[of]
        columns: dict[str, Any] = {"doc_id": docs.take(pa.array(of)), "start": begins[:-1] - first, "length": flat}
        columns |= {"token_ids": binary_array(ids, begins), "doc_tokens": counts[of]}
        return pa.record_batch({k: x if isinstance(x, pa.Array) else pa.array(x, pa.int64()) for k, x in columns.items()})

    source = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    kind = source.schema["doc_id"].dataType.simpleString()
    packed = source.mapInArrow(read, f"doc_id {kind}, start long, length long, token_ids binary, doc_tokens long")
    return packed.withColumns(
        {"sequence_id": F.monotonically_increasing_id(), "offset": F.lit(0).cast("long"), "bucket": F.col("length")}
    )


def tokenizer_file(name: str = "byte_bpe_50k.json") -> str:
    """The path of a tokenizer's file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each document lies in the packed sequences, with a checksum of its ids."""
    packed = pack(documents(spark, data_dir), tokenizer_file())
    return packed.withColumn("ids_crc32", F.crc32("token_ids")).drop("token_ids")
