"""Words and shingles of many texts at once, as numpy arrays.

A word is a run of characters other than space and the control characters
9 to 13. Texts are handled as one UTF-8 buffer, so the cost per word is a few
vectorised operations and no Python object is made for it.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1 << 20
_MIX_1, _MIX_2 = np.uint64(0xFF51AFD7ED558CCD), np.uint64(0xC4CEB9FE1A85EC53)
_BASE = 0x9E3779B97F4A7C15 | 5
_SHIFT = np.uint64(33)

SPACE = np.zeros(256, dtype=bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly over all bits."""
    values = (values ^ (values >> _SHIFT)) * _MIX_1
    values = (values ^ (values >> _SHIFT)) * _MIX_2
    return values ^ (values >> _SHIFT)


@lru_cache(maxsize=2)
def _byte_values(lower: bool) -> np.ndarray:
    """One fixed 64-bit value per byte; 0 for white space; one for both cases if lower."""
    values = mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
    if lower:
        values[65:91] = values[97:123]
    values[SPACE] = 0
    return values


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd number and of its inverse, modulo 2**64."""
    inverse = pow(_BASE, -1, 1 << 64)
    up, down = np.full(size, _BASE, dtype=np.uint64), np.full(size, inverse, dtype=np.uint64)
    up[0] = down[0] = 1
    return np.cumprod(up, dtype=np.uint64), np.cumprod(down, dtype=np.uint64)


class Words:
    """The words of a few texts: byte ranges in one buffer, text number and 64-bit hash."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, lower: bool = True):
        self.data, self.offsets, self.n_texts = data, offsets, len(offsets) - 1
        inside = np.zeros(len(data) + 2, dtype=bool)
        inside[1:-1] = ~SPACE[data]
        breaks = np.zeros(len(data) + 1, dtype=bool)  # a text begins here
        breaks[offsets] = True
        self.start = np.flatnonzero(inside[1:-1] & (~inside[:-2] | breaks[:-1]))
        self.end = np.flatnonzero(inside[1:-1] & (~inside[2:] | breaks[1:])) + 1
        size = max(CHUNK_BYTES, 1 << int(len(data)).bit_length())
        up, down = _powers(size)
        total = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum(_byte_values(lower)[data] * up[: len(data)], out=total[1:])
        self.hash = mixed((total[self.end] - total[self.start]) * down[self.start])
        #: words[first[t]:first[t + 1]] are those of text t
        self.first = np.searchsorted(self.start, offsets)

    def text_of_word(self) -> np.ndarray:
        """The text number of each word."""
        return np.repeat(np.arange(self.n_texts), np.diff(self.first))


def hashed_runs(words: np.ndarray, length: int) -> np.ndarray:
    """A hash of each run of so many consecutive word hashes, by its first word."""
    n = len(words) - length + 1
    if n <= 0:
        return np.zeros(0, dtype=np.uint64)
    total = np.zeros(n, dtype=np.uint64)
    for k in range(length):
        total = total * np.uint64(_BASE) + words[k : k + n]
    return mixed(total)


def buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts on end, and where each begins; null texts are empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data else np.zeros(0, dtype=np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def slices(batch: pa.RecordBatch, column: str, most: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """The batch in slices whose texts have so many bytes at most, or one text."""
    if not batch.num_rows:
        return
    _, offsets = buffers(batch[column])
    begin = 0
    while begin < batch.num_rows:
        end = int(np.searchsorted(offsets, offsets[begin] + most, side="right")) - 1
        end = min(max(end, begin + 1), batch.num_rows)
        yield batch.slice(begin, end - begin)
        begin = end


def word_slices(
    batches: Iterator[pa.RecordBatch], column: str, lower: bool = True
) -> Iterator[tuple[pa.RecordBatch, Words]]:
    """Slices of the batches with the words of their texts."""
    for batch in batches:
        for part in slices(batch, column):
            yield part, Words(*buffers(part[column]), lower=lower)


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """A binary array of the items' bytes; offsets count items."""
    offsets = (offsets * data.itemsize).astype(np.int32)
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(data))]
    )


def list_array(data: np.ndarray, offsets: np.ndarray, kind: pa.DataType) -> pa.Array:
    """A list array over the values; offsets count items."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(data, kind))
