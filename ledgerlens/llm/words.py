"""Words of whole Arrow batches as NumPy arrays.

The text operators that run in Python read their documents in Arrow batches.
Cutting a batch into words and hashing them here is a handful of array
operations over its bytes, with no Python loop over rows or words. Memory stays
bounded by the block size, or by the longest single text.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 20

_BYTES = np.arange(256)
#: Words end at white space: space, tab, newline, vertical tab, form feed, carriage return.
SPACED = ~np.isin(_BYTES, [32, 9, 10, 11, 12, 13])
#: Words are letters, digits and anything beyond ASCII; other ASCII characters end them.
ALPHANUMERIC = (
    (_BYTES >= 128)
    | ((_BYTES >= 48) & (_BYTES <= 57))
    | ((_BYTES >= 65) & (_BYTES <= 90))
    | ((_BYTES >= 97) & (_BYTES <= 122))
)
_LOWER = np.where((_BYTES >= 65) & (_BYTES <= 90), _BYTES + 32, _BYTES).astype(np.uint8)

_BYTE_CODE = np.random.default_rng(20_240_229).integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
_PLACE = np.uint64(0x9E3779B97F4A7C15)
_NEXT = 0xD6E8FEB86659FD93


def mix(codes: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit codes over the whole word."""
    codes = codes ^ (codes >> np.uint64(32))
    codes = codes * np.uint64(0xD6E8FEB86659FD93)
    codes = codes ^ (codes >> np.uint64(29))
    codes = codes * np.uint64(0xBF58476D1CE4E5B9)
    return codes ^ (codes >> np.uint64(32))


@dataclass
class Words:
    """Words of a run of texts: text i has words first[i] to first[i + 1]."""

    first: np.ndarray
    start: np.ndarray
    end: np.ndarray
    code: np.ndarray
    data: np.ndarray

    @property
    def text(self) -> np.ndarray:
        """The text that each word belongs to."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))

    def joined(self, low: int, high: int) -> str:
        """Words low to high, joined by one space."""
        parts = [self.data[a:b].tobytes() for a, b in zip(self.start[low:high], self.end[low:high])]
        return b" ".join(parts).decode("utf-8", "replace")

    def strings(self, which: np.ndarray) -> pa.Array:
        """The given words, as an Arrow array."""
        size = (self.end - self.start)[which]
        bounds = np.append(0, np.cumsum(size))
        place = np.arange(bounds[-1]) - np.repeat(bounds[:-1], size) + np.repeat(self.start[which], size)
        data = pa.py_buffer(self.data[place])
        return pa.LargeStringArray.from_buffers(len(which), pa.py_buffer(bounds.astype(np.int64)), data).cast(pa.string())


def cut(texts: pa.Array, letters: np.ndarray, lower: bool) -> Words:
    """Cut texts (large_binary, without nulls) into words; `letters` says which bytes words hold."""
    bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    buffer = texts.buffers()[2]
    raw = np.frombuffer(buffer, np.uint8) if buffer is not None else np.zeros(0, np.uint8)
    raw = raw[bounds[0] : bounds[-1]]
    bounds = bounds - bounds[0]
    if lower:
        raw = _LOWER[raw]
    inside = letters[raw]
    full = np.flatnonzero(np.diff(bounds))
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    edge = bounds[:-1][full]
    begins[edge] = inside[edge]
    edge = bounds[1:][full] - 1
    ends[edge] = inside[edge]
    start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    first = np.searchsorted(start, bounds)
    if not len(start):
        return Words(first, start, end, np.zeros(0, np.uint64), raw)
    size = end - start
    at = np.cumsum(size) - size
    place = np.arange(at[-1] + size[-1]) - np.repeat(at, size)
    powers = np.multiply.accumulate(np.full(int(size.max()), _PLACE, np.uint64))
    code = np.add.reduceat(_BYTE_CODE[raw[inside]] * powers[place], at)
    return Words(first, start, end, mix(code), raw)


def grams(code: np.ndarray, size: int) -> np.ndarray:
    """A code for each run of `size` neighbouring codes, by doubling; empty if there are fewer."""
    if size < 1 or len(code) < size:
        return np.zeros(0, np.uint64)
    run, width, out, done = code, 1, None, 0
    while True:
        if size & width:
            if out is None:
                out = run
            else:
                n = len(code) - done - width + 1
                out = out[:n] + run[done : done + n] * np.uint64(pow(_NEXT, done, 2**64))
            done += width
        if done == size:
            return mix(out)
        n = len(run) - width
        run = run[:n] + run[width : width + n] * np.uint64(pow(_NEXT, width, 2**64))
        width *= 2


def whole(words: Words, size: int) -> np.ndarray:
    """For each run that `grams` gives: whether it stays inside one text."""
    n = max(len(words.code) - size + 1, 0)
    return np.arange(n) + size <= np.repeat(words.first[1:], np.diff(words.first))[:n]


def blocks(batches: Iterable[pa.RecordBatch], column: str) -> Iterator[tuple[pa.RecordBatch, pa.Array]]:
    """Slices of the batches of about BLOCK_BYTES of text each, with that text (null: empty)."""
    for batch in batches:
        texts = pc.fill_null(batch.column(column).cast(pa.large_string()), "").cast(pa.large_binary())
        if not len(texts):
            continue
        bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
        at = 0
        while at < len(texts):
            to = max(at + 1, int(np.searchsorted(bounds, bounds[at] + BLOCK_BYTES, "right")) - 1)
            to = min(to, len(texts))
            yield batch.slice(at, to - at), texts.slice(at, to - at)
            at = to
