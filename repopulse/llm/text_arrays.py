"""Words and shingles of whole batches of texts as numpy arrays.

The functions take the bytes of many texts laid end to end and work on all of
them at once. A prefix sum of ``byte * BASE**position`` gives the hash of any
stretch of text from two look-ups, whatever its length.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
SLICE_BYTES = 1 << 19

_IS_WORD = np.zeros(256, bool)
_IS_WORD[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = True


def slices(batch: pa.RecordBatch, column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that each part holds about ``limit`` bytes of text, or one longer text."""
    _, offsets = text_bytes(batch.column(column))
    start = 0
    while start < batch.num_rows:
        stop = int(np.searchsorted(offsets, offsets[start] + limit, side="right")) - 1
        stop = min(max(stop, start + 1), batch.num_rows)
        yield batch.slice(start, stop - start)
        start = stop


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts, end to end, and where each begins; null counts as empty."""
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers (the finalizer of SplitMix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    up, down = np.full(size, BASE, np.uint64), np.full(size, pow(BASE, -1, 1 << 64), np.uint64)
    up[0] = down[0] = 1
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


def hash_stretches(data: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each ``data[start:stop]``."""
    up, down = _powers(max(SLICE_BYTES, 1 << int(len(data)).bit_length()) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * up[: len(data)], out=sums[1:])
    return mix((sums[stops] - sums[starts]) * down[starts])


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and stop of each word, and where each text's words begin in those lists.

    A word is a run of ASCII letters and digits and of non-ASCII characters.
    """
    inside = np.zeros(len(data) + 1, bool)
    inside[:-1] = _IS_WORD[data]
    before = np.zeros(len(data) + 1, bool)
    before[1:] = inside[:-1]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True  # a word never runs from one text into the next
    starts = np.flatnonzero(inside & (~before | edge))
    stops = np.flatnonzero(before & (~inside | edge))
    return starts, stops, np.searchsorted(starts, offsets)


def combine(hashes: np.ndarray, width: int) -> np.ndarray:
    """The hash of every run of ``width`` neighbouring hashes."""
    if len(hashes) < width:
        return np.zeros(0, np.uint64)
    out = np.zeros(len(hashes) - width + 1, np.uint64)
    for j in range(width):
        out = out * np.uint64(BASE) + hashes[j : len(hashes) - width + 1 + j]
    return mix(out)


def shingles(hashes: np.ndarray, bounds: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """All shingles of ``width`` words in text order, and each text's bounds in them.

    A text of fewer words has one shingle made of all its words; one without
    words has none.
    """
    counts = np.diff(bounds)
    runs = combine(hashes, width)
    inside = np.zeros(len(hashes), bool)
    long = np.flatnonzero(counts >= width)
    edge = np.zeros(len(hashes) + 1, np.int64)
    np.add.at(edge, bounds[:-1][long], 1)
    np.add.at(edge, bounds[1:][long] - width + 1, -1)
    inside[:] = np.cumsum(edge[:-1]) > 0
    out = np.zeros(len(hashes), np.uint64)
    out[: len(runs)] = runs
    for i in np.flatnonzero((counts > 0) & (counts < width)):
        start = bounds[i]
        out[start] = combine(hashes[start : bounds[i + 1]], int(counts[i]))[0]
        inside[start] = True
    return out[inside], np.concatenate([[0], np.cumsum(inside)])[bounds]


def distinct(values: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each text's distinct values in order, how often each occurs, and the new bounds."""
    values = values.copy()
    for start, stop in zip(bounds[:-1], bounds[1:], strict=True):
        values[start:stop].sort()
    new = np.ones(len(values), bool)
    new[1:] = values[1:] != values[:-1]
    new[bounds[:-1][bounds[:-1] < len(values)]] = True
    at = np.flatnonzero(new)
    return values[at], np.diff(np.append(at, len(values))), np.searchsorted(at, bounds)


def lists(values: np.ndarray, bounds: np.ndarray) -> pa.ListArray:
    """One list per text."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(values))
