"""Text columns as flat numpy bytes, in slices of bounded size."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache
from hashlib import blake2b

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WHITE_SPACE = np.zeros(256, dtype=bool)
WHITE_SPACE[[0x20, *range(0x09, 0x0E)]] = True

# Everything but letters, digits and bytes of characters beyond ASCII.
NOT_ALPHANUMERIC = np.array([b < 0x80 and not chr(b).isalnum() for b in range(256)])

LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32

# Text bytes worked on at once.  Intermediate arrays hold up to eight bytes for
# each, so this bounds a task's memory whatever the length of a batch.
SLICE_BYTES = 2 << 20


def slices(
    batches: Iterable[pa.RecordBatch], column: str = "text", limit: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Cut batches so that ``column`` holds about ``limit`` bytes in each; one text is never cut."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False)
        part = np.cumsum(sizes, dtype=np.int64) // limit
        cuts = [0, *(np.flatnonzero(part[1:] != part[:-1]) + 1), batch.num_rows]
        for a, b in zip(cuts, cuts[1:]):
            yield batch.slice(a, b - a)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts end to end, and where each text starts (plus the end); null is empty."""
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    raw = column.buffers()[2]
    data = np.frombuffer(raw, dtype=np.uint8) if raw is not None else np.empty(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def gather(values: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """``values[s:s+n]`` of every start and length, end to end."""
    ends = np.cumsum(lengths)
    shift = np.repeat(starts - (ends - lengths), lengths)
    return values[shift + np.arange(len(shift))]


def sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum of ``values`` between successive ``bounds``; empty ranges give zero."""
    return np.diff(np.concatenate(([0], np.cumsum(values, dtype=np.int64)))[bounds])


def binary_column(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """A binary column of the byte ranges between successive ``offsets``."""
    return pa.LargeBinaryArray.from_buffers(
        pa.large_binary(),
        len(offsets) - 1,
        [None, pa.py_buffer(np.ascontiguousarray(offsets, dtype=np.int64)), pa.py_buffer(np.ascontiguousarray(data))],
    ).cast(pa.binary())


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 bits (one-to-one)."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(32))


BYTE_CODES = mixed(np.arange(1, 257, dtype=np.uint64))
_BASE = 0x5851F42D4C957F2D


@lru_cache(maxsize=2)
def _powers(base: int, n: int) -> np.ndarray:
    return np.cumprod(np.full(n, base, dtype=np.uint64))


def range_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each byte range, the same wherever the range stands."""
    size = 1 << max(10, int(len(data)).bit_length())
    summed = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(BYTE_CODES[data] * _powers(_BASE, size)[: len(data)], out=summed[1:])
    inverse = _powers(pow(_BASE, -1, 1 << 64), size)
    return mixed((summed[ends] - summed[starts]) * inverse[starts])


def words(
    data: np.ndarray, offsets: np.ndarray, between: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word, and the first word of each text (plus the number of words).

    ``between`` says for each of the 256 byte values whether it separates words.
    """
    space = np.ones(len(data) + 1, dtype=bool)
    space[:-1] = between[data]
    first = ~space[:-1]
    first[1:] &= space[:-2]
    last = ~space[:-1] & space[1:]
    inside = offsets[(offsets > 0) & (offsets < len(data))]  # a text's end also ends its last word
    first[inside] = ~space[inside]
    last[inside - 1] = ~space[inside - 1]
    starts = np.flatnonzero(first)
    return starts, np.flatnonzero(last) + 1, np.searchsorted(starts, offsets)


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word; words are in order and don't overlap.

    Works on a block of the text at a time, so memory doesn't grow with its length.
    """
    out = np.empty(len(starts), dtype=np.uint64)
    long = ends - starts > 1 << 16
    for i in np.flatnonzero(long):
        out[i] = int.from_bytes(blake2b(data[starts[i] : ends[i]], digest_size=8).digest(), "little")
    others = np.flatnonzero(~long)
    starts, ends = starts[others], ends[others]
    cuts = np.searchsorted(starts, np.arange(0, len(data) + SLICE_BYTES, SLICE_BYTES))
    for a, b in zip(cuts, cuts[1:]):
        if a < b:
            at = starts[a]
            out[others[a:b]] = range_hashes(data[at : ends[b - 1]], starts[a:b] - at, ends[a:b] - at)
    return out


def counted(marked: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """How many places are ``marked`` between successive ``offsets``."""
    out = np.zeros(len(offsets) - 1, dtype=np.int64)
    filled = offsets[1:] > offsets[:-1]
    if filled.any():
        out[filled] = np.add.reduceat(marked, offsets[:-1][filled], dtype=np.int64)
    return out


def distinct(text: np.ndarray, hashes: np.ndarray, n: int) -> np.ndarray:
    """Number of distinct ``hashes`` in each of ``n`` texts; ``text`` says which one each belongs to."""
    _, first = np.unique(mixed(hashes + text.astype(np.uint64) * np.uint64(_BASE)), return_index=True)
    return np.bincount(text[first], minlength=n)
