"""Words and word shingles of whole Arrow text columns as 64-bit hashes, computed with numpy.

A word is a maximal run of digits, ASCII letters (folded to lower case) and non-ASCII bytes, so
``[^\\x00-\\x2F\\x3A-\\x60\\x7B-\\x7F]+`` after folding A-Z. Nothing is cut: a row of any length
is scanned whole. Working memory is about 60 bytes per byte of the slice being scanned, and a
slice is ``SLICE_BYTES`` long or one longer row.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20
SHINGLE_WORDS = 5

_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[65:91] += 32
_IN_WORD = np.zeros(256, dtype=bool)
for _low, _high in ((48, 58), (65, 91), (97, 123), (128, 256)):
    _IN_WORD[_low:_high] = True

# An odd base has an inverse modulo 2**64, so a word's hash is a difference of prefix sums.
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_powers: dict[int, np.ndarray] = {}


def _power_table(base: int, n: int) -> np.ndarray:
    table = _powers.get(base)
    if table is None or len(table) < n:
        steps = np.full(max(n, SLICE_BYTES), base, dtype=np.uint64)
        steps[0] = 1
        table = np.multiply.accumulate(steps)
        if n <= 4 * SLICE_BYTES:
            _powers[base] = table
    return table[:n]


def mix(h: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that their order is random (the murmur3 finaliser)."""
    h = h ^ (h >> np.uint64(33))
    h *= np.uint64(0xFF51AFD7ED558CCD)
    h ^= h >> np.uint64(33)
    h *= np.uint64(0xC4CEB9FE1A85EC53)
    h ^= h >> np.uint64(33)
    return h


def prefix_hashes(data: np.ndarray) -> Callable[..., np.ndarray]:
    """A function of (starts, lengths) that hashes these ranges of ``data``."""
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * _power_table(_BASE, len(data)),
              out=sums[1:])
    inverse = _power_table(_INVERSE, len(data))
    return lambda starts, lengths: mix((sums[starts + lengths] - sums[starts]) * inverse[starts])


class Words(NamedTuple):
    """Words of some rows: per word its row, byte range and hash; per row its first word."""

    row: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    first: np.ndarray


def text_slices(column: pa.Array, size: int = SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, bytes, row offsets into them) for runs of rows of about ``size`` bytes.

    Null texts count as empty.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.fill_null("")
    wide = pa.types.is_large_string(column.type)
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, dtype=np.int64 if wide else np.int32)
    at = at[column.offset:column.offset + len(column) + 1].astype(np.int64) if len(column) else \
        np.zeros(1, dtype=np.int64)
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else \
        np.zeros(0, dtype=np.uint8)
    row = 0
    while row < len(column):
        stop = int(np.searchsorted(at, at[row] + size, side="right")) - 1
        stop = min(max(stop, row + 1), len(column))
        yield row, raw[at[row]:at[stop]], at[row:stop + 1] - at[row]
        row = stop


def scan_words(data: np.ndarray, offsets: np.ndarray) -> Words:
    """All words of the rows that ``offsets`` cuts out of ``data``."""
    n = len(data)
    inside = _IN_WORD[data]
    before = np.zeros(n, dtype=bool)
    before[1:] = inside[:-1]
    before[offsets[:-1][offsets[:-1] < n]] = False
    after = np.zeros(n, dtype=bool)
    after[:-1] = inside[1:]
    after[offsets[1:][offsets[1:] > 0] - 1] = False
    start = np.flatnonzero(inside & ~before)
    end = np.flatnonzero(inside & ~after) + 1
    hashes = prefix_hashes(_FOLD[data])(start, end - start)
    first = np.searchsorted(start, offsets)
    row = np.repeat(np.arange(len(offsets) - 1), np.diff(first))
    return Words(row, start, end, hashes, first)


def hash_words(text: str) -> np.ndarray:
    """Hashes of the words of one short text, equal to those of ``scan_words``."""
    data = np.frombuffer(text.encode(), dtype=np.uint8)
    return scan_words(data, np.array([0, len(data)])).hash


def shingles(words: Words, size: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words within a row, and each row's first shingle.

    A row of fewer words, but at least one, has one shingle: all its words.
    """
    n = len(words.hash)
    total = np.zeros(n, dtype=np.uint64)
    whole = np.ones(n, dtype=bool)
    for k in range(size):
        factor = np.uint64((2 * k + 3) * 0xD6E8FEB86659FD93 % (1 << 64) | 1)
        reach = max(0, n - k)
        same = words.row[k:] == words.row[:reach]
        total[:reach] += np.where(same, words.hash[k:] * factor, np.uint64(0))
        whole[:reach] &= same
        whole[reach:] = False
    lead = np.zeros(n, dtype=bool)
    lead[words.first[:-1][np.diff(words.first) > 0]] = True
    keep = whole | lead
    first = np.concatenate(([0], np.cumsum(keep)))[words.first]
    return mix(total[keep]), first


def minima(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Smallest value per segment of ``values``; all segments must be non-empty."""
    return np.minimum.reduceat(values, first)
