"""Words of whole Arrow text columns, joined by single spaces into one buffer, with numpy.

A phrase is then one stretch of the buffer, however its words were spaced in the text. Nothing is
cut: a row of any length is scanned whole.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

FOLD_ASCII = np.arange(256, dtype=np.uint8)
FOLD_ASCII[65:91] += 32


class JoinedWords(NamedTuple):
    """Per word its row, its byte range in ``text`` and where it began; per row its first word."""

    text: np.ndarray
    row: np.ndarray
    start: np.ndarray
    end: np.ndarray
    begin: np.ndarray
    first: np.ndarray


def byte_table(*values: int | range) -> np.ndarray:
    """Which of the 256 bytes are among ``values``."""
    table = np.zeros(256, dtype=bool)
    for value in values:
        table[list(value) if isinstance(value, range) else value] = True
    return table


def join_words(data: np.ndarray, offsets: np.ndarray, gap: np.ndarray) -> JoinedWords:
    """All maximal runs of bytes outside ``gap`` of the rows that ``offsets`` cuts out of ``data``."""
    n = len(data)
    inside = ~gap[data]
    opens = inside.copy()
    opens[1:] &= ~inside[:-1]
    edges = offsets[:-1][offsets[:-1] < n]
    opens[edges] = inside[edges]
    begin = np.flatnonzero(opens)
    word = np.cumsum(opens)[inside] - 1
    length = np.bincount(word, minlength=len(begin))
    end = np.cumsum(length + 1) - 1
    text = np.full(n - int(np.count_nonzero(~inside)) + len(begin), 32, dtype=np.uint8)
    text[np.arange(len(word)) + word] = data[inside]
    first = np.searchsorted(begin, offsets)
    row = np.repeat(np.arange(len(offsets) - 1), np.diff(first))
    return JoinedWords(text, row, end - length, end, begin, first)


def take_ranges(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> pa.Array:
    """The UTF-8 texts that stand in these ranges of ``data``."""
    length = end - start
    offsets = np.concatenate(([0], np.cumsum(length)))
    at = np.arange(offsets[-1]) + np.repeat(start - offsets[:-1], length)
    return pa.LargeStringArray.from_buffers(len(start), pa.py_buffer(offsets.astype(np.int64)),
                                            pa.py_buffer(data[at])).cast(pa.string())
