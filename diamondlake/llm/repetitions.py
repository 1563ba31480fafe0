"""Periodic runs in the words of a text: stretches that repeat one phrase at least four times.

A branching square is a phrase standing twice in a row with a different word after it than the
phrase begins with. Every run ends in exactly one such square of its period. The squares come from
an enhanced suffix array: suffixes that share exactly their first ``d`` words are in one interval of
the array, of depth ``d``. For each interval the suffixes of its smaller part are taken, and the
inverse array shows whether the suffix ``d`` words before or behind is in the other part. Moved to
the left as far as the words allow, squares become runs.

Each word of a run stands in it once per repetition. Texts are therefore first cut at all words that
are too rare to be in a run, and only what is left goes into the suffix array.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from diamondlake.llm.joined import JoinedWords, byte_table, join_words, take_ranges
from diamondlake.llm.text import mix, prefix_hashes, text_slices

MIN_REPEATS = 4
MIN_WORDS = 6
WHITE_SPACE = byte_table(0x20, range(0x09, 0x0E))


class SuffixArray:
    """Sorted suffixes of a sequence of numbers, with the lengths of their common prefixes.

    ``names[k]`` numbers the stretches of 2**k places by their content, so any two stretches can be
    compared at once.
    """

    def __init__(self, values: np.ndarray):
        n = len(values)
        names = np.zeros(n + 1, dtype=np.int64)
        names[:n] = np.unique(values, return_inverse=True)[1] + 1
        self.names, size = [names], 1
        while names.max() < n:
            behind = names[np.minimum(np.arange(n) + size, n)]
            names = np.zeros(n + 1, dtype=np.int64)
            names[:n] = np.unique(self.names[-1][:n] * (n + 1) + behind, return_inverse=True)[1] + 1
            self.names.append(names)
            size *= 2
        self.n, self.rank = n, names[:n] - 1
        self.order = np.empty(n, dtype=np.int64)
        self.order[self.rank] = np.arange(n)
        self.common = self.shared_after(self.order[:-1], self.order[1:])

    def shared_after(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many places from ``a`` and ``b`` on are equal; ``a`` and ``b`` differ."""
        a, b, found = a.copy(), b.copy(), np.zeros(len(a), dtype=np.int64)
        for k in reversed(range(len(self.names))):
            equal = (self.names[k][a] == self.names[k][b]) << k
            a, b, found = a + equal, b + equal, found + equal
        return found

    def shared_before(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many places right before ``a`` and ``b`` are equal; ``a`` is smaller than ``b``."""
        a, b, found = a.copy(), b.copy(), np.zeros(len(a), dtype=np.int64)
        for k in reversed(range(len(self.names))):
            fits = a >= 1 << k
            at = np.where(fits, a - (1 << k), 0)
            equal = (fits & (self.names[k][at] == self.names[k][b - a + at])) << k
            a, b, found = a - equal, b - equal, found + equal
        return found


def interval_parts(common: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Per border between neighbouring suffixes, where the parts that it divides begin and end.

    The left part begins behind the last border with as short a common prefix, the right one ends
    at the next border with a shorter one.
    """
    depths = common.tolist()
    left, right, open_borders = [0] * len(depths), [len(depths)] * len(depths), []
    for border, depth in enumerate(depths):
        while open_borders and depths[open_borders[-1]] > depth:
            right[open_borders.pop()] = border
        left[border] = open_borders[-1] + 1 if open_borders else 0
        open_borders.append(border)
    return np.array(left, dtype=np.int64), np.array(right, dtype=np.int64)


def branching_squares(suffixes: SuffixArray) -> tuple[np.ndarray, np.ndarray]:
    """Start and period of all branching squares."""
    left, right = interval_parts(suffixes.common)
    border = np.flatnonzero(suffixes.common > 0)
    low, high = left[border], right[border]
    left_smaller = border + 1 - low <= high - border
    begin = np.where(left_smaller, low, border + 1)
    size = np.where(left_smaller, border + 1 - low, high - border)
    other_low = np.where(left_smaller, border + 1, low)
    other_high = np.where(left_smaller, high, border)
    owner = np.repeat(np.arange(len(border)), size)
    ends = np.cumsum(size)
    place = suffixes.order[np.arange(len(owner)) + np.repeat(begin - (ends - size), size)]
    depth = suffixes.common[border][owner]
    starts, periods = [], []
    for start, partner in ((place, place + depth), (place - depth, place - depth)):
        exists = (partner >= 0) & (partner < suffixes.n)
        rank = suffixes.rank[np.where(exists, partner, 0)]
        found = exists & (rank >= other_low[owner]) & (rank <= other_high[owner])
        starts.append(start[found])
        periods.append(depth[found])
    return np.concatenate(starts), np.concatenate(periods)


def sequence_runs(values: np.ndarray, min_repeats: int = MIN_REPEATS,
                  min_words: int = MIN_WORDS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, length and smallest period of all long enough runs, by start and period."""
    if len(values) < 2:
        return (np.zeros(0, dtype=np.int64),) * 3
    suffixes = SuffixArray(values)
    square, period = branching_squares(suffixes)
    start = square - suffixes.shared_before(square, square + period)
    length = square + 2 * period - start
    # A run repeats with all multiples of its period, too, over the same words.
    order = np.lexsort((period, length, start))
    start, length, period = start[order], length[order], period[order]
    new = np.ones(len(start), dtype=bool)
    new[1:] = (start[1:] != start[:-1]) | (length[1:] != length[:-1])
    new &= length >= np.maximum(min_words, min_repeats * period)
    start, length, period = start[new], length[new], period[new]
    order = np.lexsort((period, start))
    return start[order], length[order], period[order]


def frequent_stretches(row: np.ndarray, word: np.ndarray, min_repeats: int,
                       min_words: int) -> tuple[np.ndarray, np.ndarray]:
    """The words that can be in a run, and names of them that differ between stretches.

    A word stays while it stands ``min_repeats`` times in its stretch of at least ``min_words``
    neighbouring words that stay.
    """
    place, group = np.arange(len(word)), row
    while True:
        name, uses = np.unique(mix(word[place] ^ mix(group.astype(np.uint64))),
                               return_inverse=True, return_counts=True)[1:]
        stays = uses[name] >= min_repeats
        breaks = np.ones(len(place), dtype=bool)
        breaks[1:] = (np.diff(place) > 1) | (np.diff(group) != 0) | ~stays[:-1]
        stretch = np.cumsum(breaks | ~stays) - 1
        stays &= np.bincount(stretch, weights=stays)[stretch] >= min_words if len(place) else stays
        if stays.all():
            return place, name
        place, group = place[stays], stretch[stays]


def _cut_out(words: JoinedWords, start: np.ndarray, length: np.ndarray,
             period: np.ndarray) -> pa.Array:
    """Each row's words without the repetitions in its runs, joined by single spaces."""
    steps = np.zeros(len(words.row) + 1, dtype=np.int64)
    np.add.at(steps, start + period, 1)
    np.add.at(steps, start + length, -1)
    stays = np.cumsum(steps[:-1]) == 0
    size = words.end - words.start + 1
    text = words.text[np.repeat(stays, size)]
    ends = np.concatenate(([0], np.cumsum(np.where(stays, size, 0))))[words.first]
    # The last word of a row keeps no space behind it.
    return take_ranges(text, ends[:-1], np.maximum(ends[1:] - 1, ends[:-1]))


_RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def _find(batches: Iterator[pa.RecordBatch], min_repeats: int,
          min_words: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row0, data, offsets in text_slices(batch.column(1)):
            words = join_words(data, offsets, WHITE_SPACE)
            names = prefix_hashes(words.text)(words.start, words.end - words.start)
            place, name = frequent_stretches(words.row, names, min_repeats, min_words)
            start, length, period = sequence_runs(name, min_repeats, min_words)
            start = place[start]
            n_rows = len(offsets) - 1
            row = words.row[start]
            ends = np.searchsorted(row, np.arange(n_rows + 1)).astype(np.int32)
            runs = pa.StructArray.from_arrays(
                [pa.array(start - words.first[row]), pa.array(length), pa.array(period)],
                fields=list(_RUN))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(row0, n_rows),
                 pa.ListArray.from_arrays(pa.array(ends), runs),
                 _cut_out(words, start, length, period)], ["doc_id", "runs", "collapsed"])


def periodic_runs(docs: DataFrame, min_repeats: int = MIN_REPEATS,
                  min_words: int = MIN_WORDS) -> DataFrame:
    """The periodic runs of each row's words, and its text with each repeated phrase left once.

    Words are what white space (blank, tab to carriage return) separates. A run is a stretch of
    words in which each equals the one ``period`` before it, for the smallest such period, and which
    no neighbouring word extends; it holds at least ``min_repeats`` periods and ``min_words`` words.
    Returns ``doc_id``, ``runs`` (array of start, length and period in words, by start and period)
    and ``collapsed``, the words joined by single spaces, without those that any run holds after its
    first period. A null text is empty. Rows stand for themselves, also repeated ones or without an
    id. Other columns are ignored. Whole texts are scanned, one slice of rows at a time.
    """
    return docs.select("doc_id", F.col("text").cast("string").alias("text")).mapInArrow(
        partial(_find, min_repeats=min_repeats, min_words=min_words),
        f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, "
        "runs array<struct<start:bigint,length:bigint,period:bigint>>, collapsed string")


def digest_runs(docs: DataFrame) -> DataFrame:
    """Per row the number of its runs, the run that repeats most, and checksums of all results.

    That run has the greatest ratio of length to period, then the smallest start and period; its
    columns are null without any run. ``runs_sha256`` covers a line ``start,length,period`` per run,
    ``collapsed_sha256`` the collapsed text.
    """
    most = F.aggregate(
        F.slice("runs", 2, F.greatest(F.size("runs"), F.lit(1))), F.get("runs", F.lit(0)),
        lambda best, run: F.when(run["length"] * best["period"] > best["length"] * run["period"],
                                 run).otherwise(best))
    lines = F.transform("runs", lambda run: F.concat_ws(",", run["start"], run["length"],
                                                        run["period"]))
    return periodic_runs(docs).withColumn("most", most).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "most.start", "most.length",
        "most.period",
        F.floor(F.try_divide(1000 * F.col("most.length"), F.col("most.period")))
        .alias("exponent_milli"),
        F.sha2(F.concat_ws("", F.transform(lines, lambda line: F.concat(line, F.lit("\n")))), 256)
        .alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
