"""Benchmark items inside long documents, by MinHash containment over size classes.

An item of a few dozen words is a tiny part of a long document, so MinHash over whole documents
would miss it. Items are therefore partitioned by size, and each class looks at the documents
through windows of one and a half times its largest item, at steps of half that item. An item that
stands in a document makes up a third or more of some window; with a fifth of its shingles changed
in place, their similarity is still a quarter. Then one of ``HASHES`` minima agrees all but surely:
it fails for about one such changed item in a million, and for far fewer unchanged ones.

Items of up to ``SHORT_ITEM`` shingles are looked up by each of their shingles, at every place of
the documents, so none is missed. Items of fewer than five words are one shingle of that many words,
and are looked for among the documents' shingles of that size. All pairs found are verified by exact shingle containment.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from diamondlake.llm.staging import free_name
from diamondlake.llm.text import SHINGLE_WORDS, minima, scan_words, shingles, text_slices

HASHES = 48
SHORT_ITEM = 4
LEAST_WORDS = 3
ITEMS_PER_BLOCK = 20_000
_FACTORS = np.random.default_rng(7).integers(1, 1 << 63, HASHES, dtype=np.uint64) * np.uint64(2) \
    + np.uint64(1)


class Lookup(NamedTuple):
    """Values in order, and the item that each belongs to."""

    values: np.ndarray
    members: np.ndarray


class Items(NamedTuple):
    """A block of items: ids, distinct shingles, all those of short items, and minima by class.

    ``tiny`` has the items of fewer than five words by their number of words.
    """

    ids: list[int]
    shingles: list[np.ndarray]
    short: Lookup
    classes: dict[int, list[Lookup]]
    tiny: dict[int, Lookup]


def _lookup(values: np.ndarray, members: np.ndarray) -> Lookup:
    order = np.argsort(values)
    return Lookup(values[order], members[order])


def index_items(rows: list[tuple[int, str | None]], least_words: int = 1) -> Items:
    """Index items of at least ``least_words`` words by size class."""
    ids, sets, short, by_class, by_words = [], [], [], {}, {}
    for item_id, text in rows:
        data = np.frombuffer((text or "").encode(), dtype=np.uint8)
        words = scan_words(data, np.array([0, len(data)]))
        if len(words.hash) < max(1, least_words):
            continue
        own = np.unique(shingles(words)[0])
        if len(words.hash) < SHINGLE_WORDS:
            by_words.setdefault(len(words.hash), []).append(len(ids))
        elif len(own) <= SHORT_ITEM:
            short.append(len(ids))
        else:
            size = 2 * SHORT_ITEM
            while size < len(own):
                size *= 2
            by_class.setdefault(size, []).append(len(ids))
        ids.append(item_id)
        sets.append(own)
    classes = {}
    for size, members in by_class.items():
        lows = np.array([[(sets[i] * f).min() for f in _FACTORS] for i in members])
        classes[size] = [_lookup(column, np.array(members)) for column in lows.T]
    whole = _lookup(np.concatenate([np.zeros(0, dtype=np.uint64), *[sets[i] for i in short]]),
                    np.repeat(np.array(short, dtype=int),
                              np.array([len(sets[i]) for i in short], dtype=int)))
    tiny = {size: _lookup(np.concatenate([sets[i] for i in members]), np.array(members))
            for size, members in by_words.items()}
    return Items(ids, sets, whole, classes, tiny)


def _matches(lookup: Lookup, sought: np.ndarray, rows: np.ndarray) -> Iterator[tuple[int, int]]:
    """(row, item) for each sought value that an item has."""
    left = np.searchsorted(lookup.values, sought)
    right = np.searchsorted(lookup.values, sought, side="right")
    for at in np.flatnonzero(right > left).tolist():
        row = int(rows[at])
        yield from ((row, m) for m in lookup.members[left[at]:right[at]].tolist())


def _candidates(hashes: np.ndarray, first: np.ndarray, items: Items) -> set[tuple[int, int]]:
    """(row, item) pairs that share a short item's shingle, or a minimum of a window and the item."""
    found: set[tuple[int, int]] = set()
    counts = np.diff(first)
    if len(items.short.values):
        found.update(_matches(items.short, hashes, np.repeat(np.arange(len(counts)), counts)))
    if not items.classes or not len(hashes):
        return found
    size = min(items.classes)
    blocks = -(-counts // (size // 2))
    rows = np.repeat(np.arange(len(counts)), blocks)
    step = np.arange(len(rows)) - np.repeat(np.cumsum(blocks) - blocks, blocks)
    lows = [minima(hashes * f, first[rows] + step * (size // 2)) for f in _FACTORS]
    while True:
        if size in items.classes:
            # A window is a block of half the class size and the next two of its row.
            joined = [(k, rows[k:] == rows[:-k]) for k in (1, 2)]
            for low, lookup in zip(lows, items.classes[size]):
                window = low.copy()
                for k, same in joined:
                    np.minimum(window[:-k], low[k:], out=window[:-k], where=same)
                found.update(_matches(lookup, window, rows))
        if size >= max(items.classes):
            return found
        # Two blocks of this class make one of the next.
        heads = np.flatnonzero(step % 2 == 0)
        lows = [np.minimum.reduceat(low, heads) for low in lows]
        rows, step, size = rows[heads], step[heads] // 2, size * 2


def _search(batches: Iterator[pa.RecordBatch], items: Items,
            threshold: float) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row0, data, offsets in text_slices(batch.column(1)):
            words = scan_words(data, offsets)
            hashes, first = shingles(words)
            pairs = sorted(_candidates(hashes, first, items)) if items.ids else []
            docs, hits, shares = [], [], []
            for row, group in groupby(pairs, key=lambda pair: pair[0]):
                own = np.sort(hashes[first[row]:first[row + 1]])
                for _, item in group:
                    sought = items.shingles[item]
                    at = np.minimum(np.searchsorted(own, sought), len(own) - 1)
                    share = float((own[at] == sought).mean())
                    if share >= threshold:
                        docs.append(row0 + row)
                        hits.append(items.ids[item])
                        shares.append(share)
            for size, lookup in items.tiny.items():
                parts, starts = shingles(words, size)
                rows = np.repeat(np.arange(len(starts) - 1), np.diff(starts))
                held = np.isin(parts, lookup.values)
                # Words may repeat many times in a text; each is looked up once.
                rows, parts = np.unique(np.stack([rows[held].astype(np.uint64), parts[held]]), axis=1)
                for row, item in _matches(lookup, parts, rows):
                    docs.append(row0 + row)
                    hits.append(items.ids[item])
                    shares.append(1.0)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(docs, type=pa.int64())),
                 pa.array(hits, type=pa.int64()), pa.array(shares, type=pa.float64())],
                ["doc_id", "item_id", "containment"])


def find_items(docs: DataFrame, benchmark: DataFrame, threshold: float = 0.8,
               least_words: int = 1) -> DataFrame:
    """Pairs (``doc_id``, ``item_id``) where the document holds the item, with ``containment``.

    Containment is the share of the item's distinct five-word shingles that the whole document
    holds; pairs from ``threshold`` on are returned. A shorter item is one shingle. Items with fewer
    than ``least_words`` words or none, null texts and empty tables give no pairs. Repeated rows on
    either side are searched each. Other columns are ignored. The benchmark may have any size: it is
    searched in blocks of about ``ITEMS_PER_BLOCK`` items, each with one pass over the documents.
    """
    items = benchmark.select(F.col("item_id").cast("long"), "text")
    blocks = -(-items.count() // ITEMS_PER_BLOCK)
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    schema = "doc_id long, item_id long, containment double"
    found = docs.sparkSession.createDataFrame([], schema)
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        search = partial(_search, items=index_items([tuple(r) for r in rows], least_words),
                         threshold=threshold)
        found = found.unionByName(texts.mapInArrow(search, schema))
    return found


def remove_contaminated(docs: DataFrame, benchmark: DataFrame, threshold: float = 0.8,
                        least_words: int = LEAST_WORDS) -> DataFrame:
    """``docs`` without the documents that hold a benchmark item. Rows with a null id stay.

    Items under ``least_words`` words, such as a one-word answer, also stand in clean texts and don't
    count.
    """
    its_id = free_name(docs, "found_id")
    found = find_items(docs, benchmark, threshold, least_words) \
        .select(F.col("doc_id").alias(its_id))
    return docs.join(found, F.col("doc_id") == F.col(its_id), "left_anti")
