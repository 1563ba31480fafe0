"""Phrases whose words stand together more often than their parts suggest, mined with a sample.

A phrase can only be frequent if all shorter phrases inside it are. A sample of the word places
proposes the phrases that are frequent at a lowered threshold. One pass over everything then counts
these and their negative border: all other phrases whose two longest parts were proposed. If a
phrase of the border turns out frequent, the sample missed it, and longer phrases may hold it. So
missed phrases are proposed too and a further pass counts what they add, until none is missed.

Proposed phrases are kept as hashes in a bit table. It has an upper size whatever the corpus; where
two phrases share a bit, a few more are counted, and none is lost.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from diamondlake.llm.joined import FOLD_ASCII, JoinedWords, byte_table, join_words, take_ranges
from diamondlake.llm.staging import staged
from diamondlake.llm.text import mix, prefix_hashes, text_slices

MAX_WORDS = 5
MIN_COUNT = 100
KEPT = 2000
NO_LANGUAGE = "und"

BREAKS = byte_table(*b".,;:!?", range(0x0A, 0x0E))
GAPS = BREAKS | byte_table(0x20, 0x09)

# One of so many words is in the sample, with the phrases that begin there.
SAMPLE_SHARE = 8
MAX_TABLE_BITS = 1 << 30
# Bytes of text whose phrases are counted at once, and phrases written out at once. All workers of
# an executor hold so much at the same time.
COUNTED_BYTES = 1 << 19
PART_PHRASES = 1 << 14


class Phrases:
    """The phrases of some rows, by first word and number of words, with the row's language."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, langs: np.ndarray):
        self.words: JoinedWords = join_words(FOLD_ASCII[data], offsets, GAPS)
        piece = np.cumsum(BREAKS[data])[self.words.begin] if len(self.words.begin) else \
            np.zeros(0, dtype=np.int64)
        row = self.words.row
        same = (piece[1:] == piece[:-1]) & (row[1:] == row[:-1])
        ends = np.concatenate((np.flatnonzero(~same) + 1, [len(row)]))
        #: Words from each one to the end of its piece.
        self.left = ends[np.searchsorted(ends, np.arange(len(row)), side="right")] \
            - np.arange(len(row)) if len(row) else np.zeros(0, dtype=np.int64)
        self.seed = langs[row]
        self._hashes = prefix_hashes(self.words.text)

    def hashes(self, first: np.ndarray, size: int) -> np.ndarray:
        start = self.words.start[first]
        return mix(self._hashes(start, self.words.end[first + size - 1] - start)
                   ^ self.seed[first])


def _language_seeds(langs: pa.Array) -> np.ndarray:
    """A hash of each row's language, the same in every task."""
    known = langs.dictionary_encode()
    seeds = [prefix_hashes(np.frombuffer(name.encode(), dtype=np.uint8))(
        np.array([0]), np.array([len(name.encode())]))[0] for name in known.dictionary.to_pylist()]
    # Mixed once more, a language's seed differs from the hash of a word that equals its name.
    return mix(np.array(seeds, dtype=np.uint64))[known.indices.to_numpy(zero_copy_only=False)]


def _sample(batches: Iterator[pa.RecordBatch], share: int) -> Iterator[pa.RecordBatch]:
    """Hashes and counts of all phrases that begin at the sampled words."""
    # A task that runs again draws the same places.
    seen = np.uint64(TaskContext.get().partitionId() << 40)
    for batch in batches:
        langs = _language_seeds(batch.column(0))
        for row0, data, offsets in text_slices(batch.column(1)):
            phrases = Phrases(data, offsets, langs[row0:])
            place = np.arange(len(phrases.left))
            drawn = mix(place.astype(np.uint64) + seen) % np.uint64(share) == 0
            seen += np.uint64(len(place))
            place = place[drawn]
            found = [phrases.hashes(place[phrases.left[place] >= size], size)
                     for size in range(1, MAX_WORDS)]
            values, counts = np.unique(np.concatenate(found), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(values.view(np.int64)), pa.array(counts)],
                                             ["phrase", "n"])


def _is_set(table: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    slot = hashes & np.uint64(64 * len(table) - 1)
    return (table[slot >> np.uint64(6)] >> (slot & np.uint64(63)) & np.uint64(1)).astype(bool)


def counted_places(phrases: Phrases, table: np.ndarray) -> list[np.ndarray]:
    """Where phrases of 2, 3, ... words begin whose shorter parts are all in the table."""
    place, found = np.arange(len(phrases.left)), []
    for size in range(2, MAX_WORDS + 1):
        place = place[_is_set(table, phrases.hashes(place, size - 1))]
        proposed = np.zeros(len(phrases.left) + 1, dtype=bool)
        proposed[place] = True
        place = place[proposed[place + 1] & (phrases.left[place] >= size)]
        found.append(place)
    return found


def _keyed(langs: pa.Array, rows: np.ndarray, phrases: pa.Array, counts: np.ndarray) -> pa.RecordBatch:
    keys = pc.binary_join_element_wise(langs.take(pa.array(rows)), phrases, "\n")
    return pa.RecordBatch.from_arrays([keys, pa.array(counts.astype(np.int64))], ["key", "n"])


def _count(batches: Iterator[pa.RecordBatch], tables: list[Broadcast]) -> Iterator[pa.RecordBatch]:
    """Count the phrases that the last table adds to those counted by the one before it.

    The first pass also counts all words, and the empty phrase once per word. Language and phrase
    share a column with a line end between them, as one short key is shuffled faster than two.
    """
    for batch in batches:
        names = batch.column(0)
        langs = _language_seeds(names)
        for row0, data, offsets in text_slices(batch.column(1), COUNTED_BYTES):
            phrases = Phrases(data, offsets, langs[row0:])
            words = phrases.words
            places = counted_places(phrases, tables[-1].value)
            if len(tables) > 1:
                places = [np.setdiff1d(now, before, assume_unique=True) for now, before in
                          zip(places, counted_places(phrases, tables[-2].value))]
            else:
                places.append(np.arange(len(phrases.left)))
            sizes = [*range(2, MAX_WORDS + 1), 1][:len(places)]
            hashes = np.concatenate([phrases.hashes(*found) for found in zip(places, sizes)])
            _, at, counts = np.unique(hashes, return_index=True, return_counts=True)
            first = np.concatenate(places)[at]
            last = first + np.repeat(sizes, [len(place) for place in places])[at] - 1
            del hashes, places, at
            # The texts of all phrases are far longer than the slice, so a part of them at a time.
            for part in range(0, len(first), PART_PHRASES):
                own = slice(part, part + PART_PHRASES)
                yield _keyed(names, words.row[first[own]] + row0, take_ranges(
                    words.text, words.start[first[own]], words.end[last[own]]), counts[own])
            if len(tables) == 1:
                per_row = np.diff(words.first)
                yield _keyed(names, np.arange(len(per_row)) + row0,
                             pa.array([""] * len(per_row), type=pa.string()), per_row)


def _phrase_hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The hashes of whole phrases, as ``Phrases`` gives them."""
    for batch in batches:
        langs = _language_seeds(batch.column(0))
        for row0, data, offsets in text_slices(batch.column(1)):
            size = np.diff(offsets)
            found = mix(prefix_hashes(data)(offsets[:-1], size) ^ langs[row0:row0 + len(size)])
            yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64))], ["phrase"])


def _bit_table(hashes: DataFrame, size: int) -> np.ndarray:
    """A table of ``size`` bits, a power of two, with the bits of all hashes set.

    Spark sets the bits; at most ``size`` / 64 rows reach the driver.
    """
    slot = F.col("phrase").bitwiseAND(size - 1)
    rows = hashes.groupBy(F.shiftright(slot, 6).alias("at")).agg(
        F.bit_or(F.expr(f"shiftleft(1L, cast((phrase & {size - 1}) & 63 as int))")).alias("bits")) \
        .toArrow()
    table = np.zeros(size // 64, dtype=np.uint64)
    table[rows["at"].to_numpy()] = rows["bits"].to_numpy().view(np.uint64)
    return table


def frequent_phrases(texts: DataFrame, min_count: int = MIN_COUNT,
                     sample_share: int = SAMPLE_SHARE) -> DataFrame:
    """Exact counts of all phrases of up to ``MAX_WORDS`` words found ``min_count`` times or more.

    ``texts`` has ``lang`` and ``text``, without nulls. Returns ``lang``, ``phrase`` and ``n``; the
    empty phrase counts a language's words.
    """
    spark = texts.sparkSession
    expected = min_count / sample_share
    enough = max(1, math.floor(expected - 2.7 * math.sqrt(expected)))
    proposed = staged(texts.mapInArrow(partial(_sample, share=sample_share), "phrase long, n long")
                      .groupBy("phrase").agg(F.sum("n").alias("n")).where(F.col("n") >= enough).select("phrase"),
                      "proposed-phrases")
    size = min(MAX_TABLE_BITS, 1 << max(16, (16 * proposed.count()).bit_length()))
    tables = [spark.sparkContext.broadcast(_bit_table(proposed, size))]
    frequent = None
    while True:
        counted = texts.mapInArrow(partial(_count, tables=tables[-2:]),
                                   "key string, n long") \
            .groupBy("key").agg(F.sum("n").alias("n")) \
            .where((F.col("n") >= min_count) | F.endswith("key", F.lit("\n"))) \
            .select(F.expr("left(key, length(key) - length(substring_index(key, '\\n', -1)) - 1)")
                    .alias("lang"), F.substring_index("key", "\n", -1).alias("phrase"), "n")
        counted = staged(counted, "frequent-phrases")
        frequent = counted if frequent is None else frequent.unionByName(counted)
        shorter = counted.where((F.col("phrase") != "")
                                & (F.size(F.split("phrase", " ")) < MAX_WORDS))
        border = _bit_table(shorter.select("lang", "phrase").mapInArrow(_phrase_hashes,
                                                                        "phrase long"), size)
        table = tables[-1].value | border
        if np.array_equal(table, tables[-1].value):
            return frequent
        tables.append(spark.sparkContext.broadcast(table))


def _parts(phrase: str) -> F.Column:
    """Every way to cut a phrase in two: number of words before the cut, and both parts."""
    words = F.split(phrase, " ")
    return F.transform(F.sequence(F.lit(1), F.size(words) - 1), lambda k: F.struct(
        k.alias("cut"), F.array_join(F.slice(words, F.lit(1), k), " ").alias("head"),
        F.array_join(F.slice(words, k + 1, F.size(words)), " ").alias("tail")))


def mine_collocations(docs: DataFrame, min_count: int = MIN_COUNT, kept: int = KEPT,
                      sample_share: int = SAMPLE_SHARE) -> DataFrame:
    """Each language's best phrases of two to ``MAX_WORDS`` words, by the weakest of their cuts.

    Words are folded to lower case (A-Z only) and separated by blanks and tabs; punctuation
    (``.,;:!?``) and line ends separate pieces, which phrases don't cross. A phrase found ``a`` times
    scores floor(1000 * a * n / (l * r)) for a cut into parts found ``l`` and ``r`` times, among
    ``n`` words of its language; the lowest score counts, then the earliest cut. Phrases found fewer
    than ``min_count`` times, or never outside one longer phrase, are left out. Returns ``lang``,
    ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n`` and ``score``, by score, ``a`` and phrase. A
    null language is ``und``, a null text is empty, repeated rows count again, and other columns are
    ignored. One of ``sample_share`` words is in the sample, which affects the time only.
    """
    texts = docs.select(F.coalesce("lang", F.lit(NO_LANGUAGE)).alias("lang"),
                        F.coalesce("text", F.lit("")).alias("text"))
    counts = frequent_phrases(texts, min_count, sample_share)
    totals = counts.where("phrase = ''").groupBy("lang").agg(F.sum("n").alias("words"))
    found = counts.where("phrase <> ''")
    phrases = found.where(F.instr("phrase", " ") > 0).withColumnRenamed("n", "a")
    # A phrase inside a longer one of the same count is inside one with a single word more, too.
    longer = phrases.where(F.size(F.split("phrase", " ")) > 2).select("lang", "a", F.explode(F.array(
        F.expr("substring_index(phrase, ' ', size(split(phrase, ' ')) - 1)"),
        F.expr("substring_index(phrase, ' ', 1 - size(split(phrase, ' ')))")))
        .alias("phrase")).groupBy("lang", "phrase").agg(F.max("a").alias("inside"))
    free = phrases.join(longer, ["lang", "phrase"], "left") \
        .where("inside is null or inside < a").drop("inside")
    cuts = free.select("lang", "phrase", "a", F.inline(_parts("phrase")))
    scored = cuts.join(found.select("lang", F.col("phrase").alias("head"), F.col("n").alias("l")),
                       ["lang", "head"]) \
        .join(found.select("lang", F.col("phrase").alias("tail"), F.col("n").alias("r")),
              ["lang", "tail"]).join(totals, "lang").withColumn("score", F.expr(
                  "cast(1000 * cast(a as decimal(18)) * cast(words as decimal(16)) as decimal(38))"
                  " div (cast(l as decimal(19)) * cast(r as decimal(18)))"))
    weakest = scored.groupBy("lang", "phrase", "a", F.col("words").alias("n")).agg(
        F.min(F.struct("score", "cut", "l", "r")).alias("cut")) \
        .select("lang", "phrase", "a", "n", "cut.l", "cut.r", "cut.score")
    # The best of each of many parts of a language hold the best of all.
    best = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    part = Window.partitionBy("lang", F.pmod(F.hash("phrase"), F.lit(64))).orderBy(*best)
    return weakest.withColumn("place", F.row_number().over(part)).where(F.col("place") <= kept) \
        .withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*best))
                    .cast("long")).where(F.col("rank") <= kept) \
        .select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
