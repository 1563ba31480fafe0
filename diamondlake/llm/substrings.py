"""Removal of every byte inside a long string that stands anywhere else in the corpus.

A string of ``LENGTH`` bytes is represented by the smallest hash among its ``GRAM``-byte parts,
which depends on its content alone. Neighbouring strings share their gram's place, so a text becomes
short runs of strings instead of one row per byte. Only runs whose gram stands elsewhere can hold a
repeated string:

1. runs with equal content are repeated as a whole, and counting shows them;
2. runs with equal grams but different content are compared window by window. Each string holds one
   of the windows of ``LENGTH - STEP`` bytes that begin a multiple of ``STEP`` before its gram. Of
   runs that share a window, only the few bytes around it can differ. A suffix array over these
   brings equal strings together.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from diamondlake.llm.staging import staged, staged_meanwhile
from diamondlake.llm.suffixes import suffix_array
from diamondlake.llm.text import mix, prefix_hashes, text_slices

LENGTH = 200
GRAM = 40
STEP = 20
# Different surroundings of one window that a suffix array takes. More are first told apart by the
# bytes next to the window.
CROWD = 500
ARRAY_BYTES = 1 << 18
WINDOWS = (LENGTH - GRAM) // STEP
_GRAMS = LENGTH - GRAM + 1
# UTF-8 has no bytes 254 and 255. The first stands for a window. Adding one to all bytes turns the
# second into the smallest, to end each text.
_SHIFT = bytes((b + 1) % 256 for b in range(256))


def cut_runs(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """(row, start in row, number of strings, gram, content hash) of all runs.

    A run's strings share the place of their smallest gram, so there are at most ``_GRAMS`` of them
    however often a text repeats itself.
    """
    n = len(data) - LENGTH + 1
    if n <= 0:
        return (np.zeros(0, dtype=np.int64),) * 3 + (np.zeros(0, dtype=np.uint64),) * 2
    hashes = prefix_hashes(data)
    grams = hashes(np.arange(len(data) - GRAM + 1), GRAM)
    low, width = grams, 1
    while 2 * width <= _GRAMS:
        low = np.minimum(low[:-width], low[width:])
        width *= 2
    low = np.minimum(low[:n], low[_GRAMS - width:_GRAMS - width + n])
    row = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    inside = row[:n] == row[LENGTH - 1:]
    new = np.ones(n, dtype=bool)
    # The place also changes where a string began with its smallest gram, which may come again.
    new[1:] = (low[1:] != low[:-1]) | (grams[:n - 1] == low[:-1]) | (row[1:n] != row[:n - 1])
    starts = np.flatnonzero(new & inside)
    runs = np.cumsum(new & inside) - 1
    counts = np.bincount(runs[inside], minlength=len(starts))
    return (row[starts], starts - offsets[row[starts]], counts, low[starts],
            hashes(starts, counts + LENGTH - 1))


_RUNS = "doc_id long, text_key long, start long, strings long, gram long, content long"


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row0, data, offsets in text_slices(batch.column(2)):
            row, start, strings, gram, content = cut_runs(data, offsets)
            take = pa.array(row + row0)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(take), batch.column(1).take(take), pa.array(start),
                 pa.array(strings), pa.array(gram.view(np.int64)),
                 pa.array(content.view(np.int64))],
                ["doc_id", "text_key", "start", "strings", "gram", "content"])


_SURROUNDINGS = ("window long, doc_id long, text_key long, place long, low int, high int,"
                 " whole boolean, bytes binary")


def _surroundings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The windows of the runs listed with each text, and the bytes around them.

    ``place`` is where the window begins in the text. The run's strings that count for it begin
    ``low`` to ``high`` bytes before, and ``bytes`` is what they hold besides the window.
    """
    for batch in batches:
        listed = batch.column(3)
        runs = listed.flatten()
        text = pc.list_parent_indices(listed).to_numpy()
        start, strings, gram = (pc.struct_field(runs, name).to_numpy()
                                for name in ("start", "strings", "gram"))
        whole = pc.struct_field(runs, "whole")
        for row0, data, offsets in text_slices(batch.column(2)):
            own = np.arange(*np.searchsorted(text, (row0, row0 + len(offsets) - 1)))
            if not len(own):
                continue
            hashes = prefix_hashes(data)
            grams = hashes(np.arange(len(data) - GRAM + 1), GRAM).view(np.int64)
            begin = offsets[text[own] - row0]
            first = begin + start[own]
            at = first.copy()
            ahead = np.arange(len(own))
            while len(ahead := ahead[grams[at[ahead]] != gram[own[ahead]]]):
                at[ahead] += 1
            for k in range(WINDOWS):
                edge = at - k * STEP
                # Each string counts for one window; those farthest from the gram for the last.
                high = np.minimum(edge - first, STEP - (k < WINDOWS - 1))
                low = np.maximum(edge - first - strings[own] + 1, 0)
                run = np.flatnonzero(low <= high)
                edge, low, high = edge[run], low[run], high[run]
                sides = np.stack((edge - high, edge + LENGTH - STEP), axis=1).ravel()
                sizes = np.stack((high, STEP - low), axis=1).ravel()
                ends = np.concatenate(([0], np.cumsum(sizes)))
                around = data[np.arange(ends[-1]) + np.repeat(sides - ends[:-1], sizes)]
                take = pa.array(text[own[run]])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(hashes(edge, LENGTH - STEP).view(np.int64)),
                     batch.column(0).take(take), batch.column(1).take(take),
                     pa.array(edge - begin[run]), pa.array(low.astype(np.int32)),
                     pa.array(high.astype(np.int32)), whole.take(pa.array(own[run])),
                     pa.BinaryArray.from_buffers(pa.binary(), len(run), [
                         None, pa.py_buffer(ends[::2].astype(np.int32)), pa.py_buffer(around)])],
                    ["window", "doc_id", "text_key", "place", "low", "high", "whole", "bytes"])


def _by_suffixes(data: bytes, window: np.ndarray, edge: np.ndarray, low: np.ndarray,
                 high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``repeated_span`` of a few rows, sorted by window, with one suffix array."""
    number = np.cumsum(np.concatenate(([0], window[1:] != window[:-1]))).tolist()
    joined = b"".join(
        b"%b\xfe%c%c%b\xff" % (data[at - before:at], n // 250, n % 250, data[at:at + STEP - after])
        for n, at, after, before in zip(number, edge.tolist(), low.tolist(), high.tolist())
    ).translate(_SHIFT)
    begins = np.concatenate(([0], np.cumsum(high - low + STEP + 4)))
    counts = np.zeros(len(joined) + 1, dtype=np.int64)
    counts[begins[:-1]] += 1
    counts[begins[:-1] + high - low + 1] -= 1
    order = np.array(suffix_array(joined))
    order = order[np.cumsum(counts)[order] > 0]
    strings = prefix_hashes(np.frombuffer(joined, dtype=np.uint8))(order, STEP + 3)
    equal = strings[1:] == strings[:-1]
    found = np.concatenate((order[1:][equal], order[:-1][equal]))
    row = np.searchsorted(begins, found, side="right") - 1
    before = high[row] - (found - begins[row])
    least, most = np.full(len(edge), STEP + 1), np.full(len(edge), -1)
    np.minimum.at(least, row, before)
    np.maximum.at(most, row, before)
    return least, most


def repeated_span(data: np.ndarray, window: np.ndarray, edge: np.ndarray, low: np.ndarray,
                  high: np.ndarray, span: tuple[int, int] = (0, STEP)) -> tuple[np.ndarray, np.ndarray]:
    """Per row, the least and most bytes before its window with which a repeated string begins.

    The window itself is left out of ``data``, at ``edge``. A row's strings begin ``low`` to ``high``
    bytes before it, within ``span``. The least is above the most if no string is repeated.
    """
    hashes = prefix_hashes(data)
    _, one, kind, uses = np.unique(
        mix(hashes(edge - high, high - low + STEP) ^ (mix(window) + high.astype(np.uint64))),
        return_index=True, return_inverse=True, return_counts=True)
    window, edge, low, high = window[one], edge[one], low[one], high[one]
    least, most = np.where(uses > 1, low, STEP + 1), np.where(uses > 1, high, -1)

    def add(rows: np.ndarray, found: tuple[np.ndarray, np.ndarray]) -> None:
        least[rows] = np.minimum(least[rows], found[0])
        most[rows] = np.maximum(most[rows], found[1])

    _, group, kinds = np.unique(window, return_inverse=True, return_counts=True)
    few = np.flatnonzero((kinds[group] > 1) & (kinds[group] <= CROWD))
    few = few[np.argsort(group[few], kind="stable")]
    block = np.cumsum((high - low + STEP + 4)[few]) // ARRAY_BYTES
    # A window's rows stay together, in the block of its first one.
    block = block[np.searchsorted(group[few], group[few])]
    raw = data.tobytes()
    for rows in np.split(few, np.flatnonzero(np.diff(block)) + 1) if len(few) else []:
        add(rows, _by_suffixes(raw, window[rows], edge[rows], low[rows], high[rows]))

    crowd = np.flatnonzero(kinds[group] > CROWD)
    if len(crowd) and span[0] < span[1]:
        # Strings that begin early share the bytes before the window, the others those behind it.
        middle = (span[0] + span[1] + 1) // 2
        early, late = crowd[high[crowd] >= middle], crowd[low[crowd] < middle]
        add(early, repeated_span(
            data, mix(window[early] ^ hashes(edge[early] - middle, middle)), edge[early],
            np.maximum(low[early], middle), high[early], (middle, span[1])))
        add(late, repeated_span(
            data, mix(window[late] ^ hashes(edge[late], STEP + 1 - middle)), edge[late],
            low[late], np.minimum(high[late], middle - 1), (span[0], middle - 1)))
    return least[kind], most[kind]


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes to cut out of each text; a partition holds its windows in order."""
    def close(held: list[pa.RecordBatch]) -> pa.RecordBatch:
        rows = pa.Table.from_batches(held).combine_chunks()
        window = rows["window"].to_numpy()
        shared = np.zeros(len(window), dtype=bool)
        shared[1:] = window[1:] == window[:-1]
        shared[:-1] |= shared[1:]
        rows = rows.filter(pa.array(shared)).combine_chunks()
        place, low, high = (rows[name].to_numpy().astype(np.int64) for name in ("place", "low", "high"))
        data = np.frombuffer(b"".join(rows["bytes"].to_pylist()), dtype=np.uint8)
        edge = np.cumsum(high - low + STEP) - (STEP - low)
        least, most = repeated_span(data, window[shared].view(np.uint64), edge, low, high)
        # All these strings hold the window, so together they cover one stretch.
        cut = np.flatnonzero((least <= most) & ~rows["whole"].to_numpy())
        rows = rows.take(pa.array(cut))
        return pa.RecordBatch.from_arrays(
            [rows["doc_id"].combine_chunks(), rows["text_key"].combine_chunks(),
             pa.array((place - most)[cut]), pa.array((place - least)[cut] + LENGTH)],
            ["doc_id", "text_key", "begin", "end"])

    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        window = batch.column(0).to_numpy()
        # The last window may go on in the next batch.
        last = int(np.searchsorted(window, window[-1]))
        if held and (last or held[-1].column(0)[-1].as_py() != window[0]):
            yield close([*held, batch.slice(0, last)])
            held = []
        elif last:
            yield close([batch.slice(0, last)])
        held.append(batch.slice(last))
    if held:
        yield close(held)


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = []
        cuts = batch.column(3)
        begin, end = (pc.struct_field(cuts.flatten(), name).to_numpy() for name in ("begin", "end"))
        last = np.cumsum(pc.list_value_length(cuts).to_numpy())
        for doc_id, key, text, a, b in zip(*(batch.column(i).to_pylist() for i in range(3)),
                                           [0, *last[:-1].tolist()], last.tolist()):
            data = np.frombuffer(text.encode(), dtype=np.uint8)
            steps = np.bincount(begin[a:b], minlength=len(data) + 1) \
                - np.bincount(end[a:b], minlength=len(data) + 1)
            gone = np.cumsum(steps[:-1]) > 0
            spans = int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum())
            found.append((doc_id, key, int(gone.sum()), spans,
                          hashlib.sha256(data[~gone].tobytes()).hexdigest()))
        yield pa.RecordBatch.from_arrays(
            [pa.array([f[i] for f in found], type=kind) for i, kind in enumerate(
                (pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.string()))],
            ["doc_id", "text_key", "n_removed", "n_spans", "kept_sha256"])


def _with_repeated_grams(runs: DataFrame) -> DataFrame:
    """The runs whose gram stands elsewhere too.

    ``whole`` ones have copies. Of equal runs, one is ``compared`` with others of the same gram.
    """
    place = F.xxhash64("doc_id", "text_key", "start")
    # With the nulls ruled out here, both uses of the counts have one plan and share its shuffle.
    contents = runs.where("gram is not null and content is not null") \
        .groupBy("gram", "content").agg(F.count("*").alias("places"), F.min(place).alias("one"))
    shared = contents.groupBy("gram").agg(
        F.count("*").alias("kinds"), F.sum("places").alias("all_places")).where("all_places > 1")
    return runs.join(contents.join(shared, "gram"), ["gram", "content"]).select(
        "doc_id", "text_key", "start", "strings", "gram", (F.col("places") > 1).alias("whole"),
        ((F.col("kinds") > 1) & (F.col("one") == place)).alias("compared"))


def remove_repeats(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs``, after removing all bytes inside repeated strings.

    A string of ``LENGTH`` UTF-8 bytes is repeated if it also starts at another place, in any text
    or the same one; places may overlap, and strings are judged on the whole input. Returns
    ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (maximal removed runs) and ``kept_sha256``
    of the bytes that are left. A null text is empty. Repeated rows repeat each other's strings.
    Other columns are ignored.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text")) \
        .withColumn("text_key", F.xxhash64("text")).select("doc_id", "text_key", "text")
    found = texts.where(F.octet_length("text") >= LENGTH).mapInArrow(_runs, _RUNS)
    with staged_meanwhile(found, "runs") as runs:
        marked = staged(_with_repeated_grams(runs), "repeated-grams")

    key = ["doc_id", "text_key"]
    listed = marked.groupBy(*key).agg(F.collect_set(F.when(F.col("compared"), F.struct(
        "start", "strings", "gram", "whole"))).alias("runs"))
    suspects = staged(texts.join(listed, (texts["doc_id"].eqNullSafe(listed["doc_id"]))
                                 & (texts["text_key"] == listed["text_key"]))
                      .select(texts["doc_id"], texts["text_key"], "text", "runs"), "suspects")
    # A run without copies stands at one place, so what it shares can be cut out there.
    shared = suspects.where(F.size("runs") > 0).mapInArrow(_surroundings, _SURROUNDINGS) \
        .repartition("window").sortWithinPartitions("window") \
        .mapInArrow(_compare, "doc_id long, text_key long, begin long, end long")
    cuts = marked.where("whole").select(
        *key, F.col("start").alias("begin"), (F.col("start") + F.col("strings") + LENGTH - 1).alias("end")) \
        .unionByName(shared).groupBy(*key).agg(F.collect_set(F.struct("begin", "end")).alias("cuts"))
    cut = suspects.drop("runs").dropDuplicates(key).join(
        cuts.withColumnRenamed("doc_id", "its_id").withColumnRenamed("text_key", "its_key"),
        F.col("doc_id").eqNullSafe(F.col("its_id")) & (F.col("text_key") == F.col("its_key"))) \
        .select(*key, "text", "cuts").mapInArrow(
        _remove, "doc_id long, text_key long, n_removed long, n_spans long, kept_sha256 string") \
        .withColumnRenamed("doc_id", "its_id").withColumnRenamed("text_key", "its_key")
    sizes = texts.select(*key, F.octet_length("text").cast("long").alias("n_bytes"),
                         F.sha2("text", 256).alias("whole_sha256"))
    return sizes.join(cut, F.col("doc_id").eqNullSafe(F.col("its_id"))
                      & (F.col("text_key") == F.col("its_key")), "left").select(
        "doc_id", "n_bytes", F.coalesce("n_removed", F.lit(0)).alias("n_removed"),
        F.coalesce("n_spans", F.lit(0)).alias("n_spans"),
        F.coalesce("kept_sha256", "whole_sha256").alias("kept_sha256"))
