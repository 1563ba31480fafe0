"""Near duplicates by n-gram Jaccard similarity, with a MinHash LSH forest and exact checks.

Each tree of the forest labels a text with a sequence of MinHash values and sorts texts by it.
Texts with a common prefix are candidates. Prefixes start at full length and are shortened until
a pair at the threshold is found with the wanted recall. Candidates are verified on their whole
shingle sets.

No list of pairs is ever made. Texts with equal shingle sets are joined first. The others of a
prefix are compared in one task, or in pairs of blocks if they are many, which returns each text's
number of links and one link to the group that it belongs to.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from diamondlake.llm.components import connected_components
from diamondlake.llm.staging import free_name, staged
from diamondlake.llm.text import minima, mix, scan_words, shingles, text_slices

TREES = 16
TREE_DEPTH = 8
BLOCK_TEXTS = 256
_FACTORS = np.random.default_rng(3).integers(1, 1 << 63, (TREES, TREE_DEPTH), dtype=np.uint64) \
    * np.uint64(2) + np.uint64(1)


def prefix_length(threshold: float, recall: float) -> int:
    """The longest prefix at which a pair at the threshold shares one in some tree often enough."""
    length = TREE_DEPTH
    while length > 1 and 1 - (1 - threshold ** length) ** TREES < recall:
        length -= 1
    return length


def _sign(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row0, data, offsets in text_slices(batch.column(1)):
            hashes, first = shingles(scan_words(data, offsets))
            n = len(offsets) - 1
            row = np.repeat(np.arange(n), np.diff(first))
            order = np.lexsort((hashes, row))
            hashes, row = hashes[order], row[order]
            new = np.ones(len(row), dtype=bool)
            new[1:] = (hashes[1:] != hashes[:-1]) | (row[1:] != row[:-1])
            hashes, row = hashes[new], row[new]
            counts = np.bincount(row, minlength=n)
            full = np.flatnonzero(counts)
            starts = (np.cumsum(counts) - counts)[full]
            keys = np.zeros((len(full), TREES), dtype=np.uint64)
            same = np.zeros((len(full), 2), dtype=np.uint64)
            if len(full):
                for tree in range(TREES):
                    for f in _FACTORS[tree, :length]:
                        keys[:, tree] = mix(keys[:, tree] + minima(hashes * f, starts))
                same[:, 0] = np.add.reduceat(hashes, starts)
                same[:, 1] = np.add.reduceat(mix(hashes), starts)
            yield pa.RecordBatch.from_arrays([
                batch.column(0).slice(row0, n).take(pa.array(full)), pa.array(counts[full]),
                pa.array(same[:, 0].view(np.int64)), pa.array(same[:, 1].view(np.int64)),
                pa.FixedSizeListArray.from_arrays(pa.array(keys.view(np.int64).reshape(-1)), TREES)
                .cast(pa.list_(pa.int64()))], ["row", "n_shingles", "set_1", "set_2", "keys"])


def _shingle_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row0, data, offsets in text_slices(batch.column("text")):
            hashes, first = shingles(scan_words(data, offsets))
            n = len(offsets) - 1
            sets = [np.unique(hashes[first[i]:first[i + 1]]).tobytes() for i in range(n)]
            part = batch.slice(row0, n)
            yield pa.RecordBatch.from_arrays(
                [part.column("text_id"), part.column("copies"), part.column("keys"),
                 part.column("places"), pa.array(sets, type=pa.binary())],
                ["text_id", "copies", "keys", "places", "shingles"])


def links_within(sets: list[np.ndarray], threshold: float) -> np.ndarray:
    """Matrix of the pairs of sets with at least the given Jaccard similarity."""
    n, sizes = len(sets), np.array([len(s) for s in sets])
    values, column = np.unique(np.concatenate(sets), return_inverse=True)
    row = np.repeat(np.arange(n), sizes)
    shared = np.bincount(column, minlength=len(values)) > 1
    place = np.cumsum(shared) - 1
    keep = shared[column]
    row, column = row[keep], place[column[keep]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    common = np.zeros((n, n), dtype=np.float32)
    for start in range(0, int(shared.sum()), 4096):
        a, b = np.searchsorted(column, [start, start + 4096])
        present = np.zeros((n, 4096), dtype=np.float32)
        present[row[a:b], column[a:b] - start] = 1
        common += present @ present.T
    return common >= threshold * (sizes[:, None] + sizes[None, :] - common) - 1e-3


def _verify_group(tree: int, across: bool, texts: list[dict],
                  threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Each text's number of linked rows, and the first text of its group within this block."""
    keys = np.array([t["keys"] for t in texts])
    half = np.array([t["half"] for t in texts])
    linked = links_within([np.frombuffer(t["shingles"], dtype=np.uint64) for t in texts],
                          threshold)
    np.fill_diagonal(linked, False)
    if across:  # pairs within a half are compared in that half's own block
        linked &= half[:, None] != half[None, :]
    for earlier in range(tree):  # a pair counts in the first tree that finds it
        linked &= keys[:, earlier][:, None] != keys[:, earlier][None, :]
    links = linked @ np.array([t["copies"] for t in texts])
    group = np.arange(len(texts))
    while True:
        low = np.where(linked, group[None, :], len(texts)).min(axis=1)
        lower = np.minimum(group, low)
        if (lower == group).all():
            return links, group
        group = lower


def _verify(batches: Iterator[pa.RecordBatch], threshold: float) -> Iterator[pa.RecordBatch]:
    """Compare the texts of each block; a partition holds its blocks one after the other."""
    def close(place: tuple, texts: list[dict]) -> pa.RecordBatch:
        ids = np.array([t["text_id"] for t in texts])
        links, group = _verify_group(place[0], place[2] != place[3], texts, threshold)
        kept = links > 0
        return pa.RecordBatch.from_arrays(
            [pa.array(ids[kept]), pa.array(ids[group][kept]), pa.array(links[kept])],
            ["text_id", "linked_id", "links"])

    now, held = None, []
    for batch in batches:
        for text in batch.to_pylist():
            place = text["tree"], text["key"], text["low"], text["high"]
            if place != now and held:
                yield close(now, held)
                held = []
            now = place
            held.append(text)
    if held:
        yield close(now, held)


def near_duplicates(docs: DataFrame, threshold: float = 0.8, recall: float = 0.999) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``class_id``, ``n_links`` and ``kept``.

    Two rows are linked if the sets of their five-word shingles have a Jaccard similarity of at
    least ``threshold``; texts of one to four words have their whole text as the only shingle.
    ``n_links`` is a row's number of links, and ``class_id`` the smallest ``doc_id`` it is
    connected with over links. One row of each class is ``kept``, that of the smallest ``doc_id``.
    Null texts and texts without a word are linked to nothing. Null ids rank above all others.
    A pair at the threshold is missed with a probability of at most 1 - ``recall``, more similar
    ones far less often. Other columns are ignored.
    """
    rows = staged(docs.select(F.monotonically_increasing_id().alias("row"),
                              F.col("doc_id").cast("long"), "text"), "numbered-texts")
    return classify_rows(rows, threshold, recall).drop("row")


def drop_near_duplicates(docs: DataFrame, threshold: float = 0.8,
                         recall: float = 0.999) -> DataFrame:
    """``docs``, all columns, with one row left of each class of near duplicates."""
    row, kept_row = free_name(docs, "row"), free_name(docs, "kept_row")
    numbered = staged(docs.withColumn(row, F.monotonically_increasing_id()), "numbered-documents")
    rows = numbered.select(F.col(row).alias("row"), F.col("doc_id").cast("long"), "text")
    kept = classify_rows(rows, threshold, recall).where("kept") \
        .select(F.col("row").alias(kept_row))
    return numbered.join(kept, F.col(row) == F.col(kept_row), "left_semi").drop(row)


def classify_rows(rows: DataFrame, threshold: float, recall: float) -> DataFrame:
    """``near_duplicates`` of a stored table with a unique ``row``, which the result keeps."""
    sign = partial(_sign, length=prefix_length(threshold, recall))
    signed = staged(rows.select("row", "text").mapInArrow(
        sign, "row long, n_shingles long, set_1 long, set_2 long, keys array<long>"),
        "signatures")
    same = ["n_shingles", "set_1", "set_2"]
    texts = staged(signed.groupBy(*same).agg(F.min("row").alias("text_id"),
                                             F.count("*").alias("copies"),
                                             F.first("keys").alias("keys")), "distinct-texts")

    # Prefixes that several texts share.
    places = texts.select("text_id", F.posexplode("keys").alias("tree", "key"))
    crowded = places.groupBy("tree", "key").agg(F.count("*").alias("members")) \
        .where("members > 1")
    members = staged(places.join(crowded, ["tree", "key"])
                     .join(texts.select("text_id", "keys"), "text_id"), "candidates")
    # A prefix whose texts all meet in an earlier tree already has nothing left to find.
    ranges = [F.min(F.col("keys")[t]) == F.max(F.col("keys")[t]) for t in range(TREES)]
    met = F.lit(False)
    for t in range(TREES - 1):
        met |= (F.col("tree") > t) & F.col(f"same_{t}")
    groups = members.groupBy("tree", "key").agg(
        *[r.alias(f"same_{t}") for t, r in enumerate(ranges[:-1])]).where(~met) \
        .select("tree", "key")
    # Many texts of one prefix are split into blocks, and each two blocks are compared.
    parts = F.ceil(F.col("members") / BLOCK_TEXTS).cast("int")
    own = F.pmod(F.xxhash64("text_id"), F.col("parts")).cast("int")
    found = members.join(groups, ["tree", "key"]).withColumn("parts", parts) \
        .withColumn("half", own) \
        .groupBy("text_id").agg(F.collect_list(F.struct("tree", "key", "half", "parts"))
                                .alias("places")) \
        .join(texts.select("text_id", "copies", "keys"), "text_id")
    sets = rows.select(F.col("row").alias("text_id"), "text").join(found, "text_id") \
        .mapInArrow(_shingle_sets, "text_id long, copies long, keys array<long>, places "
                    "array<struct<tree:int,key:long,half:int,parts:int>>, shingles binary")
    blocks = sets.withColumn("place", F.explode("places")).select(
        "text_id", "copies", "keys", "shingles", "place.*",
        F.explode(F.sequence(F.lit(0), F.col("place.parts") - 1)).alias("other")).select(
        "tree", "key", F.least("half", "other").alias("low"),
        F.greatest("half", "other").alias("high"), "half", "text_id", "copies", "keys",
        "shingles")
    block = ["tree", "key", "low", "high"]
    links = staged(blocks.repartition(*block).sortWithinPartitions(*block).mapInArrow(
        partial(_verify, threshold=threshold), "text_id long, linked_id long, links long"),
        "links")

    components = connected_components(links.select(F.col("text_id").alias("a"),
                                                   F.col("linked_id").alias("b")))
    totals = links.groupBy("text_id").agg(F.sum("links").alias("links"))
    distinct = texts.select(*same, "text_id", "copies").join(totals, "text_id", "left") \
        .join(components.withColumnRenamed("node", "text_id"), "text_id", "left") \
        .select(*same, F.coalesce("component", "text_id").alias("component"),
                (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    classed = rows.select("row", "doc_id").join(
        signed.select("row", *same).join(distinct, same).drop(*same), "row", "left") \
        .withColumn("component", F.coalesce("component", -1 - F.col("row")))
    firsts = classed.groupBy("component").agg(F.min(F.struct(
        F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row")).alias("first"))
    return classed.join(firsts, "component").select(
        "row", "doc_id", F.col("first.doc_id").alias("class_id"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        (F.col("row") == F.col("first.row")).alias("kept"))
