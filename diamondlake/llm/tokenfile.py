"""Token files: whole texts as token ids in a compact binary form that numpy decodes.

Documents are range-partitioned by id, so the files hold them in ascending order. A file is a
Parquet table of blocks; Spark's committer makes the write safe against lost executors. A block
covers about ``BLOCK_TOKENS`` ids of consecutive documents. Within it the ids are ranked by how
often they occur, and ranks are stored in one to four bytes each. Their widths stand apart, in
control bytes of four two-bit codes. The commonest 256 ids of a block thus take one byte each.

Columns of a block:

- ``part``, ``block``: its place in the order of all blocks
- ``doc_ids``, ``lengths``: the documents and their numbers of ids, end id included
- ``vocabulary``: the ids by rank, little-endian unsigned 32-bit
- ``control``, ``data``: widths and ranks
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from diamondlake.llm.joined import byte_table
from diamondlake.llm.pieces import (HashedIds, PieceEncoder, load_tokenizer, read_definition,
                                    special_strings, worker_memo)
from diamondlake.llm.text import prefix_hashes, text_slices

BLOCK_TOKENS = 1 << 20
BLOCK_SCHEMA = ("part int, block int, total long, doc_ids array<long>, lengths array<int>, "
                "vocabulary binary, control binary, data binary")
_BLOCK_ARROW = pa.schema([
    ("part", pa.int32()), ("block", pa.int32()), ("total", pa.int64()),
    ("doc_ids", pa.list_(pa.int64())), ("lengths", pa.list_(pa.int32())),
    ("vocabulary", pa.binary()), ("control", pa.binary()), ("data", pa.binary())])

# Widths of the four ranks that a control byte describes.
WIDTHS = ((np.arange(256)[:, None] >> np.array([0, 2, 4, 6])) & 3).astype(np.uint8) + 1

_SPACE = byte_table(0x20, range(0x09, 0x0E), range(0x1C, 0x20))
# Characters that begin with these bytes may be white space.
_MAYBE_SPACE = _SPACE | byte_table(0xC2, 0xE1, 0xE2, 0xE3)
_LETTER = byte_table(range(0x41, 0x5B), range(0x61, 0x7B))
_SYMBOL = byte_table(range(0x21, 0x30), range(0x3A, 0x41), range(0x5B, 0x61), range(0x7B, 0x7F))


def piece_starts(data: np.ndarray, offsets: np.ndarray, specials: list[str]) -> np.ndarray:
    """Where pieces begin that encode alone as they do inside their text.

    A byte-level pre-tokenizer always cuts before a space and a word, and between a letter and a
    symbol. Texts that hold a special string stay whole, as the library treats what surrounds it
    differently.
    """
    starts = np.zeros(len(data) + 1, dtype=bool)
    starts[:-2] = (data[:-1] == 0x20) & ~_MAYBE_SPACE[data[1:]]
    starts[1:-1] |= _LETTER[data[:-1]] & _SYMBOL[data[1:]]
    raw = data.tobytes()
    for special in specials:
        at = raw.find(special.encode())
        while at >= 0:
            row = int(np.searchsorted(offsets, at, side="right")) - 1
            starts[offsets[row]:offsets[row + 1]] = False
            at = raw.find(special.encode(), int(offsets[row + 1]))
    starts[offsets] = True
    starts[-1] = False
    return np.flatnonzero(starts)


def _memo(definition: str) -> HashedIds:
    return worker_memo(("ids", definition),
                       lambda: HashedIds(PieceEncoder(load_tokenizer(definition)).encode_words))


def encode_texts(data: np.ndarray, offsets: np.ndarray, definition: str,
                 end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """All ids of the texts cut out of ``data``, each closed by ``end_id``, and their numbers."""
    memo, specials = _memo(definition), special_strings(load_tokenizer(definition))
    n_texts = len(offsets) - 1
    if len(data):
        starts = piece_starts(data, offsets, specials)
        ends = np.append(starts[1:], len(data))
        rows = memo.find(prefix_hashes(data)(starts, ends - starts), lambda some: [
            data[a:b].tobytes().decode() for a, b in zip(starts[some].tolist(), ends[some].tolist())])
        before = np.concatenate(([0], np.cumsum(memo.counts[rows])))
        tokens = before[np.searchsorted(starts, offsets[1:])]
        inner_ids = memo.spell(rows)
    else:
        tokens, inner_ids = np.zeros(n_texts, dtype=np.int64), np.zeros(0, dtype=np.int32)
    stops = tokens + np.arange(n_texts)
    ids = np.full(len(inner_ids) + n_texts, end_id, dtype=np.int32)
    inner = np.ones(len(ids), dtype=bool)
    inner[stops] = False
    ids[inner] = inner_ids
    return ids, np.diff(stops, prepend=-1)


def pack(ids: np.ndarray) -> tuple[bytes, bytes, bytes]:
    """(vocabulary, control, data) of one block of ids."""
    counts = np.bincount(ids) if len(ids) else np.zeros(0, dtype=np.int64)
    used = np.flatnonzero(counts)
    vocabulary = used[np.argsort(-counts[used], kind="stable")]
    rank = np.zeros(len(counts), dtype="<u4")
    rank[vocabulary] = np.arange(len(vocabulary))
    ranks = rank[ids]
    extra = np.zeros(-(-len(ids) // 4) * 4, dtype=np.uint8)
    for limit in (1 << 8, 1 << 16, 1 << 24):
        if len(vocabulary) > limit:
            extra[:len(ids)] += ranks >= limit
    control = (extra.reshape(-1, 4) << np.array([0, 2, 4, 6], dtype=np.uint8)).sum(
        axis=1, dtype=np.uint8)
    kept = np.arange(4) <= extra[:len(ids), None]
    data = ranks.view(np.uint8).reshape(-1, 4)[kept]
    return vocabulary.astype("<u4").tobytes(), control.tobytes(), data.tobytes()


def unpack(vocabulary: bytes, control: bytes, data: bytes, total: int) -> np.ndarray:
    """The ids of a block, as little-endian unsigned 32-bit integers."""
    widths = WIDTHS[np.frombuffer(control, dtype=np.uint8)].reshape(-1)[:total]
    at = np.cumsum(widths, dtype=np.int64) - widths
    raw = np.frombuffer(data, dtype=np.uint8)
    ranks = raw[at].astype(np.uint32)
    for k in range(1, int(widths.max(initial=1))):
        wide = np.flatnonzero(widths > k)
        ranks[wide] |= raw[at[wide] + k].astype(np.uint32) << np.uint32(8 * k)
    return np.frombuffer(vocabulary, dtype="<u4")[ranks]


def _encode_blocks(batches: Iterator[pa.RecordBatch], definition: str,
                   end_id: int) -> Iterator[pa.RecordBatch]:
    part, block = TaskContext.get().partitionId(), 0
    docs: list[int | None] = []
    lengths: list[np.ndarray] = []
    held: list[np.ndarray] = []

    def close() -> pa.RecordBatch:
        ids = np.concatenate(held)
        row = [part, block, len(ids), docs, np.concatenate(lengths), *pack(ids)]
        return pa.RecordBatch.from_arrays(
            [pa.array([value], type=field.type) for value, field in zip(row, _BLOCK_ARROW)],
            schema=_BLOCK_ARROW)

    for batch in batches:
        ids_column, texts = batch.column(0), batch.column(1).fill_null("")
        for row, data, offsets in text_slices(texts):
            n = len(offsets) - 1
            ids, counts = encode_texts(data, offsets, definition, end_id)
            docs += ids_column.slice(row, n).to_pylist()
            lengths.append(counts)
            held.append(ids)
            if sum(map(len, held)) >= BLOCK_TOKENS:
                yield close()
                docs, lengths, held, block = [], [], [], block + 1
    if held:
        yield close()


def write_tokens(docs: DataFrame, path: str, tokenizer_path: str, end_id: int = 2) -> None:
    """Write ``doc_id`` and ``text`` of all documents as token files under ``path``.

    A null text is empty and gives its end id alone. Equal ids stay side by side, and null ids
    come first. Other columns are ignored. An empty table gives an empty file.
    """
    encode = partial(_encode_blocks, definition=read_definition(tokenizer_path), end_id=end_id)
    ordered = docs.select(F.col("doc_id").cast("long"), "text") \
        .repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(encode, BLOCK_SCHEMA).write.parquet(path)


_DOC_SCHEMA = "part int, block int, doc_id long, offset long, n_tokens long, ids_crc32 long"


def _decode_blocks(batches: Iterator[pa.RecordBatch], with_ids: bool) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            ids = unpack(row["vocabulary"], row["control"], row["data"], row["total"])
            ends = np.cumsum(row["lengths"], dtype=np.int64)
            starts = ends - row["lengths"]
            raw = memoryview(ids.tobytes())
            crcs = [zlib.crc32(raw[4 * a:4 * b]) for a, b in zip(starts.tolist(), ends.tolist())]
            n = len(ends)
            columns = {
                "part": pa.array(np.full(n, row["part"], dtype=np.int32)),
                "block": pa.array(np.full(n, row["block"], dtype=np.int32)),
                "doc_id": pa.array(row["doc_ids"], type=pa.int64()),
                "offset": pa.array(starts), "n_tokens": pa.array(ends - starts),
                "ids_crc32": pa.array(crcs, type=pa.int64())}
            if with_ids:
                columns["ids"] = pa.ListArray.from_arrays(
                    pa.array(np.append(starts, len(ids)).astype(np.int32)),
                    pa.array(ids.astype(np.int64)))
            yield pa.RecordBatch.from_pydict(columns)


def read_tokens(spark: SparkSession, path: str, with_ids: bool = False) -> DataFrame:
    """One row per stored document, in no set order.

    ``start`` is the number of ids before it in the whole file and ``n_tokens`` its own number.
    ``ids_crc32`` is the checksum of its ids as little-endian unsigned 32-bit integers.
    ``with_ids`` adds the ids themselves.
    """
    blocks = spark.read.schema(BLOCK_SCHEMA).parquet(path)
    in_part = Window.partitionBy("part").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    # One row per write task goes through this unpartitioned window.
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = blocks.groupBy("part").agg(F.sum("total").alias("part_total")) \
        .select("part", F.coalesce(F.sum("part_total").over(before), F.lit(0)).alias("part_start"))
    starts = blocks.select("part", "block", F.coalesce(F.sum("total").over(in_part), F.lit(0))
                           .alias("block_start")).join(parts, "part")
    schema = _DOC_SCHEMA + (", ids array<long>" if with_ids else "")
    found = blocks.mapInArrow(partial(_decode_blocks, with_ids=with_ids), schema)
    start = F.col("part_start") + F.col("block_start") + F.col("offset")
    return found.join(starts, ["part", "block"]).select(
        "doc_id", start.alias("start"), "n_tokens", "ids_crc32", *(["ids"] if with_ids else []))
