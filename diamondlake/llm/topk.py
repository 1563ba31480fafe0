"""Exact search for the largest inner products, over vectors grouped by length.

All vectors are sorted by length and packed into buckets. A query needs a bucket only if its longest
vector could still beat the query's k-th best product so far. That product, divided by both lengths,
is the least cosine that a vector of the bucket must reach. If it is high, few vectors have
coordinates near enough to the query's largest ones, and only these are multiplied. If it is low,
the bucket's vectors are multiplied from the longest down to the last one long enough.

The longest bucket is searched first, then each round takes ``GROWTH`` times as many buckets with
the products found so far, so that the number of rows per query grows with the logarithm of the
table.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from diamondlake.llm.staging import staged

BUCKET_ROWS = 8192
BUCKET_BYTES = 1 << 22
GROWTH = 8
# From this cosine on, coordinates leave only a small part of a bucket.
NEAR_COSINE = 0.8
FOCUS = 3
# Whole numbers below this are exact in float products of 64 bits.
_EXACT = 2.0 ** 53
_SLACK = 1e-9

_BLOCK = "dim int, longest double, ids binary, least binary, vectors binary, needed double"


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows of (id, vector, least useful product) as blocks of vectors of one dimension."""
    for batch in batches:
        dims = pc.list_value_length(batch.column(1))
        for dim in pc.unique(dims).to_pylist():
            its = batch.filter(pc.equal(dims, dim))
            step = max(1, BUCKET_BYTES // (4 * dim))
            for at in range(0, its.num_rows, step):
                rows = its.slice(at, step)
                vectors = rows.column(1).flatten().to_numpy().astype(np.int32)
                least = rows.column(2).to_numpy(zero_copy_only=False).astype(np.float64)
                length = np.linalg.norm(vectors.reshape(-1, dim).astype(np.float64), axis=1)
                needed = np.divide(least, length, out=np.zeros(len(least)), where=length > 0)
                yield pa.RecordBatch.from_pydict({
                    "dim": pa.array([dim], type=pa.int32()), "longest": [length.max()],
                    "ids": [rows.column(0).to_numpy().tobytes()], "least": [least.tobytes()],
                    "vectors": [vectors.tobytes()], "needed": [max(0.0, needed.min())]})


def kth_best(scores: np.ndarray, k: int) -> np.ndarray:
    """The k-th greatest score of each row, or minus infinity if there are fewer."""
    if scores.shape[1] < k:
        return np.full(len(scores), -np.inf)
    return np.partition(scores, scores.shape[1] - k, axis=1)[:, scores.shape[1] - k]


def _lowered(scores: np.ndarray) -> np.ndarray:
    """Scores as floats that rounding can't have lifted."""
    return scores - np.abs(scores) * 2.0 ** -50


def near_vectors(query: np.ndarray, cosine: float, units: np.ndarray) -> np.ndarray:
    """Rows of ``units`` that the query's largest coordinates allow to have that cosine with it.

    A vector within some angle of the query is within the same angle of it as seen from any axis.
    """
    found, angle = np.arange(len(units)), np.arccos(min(cosine, 1.0))
    for axis in np.argsort(-np.abs(query))[:FOCUS]:
        own = np.arccos(np.clip(query[axis], -1.0, 1.0))
        values = units[found, axis]
        found = found[(values >= np.cos(min(np.pi, own + angle)) - _SLACK)
                      & (values <= np.cos(max(0.0, own - angle)) + _SLACK)]
    return found


def search_bucket(queries: np.ndarray, query_ids: np.ndarray, least: np.ndarray,
                  vectors: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, ...]:
    """(query id, vector id, product) of each query's k best vectors, ties to smaller ids.

    Vectors under the query's own id and products below ``least`` are left out. All vectors are
    whole numbers; ``vectors`` stand in descending order of length.
    """
    lengths = np.linalg.norm(vectors.astype(np.float64), axis=1)
    own_lengths = np.linalg.norm(queries.astype(np.float64), axis=1)
    exact = lengths.max() * own_lengths.max() < _EXACT
    kind = np.float64 if exact else np.int64
    vectors, queries = vectors.astype(kind), queries.astype(kind)
    least = _lowered(least)
    reach = own_lengths * lengths.max()
    cosine = np.divide(least, reach, out=np.full(len(least), -1.0), where=reach > 0) - _SLACK
    found = []
    near = np.flatnonzero(cosine >= NEAR_COSINE)
    if len(near):
        units = vectors / np.maximum(lengths, 1.0)[:, None]
        for i in near:
            rows = near_vectors(queries[i] / own_lengths[i], cosine[i], units) \
                if cosine[i] <= 1 else np.zeros(0, dtype=np.int64)
            found.append((np.full(len(rows), i), rows, vectors[rows] @ queries[i]))
    for some in np.array_split(np.flatnonzero(cosine < NEAR_COSINE), len(queries) // 256 + 1):
        if not len(some):
            continue
        needed = np.divide(least[some], own_lengths[some], out=np.zeros(len(some)),
                           where=own_lengths[some] > 0).min() * (1 - _SLACK)
        enough = np.searchsorted(-lengths, -needed, side="right") if needed > 0 else len(lengths)
        scores = queries[some] @ vectors[:enough].T
        scores[query_ids[some][:, None] == ids[:enough]] = np.iinfo(np.int64).min
        floor = np.maximum(_lowered(kth_best(scores, k)), least[some])
        query, row = np.nonzero(scores >= floor[:, None])
        found.append((some[query], row, scores[query, row]))
    query, row, score = (np.concatenate(part) for part in zip(*found))
    stays = (query_ids[query] != ids[row]) & (score >= least[query])
    query, row, score = query[stays], row[stays], score[stays].astype(np.int64)
    order = np.lexsort((ids[row], -score, query))
    query, row, score = query[order], row[order], score[order]
    rank = np.arange(len(query)) - np.searchsorted(query, query)
    return query_ids[query[rank < k]], ids[row[rank < k]], score[rank < k]


_FOUND = "query_id long, vec_id long, score long"


def _search(batches: Iterator[pa.RecordBatch], k: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for pair in zip(*(column for column in batch.columns)):
            dim, query_ids, least, queries, ids, vectors = (value.as_py() for value in pair)
            found = search_bucket(
                np.frombuffer(queries, dtype=np.int32).reshape(-1, dim),
                np.frombuffer(query_ids, dtype=np.int64), np.frombuffer(least),
                np.frombuffer(vectors, dtype=np.int32).reshape(-1, dim),
                np.frombuffer(ids, dtype=np.int64), k)
            yield pa.RecordBatch.from_arrays([pa.array(part) for part in found],
                                             ["query_id", "vec_id", "score"])


def _usable(rows: DataFrame) -> DataFrame:
    whole = F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < 2.0 ** 31))
    return rows.select(F.col("vec_id").cast("long").alias("vec_id"),
                       F.col("vector").cast("array<double>").alias("vector")) \
        .where(F.col("vec_id").isNotNull() & (F.size("vector") > 0) & whole)


def _best(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def top_products(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """The k rows of ``vectors`` with the largest inner product with each row of ``queries``.

    Both have ``vec_id`` and ``vector``, an array of whole numbers below 2**31 in size. Rows without
    an id, and vectors that are null, empty or hold a null, non-finite or larger number, take no
    part. Vectors are compared with those of their own dimension. Vectors under the query's own id
    are never its results; repeated vectors are results of their own. If a query's id is repeated,
    its greatest vector counts. Returns ``query_id``, ``rank`` (from 1, ties to smaller ids),
    ``vec_id`` and ``score``, with fewer rows where there are fewer vectors.
    """
    spark = vectors.sparkSession
    usable = _usable(vectors).withColumn("least", F.lit(0.0))
    length = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)
    n_parts = usable.count() // BUCKET_ROWS + 1
    buckets = staged(
        usable.withColumn("length", length)
        .repartitionByRange(n_parts, F.desc("length"), "vec_id")
        .sortWithinPartitions(F.desc("length"), "vec_id").drop("length")
        .mapInArrow(_pack, _BLOCK).withColumn("part", F.spark_partition_id())
        .select("part", "dim", "longest", "ids", "vectors"), "vector-buckets")
    last = buckets.agg(F.max("part")).first()[0]
    asked = staged(_usable(queries).groupBy("vec_id").agg(F.max("vector").alias("vector")),
                   "query-vectors")
    n_blocks = asked.count() // BUCKET_ROWS + 1
    best = spark.createDataFrame([], "query_id long, vec_id long, score long, rank int")
    begin, size = 0, 1
    while last is not None and begin <= last:
        worst = best.where(F.col("rank") == k).select(F.col("query_id").alias("vec_id"),
                                                      F.col("score").alias("kth"))
        blocks = asked.join(worst, "vec_id", "left").select(
            "vec_id", "vector", F.coalesce(F.col("kth").cast("double"),
                                           F.lit(float("-inf"))).alias("least")) \
            .repartition(n_blocks).mapInArrow(_pack, _BLOCK).select(
            "dim", "needed", F.col("ids").alias("query_ids"), "least",
            F.col("vectors").alias("queries"),
            F.explode(F.sequence(F.lit(begin), F.lit(min(last, begin + size - 1)))).alias("part"))
        found = blocks.join(buckets, ["part", "dim"]) \
            .where(F.col("longest") * (1 + _SLACK) >= F.col("needed")) \
            .select("dim", "query_ids", "least", "queries", "ids", "vectors") \
            .mapInArrow(partial(_search, k=k), _FOUND)
        best = staged(_best(found.unionByName(best.drop("rank")), k), "best-products")
        begin, size = begin + size, size * GROWTH
    return best.select("query_id", "rank", "vec_id", "score")
