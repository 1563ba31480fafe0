"""The largest inner products against all products."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from diamondlake.llm import topk

SCHEMA = "vec_id long, vector array<double>, least double, score long, part int"


def largest(vectors: list[tuple], queries: list[tuple], k: int) -> list[tuple]:
    found = []
    for own, query in queries:
        others = sorted((-sum(int(a) * int(b) for a, b in zip(query, vector)), i)
                        for i, vector in vectors if i != own and len(vector) == len(query))
        found += [(own, rank + 1, i, -score) for rank, (score, i) in enumerate(others[:k])]
    return sorted(found)


@pytest.mark.parametrize("size", [3, 300, 2 ** 30])
def test_a_bucket_gives_the_best_of_all_products(size):
    rng = np.random.default_rng(size)
    for _ in range(200):
        n, dim, k = (int(x) for x in rng.integers((1, 1, 1), (60, 6, 6)))
        vectors = rng.integers(-size, size, (n, dim)).astype(np.int32)
        vectors[n // 2:] = vectors[0]  # copies, some a little off
        vectors[n // 2:, 0] += rng.integers(0, 2, n - n // 2).astype(np.int32)
        vectors = vectors[np.argsort(-np.linalg.norm(vectors.astype(float), axis=1))]
        ids = rng.permutation(n) // 2  # pairs share an id
        rows = list(zip(ids.tolist(), vectors.tolist()))
        own = np.unique(ids, return_index=True)[1][:5]
        want = largest(rows, [rows[i] for i in own], k)
        kth = {query: score for query, rank, _, score in want if rank == k}
        for least in (np.full(len(own), -np.inf),
                      np.array([float(kth.get(int(ids[i]), -np.inf)) for i in own])):
            got = topk.search_bucket(vectors[own], ids[own], least, vectors, ids, k)
            assert sorted(zip(*(part.tolist() for part in got))) == \
                sorted((query, i, score) for query, _, i, score in want)


def test_the_largest_products_of_a_table(spark, monkeypatch):
    monkeypatch.setattr(topk, "BUCKET_ROWS", 40)
    rng = np.random.default_rng(1)
    vectors = [(i, rng.integers(-99, 99, 6 if i % 9 else 2).astype(float).tolist())
               for i in range(600)]
    vectors += [(600 + i, [x + (i % 2) for x in vectors[50][1]]) for i in range(50)]
    vectors += [(700, [0.0] * 6), (701, vectors[0][1])]
    odd = [(None, [1.0] * 6), (702, None), (703, []), (704, [1.0, None]), (705, [float("nan")] * 6),
           (706, [float("inf")] * 6), (707, [1e300] * 6)]
    table = spark.createDataFrame([(i, v, 0.5, 1, None) for i, v in vectors + odd], SCHEMA)
    queries = table.where((F.col("vec_id") % 50 == 0) | (F.col("vec_id") > 700))
    want = largest(vectors, [(i, v) for i, v in vectors if i % 50 == 0 or i > 700], 5)
    assert sorted(map(tuple, topk.top_products(table, queries, 5).collect())) == want
    none = table.where("vec_id < 0")
    assert topk.top_products(none, queries).count() == topk.top_products(table, none).count() == 0
