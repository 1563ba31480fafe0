"""Connected components of an edge table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from diamondlake.llm.staging import staged


def _pull(edges: DataFrame, node: str, other: str) -> DataFrame:
    """Every ``other`` of a ``node`` linked to the smallest one in the node's neighbourhood."""
    lows = edges.groupBy(node).agg(F.min(other).alias("low")) \
        .select(F.col(node).alias("hub"), F.least("low", node).alias("low"))
    return edges.join(lows, F.col(node) == F.col("hub"))


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and its ``component``, the smallest node reachable over edges (``a``, ``b``).

    Edges have no direction and may repeat; nodes without an edge to another are left out. Each
    round writes its edges to the shared folder; the number of rounds grows with the logarithm of
    the number of nodes.
    """
    high, low = F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
    edges = staged(edges.where("a <> b").select(high, low).distinct(), "edges")
    seen = None
    while True:
        # Larger neighbours move to a node's smallest neighbour ...
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _pull(both, "a", "b").where("b > a").select(F.col("b").alias("a"),
                                                            F.col("low").alias("b")).distinct()
        # ... then a node and its smaller neighbours do.
        pulled = _pull(large, "a", "b")
        small = pulled.select(F.col("b").alias("a"), F.col("low").alias("b")) \
            .unionByName(pulled.select("a", F.col("low").alias("b"))).where("a <> b").distinct()
        edges = staged(small, "edges")
        state = edges.agg(F.count("*"), F.sum(F.hash("a", "b").cast("long"))).first()
        if state == seen:
            break
        seen = state
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)
