"""Exact duplicates by naming: equal texts, and only they, get the same integer names.

Texts are cut into fixed-size blocks, which get integer names. Then each two neighbouring names are
named as a pair, and so on until every document has one name. A name is a fingerprint and the
value's place in the sorted distinct values of that fingerprint; only values that share one need
sorting. So different values never share a name, whatever the fingerprint function does, and no
step needs all names in one task.
"""

from __future__ import annotations

import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from diamondlake.llm.staging import staged

BLOCK_CHARS = 4096


def fold_ascii(text: Column) -> Column:
    """``text`` with A-Z alone in lower case; null counts as empty."""
    text = F.coalesce(text, F.lit(""))
    plain = F.octet_length(text) == F.char_length(text)
    return F.when(plain, F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase))


def name_values(rows: DataFrame, values: list[str],
                fingerprint: Callable[..., Column] = F.xxhash64) -> DataFrame:
    """``rows`` with the integer name (``key``, ``nth``) of their ``values`` instead of them."""
    rows = rows.withColumn("key", fingerprint(*values))
    distinct = rows.select("key", *values).distinct()
    shared = staged(distinct.groupBy("key").count().where("count > 1").select("key"),
                    "shared-fingerprints")
    if shared.isEmpty():
        return rows.withColumn("nth", F.lit(0)).drop(*values)
    order = Window.partitionBy("key").orderBy(*values)
    ranks = distinct.join(shared, "key", "left_semi") \
        .select(F.col("key").alias("its_key"), *[F.col(v).alias(f"its_{v}") for v in values],
                (F.row_number().over(order) - 1).alias("rank"))
    same = F.col("key") == F.col("its_key")
    for v in values:
        same &= F.col(v).eqNullSafe(F.col(f"its_{v}"))
    return rows.join(ranks, same, "left") \
        .withColumn("nth", F.coalesce("rank", F.lit(0))) \
        .drop("its_key", "rank", *values, *[f"its_{v}" for v in values])


def exact_duplicates(docs: DataFrame, block_chars: int = BLOCK_CHARS,
                     fingerprint: Callable[..., Column] = F.xxhash64) -> DataFrame:
    """One row per row of ``docs``, with the group of equal texts it belongs to.

    Texts are equal if they are identical after lower-casing A-Z only; a null text is empty. Of
    equal texts the row with the largest ``doc_id`` is kept: ``keep_id`` names it and ``kept``
    marks it. Of rows that repeat this id one is kept. A null ``doc_id`` ranks below all others.
    Columns besides ``doc_id`` and ``text`` are ignored.
    """
    folded = docs.select(F.col("doc_id"), fold_ascii(F.col("text")).alias("folded"))
    cut = F.regexp_extract_all("folded", F.lit("(?s).{1,%d}" % block_chars), F.lit(0))
    blocks = folded.select(
        F.monotonically_increasing_id().alias("row"), "doc_id",
        F.sha2("folded", 256).alias("text_sha256"),
        F.when(F.col("folded") == "", F.array(F.lit(""))).otherwise(cut).alias("blocks")) \
        .select("row", "doc_id", "text_sha256", F.size("blocks").alias("n_blocks"),
                F.posexplode("blocks").alias("at", "block"))
    first = staged(name_values(blocks, ["block"], fingerprint), "block-names")

    level, roots = first.select("row", "at", "n_blocks", "key", "nth"), []
    width = 1
    while True:
        roots.append(level.where(F.col("n_blocks") <= width).drop("at"))
        level = level.where(F.col("n_blocks") > width)
        if level.isEmpty():
            break
        left, right = F.col("at") % 2 == 0, F.col("at") % 2 == 1
        pairs = level.groupBy("row", "n_blocks", F.floor(F.col("at") / 2).alias("at")).agg(
            F.max(F.when(left, F.col("key"))).alias("key_1"),
            F.max(F.when(left, F.col("nth"))).alias("nth_1"),
            F.max(F.when(right, F.col("key"))).alias("key_2"),
            F.max(F.when(right, F.col("nth"))).alias("nth_2"))
        level = staged(name_values(pairs, ["key_1", "nth_1", "key_2", "nth_2"], fingerprint),
                       "pair-names")
        width *= 2

    named = roots[0]
    for more in roots[1:]:
        named = named.unionByName(more)
    identity = ["n_blocks", "key", "nth"]
    rows = first.where("at = 0").select("row", "doc_id", "text_sha256").join(named, "row")
    groups = rows.groupBy(*identity).agg(F.max(F.struct("doc_id", "row")).alias("last"),
                                         F.count("*").alias("group_size"))
    return rows.join(groups, identity).select(
        "doc_id", F.col("last.doc_id").alias("keep_id"), "group_size",
        (F.col("row") == F.col("last.row")).alias("kept"), "text_sha256")
