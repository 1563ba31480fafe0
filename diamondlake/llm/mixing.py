"""Mixing sources by temperature: weights from exponentiated token shares, realised as whole rows.

A source with share p of all tokens gets a weight in proportion to p**a. Exponent 1 keeps the
natural mix, and 0 gives all sources the same weight. ``mixing_exponent`` bisects it: the largest
exponent whose weights reach the wanted entropy, unless that would repeat a source too often.

The mix never drops a document: the budget lets the least repeated source pass once. Each other
source is passed over again, whole passes first and then part of one. A partial pass takes blocks
of the source in a random order, and of the last block as many documents as its budget holds.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from diamondlake.llm.staging import free_name, staged

BLOCKS_PER_SOURCE = 1024
_STEPS = 16


def word_tokens(text: Column) -> Column:
    """Number of white-space separated words; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"\S+")), F.lit(0)).cast("long")


def mixing_exponent(shares: DataFrame, entropy_share: float, max_repeats: float) -> float:
    """The exponent for a table with one positive ``share`` per source.

    ``entropy_share`` is the wanted entropy as a part of the highest one, that of equal weights.
    Each step of the search sums over all sources in Spark, at ``_STEPS`` exponents at once.
    """
    n, low, high = shares.agg(F.count("*"), F.min("share"), F.max("share")).first()
    if n < 2 or low == high:
        return 1.0
    # The smallest source is repeated (high / low) ** (1 - a) times as often as the largest.
    least = max(0.0, 1.0 - math.log(max_repeats) / math.log(high / low))
    wanted, a, b = entropy_share * math.log(n), 0.0, 1.0
    while b - a > 1e-6:
        grid = [a + (b - a) * i / _STEPS for i in range(_STEPS + 1)]
        sums = []
        for e in grid:
            power = F.pow("share", F.lit(e))
            sums += [F.sum(power), F.sum(power * F.log(power))]
        row = shares.agg(*sums).first()
        entropies = [math.log(row[2 * i]) - row[2 * i + 1] / row[2 * i]
                     for i in range(len(grid))]
        reached = max((i for i, h in enumerate(entropies) if h >= wanted - 1e-12), default=0)
        a, b = grid[reached], grid[min(reached + 1, _STEPS)]
    return max(a, least)


def mix_sources(docs: DataFrame, entropy_share: float = 0.98, max_repeats: float = 1.5,
                seed: int = 17) -> DataFrame:
    """One row per document and pass: ``doc_id``, ``source``, ``copy`` (from 0), ``n_tokens``,
    ``weight`` (of its source in the mix) and ``mix_key`` (its place in the shuffled mix, 0 to 1).

    Every row of ``docs`` appears at least once. Null sources form one source. Documents without
    words have no tokens and appear once. Repeated rows count as separate documents. Other columns
    are ignored.
    """
    size = word_tokens(F.col("text"))
    # Which rows share a block, and the order inside it, depend on the ids alone.
    block = F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(BLOCKS_PER_SOURCE)).cast("int")
    rows = staged(docs.select("doc_id", "source", size.alias("n_tokens"), block.alias("block")),
                  "sized-documents")
    blocks = staged(rows.groupBy("source", "block").agg(F.sum("n_tokens").alias("block_tokens")),
                    "block-tokens")
    totals = blocks.groupBy("source").agg(F.sum("block_tokens").alias("tokens")) \
        .where("tokens > 0")
    all_tokens = totals.agg(F.sum("tokens")).first()[0] or 1
    shares = staged(totals.select("source", "tokens", (F.col("tokens") / all_tokens)
                                  .alias("share")), "source-shares")
    exponent = mixing_exponent(shares, entropy_share, max_repeats)
    lift = F.pow("share", F.lit(exponent - 1.0))
    norm, floor = shares.agg(F.sum(F.pow("share", F.lit(exponent))), F.min(lift)).first()
    plan = shares.select(
        F.col("source").alias("its_source"), (F.pow("share", F.lit(exponent)) / (norm or 1.0))
        .alias("weight"), F.greatest(lift / (floor or 1.0), F.lit(1.0)).alias("passes"), "tokens")

    # The partial pass: blocks in random order until the rest of the source's budget is used up.
    shuffled = Window.partitionBy("source").orderBy(F.xxhash64("block", F.lit(seed + 1)), "block")
    taken = blocks.join(plan, F.col("source").eqNullSafe(F.col("its_source")), "left").select(
        F.col("source").alias("its_source"), F.col("block").alias("its_block"),
        F.coalesce("weight", F.lit(0.0)).alias("weight"),
        F.coalesce(F.floor("passes"), F.lit(1)).cast("int").alias("whole"),
        F.coalesce((F.col("passes") - F.floor("passes")) * F.col("tokens"), F.lit(0.0))
        .alias("rest"), "block_tokens",
        (F.sum("block_tokens").over(shuffled.rowsBetween(Window.unboundedPreceding, 0))
         - F.col("block_tokens")).alias("before")) \
        .withColumn("room", F.col("rest") - F.col("before")).drop("rest", "before")
    placed = rows.join(taken, F.col("source").eqNullSafe(F.col("its_source"))
                       & (F.col("block") == F.col("its_block")))
    within = Window.partitionBy("source", "block").orderBy(
        F.xxhash64("doc_id", F.lit(seed + 2)), "doc_id")
    cut = (F.col("room") > 0) & (F.col("room") < F.col("block_tokens"))
    # Only blocks that the budget cuts through need an order inside.
    partial = placed.where(cut).withColumn(
        "again", F.sum("n_tokens").over(within.rowsBetween(Window.unboundedPreceding, 0))
        <= F.col("room"))
    whole = placed.where(~cut).withColumn("again", F.col("room") > 0)
    times = F.col("whole") + (F.col("again") & (F.col("n_tokens") > 0)).cast("int")
    mixed = whole.unionByName(partial) \
        .select("doc_id", "source", "n_tokens", "weight",
                F.explode(F.sequence(F.lit(0), times - 1)).alias("copy"))
    key = F.pmod(F.xxhash64("doc_id", "copy", F.lit(seed + 3)), F.lit(1 << 52)) / float(1 << 52)
    return mixed.select("doc_id", "source", "copy", "n_tokens", "weight", key.alias("mix_key"))


def apply_mix(docs: DataFrame, entropy_share: float = 0.98, max_repeats: float = 1.5,
              seed: int = 17) -> DataFrame:
    """``docs``, all columns, with each row repeated as often as the mix passes over it."""
    mixed_id, n_times, mixed_pass = (free_name(docs, name) for name in
                                     ("mixed_id", "times", "mixed_pass"))
    times = mix_sources(docs, entropy_share, max_repeats, seed).groupBy("doc_id") \
        .agg((F.max("copy") + 1).alias(n_times)) \
        .select(F.col("doc_id").alias(mixed_id), n_times)
    columns = [docs[c] for c in docs.columns]
    return docs.join(times, F.col("doc_id").eqNullSafe(F.col(mixed_id))) \
        .select(*columns, F.explode(F.sequence(F.lit(1), F.col(n_times))).alias(mixed_pass)) \
        .select(*columns)
