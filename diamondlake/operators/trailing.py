"""Trailing-frame core: per-entity measures over the previous w rows, excluding the current one.

A game's own values never enter its row, partial frames are used as they are (a first game has
zero games in frame and NULL rates), and rates are ratios of summed numerators and
denominators. Several frame sizes share one exchange, one sort and one Window node.

Two physical strategies give the same rows:

* ``plain``: one window partitioned by the entity. Right when every entity's history is small
  (teams: a league's schedule bounds it).
* ``blocked``: for entities whose history can be a large share of all rows (a placeholder
  pitcher id that appears in every game). Each entity's rows are numbered in order without a
  per-entity sort (per-day counts, a running offset over days, then a rank within the day),
  cut into blocks of ``block_size`` rows, and each block also receives the last ``max(w)`` rows
  of the block before it as context. Windows then run per (entity, block), so no task ever
  holds more than ``block_size + max(w)`` rows of one entity.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MeasureFn = Callable[[Window, int], dict[str, Column]]

GAME_ORDER = ("game_date", "game_datetime", "game_pk")


def _ordering(order: Sequence[str]) -> list[Column]:
    return [F.col(c).asc_nulls_last() for c in order]


def trailing(df: DataFrame, entity: Sequence[str], windows: Sequence[int], measures: MeasureFn,
             order: Sequence[str] = GAME_ORDER, strategy: str = "plain",
             block_size: int = 1024) -> DataFrame:
    """Append trailing measures for every frame size in ``windows``.

    ``measures(window_spec, w)`` returns output name -> aggregate expression over the spec.
    The first ``order`` column must be a date (NULL dates sort last) for the blocked strategy.
    """
    entity = list(entity)
    if strategy == "plain":
        base = Window.partitionBy(*entity).orderBy(*_ordering(order))
        cols = []
        for w in windows:
            spec = base.rowsBetween(-w, -1)
            cols += [expr.alias(name) for name, expr in measures(spec, w).items()]
        return df.select("*", *cols)
    if strategy != "blocked":
        raise ValueError(f"unknown strategy {strategy!r}")

    wmax = max(windows)
    size = max(block_size, wmax)
    day_col, rest = order[0], list(order[1:])
    day = F.coalesce(F.col(day_col), F.lit("9999-12-31").cast("date"))
    keyed = df.withColumn("_day", day)
    counts = keyed.groupBy(*entity, "_day").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*entity).orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select(*entity, "_day",
                           F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    numbered = keyed.join(starts, on=[*entity, "_day"], how="inner")
    in_day = Window.partitionBy(*entity, "_day").orderBy(*_ordering(rest))
    numbered = numbered.withColumn("_seq", F.col("_start") + F.row_number().over(in_day) - 1)
    numbered = numbered.withColumn("_blk", F.floor(F.col("_seq") / F.lit(size)))
    tail = (F.col("_seq") % F.lit(size)) >= F.lit(size - wmax)
    shifted = numbered.withColumn(
        "_shift", F.explode(F.when(tail, F.array(F.lit(0), F.lit(1))).otherwise(F.array(F.lit(0)))))
    shifted = shifted.withColumn("_blk", F.col("_blk") + F.col("_shift"))
    base = Window.partitionBy(*entity, "_blk").orderBy("_seq")
    cols = []
    for w in windows:
        spec = base.rowsBetween(-w, -1)
        cols += [expr.alias(name) for name, expr in measures(spec, w).items()]
    out = shifted.select("*", *cols).where(F.col("_shift") == 0)
    return out.drop("_day", "_n", "_start", "_seq", "_blk", "_shift")


def frame_count(spec: Window) -> Column:
    """Rows in the frame (0 for an empty frame)."""
    return F.count(F.lit(1)).over(spec).cast("int")


def frame_ratio(num: Column, den: Column, spec: Window) -> Column:
    """sum(num) / sum(den) over the frame; NULL when the frame is empty or sums to 0."""
    return F.try_divide(F.sum(num).over(spec).cast("double"), F.sum(den).over(spec).cast("double"))


def last_played_totals(rows: DataFrame, entity: Sequence[str], order: Sequence[Column],
                       played: Column, measures: dict[str, Column], n: int,
                       extra: dict[str, Column] | None = None) -> DataFrame:
    """Rows plus, for each measure, its total over the entity's last ``n`` played rows before
    the row, and ``_games`` (how many played rows that covers, at most ``n``).

    Rows that were not played (postponed, upcoming) add nothing but still get the totals
    going into them. The totals are the running totals before the row minus the running
    totals just after the entity's (k - n)-th played row, found by an equi-join on (entity,
    played count), so one ordered pass per entity serves every row and the frame never
    depends on which rows were played. ``extra`` adds further expressions over the frame of
    all earlier rows (e.g. the last played date).
    """
    entity = list(entity)
    names = list(measures)
    staged = rows.withColumns({"_p": played.cast("int"),
                               **{f"_m_{k}": F.when(played, v) for k, v in measures.items()}})
    before = Window.partitionBy(*entity).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    running = {"_k": F.coalesce(F.sum("_p").over(before), F.lit(0))}
    for k in names:
        running[f"_c_{k}"] = F.coalesce(F.sum(f"_m_{k}").over(before), F.lit(0))
    for k, expr in (extra or {}).items():
        running[k] = expr.over(before)
    staged = staged.withColumns(running)
    marks = staged.where(F.col("_p") == 1).select(
        *entity, (F.col("_k") + 1).alias("_k"),
        *[(F.col(f"_c_{k}") + F.coalesce(F.col(f"_m_{k}"), F.lit(0))).alias(f"_at_{k}")
          for k in names])
    out = staged.withColumn("_k0", F.col("_k")).withColumn("_k", F.col("_k") - F.lit(n)) \
        .join(marks, [*entity, "_k"], "left")
    totals = {k: F.col(f"_c_{k}") - F.coalesce(F.col(f"_at_{k}"), F.lit(0)) for k in names}
    totals["_games"] = F.least(F.col("_k0"), F.lit(n))
    drop = ["_p", "_k", "_k0", *[f"_{t}_{k}" for k in names for t in ("m", "c", "at")]]
    return out.withColumns(totals).drop(*drop)
