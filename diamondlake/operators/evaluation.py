"""Scoring of probability forecasts: Brier, log loss, reliability bins, calibration error,
walk-forward folds and a monotone calibration fit.

Every score is a plain aggregate over a (p, y) frame, so scores of many groups (folds,
settings, leagues) come from one grouped pass instead of one job per group.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from diamondlake.functions.columns import clip, reliability_bin

LOG_LOSS_EPS = 1e-15
N_BINS = 10


def _p(p: str) -> Column:
    return F.col(p).cast("double")


def brier_expr(p: str = "p", y: str = "y") -> Column:
    return F.avg((_p(p) - F.col(y)) ** 2)


def log_loss_expr(p: str = "p", y: str = "y", eps: float = LOG_LOSS_EPS) -> Column:
    q = clip(_p(p), eps, 1.0 - eps)
    return F.avg(-(F.col(y) * F.log(q) + (1 - F.col(y)) * F.log(1 - q)))


def scores(pred: DataFrame, group: Sequence[str] = (), p: str = "p", y: str = "y") -> DataFrame:
    """n, brier and log_loss per group (one row overall when no group is given)."""
    aggs = [F.count(F.lit(1)).alias("n"), brier_expr(p, y).alias("brier"),
            log_loss_expr(p, y).alias("log_loss")]
    if group:
        return pred.groupBy(*group).agg(*aggs)
    return pred.agg(*aggs)


def reliability_table(pred: DataFrame, p: str = "p", y: str = "y", n_bins: int = N_BINS,
                      group: Sequence[str] = ()) -> DataFrame:
    """One row per non-empty equal-width bin: edges, count, mean forecast, observed rate."""
    binned = pred.withColumn("bin", reliability_bin(p, n_bins))
    out = binned.groupBy(*group, "bin").agg(
        F.count(F.lit(1)).alias("n"), F.avg(_p(p)).alias("mean_predicted"),
        F.avg(F.col(y).cast("double")).alias("frac_positive"))
    return out.select(*group, "bin", (F.col("bin") / n_bins).alias("bin_left"),
                      ((F.col("bin") + 1) / n_bins).alias("bin_right"), "n", "mean_predicted",
                      "frac_positive")


def calibration_error(table: DataFrame, group: Sequence[str] = ()) -> DataFrame:
    """n and the count-weighted mean |mean_predicted - frac_positive| over the bins."""
    gap = F.col("n") * F.abs(F.col("mean_predicted") - F.col("frac_positive"))
    aggs = [F.sum("n").alias("n"), (F.sum(gap) / F.sum("n")).alias("ece")]
    return table.groupBy(*group).agg(*aggs) if group else table.agg(*aggs)


def evaluate(pred: DataFrame, p: str = "p", y: str = "y", n_bins: int = N_BINS) -> DataFrame:
    """n, brier, log_loss and ece in one pass: per-bin partial sums, then one small merge."""
    binned = pred.withColumn("bin", reliability_bin(p, n_bins))
    q = clip(_p(p), LOG_LOSS_EPS, 1.0 - LOG_LOSS_EPS)
    per_bin = binned.groupBy("bin").agg(
        F.count(F.lit(1)).alias("n"), F.sum(_p(p)).alias("sp"),
        F.sum(F.col(y).cast("double")).alias("sy"),
        F.sum((_p(p) - F.col(y)) ** 2).alias("se"),
        F.sum(-(F.col(y) * F.log(q) + (1 - F.col(y)) * F.log(1 - q))).alias("ll"))
    gap = F.abs(F.col("sp") - F.col("sy"))
    return per_bin.agg(
        F.sum("n").alias("n"), (F.sum("se") / F.sum("n")).alias("brier"),
        (F.sum("ll") / F.sum("n")).alias("log_loss"), (F.sum(gap) / F.sum("n")).alias("ece"))


# ---------------------------------------------------------------- walk-forward folds

def fold_dates(dates: DataFrame, n_splits: int = 5, min_train_frac: float = 0.3,
               date: str = "game_date") -> DataFrame:
    """(date, fold) for every distinct date: fold 0 is the warm-up, folds 1..n_splits follow.

    The first max(1, ceil(min_train_frac * D)) of the D dates are warm-up; the remaining R are
    cut into n_splits contiguous chunks, earlier chunks one date longer when R does not divide.
    Distinct calendar dates are few (at most 366 a year), so one ordered pass over them is cheap.
    """
    distinct = dates.select(date).distinct()
    ranked = distinct.withColumn("_i", F.row_number().over(Window.orderBy(date)) - 1) \
        .withColumn("_d", F.count(F.lit(1)).over(Window.partitionBy()))
    warm = F.greatest(F.lit(1), F.ceil(F.col("_d") * F.lit(min_train_frac))).cast("int")
    r = F.col("_d") - warm
    base, extra = F.floor(r / n_splits), r % n_splits
    j = F.col("_i") - warm
    # Chunks 0..extra-1 hold base + 1 dates, the rest hold base dates.
    big = extra * (base + 1)
    chunk = F.when(j < big, F.floor(j / (base + 1))).otherwise(extra + F.floor((j - big) / base))
    out = ranked.withColumn("_r", r).withColumn(
        "fold", F.when(j < 0, F.lit(0)).otherwise(chunk + 1).cast("int"))
    return out.select(date, "fold", "_r")


def walk_forward_folds(decided: DataFrame, n_splits: int = 5, min_train_frac: float = 0.3,
                       date: str = "game_date") -> DataFrame:
    """One row per test fold: first and last test date, games before it, games in it."""
    per_date = decided.groupBy(date).agg(F.count(F.lit(1)).alias("_n"))
    folds = fold_dates(per_date, n_splits, min_train_frac, date)
    r = folds.agg(F.min("_r")).first()[0]
    if r is None or r < n_splits:
        raise ValueError(f"{r} dates after the warm-up cannot make {n_splits} folds")
    by_fold = per_date.join(folds, date).groupBy("fold").agg(
        F.min(date).alias("test_start"), F.max(date).alias("test_end"),
        F.sum("_n").alias("n_test"))
    cum = F.sum("n_test").over(Window.orderBy("fold").rowsBetween(Window.unboundedPreceding, -1))
    return by_fold.withColumn("n_train", F.coalesce(cum, F.lit(0)).cast("bigint")) \
        .where(F.col("fold") > 0) \
        .select("fold", "test_start", "test_end", "n_train", F.col("n_test").cast("bigint"))


def assign_folds(rows: DataFrame, n_splits: int = 5, min_train_frac: float = 0.3,
                 date: str = "game_date") -> DataFrame:
    """Rows with their fold number (0 = warm-up), folds cut over the rows' distinct dates."""
    folds = fold_dates(rows.select(date), n_splits, min_train_frac, date)
    r = folds.agg(F.min("_r")).first()[0]
    if r is None or r < n_splits:
        raise ValueError(f"{r} dates after the warm-up cannot make {n_splits} folds")
    return rows.join(F.broadcast(folds.drop("_r")), date)


# ---------------------------------------------------------------- isotonic calibration

def isotonic_fit(pred: DataFrame, p: str = "p", y: str = "y"):
    """Non-decreasing least-squares fit of y on p (pool-adjacent-violators, ties pooled).

    Spark ML's parallel PAV pools each partition and merges the pooled blocks; the fitted
    model is its (boundary, value) points.
    """
    from pyspark.ml.regression import IsotonicRegression

    data = pred.select(_p(p).alias("features"), F.col(y).cast("double").alias("label"))
    model = IsotonicRegression(isotonic=True).fit(data)
    return np.asarray(model.boundaries.toArray()), np.asarray(model.predictions.toArray())


def isotonic_apply(df: DataFrame, boundaries: np.ndarray, values: np.ndarray, p: str,
                   out: str, lo: float = 0.02, hi: float = 0.98) -> DataFrame:
    """Clip the fitted values to [lo, hi], interpolate linearly between points, flat beyond."""
    from pyspark.sql.functions import pandas_udf

    xs = np.asarray(boundaries, dtype="float64")
    ys = np.clip(np.asarray(values, dtype="float64"), lo, hi)

    @pandas_udf("double")
    def calibrate(v: pd.Series) -> pd.Series:
        return pd.Series(np.interp(v.to_numpy(dtype="float64"), xs, ys))

    return df.withColumn(out, calibrate(_p(p)))


def pav(x: Sequence[float], y: Sequence[float]) -> tuple[list[float], list[float]]:
    """Plain pool-adjacent-violators on sorted distinct x (ties pooled): fitted (x, value)."""
    order = np.argsort(np.asarray(x, dtype="float64"), kind="mergesort")
    xs, ys = np.asarray(x, dtype="float64")[order], np.asarray(y, dtype="float64")[order]
    ux, start = np.unique(xs, return_index=True)
    sums = np.add.reduceat(ys, start) if len(ys) else np.array([])
    counts = np.diff(np.append(start, len(ys)))
    blocks: list[list[float]] = []
    for xi, s, c in zip(ux, sums, counts):
        blocks.append([s, float(c), xi, xi])
        while len(blocks) > 1 and blocks[-2][0] / blocks[-2][1] > blocks[-1][0] / blocks[-1][1]:
            s2, c2, lo2, hi2 = blocks.pop()
            blocks[-1][0] += s2
            blocks[-1][1] += c2
            blocks[-1][3] = hi2
    px, pv = [], []
    for s, c, lo, hi in blocks:
        px.append(lo)
        pv.append(s / c)
        if hi != lo:
            px.append(hi)
            pv.append(s / c)
    return px, pv


def log_loss_value(p: float, y: float, eps: float = LOG_LOSS_EPS) -> float:
    q = min(max(p, eps), 1 - eps)
    return -(y * math.log(q) + (1 - y) * math.log(1 - q))
