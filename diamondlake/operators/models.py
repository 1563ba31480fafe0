"""Home-win model: a training frame of both teams' trailing form, a boosted-tree fit with an
isotonic calibration on a later slice, and predictions bounded away from 0 and 1.

The trees are Spark ML's ``GBTClassifier`` (distributed histogram splits), the calibration is
Spark ML's parallel pool-adjacent-violators fit, and every split by time is computed from
per-date counts, so no step sorts all rows in one task.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from diamondlake.operators.evaluation import brier_expr, isotonic_apply, isotonic_fit

SIDE_MEASURES = ("n_games_30", "k_pct_30", "bb_pct_30", "xwoba_30")
FORM_FEATURES = tuple(f"{side}_{m}" for side in ("home", "away") for m in SIDE_MEASURES)
# The Elo home-win probability before the game sums up all earlier results. With few games to learn
# from, form adds more noise to it than it explains, so each fit chooses between the lists.
FEATURES = (*FORM_FEATURES, "elo_home")
FEATURE_LISTS = (("elo_home",), FEATURES)

# Stand-in for a missing feature: every measure is a count or a rate >= 0, so trees can split
# missing values off on their own.
MISSING = -1.0

CALIB_FRAC = 0.25
MIN_FIT_ROWS = 50
P_LO, P_HI = 0.02, 0.98


@dataclass(frozen=True)
class TreeParams:
    n_trees: int = 200
    learning_rate: float = 0.05
    max_depth: int = 2
    min_rows_per_leaf: int = 50
    seed: int = 0


# A short fit with the same shrinkage in all, to compare feature lists.
TRIAL_PARAMS = TreeParams(n_trees=20, learning_rate=0.2)
# Fit rows are small and every tree reads them several times, so a partition holds many.
PARTITION_BYTES = 64 << 20


class TooFewRows(ValueError):
    """A fit was asked for with fewer training rows than the model needs."""


def training_rows(games: DataFrame, team_form: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """One row per game: date, label and both sides' trailing form.

    Each side's team id is mapped to its pitch-feed abbreviation for the season through the
    crosswalk, then joined to that team's form row of the same game. A side without a form
    row keeps the game with NULL features.
    """
    xw = crosswalk.select("season", "team_id", "statcast_abbr").where(
        F.col("statcast_abbr").isNotNull()).dropDuplicates(["season", "team_id"])
    form = team_form.select("game_pk", "team", *SIDE_MEASURES)
    out = games.select("game_pk", "game_date", "season", "home_win", "home_team_id",
                       "away_team_id")
    for side in ("home", "away"):
        abbr = xw.select("season", F.col("team_id").alias(f"{side}_team_id"),
                         F.col("statcast_abbr").alias(f"{side}_abbr"))
        side_form = form.select("game_pk", F.col("team").alias(f"{side}_abbr"),
                                *[F.col(m).alias(f"{side}_{m}") for m in SIDE_MEASURES])
        out = out.join(abbr, ["season", f"{side}_team_id"], "left") \
            .join(side_form, ["game_pk", f"{side}_abbr"], "left")
    return out.select("game_pk", "game_date", "season", "home_win", *FORM_FEATURES)


def time_index(rows: DataFrame, date: str = "game_date", key: str = "game_pk") -> DataFrame:
    """Rows with their 0-based position in (date, key) order and the total row count.

    Built from per-date counts (a running total over the few distinct dates) plus a rank
    within each date, so no single task sorts every row.
    """
    per_date = rows.groupBy(date).agg(F.count(F.lit(1)).alias("_day_n"))
    before = F.sum("_day_n").over(Window.orderBy(date).rowsBetween(Window.unboundedPreceding, -1))
    offsets = per_date.select(date, F.coalesce(before, F.lit(0)).alias("_before"),
                              F.sum("_day_n").over(Window.partitionBy()).alias("_total"))
    within = F.row_number().over(Window.partitionBy(date).orderBy(key)) - 1
    return rows.join(F.broadcast(offsets), date) \
        .withColumn("_pos", F.col("_before") + within).drop("_before")


def calibration_split(rows: DataFrame, calib_frac: float = CALIB_FRAC,
                      min_fit_rows: int = MIN_FIT_ROWS) -> DataFrame:
    """Rows with ``slice`` (fit, or calib for the last max(1, ceil(frac * n)) rows by time)
    and ``cutoff``, the earliest date of the calibration rows. One date may straddle."""
    indexed = time_index(rows)
    n = indexed.select("_total").first()
    total = int(n[0]) if n else 0
    n_calib = max(1, math.ceil(calib_frac * total))
    if total - n_calib < min_fit_rows:
        raise TooFewRows(f"{total - n_calib} fit rows; at least {min_fit_rows} are needed")
    sliced = indexed.withColumn("slice", F.when(F.col("_pos") >= total - n_calib, "calib")
                                .otherwise("fit"))
    cutoff = sliced.where(F.col("slice") == "calib").agg(F.min("game_date")).first()[0]
    return sliced.withColumn("cutoff", F.lit(cutoff)).drop("_pos", "_total", "_day_n")


def feature_vector(rows: DataFrame, features: Sequence[str] = FEATURES) -> DataFrame:
    from pyspark.ml.feature import VectorAssembler

    filled = rows.fillna(MISSING, subset=list(features))
    return VectorAssembler(inputCols=list(features), outputCol="features").transform(filled)


def raw_score(model, rows: DataFrame, features: Sequence[str] = FEATURES) -> DataFrame:
    """The trees' home-win probability before calibration, as column ``raw``."""
    from pyspark.ml.functions import vector_to_array

    scored = model.transform(feature_vector(rows, features))
    return scored.withColumn("raw", vector_to_array("probability")[1]) \
        .drop("features", "rawPrediction", "probability", "prediction")


@dataclass
class WinModel:
    """Fitted trees plus the calibration knots (raw score -> bounded probability)."""

    trees: object
    knots_x: np.ndarray
    knots_y: np.ndarray
    calib_start: object
    features: tuple = FEATURES
    cutoff: object = None

    def predict(self, rows: DataFrame, out: str = "p_home") -> DataFrame:
        scored = raw_score(self.trees, rows, self.features)
        return isotonic_apply(scored, self.knots_x, self.knots_y, "raw", out, P_LO, P_HI)


def fit_trees(fit_rows: DataFrame, params: TreeParams, features: Sequence[str]):
    """Boosted trees on decided rows, gathered into as few partitions as their size allows."""
    from pyspark.ml.classification import GBTClassifier

    values = feature_vector(fit_rows, features) \
        .select("features", F.col("home_win").cast("double").alias("label"))
    size = 8 * (len(features) + 2) * fit_rows.count()
    values = values.coalesce(1 + size // PARTITION_BYTES).cache()
    gbt = GBTClassifier(maxIter=params.n_trees, stepSize=params.learning_rate,
                        maxDepth=params.max_depth, minInstancesPerNode=params.min_rows_per_leaf,
                        seed=params.seed, featuresCol="features", labelCol="label")
    try:
        return gbt.fit(values)
    finally:
        values.unpersist()


def choose_features(fit_rows: DataFrame, lists: Sequence[Sequence[str]],
                    params: TreeParams = TRIAL_PARAMS) -> tuple[str, ...]:
    """The feature list whose trees, fitted on the earlier rows, best predict the last quarter.

    Only the given rows are used, so a model's calibration and test games have no say.
    """
    if len(lists) == 1:
        return tuple(lists[0])
    trial = calibration_split(fit_rows.drop("slice", "cutoff"), min_fit_rows=1).cache()
    early, late = (trial.where(F.col("slice") == part) for part in ("fit", "calib"))

    def error(features: Sequence[str]) -> float:
        scored = raw_score(fit_trees(early, params, features), late, features)
        return scored.agg(brier_expr("raw", "home_win")).first()[0]

    with ThreadPoolExecutor(len(lists)) as pool:
        errors = list(pool.map(error, lists))
    trial.unpersist()
    return tuple(lists[errors.index(min(errors))])


def fit_win_model(train: DataFrame, params: TreeParams = TreeParams(),
                  feature_lists: Sequence[Sequence[str]] = FEATURE_LISTS) -> WinModel:
    """Boosted trees on the earlier rows, isotonic calibration on the last quarter.

    Of several feature lists, the fit rows choose one. Fewer than MIN_FIT_ROWS decided training
    rows is an error, and so is an unknown feature.
    """
    unknown = {name for features in feature_lists for name in features} - set(train.columns)
    if unknown:
        raise ValueError(f"unknown features: {sorted(unknown)}")
    decided = train.where(F.col("home_win").isNotNull())
    n_train = decided.count()
    if n_train < MIN_FIT_ROWS:
        raise TooFewRows(f"{n_train} training rows; at least {MIN_FIT_ROWS} are needed")
    split = calibration_split(decided, min_fit_rows=1).cache()
    fit_rows = split.where(F.col("slice") == "fit")
    features = choose_features(fit_rows, feature_lists)
    trees = fit_trees(fit_rows, params, features)
    calib = raw_score(trees, split.where(F.col("slice") == "calib"), features)
    xs, ys = isotonic_fit(calib, p="raw", y="home_win")
    calib_start = split.select("cutoff").first()[0]
    split.unpersist()
    return WinModel(trees, xs, np.clip(ys, P_LO, P_HI), calib_start, features)
