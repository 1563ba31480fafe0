"""Any number of win predictors, scored on the same walk-forward folds.

A predictor is a function of the training rows of a fold and its test rows. The training rows hold
the outcomes of all earlier dates. The test rows have no outcome, so a predictor can't see one. It
returns ``game_pk`` and ``p``, the probability of a home win.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from diamondlake.functions.columns import clip
from diamondlake.operators import models as md
from diamondlake.operators.evaluation import assign_folds, brier_expr, log_loss_expr

Predictor = Callable[[DataFrame, DataFrame], DataFrame]

# Fits at the same time: each is a row of small jobs that leave most cores idle.
PARALLEL_FITS = 8


def home_rate(train: DataFrame, test: DataFrame) -> DataFrame:
    """Every game gets the home-win share of the training games."""
    share = train.agg(F.avg(F.col("home_win").cast("double"))).first()[0]
    return test.select("game_pk", F.lit(share).alias("p"))


def from_column(name: str) -> Predictor:
    """A probability that the rows hold already, such as Elo's going into each game."""
    return lambda train, test: test.select("game_pk", F.col(name).alias("p"))


def win_model(*feature_lists: Sequence[str], or_rate: bool = False) -> Predictor:
    """The calibrated boosted trees, fitted on the training rows with one of the feature lists.

    With too few rows for a fit there is no prediction, or with ``or_rate`` the bounded home rate.
    """
    def predict(train: DataFrame, test: DataFrame) -> DataFrame:
        try:
            model = md.fit_win_model(train, feature_lists=feature_lists or md.FEATURE_LISTS)
        except md.TooFewRows:
            rate = home_rate(train, test)
            return rate.withColumn("p", clip(F.col("p"), md.P_LO, md.P_HI)) if or_rate \
                else rate.limit(0)
        return model.predict(test, "p").select("game_pk", "p")

    return predict


def fold_predictions(rows: DataFrame, predictors: Mapping[str, Predictor], n_splits: int,
                     min_train_frac: float) -> DataFrame:
    """``predictor``, ``fold``, ``game_pk``, ``p`` and outcome ``y`` of all test games.

    ``rows`` holds decided games with ``game_date``, ``home_win`` and whatever predictors read.
    """
    folded = assign_folds(rows, n_splits, min_train_frac).cache()

    def one(task: tuple[str, int]) -> DataFrame:
        name, fold = task
        train = folded.where(F.col("fold") < fold).drop("fold")
        test = folded.where(F.col("fold") == fold).drop("fold", "home_win")
        return predictors[name](train, test).select(
            F.lit(name).alias("predictor"), F.lit(fold).alias("fold"), "game_pk", "p")

    tasks = [(name, fold) for name in predictors for fold in range(1, n_splits + 1)]
    with ThreadPoolExecutor(PARALLEL_FITS) as pool:
        found = reduce(DataFrame.unionByName, pool.map(one, tasks))
    return found.join(folded.select("game_pk", F.col("home_win").alias("y")), "game_pk")


def compare_predictors(rows: DataFrame, predictors: Mapping[str, Predictor], n_splits: int,
                       min_train_frac: float) -> DataFrame:
    """Per fold, each predictor's ``<name>_brier`` and ``<name>_log_loss`` over the test games.

    They are NULL where the predictor gave no prediction.
    """
    found = fold_predictions(rows, predictors, n_splits, min_train_frac)
    return found.groupBy("fold").pivot("predictor", list(predictors)).agg(
        brier_expr().alias("brier"), log_loss_expr().alias("log_loss"))
