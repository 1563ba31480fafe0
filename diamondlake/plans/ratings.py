"""Elo jobs: probabilities, final ratings, forecast scores, calibration and walk-forward checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from diamondlake.operators import evaluation as ev
from diamondlake.operators import ratings as rt
from diamondlake.plans.common import GAMES_SQL, games, with_views

N_SPLITS = 5
MIN_TRAIN_FRAC = 0.3


def elo_walk(spark: SparkSession, root: str) -> DataFrame:
    return rt.elo_probabilities(games(spark, root))


def decided_predictions(walked: DataFrame) -> DataFrame:
    """(game_pk, game_date, p, y) of the games with an outcome."""
    return walked.where(F.col("home_win").isNotNull()).select(
        "game_pk", "game_date", F.col("p_home").alias("p"), F.col("home_win").alias("y"))


def elo_probabilities(spark: SparkSession, root: str) -> DataFrame:
    """Each game's Elo home-win probability and both ratings going into it."""
    return elo_walk(spark, root).select("game_pk", "p_home", "home_rating", "away_rating")


def elo_ratings(spark: SparkSession, root: str) -> DataFrame:
    """Each team's Elo rating after its last game."""
    return rt.elo_ratings(elo_walk(spark, root))


def brier_score(spark: SparkSession, root: str) -> DataFrame:
    return ev.scores(decided_predictions(elo_walk(spark, root))).select("n", "brier")


def log_loss(spark: SparkSession, root: str) -> DataFrame:
    return ev.scores(decided_predictions(elo_walk(spark, root))).select("n", "log_loss")


def reliability_table(spark: SparkSession, root: str) -> DataFrame:
    return ev.reliability_table(decided_predictions(elo_walk(spark, root)))


def calibration_error(spark: SparkSession, root: str) -> DataFrame:
    return ev.calibration_error(ev.reliability_table(decided_predictions(elo_walk(spark, root))))


def evaluate_predictions(spark: SparkSession, root: str) -> DataFrame:
    return ev.evaluate(decided_predictions(elo_walk(spark, root)))


def isotonic_calibration(spark: SparkSession, root: str) -> DataFrame:
    """Elo probabilities of decided games mapped through a monotone fit bounded to [0.02, 0.98]."""
    pred = decided_predictions(elo_walk(spark, root)).cache()
    xs, ys = ev.isotonic_fit(pred)
    out = ev.isotonic_apply(pred, xs, ys, "p", "calibrated")
    return out.select("game_pk", F.col("p").alias("p_home"), "calibrated")


def walk_forward_folds(spark: SparkSession, root: str, n_splits: int = N_SPLITS,
                       min_train_frac: float = MIN_TRAIN_FRAC) -> DataFrame:
    decided = games(spark, root).where(F.col("home_win").isNotNull())
    return ev.walk_forward_folds(decided, n_splits, min_train_frac)


def walk_forward_elo(spark: SparkSession, root: str, n_splits: int = N_SPLITS,
                     min_train_frac: float = MIN_TRAIN_FRAC) -> DataFrame:
    """Pooled scores of the Elo forecasts over every walk-forward test fold.

    Elo forecasts only use earlier games, so one walk over all decided games gives every test
    fold's forecasts; the folds only select which forecasts are scored.
    """
    decided = games(spark, root).where(F.col("home_win").isNotNull())
    pred = decided_predictions(rt.elo_probabilities(decided))
    folded = ev.assign_folds(pred, n_splits, min_train_frac)
    return ev.scores(folded.where(F.col("fold") > 0))


def elo_parameter_sweep(spark: SparkSession, root: str) -> DataFrame:
    """n, Brier and log loss of Elo for each league and each (k, home_adv) of the grid."""
    walked = rt.elo_sweep(games(spark, root))
    pred = walked.where(F.col("home_win").isNotNull()).select(
        "league", "k", "home_adv", F.col("p_home").alias("p"), F.col("home_win").alias("y"))
    return ev.scores(pred, ["league", "k", "home_adv"])


# ---------------------------------------------------------------- SQL restatements

WALK_FORWARD_FOLDS_SQL = with_views(GAMES_SQL, """
per_date AS (SELECT game_date, count(*) AS n FROM games WHERE home_win IS NOT NULL GROUP BY 1),
ranked AS (SELECT *, row_number() OVER (ORDER BY game_date) - 1 AS i, count(*) OVER () AS d
           FROM per_date),
cut AS (SELECT *, greatest(1, CAST(ceil(d * 0.3) AS INTEGER)) AS warm FROM ranked),
sized AS (SELECT *, d - warm AS r, (d - warm) // 5 AS base, (d - warm) % 5 AS extra FROM cut),
folded AS (
  SELECT *, CASE WHEN i < warm THEN 0
                 WHEN i - warm < extra * (base + 1) THEN (i - warm) // (base + 1) + 1
                 ELSE extra + (i - warm - extra * (base + 1)) // base + 1 END AS fold
  FROM sized),
by_fold AS (SELECT fold, min(game_date) AS test_start, max(game_date) AS test_end,
                   sum(n) AS n_test FROM folded GROUP BY fold)
""", body="""
SELECT CAST(fold AS INTEGER) AS fold, test_start, test_end,
       CAST(COALESCE(sum(n_test) OVER (ORDER BY fold ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)
            AS BIGINT) AS n_train,
       CAST(n_test AS BIGINT) AS n_test
FROM by_fold QUALIFY fold > 0""")
