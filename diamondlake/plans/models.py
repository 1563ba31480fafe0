"""Model jobs: the training frame, the calibration split, fitting and applying the calibrated
boosted-tree home-win model, and its walk-forward evaluation."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from diamondlake.operators import comparison as cmp
from diamondlake.operators import evaluation as ev
from diamondlake.operators import models as md
from diamondlake.operators import pregame as pre
from diamondlake.operators import rollups
from diamondlake.operators.features import attach_game_order
from diamondlake.operators.identity import stack_home_away
from diamondlake.operators.ratings import elo_probabilities
from diamondlake.plans.common import GAMES_SQL, feed, games, pitches, with_views
from diamondlake.plans.identity import team_crosswalk_rows
from diamondlake.plans.pitching import team_form
from diamondlake.plans.warehouse import Warehouse
from diamondlake.session import scratch_path
from diamondlake.sources.tables import table_exists

N_SPLITS = 5
MIN_TRAIN_FRAC = 0.3


def training_rows(spark: SparkSession, root: str) -> DataFrame:
    return md.training_rows(games(spark, root), team_form(spark, root),
                            team_crosswalk_rows(spark, root))


def model_rows(spark: SparkSession, root: str) -> DataFrame:
    """Every game, played or not, with both teams' form, ratings and Elo probability before it."""
    all_games = games(spark, root).cache()
    sides = pre.game_sides(all_games, stack_home_away(all_games, feed(spark, root, "pitch_feed")))
    form = pre.team_form_before(
        sides, attach_game_order(rollups.team_game_stats(pitches(spark, root)), all_games))
    by_game = form.groupBy("game_pk").agg(*(
        F.max(F.when(F.col("side") == side, F.col(name))).alias(f"{side}_{name}")
        for side in ("home", "away") for name in md.SIDE_MEASURES))
    elo = elo_probabilities(all_games).select("game_pk", F.col("p_home").alias("elo_home"),
                                              "home_rating", "away_rating")
    rows = all_games.select("game_pk", "game_date", "season", "home_win") \
        .join(by_game, "game_pk", "left").join(elo, "game_pk", "left")
    # Fits read these few columns of each game many times over.
    path = scratch_path(spark, "model-rows")
    rows.write.parquet(path)
    all_games.unpersist()
    return spark.read.parquet(path)


def training_frame(spark: SparkSession, root: str) -> DataFrame:
    """Per game: date, home-win label and both teams' trailing 30-game form."""
    return training_rows(spark, root).select(
        "game_pk", "game_date", "home_win", "home_k_pct_30", "home_xwoba_30", "away_k_pct_30",
        "away_xwoba_30")


def calibration_split(spark: SparkSession, root: str) -> DataFrame:
    """Decided games cut by time into a fitting slice and a later calibration quarter."""
    decided = games(spark, root).where(F.col("home_win").isNotNull()).select("game_pk",
                                                                            "game_date")
    return md.calibration_split(decided).select("game_pk", "slice", "cutoff")


def default_cutoff(decided: DataFrame) -> dt.date:
    """The first test date of the last walk-forward fold over the decided rows."""
    folds = ev.walk_forward_folds(decided, N_SPLITS, MIN_TRAIN_FRAC)
    return folds.agg(F.max("test_start")).first()[0]


def store_model(spark: SparkSession, model: md.WinModel, wh: Warehouse) -> str:
    """Save the trees under the model's cutoff date, with its features and calibration knots."""
    path = f"{wh.models}/cutoff={model.cutoff}"
    model.trees.write().overwrite().save(f"{path}/trees")
    knots = [(float(x), float(y)) for x, y in zip(model.knots_x, model.knots_y)]
    spark.createDataFrame(
        [(model.cutoff, list(model.features), knots)],
        "cutoff date, features array<string>, knots array<struct<raw:double,p_home:double>>") \
        .coalesce(1).write.mode("overwrite").parquet(f"{path}/calibration")
    return path


def load_model(spark: SparkSession, cutoff: dt.date, wh: Warehouse) -> md.WinModel | None:
    """The model stored for a cutoff date, or None."""
    path = f"{wh.models}/cutoff={cutoff}"
    if not table_exists(spark, f"{path}/calibration"):
        return None
    from pyspark.ml.classification import GBTClassificationModel

    stored = spark.read.parquet(f"{path}/calibration").first()
    return md.WinModel(GBTClassificationModel.load(f"{path}/trees"),
                       np.array([knot["raw"] for knot in stored["knots"]]),
                       np.array([knot["p_home"] for knot in stored["knots"]]), None,
                       tuple(stored["features"]), cutoff)


def stored_cutoffs(spark: SparkSession, wh: Warehouse) -> list[dt.date]:
    """The cutoff dates of all stored models, in order."""
    if not table_exists(spark, wh.models):
        return []
    found = spark.read.parquet(f"{wh.models}/cutoff=*/calibration").select("cutoff")
    return sorted(row["cutoff"] for row in found.collect())


def fit_job(spark: SparkSession, rows: DataFrame, cutoff: dt.date,
            wh: Warehouse | None = None) -> md.WinModel:
    """Fit on the decided rows before ``cutoff`` and store the model when a warehouse is given."""
    train = rows.where((F.col("game_date") < F.lit(cutoff)) & F.col("home_win").isNotNull())
    model = md.fit_win_model(train)
    model.cutoff = cutoff
    if wh is not None:
        store_model(spark, model, wh)
    return model


def fit_win_model(spark: SparkSession, root: str, cutoff: dt.date | None = None) -> DataFrame:
    """Fit on games before the cutoff and give each later decided game its probability."""
    rows = model_rows(spark, root)
    decided = rows.where(F.col("home_win").isNotNull())
    cutoff = cutoff or default_cutoff(decided)
    model = fit_job(spark, rows, cutoff, Warehouse.fresh(spark))
    later = decided.where(F.col("game_date") >= F.lit(cutoff))
    return model.predict(later).select("game_pk", "p_home")


def predict_home_win(spark: SparkSession, root: str, cutoff: dt.date | None = None,
                     wh: Warehouse | None = None) -> DataFrame:
    """Every game (any status) from the cutoff on, scored by the model fitted before it.

    A model that ``wh`` holds for the cutoff is used; otherwise one is fitted and stored there.
    """
    rows = model_rows(spark, root)
    decided = rows.where(F.col("home_win").isNotNull())
    cutoff = cutoff or default_cutoff(decided)
    wh = wh or Warehouse.fresh(spark)
    model = load_model(spark, cutoff, wh) or fit_job(spark, rows, cutoff, wh)
    return model.predict(rows.where(F.col("game_date") >= F.lit(cutoff))).select("game_pk",
                                                                               "p_home")


def walk_forward_model(spark: SparkSession, root: str) -> DataFrame:
    """Pooled n, Brier, log loss and calibration error of the model over all test folds.

    A fold with too few earlier games for a fit gets their bounded home-win share.
    """
    decided = model_rows(spark, root).where(F.col("home_win").isNotNull())
    found = cmp.fold_predictions(decided, {"model": cmp.win_model(or_rate=True)}, N_SPLITS,
                                 MIN_TRAIN_FRAC)
    return ev.evaluate(found)


# What the compared model learns from: the training frame's form and both ratings.
COMPARED_FEATURES = ("home_k_pct_30", "home_xwoba_30", "away_k_pct_30", "away_xwoba_30",
                     "home_rating", "away_rating")


def predictor_comparison(spark: SparkSession, root: str,
                         predictors: Mapping[str, cmp.Predictor] | None = None,
                         features: Sequence[str] = COMPARED_FEATURES) -> DataFrame:
    """Score predictors on the same walk-forward folds, one row per fold.

    By default the home-win rate, Elo and the calibrated model with the given features are compared.
    """
    decided = model_rows(spark, root).where(F.col("home_win").isNotNull())
    predictors = predictors or {"rate": cmp.home_rate, "elo": cmp.from_column("elo_home"),
                                "model": cmp.win_model(features)}
    scores = cmp.compare_predictors(decided, predictors, N_SPLITS, MIN_TRAIN_FRAC)
    return ev.walk_forward_folds(decided, N_SPLITS, MIN_TRAIN_FRAC) \
        .select("fold", "test_start", "n_train", "n_test").join(scores, "fold", "left").drop("fold")


def fit_season_models(spark: SparkSession, rows: DataFrame, wh: Warehouse) -> list[dt.date]:
    """Fit and store a model for 1 January of each year with games, from all games before it.

    Years with too few earlier games get none. Returns the cutoff dates of the new models.
    """
    years = [row[0] for row in rows.select(F.year("game_date")).distinct().collect() if row[0]]

    def fit(year: int) -> dt.date | None:
        try:
            return fit_job(spark, rows, dt.date(year, 1, 1), wh).cutoff
        except md.TooFewRows:
            return None

    with ThreadPoolExecutor(cmp.PARALLEL_FITS) as pool:
        return sorted(cutoff for cutoff in pool.map(fit, years) if cutoff)


def forecast_games(spark: SparkSession, rows: DataFrame, wh: Warehouse) -> DataFrame:
    """Every game's probability from the newest stored model whose cutoff is not after its date.

    Games before all models, or without a date, get NULLs. Nothing is fitted.
    """
    cutoffs = stored_cutoffs(spark, wh)
    day = F.col("game_date")
    first = day.isNull() | (day < F.lit(cutoffs[0])) if cutoffs else F.lit(True)
    found = rows.where(first).select("game_pk", F.lit(None).cast("date").alias("model_cutoff"),
                                     F.lit(None).cast("double").alias("p_home"))
    for cutoff, until in zip(cutoffs, [*cutoffs[1:], None]):
        its = rows.where((day >= F.lit(cutoff)) & (day < F.lit(until) if until else F.lit(True)))
        found = found.unionByName(load_model(spark, cutoff, wh).predict(its).select(
            "game_pk", F.lit(cutoff).alias("model_cutoff"), "p_home"))
    return found


def season_forecasts(spark: SparkSession, root: str) -> DataFrame:
    """Store one model per season, then forecast all games with the newest one before each."""
    rows, wh = model_rows(spark, root), Warehouse.fresh(spark)
    fit_season_models(spark, rows, wh)
    return forecast_games(spark, rows, wh)


# ---------------------------------------------------------------- SQL restatements

CALIBRATION_SPLIT_SQL = with_views(GAMES_SQL, """
decided AS (SELECT game_pk, game_date, row_number() OVER (ORDER BY game_date, game_pk) - 1 AS i,
                   count(*) OVER () AS n FROM games WHERE home_win IS NOT NULL),
sliced AS (SELECT *, CASE WHEN i >= n - greatest(1, CAST(ceil(0.25 * n) AS BIGINT))
                          THEN 'calib' ELSE 'fit' END AS slice FROM decided)
""", body="""
SELECT game_pk, slice, (SELECT min(game_date) FROM sliced WHERE slice = 'calib') AS cutoff
FROM sliced""")
