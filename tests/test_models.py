"""The home-win model: time splits, quality against simple baselines and bounded outputs."""

from __future__ import annotations

import dataclasses
import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from landed import data_root
from diamondlake.operators import comparison
from diamondlake.operators import models as md
from diamondlake.plans import models as jobs
from diamondlake.plans.warehouse import Warehouse


def test_calibration_split_needs_fifty_fit_rows(spark):
    with pytest.raises(md.TooFewRows):
        jobs.calibration_split(spark, data_root("sf0.001")).collect()


def test_time_index_orders_by_date_then_key(spark):
    rows = [(5, dt.date(2024, 4, 2)), (9, dt.date(2024, 4, 1)), (1, dt.date(2024, 4, 2)),
            (7, dt.date(2024, 4, 1)), (3, dt.date(2024, 4, 3))]
    df = spark.createDataFrame(rows, "game_pk bigint, game_date date")
    got = {r["game_pk"]: r["_pos"] for r in md.time_index(df).collect()}
    assert got == {7: 0, 9: 1, 1: 2, 5: 3, 3: 4}


def test_training_frame_keeps_every_game(spark):
    root = data_root("sf0.01")
    frame = jobs.training_frame(spark, root)
    n_games = spark.read.parquet(f"{root}/schedule_raw.parquet").select("game_id").distinct().count()
    assert frame.count() == n_games == frame.select("game_pk").distinct().count()
    assert frame.where(F.col("home_k_pct_30").isNotNull()).count() > 0


@pytest.fixture(scope="module")
def fitted(spark):
    root = data_root("sf0.1")
    rows = jobs.model_rows(spark, root).cache()
    decided = rows.where(F.col("home_win").isNotNull())
    cutoff = jobs.default_cutoff(decided)
    model = jobs.fit_job(spark, rows, cutoff)
    return rows, decided, cutoff, model


def test_fit_beats_constant_and_stays_bounded(spark, fitted):
    rows, decided, cutoff, model = fitted
    train = decided.where(F.col("game_date") < F.lit(cutoff)).toPandas()
    pred = model.predict(decided.where(F.col("game_date") >= F.lit(cutoff))).toPandas()
    assert len(pred) > 0
    assert pred["p_home"].between(0.02, 0.98).all()
    y = pred["home_win"].to_numpy(dtype=float)
    brier = np.mean((pred["p_home"] - y) ** 2)
    constant = np.mean((train["home_win"].mean() - y) ** 2)
    assert brier < 0.25
    assert brier < constant


def test_predictions_are_monotone_in_raw_score(spark, fitted):
    rows, _, cutoff, model = fitted
    scored = md.raw_score(model.trees, rows.where(F.col("game_date") >= F.lit(cutoff)), model.features)
    out = model.predict(rows.where(F.col("game_date") >= F.lit(cutoff))).select("game_pk", "p_home") \
        .join(scored.select("game_pk", "raw"), "game_pk").toPandas().sort_values("raw")
    assert (np.diff(out["p_home"].to_numpy()) >= -1e-12).all()
    assert out["p_home"].between(0.02, 0.98).all()


def test_walk_forward_model_meets_quality_gate(spark):
    got = jobs.walk_forward_model(spark, data_root("sf0.1")).first()
    assert got["n"] > 0
    assert got["brier"] < 0.25
    assert got["log_loss"] < np.log(2)
    assert got["ece"] < 0.07


def _synthetic_rows(spark, n):
    # Made-up games for the test: dates one per row, alternating outcomes, random features.
    rng = np.random.default_rng(3)
    start = dt.date(2024, 4, 1)
    rows = [(i, start + dt.timedelta(days=i), 2024, int(i % 2),
             *[float(v) for v in rng.random(len(md.FEATURES))]) for i in range(n)]
    schema = "game_pk bigint, game_date date, season int, home_win int, " + ", ".join(
        f"{c} double" for c in md.FEATURES)
    return spark.createDataFrame(rows, schema)


def test_fit_needs_fifty_training_rows_and_known_features(spark):
    one_list = (md.FEATURES,)
    with pytest.raises(md.TooFewRows):
        md.fit_win_model(_synthetic_rows(spark, 49))
    with pytest.raises(ValueError, match="no_such_column"):
        md.fit_win_model(_synthetic_rows(spark, 50), feature_lists=[("no_such_column",)])
    model = md.fit_win_model(_synthetic_rows(spark, 50), md.TreeParams(n_trees=5), one_list)
    out = model.predict(_synthetic_rows(spark, 10)).toPandas()
    assert out["p_home"].between(0.02, 0.98).all()


def test_a_stored_model_predicts_as_the_fitted_one(spark, fitted):
    rows, _, cutoff, model = fitted
    wh = Warehouse.fresh(spark)
    jobs.store_model(spark, model, wh)
    loaded = jobs.load_model(spark, cutoff, wh)
    assert loaded.features == model.features and jobs.stored_cutoffs(spark, wh) == [cutoff]
    assert loaded.predict(rows).select("game_pk", "p_home").exceptAll(
        model.predict(rows).select("game_pk", "p_home")).isEmpty()
    assert jobs.load_model(spark, dt.date(1999, 1, 1), wh) is None


def test_games_get_the_newest_model_before_them(spark, fitted):
    rows, _, _, model = fitted
    wh = Warehouse.fresh(spark)
    assert jobs.forecast_games(spark, rows, wh).where("p_home is not null").isEmpty()
    for cutoff in (dt.date(2023, 1, 1), dt.date(2024, 1, 1)):
        jobs.store_model(spark, dataclasses.replace(model, cutoff=cutoff), wh)
    found = jobs.forecast_games(spark, rows, wh)
    assert found.exceptAll(jobs.forecast_games(spark, rows, wh)).isEmpty()
    want = rows.join(model.predict(rows).select("game_pk", "p_home"), "game_pk").select(
        "game_pk", F.expr("""case when game_date >= '2024-01-01' then date'2024-01-01'
                             when game_date >= '2023-01-01' then date'2023-01-01' end""")
        .alias("model_cutoff"), "p_home") \
        .withColumn("p_home", F.when(F.col("model_cutoff").isNotNull(), F.col("p_home")))
    assert found.count() == rows.count() and found.exceptAll(want).isEmpty()


def test_predictors_share_folds_and_never_see_an_outcome(spark):
    rows = _synthetic_rows(spark, 120)
    seen = {}

    def peeking(train, test):
        assert "home_win" not in test.columns
        seen[train.count()] = test.count()
        return test.select("game_pk", F.lit(0.25).alias("p"))

    found = comparison.compare_predictors(
        rows, {"own": peeking, "rate": comparison.home_rate, "model": comparison.win_model(("elo_home",)),
               "column": comparison.from_column("elo_home")}, 2, 0.3)
    got = {row["fold"]: row for row in found.collect()}
    assert seen == {36: 42, 78: 42}
    assert got[1]["model_brier"] is None and got[2]["model_brier"] is not None
    assert got[1]["own_brier"] == got[2]["own_brier"] == (0.75 ** 2 + 0.25 ** 2) / 2
    assert abs(got[1]["rate_log_loss"] - np.log(2)) < 1e-9
