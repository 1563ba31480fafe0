"""Elo, forecast scores and calibration checked against plain-Python brute force."""

from __future__ import annotations

import datetime as dt
import math

import duckdb
import numpy as np
import pytest

from landed import data_root
from diamondlake.operators import evaluation as ev
from diamondlake.operators import ratings as rt
from diamondlake.plans import ratings as jobs
from diamondlake.plans.common import GAMES_SQL, with_views


def brute_elo(games, k=20.0, home_adv=30.0, initial=1500.0, scale=400.0):
    """Per game_pk: (p, home rating, away rating), walking games in (date, game_pk) order."""
    ratings, out = {}, {}
    for g in sorted(games, key=lambda g: (g["game_date"], g["game_pk"])):
        rh = ratings.get(g["home_team_id"], initial)
        ra = ratings.get(g["away_team_id"], initial)
        p = 1.0 / (1.0 + 10.0 ** (-(rh + home_adv - ra) / scale))
        out[g["game_pk"]] = (p, rh, ra)
        if g["home_win"] is not None and not (isinstance(g["home_win"], float)
                                              and math.isnan(g["home_win"])):
            d = k * (g["home_win"] - p)
            ratings[g["home_team_id"]] = rh + d
            ratings[g["away_team_id"]] = ra - d
    return out, ratings


def games_rows(root):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    con.execute(f"CREATE VIEW schedule_raw AS SELECT * FROM read_parquet('{root}/schedule_raw.parquet')")
    df = con.execute(with_views(GAMES_SQL, body="SELECT * FROM games")).df()
    rows = df.to_dict("records")
    for r in rows:
        r["home_win"] = None if r["home_win"] is None or r["home_win"] != r["home_win"] else int(r["home_win"])
    return rows


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_elo_matches_brute_force(spark, sf):
    root = data_root(sf)
    want, final = brute_elo(games_rows(root))
    got = {r["game_pk"]: r for r in jobs.elo_probabilities(spark, root).collect()}
    assert set(got) == set(want)
    for pk, (p, rh, ra) in want.items():
        assert got[pk]["p_home"] == pytest.approx(p, abs=1e-12)
        assert got[pk]["home_rating"] == pytest.approx(rh, abs=1e-9)
        assert got[pk]["away_rating"] == pytest.approx(ra, abs=1e-9)
    ratings = {r["team_id"]: r["rating"] for r in jobs.elo_ratings(spark, root).collect()}
    teams = {g["home_team_id"] for g in games_rows(root)} | {g["away_team_id"] for g in games_rows(root)}
    assert set(ratings) == teams
    for team, rating in ratings.items():
        assert rating == pytest.approx(final.get(team, 1500.0), abs=1e-9)


def test_elo_groups_split_by_component_match_one_walk(spark):
    # Two made-up leagues that never meet, plus undecided games and a shared date.
    rows = [
        (1, dt.date(2024, 4, 1), 10, 11, 1), (2, dt.date(2024, 4, 1), 2010, 2011, 0),
        (3, dt.date(2024, 4, 2), 11, 12, None), (4, dt.date(2024, 4, 2), 2011, 2010, 1),
        (5, dt.date(2024, 4, 3), 12, 10, 0), (6, dt.date(2024, 4, 3), 10, 11, 1),
    ]
    df = spark.createDataFrame(rows, "game_pk bigint, game_date date, home_team_id int, "
                                     "away_team_id int, home_win int")
    want, _ = brute_elo([dict(zip(["game_pk", "game_date", "home_team_id", "away_team_id",
                                   "home_win"], r)) for r in rows])
    got = {r["game_pk"]: r["p_home"] for r in rt.elo_probabilities(df).collect()}
    assert got == pytest.approx({k: v[0] for k, v in want.items()}, abs=1e-12)
    comps = {r["team_id"]: r["component"] for r in rt.team_components(df).collect()}
    assert comps == {10: 10, 11: 10, 12: 10, 2010: 2010, 2011: 2010}


def test_sweep_matches_separate_walks(spark):
    root = data_root("sf0.01")
    rows = games_rows(root)
    sweep = {(r["k"], r["home_adv"]): r for r in jobs.elo_parameter_sweep(spark, root).collect()}
    assert len(sweep) == 9
    for (k, h), r in sweep.items():
        want, _ = brute_elo(rows, k=k, home_adv=h)
        pairs = [(want[g["game_pk"]][0], g["home_win"]) for g in rows if g["home_win"] is not None]
        assert r["n"] == len(pairs)
        assert r["brier"] == pytest.approx(np.mean([(p - y) ** 2 for p, y in pairs]), rel=1e-9)
        assert r["log_loss"] == pytest.approx(np.mean([ev.log_loss_value(p, y) for p, y in pairs]),
                                              rel=1e-9)


def test_scores_and_reliability_match_numpy(spark):
    # Made-up forecasts on the bin edges, at 0 and 1, and repeated values.
    pairs = [(0.3, 1), (0.7, 0), (0.7, 1), (0.0, 0), (1.0, 1), (0.05, 0), (0.95, 1), (0.5, 1),
             (0.5, 0), (0.1, 0)]
    df = spark.createDataFrame(pairs, "p double, y int")
    p = np.array([a for a, _ in pairs])
    y = np.array([b for _, b in pairs], dtype=float)
    bins = np.array([sum(1 for i in range(1, 10) if i * 0.1 <= v) for v in p])
    table = {r["bin"]: r for r in ev.reliability_table(df).collect()}
    assert table[2]["n"] == 1 and table[6]["n"] == 2 and table[9]["n"] == 2
    ece = sum(abs(p[bins == b].mean() - y[bins == b].mean()) * (bins == b).sum()
              for b in set(bins)) / len(p)
    q = np.clip(p, 1e-15, 1 - 1e-15)
    one = ev.evaluate(df).first()
    assert one["n"] == len(p)
    assert one["brier"] == pytest.approx(np.mean((p - y) ** 2))
    assert one["log_loss"] == pytest.approx(np.mean(-(y * np.log(q) + (1 - y) * np.log(1 - q))))
    assert one["ece"] == pytest.approx(ece)
    assert ev.calibration_error(ev.reliability_table(df)).first()["ece"] == pytest.approx(ece)


def test_isotonic_matches_pav_and_is_monotone(spark):
    root = data_root("sf0.01")
    got = jobs.isotonic_calibration(spark, root).toPandas().sort_values("p_home")
    walked = jobs.decided_predictions(jobs.elo_walk(spark, root)).toPandas()
    xs, vs = ev.pav(walked["p"], walked["y"])
    want = np.interp(got["p_home"], xs, np.clip(vs, 0.02, 0.98))
    assert np.allclose(got["calibrated"], want, atol=1e-12)
    assert (np.diff(got["calibrated"].to_numpy()) >= -1e-15).all()
    assert got["calibrated"].between(0.02, 0.98).all()


def test_walk_forward_elo_pools_test_folds(spark):
    root = data_root("sf0.1")
    rows = [g for g in games_rows(root) if g["home_win"] is not None]
    want, _ = brute_elo(rows)
    dates = sorted({g["game_date"] for g in rows})
    warm = max(1, math.ceil(0.3 * len(dates)))
    test_dates = set(dates[warm:])
    pairs = [(want[g["game_pk"]][0], g["home_win"]) for g in rows if g["game_date"] in test_dates]
    got = jobs.walk_forward_elo(spark, root).first()
    assert got["n"] == len(pairs)
    assert got["brier"] == pytest.approx(np.mean([(p - y) ** 2 for p, y in pairs]), rel=1e-9)
    assert got["brier"] < 0.25
