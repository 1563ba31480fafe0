"""Per-quote betting numbers against a plain-Python computation of the same rules, and the
fee's decimal rounding."""

from __future__ import annotations

import math
from decimal import ROUND_CEILING, Decimal

import pytest
from pyspark.sql import functions as F

from landed import data_root
from diamondlake.operators import markets as mk
from diamondlake.operators import ratings as rt
from diamondlake.operators.betting import scores_by_gap
from diamondlake.plans import betting
from diamondlake.plans import markets as jobs
from diamondlake.plans.common import games


def _fee(price: float, contracts: int, rate: str = "0.07") -> Decimal:
    p = Decimal(str(round(price, 4)))
    cents = (Decimal(rate) * contracts * p * (1 - p) * 100).to_integral_value(ROUND_CEILING)
    return cents / 100


def test_fee_rounds_up_to_the_cent_without_float_error(spark):
    df = spark.createDataFrame([(0.5,), (0.56,), (0.01,)], "p double")
    got = [r[0] for r in df.select(mk.order_fee(F.col("p"), 100)).collect()]
    assert got == [Decimal("1.75"), Decimal("1.73"), Decimal("0.07")]
    assert got == [_fee(p, 100) for p in (0.5, 0.56, 0.01)]


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_quote_edge_matches_plain_python(spark, sf):
    root = data_root(sf)
    got = jobs.quote_edge(spark, root).toPandas()
    probs = {r["game_pk"]: r["p_home"]
             for r in rt.elo_probabilities(games(spark, root)).select("game_pk", "p_home").collect()}
    quotes = jobs.quotes_from_feeds(spark, root).where(
        F.col("game_pk").isNotNull() & F.col("is_home").isNotNull()
        & (F.col("yes_ask") > 0) & (F.col("yes_ask") < 1)).toPandas()
    quotes = quotes[quotes["game_pk"].isin(list(probs))]
    assert len(got) == len(quotes) > 0
    want = []
    for q in quotes.itertuples():
        p = probs[q.game_pk] if q.is_home else 1 - probs[q.game_pk]
        price = round(q.yes_ask, 4)
        fee = _fee(q.yes_ask, 1)
        kelly = (p - price) / (1 - price)
        want.append((q.ticker, str(q.pulled_at), round(p, 9), price, fee,
                     round((p - price) - float(fee) / (1 - price), 9), round(kelly, 9),
                     round(min(kelly * 0.25, 0.05) if kelly > 0 else 0.0, 9),
                     bool(p >= 0.55 and kelly > 0)))
    have = [(r.ticker, str(r.pulled_at), round(r.p_model, 9), r.price, r.fee, round(r.edge, 9),
             round(r.kelly, 9), round(r.stake_fraction, 9), bool(r.passes_gates))
            for r in got.itertuples()]
    assert sorted(have) == sorted(want)
    assert not any(math.isnan(x[2]) for x in have)


def test_gap_between_model_and_closing_quote(spark):
    root = data_root("sf0.001")
    found = betting.closing_line_divergence(spark, root).toPandas()
    quoted = betting.closing_quotes(spark, root).toPandas()
    assert sorted(found["game_pk"]) == sorted(quoted["game_pk"]) and len(found) > 0
    assert ((found["p_model"] - found["p_market"] - found["gap"]).abs() < 1e-12).all()
    assert ((found["model_score"] - (found["p_model"] - found["home_win"]) ** 2).abs() < 1e-12).all()
    by_gap = scores_by_gap(spark.createDataFrame(found)).toPandas()
    assert by_gap["games"].sum() == len(found)
    assert abs((by_gap["games"] * by_gap["market_score"]).sum() - found["market_score"].sum()) < 1e-9
