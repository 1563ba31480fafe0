"""The stream's archive of pulls and its quote history under replays, late rows and stops."""

from __future__ import annotations

import pytest

from diamondlake.operators import markets as mk
from diamondlake.plans import markets as jobs
from diamondlake.plans.common import feed, games
from diamondlake.plans.warehouse import Warehouse
from landed import data_root


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_quotes_gain_games_that_arrive_later(spark, sf):
    root = data_root(sf)
    pulls, codes = (feed(spark, root, name) for name in ("market_pulls", "team_codes"))
    early = games(spark, root).where("game_pk % 2 = 0")
    wh = Warehouse.fresh(spark)
    jobs.store_quotes(mk.normalize_quotes(pulls, codes, early), wh)
    before = spark.read.parquet(wh.quotes).where("game_pk is null").count()
    gained = jobs.rematch_job(spark, wh, games(spark, root))
    stored = spark.read.parquet(wh.quotes)
    assert gained == before - stored.where("game_pk is null").count() > 0
    assert stored.count() == pulls.count()
    assert jobs.rematch_job(spark, wh, games(spark, root)) == 0
