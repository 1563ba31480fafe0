"""Jobs whose output is checked by property rather than SQL: leaderboard column naming, the
backfill's row counts and rerun stability, and the daily slate card."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from landed import data_root
from diamondlake.operators import normalize as nz
from diamondlake.plans import ingest, slate
from diamondlake.plans.common import feed

SAFE = re.compile(r"^[a-z_][a-z0-9_]*$")


def test_headers_become_safe_unique_names():
    headers = ["wRC+", "K%", "BB/K", "1B", "O-Swing% (sc)", "Team", "( )", "team", "team_2"]
    names = nz.column_names(headers)
    assert names[:5] == ["wrc_plus", "k_pct", "bb_per_k", "n_1b", "o_less_swing_pct_sc"]
    assert names == nz.column_names(headers) and len(set(names)) == len(headers)
    assert all(SAFE.match(name) for name in names)


def test_leaderboard_names_are_safe_and_unique(spark):
    out = ingest.normalize_team_seasons(spark, data_root("odd"))
    assert len(set(out.columns)) == len(out.columns)
    assert all(SAFE.match(c) for c in out.columns)
    board = feed(spark, data_root("odd"), "team_batting_board")
    assert out.count() == board.count()
    assert out.where(F.col("team").contains("<")).count() == 0
