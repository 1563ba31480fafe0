"""Every job that has a SQL restatement beside it returns the same rows as DuckDB running that
SQL over the same Parquet files (tiny scale and the copy with nulls, repeats and odd keys)."""

from __future__ import annotations

import importlib
import inspect

import pytest

from landed import data_root
from oracle import assert_same

PLAN_MODULES = ["pitching", "schedule", "identity", "markets", "ratings", "ingest", "reports",
                "models", "betting", "players", "audit", "pregame"]


def _jobs():
    for name in PLAN_MODULES:
        try:
            mod = importlib.import_module(f"diamondlake.plans.{name}")
        except ModuleNotFoundError:
            continue
        for attr in sorted(dir(mod)):
            if not attr.endswith("_SQL"):
                continue
            fn = getattr(mod, attr[: -len("_SQL")].lower(), None)
            if fn is None or not inspect.isfunction(fn) or fn.__module__ != mod.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] != ["spark", "root"]:
                continue
            for sf in SCALES.get(fn.__name__, ("sf0.001", "odd")):
                yield pytest.param(fn, getattr(mod, attr), sf, id=f"{name}.{fn.__name__}-{sf}")


# Jobs that need more rows than the tiniest scale holds (the calibration split needs at least
# 50 fitting rows and fails below that).
SCALES = {"calibration_split": ("sf0.01", "odd")}


@pytest.mark.parametrize("job,sql,sf", list(_jobs()))
def test_matches_restatement(spark, job, sql, sf):
    root = data_root(sf)
    assert_same(job(spark, root), sql, root)
