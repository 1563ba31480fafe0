"""Compare a Spark result with an independent DuckDB restatement over the same Parquet files."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os
from decimal import Decimal

import duckdb
import numpy as np
import pandas as pd


def duckdb_frame(sql: str, root: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(glob.glob(os.path.join(root, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _canon(v, digits: int):
    if v is None or v is pd.NaT or v is pd.NA:
        return None
    if isinstance(v, (bool, np.bool_)):
        return bool(v)
    if isinstance(v, (int, np.integer)):
        return int(v)
    if isinstance(v, (float, np.floating, Decimal)):
        f = float(v)
        if math.isnan(f):
            return None
        if f.is_integer() and abs(f) < 2 ** 53:
            return int(f)
        return float(f"{f:.{digits}g}")
    if isinstance(v, pd.Timestamp):
        return v.isoformat(sep=" ")
    if isinstance(v, dt.datetime):
        return pd.Timestamp(v).isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple, np.ndarray)):
        return str([_canon(x, digits) for x in v])
    return str(v)


def canonical_rows(frame: pd.DataFrame, digits: int = 9) -> list[tuple]:
    rows = []
    for rec in frame.itertuples(index=False, name=None):
        rows.append(tuple(_canon(v, digits) for v in rec))
    return sorted(rows, key=lambda r: tuple((x is None, str(type(x)), x if x is not None else 0)
                                            for x in r))


def _date_like(frame: pd.DataFrame) -> pd.DataFrame:
    out = frame.copy()
    for c in out.columns:
        if str(out[c].dtype).startswith("datetime64"):
            s = out[c]
            if all((x is pd.NaT) or (x.hour == 0 and x.minute == 0 and x.second == 0
                                    and x.microsecond == 0) for x in s):
                out[c] = [None if x is pd.NaT else x.date() for x in s]
            else:
                out[c] = [None if x is pd.NaT else x for x in s]
    return out


def assert_same(spark_df, sql: str, root: str, digits: int = 9, date_cols: tuple = ()):
    """Same columns, same row multiset (floats compared to ``digits`` significant digits)."""
    got = spark_df.toPandas()
    want = duckdb_frame(sql, root)
    assert list(got.columns) == list(want.columns), (list(got.columns), list(want.columns))
    g = _date_like(got)
    w = _date_like(want)
    for c in date_cols:
        g[c] = [None if x is None or x is pd.NaT else pd.Timestamp(x).date() for x in g[c]]
        w[c] = [None if x is None or x is pd.NaT else pd.Timestamp(x).date() for x in w[c]]
    gr, wr = canonical_rows(g, digits), canonical_rows(w, digits)
    assert len(gr) == len(wr), f"row count {len(gr)} != {len(wr)}"
    bad = [(a, b) for a, b in zip(gr, wr) if a != b]
    assert not bad, f"{len(bad)} rows differ, first: {bad[:3]}"
