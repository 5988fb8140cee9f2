"""Helpers that compare a Spark result with a DuckDB reference statement."""

from __future__ import annotations

import datetime
import math
import os

import duckdb
import numpy as np
import pandas as pd

TABLES = ["grid_sites", "demand_readings", "site_weather", "generation_monthly", "landed_payloads", "accounts",
          "account_usage", "submitted_forecasts", "training_log"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (np.ndarray, list, tuple)):
        return [_norm(x) for x in v]
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, datetime.date) and not isinstance(v, datetime.datetime):
        return datetime.datetime(v.year, v.month, v.day)
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (np.floating,)):
        return None if np.isnan(v) else float(v)
    if isinstance(v, (np.bool_,)):
        return bool(v)
    return v


def _same(a, b, rel, abs_tol):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, list) or isinstance(b, list):
        return isinstance(a, list) and isinstance(b, list) and len(a) == len(b) and all(
            _same(x, y, rel, abs_tol) for x, y in zip(a, b))
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    if hasattr(a, "isoformat") and hasattr(b, "isoformat"):
        return pd.Timestamp(a) == pd.Timestamp(b)
    return a == b


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame, keys: list[str], rel: float = 1e-6,
                     abs_tol: float = 1e-6) -> None:
    """Same key set and, per key, the same values in every expected column."""
    cols = list(expected.columns)
    missing = [c for c in cols if c not in actual.columns]
    assert not missing, f"missing columns {missing}"
    a = [tuple(_norm(v) for v in r) for r in actual[cols].itertuples(index=False, name=None)]
    e = [tuple(_norm(v) for v in r) for r in expected[cols].itertuples(index=False, name=None)]
    idx = [cols.index(k) for k in keys]

    def key(row):
        return tuple(str(row[i]) for i in idx)

    am = {key(r): r for r in a}
    em = {key(r): r for r in e}
    assert len(am) == len(a), "duplicate keys in result"
    assert len(em) == len(e), "duplicate keys in the reference statement"
    only_a = set(am) - set(em)
    only_e = set(em) - set(am)
    assert not only_a and not only_e, f"{len(only_a)} extra and {len(only_e)} missing keys, e.g. {list(only_a)[:2]} {list(only_e)[:2]}"
    bad = []
    for k, er in em.items():
        ar = am[k]
        for c, x, y in zip(cols, ar, er):
            if not _same(x, y, rel, abs_tol):
                bad.append((k, c, x, y))
    assert not bad, f"{len(bad)} differing values, e.g. {bad[:5]}"
