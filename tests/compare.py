"""Result comparison used by the tests: Spark output vs. reference SQL in DuckDB."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import numpy as np
import pandas as pd

TABLES = [
    "locker_rentals", "port_crossings", "dog_listings", "bike_counts", "bike_counters",
    "survey_responses", "store_orders", "athlete_seasons", "grocery_products",
    "country_codes", "life_expectancy", "dog_status_changes",
]


def duck(data_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None or v is pd.NaT or v is pd.NA:
        return None
    if isinstance(v, np.datetime64):
        return None if np.isnat(v) else pd.Timestamp(v).to_pydatetime()
    if isinstance(v, np.floating):
        v = float(v)
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if hasattr(v, "tolist"):
        return _norm(v.tolist())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, bool):
        return v
    if isinstance(v, (int,)) or (hasattr(v, "dtype") and "int" in str(getattr(v, "dtype", ""))):
        return int(v)
    return v


def rows_of(frame: pd.DataFrame, columns: list[str]) -> list[tuple]:
    frame = frame[columns]
    out = []
    for rec in frame.itertuples(index=False, name=None):
        out.append(tuple(_norm(x) for x in rec))
    return out


def _key(row):
    return tuple((x is None, str(type(x).__name__) if x is None else "", x if not isinstance(x, float) else round(x, 6)) for x in row)


def _same(a, b, tol):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, dt.date) and isinstance(b, dt.date):
        a2 = a if isinstance(a, dt.datetime) else dt.datetime(a.year, a.month, a.day)
        b2 = b if isinstance(b, dt.datetime) else dt.datetime(b.year, b.month, b.day)
        return a2 == b2
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool) and not isinstance(b, bool):
        return math.isclose(float(a), float(b), rel_tol=tol, abs_tol=tol)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_same(x, y, tol) for x, y in zip(a, b))
    return a == b


def assert_frames_match(spark_df, expected: pd.DataFrame, tol: float = 1e-6, columns: list[str] | None = None):
    columns = columns or list(spark_df.columns)
    got = rows_of(spark_df.toPandas(), columns)
    exp_cols = {c.upper(): c for c in expected.columns}
    want = rows_of(expected.rename(columns={v: k for k, v in exp_cols.items()}), [c.upper() for c in columns]) if all(
        c.upper() in exp_cols for c in columns) else rows_of(expected, columns)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    got_sorted = sorted(got, key=_key)
    want_sorted = sorted(want, key=_key)
    for g, w in zip(got_sorted, want_sorted):
        assert len(g) == len(w)
        assert all(_same(x, y, tol) for x, y in zip(g, w)), f"row differs:\n got  {g}\n want {w}"
