"""Comparison of a Spark result with a DuckDB result of the reference SQL."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import pandas as pd

TABLES = [
    "shopper_profiles", "account_book", "touchpoints", "upload_files", "campaign_catalog", "role_overrides",
    "documents",
]


def duck(base_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(base_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None or v is pd.NaT:
        return None
    if not isinstance(v, (list, tuple, dict)) and pd.api.types.is_scalar(v) and pd.isna(v):
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if isinstance(v, (pd.Timestamp, dt.datetime)):
        ts = pd.Timestamp(v)
        if ts.tzinfo is not None:
            ts = ts.tz_convert("UTC").tz_localize(None)
        return ts.to_pydatetime()
    if isinstance(v, dt.date):
        return dt.datetime(v.year, v.month, v.day)
    if hasattr(v, "tolist"):
        return _norm(v.tolist())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    return v


def rows_of(records, columns) -> list[tuple]:
    return sorted((tuple(_norm(r[c]) for c in columns) for r in records), key=lambda t: tuple((x is None, str(x)) for x in t))


def assert_same(spark_df, con, sql: str, key: list[str] | None = None, tol: float = 1e-6, abs_tol: float = 0.0) -> None:
    cols = spark_df.columns
    got = [r.asDict() for r in spark_df.collect()]
    want_df = con.execute(sql).df()
    assert list(want_df.columns) == cols, f"columns differ: {list(want_df.columns)} vs {cols}"
    want = want_df.to_dict("records")
    a, b = rows_of(got, cols), rows_of(want, cols)
    assert len(a) == len(b), f"row counts differ: spark {len(a)} vs sql {len(b)}"
    for x, y in zip(a, b):
        for c, u, v in zip(cols, x, y):
            if isinstance(u, float) and isinstance(v, (float, int)):
                assert abs(u - v) <= max(tol * max(1.0, abs(v)), abs_tol), f"{c}: {u} != {v} in {x} vs {y}"
            else:
                assert u == v, f"{c}: {u!r} != {v!r} in {x} vs {y}"
