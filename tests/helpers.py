"""Result comparison helpers: DuckDB over the same Parquet tables, normalised rows."""

from __future__ import annotations

import math
import os

import duckdb
import numpy as np
import pandas as pd


def norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return int(v) if v.is_integer() and abs(v) < 2**53 else v
    if isinstance(v, (np.ndarray, list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple((k, norm(x)) for k, x in v.items())
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (np.floating,)):
        return norm(float(v))
    if isinstance(v, np.bool_):
        return bool(v)
    if hasattr(v, "as_tuple"):
        return norm(float(v))
    if hasattr(v, "isoformat"):  # DuckDB hands over dates as midnight
        ts = pd.Timestamp(v)
        if ts.tzinfo is None:
            ts = ts.tz_localize("UTC")
        return ts.tz_convert("UTC").isoformat()
    return v


def rows(pdf: pd.DataFrame) -> list[tuple]:
    return sorted((tuple(norm(v) for v in r) for r in pdf.itertuples(index=False, name=None)), key=repr)


def duck(tables_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for f in os.listdir(tables_dir):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{tables_dir}/{f}')")
    return con.execute(sql).df()


def assert_same(df, tables_dir: str, sql: str) -> None:
    want = duck(tables_dir, sql)
    got = df.toPandas()
    assert list(got.columns) == list(want.columns)
    a, b = rows(got), rows(want)
    assert len(a) == len(b)
    assert a == b
