"""Comparing a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import math

import duckdb
import numpy as np
import pandas as pd

TABLES = ("price_bars", "security_master", "bar_batches", "market_holidays")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, (np.floating,)):
        f = float(v)
        return None if math.isnan(f) else f
    if isinstance(v, pd.Timestamp):
        if v is pd.NaT:
            return None
        return v.tz_convert("UTC").tz_localize(None).to_pydatetime() if v.tzinfo else v.to_pydatetime()
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.astimezone(__import__("datetime").timezone.utc).replace(tzinfo=None)
    if isinstance(v, (list, np.ndarray)):
        return tuple(v)
    if v is pd.NaT:
        return None
    return v


def _rows(records, columns):
    return [tuple(_norm(r[c]) for c in columns) for r in records]


def _key(row):
    return tuple((0, "") if v is None else (1, round(v, 4) if isinstance(v, float) else v)
                 for v in row)


def _close(a, b, tol):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return abs(float(a) - float(b)) <= tol * max(1.0, abs(float(a)), abs(float(b)))
    return a == b


def mismatches(spark_df, sql: str, data_dir: str, tol: float = 1e-6, columns=None):
    """Rows of the Spark result and of the SQL that do not pair up, as two lists."""
    columns = columns or spark_df.columns
    got = _rows([r.asDict() for r in spark_df.collect()], columns)
    con = duck(data_dir)
    res = con.execute(sql)
    names = [d[0] for d in res.description]
    want = _rows([dict(zip(names, r)) for r in res.fetchall()], columns)
    got.sort(key=_key)
    want.sort(key=_key)
    if len(got) != len(want):
        return got, want
    bad_g, bad_w = [], []
    for g, w in zip(got, want):
        if not all(_close(a, b, tol) for a, b in zip(g, w)):
            bad_g.append(g)
            bad_w.append(w)
    return bad_g, bad_w
