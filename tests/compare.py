"""Helpers to compare a Spark result with a DuckDB statement over the same tables."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLES = ["samples", "responses", "report_history", "report_requests", "saved_reports"]


def duck(base: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        p = os.path.join(base, f"{t}.parquet")
        if os.path.exists(p):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        if math.isinf(v):
            return v
        return v
    if isinstance(v, pd.Timestamp):
        return v.tz_localize(None) if v.tzinfo is not None else v
    if hasattr(v, "tolist"):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple((k, _norm(x)) for k, x in v.items())
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    return v


def _sort_key(r):
    return tuple((x is None, f"{x:.3f}" if isinstance(x, float) else str(x)) for x in r)


def rows(records) -> list:
    out = [tuple(_norm(v) for v in r) for r in records]
    return sorted(out, key=_sort_key)


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, (float, int)) or isinstance(b, float) and isinstance(a, (float, int)):
        return math.isclose(a, b, rel_tol=1e-7, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def same(a: list, b: list) -> bool:
    return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))


def spark_rows(df) -> list:
    recs = []
    for r in df.collect():
        vals = []
        for v in r:
            if hasattr(v, "asDict"):
                v = tuple(v)
            if isinstance(v, list):
                v = [tuple(x) if hasattr(x, "asDict") else x for x in v]
            if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
                v = v.replace(tzinfo=None)
            vals.append(v)
        recs.append(vals)
    return rows(recs)


def duck_rows(con, sql: str) -> list:
    res = con.execute(sql)
    recs = []
    for r in res.fetchall():
        vals = []
        for v in r:
            if isinstance(v, list):
                v = [tuple(x.values()) if isinstance(x, dict) else x for x in v]
            if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
                v = v.replace(tzinfo=None)
            vals.append(v)
        recs.append(vals)
    return rows(recs)


def assert_same(df, con, sql: str, limit_show: int = 5):
    a, b = spark_rows(df), duck_rows(con, sql)
    if not same(a, b):
        sa, sb = set(a), set(b)
        only_a = sorted(sa - sb, key=str)[:limit_show]
        only_b = sorted(sb - sa, key=str)[:limit_show]
        raise AssertionError(
            f"spark {len(a)} rows vs sql {len(b)} rows\nonly spark: {only_a}\nonly sql: {only_b}"
        )
