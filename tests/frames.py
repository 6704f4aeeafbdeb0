"""Helpers to compare a Spark result with rows computed another way."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

from hamper.sources.tables import RAW_TABLES

SHARED_TABLES = ("customer", "supplier", "part", "orders", "lineitem", "nation", "region")
ALL_TABLES = RAW_TABLES + SHARED_TABLES + ("order_deliveries", "store_purchases")


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        return _norm(v.tolist())
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((0, "") if v is None else (1, v if not isinstance(v, tuple) else str(v)) for v in row)


def normalize(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_key)


def close(a, b, rel=1e-9, abs_=1e-9) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    return a == b


def diff_rows(got, want, rel=1e-9) -> str | None:
    """None when equal as multisets (floats compared with a tolerance), else a message."""
    g, w = normalize(got), normalize(want)
    if len(g) != len(w):
        return f"row count {len(g)} != {len(w)}; first got {g[:3]} want {w[:3]}"
    for i, (rg, rw) in enumerate(zip(g, w)):
        if len(rg) != len(rw) or not all(close(x, y, rel) for x, y in zip(rg, rw)):
            return f"row {i}: got {rg} want {rw}"
    return None


def spark_rows(df):
    return [tuple(r) for r in df.collect()]


def duckdb_rows(sql: str, source_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in ALL_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{source_dir}/{t}.parquet')")
    return con.execute(sql).fetchall()
