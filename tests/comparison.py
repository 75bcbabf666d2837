"""Comparison of Spark results with DuckDB oracle SQL."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ["trip_records", "trip_lines", "legacy_trips", "taxi_zones", "building_lots", "lot_releases", "redelivered_lines"]


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def normalize(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return 0.0 if v == 0 else v
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return float(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, dict):
        return tuple(normalize(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(normalize(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(normalize(x) for x in v)
    return v


def close(a, b, rel=1e-9, abs_=1e-9):
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=rel, abs_tol=abs_)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(close(x, y, rel, abs_) for x, y in zip(a, b))
    return a == b


def rounded_key(row, digits=6):
    out = []
    for x in row:
        if isinstance(x, float):
            out.append((False, "f", round(x, digits)))
        elif x is None:
            out.append((True, "", 0))
        else:
            out.append((False, str(type(x)), str(x)))
    return tuple(out)


def assert_same_rows(spark_rows, duck_rows, ordered: bool = False, rel: float = 1e-9):
    left = [tuple(normalize(x) for x in r) for r in spark_rows]
    right = [tuple(normalize(x) for x in r) for r in duck_rows]
    assert len(left) == len(right), f"row counts differ: spark {len(left)} vs duckdb {len(right)}"
    if not ordered:
        left.sort(key=rounded_key)
        right.sort(key=rounded_key)
    for i, (a, b) in enumerate(zip(left, right)):
        assert len(a) == len(b), f"row {i} widths differ: {a} vs {b}"
        if not close(a, b, rel):
            raise AssertionError(f"row {i} differs:\n spark  {a}\n duckdb {b}")
