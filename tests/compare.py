"""Comparing Spark results with DuckDB reference SQL, ignoring row order."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os
from decimal import Decimal

import duckdb


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every Parquet table of ``data_dir`` as a view."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(glob.glob(os.path.join(data_dir, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW \"{name}\" AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, Decimal):
        return Decimal(v).normalize()
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    return v


def _key(v):
    if isinstance(v, float):
        return (False, "float", "nan" if math.isnan(v) else f"{v:.5g}")
    return (v is None, str(type(v)), str(v))


def normalized(rows):
    out = [tuple(_norm(v) for v in r) for r in rows]
    return sorted(out, key=lambda r: tuple(_key(x) for x in r))


def _close(a, b, rel):
    if isinstance(a, float) and isinstance(b, (float, int)) and not isinstance(b, bool):
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=rel, abs_tol=1e-12)
    if isinstance(b, float) and isinstance(a, int) and not isinstance(a, bool):
        return math.isclose(a, b, rel_tol=rel, abs_tol=1e-12)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel) for x, y in zip(a, b))
    return a == b


def spark_rows(df):
    return [tuple(r) for r in df.collect()]


def duck_rows(data_dir, sql):
    return duck(data_dir).execute(sql).fetchall()


def assert_same_rows(actual, expected, rel=1e-9):
    a, e = normalized(actual), normalized(expected)
    if len(a) == len(e) and all(_close(x, y, rel) for x, y in zip(a, e)):
        return
    sa, se = set(a), set(e)
    missing = [r for r in e if r not in sa][:5]
    extra = [r for r in a if r not in se][:5]
    raise AssertionError(
        f"{len(a)} rows vs {len(e)} expected; missing {missing}; unexpected {extra}")
