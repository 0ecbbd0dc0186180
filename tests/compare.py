"""Compare a Spark DataFrame with DuckDB reference SQL over the same tables."""

import datetime as dt
import math
import os

import duckdb

TABLES = ["txn_raw", "holdout_raw", "bus_messages", "scoring_requests", "load_manifest"]


def duck(folder: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return v
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), repr(x)) for x in row)


def _close(a, b, rel=1e-9, abs_tol=1e-9):
    if isinstance(a, float) and isinstance(b, float):
        if math.isinf(a) or math.isinf(b):
            return a == b
        return math.isclose(a, b, rel_tol=rel, abs_tol=abs_tol)
    if isinstance(a, float) and isinstance(b, int) or isinstance(a, int) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=rel, abs_tol=abs_tol)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, abs_tol) for x, y in zip(a, b))
    return a == b


def rows_equal(spark_rows, duck_rows, ordered=False, rel=1e-9):
    """Multiset (or ordered) equality with float tolerance. Returns (ok, message)."""
    a = [tuple(_norm(x) for x in r) for r in spark_rows]
    b = [tuple(_norm(x) for x in r) for r in duck_rows]
    if len(a) != len(b):
        return False, f"row count {len(a)} != {len(b)}"
    if not ordered:
        a = sorted(a, key=_key)
        b = sorted(b, key=_key)
    for i, (x, y) in enumerate(zip(a, b)):
        if len(x) != len(y) or not all(_close(p, q, rel) for p, q in zip(x, y)):
            return False, f"row {i}: {x} != {y}"
    return True, ""


def check(df, folder, sql, ordered=False, rel=1e-9):
    con = duck(folder)
    res = con.execute(sql)
    duck_cols = [d[0] for d in res.description]
    duck_rows = res.fetchall()
    assert list(df.columns) == duck_cols, f"columns {df.columns} != {duck_cols}"
    ok, msg = rows_equal(df.collect(), duck_rows, ordered=ordered, rel=rel)
    assert ok, msg
