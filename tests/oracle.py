"""Compare a Spark result with a DuckDB reference query over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
import re

import duckdb


def duck(root: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for f in os.listdir(root):
        if f.endswith(".parquet"):
            name = f[: -len(".parquet")]
            if re.search(rf"\b{name}\b", sql):
                con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{root}/{f}')")
    return con.execute(sql).fetchall()


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, "" if x is None else str(x)) for x in row)


def _close(a, b, tol):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        if isinstance(a, float) and math.isnan(a):
            return isinstance(b, float) and math.isnan(b)
        return abs(float(a) - float(b)) <= tol + 1e-9 * abs(float(b))
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, tol) for x, y in zip(a, b))
    return a == b


def assert_same_rows(got_rows, want_rows, tol: float = 1e-9, ordered: bool = False):
    got = [tuple(_norm(v) for v in r) for r in got_rows]
    want = [tuple(_norm(v) for v in r) for r in want_rows]
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    if not ordered:
        got, want = sorted(got, key=_key), sorted(want, key=_key)
    for i, (g, w) in enumerate(zip(got, want)):
        assert len(g) == len(w), f"row {i}: width {len(g)} != {len(w)}"
        assert all(_close(a, b, tol) for a, b in zip(g, w)), f"row {i}: {g} != {w}"


def assert_matches_sql(df, root: str, sql: str, tol: float = 1e-9, ordered: bool = False):
    got = [tuple(r) for r in df.collect()]
    want = duck(root, sql)
    assert_same_rows(got, want, tol, ordered)
