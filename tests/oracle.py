"""Comparing Spark results with plain SQL run in DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os

import duckdb


def duck(tables_dir: str):
    con = duckdb.connect()
    for path in glob.glob(os.path.join(tables_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def sql_rows(tables_dir: str, sql: str) -> list[tuple]:
    return [tuple(r) for r in duck(tables_dir).execute(sql).fetchall()]


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, bytearray):
        return bytes(v)
    return v


def _sort_key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, "", round(v, 6) if math.isfinite(v) else str(v)))
        elif isinstance(v, (int, bool)):
            out.append((1, "", float(v)))
        else:
            out.append((2, repr(v)))
    return out


def _same(a, b, rel: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=1e-12)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_same(x, y, rel) for x, y in zip(a, b))
    return a == b


def assert_rows_equal(actual, expected, ordered: bool = False, rel: float = 1e-9) -> None:
    got = [tuple(_norm(v) for v in r) for r in actual]
    want = [tuple(_norm(v) for v in r) for r in expected]
    assert len(got) == len(want), f"row counts differ: {len(got)} != {len(want)}"
    if not ordered:
        got.sort(key=_sort_key)
        want.sort(key=_sort_key)
    for i, (g, w) in enumerate(zip(got, want)):
        assert len(g) == len(w) and all(_same(x, y, rel) for x, y in zip(g, w)), f"row {i}: {g} != {w}"


def assert_matches_sql(df, tables_dir: str, sql: str, ordered: bool = False, rel: float = 1e-9) -> None:
    assert_rows_equal([tuple(r) for r in df.collect()], sql_rows(tables_dir, sql), ordered=ordered, rel=rel)
