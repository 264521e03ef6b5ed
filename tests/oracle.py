"""Compare a Spark result with the same result stated in SQL and run by DuckDB."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ("pos_transactions", "stores", "products", "january_sales")


def duck_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        if not os.path.exists(f"{data_dir}/{t}.parquet"):
            continue
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def _norm(v):
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "toArray"):
        return tuple(float(x) for x in v.toArray())
    return v


def _key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float) and math.isnan(v):
            out.append((2, ""))
        elif isinstance(v, float):
            out.append((1, f"{round(v, 6):.6f}"))
        else:
            out.append((1, str(v)))
    return out


def values_equal(a, b, rel=1e-9, abs_tol=1e-6) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (tuple, list)) and isinstance(b, (tuple, list)):
        return len(a) == len(b) and all(values_equal(x, y, rel, abs_tol) for x, y in zip(a, b))
    if isinstance(a, float) or isinstance(b, float):
        fa, fb = float(a), float(b)
        if math.isnan(fa) or math.isnan(fb):
            return math.isnan(fa) and math.isnan(fb)
        return math.isclose(fa, fb, rel_tol=rel, abs_tol=abs_tol)
    return a == b


def assert_same_rows(spark_df, data_dir: str, sql: str, rel=1e-9, abs_tol=1e-6) -> int:
    """Same columns and the same multiset of rows, floats compared with tolerance."""
    names, expected = duck_rows(data_dir, sql)
    assert spark_df.columns == names, (spark_df.columns, names)
    got = [tuple(_norm(v) for v in r) for r in spark_df.collect()]
    expected = [tuple(_norm(v) for v in r) for r in expected]
    assert len(got) == len(expected), (len(got), len(expected))
    got.sort(key=_key)
    expected.sort(key=_key)
    for g, e in zip(got, expected):
        assert len(g) == len(e)
        for name, x, y in zip(names, g, e):
            assert values_equal(x, y, rel, abs_tol), (name, g, e)
    return len(got)
