"""Comparison of Spark results with equivalent SQL run in DuckDB over the same Parquet tables."""

import datetime
import math
import os

import duckdb

TABLES = ["listings", "support", "listing_drops", "column_roles", "cleaning_steps"]


def duck_rows(data_dir, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    rel = con.execute(sql)
    names = [d[0] for d in rel.description]
    return names, rel.fetchall()


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _close(a, b, rel=1e-9, abs_tol=1e-9):
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is None and b is None
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, abs_tol) for x, y in zip(a, b))
    return a == b


def _sort_key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) if not isinstance(x, tuple) else (False, "t", str(x)) for x in row)


def assert_same(df, data_dir, sql, key=None, rel=1e-9):
    """Assert that a Spark DataFrame holds the same rows as the SQL (as a multiset)."""
    names, expected = duck_rows(data_dir, sql)
    assert df.columns == names, (df.columns, names)
    got = [tuple(_norm(v) for v in r) for r in df.collect()]
    expected = [tuple(_norm(v) for v in r) for r in expected]
    assert len(got) == len(expected), (len(got), len(expected))
    if key is not None:
        idx = [names.index(k) for k in key]
        got.sort(key=lambda r: tuple(r[i] for i in idx))
        expected.sort(key=lambda r: tuple(r[i] for i in idx))
    else:
        got.sort(key=_sort_key)
        expected.sort(key=_sort_key)
    for g, e in zip(got, expected):
        assert _close(g, e, rel=rel), (g, e)
