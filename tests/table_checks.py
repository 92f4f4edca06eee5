"""Comparing DataFrames with rows and with DuckDB statements over the same tables."""

from __future__ import annotations

import glob
import math
import os


def duckdb_rows(root: str, sql: str):
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for path in glob.glob(os.path.join(root, "*.parquet")):
        name = os.path.basename(path).removesuffix(".parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tzinfo") and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    return v


def _sort_key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def assert_same_rows(actual_rows, expected_rows, rel=1e-9):
    """Compare two row lists as multisets, with a relative tolerance on doubles."""
    a = sorted((tuple(_norm(x) for x in r) for r in actual_rows), key=_sort_key)
    e = sorted((tuple(_norm(x) for x in r) for r in expected_rows), key=_sort_key)
    assert len(a) == len(e), f"row count {len(a)} != {len(e)}"
    for ra, re_ in zip(a, e):
        assert len(ra) == len(re_)
        for x, y in zip(ra, re_):
            if isinstance(x, float) and isinstance(y, float):
                assert math.isclose(x, y, rel_tol=rel, abs_tol=1e-6), (ra, re_)
            else:
                assert x == y, (ra, re_)


def assert_matches_sql(df, root: str, sql: str):
    cols, expected = duckdb_rows(root, sql)
    assert df.columns == cols, (df.columns, cols)
    assert_same_rows([tuple(r) for r in df.collect()], expected)
