"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os

import duckdb


def duckdb_rows(sql: str, folder: str):
    con = duckdb.connect()
    for path in sorted(glob.glob(os.path.join(folder, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW \"{name}\" AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v, places):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, places)
    if isinstance(v, decimal.Decimal):
        return round(float(v), places) if v == v else "nan"
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, places) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(type(x).__name__), x if x is not None else 0) for x in row)


def assert_same(spark_df, sql: str, folder: str, places: int = 6, ordered: bool = False):
    cols, expected = duckdb_rows(sql, folder)
    got = [tuple(r) for r in spark_df.collect()]
    assert list(spark_df.columns) == cols, (spark_df.columns, cols)
    e = [tuple(_norm(v, places) for v in r) for r in expected]
    g = [tuple(_norm(v, places) for v in r) for r in got]
    if not ordered:
        e = sorted(e, key=_key)
        g = sorted(g, key=_key)
    assert len(g) == len(e), (len(g), len(e))
    for a, b in zip(g, e):
        assert a == b, (a, b)
