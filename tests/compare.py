"""Multiset comparison of Spark results with DuckDB results."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os
from collections import Counter
from decimal import Decimal

import duckdb


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(glob.glob(os.path.join(data_dir, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, (float, Decimal)):
        f = float(v)
        if math.isnan(f):
            return None
        return float(f"{f:.9g}")
    if isinstance(v, int):
        return int(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    if hasattr(v, "item"):
        return norm(v.item())
    return v


def rows_of(records) -> Counter:
    return Counter(tuple(norm(x) for x in r) for r in records)


def assert_same(spark_df, con, sql: str, limit_diff: int = 5) -> None:
    cols = spark_df.columns
    got = rows_of(spark_df.collect())
    res = con.execute(sql)
    names = [d[0] for d in res.description]
    assert names == cols, f"columns differ: {names} vs {cols}"
    want = rows_of(res.fetchall())
    if got != want:
        extra = list((got - want).items())[:limit_diff]
        missing = list((want - got).items())[:limit_diff]
        raise AssertionError(
            f"{sum((got - want).values())} unexpected, {sum((want - got).values())} missing rows\n"
            f"unexpected: {extra}\nmissing: {missing}"
        )
