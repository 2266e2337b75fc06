"""Compare a Spark DataFrame with the rows DuckDB returns for SQL over the same
parquet tables: same column names, same rows as a multiset."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from collections import Counter

import duckdb

TABLES = [
    "flights", "airports", "planes", "bill_records", "campaigns", "credit_applicants",
    "staff_salaries", "region_results", "device_pages", "user_settings", "taxi_trips",
]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, digits):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits) + 0.0
    if isinstance(v, decimal.Decimal):
        return round(float(v), digits) + 0.0
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x, digits)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return _norm(v.asDict(recursive=True), digits)
    return v


def rows_of_spark(df, digits=6):
    return [tuple(_norm(x, digits) for x in r) for r in df.collect()]


def assert_matches_sql(df, sql: str, data_dir: str, digits: int = 6):
    con = duck(data_dir)
    res = con.execute(sql)
    duck_cols = [d[0] for d in res.description]
    duck_rows = [tuple(_norm(x, digits) for x in r) for r in res.fetchall()]
    assert df.columns == duck_cols, (df.columns, duck_cols)
    got = Counter(rows_of_spark(df, digits))
    want = Counter(duck_rows)
    if got != want:
        extra = list((got - want).items())[:5]
        missing = list((want - got).items())[:5]
        raise AssertionError(
            f"rows differ: spark {sum(got.values())} vs duckdb {sum(want.values())}; "
            f"only in spark {extra}; only in duckdb {missing}"
        )
