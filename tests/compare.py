"""Order-insensitive comparison of Spark results with DuckDB statements."""

from __future__ import annotations

import datetime as dt
import decimal
import os
from collections import Counter

import duckdb

TABLES = [
    "carriers", "policies", "feed_lines", "policy_xml", "checkpoints", "crm_entities", "cases", "tasks",
    "opportunities", "accounts", "rate_responses",
]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 9)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def rows_of_spark(df) -> Counter:
    return Counter(tuple(norm(x) for x in r) for r in df.collect())


def rows_of_duck(con, sql: str, columns: list[str]) -> Counter:
    rel = con.sql(sql)
    names = rel.columns
    missing = [c for c in columns if c not in names]
    assert not missing, f"SQL lacks columns {missing}"
    idx = [names.index(c) for c in columns]
    return Counter(tuple(norm(r[i]) for i in idx) for r in rel.fetchall())


def assert_same(df, con, sql: str):
    want = rows_of_duck(con, sql, df.columns)
    got = rows_of_spark(df)
    extra = got - want
    lost = want - got
    assert not extra and not lost, (
        f"{sum(extra.values())} unexpected rows, e.g. {list(extra)[:3]}; "
        f"{sum(lost.values())} missing rows, e.g. {list(lost)[:3]}"
    )
