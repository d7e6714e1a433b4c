"""Run a job in Spark and its SQL restatement in DuckDB, and compare the rows."""

from __future__ import annotations

import datetime as dt
import decimal
import os
from collections import Counter

import duckdb

TABLES = ["family_snapshots", "ab_records", "a_updates", "b_updates", "left_texts", "right_texts", "upsert_log"]


def duck(base: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(base, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(v):
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, decimal.Decimal):
        return int(v) if v == v.to_integral_value() else float(v)
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


def compare(spark_df, con, sql: str):
    """Return (spark_only, sql_only) multisets of normalised rows."""
    cols = spark_df.columns
    got = Counter(tuple(norm(r[c]) for c in cols) for r in spark_df.collect())
    res = con.execute(sql)
    names = [d[0] for d in res.description]
    idx = [names.index(c) for c in cols]
    want = Counter(tuple(norm(row[i]) for i in idx) for row in res.fetchall())
    return got - want, want - got
