"""Comparing a Spark result with the reference SQL run by DuckDB."""

import datetime as dt
import math
import os
from collections import Counter

import duckdb

from snapshift.plans.reference import reference_sql


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 6) if math.isfinite(v) else v
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat(sep=" ")
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "as_tuple") and not isinstance(v, (int, str)):
        return float(v)
    return v


def duck_rows(tables: str, sql: str, columns: list[str]):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for f in os.listdir(tables):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{os.path.join(tables, f)}')")
    res = con.execute(sql)
    names = [d[0] for d in res.description]
    rows = res.fetchall()
    idx = [names.index(c) for c in columns]
    return Counter(tuple(_norm(r[i]) for i in idx) for r in rows)


def spark_rows(df):
    cols = df.columns
    return cols, Counter(tuple(_norm(r[c]) for c in cols) for r in df.collect())


def assert_matches_reference(df, tables: str, name: str):
    cols, got = spark_rows(df)
    want = duck_rows(tables, reference_sql(name), cols)
    missing, extra = want - got, got - want
    assert not missing and not extra, f"{name}: {sum(missing.values())} missing e.g. {list(missing)[:3]}, {sum(extra.values())} extra e.g. {list(extra)[:3]}"
