"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = ["api_responses", "run_events", "tracked_products", "watch_rules", "watch_pins", "availability"]


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x)) for k, x in v.items()))
    return v


def _key(row):
    return tuple((x is None, repr(x)) for x in row)


def spark_rows(df):
    cols = df.columns
    return cols, sorted((tuple(norm(r[c]) for c in cols) for r in df.collect()), key=_key)


def duck_rows(con, sql, cols):
    rel = con.execute(sql)
    names = [d[0] for d in rel.description]
    idx = [names.index(c) for c in cols]
    return names, sorted((tuple(norm(r[i]) for i in idx) for r in rel.fetchall()), key=_key)


def diff(df, con, sql, limit: int = 5) -> str:
    """Empty when equal as multisets of rows; else a short description of the difference."""
    cols, left = spark_rows(df)
    names, right = duck_rows(con, sql, cols)
    if set(names) != set(cols):
        return f"columns differ: spark {cols} vs sql {names}"
    if left == right:
        return ""
    from collections import Counter

    lc, rc = Counter(left), Counter(right)
    only_spark = list((lc - rc).elements())[:limit]
    only_sql = list((rc - lc).elements())[:limit]
    return (f"{len(left)} vs {len(right)} rows; columns {cols}\n"
            f"only in spark: {only_spark}\nonly in sql: {only_sql}")
