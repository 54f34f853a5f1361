"""Row-set comparison of a Spark DataFrame with a DuckDB query over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ("check_log", "monitored_tables", "landing_lines", "verdict_docs", "orders", "lineitem", "events", "customer", "part", "supplier")


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.isfile(path):
            con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if hasattr(v, "asDict"):
        return tuple(norm(x) for x in v)
    return v


def rows_of(values) -> list:
    return sorted((tuple(norm(x) for x in r) for r in values), key=repr)


def diff(spark_rows, duck_rows, limit: int = 5) -> str:
    a, b = rows_of(spark_rows), rows_of(duck_rows)
    if a == b:
        return ""
    sa, sb = set(a), set(b)
    return (
        f"spark {len(a)} rows, duckdb {len(b)} rows\n"
        f"only spark: {sorted(sa - sb, key=repr)[:limit]}\n"
        f"only duckdb: {sorted(sb - sa, key=repr)[:limit]}"
    )
