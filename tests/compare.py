"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import pandas as pd

TABLES = [
    "ride_events", "trip_lines", "topic_records", "text_lines", "car_readings", "status_feed", "web_docs",
    "page_ranks", "page_visits", "graph_edges", "latency_lines", "customer", "orders", "lineitem", "nation",
]


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6) if abs(v) < 1e12 else v
    if isinstance(v, pd.Timestamp):
        if v is pd.NaT:
            return None
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v.asDict().values())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def rows_of_spark(df) -> list[tuple]:
    return [tuple(_norm(x) for x in r) for r in df.collect()]


def rows_of_duck(con, sql: str) -> list[tuple]:
    return [tuple(_norm(x) for x in r) for r in con.execute(sql).fetchall()]


def _key(row):
    return tuple((x is None, str(type(x)), str(x)) for x in row)


def diff(spark_rows: list[tuple], duck_rows: list[tuple], limit: int = 5) -> str | None:
    """None when both hold the same rows (as multisets); otherwise a short report."""
    a = sorted(spark_rows, key=_key)
    b = sorted(duck_rows, key=_key)
    if a == b:
        return None
    sa, sb = {}, {}
    for r in a:
        sa[r] = sa.get(r, 0) + 1
    for r in b:
        sb[r] = sb.get(r, 0) + 1
    only_a = [r for r in sa if sa[r] != sb.get(r, 0)][:limit]
    only_b = [r for r in sb if sb[r] != sa.get(r, 0)][:limit]
    return f"spark {len(a)} rows, duckdb {len(b)} rows; spark-only {only_a}; duckdb-only {only_b}"
