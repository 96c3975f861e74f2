"""Comparing a Spark result with rows computed by DuckDB from the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

TABLES = ["event_messages", "topic_catalog", "txn_context", "emitted_records", "consumer_offsets"]


def duck(root: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=dt.timezone.utc)
        return int(v.timestamp() * 1_000_000)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, (bytes, bytearray)):
        return bytes(v)
    return v


def rows_of(df, cols=None):
    cols = cols or df.columns
    return [tuple(_norm(r[c]) for c in cols) for r in df.select(*cols).collect()]


def norm_rows(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


def diff(spark_df, root: str, sql: str, limit: int = 5):
    """Rows only in Spark's result and rows only in DuckDB's, by the DuckDB column order."""
    cols, want = duck(root, sql)
    got = rows_of(spark_df, cols)
    from collections import Counter
    g, w = Counter(got), Counter(norm_rows(want))
    only_spark = list((g - w).elements())
    only_duck = list((w - g).elements())
    return cols, len(got), len(want), only_spark[:limit], only_duck[:limit]
