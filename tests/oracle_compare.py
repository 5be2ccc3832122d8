"""Compare a Spark DataFrame with a DuckDB query over the same tables."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

TABLES = ("telemetry_landed", "telemetry_feed", "server_inventory", "alert_rules")


def duck(root: str, sql: str):
    con = duckdb.connect()
    con.execute("set TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"create view {t} as select * from read_parquet('{root}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v.isoformat())
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return ("num", round(v, 6))
    if isinstance(v, bool):
        return ("bool", v)
    if isinstance(v, int):
        return ("num", round(float(v), 6))
    if isinstance(v, (list, tuple)):
        return ("list", tuple(_norm(x) for x in v))
    if hasattr(v, "__int__") and not isinstance(v, str) and v is not None:
        return ("num", round(float(v), 6))
    return ("v", v)


def rows_of(df):
    return [tuple(_norm(x) for x in r) for r in df.collect()]


def compare(spark_df, root: str, sql: str) -> tuple[list, list]:
    """(rows only in Spark, rows only in DuckDB), as multisets."""
    cols, duck_rows = duck(root, sql)
    assert [c.lower() for c in cols] == [c.lower() for c in spark_df.columns], (cols, spark_df.columns)
    a = sorted(rows_of(spark_df), key=repr)
    b = sorted([tuple(_norm(x) for x in r) for r in duck_rows], key=repr)
    from collections import Counter

    ca, cb = Counter(a), Counter(b)
    return list((ca - cb).elements()), list((cb - ca).elements())
