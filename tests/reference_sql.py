"""Comparing what a job returns with reference SQL that DuckDB runs over the same tables.

Rows are compared as multisets after rounding doubles to 9 significant digits; SQL that ends
with ORDER BY is also compared in order.
"""

from __future__ import annotations

import datetime as dt
import math
import re

import duckdb

TABLES = ["taxi_trips_raw", "taxi_zones", "trip_messages", *(f"trip_arrivals_{n}" for n in range(1, 5)),
          "shop_customers", "shop_orders", "shop_payments"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.9g}")
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, list):
        return tuple(norm(x) for x in v)
    return v


def key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def compare(spark, fn, sql, data_dir, con) -> tuple[bool, str]:
    got_df = fn(spark, data_dir)
    got = [tuple(norm(v) for v in r) for r in got_df.collect()]
    res = con.sql(sql)
    cols = res.columns
    want = [tuple(norm(v) for v in r) for r in res.fetchall()]
    if list(got_df.columns) != list(cols):
        return False, f"columns {got_df.columns} != {cols}"
    ordered = re.search(r"ORDER BY[^()]*$", sql.strip(), re.IGNORECASE | re.DOTALL) is not None
    if ordered and "LIMIT" not in sql.upper() and got != want:
        if sorted(got, key=key) == sorted(want, key=key):
            return False, "same rows, different order"
    if sorted(got, key=key) != sorted(want, key=key):
        extra = [r for r in got if r not in want][:3]
        missing = [r for r in want if r not in got][:3]
        return False, f"{len(got)} vs {len(want)} rows; extra {extra}; missing {missing}"
    return True, f"{len(got)} rows"
