"""Result comparison helpers: Spark rows against DuckDB rows as multisets."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

FEED_VIEWS = ("customers", "products", "shop_orders", "order_items", "taxi_trips", "airport_temps")


def duckdb_rows(sql: str, folder: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in FEED_VIEWS:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return (0, "")
    if isinstance(v, bool):
        return (1, v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return (2, v.isoformat())
    if isinstance(v, dt.date):
        return (2, v.isoformat())
    if isinstance(v, (int, decimal.Decimal)):
        return (3, decimal.Decimal(v).normalize() if v == v else v)
    if isinstance(v, float):
        if math.isnan(v):
            return (4, "nan")
        return (3, decimal.Decimal(f"{v:.9g}").normalize())
    if isinstance(v, str):
        try:
            f = float(v)
            if math.isfinite(f) and any(ch.isdigit() for ch in v):
                return (3, decimal.Decimal(f"{f:.9g}").normalize())
        except ValueError:
            pass
        return (5, v)
    return (6, repr(v))


def normalize(rows):
    return sorted(tuple(_norm(v) for v in row) for row in rows)


def diff(spark_rows, duck_rows, limit: int = 5) -> str:
    a, b = normalize(spark_rows), normalize(duck_rows)
    if a == b:
        return ""
    only_a = [r for r in a if r not in b][:limit]
    only_b = [r for r in b if r not in a][:limit]
    return f"spark {len(a)} rows, duckdb {len(b)} rows\nonly spark: {only_a}\nonly duckdb: {only_b}"
