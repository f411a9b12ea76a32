"""Run a Spark query and its reference SQL (DuckDB) and compare the results."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

RAW_TABLES = ("categories", "sub_categories", "products", "price_changes", "mkt_campaigns",
              "mkt_actions", "mkt_spend", "api_pages", "customers", "shop_orders",
              "order_items", "ga_events", "ga_devices", "api_responses")


def duck(root: str):
    con = duckdb.connect()
    for t in RAW_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(x)) for x in row)


def rows_of_spark(df):
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def rows_of_sql(con, sql):
    return [tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall()]


def diff(spark_rows, sql_rows, rel=1e-6):
    """Multiset comparison with a float tolerance; returns a message or None."""
    a = sorted(spark_rows, key=_key)
    b = sorted(sql_rows, key=_key)
    if len(a) != len(b):
        return f"row counts differ: spark {len(a)} vs sql {len(b)}"
    for i, (x, y) in enumerate(zip(a, b)):
        if len(x) != len(y):
            return f"column counts differ: {len(x)} vs {len(y)}"
        for u, v in zip(x, y):
            if u == v:
                continue
            if isinstance(u, float) and isinstance(v, float) and math.isclose(u, v, rel_tol=rel, abs_tol=1e-6):
                continue
            return f"row {i} differs:\n spark {x}\n sql   {y}"
    return None
