"""Helpers to compare a Spark result with a DuckDB result as multisets or sequences."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = [
    "shop_vendors",
    "shop_parts",
    "shop_sales",
    "purchase_orders",
    "order_receipts",
    "sale_requests",
    "order_requests",
    "vendor_requests",
    "part_requests",
]


def duck(location: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(location, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(v):
    """A value in a form both engines agree on."""
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(norm(x) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(norm(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def rows_of_spark(df) -> list[tuple]:
    return [tuple(norm(x) for x in r) for r in df.collect()]


def rows_of_duck(con, sql: str) -> tuple[list[str], list[tuple]]:
    rel = con.execute(sql)
    names = [d[0] for d in rel.description]
    return names, [tuple(norm(x) for x in r) for r in rel.fetchall()]


def _sortable(x):
    if isinstance(x, float):
        return round(x, 4)
    if isinstance(x, tuple):
        return tuple((y is None, str(type(y)), _sortable(y) if y is not None else 0) for y in x)
    return x


def sort_key(row):
    return tuple((x is None, str(type(x)), _sortable(x) if x is not None else 0) for x in row)


def close(x, y) -> bool:
    """Equal, with floats equal to a relative 1e-9 (the engines round binary fractions differently)."""
    if isinstance(x, float) and isinstance(y, float):
        return math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(x, tuple) and isinstance(y, tuple):
        return len(x) == len(y) and all(close(a, b) for a, b in zip(x, y))
    return x == y


def same_sequence(a: list[tuple], b: list[tuple]) -> bool:
    return len(a) == len(b) and all(close(x, y) for x, y in zip(a, b))


def same_multiset(a: list[tuple], b: list[tuple]) -> bool:
    return same_sequence(sorted(a, key=sort_key), sorted(b, key=sort_key))


def first_difference(a: list[tuple], b: list[tuple]) -> str:
    sa, sb = sorted(a, key=sort_key), sorted(b, key=sort_key)
    for x, y in zip(sa, sb):
        if not close(x, y):
            return f"spark {x}\nduckdb {y}"
    return f"row counts {len(a)} and {len(b)}"
