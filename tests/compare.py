"""Helpers to compare a Spark result with a DuckDB reference result as a multiset of rows."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from decimal import Decimal

import duckdb

LANDED_TABLES = [
    "event_groups", "settlement_events", "adjustment_events", "fee_events", "ads_payments",
    "supply_reports", "inbound_feed", "order_feed", "catalog_lines", "cost_lines",
    "expense_entries", "stock_reports", "stock_adjustments",
]


def duckdb_over(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in LANDED_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, Decimal):
        return format(v.normalize(), "f") if v == v.to_integral() else format(v, "f").rstrip("0").rstrip(".")
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


def normalise(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def diff(spark_rows, ref_rows, limit: int = 5) -> str:
    a, b = normalise(spark_rows), normalise(ref_rows)
    only_a = list((a - b).elements())[:limit]
    only_b = list((b - a).elements())[:limit]
    return (f"spark rows {sum(a.values())}, reference rows {sum(b.values())}\n"
            f"only in spark: {only_a}\nonly in reference: {only_b}")
