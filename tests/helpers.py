"""Shared test helpers: DuckDB over a table folder and order-free row comparison."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import duckdb


def norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, Decimal):
        return format(v.normalize(), "f")
    if isinstance(v, int):
        return format(Decimal(v), "f")
    if isinstance(v, (dt.datetime, dt.date)):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(norm(x) for x in v)
    return v


def rows(records):
    return sorted((tuple(norm(x) for x in r) for r in records), key=repr)


def duck(folder: str, sql: str):
    con = duckdb.connect()
    for f in os.listdir(folder):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{folder}/{f}')")
    cur = con.execute(sql)
    return [d[0] for d in cur.description], cur.fetchall()
