"""Comparison helpers: Spark rows against DuckDB rows, order-insensitive unless asked."""

from __future__ import annotations

import datetime as dt
import math
import os
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq


def _norm(v):
    if isinstance(v, float):
        return ("f", round(v, 9)) if not math.isnan(v) else ("nan",)
    if isinstance(v, Decimal):
        return ("d", v.normalize())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.datetime):
        return ("t", v.replace(tzinfo=None))
    return v


def _key(row):
    return tuple((x is None, repr(x)) for x in row)


def normalize(rows):
    return [tuple(_norm(v) for v in r) for r in rows]


def assert_same_rows(spark_rows, duck_rows, ordered: bool = False):
    a = normalize([tuple(r) for r in spark_rows])
    b = normalize([tuple(r) for r in duck_rows])
    if not ordered:
        a, b = sorted(a, key=_key), sorted(b, key=_key)
    assert len(a) == len(b), f"row counts differ: spark {len(a)} vs oracle {len(b)}"
    for x, y in zip(a, b):
        assert x == y, f"first difference:\n spark  {x}\n oracle {y}"


def write_tables(folder: str, tables: dict[str, pa.Table]) -> str:
    os.makedirs(folder, exist_ok=True)
    for name, table in tables.items():
        pq.write_table(table, os.path.join(folder, f"{name}.parquet"))
    return folder
