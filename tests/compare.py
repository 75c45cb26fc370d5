"""Helpers to compare Spark results with the same query written in DuckDB SQL."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os
from collections import Counter
from decimal import Decimal

import duckdb


def duckdb_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Run ``sql`` with every Parquet table of ``data_dir`` registered as a view."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(data_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    columns = [d[0] for d in cur.description]
    return columns, cur.fetchall()


def normalize(value):
    if value is None:
        return None
    if isinstance(value, bool):
        return value
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return float(f"{value:.9g}")
    if isinstance(value, Decimal):
        return float(f"{float(value):.12g}")
    if isinstance(value, int):
        return value
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    return value


def normalize_rows(rows) -> list[tuple]:
    return [tuple(normalize(v) for v in row) for row in rows]


def assert_same_rows(actual, expected, ordered: bool = False, context: str = "") -> None:
    a = normalize_rows(actual)
    e = normalize_rows(expected)
    if ordered:
        assert a == e, f"{context}: ordered rows differ\nfirst actual: {a[:3]}\nfirst expected: {e[:3]}"
        return
    ca, ce = Counter(a), Counter(e)
    missing = list((ce - ca).elements())[:5]
    extra = list((ca - ce).elements())[:5]
    assert not missing and not extra, (
        f"{context}: {len(a)} actual vs {len(e)} expected rows\nmissing: {missing}\nextra: {extra}")
