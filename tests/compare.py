"""Helpers to compare a Spark result with reference SQL run by DuckDB."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb

from logsift.sources.tables import TABLE_NAMES


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def normalize(rows) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in rows]


def duckdb_rows(sql: str, folder: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for name in TABLE_NAMES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, normalize(cur.fetchall())


def diff(spark_rows: list[tuple], ref_rows: list[tuple], ordered: bool = False) -> str:
    """Empty when equal as multisets (or as sequences); otherwise a short description."""
    if ordered:
        if spark_rows == ref_rows:
            return ""
        for i, (a, b) in enumerate(zip(spark_rows, ref_rows)):
            if a != b:
                return f"first difference at row {i}: {a} != {b}"
        return f"lengths differ: {len(spark_rows)} != {len(ref_rows)}"
    a, b = Counter(spark_rows), Counter(ref_rows)
    if a == b:
        return ""
    only_a, only_b = a - b, b - a
    return (f"{sum(only_a.values())} rows only in Spark, e.g. {list(only_a)[:3]}; "
            f"{sum(only_b.values())} only in reference, e.g. {list(only_b)[:3]}")
