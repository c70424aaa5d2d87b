"""Helpers for comparing Spark results with DuckDB reference results as multisets."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb

TABLES = ("invoices_bronze", "customers_bronze", "landing_files", "event_log", "expectation_rules")


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(value):
    if isinstance(value, float):
        if math.isnan(value):
            return "NaN"
        return round(value, 2)
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value.isoformat()
    if isinstance(value, dt.date):
        return value.isoformat()
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if isinstance(value, bool):
        return value
    if isinstance(value, int):
        return int(value)
    return value


def normalise(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in row) for row in rows)


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]


def diff(expected: Counter, actual: Counter, limit: int = 5) -> str:
    missing = list((expected - actual).items())[:limit]
    extra = list((actual - expected).items())[:limit]
    return f"missing from Spark: {missing}\nextra in Spark: {extra}"


def close_enough(expected: Counter, actual: Counter) -> bool:
    """Equal multisets, allowing a cent of difference on rounded money values."""
    if expected == actual:
        return True
    if sum(expected.values()) != sum(actual.values()):
        return False
    exp = sorted(expected.elements(), key=repr)
    act = sorted(actual.elements(), key=repr)
    for e, a in zip(exp, act):
        if len(e) != len(a):
            return False
        for x, y in zip(e, a):
            if isinstance(x, float) and isinstance(y, float):
                if abs(x - y) > 0.011:
                    return False
            elif x != y:
                return False
    return True
