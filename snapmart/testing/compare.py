"""Order-insensitive comparison of a Spark DataFrame with DuckDB query results."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter

import duckdb

FEED_TABLES = ("raw_reports", "landing_files", "landing_lines", "country_aliases", "excluded_entities")


def duckdb_over(base: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with the feed tables of ``base`` registered as views."""
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in FEED_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base.rstrip('/')}/{t}.parquet')")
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
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return float(v)
    return v


def normalized_rows(rows, columns=None) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def diff(spark_rows, duck_rows, limit: int = 5) -> str:
    """Empty when the two row multisets are equal, else a short description of the differences."""
    a = normalized_rows(spark_rows)
    b = normalized_rows(duck_rows)
    if a == b:
        return ""
    only_a = list((a - b).elements())[:limit]
    only_b = list((b - a).elements())[:limit]
    return (
        f"spark {sum(a.values())} rows, reference {sum(b.values())} rows\n"
        f"only in spark: {only_a}\nonly in reference: {only_b}"
    )
