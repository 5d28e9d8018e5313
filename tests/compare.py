"""Compare a Spark result with a DuckDB query over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os

import duckdb


def duckdb_over(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(glob.glob(os.path.join(folder, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW \"{name}\" AS SELECT * FROM read_parquet('{path}')")
    return con


def normal(value):
    """A hashable, order-stable form of a value from either engine."""
    if value is None:
        return None
    if isinstance(value, bool):
        return value
    if isinstance(value, float):
        if math.isnan(value):
            return "NaN"
        return float(f"{value:.9g}")
    if isinstance(value, decimal.Decimal):
        return float(f"{float(value):.12g}")
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None).isoformat()
    if isinstance(value, dt.date):
        return value.isoformat()
    if isinstance(value, dict):
        return tuple(normal(v) for v in value.values())
    if hasattr(value, "asDict"):
        return tuple(normal(v) for v in value)
    if isinstance(value, (list, tuple)):
        return tuple(normal(v) for v in value)
    return value


def rows_of(result) -> list[tuple]:
    return [tuple(normal(v) for v in row) for row in result]


def multiset_diff(left: list[tuple], right: list[tuple], limit: int = 5) -> str:
    from collections import Counter

    a, b = Counter(map(repr, left)), Counter(map(repr, right))
    only_a = list((a - b).elements())[:limit]
    only_b = list((b - a).elements())[:limit]
    if not only_a and not only_b:
        return ""
    return f"only in Spark ({sum((a - b).values())}): {only_a}\nonly in SQL ({sum((b - a).values())}): {only_b}"


def compare(df, sql: str, folder: str, ordered: bool = False) -> str:
    """Empty when the Spark DataFrame and the SQL give the same rows."""
    spark_rows = rows_of(df.collect())
    con = duckdb_over(folder)
    sql_rows = rows_of(con.execute(sql).fetchall())
    con.close()
    if ordered:
        return "" if spark_rows == sql_rows else multiset_diff(spark_rows, sql_rows) or "same rows, different order"
    return multiset_diff(spark_rows, sql_rows)
