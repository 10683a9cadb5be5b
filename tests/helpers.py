"""Helpers to compare a Spark result with reference SQL run by DuckDB."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = [
    "ad_log_lines",
    "black_users",
    "member_profile",
    "member_orders",
    "member_tags",
    "matrix_entries",
    "dense_rows",
    "measure_lines",
    "libsvm_lines",
]


def duckdb_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(data_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    columns = [d[0] for d in cur.description]
    return columns, cur.fetchall()


def normalize(value):
    """Make Spark and DuckDB values comparable: rounded floats, tuples, naive UTC times."""
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return float(f"{value:.9g}")
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, dict):
        return tuple(normalize(v) for v in value.values())
    if isinstance(value, (list, tuple)):
        return tuple(normalize(v) for v in value)
    if hasattr(value, "asDict"):
        return tuple(normalize(v) for v in value)
    return value


def sort_key(row):
    return tuple((v is None, repr(v)) for v in row)


def canonical(rows) -> list[tuple]:
    return sorted((normalize(tuple(r)) for r in rows), key=sort_key)


def assert_same_rows(spark_df, data_dir: str, sql: str) -> int:
    """Assert the DataFrame and the SQL give the same multiset of rows; returns the row count."""
    columns, expected = duckdb_rows(data_dir, sql)
    assert spark_df.columns == columns, (spark_df.columns, columns)
    actual = canonical(spark_df.collect())
    wanted = canonical(expected)
    if actual != wanted:
        missing = [r for r in wanted if r not in set(actual)][:5]
        extra = [r for r in actual if r not in set(wanted)][:5]
        raise AssertionError(
            f"{len(actual)} rows vs {len(wanted)} expected; missing {missing}; unexpected {extra}"
        )
    return len(actual)
