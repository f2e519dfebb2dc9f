"""Helpers that compare a Spark result with reference SQL run in DuckDB."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb

from roamscope.sources.tables import PAYLOADS

TABLES = (
    "accounts",
    PAYLOADS,
    "legacy_snapshot_files",
    "catalog_pages",
    "release_pages",
    "deny_list",
)


def duckdb_rows(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    columns = [d[0] for d in cur.description]
    return columns, cur.fetchall()


def _norm(value):
    if isinstance(value, dt.datetime):
        return value.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, 9)
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if hasattr(value, "asDict"):
        return tuple(_norm(v) for v in value)
    return value


def assert_same_rows(spark_df, tables_dir: str, sql: str) -> int:
    """Assert equal column names and equal multisets of rows; return the row count."""
    columns, expected = duckdb_rows(tables_dir, sql)
    assert spark_df.columns == columns, (spark_df.columns, columns)
    actual = [tuple(_norm(v) for v in row) for row in spark_df.collect()]
    expected = [tuple(_norm(v) for v in row) for row in expected]
    a, e = Counter(actual), Counter(expected)
    missing = list((e - a).elements())[:5]
    extra = list((a - e).elements())[:5]
    assert not missing and not extra, f"missing from Spark: {missing}\nextra in Spark: {extra}"
    return len(actual)
