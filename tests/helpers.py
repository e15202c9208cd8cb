"""Comparison helpers: Spark results against DuckDB SQL or hand-written rows."""

from __future__ import annotations

import datetime as dt
import os

import duckdb
from pyspark.sql import Row

TABLES = [
    "text_files",
    "text_lines",
    "lexicon_lines",
    "index_tuple_lines",
    "index_tab_lines",
    "search_requests",
    "file_events",
]


def normalize(value):
    """Plain, comparable Python values (rows and structs as tuples)."""
    if isinstance(value, Row):
        return tuple(normalize(v) for v in value)
    if isinstance(value, dict):
        return tuple(normalize(v) for v in value.values())
    if isinstance(value, (list, tuple)):
        return [normalize(v) for v in value]
    if isinstance(value, dt.datetime) and value.tzinfo is not None:
        return value.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(value, float):
        return round(value, 9)
    return value


def spark_rows(df):
    return sorted((tuple(normalize(v) for v in r) for r in df.collect()), key=repr)


def duckdb_rows(base_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(base_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    rows = con.execute(sql).fetchall()
    return sorted((tuple(normalize(v) for v in r) for r in rows), key=repr)


def assert_same(actual, expected):
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    for a, e in zip(actual, expected):
        assert a == e, f"first difference:\n  got      {a!r}\n  expected {e!r}"
