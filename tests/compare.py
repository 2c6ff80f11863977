"""Comparing a Spark result with a DuckDB statement as multisets of rows."""

from __future__ import annotations

import collections
import os

import duckdb

from noticeflow.schema import TABLE_NAMES


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in (*TABLE_NAMES, "sent_notices"):
        path = os.path.join(root, f"{name}.parquet")
        if os.path.isdir(path):
            path = os.path.join(path, "*.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(value):
    if isinstance(value, float):
        return round(value, 9)
    if isinstance(value, list):
        return tuple(_norm(v) for v in value)
    return value


def bag(rows) -> collections.Counter:
    return collections.Counter(tuple(_norm(v) for v in row) for row in rows)


def assert_same(spark_rows, duck_rows):
    got, want = bag(spark_rows), bag(duck_rows)
    assert got == want, (
        f"spark {sum(got.values())} rows, sql {sum(want.values())} rows; "
        f"only in spark: {list((got - want).items())[:3]}; "
        f"only in sql: {list((want - got).items())[:3]}")
