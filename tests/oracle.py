"""Compare a Spark result with DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ["raw_properties", "raw_rooms", "raw_tenancies", "export_lines"]


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 9)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def _key(row):
    return tuple((x is not None, str(x)) for x in row)


def rows_of_spark(df) -> list[tuple]:
    return [tuple(_norm(x) for x in r) for r in df.collect()]


def rows_of_sql(con, sql: str) -> list[tuple]:
    return [tuple(_norm(x) for x in r) for r in con.execute(sql).fetchall()]


def assert_same_rows(spark_rows: list[tuple], sql_rows: list[tuple], ordered: bool = False):
    if not ordered:
        spark_rows = sorted(spark_rows, key=_key)
        sql_rows = sorted(sql_rows, key=_key)
    assert len(spark_rows) == len(sql_rows), f"row counts differ: spark {len(spark_rows)} vs sql {len(sql_rows)}"
    for i, (a, b) in enumerate(zip(spark_rows, sql_rows)):
        assert a == b, f"row {i} differs:\n spark {a}\n sql   {b}"


def assert_matches_sql(df, tables_dir: str, sql: str, ordered: bool = False):
    con = duck(tables_dir)
    assert list(df.columns) == [d[0] for d in con.execute(sql).description], "column names differ"
    assert_same_rows(rows_of_spark(df), rows_of_sql(con, sql), ordered)
