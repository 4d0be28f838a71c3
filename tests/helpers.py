"""Comparison helpers: Spark results against DuckDB reference SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

TABLES = ["tx_export", "block_export", "export_lines", "topic_messages", "header_log", "address_labels"]


def norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return "nan" if math.isnan(v) else float(f"{v:.12g}")
    if isinstance(v, decimal.Decimal):
        return v.normalize()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, type(x).__name__, str(x)) for x in row)


def normalized(rows) -> list[tuple]:
    return sorted((tuple(norm(x) for x in r) for r in rows), key=_key)


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def sql_rows(folder: str, sql: str) -> list[tuple]:
    return normalized(duck(folder).execute(sql).fetchall())


def assert_same_rows(df, sql: str, folder: str) -> int:
    """Spark's rows equal DuckDB's as a multiset; returns the row count."""
    got = normalized(df.collect())
    want = sql_rows(folder, sql)
    assert len(got) == len(want), (len(got), len(want))
    assert got == want, (set(got) - set(want), set(want) - set(got))
    return len(got)
