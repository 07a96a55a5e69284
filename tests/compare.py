"""Compare a Spark result with a DuckDB expected-result query as multisets of rows."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

from tabmend.sources.tables import OTHER_TABLES, TABLES, table_path


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES + OTHER_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{table_path(folder, t)}')")
    return con


def _norm(v, digits: int):
    if v is None:
        return (0, "")
    if isinstance(v, bool):
        return (1, int(v))
    if isinstance(v, float):
        if math.isnan(v):
            return (2, "nan")
        return (3, float(f"{v:.{digits}g}"))
    if isinstance(v, int):
        return (3, float(v))
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return (4, v.isoformat())
    if isinstance(v, (list, tuple)):
        return (5, tuple(_norm(x, digits) for x in v))
    return (6, str(v))


def rows_of(spark_df):
    return [tuple(r) for r in spark_df.collect()]


def assert_same(spark_df, sql: str, folder: str, digits: int = 9) -> int:
    """Assert equal column names and equal row multisets; returns the row count."""
    con = duck(folder)
    rel = con.sql(sql)
    want_cols = [c.lower() for c in rel.columns]
    got_cols = [c.lower() for c in spark_df.columns]
    assert got_cols == want_cols, f"columns differ: {got_cols} vs {want_cols}"
    want = sorted(tuple(_norm(v, digits) for v in r) for r in rel.fetchall())
    got = sorted(tuple(_norm(v, digits) for v in r) for r in rows_of(spark_df))
    assert len(got) == len(want), f"row counts differ: spark {len(got)} vs duckdb {len(want)}"
    for a, b in zip(got, want):
        assert a == b, f"first differing row:\n spark  {a}\n duckdb {b}"
    return len(got)
