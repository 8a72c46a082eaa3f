"""Comparing a Spark result with plain SQL run by DuckDB over the same tables."""

from __future__ import annotations

import datetime as _dt
import decimal
import math
from collections import Counter
from pathlib import Path

import duckdb

from covermark.sources.tables import TABLES

SQL_DIR = Path(__file__).resolve().parent.parent / "covermark"


def read_sql(relative: str) -> str:
    return (SQL_DIR / relative).read_text()


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = Path(root) / f"{t}.parquet"
        if path.exists():
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, decimal.Decimal):
        return v.quantize(decimal.Decimal("0.000001"))
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.9g}")
    if isinstance(v, int):
        return v
    if isinstance(v, (_dt.datetime, _dt.date, str)):
        return v
    return v


def normalized(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def compare(spark_df, con: duckdb.DuckDBPyConnection, sql: str, limit_report: int = 5) -> None:
    """Assert the two results hold the same bag of rows, column by column in order."""
    expected_cur = con.execute(sql)
    names = [d[0] for d in expected_cur.description]
    expected = expected_cur.fetchall()
    assert names == spark_df.columns, f"columns differ: {names} vs {spark_df.columns}"
    got = [tuple(r) for r in spark_df.collect()]
    a, b = normalized(got), normalized(expected)
    if a != b:
        only_spark = list((a - b).elements())[:limit_report]
        only_duck = list((b - a).elements())[:limit_report]
        raise AssertionError(
            f"results differ: spark {len(got)} rows, sql {len(expected)} rows\n"
            f"only in spark: {only_spark}\nonly in sql: {only_duck}"
        )
