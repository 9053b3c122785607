"""Compare a Spark result with a reference result as multisets of rows."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb
import pandas as pd

SOURCE_TABLES = ["movie_feed", "feed_loads", "movie_versions"]


def duckdb_for(source_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in SOURCE_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{source_dir}/{t}.parquet'")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 9)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, (int,)) and not isinstance(v, bool):
        return float(v)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None).isoformat(sep=" ")
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


def rows_of(records: list[tuple]) -> list[tuple]:
    out = [tuple(_norm(v) for v in r) for r in records]
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def compare_with_reference(df, con, sql: str) -> tuple[list[tuple], list[tuple]]:
    """Rows of the Spark result and of the reference, both on the reference's columns."""
    rel = con.sql(sql)
    cols = rel.columns
    missing = [c for c in cols if c not in df.columns]
    if missing:
        raise AssertionError(f"result lacks columns {missing}")
    spark_side = rows_of([tuple(r) for r in df.select(*cols).collect()])
    return spark_side, rows_of(rel.fetchall())


def diff(a: list[tuple], b: list[tuple], limit: int = 5) -> str:
    from collections import Counter
    ca, cb = Counter(a), Counter(b)
    only_a = list((ca - cb).elements())[:limit]
    only_b = list((cb - ca).elements())[:limit]
    return f"spark-only {len(list((ca - cb).elements()))}: {only_a}\nreference-only {len(list((cb - ca).elements()))}: {only_b}"
