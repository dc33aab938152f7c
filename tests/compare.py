"""Comparing Spark results with DuckDB results as multisets of rows."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

TABLES = ["pass_history", "pass_messages", "checkpoint_feed", "watchlist_edits"]
_EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con


def _canon(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.{digits}g}")
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=dt.timezone.utc)
        return (v - _EPOCH) // dt.timedelta(microseconds=1)
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, dict):
        return tuple(sorted((k, _canon(x, digits)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(_canon(x, digits) for x in v)
    return v


def spark_rows(df: DataFrame, digits: int = 12) -> Counter:
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, T.TimestampType):
            cols.append(F.unix_micros(F.col(f.name)).alias(f.name))
        else:
            cols.append(F.col(f.name))
    return Counter(tuple(_canon(v, digits) for v in r) for r in df.select(*cols).collect())


def duck_rows(con, sql: str, columns: list[str], digits: int = 12) -> Counter:
    names = ", ".join(f'"{c}"' for c in columns)
    rows = con.execute(f"SELECT {names} FROM ({sql})").fetchall()
    return Counter(tuple(_canon(v, digits) for v in r) for r in rows)


def diff(a: Counter, b: Counter, limit: int = 5) -> str:
    only_a = list((a - b).elements())[:limit]
    only_b = list((b - a).elements())[:limit]
    return f"only spark: {only_a}\nonly duckdb: {only_b}"
