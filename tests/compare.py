"""Comparing a Spark result with result SQL run by DuckDB on the same tables."""

from __future__ import annotations

import glob
import math
import os
from collections import Counter
from datetime import datetime, timezone

import duckdb


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(glob.glob(os.path.join(tables_dir, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        if v == 0:
            return 0.0
        return float(f"{v:.{digits}g}")
    if isinstance(v, datetime):
        if v.tzinfo is not None:
            v = v.astimezone(timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "item"):
        return _norm(v.item(), digits)
    return v


def timestamp_columns(df) -> list[str]:
    return [f.name for f in df.schema.fields if f.dataType.typeName() in ("timestamp", "timestamp_ntz")]


def spark_rows(df, digits: int = 9) -> Counter:
    """Rows of ``df``; timestamps as microseconds since the epoch (any year)."""
    from pyspark.sql import functions as F
    ts = set(timestamp_columns(df))
    cols = [F.unix_micros(F.col(c)).alias(c) if c in ts else F.col(c) for c in df.columns]
    return Counter(tuple(_norm(x, digits) for x in row) for row in df.select(*cols).collect())


def sql_rows(con, sql: str, digits: int = 9, timestamps: list[str] | None = None) -> Counter:
    """Rows of ``sql``; the named timestamp columns as microseconds since the epoch."""
    if timestamps:
        swaps = ", ".join(f'epoch_us(CAST("{c}" AS TIMESTAMP)) AS "{c}"' for c in timestamps)
        sql = f"SELECT * REPLACE ({swaps}) FROM ({sql}) q"
    return Counter(tuple(_norm(x, digits) for x in row) for row in con.execute(sql).fetchall())


def diff(left: Counter, right: Counter, limit: int = 5) -> str:
    only_l = list((left - right).elements())[:limit]
    only_r = list((right - left).elements())[:limit]
    return f"only in spark: {only_l}\nonly in sql: {only_r}"
