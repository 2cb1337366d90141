"""Compare a Spark result with a DuckDB query over the same Parquet tables, as multisets."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os
from collections import Counter

import duckdb
from pyspark.sql import DataFrame


def duckdb_rows(sql: str, folder: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW \"{name}\" AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.9g}")
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    return v


def spark_rows(df: DataFrame, columns: list[str]) -> list[tuple]:
    return [tuple(_norm(r[c]) for c in columns) for r in df.select(*columns).collect()]


def assert_same(df: DataFrame, sql: str, folder: str, columns: list[str] | None = None) -> None:
    cols, rows = duckdb_rows(sql, folder)
    columns = columns or df.columns
    expected = Counter(tuple(_norm(v) for v in r) for r in rows)
    actual = Counter(spark_rows(df, columns))
    assert set(columns) == set(cols), (columns, cols)
    order = [cols.index(c) for c in columns]
    expected = Counter(tuple(r[i] for i in order) for r in expected.elements())
    missing = expected - actual
    extra = actual - expected
    assert not missing and not extra, (
        f"{len(missing)} rows missing, {len(extra)} unexpected; "
        f"missing sample {list(missing)[:3]}; unexpected sample {list(extra)[:3]}"
    )
