"""Order-insensitive comparison of Spark results with DuckDB statements."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

TABLES = ["readings", "readings_ns", "faults", "fault_types"]


def duck(data_dir: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con.execute(sql).fetchall()


def _plain(v):
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_plain(x) for x in v)
    if v is not None and not isinstance(v, (int, bool, float, str, dt.date)) and hasattr(v, "__float__"):
        return float(v)
    if isinstance(v, float) and math.isnan(v):
        return "nan"
    return v


def _sort_key(row):
    out = []
    for v in row:
        if isinstance(v, float):
            v = f"{v:.5g}"
        out.append((v is None, str(v)))
    return tuple(out)


def _close(x, y) -> bool:
    if isinstance(x, float) or isinstance(y, float):
        if x is None or y is None or isinstance(x, str) or isinstance(y, str):
            return x == y
        return math.isclose(x, y, rel_tol=1e-8, abs_tol=1e-10)
    if isinstance(x, tuple) and isinstance(y, tuple):
        return len(x) == len(y) and all(_close(a, b) for a, b in zip(x, y))
    return x == y


def assert_same(spark_rows, duck_rows):
    a = sorted((tuple(_plain(x) for x in r) for r in spark_rows), key=_sort_key)
    b = sorted((tuple(_plain(x) for x in r) for r in duck_rows), key=_sort_key)
    assert len(a) == len(b), f"{len(a)} rows from Spark, {len(b)} from DuckDB"
    for x, y in zip(a, b):
        assert _close(x, y), f"Spark  {x}\nDuckDB {y}"
