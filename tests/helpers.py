"""Small tables built by the tests themselves."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from faultline.schema import CHANNELS, READINGS_SCHEMA

REGISTER_DDL = "eic string, fault_start timestamp_ntz, fault_end timestamp_ntz, fault_type double, note string"


def ts(text: str | None) -> dt.datetime | None:
    """A naive datetime from ``MM-DD HH:MM`` in 2024 (UTC wall clock)."""
    if text is None:
        return None
    return dt.datetime.strptime(f"2024-{text}", "%Y-%m-%d %H:%M")


def readings(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Readings from ``(eic, 'MM-DD HH:MM', u1, ..., i3)`` rows; missing channels default to 1.0."""
    full = []
    for r in rows:
        eic, when, *vals = r
        vals = list(vals) + [1.0] * (len(CHANNELS) - len(vals))
        full.append((eic, 1, ts(when), *vals))
    return spark.createDataFrame(full, READINGS_SCHEMA)


def register(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """A raw register from ``(eic, start, end, type)`` rows with times as ``MM-DD HH:MM``."""
    return spark.createDataFrame(
        [(e, ts(s), ts(f), None if t is None else float(t), None) for e, s, f, t in rows], REGISTER_DDL
    )
