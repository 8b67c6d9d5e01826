"""Readers: nanosecond conversion, the register loader and write-once tables."""

from __future__ import annotations

import datetime as dt
import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from faultline.sources import ingest_raw_readings, load_fault_register, normalize_nanos, read_fault_register
from faultline.storage import write_once

NS = 1_704_067_200_123_456_789


def _raw(spark, values):
    return spark.createDataFrame([(v,) for v in values], "t_utc bigint")


def test_lenient_conversion_floors_to_micros(spark):
    got = normalize_nanos(_raw(spark, [NS, -1, None]), strict=False).select(F.unix_micros("t_utc").alias("us")).collect()
    assert [r["us"] for r in got] == [1_704_067_200_123_456, -1, None]


def test_strict_conversion_fails_on_sub_micro_digits(spark):
    with pytest.raises(Exception, match="below a microsecond"):
        normalize_nanos(_raw(spark, [NS]), strict=True).collect()
    ok = normalize_nanos(_raw(spark, [NS - 789, None]), strict=True).collect()
    assert ok[0]["t_utc"] == dt.datetime(2024, 1, 1, 0, 0, 0, 123456)


def test_ingest_writes_once_and_fails_before_writing(spark, scratch):
    src = os.path.join(scratch, "raw.parquet")
    schema = pa.schema([("eic", pa.string()), ("elektromer", pa.int64()), ("t_utc", pa.int64())] + [(c, pa.float64()) for c in ["u1_norm", "u2_norm", "u3_norm", "i1_norm", "i2_norm", "i3_norm"]])
    pq.write_table(pa.table({"eic": ["A", "A", None], "elektromer": [1, 1, 2], "t_utc": [NS - 789, NS - 789, None], **{c: [1.0, 1.0, float("nan")] for c in ["u1_norm", "u2_norm", "u3_norm", "i1_norm", "i2_norm", "i3_norm"]}}, schema=schema), src)
    target = os.path.join(scratch, "prepared")
    first = ingest_raw_readings(spark, src, target)
    assert first.count() == 3
    again = ingest_raw_readings(spark, src, target)
    assert again.count() == 3 and len([f for f in os.listdir(target) if f.endswith(".parquet")]) >= 1

    bad = os.path.join(scratch, "bad.parquet")
    pq.write_table(pa.table({"eic": ["A"], "elektromer": [1], "t_utc": [NS], **{c: [1.0] for c in ["u1_norm", "u2_norm", "u3_norm", "i1_norm", "i2_norm", "i3_norm"]}}, schema=schema), bad)
    bad_target = os.path.join(scratch, "bad-target")
    with pytest.raises(Exception):
        ingest_raw_readings(spark, bad, bad_target)
    assert not os.path.exists(bad_target)


def test_write_once_completes_after_an_interrupted_run(spark, scratch):
    target = os.path.join(scratch, "table")
    # A staging folder left by a stopped run is ignored; the next run completes the table once.
    os.makedirs(target + ".staging-stopped")
    df = spark.range(5)
    assert write_once(df, target) is True
    assert write_once(df, target) is False
    assert spark.read.parquet(target).count() == 5


def test_register_binds_by_position_and_types_text(spark, scratch):
    path = os.path.join(scratch, "register.csv")
    with open(path, "w") as fh:
        fh.write("Meter,Od,Do,Typ,Poznamka\n")
        fh.write("M1 ,2024-01-02 12:00:00,2024-01-03 08:00:00,2.0,x\n")
        fh.write("m2,,2024-01-03 00:00:00,10,\n")
        fh.write(",2024-01-01 00:00:00,,1,\n")
        fh.write("M3,2024-01-01 00:00:00,,,\n")
    reg = read_fault_register(spark, path, "csv").orderBy("eic").collect()
    assert [r["eic"] for r in reg] == ["M1 ", "m2"]
    assert [r["fault_type"] for r in reg] == [2, 10]
    assert reg[0]["fault_start"] == dt.datetime(2024, 1, 2, 12, 0)
    assert reg[1]["fault_start"] is None


def test_unparseable_fault_type_fails_naming_the_column(spark):
    raw = spark.createDataFrame([("M1", None, None, "two")], "a string, b timestamp_ntz, c timestamp_ntz, d string")
    with pytest.raises(PySparkException, match="fault_type"):
        load_fault_register(raw).collect()


def test_fault_type_truncates_toward_zero(spark):
    raw = spark.createDataFrame([("M1", None, None, 2.9), ("M2", None, None, float("nan"))], "a string, b timestamp_ntz, c timestamp_ntz, d double")
    assert [r["fault_type"] for r in load_fault_register(raw).collect()] == [2]
