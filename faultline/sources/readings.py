"""Readers for meter readings: the prepared table and the raw nanosecond delivery."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from faultline.schema import CHANNELS, DEVICE, KEY, RAW_READINGS_SCHEMA, READINGS_SCHEMA, TIME
from faultline.storage import write_once


def scan_readings(spark: SparkSession, path: str) -> DataFrame:
    """Read a prepared readings table as stored, all columns in schema order.

    The schema is declared, so a scan reads only the columns a query needs
    and pushes filters into the Parquet reader.
    """
    return spark.read.schema(READINGS_SCHEMA).parquet(path)


def prepare_readings(readings: DataFrame, drop: str = DEVICE, time_col: str = TIME) -> DataFrame:
    """Drop the device serial and type the reading time as a timestamp.

    Output columns: ``eic``, ``t_utc`` and the six channels, in that order.
    The instant of ``t_utc`` and every channel value, NULL and NaN included,
    are unchanged.
    """
    cols = [c for c in readings.columns if c != drop]
    out = readings.select(*cols).withColumn(time_col, F.col(time_col).cast("timestamp"))
    return out.select(KEY, time_col, *[F.col(c).cast("double").alias(c) for c in CHANNELS])


def read_raw_readings(spark: SparkSession, path: str) -> DataFrame:
    """Read a raw delivery whose ``t_utc`` is bigint nanoseconds since the epoch.

    Spark refuses nanosecond Parquet timestamps, so the column is declared
    as bigint and converted with :func:`normalize_nanos`.
    """
    return spark.read.schema(RAW_READINGS_SCHEMA).parquet(path)


def nanos_to_timestamp(ns: Column, strict: bool = True, name: str = TIME) -> Column:
    """Nanoseconds since the epoch to a microsecond timestamp.

    Extra digits are dropped toward negative infinity (floor). In strict mode
    a value that is not a whole number of microseconds fails the job.
    """
    rem = F.pmod(ns, F.lit(1000))
    # ns - rem is a whole multiple of 1000; dividing as a decimal keeps all 19 digits exact.
    micros = ((ns - rem).cast("decimal(20,0)") / F.lit(1000)).cast("long")
    ts = F.timestamp_micros(micros)
    if strict:
        ts = F.when(
            rem != 0,
            F.raise_error(F.concat(F.lit(f"{name} has digits below a microsecond: "), ns.cast("string"))),
        ).otherwise(ts)
    return ts


def normalize_nanos(raw: DataFrame, time_col: str = TIME, strict: bool = True) -> DataFrame:
    """Convert the nanosecond time column of a raw delivery to a microsecond UTC timestamp.

    Every other column is unchanged; NULL stays NULL and rows are kept one for one.
    """
    return raw.withColumn(time_col, nanos_to_timestamp(F.col(time_col), strict=strict, name=time_col))


def ingest_raw_readings(
    spark: SparkSession, source: str, target: str, strict: bool = True, compression: str = "snappy"
) -> DataFrame:
    """Convert a raw delivery and write it once as the prepared readings table.

    The target is written only when no complete table exists there (see
    :func:`faultline.storage.write_once`); a strict conversion error fails
    the job before anything appears at the target. Returns the table as it
    is stored at the target.
    """
    converted = normalize_nanos(read_raw_readings(spark, source), strict=strict)
    write_once(converted, target, compression=compression)
    return scan_readings(spark, target)
