"""Input tables of a study, read from one folder of Parquet tables.

A study folder holds ``readings.parquet`` (prepared readings),
``readings_ns.parquet`` (a raw delivery with nanosecond times),
``faults.parquet`` (the fault register) and ``fault_types.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from faultline.sources import (
    load_fault_register,
    load_fault_types,
    normalize_nanos,
    prepare_readings,
    read_raw_readings,
    read_table,
    scan_readings,
)

READINGS = "readings"
RAW_READINGS = "readings_ns"
FAULTS = "faults"
FAULT_TYPES = "fault_types"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def stored_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return scan_readings(spark, table_path(data_dir, READINGS))


def readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepared readings: ``eic``, ``t_utc`` and the six channels."""
    return prepare_readings(stored_readings(spark, data_dir))


def stored_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw delivery as stored, with nanosecond times."""
    return read_raw_readings(spark, table_path(data_dir, RAW_READINGS))


def raw_delivery(spark: SparkSession, data_dir: str, strict: bool = True) -> DataFrame:
    """The raw delivery with ``t_utc`` converted to a microsecond timestamp."""
    return normalize_nanos(read_raw_readings(spark, table_path(data_dir, RAW_READINGS)), strict=strict)


def stored_register(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, table_path(data_dir, FAULTS))


def register(spark: SparkSession, data_dir: str) -> DataFrame:
    """The loaded fault register: ``eic, fault_start, fault_end, fault_type``."""
    return load_fault_register(stored_register(spark, data_dir))


def fault_types(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_fault_types(spark, table_path(data_dir, FAULT_TYPES))
