"""Streaming versions of ingest, labelling and the running reports.

Inputs are read as a stream of Parquet files; each job keeps its progress
in a checkpoint folder, so a stopped run resumes where it left off. With an
available-now trigger a job processes everything present and stops, which
is how scheduled incremental runs use it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from faultline.functions import encode_label_set, is_missing, utc_day
from faultline.operators.intervals import (
    attach_intervals,
    bucket_range,
    pack_intervals,
    register_micros,
    with_fault_targets,
)
from faultline.operators.profiles import DEFAULT_MIN_SAMPLES, channel_statistics
from faultline.schema import CHANNELS, FEATURE_STATS, KEY, RAW_READINGS_SCHEMA, READINGS_SCHEMA, TIME
from faultline.sources import normalize_nanos, prepare_readings
from faultline.storage import any_match


def file_stream(spark: SparkSession, folder: str, pattern: str, schema: T.StructType, max_files: int | None = None) -> DataFrame:
    """The Parquet tables in ``folder`` that match ``pattern``, single files or folders of part files, as a stream."""
    # A streaming source takes a single file only through a wildcard path, which braces make of any name.
    path = f"{folder.rstrip('/')}/{{{pattern}}}"
    if not any_match(spark, path):
        raise FileNotFoundError(f"no table matches {path}")
    reader = spark.readStream.schema(schema)
    if max_files is not None:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(path)


def raw_delivery_stream(spark: SparkSession, folder: str, pattern: str, strict: bool = True, max_files: int | None = None) -> DataFrame:
    """Raw nanosecond delivery files converted to microsecond timestamps as they arrive."""
    return normalize_nanos(file_stream(spark, folder, pattern, RAW_READINGS_SCHEMA, max_files), strict=strict)


def readings_stream(spark: SparkSession, folder: str, pattern: str, max_files: int | None = None) -> DataFrame:
    """Prepared readings arriving as files: ``eic``, ``t_utc`` and the channels."""
    return prepare_readings(file_stream(spark, folder, pattern, READINGS_SCHEMA, max_files))


def label_stream(readings: DataFrame, register: DataFrame, strategy: str = "auto") -> DataFrame:
    """Label a stream of readings against a fixed register (a stream-static join).

    Open fault bounds are unbounded, which matches closing them with the
    time range of the whole table however late a reading arrives. The
    register is packed once per ``(eic, day)``; each reading is emitted once.
    """
    ivs = register_micros(register)
    rng = bucket_range(ivs)
    packed = pack_intervals(ivs, ["fault_type"], rng, distinct=True)
    attached = attach_intervals(readings, packed, rng, strategy=strategy)
    types = F.array_sort(F.array_distinct(F.transform("_active", lambda iv: iv["fault_type"])))
    return with_fault_targets(attached.withColumn("fault_types", types)).drop("_active")


def daily_profile_updates(labelled: DataFrame) -> DataFrame:
    """Running per-(eic, day) aggregate of a labelled stream, before the completeness filter."""
    return labelled.groupBy(KEY, utc_day(TIME).alias("day")).agg(
        F.count(F.lit(1)).alias("n_samples"),
        F.max("target_binary").cast("int").alias("target_binary"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("fault_types")))).alias("daily_fault_types"),
        *channel_statistics(CHANNELS),
    )


def complete_profiles(latest: DataFrame, min_samples: int = DEFAULT_MIN_SAMPLES) -> DataFrame:
    """Final daily profiles from the latest aggregate state: complete days only, study column order."""
    stats = [f"{c}_{s}" for c in CHANNELS for s in FEATURE_STATS]
    return latest.where(F.col("n_samples") >= min_samples).select(
        KEY,
        "day",
        "n_samples",
        "target_binary",
        *stats,
        encode_label_set(F.col("daily_fault_types")).alias("target_multiclass"),
    )


def class_count_updates(labelled: DataFrame) -> DataFrame:
    """Running count of labelled readings per binary target and fault combination."""
    return labelled.groupBy("target_binary", "target_multiclass").agg(F.count(F.lit(1)).alias("count"))


def missing_count_updates(readings: DataFrame, cols: list[str] = CHANNELS) -> DataFrame:
    """Running count of NULL-or-NaN values per channel (one group for the whole stream)."""
    return readings.groupBy(F.lit(0).alias("_all")).agg(
        *[F.sum(is_missing(c).cast("long")).alias(c) for c in cols]
    )
