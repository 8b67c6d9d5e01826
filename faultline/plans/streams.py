"""Streaming jobs over a study folder, run to completion with an available-now trigger.

Each job writes to a new folder below the session's shared checkpoint
folder (or to the ``output`` folder given), keeps its streaming checkpoint
beside it and returns the final table read back from the sink. ``pattern``
selects the input files in ``data_dir`` (default: the table's own file).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from faultline.plans import tables
from faultline.schema import READINGS_SCHEMA
from faultline.storage import stable_dir, work_dir
from faultline.streaming import jobs
from faultline.streaming.sinks import append_rows, read_latest, run, upsert_log


def _folders(spark: SparkSession, name: str, output: str | None) -> tuple[str, str]:
    out = output or work_dir(spark, name)
    return f"{out}/table", f"{out}/checkpoint"


def stream_ingest_raw_readings(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    max_files: int | None = None,
    pattern: str = f"{tables.RAW_READINGS}.parquet",
) -> DataFrame:
    """Convert raw nanosecond delivery files as they arrive and append them to a prepared table.

    ``pattern`` selects the delivery files in ``data_dir`` (a glob such as
    ``readings_ns-*.parquet`` for dated deliveries). Without ``output``, the
    files always go to the same table, so a restart resumes.
    """
    output = output or stable_dir(spark, "stream-ingest", f"{data_dir.rstrip('/')}/{pattern}")
    table, checkpoint = f"{output}/table", f"{output}/checkpoint"
    stream = jobs.raw_delivery_stream(spark, data_dir, pattern, strict=True, max_files=max_files)
    run(append_rows(stream, table, checkpoint))
    return spark.read.schema(READINGS_SCHEMA).parquet(table)


READINGS_FILES = f"{tables.READINGS}.parquet"


def _labelled_stream(spark: SparkSession, data_dir: str, pattern: str = READINGS_FILES) -> DataFrame:
    readings = jobs.readings_stream(spark, data_dir, pattern)
    return jobs.label_stream(readings, tables.register(spark, data_dir))


def stream_label_readings(
    spark: SparkSession, data_dir: str, output: str | None = None, pattern: str = READINGS_FILES
) -> DataFrame:
    """Label readings as they arrive and emit each labelled reading once."""
    table, checkpoint = _folders(spark, "stream-label", output)
    run(append_rows(_labelled_stream(spark, data_dir, pattern), table, checkpoint))
    return spark.read.parquet(table)


def stream_daily_profiles(
    spark: SparkSession, data_dir: str, output: str | None = None, pattern: str = READINGS_FILES
) -> DataFrame:
    """Daily channel profiles per meter maintained from a stream of labelled readings."""
    table, checkpoint = _folders(spark, "stream-daily", output)
    run(upsert_log(jobs.daily_profile_updates(_labelled_stream(spark, data_dir, pattern)), table, checkpoint))
    return jobs.complete_profiles(read_latest(spark, table, ["eic", "day"]))


def stream_class_distribution(
    spark: SparkSession, data_dir: str, output: str | None = None, pattern: str = READINGS_FILES
) -> DataFrame:
    """Running count of labelled readings per binary target and fault combination."""
    table, checkpoint = _folders(spark, "stream-classes", output)
    run(upsert_log(jobs.class_count_updates(_labelled_stream(spark, data_dir, pattern)), table, checkpoint))
    latest = read_latest(spark, table, ["target_binary", "target_multiclass"])
    return latest.orderBy("target_binary", "target_multiclass")


def stream_missing_counts(
    spark: SparkSession, data_dir: str, output: str | None = None, pattern: str = READINGS_FILES
) -> DataFrame:
    """Running count of missing values per channel over a stream of readings."""
    table, checkpoint = _folders(spark, "stream-missing", output)
    readings = jobs.readings_stream(spark, data_dir, pattern)
    run(upsert_log(jobs.missing_count_updates(readings), table, checkpoint))
    return read_latest(spark, table, ["_all"]).drop("_all")
