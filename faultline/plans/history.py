"""Long-term channel statistics from a stored history of monthly summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from faultline.operators.history import add_delivery, channel_history
from faultline.plans import tables
from faultline.storage import work_dir


def update_channel_history(spark: SparkSession, data_dir: str, history: str | None = None) -> DataFrame:
    """Statistics per meter and channel over the readings and the raw delivery that followed them.

    The summaries of both are added to ``history`` (default: a new folder below
    the checkpoint folder) unless it has them already. The job fails if the
    delivery's times have digits below a microsecond.
    """
    history = history or work_dir(spark, "channel-history")
    add_delivery(history, tables.READINGS, tables.readings(spark, data_dir))
    add_delivery(history, tables.RAW_READINGS, tables.raw_delivery(spark, data_dir))
    return channel_history(spark, history)
