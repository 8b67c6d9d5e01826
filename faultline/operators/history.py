"""A stored history of channel summaries that every delivery extends.

Each delivery adds one small Parquet table with a row per meter, UTC month and
channel: count, sum, extremes and a quantile sketch. All of these merge, so
statistics over any set of months and deliveries come from the summaries alone,
and old readings are never read again.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faultline.functions import nan_to_null, utc_day
from faultline.schema import CHANNELS, KEY, TIME
from faultline.storage import write_once

#: Size of a quantile sketch. Ranks are then about 0.3 % of the values off; up to so many values they are exact.
SKETCH_SIZE = 1024
QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}


def channel_summaries(readings: DataFrame, sketch_size: int = SKETCH_SIZE) -> DataFrame:
    """One row per meter, UTC month and channel: values, total, min, max and sketch of the values present.

    NULL meters and readings without a time form groups of their own. A channel
    without values has 0 values and NULL for the rest.
    """
    measures = []
    for c in CHANNELS:
        value = nan_to_null(c)
        measures.append(
            F.struct(
                F.lit(c).alias("attribute"),
                F.count(value).alias("values"),
                F.sum(value).alias("total"),
                F.min(value).alias("min"),
                F.max(value).alias("max"),
                F.when(F.count(value) > 0, F.kll_sketch_agg_double(value, sketch_size)).alias("sketch"),
            ).alias(c)
        )
    month = F.trunc(utc_day(TIME), "month").alias("month")
    return readings.groupBy(KEY, month).agg(*measures).select(KEY, "month", F.inline(F.array(*CHANNELS)))


def add_delivery(history: str, name: str, readings: DataFrame) -> bool:
    """Add a delivery's summaries to the history below the folder ``history``.

    ``name`` identifies the delivery: if the history has one of that name,
    nothing is read or changed and the result is False. A delivery that fails
    half-way leaves the history as it was.
    """
    if not name.replace("-", "").replace("_", "").isalnum():
        raise ValueError(f"a delivery's name may hold letters, digits, '-' and '_' only: {name!r}")
    return write_once(channel_summaries(readings), f"{history.rstrip('/')}/{name}/summaries")


def channel_history(
    spark: SparkSession, history: str, first: dt.date | None = None, last: dt.date | None = None
) -> DataFrame:
    """Statistics per meter and channel over all deliveries of a history.

    ``first`` and ``last`` limit them to months that begin in this range, and
    leave out readings without a time. Columns: eic, attribute, values, avg,
    min, max, q1, median, q3; all but the first three are NULL without values.
    Merging sketches is random, so quartiles of more than ``SKETCH_SIZE`` values
    can differ from call to call within the sketch's error.
    """
    summaries = spark.read.parquet(f"{history.rstrip('/')}/*/summaries")
    if first:
        summaries = summaries.where(F.col("month") >= F.lit(first))
    if last:
        summaries = summaries.where(F.col("month") <= F.lit(last))
    merged = summaries.groupBy(KEY, "attribute").agg(
        F.sum("values").alias("values"),
        (F.sum("total") / F.sum("values")).alias("avg"),
        F.min("min").alias("min"),
        F.max("max").alias("max"),
        F.kll_merge_agg_double("sketch").alias("sketch"),
    )
    quartiles = [
        F.when(F.col("values") > 0, F.kll_sketch_get_quantile_double("sketch", F.lit(rank))).alias(name)
        for name, rank in QUARTILES.items()
    ]
    return merged.select(KEY, "attribute", "values", "avg", "min", "max", *quartiles)
