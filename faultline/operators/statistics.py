"""Counts and descriptive statistics of readings and derived tables.

Every statistic treats NaN like NULL ("missing") and is computed in one
aggregate over all requested channels, so a table is scanned once per
report, not once per channel.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faultline.functions import is_missing, nan_to_null, utc_day
from faultline.schema import CHANNELS


def class_distribution(df: DataFrame, *label_cols: str) -> DataFrame:
    """Row count per combination of label values, ordered by the labels."""
    return df.groupBy(*label_cols).count().orderBy(*label_cols)


def row_count(df: DataFrame, stage: str) -> DataFrame:
    """One row ``stage, rows`` with the size of a table."""
    return df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(stage).alias("stage"), "rows")


def missing_counts(df: DataFrame, cols: list[str] = CHANNELS) -> DataFrame:
    """One row with the number of NULL-or-NaN values of each column."""
    return df.agg(*[F.count_if(is_missing(c)).alias(c) for c in cols])


def shape_statistics(df: DataFrame, cols: list[str] = CHANNELS) -> DataFrame:
    """Population skewness and excess kurtosis of each column, missing values left out.

    Both are NULL when a column has no value or no spread.
    """
    clean = [nan_to_null(c).alias(c) for c in cols]
    base = df.select(*clean)
    return base.agg(
        # Rounding gives a constant column a tiny variance, so its spread is tested directly.
        *[F.when(F.min(c) < F.max(c), F.skewness(c)).alias(f"{c}_skewness") for c in cols],
        *[F.when(F.min(c) < F.max(c), F.kurtosis(c)).alias(f"{c}_kurtosis") for c in cols],
    )


SUMMARY_STATS = ["count", "mean", "stddev", "min", "25%", "50%", "75%", "max"]


def describe_channels(df: DataFrame, cols: list[str] = CHANNELS, rel_error: float = 0.01) -> DataFrame:
    """Count, mean, sample standard deviation, min, approximate quartiles and max per column.

    One row per statistic (column ``summary``) and one double column per
    input column. Missing values are left out; quartiles are observed values
    with rank error ``rel_error``. Computed in a single aggregate and turned
    into rows with ``stack``.
    """
    accuracy = max(1, int(round(1.0 / rel_error)))
    clean = df.select(*[nan_to_null(c).alias(c) for c in cols])
    aggs = []
    for i, c in enumerate(cols):
        aggs += [
            F.count(c).cast("double").alias(f"count_{i}"),
            F.avg(c).alias(f"mean_{i}"),
            F.stddev_samp(c).alias(f"stddev_{i}"),
            F.min(c).alias(f"min_{i}"),
            F.percentile_approx(c, [0.25, 0.5, 0.75], accuracy).alias(f"q_{i}"),
            F.max(c).alias(f"max_{i}"),
        ]
    wide = clean.agg(*aggs)

    def cell(stat: str, i: int):
        if stat in ("25%", "50%", "75%"):
            return F.col(f"q_{i}")[["25%", "50%", "75%"].index(stat)]
        return F.col(f"{stat}_{i}")

    rows = [F.struct(F.lit(s).alias("summary"), *[cell(s, i).alias(c) for i, c in enumerate(cols)]) for s in SUMMARY_STATS]
    return wide.select(F.inline(F.array(*rows)))


def fault_type_summary(labelled: DataFrame, register: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Per fault type: its description, register rows, affected readings, meter-days and meters.

    One row per type of the dictionary, plus any type that occurs without a
    dictionary entry (description NULL). The labelled readings are read once:
    faulty readings are exploded to ``(type, eic, day)`` and counted there,
    then folded per type; both aggregates are partial, so a hot meter or type
    never lands whole in one task.
    """
    per_day = (
        labelled.where(F.size("fault_types") > 0)
        .select(F.explode("fault_types").alias("fault_type"), "eic", utc_day("t_utc").alias("day"))
        .groupBy("fault_type", "eic", "day")
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    per_meter = per_day.groupBy("fault_type", "eic").agg(F.sum("_n").alias("_n"), F.count(F.lit(1)).alias("_d"))
    usage = per_meter.groupBy("fault_type").agg(
        F.sum("_n").alias("readings"), F.sum("_d").alias("meter_days"), F.count(F.lit(1)).alias("meters")
    )
    rows = register.groupBy("fault_type").agg(F.count(F.lit(1)).alias("register_rows"))
    known = dictionary.select("fault_type", "description")
    out = known.join(rows, "fault_type", "full_outer").join(usage, "fault_type", "full_outer")
    return out.select(
        "fault_type",
        "description",
        F.coalesce("register_rows", F.lit(0)).alias("register_rows"),
        F.coalesce("readings", F.lit(0)).alias("readings"),
        F.coalesce("meter_days", F.lit(0)).alias("meter_days"),
        F.coalesce("meters", F.lit(0)).alias("meters"),
    ).orderBy("fault_type")
