"""Daily roll-up of labelled readings: one row per meter and UTC day.

Grouping by ``(eic, day)`` uses Spark's partial aggregation: each task
folds its rows into one buffer per key before the shuffle, so even a meter
holding a large share of all rows sends only one small buffer per task
and day. The count, targets and central moments (skewness, kurtosis) are
plain declarative aggregates that stay in generated code. So is the union of
the day's fault types when the caller names the types that can occur: each has
a bit, and the bits of a day's readings are joined by OR, all in the one pass
over the readings. Otherwise the union is a separate small aggregate over the
faulty readings, joined back on ``(eic, day)``. Neither way needs an
object-based aggregate, which falls back to sorting beyond a few hundred keys
per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faultline.functions import encode_label_set, nan_to_null, utc_day
from faultline.schema import CHANNELS, FEATURE_STATS, KEY, TIME

DEFAULT_MIN_SAMPLES = 144


def _stat(stat: str, c: str) -> Column:
    v = nan_to_null(c)
    # A constant day has no spread: its skewness and kurtosis are undefined (NULL).
    spread = F.min(v) < F.max(v)
    if stat == "avg":
        return F.avg(v)
    if stat == "max":
        return F.max(v)
    if stat == "min":
        return F.min(v)
    if stat == "skewness":
        return F.when(spread, F.skewness(v))
    if stat == "kurtosis":
        return F.when(spread, F.kurtosis(v))
    raise ValueError(f"unknown statistic {stat!r}")


def channel_statistics(cols: list[str] = CHANNELS, stats: list[str] = FEATURE_STATS) -> list[Column]:
    """Aggregate expressions ``<channel>_<stat>`` for every channel and statistic."""
    return [_stat(s, c).alias(f"{c}_{s}") for c in cols for s in stats]


def day_fault_types(labelled: DataFrame, key: str = KEY, time_col: str = TIME) -> DataFrame:
    """Per ``(key, day)`` with at least one fault: the sorted distinct fault types of its readings.

    The types are exploded from faulty readings and made distinct with a
    plain hash aggregate first, so the final collection per day only sees a
    handful of values.
    """
    exploded = labelled.where(F.size("fault_types") > 0).select(
        key, utc_day(time_col).alias("day"), F.explode("fault_types").alias("_type")
    )
    return exploded.distinct().groupBy(key, "day").agg(F.array_sort(F.collect_list("_type")).alias("daily_fault_types"))


#: Fault types whose bits share a number.
BITS = 63


def type_bits(codes: list[int]) -> list[Column]:
    """Aggregates ``_bits0``, ``_bits1``, ...: which of ``codes`` any row of the group has in ``fault_types``."""
    out = []
    for k in range(0, len(codes), BITS):
        own = [F.when(F.array_contains("fault_types", code), F.lit(1 << i)).otherwise(F.lit(0)) for i, code in enumerate(codes[k : k + BITS])]
        bits = F.when(F.size("fault_types") > 0, sum(own, F.lit(0).cast("bigint")))
        out.append(F.coalesce(F.bit_or(bits), F.lit(0).cast("bigint")).alias(f"_bits{k // BITS}"))
    return out


def types_of_bits(codes: list[int]) -> Column:
    """The fault types that ``type_bits`` found, ascending."""
    has = lambda i: F.col(f"_bits{i // BITS}").bitwiseAND(F.lit(1 << i % BITS).cast("bigint")) != 0
    found = [F.when(has(i), F.lit(code).cast("bigint")) for i, code in enumerate(codes)]
    return F.array_compact(F.array(*found)) if found else F.array().cast("array<bigint>")


def _with_day_types(counts: DataFrame, labelled: DataFrame, key: str, time_col: str, codes: list[int] | None) -> DataFrame:
    """Attach the day's fault types to per-day rows (empty when the day had no fault)."""
    if codes is not None:
        return counts.withColumn("daily_fault_types", types_of_bits(codes))
    types = day_fault_types(labelled, key, time_col).withColumnRenamed(key, "_k").withColumnRenamed("day", "_d")
    cond = F.col(key).eqNullSafe(F.col("_k")) & F.col("day").eqNullSafe(F.col("_d"))
    joined = counts.join(types, cond, "left").drop("_k", "_d")
    return joined.withColumn("daily_fault_types", F.coalesce("daily_fault_types", F.array().cast("array<bigint>")))


def daily_labels(
    labelled: DataFrame,
    key: str = KEY,
    time_col: str = TIME,
    min_samples: int = DEFAULT_MIN_SAMPLES,
    codes: list[int] | None = None,
) -> DataFrame:
    """Per meter and UTC day, complete or not: reading count, union of fault types and both targets.

    NULL keys and NULL days form groups of their own. ``complete`` is true
    when the day has at least ``min_samples`` rows (repeated rows count).
    ``codes`` are the fault types that can occur, ascending; with them the
    readings are labelled and read once.
    """
    grouped = labelled.groupBy(key, utc_day(time_col).alias("day")).agg(
        F.count(F.lit(1)).alias("n_samples"), F.max("target_binary").cast("int").alias("target_binary"), *type_bits(codes or [])
    )
    return _with_day_types(grouped, labelled, key, time_col, codes).select(
        key,
        "day",
        "n_samples",
        (F.col("n_samples") >= min_samples).alias("complete"),
        "daily_fault_types",
        "target_binary",
        encode_label_set(F.col("daily_fault_types")).alias("target_multiclass"),
    )


def daily_profiles(
    labelled: DataFrame,
    cols: list[str] = CHANNELS,
    key: str = KEY,
    time_col: str = TIME,
    min_samples: int = DEFAULT_MIN_SAMPLES,
    codes: list[int] | None = None,
) -> DataFrame:
    """Per meter and complete UTC day: ``n_samples``, five statistics per channel and both targets.

    A day is complete when it has at least ``min_samples`` rows. Missing
    values (NULL or NaN) are left out of the statistics; skewness is the
    population form m3/m2^1.5 and kurtosis the population excess
    m4/m2^2 - 3, both NULL for a constant day. A day is faulty when any of
    its readings is, and its class is the union of the day's fault types.
    ``codes`` works as in :func:`daily_labels`.
    """
    grouped = labelled.groupBy(key, utc_day(time_col).alias("day")).agg(
        F.count(F.lit(1)).alias("n_samples"),
        F.max("target_binary").cast("int").alias("target_binary"),
        *type_bits(codes or []),
        *channel_statistics(cols),
    )
    complete = grouped.where(F.col("n_samples") >= min_samples)
    stats = [f"{c}_{s}" for c in cols for s in FEATURE_STATS]
    return _with_day_types(complete, labelled, key, time_col, codes).select(
        key,
        "day",
        "n_samples",
        "target_binary",
        *stats,
        encode_label_set(F.col("daily_fault_types")).alias("target_multiclass"),
    )


def day_features(
    readings: DataFrame,
    cols: list[str] = CHANNELS,
    key: str = KEY,
    time_col: str = TIME,
    min_samples: int = DEFAULT_MIN_SAMPLES,
) -> DataFrame:
    """The features of :func:`daily_profiles` for readings without labels: key, day, n_samples and statistics."""
    grouped = readings.groupBy(key, utc_day(time_col).alias("day")).agg(F.count(F.lit(1)).alias("n_samples"), *channel_statistics(cols))
    return grouped.where(F.col("n_samples") >= min_samples)
