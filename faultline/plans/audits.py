"""Reports on what the study's inputs and models leave out: unused faults, gaps in days, skipped days, missed types."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from faultline.functions import MICROS_PER_DAY, floor_div, nan_to_null, utc_day
from faultline.operators.features import all_defined
from faultline.operators.intervals import attach_intervals, bucket_range, pack_intervals, register_micros
from faultline.operators.quantiles import GROUP_VALUES, grouped_quantiles
from faultline.plans import tables
from faultline.plans.labelling import LABEL_READINGS_SQL, labelled, reading_time_range
from faultline.plans.study import Study
from faultline.schema import CHANNELS, DEVICE, KEY, TIME
from faultline.sources.register import bind_by_position, coerce_fault_columns
from faultline.storage import materialize

def each_channel(*keep: str) -> list[str | Column]:
    """Columns for one row per channel: ``keep``, attribute (the channel's name) and value."""
    pairs = F.array(*(F.struct(F.lit(c).alias("attribute"), F.col(c).alias("value")) for c in CHANNELS))
    return [*keep, F.inline(pairs)]


def fault_channel_shift(spark: SparkSession, data_dir: str, most: int = GROUP_VALUES) -> DataFrame:
    """How far channel values lie from their meter's fault-free median while a fault of each type is active.

    ``most`` is the number of values that a task may sort at once (see ``grouped_quantiles``).
    """
    rows = labelled(tables.readings(spark, data_dir), tables.register(spark, data_dir))
    healthy = rows.where("target_binary = 0").select(*each_channel(KEY))
    levels = grouped_quantiles(healthy, [KEY, "attribute"], "value", [0.5], most)
    levels = levels.select(KEY, "attribute", F.get("quantiles", F.lit(0)).alias("level"))

    faulty = materialize(rows.where("target_binary = 1").select(KEY, *CHANNELS, F.explode("fault_types").alias("fault_type")), "faulty")
    shifts = faulty.select(*each_channel(KEY, "fault_type")).join(levels, [KEY, "attribute"])
    shifts = materialize(shifts.select("fault_type", "attribute", (F.col("value") - F.col("level")).alias("shift")), "shifts")
    found = grouped_quantiles(shifts, ["fault_type", "attribute"], "shift", [0.25, 0.5, 0.75], most)
    every = faulty.select("fault_type").distinct().select("fault_type", F.explode(F.array(*map(F.lit, CHANNELS))).alias("attribute"))
    names = tables.fault_types(spark, data_dir).dropDuplicates(["fault_type"])
    quantile = [F.get("quantiles", F.lit(i)).alias(name) for i, name in enumerate(("shift_q1", "shift_median", "shift_q3"))]
    return (
        every.join(found, ["fault_type", "attribute"], "left")
        .join(names, "fault_type", "left")
        .select("fault_type", "description", "attribute", F.coalesce("n", F.lit(0).cast("bigint")).alias("readings"), *quantile)
    )


SLOT_MICROS = 600_000_000
REGISTER_ROW = ["eic", "fault_start", "fault_end", "fault_type"]


def meter_fences(spark: SparkSession, data_dir: str, factor: float = 1.5) -> DataFrame:
    """Tukey fences per meter and channel, for meters whose nominal current differs from the others'."""
    readings = tables.readings(spark, data_dir)
    quartiles = [F.percentile_approx(nan_to_null(c), [0.25, 0.75], 10_000).alias(c) for c in CHANNELS]
    channel = F.explode(F.array(*(F.struct(F.lit(c).alias("attribute"), F.col(c).alias("q")) for c in CHANNELS)))
    rows = readings.groupBy(KEY).agg(*quartiles).select(KEY, channel.alias("c"))
    q1, q3 = F.get("c.q", F.lit(0)), F.get("c.q", F.lit(1))
    reach = factor * (q3 - q1)
    return rows.select(
        KEY, "c.attribute", q1.alias("q1"), q3.alias("q3"), (q1 - reach).alias("lower"), (q3 + reach).alias("upper")
    )


def daily_reading_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, ten-minute slots, repeats and conflicting re-sends per meter and UTC day.

    A day with gaps can count as complete because of repeated rows; ``slots``
    tells how much of it the readings cover.
    """
    row = [KEY, DEVICE, TIME, *CHANNELS]
    different = tables.stored_readings(spark, data_dir).groupBy(row).agg(F.count(F.lit(1)).alias("copies"))
    instants = different.groupBy(KEY, DEVICE, TIME).agg(F.sum("copies").alias("copies"), F.count(F.lit(1)).alias("versions"))
    slot = floor_div(F.pmod(F.unix_micros(TIME), F.lit(MICROS_PER_DAY)), SLOT_MICROS)
    return instants.groupBy(KEY, utc_day(TIME).alias("day")).agg(
        F.sum("copies").alias("n_samples"),
        (F.sum("copies") >= 144).alias("complete"),
        F.size(F.collect_set(slot)).cast("long").alias("slots"),
        (F.sum("copies") - F.sum("versions")).alias("repeated_rows"),
        F.count_if(F.col(TIME).isNotNull() & (F.col("versions") > 1)).alias("conflicts"),
    )


def _plain_code(code: str) -> Column:
    """A meter code without white space around it, in capitals."""
    bare = F.regexp_replace(code, r"^[ \t\r\n]+|[ \t\r\n]+$", "")
    return F.translate(bare, "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ")


def unused_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register rows that label no reading, why, and the meter code that was probably meant."""
    readings = tables.readings(spark, data_dir)
    faults = coerce_fault_columns(bind_by_position(tables.stored_register(spark, data_dir)))

    # Each distinct interval is looked up from the readings' side, as in labelling, and reports back by its bounds.
    bounds = ["fault_start", "fault_end"]
    usable = faults.where("eic is not null").select(KEY, *bounds).distinct()
    spans = register_micros(usable.withColumn("fault_type", F.struct(*bounds)))
    range_ = bucket_range(spans, time_range=reading_time_range(readings))
    packed = pack_intervals(spans, ["fault_type"], range_, distinct=True)
    active = attach_intervals(readings.select(KEY, TIME), packed, range_, n_fields=2)
    hit = active.select(KEY, F.explode("_active").alias("a")).select(
        F.col(KEY).alias("_eic"), F.col("a.fault_type.fault_start").alias("_start"), F.col("a.fault_type.fault_end").alias("_end")
    )
    same = (F.col(KEY) == F.col("_eic")) & F.col("fault_start").eqNullSafe(F.col("_start")) & F.col("fault_end").eqNullSafe(F.col("_end"))
    used = hit.distinct().withColumn("_used", F.lit(True))

    meters = readings.select(F.col(KEY).alias("_meter")).where("_meter is not null").distinct()
    meant = meters.groupBy(_plain_code("_meter").alias("_plain")).agg(F.min("_meter").alias("_meant"), F.count("*").alias("_n"))
    reason = (
        F.when(F.col(KEY).isNull(), "missing_eic")
        .when(F.col("fault_type").isNull() | F.isnan("fault_type"), "missing_type")
        .when(F.col("_meter").isNull(), "unknown_eic")
        .when(F.col("_used").isNull(), "no_reading")
    )
    rows = faults.join(used, same, "left").join(meters, F.col(KEY) == F.col("_meter"), "left")
    rows = rows.join(meant, _plain_code(KEY) == F.col("_plain"), "left").withColumn("reason", reason)
    suggested = F.when((F.col("reason") == "unknown_eic") & (F.col("_n") == 1), F.col("_meant"))
    return rows.where("reason is not null").select(*REGISTER_ROW, "reason", suggested.alias("suggested_eic"))


def model_scored_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per target and model: training and test days, and those skipped because a selected feature is undefined."""
    study = Study(spark, data_dir)
    out = None
    for target in ("binary", "multiclass"):
        ready = all_defined(study.selected(target))
        train = F.col("is_train")
        counts = study.split.agg(
            F.count_if(train).alias("n_train"),
            F.count_if(train & ready).alias("n_fitted"),
            F.count_if(~train).alias("n_test"),
            F.count_if(~train & ready).alias("n_scored"),
            F.count_if(~train & ~ready).alias("n_skipped"),
        )
        models = F.explode(F.array(*(F.lit(x) for x in study.estimators(target))))
        rows = counts.select(F.lit(target).alias("target"), models.alias("model"), *counts.columns)
        out = rows if out is None else out.unionByName(rows)
    return out


def detection_rate_per_fault_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which fault types the best binary classifier finds on the test days, and which it misses."""
    study = Study(spark, data_dir)
    result = study.comparison("binary")
    best = result.leaderboard.first()
    found = result.predictions.where(F.col("model") == (best["model"] if best else None))
    found = found.select(F.col(KEY).alias("_eic"), F.col("day").alias("_day"), "prediction")
    days = study.day_labels.where("complete").select(KEY, "day", F.explode("daily_fault_types").alias("fault_type"))
    same = F.col(KEY).eqNullSafe(F.col("_eic")) & F.col("day").eqNullSafe(F.col("_day"))
    counts = days.join(found, same, "left").groupBy("fault_type").agg(
        F.count("prediction").alias("days"), F.count_if(F.col("prediction") == 1.0).alias("detected")
    )
    rate = F.when(F.col("days") > 0, F.col("detected") / F.col("days"))
    names = study.fault_types.dropDuplicates(["fault_type"])
    return counts.join(names, "fault_type", "left").select("fault_type", "description", "days", "detected", rate.alias("detection_rate"))


_VALUES = "\nUNION ALL ".join(f"SELECT eic, fault_types, '{c}' AS attribute, {c} AS value FROM labels" for c in CHANNELS)

FAULT_CHANNEL_SHIFT_SQL = f"""
WITH labels AS MATERIALIZED ({LABEL_READINGS_SQL}),
vals AS ({_VALUES}),
healthy AS (
  SELECT eic, attribute, value,
    row_number() OVER (PARTITION BY eic, attribute ORDER BY value) AS r, count(*) OVER (PARTITION BY eic, attribute) AS n
  FROM vals WHERE len(fault_types) = 0 AND value IS NOT NULL AND NOT isnan(value)
),
levels AS (SELECT eic, attribute, value AS level FROM healthy WHERE r = ceil(0.5 * n)),
shifts AS (
  SELECT fault_type, attribute, value - level AS shift,
    row_number() OVER (PARTITION BY fault_type, attribute ORDER BY value - level) AS r,
    count(*) OVER (PARTITION BY fault_type, attribute) AS n
  FROM (SELECT eic, attribute, value, unnest(fault_types) AS fault_type FROM vals WHERE value IS NOT NULL AND NOT isnan(value))
  JOIN levels USING (eic, attribute)
),
every AS (SELECT DISTINCT attribute, unnest(fault_types) AS fault_type FROM vals)
SELECT fault_type, any_value(description) AS description, attribute, coalesce(any_value(n), 0) AS readings,
  max(shift) FILTER (r = ceil(0.25 * n)) AS shift_q1, max(shift) FILTER (r = ceil(0.5 * n)) AS shift_median,
  max(shift) FILTER (r = ceil(0.75 * n)) AS shift_q3
FROM every LEFT JOIN shifts USING (fault_type, attribute) LEFT JOIN fault_types USING (fault_type)
GROUP BY fault_type, attribute
"""
