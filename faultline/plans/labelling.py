"""Jobs that load the inputs and label readings with the faults active at their time."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faultline.operators import intervals as iv
from faultline.operators.statistics import class_distribution, fault_type_summary as _fault_type_summary
from faultline.operators.validation import register_validation
from faultline.plans import tables
from faultline.schema import CHANNELS, KEY, TIME
from faultline.sources import ingest_raw_readings as _ingest
from faultline.sources.register import dropped_faults
from faultline.storage import stable_dir, work_dir

log = logging.getLogger(__name__)


def reading_time_range(readings: DataFrame, time_col: str = TIME) -> tuple[int | None, int | None]:
    """Micros of the earliest and latest reading, from one aggregate over the time column."""
    row = readings.agg(F.min(F.unix_micros(time_col)).alias("lo"), F.max(F.unix_micros(time_col)).alias("hi")).first()
    return row["lo"], row["hi"]


def fault_codes(register: DataFrame) -> list[int]:
    """The distinct fault types of a loaded register, ascending."""
    return sorted(r["fault_type"] for r in register.select("fault_type").distinct().collect())


def labelled(readings: DataFrame, register: DataFrame, strategy: str = "auto") -> DataFrame:
    """Label prepared readings against a loaded register (see :func:`faultline.operators.intervals.label_readings`).

    The time range comes from a scan that reads only the time column.
    """
    time_range = reading_time_range(readings)
    return iv.label_readings(readings, register, time_range=time_range, strategy=strategy)


def scan_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The readings table as stored: every row and column unchanged."""
    return tables.stored_readings(spark, data_dir)


def prepare_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings ready for analysis: device serial dropped, ``t_utc`` a UTC timestamp."""
    return tables.readings(spark, data_dir)


def normalize_nanos(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw delivery with nanosecond times truncated to microsecond timestamps (lenient)."""
    return tables.raw_delivery(spark, data_dir, strict=False)


def fault_type_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fault-type dictionary as stored."""
    return tables.fault_types(spark, data_dir)


def reading_time_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Earliest and latest reading time over the whole readings table."""
    return iv.time_bounds(tables.stored_readings(spark, data_dir))


def load_fault_register(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usable register rows bound by position and typed."""
    return tables.register(spark, data_dir)


def fault_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register rows closed into half-open intervals, open bounds from the readings' time range."""
    return iv.fault_intervals(tables.register(spark, data_dir), tables.stored_readings(spark, data_dir))


def fault_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left interval join of readings to the closed fault intervals, one row per match."""
    readings = tables.readings(spark, data_dir)
    bounds = readings.agg(F.min(TIME).alias("lo"), F.max(TIME).alias("hi")).first()
    closed = iv.close_intervals(tables.register(spark, data_dir), F.lit(bounds["lo"]), F.lit(bounds["hi"]))
    if bounds["lo"] is None:
        closed = closed.where(F.lit(False))
    return iv.fault_matches(readings, closed, time_range=reading_time_range(readings))


def label_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every reading with its set of active faults and both targets."""
    return labelled(tables.readings(spark, data_dir), tables.register(spark, data_dir))


def label_raw_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw delivery converted (strict) and labelled against the register."""
    raw = tables.raw_delivery(spark, data_dir, strict=True)
    prepared = raw.select(KEY, TIME, *CHANNELS)
    return labelled(prepared, tables.register(spark, data_dir))


def reading_preview(spark: SparkSession, data_dir: str, n: int = 100) -> DataFrame:
    """The first ``n`` labelled readings ordered by key, time and channels (NULLs first)."""
    lab = label_readings(spark, data_dir)
    order = [F.col(c).asc_nulls_first() for c in [KEY, TIME, *CHANNELS]]
    return lab.orderBy(*order).limit(n)


def reading_class_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled readings counted per binary target and fault combination."""
    return class_distribution(label_readings(spark, data_dir), "target_binary", "target_multiclass")


def ingest_raw_readings(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Convert the raw delivery (strict) and write it once as a prepared table.

    Without ``target`` the table goes to a folder below the session's shared
    checkpoint folder that belongs to this delivery, so a rerun finds it.
    """
    source = tables.table_path(data_dir, tables.RAW_READINGS)
    return _ingest(spark, source, target or stable_dir(spark, "prepared-readings", source), strict=True)


def fault_register_validation(spark: SparkSession, data_dir: str, dropped: str | None = None) -> DataFrame:
    """Register rows counted per defect that drops them or changes how they label readings.

    The rows that the loader drops go to the table ``dropped`` (by default a new
    one below the shared checkpoint folder, whose path is logged).
    """
    register = tables.stored_register(spark, data_dir)
    dropped = dropped or work_dir(spark, "dropped-faults")
    dropped_faults(register).write.parquet(dropped)
    log.info("dropped register rows: %s", dropped)
    return register_validation(register, tables.stored_readings(spark, data_dir))


def fault_type_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per fault type of the dictionary: register rows, affected readings, meter-days and meters."""
    return _fault_type_summary(
        label_readings(spark, data_dir), tables.register(spark, data_dir), tables.fault_types(spark, data_dir)
    )


# -- DuckDB statements of the same results, over the tables registered as views ------------

_CHANNEL_LIST = ", ".join(CHANNELS)

# Usable register rows and their closed intervals in epoch micros: the start as given (open:
# earliest reading), the end at midnight after the end date (open: latest reading plus 1 s).
REGISTER_INTERVALS_CTE = """
bounds AS (SELECT min(epoch_us(t_utc)) AS lo, max(epoch_us(t_utc)) AS hi FROM {readings}),
usable AS (
  SELECT eic, fault_start, fault_end, CAST(trunc(fault_type) AS BIGINT) AS fault_type
  FROM faults WHERE eic IS NOT NULL AND fault_type IS NOT NULL AND NOT isnan(fault_type)
),
iv AS (
  SELECT u.eic,
         coalesce(epoch_us(u.fault_start), b.lo) AS s,
         coalesce((date_diff('day', DATE '1970-01-01', CAST(u.fault_end AS DATE)) + 1) * 86400000000,
                  b.hi + 1000000) AS e,
         u.fault_type
  FROM usable u, bounds b
)"""

# Every reading with its sorted distinct active fault types and both targets (brute-force join).
LABELLED_CTE = (
    REGISTER_INTERVALS_CTE
    + """,
r AS MATERIALIZED (SELECT row_number() OVER () AS rid, eic, t_utc, {channels} FROM {readings}),
m AS (
  SELECT r.rid, list_sort(list(DISTINCT iv.fault_type) FILTER (WHERE iv.fault_type IS NOT NULL)) AS ft
  FROM r LEFT JOIN iv ON r.eic = iv.eic AND iv.s <= epoch_us(r.t_utc) AND epoch_us(r.t_utc) < iv.e
  GROUP BY r.rid
),
labelled AS (
  SELECT r.eic, r.t_utc, {r_channels},
         coalesce(m.ft, []::BIGINT[]) AS fault_types,
         CASE WHEN len(coalesce(m.ft, [])) > 0 THEN 1 ELSE 0 END AS target_binary,
         CASE WHEN len(coalesce(m.ft, [])) = 0 THEN '0' ELSE array_to_string(m.ft, '+') END AS target_multiclass
  FROM r JOIN m USING (rid)
)"""
)

# The raw delivery with nanoseconds floored to microseconds, as a UTC timestamp.
RAW_CONVERTED_CTE = """
raw AS (
  SELECT eic, elektromer,
         timezone('UTC', make_timestamp((t_utc - ((t_utc % 1000) + 1000) % 1000) // 1000)) AS t_utc,
         {channels}
  FROM readings_ns
)""".format(channels=_CHANNEL_LIST)


def labelled_cte(readings: str = "readings") -> str:
    """The ``labelled`` CTE over ``readings`` (a view or an earlier CTE)."""
    return LABELLED_CTE.format(
        readings=readings, channels=_CHANNEL_LIST, r_channels=", ".join(f"r.{c}" for c in CHANNELS)
    )


LABELLED_COLUMNS = f"eic, t_utc, {_CHANNEL_LIST}, fault_types, target_binary, target_multiclass"

SCAN_READINGS_SQL = f"SELECT eic, elektromer, t_utc, {_CHANNEL_LIST} FROM readings"

PREPARE_READINGS_SQL = f"SELECT eic, t_utc, {_CHANNEL_LIST} FROM readings"

NORMALIZE_NANOS_SQL = f"WITH {RAW_CONVERTED_CTE} SELECT eic, elektromer, t_utc, {_CHANNEL_LIST} FROM raw"

FAULT_TYPE_DICTIONARY_SQL = "SELECT CAST(fault_type AS BIGINT) AS fault_type, description FROM fault_types"

READING_TIME_BOUNDS_SQL = "SELECT min(t_utc) AS min_time, max(t_utc) AS max_time FROM readings"

LOAD_FAULT_REGISTER_SQL = """
SELECT eic, fault_start, fault_end, CAST(trunc(fault_type) AS BIGINT) AS fault_type
FROM faults WHERE eic IS NOT NULL AND fault_type IS NOT NULL AND NOT isnan(fault_type)
"""

FAULT_INTERVALS_SQL = (
    "WITH "
    + REGISTER_INTERVALS_CTE.format(readings="readings")
    + """
SELECT eic, timezone('UTC', make_timestamp(s)) AS start_time, timezone('UTC', make_timestamp(e)) AS end_time, fault_type FROM iv
"""
)

FAULT_MATCHES_SQL = (
    "WITH "
    + REGISTER_INTERVALS_CTE.format(readings="readings")
    + f"""
SELECT r.eic, r.t_utc, {", ".join(f"r.{c}" for c in CHANNELS)}, iv.fault_type,
       timezone('UTC', make_timestamp(iv.s)) AS start_time, timezone('UTC', make_timestamp(iv.e)) AS end_time
FROM readings r LEFT JOIN iv ON r.eic = iv.eic AND iv.s <= epoch_us(r.t_utc) AND epoch_us(r.t_utc) < iv.e
"""
)

LABEL_READINGS_SQL = f"WITH {labelled_cte()} SELECT {LABELLED_COLUMNS} FROM labelled"

LABEL_RAW_DELIVERY_SQL = f"WITH {RAW_CONVERTED_CTE}, {labelled_cte('raw')} SELECT {LABELLED_COLUMNS} FROM labelled"

READING_PREVIEW_SQL = f"""
WITH {labelled_cte()}
SELECT {LABELLED_COLUMNS} FROM labelled
ORDER BY {", ".join(f"{c} ASC NULLS FIRST" for c in ["eic", "t_utc", *CHANNELS])}
LIMIT 100
"""

READING_CLASS_DISTRIBUTION_SQL = f"""
WITH {labelled_cte()}
SELECT target_binary, target_multiclass, count(*) AS count FROM labelled
GROUP BY target_binary, target_multiclass ORDER BY target_binary, target_multiclass
"""

FAULT_REGISTER_VALIDATION_SQL = """
WITH typed AS (
  SELECT eic, fault_start, fault_end, fault_type,
         eic IS NOT NULL AND fault_type IS NOT NULL AND NOT isnan(fault_type) AS usable
  FROM faults
),
u AS (
  SELECT eic, fault_start, fault_end, CAST(trunc(fault_type) AS BIGINT) AS fault_type FROM typed WHERE usable
),
known AS (SELECT DISTINCT eic FROM readings WHERE eic IS NOT NULL),
checks AS (
  SELECT 'total' AS "check", count(*) AS rows FROM typed
  UNION ALL SELECT 'missing_eic', count(*) FILTER (WHERE eic IS NULL) FROM typed
  UNION ALL SELECT 'missing_type', count(*) FILTER (WHERE fault_type IS NULL OR isnan(fault_type)) FROM typed
  UNION ALL SELECT 'usable', count(*) FROM u
  UNION ALL SELECT 'open_start', count(*) FILTER (WHERE fault_start IS NULL) FROM u
  UNION ALL SELECT 'open_end', count(*) FILTER (WHERE fault_end IS NULL) FROM u
  UNION ALL SELECT 'inverted', count(*) FILTER (WHERE fault_end < fault_start) FROM u
  UNION ALL SELECT 'unknown_eic', count(*) FROM u WHERE eic NOT IN (SELECT eic FROM known)
  UNION ALL SELECT 'repeated', (SELECT count(*) FROM u) - (SELECT count(*) FROM (SELECT DISTINCT * FROM u))
)
SELECT "check", CAST(rows AS BIGINT) AS rows FROM checks
"""

FAULT_TYPE_SUMMARY_SQL = f"""
WITH {labelled_cte()},
per_day AS (
  SELECT ft AS fault_type, eic, CAST(timezone('UTC', t_utc) AS DATE) AS day, count(*) AS n
  FROM (SELECT unnest(fault_types) AS ft, eic, t_utc FROM labelled) GROUP BY ALL
),
usage AS (
  SELECT fault_type, sum(n) AS readings, count(*) AS meter_days, count(DISTINCT eic) AS meters
  FROM per_day GROUP BY fault_type
),
reg AS (SELECT fault_type, count(*) AS register_rows FROM usable GROUP BY fault_type),
dict AS (SELECT CAST(fault_type AS BIGINT) AS fault_type, description FROM fault_types),
keys AS (SELECT fault_type FROM dict UNION SELECT fault_type FROM reg UNION SELECT fault_type FROM usage)
SELECT k.fault_type, d.description,
       CAST(coalesce(r.register_rows, 0) AS BIGINT) AS register_rows,
       CAST(coalesce(u.readings, 0) AS BIGINT) AS readings,
       CAST(coalesce(u.meter_days, 0) AS BIGINT) AS meter_days,
       CAST(coalesce(u.meters, 0) AS BIGINT) AS meters
FROM keys k LEFT JOIN dict d USING (fault_type) LEFT JOIN reg r USING (fault_type) LEFT JOIN usage u USING (fault_type)
ORDER BY k.fault_type
"""
