"""Jobs that profile the channels before cleaning and clip and impute them."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from faultline.operators import cleaning as cl
from faultline.operators.statistics import describe_channels, missing_counts, shape_statistics
from faultline.plans import tables
from faultline.plans.labelling import labelled, labelled_cte
from faultline.schema import CHANNELS
from faultline.storage import work_dir

log = logging.getLogger(__name__)


def channel_missing_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of NULL-or-NaN values per channel over all readings."""
    return missing_counts(tables.stored_readings(spark, data_dir))


def channel_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, stddev, min, approximate quartiles and max of each channel, before cleaning."""
    return describe_channels(tables.stored_readings(spark, data_dir))


def channel_shape_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Global population skewness and excess kurtosis of each channel, before cleaning."""
    return shape_statistics(tables.stored_readings(spark, data_dir))


def _fences(spark: SparkSession, data_dir: str, exact: bool) -> list[cl.Fence]:
    return cl.iqr_fences(tables.stored_readings(spark, data_dir).select(*CHANNELS), exact=exact)


def channel_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate first and third quartile of each channel (rank error 0.01)."""
    return cl.quartiles_table(spark, _fences(spark, data_dir, exact=False))


def channel_quartiles_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact discrete first and third quartile of each channel."""
    return cl.quartiles_table(spark, _fences(spark, data_dir, exact=True))


def channel_fences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tukey fences per channel from approximate quartiles."""
    return cl.fences_table(spark, _fences(spark, data_dir, exact=False))


def channel_fences_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tukey fences per channel from exact discrete quartiles."""
    return cl.fences_table(spark, _fences(spark, data_dir, exact=True))


def _labelled(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    readings = tables.readings(spark, data_dir)
    return readings, labelled(readings, tables.register(spark, data_dir))


def clip_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled readings with every channel capped at its approximate fences; NaN becomes NULL."""
    readings, lab = _labelled(spark, data_dir)
    return cl.clip_outliers(lab, cl.iqr_fences(readings.select(*CHANNELS)))


def impute_channel_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled readings with missing channel values replaced by the channel's approximate median."""
    readings, lab = _labelled(spark, data_dir)
    return cl.impute_median(lab, cl.channel_medians(readings.select(*CHANNELS)))


def cleaned(spark: SparkSession, data_dir: str, exact: bool = False) -> cl.Cleaned:
    """Labelled readings cleaned with global fences and medians; the fitted values are written to a table."""
    readings, lab = _labelled(spark, data_dir)
    return report_fit(cl.clean_channels(lab, exact=exact, fit_on=readings))


def report_fit(out: cl.Cleaned) -> cl.Cleaned:
    """Write what was fitted to a table: attribute, q1, q3, lower, upper and median of every channel.

    The table is a new one below the shared checkpoint folder; its path is logged.
    """
    spark = out.rows.sparkSession
    medians = spark.createDataFrame(list(out.medians.items()), "attribute string, median double")
    path = work_dir(spark, "fences")
    cl.fences_table(spark, out.fences).join(medians, "attribute").coalesce(1).write.parquet(path)
    log.info("fences and medians: %s", path)
    return out


def clean_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled readings clipped at global approximate fences and imputed with clipped medians."""
    return cleaned(spark, data_dir, exact=False).rows


def clean_readings_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled readings clipped and imputed with exact fences and medians (reproducible)."""
    return cleaned(spark, data_dir, exact=True).rows


# -- DuckDB statements of the same results, over the tables registered as views ------------


def _clean(c: str) -> str:
    """A channel with NaN turned into NULL."""
    return f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END"


def _union_per_channel(template: str) -> str:
    return "\nUNION ALL ".join(template.format(c=c, v=_clean(c)) for c in CHANNELS)


CHANNEL_MISSING_COUNTS_SQL = "SELECT " + ", ".join(
    f"count(*) FILTER (WHERE {c} IS NULL OR isnan({c})) AS {c}" for c in CHANNELS
) + " FROM readings"

# Population central moments per channel, two-pass: deviations from the channel mean.
CHANNEL_SHAPE_STATISTICS_SQL = (
    "WITH v AS (SELECT "
    + ", ".join(f"{_clean(c)} AS {c}" for c in CHANNELS)
    + " FROM readings), d AS (SELECT "
    + ", ".join(f"{c} - avg({c}) OVER () AS {c}, {c} AS x_{c}" for c in CHANNELS)
    + " FROM v) SELECT "
    + ", ".join(
        f"CASE WHEN min(x_{c}) = max(x_{c}) THEN NULL ELSE avg(pow({c}, 3)) / pow(avg(pow({c}, 2)), 1.5) END AS {c}_skewness"
        for c in CHANNELS
    )
    + ", "
    + ", ".join(
        f"CASE WHEN min(x_{c}) = max(x_{c}) THEN NULL ELSE avg(pow({c}, 4)) / pow(avg(pow({c}, 2)), 2) - 3 END AS {c}_kurtosis"
        for c in CHANNELS
    )
    + " FROM d"
)

CHANNEL_QUARTILES_EXACT_SQL = _union_per_channel(
    "SELECT '{c}' AS attribute, quantile_disc({v}, 0.25) AS q1, quantile_disc({v}, 0.75) AS q3 FROM readings"
)

CHANNEL_FENCES_EXACT_SQL = (
    "WITH q AS ("
    + CHANNEL_QUARTILES_EXACT_SQL
    + ") SELECT attribute, q1, q3, q1 - 1.5 * (q3 - q1) AS lower, q3 + 1.5 * (q3 - q1) AS upper FROM q"
)


def cleaned_exact_cte(source: str = "labelled") -> str:
    """CTEs ``fences``, ``clipped``, ``medians`` and ``cleaned`` over ``source`` with exact statistics."""
    fence_cols = ", ".join(
        f"quantile_disc({_clean(c)}, 0.25) AS q1_{c}, quantile_disc({_clean(c)}, 0.75) AS q3_{c}" for c in CHANNELS
    )
    bounds = ", ".join(
        f"q1_{c} - 1.5 * (q3_{c} - q1_{c}) AS lo_{c}, q3_{c} + 1.5 * (q3_{c} - q1_{c}) AS hi_{c}" for c in CHANNELS
    )
    clip = ", ".join(
        f"CASE WHEN {_clean('s.' + c)} < f.lo_{c} THEN f.lo_{c} WHEN {_clean('s.' + c)} > f.hi_{c} THEN f.hi_{c} "
        f"ELSE {_clean('s.' + c)} END AS {c}"
        for c in CHANNELS
    )
    medians = ", ".join(f"quantile_disc({c}, 0.5) AS med_{c}" for c in CHANNELS)
    filled = ", ".join(f"coalesce(k.{c}, m.med_{c}) AS {c}" for c in CHANNELS)
    return f"""
q AS (SELECT {fence_cols} FROM readings),
fences AS (SELECT {bounds} FROM q),
clipped AS (
  SELECT s.eic, s.t_utc, {clip}, s.fault_types, s.target_binary, s.target_multiclass
  FROM {source} s, fences f
),
medians AS (SELECT {medians} FROM clipped),
cleaned AS (
  SELECT k.eic, k.t_utc, {filled}, k.fault_types, k.target_binary, k.target_multiclass
  FROM clipped k, medians m
)"""


CLEAN_READINGS_EXACT_SQL = (
    "WITH " + labelled_cte() + "," + cleaned_exact_cte() + f"""
SELECT eic, t_utc, {", ".join(CHANNELS)}, fault_types, target_binary, target_multiclass FROM cleaned
"""
)
