"""Checks of the fault register: rows the loader drops and rows that label oddly."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faultline.sources.register import bind_by_position, coerce_fault_columns

CHECKS = ["total", "missing_eic", "missing_type", "usable", "open_start", "open_end", "inverted", "unknown_eic", "repeated"]


def register_validation(register: DataFrame, readings: DataFrame, key: str = "eic") -> DataFrame:
    """Count register rows per defect: one row ``check, rows`` per check.

    ``total`` all rows; ``missing_eic`` NULL key; ``missing_type`` NULL or
    NaN type; ``usable`` rows the loader keeps. Among usable rows:
    ``open_start`` / ``open_end`` NULL bounds; ``inverted`` both bounds set
    and the end before the start; ``unknown_eic`` a key no reading has (case
    and spaces count); ``repeated`` rows beyond the first of each group of
    identical usable rows. A row can fall under several checks.
    """
    typed = coerce_fault_columns(bind_by_position(register))
    missing_type = F.col("fault_type").isNull() | F.isnan("fault_type")
    usable_cond = F.col("eic").isNotNull() & ~missing_type
    flagged = typed.withColumn("_usable", usable_cond)
    base = flagged.agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(F.col("eic").isNull()).alias("missing_eic"),
        F.count_if(missing_type).alias("missing_type"),
        F.count_if("_usable").alias("usable"),
        F.count_if(F.col("_usable") & F.col("fault_start").isNull()).alias("open_start"),
        F.count_if(F.col("_usable") & F.col("fault_end").isNull()).alias("open_end"),
        F.count_if(F.col("_usable") & (F.col("fault_end") < F.col("fault_start"))).alias("inverted"),
    )
    usable = flagged.where("_usable").withColumn("fault_type", F.col("fault_type").cast("long")).drop("_usable")
    known = readings.select(key).where(F.col(key).isNotNull()).distinct()
    unknown = usable.join(known, on=key, how="left_anti").agg(F.count(F.lit(1)))
    distinct_rows = usable.distinct().agg(F.count(F.lit(1)))
    joined = base.withColumns(
        {"unknown_eic": unknown.scalar(), "repeated": F.col("usable") - distinct_rows.scalar()}
    )
    rows = F.array(*[F.struct(F.lit(c).alias("check"), F.col(c).cast("long").alias("rows")) for c in CHECKS])
    return joined.select(F.inline(rows))
