"""Reports on unused faults, covered days and skipped days, against their laws and planted rows."""

from __future__ import annotations

from pyspark.sql import functions as F

from faultline.operators.intervals import label_readings
from faultline.plans import audits, tables

from helpers import readings, register, ts


def test_unused_faults_change_no_label(spark, data_root):
    folder = f"{data_root}/odd"
    unused = audits.unused_faults(spark, folder)
    assert unused.where("reason is null").isEmpty()
    used = tables.register(spark, folder).exceptAll(
        unused.where("reason not like 'missing%'").select("eic", "fault_start", "fault_end", F.col("fault_type").cast("long"))
    )
    rows = tables.readings(spark, folder)
    assert label_readings(rows, used).exceptAll(label_readings(rows, tables.register(spark, folder))).isEmpty()


def test_reasons_and_suggestions(spark, scratch):
    readings(spark, [("AB", "01-02 10:00"), ("AB", "01-02 10:10"), ("CD", "01-05 00:00")]).write.parquet(f"{scratch}/readings.parquet")
    rows = [(None, None, None, 1), ("AB", None, None, None), (" ab\t", None, None, 2), ("ZZ", None, None, 2)]
    rows += [("CD", "01-07 00:00", "01-08 00:00", 3), ("AB", "01-02 10:05", None, 4)]
    register(spark, rows).write.parquet(f"{scratch}/faults.parquet")
    got = {(r.eic, r.reason, r.suggested_eic) for r in audits.unused_faults(spark, scratch).collect()}
    assert got == {
        (None, "missing_eic", None),
        ("AB", "missing_type", None),
        (" ab\t", "unknown_eic", "AB"),
        ("ZZ", "unknown_eic", None),
        ("CD", "no_reading", None),
    }


def test_coverage_counts_slots_repeats_and_conflicts(spark, scratch):
    rows = [("A", "01-02 00:00", 1.0), ("A", "01-02 00:00", 1.0), ("A", "01-02 00:09", 1.0), ("A", "01-02 00:10", 1.0)]
    rows += [("A", "01-02 00:10", 2.0), ("A", None, 1.0), ("A", None, 2.0)]
    readings(spark, rows).write.parquet(f"{scratch}/readings.parquet")
    got = {r.day: tuple(r)[2:] for r in audits.daily_reading_coverage(spark, scratch).collect()}
    assert got == {ts("01-02 00:00").date(): (5, False, 2, 1, 1), None: (2, False, 0, 0, 0)}


def test_fences_and_scored_days(spark, data_root):
    folder = f"{data_root}/sf0.001"
    fences = audits.meter_fences(spark, folder)
    assert fences.where("not (lower <= q1 and q1 <= q3 and q3 <= upper)").isEmpty()
    assert fences.count() == 6 * tables.readings(spark, folder).select("eic").distinct().count()
    days = audits.model_scored_days(spark, folder)
    assert days.count() == 6 and days.where("n_skipped <> n_test - n_scored or n_fitted > n_train").isEmpty()
    assert audits.detection_rate_per_fault_type(spark, folder).where("detected > days").isEmpty()
