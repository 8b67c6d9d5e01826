"""Interval edges of fault labelling, both join strategies, and the match law."""

from __future__ import annotations

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from faultline.operators.intervals import close_intervals, fault_matches, label_readings
from faultline.sources import load_fault_register, prepare_readings
from tests.helpers import readings, register, ts

REGISTER = [
    ("A", "01-02 12:00", "01-03 08:00", 2),
    ("A", "01-03 00:00", "01-04 00:00", 10),
    ("A", "01-03 00:00", "01-03 00:00", 2),
    ("B", None, "01-01 00:00", 1),
    ("C", "01-05 00:00", None, 3),
    ("D", "01-05 00:00", "01-01 00:00", 1),
    ("Z", None, None, 1),
    (None, "01-01 00:00", "01-09 00:00", 4),
    ("A", "01-01 00:00", "01-09 00:00", None),
]

CASES = [
    ("A", "01-01 00:00", "0"),  # before any fault
    ("A", "01-02 11:50", "0"),  # the start is not rounded down
    ("A", "01-02 12:00", "2"),  # the start is inclusive
    ("A", "01-03 23:50", "2+10"),  # whole end day, repeated type, numeric order
    ("A", "01-04 00:00", "10"),  # next midnight is exclusive for type 2
    ("A", "01-05 00:00", "0"),  # after every fault
    ("B", "01-01 00:00", "1"),  # open start at the earliest reading
    ("B", "01-02 00:00", "0"),  # after the end day
    ("C", "01-06 00:00", "3"),  # open end at the latest reading
    ("C", "01-06 00:00", "3"),  # a repeated reading survives
    ("D", "01-03 00:00", "0"),  # inverted interval
    (None, "01-03 00:00", "0"),  # NULL key
    ("C", None, "0"),  # NULL time
    ("a", "01-03 00:00", "0"),  # keys are case sensitive
]


def _labelled(spark, strategy, time_range=None):
    rd = prepare_readings(readings(spark, [(e, t) for e, t, _ in CASES]))
    reg = load_fault_register(register(spark, REGISTER))
    return label_readings(rd, reg, strategy=strategy, time_range=time_range)


@pytest.mark.parametrize("strategy", ["broadcast", "shuffle", "auto"])
def test_interval_edges(spark, strategy):
    got = sorted(
        (r["eic"] or "", str(r["t_utc"]), r["target_multiclass"], r["target_binary"])
        for r in _labelled(spark, strategy).collect()
    )
    want = sorted((e or "", str(ts(t)), c, int(c != "0")) for e, t, c in CASES)
    assert got == want


def test_fault_types_are_sorted_sets(spark):
    rows = {(r["eic"], str(r["t_utc"])): r["fault_types"] for r in _labelled(spark, "broadcast").collect()}
    assert rows[("A", "2024-01-03 23:50:00")] == [2, 10]


def test_labels_do_not_depend_on_session_time_zone(spark):
    rd = prepare_readings(readings(spark, [(e, t) for e, t, _ in CASES]))
    reg = load_fault_register(register(spark, REGISTER))

    def run(strategy):
        out = label_readings(rd, reg, strategy=strategy).select(F.unix_micros("t_utc").alias("t"), "target_multiclass")
        return sorted((r["t"] if r["t"] is not None else -1, r["target_multiclass"]) for r in out.collect())

    before = run("broadcast")
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Pacific/Auckland")
        after = run("shuffle")
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert before == after


def test_broadcast_plan_does_not_shuffle_readings(spark):
    plan = _labelled(spark, "broadcast")._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan
    shuffled = _labelled(spark, "shuffle")._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" not in shuffled


def test_matches_appear_once_per_interval(spark):
    rd = prepare_readings(readings(spark, [(e, t) for e, t, _ in CASES]))
    reg = load_fault_register(register(spark, REGISTER + [("A", "01-02 12:00", "01-03 08:00", 2)]))
    bounds = rd.agg(F.min("t_utc").alias("lo"), F.max("t_utc").alias("hi")).first()
    closed = close_intervals(reg, F.lit(bounds["lo"]), F.lit(bounds["hi"]))
    m = fault_matches(rd, closed).collect()
    # A 01-02 12:00 matches the repeated row twice; A 01-03 23:50 matches both type-2 rows of
    # 01-02, the zero-length type-2 row of 01-03 (closed to the whole day) and type 10.
    assert len(m) == 18
    a_late = [r for r in m if r["eic"] == "A" and str(r["t_utc"]) == "2024-01-03 23:50:00"]
    assert sorted(r["fault_type"] for r in a_late) == [2, 2, 2, 10]


times = st.integers(min_value=0, max_value=6 * 24 * 6)


@settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
@given(
    faults=st.lists(
        st.tuples(st.sampled_from(["M1", "M2"]), st.one_of(st.none(), times), st.one_of(st.none(), times), st.integers(0, 4)),
        max_size=6,
    ),
    points=st.lists(st.tuples(st.sampled_from(["M1", "M2", None]), st.one_of(st.none(), times)), min_size=1, max_size=12),
)
def test_labels_match_brute_force(spark, faults, points):
    import datetime as dt

    base = dt.datetime(2024, 1, 1)

    def at(slot):
        return None if slot is None else base + dt.timedelta(minutes=10 * slot)

    def day_end(slot):
        d = at(slot).date() + dt.timedelta(days=1)
        return dt.datetime(d.year, d.month, d.day)

    rd = spark.createDataFrame(
        [(e, 1, at(t), *[1.0] * 6) for e, t in points],
        "eic string, elektromer long, t_utc timestamp, u1_norm double, u2_norm double, u3_norm double, "
        "i1_norm double, i2_norm double, i3_norm double",
    )
    reg = spark.createDataFrame(
        [(e, at(s), at(f), float(k), None) for e, s, f, k in faults],
        "eic string, fault_start timestamp_ntz, fault_end timestamp_ntz, fault_type double, note string",
    )
    got = label_readings(prepare_readings(rd), load_fault_register(reg), strategy="shuffle")
    got_rows = sorted((r["eic"] or "", str(r["t_utc"]), tuple(r["fault_types"])) for r in got.collect())

    present = [at(t) for _, t in points if t is not None]
    want = []
    for e, t in points:
        types = set()
        if e is not None and t is not None:
            for fe, s, f, k in faults:
                start = at(s) if s is not None else min(present)
                end = day_end(f) if f is not None else max(present) + dt.timedelta(seconds=1)
                if fe == e and start <= at(t) < end:
                    types.add(k)
        want.append((e or "", str(at(t)), tuple(sorted(types))))
    assert got_rows == sorted(want)


def test_explicit_match_collapse_and_join_agrees(spark, data_root):
    from faultline.operators.intervals import label_by_matches
    from faultline.plans import tables

    odd = f"{data_root}/odd"
    rd, reg = tables.readings(spark, odd), tables.register(spark, odd)
    a = label_readings(rd, reg, strategy="broadcast")
    b = label_by_matches(rd, reg).select(*a.columns)
    assert sorted(map(str, a.collect())) == sorted(map(str, b.collect()))


def test_salted_shuffle_join_agrees(spark, data_root):
    from faultline.plans import tables

    odd = f"{data_root}/odd"
    rd, reg = tables.readings(spark, odd), tables.register(spark, odd)
    a = label_readings(rd, reg, strategy="broadcast")
    b = label_readings(rd, reg, strategy="shuffle", salt=5)
    assert sorted(map(str, a.collect())) == sorted(map(str, b.collect()))


def test_far_off_ends_cost_few_rows(spark):
    from faultline.operators.intervals import bucket_range, pack_intervals, register_micros

    table = [("A", "2024-01-05", "9999-12-31", 1.0), ("A", None, "2024-01-03", 2.0), ("A", "1900-01-01", "2024-02-01", 3.0), ("B", "2024-01-02", "2024-01-02", 4.0)]
    register_rows = spark.createDataFrame(table, "eic string, s string, e string, fault_type double")
    register_rows = register_rows.select("eic", F.expr("cast(s as timestamp_ntz)").alias("fault_start"), F.expr("cast(e as timestamp_ntz)").alias("fault_end"), "fault_type")
    loaded = load_fault_register(register_rows.withColumn("note", F.lit(None).cast("string")))
    spans = register_micros(loaded)
    range_ = bucket_range(spans)
    assert range_.levels == 3
    assert pack_intervals(spans, ["fault_type"], range_).count() < 1000
    times = ["1899-12-31", "1900-01-01", "1950-06-01", "2024-01-03", "2024-01-04", "2024-01-06", "2024-02-02", "9999-12-30"]
    rd = spark.createDataFrame([(e, t) for e in "AB" for t in times], "eic string, t string").select("eic", F.col("t").cast("timestamp").alias("t_utc"))
    for strategy in ("broadcast", "shuffle"):
        got = {(r["eic"], str(r["t_utc"])[:10]): r["fault_types"] for r in label_readings(rd, loaded, strategy=strategy).collect()}
        want = dict(zip(times, [[2], [2, 3], [2, 3], [2, 3], [3], [1, 3], [1], [1]], strict=True))
        assert got == {("A", t): x for t, x in want.items()} | {("B", t): [] for t in times}
