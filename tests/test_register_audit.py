"""The register audit: meters are dealt evenly, and a meter's own targets have no say in its probabilities."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from faultline.operators.sampling import deal_into_groups
from faultline.plans.register_audit import fault_probabilities, register_label_audit
from faultline.schema import daily_feature_names


def test_groups_are_even(spark):
    meters = spark.createDataFrame([(None,), *((f"m{i % 503}",) for i in range(2000))], "eic string")
    dealt = deal_into_groups(meters, "eic", 5).collect()
    assert len({r["eic"] for r in dealt}) == len(dealt) == 504
    assert sorted(Counter(r["group"] for r in dealt).values()) == [100, 101, 101, 101, 101]


def test_findings(spark, data_root):
    rows = register_label_audit(spark, f"{data_root}/sf0.01").collect()
    assert rows and len({(r["eic"], r["day"]) for r in rows}) == len(rows)
    doubts = [abs(r["target_binary"] - r["probability"]) for r in rows]
    assert doubts == sorted(doubts, reverse=True)
    for r in rows:
        wrong = "unconfirmed" if r["target_binary"] else "unregistered"
        assert r["finding"] == (wrong if (r["probability"] > 0.5) != bool(r["target_binary"]) else "agrees")


def test_own_targets_have_no_say(spark):
    names = daily_feature_names()
    day = lambda i, faulty: (f"m{i % 10}", i, faulty, *(float(i % 7 + 9 * (i % 3 == 0) + k) for k in range(len(names))))
    columns = ["eic", "day", "target_binary", *names]
    days = spark.createDataFrame([day(i, int(i % 3 == 0)) for i in range(120)], columns)
    other = days.withColumn("target_binary", F.when(F.col("eic") == "m3", 1 - F.col("target_binary")).otherwise(F.col("target_binary")))
    first, second = ({r["day"]: r["probability"] for r in fault_probabilities(x).where("eic = 'm3'").collect()} for x in (days, other))
    assert len(first) == 12 and first == second
    alone = fault_probabilities(days.where("eic = 'm3'")).collect()
    assert len(alone) == 12 and {r["probability"] for r in alone} == {None}
