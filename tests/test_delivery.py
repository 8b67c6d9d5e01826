"""Scoring a later delivery, and how faults show in the channels."""

from __future__ import annotations

import math
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from faultline.operators.quantiles import grouped_quantiles
from faultline.plans import audits, tables
from faultline.plans.delivery import FaultDetector, binary_models_on_delivery
from faultline.plans.labelling import label_raw_delivery
from faultline.plans.study import Study
from tests.compare import assert_same, duck


@pytest.mark.parametrize("most", [1000, 5])
def test_grouped_quantiles(spark, most):
    rng = random.Random(1)
    rows = [(rng.choice(["a", "b", None]), rng.choice([1.0, 2.0, None, math.nan, math.inf, rng.gauss(0, 1), rng.gauss(0, 1e9)])) for _ in range(600)]
    rows += [("same", 7.0)] * 50 + [("none", None)] + [("infinite", math.inf)] * 9
    values = defaultdict(list)
    for k, v in rows:
        if v is not None and not math.isnan(v):
            values[k].append(v)
    probs = [0.0001, 0.25, 0.5, 0.75, 1.0]
    want = {k: (len(v), [sorted(v)[math.ceil(p * len(v)) - 1] for p in probs]) for k, v in values.items()}
    got = grouped_quantiles(spark.createDataFrame(rows, "k string, v double"), ["k"], "v", probs, most)
    assert {r["k"]: (r["n"], r["quantiles"]) for r in got.collect()} == want


@pytest.mark.parametrize(("scale", "most"), [("sf0.01", 200_000), ("odd", 500)])
def test_fault_channel_shift(spark, data_root, scale, most):
    folder = f"{data_root}/{scale}"
    got = audits.fault_channel_shift(spark, folder, most)
    assert_same([tuple(r) for r in got.collect()], duck(folder, audits.FAULT_CHANNEL_SHIFT_SQL))


def test_detector_scores_a_delivery(spark, data_root, scratch):
    folder = f"{data_root}/sf0.01"
    detector = FaultDetector.learn(Study(spark, folder))
    delivery = tables.raw_delivery(spark, folder)
    scores = {(r["eic"], r["day"]): r for r in detector.score(delivery).collect()}
    complete = delivery.groupBy("eic", F.to_date("t_utc").alias("day")).count().where("count >= 144").collect()
    assert {k: r["n_samples"] for k, r in scores.items()} == {(r["eic"], r["day"]): r["count"] for r in complete}
    assert {r["model"] for r in scores.values()} == {next(iter(detector.models))}
    assert {r["prediction"] for r in scores.values()} <= {0.0, 1.0, None}

    # A day's score depends on that day alone, and a loaded detector gives the same one.
    detector.save(spark, f"{scratch}/detector")
    loaded = FaultDetector.load(spark, f"{scratch}/detector")
    some = [r["day"] for r in complete][0]
    again = loaded.score(delivery.where(F.to_date("t_utc") == F.lit(some))).collect()
    assert again and all(scores[r["eic"], r["day"]] == r for r in again)


def test_models_on_a_delivery(spark, data_root):
    folder = f"{data_root}/sf0.01"
    rows = binary_models_on_delivery(spark, folder).collect()
    days = label_raw_delivery(spark, folder).groupBy("eic", F.to_date("t_utc").alias("day")).agg(F.count("*").alias("n"), F.max("target_binary").alias("y"))
    want = days.where("n >= 144").agg(F.count("*"), F.sum("y")).first()
    assert len(rows) == 3
    for r in rows:
        assert (r["days"], r["faulty_days"]) == tuple(want) and r["scored_days"] <= r["days"]
        assert r["recall"] == pytest.approx(r["accuracy"])
    assert [r["f1"] for r in rows] == sorted((r["f1"] for r in rows), reverse=True)
