"""Model invariants on a dense series with a planted fault signal."""

from __future__ import annotations

import bisect
import os

import pytest
from pyspark.sql import functions as F

from faultline.operators.evaluation import classification_metrics
from faultline.operators.models import TASK_ROWS, rebalanced
from faultline.plans import cleaning, models
from faultline.plans.study import Study
from faultline.schema import CHANNELS


@pytest.fixture(scope="module")
def planted(spark, tmp_path_factory):
    """20 meters x 30 days of 10-minute readings; type 1 lowers u1, type 2 raises i2 for whole days."""
    folder = str(tmp_path_factory.mktemp("planted"))
    cell = F.col("id")
    grid = spark.range(20 * 30 * 144).select(
        (cell / (30 * 144)).cast("long").alias("m"),
        (cell / 144 % 30).cast("long").alias("d"),
        (cell % 144).alias("s"),
    ).where(~((F.col("d") == 29) & (F.col("s") == 143)))
    p = (F.col("m") + F.col("d")) % 10
    t1 = p.isin(0, 2).cast("double")
    t2 = p.isin(1, 2).cast("double")

    def noise(i):
        return (F.pmod(F.xxhash64("m", "d", "s", F.lit(i)), F.lit(1000)) / 1000.0) * 0.1 - 0.05

    channels = {c: F.lit(1.0) + noise(i) for i, c in enumerate(CHANNELS)}
    channels["u1_norm"] = channels["u1_norm"] - 0.03 * t1
    channels["i2_norm"] = channels["i2_norm"] + 0.03 * t2
    eic = F.concat(F.lit("P"), F.lpad(F.col("m").cast("string"), 15, "0"))
    start = F.lit("2024-01-01 00:00:00").cast("timestamp")
    t = F.timestamp_seconds(F.unix_timestamp(start) + F.col("d") * 86400 + F.col("s") * 600)
    readings = grid.select(eic.alias("eic"), F.col("m").alias("elektromer"), t.alias("t_utc"), *[v.alias(c) for c, v in channels.items()])
    readings.write.parquet(os.path.join(folder, "readings.parquet"))
    days = grid.select("m", "d").distinct().where(p.isin(0, 1, 2))
    day_start = F.to_timestamp_ntz(F.date_format(F.date_add(F.lit("2024-01-01").cast("date"), F.col("d").cast("int")), "yyyy-MM-dd"))
    faults = days.select(eic.alias("eic"), day_start.alias("fault_start"), day_start.alias("fault_end"), F.explode(
        F.array_compact(F.array(F.when(p.isin(0, 2), F.lit(1.0)), F.when(p.isin(1, 2), F.lit(2.0))))
    ).alias("fault_type"), F.lit(None).cast("string").alias("note"))
    faults.write.parquet(os.path.join(folder, "faults.parquet"))
    return Study(spark, folder)


def test_planted_days(planted):
    assert planted.readings.count() == 86_380
    classes = {r["target_multiclass"]: r["count"] for r in planted.profiles.groupBy("target_multiclass").count().collect()}
    assert classes == {"0": 406, "1": 58, "2": 58, "1+2": 58}
    assert planted.train.count() == 463 and planted.test.count() == 117


@pytest.mark.parametrize("target", ["binary", "multiclass"])
def test_models_find_the_planted_signal(planted, target):
    imp = planted.importance(target).collect()
    assert len(imp) == 31
    assert sum(r["importance"] for r in imp) == pytest.approx(1.0, abs=1e-9)
    top = [r["attribute"] for r in imp[:6]]
    assert {"u1_norm_avg", "i2_norm_avg"} & set(top)
    cmp = planted.comparison(target)
    board = cmp.leaderboard.collect()
    assert len(board) == 3
    for row in board:
        assert row["accuracy"] > 0.70  # the share of the majority class
        assert row["recall"] == pytest.approx(row["accuracy"], abs=1e-12)
    label = planted.label_col(target)
    scored = cmp.predictions.groupBy("model").count().collect()
    totals = {r["model"]: r["sum(count)"] for r in cmp.confusion.groupBy("model").sum("count").collect()}
    for r in scored:
        assert totals[r["model"]] == r["count"]
    again = classification_metrics(cmp.confusion, label, group_cols=["model"]).collect()
    assert {r["model"]: r["f1"] for r in again} == {r["model"]: r["f1"] for r in board}


@pytest.mark.parametrize(
    ("target", "name", "job"),
    [
        ("binary", "logistic_regression", models.logistic_binary_predictions),
        ("binary", "random_forest", models.forest_binary_predictions),
        ("binary", "gradient_boosted_trees", models.boosted_binary_predictions),
        ("multiclass", "logistic_regression", models.logistic_multiclass_predictions),
        ("multiclass", "random_forest", models.forest_multiclass_predictions),
        ("multiclass", "decision_tree", models.tree_multiclass_predictions),
    ],
)
def test_prediction_jobs_agree_with_the_comparison(spark, planted, target, name, job):
    found = job(spark, planted.data_dir)
    ranked = planted.comparison(target).predictions.where(F.col("model") == name).drop("model")
    assert found.columns == ranked.columns
    assert sorted(map(tuple, found.collect())) == sorted(map(tuple, ranked.collect()))


def test_channel_summary_values(spark, planted):
    got = {r["summary"]: r for r in cleaning.channel_summary(spark, planted.data_dir).collect()}
    for c in CHANNELS:
        values = sorted(r[0] for r in planted.stored_readings.select(c).collect())
        mean = sum(values) / len(values)
        assert (got["count"][c], got["min"][c], got["max"][c]) == (len(values), values[0], values[-1])
        assert got["mean"][c] == pytest.approx(mean)
        assert got["stddev"][c] == pytest.approx((sum((x - mean) ** 2 for x in values) / (len(values) - 1)) ** 0.5)
        for share in (25, 50, 75):
            rank = bisect.bisect_left(values, got[f"{share}%"][c])
            assert abs(rank - share / 100 * len(values)) <= 0.01 * len(values) + 1


def test_many_training_rows_are_shared_among_tasks(spark):
    for n, tasks in ((100, 1), (4 * TASK_ROWS, 4)):
        rows = rebalanced(spark.range(n).select(F.col("id").cast("double").alias("x")), ["x"])
        sizes = [r["count"] for r in rows.groupBy(F.spark_partition_id()).count().collect()]
        assert len(sizes) == tasks and sum(sizes) == n
