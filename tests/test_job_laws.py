"""Laws of the jobs whose results are not fixed values, checked on the test tables."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from faultline.operators.intervals import label_readings
from faultline.plans import cleaning, daily, labelling, models, tables
from faultline.schema import CHANNELS
from tests.compare import duck

SCALE = "sf0.01"


@pytest.fixture(scope="module")
def data_dir(data_root):
    return f"{data_root}/{SCALE}"


def _ranks(data_dir, c, v):
    """Number of non-missing values of channel ``c`` below and at most ``v`` (brute force)."""
    below, upto, n = duck(
        data_dir,
        f"SELECT count(*) FILTER (WHERE {c} < {v!r}), count(*) FILTER (WHERE {c} <= {v!r}), count({c}) "
        f"FROM readings WHERE NOT isnan({c})",
    )[0]
    return below, upto, n


def test_approximate_quartiles_are_within_rank_error(spark, data_dir):
    for r in cleaning.channel_quartiles(spark, data_dir).collect():
        for p, v in ((0.25, r["q1"]), (0.75, r["q3"])):
            below, upto, n = _ranks(data_dir, r["attribute"], v)
            assert upto > below  # an observed value
            assert below - 0.01 * n <= p * n <= upto + 0.01 * n
        assert r["q1"] <= r["q3"]


def test_fences_follow_from_quartiles(spark, data_dir):
    for r in cleaning.channel_fences(spark, data_dir).collect():
        iqr = r["q3"] - r["q1"]
        assert r["lower"] == pytest.approx(r["q1"] - 1.5 * iqr, rel=1e-12)
        assert r["upper"] == pytest.approx(r["q3"] + 1.5 * iqr, rel=1e-12)


def test_clean_readings_laws(spark, data_dir):
    cleaned = cleaning.cleaned(spark, data_dir)
    rows = cleaned.rows
    lab = labelling.label_readings(spark, data_dir)
    assert rows.count() == lab.count()
    for f in cleaned.fences:
        c = f.attribute
        bad = rows.where(F.col(c).isNull() | F.isnan(c) | (F.col(c) < f.lower) | (F.col(c) > f.upper)).count()
        assert bad == 0
        # Every value inside the fences is kept as it was (a sub-multiset of the output).
        inside = lab.where((F.col(c) >= f.lower) & (F.col(c) <= f.upper)).select("eic", "t_utc", c)
        assert inside.exceptAll(rows.select("eic", "t_utc", c)).count() == 0


def test_clip_outliers_is_idempotent_and_keeps_rows(spark, data_dir):
    from faultline.operators.cleaning import clip_outliers, iqr_fences

    fences = iqr_fences(tables.readings(spark, data_dir).select(*CHANNELS))
    once = cleaning.clip_outliers(spark, data_dir)
    assert once.count() == tables.readings(spark, data_dir).count()
    twice = clip_outliers(once, fences)
    assert once.select(*CHANNELS).exceptAll(twice.select(*CHANNELS)).count() == 0


def test_impute_fills_every_missing_value_with_one_median(spark, data_dir):
    out = cleaning.impute_channel_medians(spark, data_dir)
    lab = labelling.label_readings(spark, data_dir)
    for c in CHANNELS:
        assert out.where(F.col(c).isNull() | F.isnan(c)).count() == 0
        present = lab.where(F.col(c).isNotNull() & ~F.isnan(c)).select(c)
        filled = out.select(c).exceptAll(present)
        missing = lab.where(F.col(c).isNull() | F.isnan(c)).count()
        assert filled.count() == missing
        assert filled.distinct().count() == (1 if missing else 0)


def test_daily_fault_profiles_share_keys_with_the_exact_version(spark, data_dir):
    cols = ["eic", "day", "n_samples", "target_binary", "target_multiclass"]
    a = daily.daily_fault_profiles(spark, data_dir).select(*cols)
    b = daily.daily_fault_profiles_exact(spark, data_dir).select(*cols)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_splits_are_exact_and_shared(spark, data_dir):
    split = daily.stratified_day_split(spark, data_dir)
    multi = daily.multiclass_day_split(spark, data_dir)
    sizes = {r["target_binary"]: r["n"] for r in split.groupBy("target_binary").agg(F.count("*").alias("n")).collect()}
    train = {r["target_binary"]: r["n"] for r in split.where("is_train").groupBy("target_binary").agg(F.count("*").alias("n")).collect()}
    for k, n in sizes.items():
        assert train.get(k, 0) == math.floor(0.8 * n)
    joined = split.join(multi, ["eic", "day"]).where(split["is_train"] != multi["is_train"])
    assert joined.count() == 0
    assert split.count() == multi.count() == daily.daily_fault_profiles(spark, data_dir).count()


def test_sample_counts_are_within_bound(spark, data_dir):
    sizes = {r["target_binary"]: r["count"] for r in labelling.reading_class_distribution(spark, data_dir).groupBy("target_binary").agg(F.sum("count").alias("count")).collect()}
    for r in daily.sample_class_distribution(spark, data_dir).collect():
        n = sizes[r["target_binary"]]
        assert abs(r["count"] - 0.1 * n) <= 4 * math.sqrt(0.09 * n) + 1


def test_leaderboard_laws_and_best_confusion(spark, data_dir):
    board = models.binary_fault_leaderboard(spark, data_dir).collect()
    assert board == sorted(board, key=lambda r: (-r["f1"], -r["mcc"], r["model"]))
    for r in board:
        assert r["recall"] == pytest.approx(r["accuracy"], abs=1e-12)
        assert all(0.0 <= r[m] <= 1.0 for m in ("accuracy", "precision", "recall", "f1"))
        assert -1.0 <= r["mcc"] <= 1.0
    best = models.best_binary_model_confusion(spark, data_dir).collect()
    assert {r["model"] for r in best} == {board[0]["model"]}
    total = sum(r["count"] for r in best)
    right = sum(r["count"] for r in best if float(r["target_binary"]) == r["prediction"])
    assert right / total == pytest.approx(board[0]["accuracy"], abs=1e-12)


def test_hourly_buckets_and_register_only_range_give_the_same_labels(spark, data_dir):
    rd, reg = tables.readings(spark, data_dir), tables.register(spark, data_dir)
    a = label_readings(rd, reg, strategy="broadcast")
    b = label_readings(rd, reg, bucket_micros=3_600_000_000, strategy="shuffle")
    cols = ["eic", "t_utc", "target_multiclass"]
    assert a.select(*cols).exceptAll(b.select(*cols)).count() == 0
    assert b.select(*cols).exceptAll(a.select(*cols)).count() == 0
