"""Exact stratified splits and Bernoulli samples."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from faultline.operators.sampling import partition_by_flag, seeded_hash, stratified_sample, stratified_split


def _days(spark, n=1000):
    return spark.range(0, n).select(
        F.concat(F.lit("M"), (F.col("id") % 37).cast("string")).alias("eic"),
        F.date_add(F.lit("2024-01-01").cast("date"), (F.col("id") / 37).cast("int")).alias("day"),
        F.when(F.col("id") % 7 == 0, 1).when(F.col("id") == 5, 2).otherwise(0).alias("label"),
    )


def test_split_sizes_are_exact(spark):
    df = _days(spark)
    split = stratified_split(df, "label", ["eic", "day"], bits=3)
    counts = {(r["label"], r["is_train"]): r["n"] for r in split.groupBy("label", "is_train").agg(F.count("*").alias("n")).collect()}
    sizes = {r["label"]: r["n"] for r in df.groupBy("label").agg(F.count("*").alias("n")).collect()}
    for label, n in sizes.items():
        assert counts.get((label, True), 0) == math.floor(0.8 * n)
        assert counts.get((label, True), 0) + counts.get((label, False), 0) == n
    assert counts.get((2, True), 0) == 0  # a class of one day goes to test


def test_split_is_the_whole_class_ranking(spark):
    df = _days(spark)
    split = stratified_split(df, "label", ["eic", "day"], bits=4).collect()
    hashed = df.withColumn("h", seeded_hash(42, "eic", "day")).collect()
    want = set()
    for label in {r["label"] for r in hashed}:
        rows = sorted((r for r in hashed if r["label"] == label), key=lambda r: (r["h"], r["eic"], r["day"]))
        want |= {(r["eic"], r["day"]) for r in rows[: math.floor(0.8 * len(rows))]}
    assert {(r["eic"], r["day"]) for r in split if r["is_train"]} == want


def test_split_does_not_depend_on_partitioning(spark):
    df = _days(spark)
    a = {(r["eic"], r["day"], r["is_train"]) for r in stratified_split(df, "label", ["eic", "day"]).collect()}
    b = {(r["eic"], r["day"], r["is_train"]) for r in stratified_split(df.repartition(13), "label", ["eic", "day"]).collect()}
    assert a == b
    train, test = partition_by_flag(stratified_split(df, "label", ["eic", "day"]))
    assert train.count() + test.count() == df.count()
    assert train.join(test, ["eic", "day"]).count() == 0


def test_sample_is_within_bound_per_class(spark):
    df = spark.range(0, 40_000).select((F.col("id") % 3 == 0).cast("int").alias("label"), "id")
    sample = stratified_sample(df, "label", 0.10)
    sizes = {r["label"]: r["n"] for r in df.groupBy("label").agg(F.count("*").alias("n")).collect()}
    kept = {r["label"]: r["n"] for r in sample.groupBy("label").agg(F.count("*").alias("n")).collect()}
    for label, n in sizes.items():
        assert abs(kept[label] - 0.1 * n) <= 4 * math.sqrt(0.09 * n) + 1
    assert sample.join(df, "id", "left_anti").count() == 0


def test_sample_fractions_per_class(spark):
    df = spark.range(0, 20_000).select((F.col("id") % 2).cast("int").alias("label"))
    kept = {r["label"]: r["n"] for r in stratified_sample(df, "label", {0: 0.5}).groupBy("label").agg(F.count("*").alias("n")).collect()}
    assert 1 not in kept and abs(kept[0] - 5000) <= 4 * math.sqrt(0.25 * 10_000) + 1
