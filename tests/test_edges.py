"""Cases that once gave wrong results: many classes, folder tables, unfinished writes, odd time zones."""

from __future__ import annotations

import os

import pytest
from pyspark.ml.feature import StringIndexer
from pyspark.sql import functions as F

from faultline.functions import instant_from_wall_clock
from faultline.operators.models import compare_models, feature_importance, multiclass_models
from faultline.operators.statistics import shape_statistics
from faultline.plans import labelling, streams
from faultline.plans.study import Study
from faultline.storage import write_once


def test_models_take_more_than_a_hundred_classes(spark):
    days = spark.range(1200).select(
        (F.col("id") % 120).cast("string").alias("kind"), (F.col("id") % 120 + F.rand(1)).alias("x"), F.rand(2).alias("y")
    )
    days = StringIndexer(inputCol="kind", outputCol="label").fit(days).transform(days)
    assert feature_importance(days, ["x", "y"], "label", num_trees=3).first()["attribute"] == "x"
    tree = {"decision_tree": multiclass_models("label")["decision_tree"]}
    assert compare_models(days, days, ["x", "y"], "label", tree, ["label"]).leaderboard.count() == 1


def test_streams_read_a_table_that_is_a_folder(spark, data_root, scratch):
    source = f"{data_root}/sf0.001"
    for name in ("readings", "faults"):
        spark.read.parquet(f"{source}/{name}.parquet").repartition(3).write.parquet(f"{scratch}/{name}.parquet")
    got = streams.stream_missing_counts(spark, scratch).first().asDict()
    assert got == streams.stream_missing_counts(spark, source).first().asDict()
    rows = spark.read.parquet(f"{source}/readings.parquet").count()
    assert streams.stream_label_readings(spark, scratch).count() == rows


def test_a_stream_without_input_is_an_error(spark, scratch):
    with pytest.raises(FileNotFoundError):
        streams.stream_missing_counts(spark, scratch)


def test_an_unfinished_table_is_written_again(spark, scratch):
    target = f"{scratch}/table"
    spark.range(3).write.parquet(target)
    os.remove(f"{target}/_SUCCESS")
    assert write_once(spark.range(10), target)
    assert spark.read.parquet(target).count() == 10
    assert not write_once(spark.range(5), target)
    assert spark.read.parquet(target).count() == 10


def test_repeated_ingest_uses_one_table(spark, data_root):
    first, again = (labelling.ingest_raw_readings(spark, f"{data_root}/sf0.001").inputFiles() for _ in range(2))
    assert sorted(first) == sorted(again)


def test_a_constant_channel_has_no_shape(spark):
    df = spark.range(0, 3000, 1, 3).select(F.lit(0.1).alias("u"))
    assert tuple(shape_statistics(df, ["u"]).first()) == (None, None)


def test_wall_clock_in_a_daylight_saving_gap(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Europe/Bratislava")
    try:
        wall = F.lit("2024-03-31 02:30:00.25").cast("timestamp_ntz")
        assert spark.range(1).select(F.unix_micros(instant_from_wall_clock(wall))).first()[0] == 1711852200250000
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_selected_features_are_the_top_ones(spark, data_root):
    study = Study(spark, f"{data_root}/sf0.001")
    ranked = study.importance("binary").orderBy(F.desc("importance"), "attribute").collect()
    assert study.selected("binary") == [r["attribute"] for r in ranked[:20]]
