"""Jobs that apply what a study has learned to a later delivery of raw readings.

A :class:`FaultDetector` holds everything that the study fitted: fences and
medians for cleaning, the selected day features and the classifiers. It can be
saved and loaded, so a delivery is scored without fitting anything again, and
each day's score depends on that day's readings alone.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Model, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from faultline.functions import nan_to_null
from faultline.operators.cleaning import Fence, clip_outliers, impute_median
from faultline.operators.evaluation import classification_metrics, confusion_matrix
from faultline.operators.features import all_defined
from faultline.operators.models import FEATURES
from faultline.operators.profiles import DEFAULT_MIN_SAMPLES, daily_profiles, day_features
from faultline.plans import tables
from faultline.plans.labelling import fault_codes, labelled
from faultline.plans.study import Study
from faultline.schema import CHANNELS, KEY
from faultline.storage import materialize

DETECTOR_COLUMNS = "fences array<struct<attribute: string, q1: double, q3: double, lower: double, upper: double>>, "
DETECTOR_COLUMNS += "medians map<string, double>, features array<string>, models array<string>, min_samples int"


@dataclass
class FaultDetector:
    """Fitted fences, medians, day features and binary classifiers, best classifier first."""

    fences: list[Fence]
    medians: dict[str, float]
    features: list[str]
    models: dict[str, Model]
    min_samples: int = DEFAULT_MIN_SAMPLES

    @classmethod
    def learn(cls, study: Study) -> FaultDetector:
        """Fit everything on the study's readings and register."""
        found = study.comparison("binary")
        order = [row["model"] for row in found.leaderboard.collect()]
        models = {name: found.models[name] for name in order}
        return cls(study.cleaned.fences, study.cleaned.medians, study.selected("binary"), models, study.min_samples)

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the detector to a new folder: a small table, and each classifier in MLlib's own format."""
        fences = [(f.attribute, f.q1, f.q3, f.lower, f.upper) for f in self.fences]
        row = (fences, self.medians, self.features, list(self.models), self.min_samples)
        for name, model in self.models.items():
            PipelineModel([model]).save(f"{path}/{name}")
        spark.createDataFrame([row], DETECTOR_COLUMNS).write.parquet(f"{path}/detector")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> FaultDetector:
        """Read what :meth:`save` wrote."""
        row = spark.read.parquet(f"{path}/detector").first()
        models = {name: PipelineModel.load(f"{path}/{name}").stages[0] for name in row["models"]}
        return cls([Fence(*f) for f in row["fences"]], row["medians"], row["features"], models, row["min_samples"])

    def clean(self, readings: DataFrame) -> DataFrame:
        """Clip and fill the channels with the fitted values."""
        return impute_median(clip_outliers(readings, self.fences), self.medians)

    def predict(self, days: DataFrame, name: str) -> DataFrame:
        """Add ``prediction``: 1.0 for faulty, 0.0 for healthy, NULL where a selected feature is undefined."""
        ready = all_defined(self.features)
        rows = VectorAssembler(inputCols=self.features, outputCol=FEATURES, handleInvalid="keep").transform(days)
        scored = self.models[name].transform(rows)
        return scored.select(*days.columns, F.when(ready, F.col("prediction")).cast("double").alias("prediction"))

    def score(self, readings: DataFrame) -> DataFrame:
        """Whether each complete meter-day of unlabelled readings is faulty, by the best classifier."""
        best = next(iter(self.models))
        days = day_features(self.clean(readings), min_samples=self.min_samples)
        return self.predict(days, best).select(KEY, "day", "n_samples", F.lit(best).alias("model"), "prediction")


def score_raw_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each meter-day of the raw delivery is faulty, by the best binary classifier of the study.

    Everything is fitted on the earlier readings. Times with digits below a
    microsecond fail the job.
    """
    return FaultDetector.learn(Study(spark, data_dir)).score(tables.raw_delivery(spark, data_dir))


def binary_models_on_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well each binary classifier does on the delivery, beside its score on the study's own test days."""
    study = Study(spark, data_dir)
    detector = FaultDetector.learn(study)
    readings = labelled(tables.raw_delivery(spark, data_dir), study.register)
    days = daily_profiles(detector.clean(readings), min_samples=detector.min_samples, codes=fault_codes(study.register))
    days = materialize(days, "delivered-days")
    scored = None
    for name in detector.models:
        rows = detector.predict(days, name).select(F.lit(name).alias("model"), "target_binary", "prediction")
        scored = rows if scored is None else scored.unionByName(rows)
    confusion = confusion_matrix(scored.where("prediction is not null"), "target_binary", group_cols=["model"])
    metrics = classification_metrics(confusion, "target_binary", group_cols=["model"])
    counts = scored.groupBy("model").agg(
        F.count("*").alias("days"), F.sum("target_binary").cast("bigint").alias("faulty_days"), F.count("prediction").alias("scored_days")
    )
    tested = study.comparison("binary").leaderboard.select("model", F.col("f1").alias("test_f1"), F.col("mcc").alias("test_mcc"))
    none: Column = F.lit(0).cast("bigint")
    return (
        tested.join(counts, "model", "left")
        .join(metrics, "model", "left")
        .select(
            "model", *(F.coalesce(x, none).alias(x) for x in ("days", "faulty_days", "scored_days")),
            "accuracy", "precision", "recall", "f1", "mcc", "test_f1", "test_mcc",
        )
        .orderBy(F.desc("f1"), F.desc("mcc"), "model")
    )


def delivery_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each channel of the delivery has moved from the earlier readings.

    ``drift`` is the largest distance between the two cumulative distributions.
    Different values are counted first and sorted across partitions; running
    counts start from the totals of the partitions before, so no task sees more
    than its own range of values.
    """
    sources = [tables.stored_readings(spark, data_dir), tables.stored_delivery(spark, data_dir)]
    pairs = F.inline(F.array(*(F.struct(F.lit(c).alias("attribute"), (nan_to_null(c) + 0.0).alias("v")) for c in CHANNELS)))
    rows = [df.select(F.lit(i).alias("side"), pairs) for i, df in enumerate(sources)]
    sides = [F.count_if(F.col("side") == i).alias(f"n{i}") for i in (0, 1)]
    counts = rows[0].unionByName(rows[1]).groupBy("attribute", "v").agg(*sides)
    counts = materialize(counts.repartitionByRange("attribute", "v").withColumn("part", F.spark_partition_id()), "value-counts")

    totals = counts.groupBy("attribute").agg(
        *(F.sum(f"n{i}").alias(f"all{i}") for i in (0, 1)),
        *(F.sum(F.when(F.col("v").isNotNull(), F.col(f"n{i}")).otherwise(0)).alias(f"valid{i}") for i in (0, 1)),
    )
    known = counts.where("v is not null")
    parts = known.groupBy("attribute", "part").agg(*(F.sum(f"n{i}").alias(f"own{i}") for i in (0, 1)))
    earlier = Window.partitionBy("attribute").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = parts.select("attribute", "part", *(F.coalesce(F.sum(f"own{i}").over(earlier), F.lit(0)).alias(f"before{i}") for i in (0, 1)))
    inside = Window.partitionBy("attribute", "part").orderBy("v")
    upto = known.withColumns({f"upto{i}": F.sum(f"n{i}").over(inside) for i in (0, 1)}).join(before, ["attribute", "part"]).join(totals, "attribute")
    place = [F.col(f"upto{i}") + F.col(f"before{i}") for i in (0, 1)]
    share = [F.try_divide(place[i], F.col(f"valid{i}")) for i in (0, 1)]
    half = [F.min(F.when((2 * place[i] >= F.col(f"valid{i}")) & (F.col(f"valid{i}") > 0), F.col("v"))) for i in (0, 1)]
    moved = upto.groupBy("attribute").agg(half[0].alias("readings_median"), half[1].alias("delivery_median"), F.max(F.abs(share[0] - share[1])).alias("drift"))
    every = spark.createDataFrame([(c,) for c in CHANNELS], "attribute string")
    missing = [F.try_divide(F.col(f"all{i}") - F.col(f"valid{i}"), F.col(f"all{i}")).alias(f"{x}_missing") for i, x in enumerate(("readings", "delivery"))]
    return every.join(totals, "attribute", "left").join(moved, "attribute", "left").select(
        "attribute", *missing, "readings_median", "delivery_median", "drift"
    )


DELIVERY_DRIFT_SQL = "\nUNION ALL ".join(
    f"""
SELECT '{c}' AS attribute, (SELECT avg(CASE WHEN {c} IS NULL OR isnan({c}) THEN 1.0 ELSE 0.0 END) FROM readings),
  (SELECT avg(CASE WHEN {c} IS NULL OR isnan({c}) THEN 1.0 ELSE 0.0 END) FROM readings_ns),
  min(v) FILTER (a >= 0.5), min(v) FILTER (b >= 0.5), max(abs(a - b))
FROM (
  SELECT v, sum(sum(1 - side)) OVER (ORDER BY v) / sum(sum(1 - side)) OVER () AS a, sum(sum(side)) OVER (ORDER BY v) / sum(sum(side)) OVER () AS b
  FROM (SELECT {c} + 0.0 AS v, 0 AS side FROM readings UNION ALL SELECT {c} + 0.0, 1 FROM readings_ns)
  WHERE v IS NOT NULL AND NOT isnan(v) GROUP BY v)"""
    for c in CHANNELS
)
