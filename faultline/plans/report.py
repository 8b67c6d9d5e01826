"""The whole fault study in one run, from readings and register to both leaderboards.

Every intermediate report of the study is written as a small Parquet table
into the output folder (one sub-folder per report), and the stacked
leaderboards of the binary and multiclass classifiers are returned.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faultline.operators import cleaning as cl
from faultline.operators import evaluation as ev
from faultline.operators import features as feat
from faultline.operators.models import top_features
from faultline.operators.sampling import stratified_sample
from faultline.operators.statistics import (
    class_distribution,
    describe_channels,
    missing_counts,
    row_count,
    shape_statistics,
)
from faultline.plans.study import Study
from faultline.storage import work_dir

METRICS = ["accuracy", "precision", "recall", "f1", "mcc"]


def fit_both_targets(study: Study) -> None:
    """Fit the binary and the multiclass comparison at the same time.

    Both start from the same split, which is built first; afterwards the two
    model selections are independent Spark jobs run from two driver threads.
    """
    study.split.count()
    # Touch the shared lazy stages once, so the two threads only read them.
    study.train, study.test, study._importances, study._comparisons
    work = inheritable_thread_target(study.spark)(study.comparison)
    with ThreadPoolExecutor(max_workers=2) as pool:
        list(pool.map(work, ["binary", "multiclass"]))


def study_reports(study: Study) -> dict[str, DataFrame]:
    """Every intermediate report of the study, by name (lazy DataFrames)."""
    spark = study.spark
    fit_both_targets(study)
    readings = study.stored_readings
    sample = stratified_sample(study.labelled, "target_binary", 0.10, seed=study.seed)
    split = study.split
    features = study.candidates
    reports = {
        "fault_types": study.fault_types,
        "classes_labelled": class_distribution(study.labelled, "target_binary", "target_multiclass"),
        "classes_sample": class_distribution(sample, "target_binary"),
        "classes_daily": class_distribution(study.profiles, "target_binary", "target_multiclass"),
        "missing_counts": missing_counts(readings),
        "channel_summary": describe_channels(readings),
        "channel_shape": shape_statistics(readings),
        "fences": cl.fences_table(spark, study.cleaned.fences),
        "top_train_correlations": feat.top_correlations(feat.correlation_pairs(study.train, features), features),
        "top_binary_features": top_features(study.importance("binary")),
        "top_multiclass_features": top_features(study.importance("multiclass")),
    }
    for target in ("binary", "multiclass"):
        cmp = study.comparison(target)
        reports[f"best_{target}_confusion"] = ev.best_confusion(cmp.confusion, cmp.leaderboard)
    counts = [
        row_count(readings, "readings"),
        row_count(study.register, "faults_loaded"),
        row_count(study.labelled, "labelled"),
        row_count(study.profiles, "daily_profiles"),
        row_count(split.where(F.col("is_train")), "train"),
        row_count(split.where(~F.col("is_train")), "test"),
    ]
    stages = counts[0]
    for c in counts[1:]:
        stages = stages.unionByName(c)
    reports["stage_row_counts"] = stages
    return reports


def leaderboards(study: Study) -> DataFrame:
    """Both leaderboards stacked: ``target, model`` and the five metrics, each block ranked."""
    blocks = []
    for order, target in enumerate(("binary", "multiclass")):
        board = study.comparison(target).leaderboard
        blocks.append(board.select(F.lit(order).alias("_o"), F.lit(target).alias("target"), "model", *METRICS))
    stacked = blocks[0].unionByName(blocks[1])
    return stacked.orderBy("_o", F.col("f1").desc(), F.col("mcc").desc(), "model").drop("_o")


def fault_study_report(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Run the whole study, write every intermediate report and return both leaderboards."""
    study = Study(spark, data_dir)
    out = output or work_dir(spark, "fault-study")
    for name, df in study_reports(study).items():
        df.coalesce(1).write.mode("errorifexists").parquet(f"{out}/{name}")
    boards = leaderboards(study)
    boards.coalesce(1).write.mode("errorifexists").parquet(f"{out}/leaderboards")
    return spark.read.parquet(f"{out}/leaderboards").orderBy(
        F.when(F.col("target") == "binary", 0).otherwise(1), F.col("f1").desc(), F.col("mcc").desc(), "model"
    )
