"""Jobs that select features, fit the classifiers of the study and compare them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from faultline.operators import evaluation as ev
from faultline.operators.models import top_features
from faultline.plans.study import Study


def binary_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Random-forest importance of every day feature for whether a day is faulty."""
    return Study(spark, data_dir).importance("binary")


def multiclass_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Random-forest importance of every day feature for the day's fault combination."""
    return Study(spark, data_dir).importance("multiclass")


def top_binary_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 day features the binary classifiers use."""
    return top_features(Study(spark, data_dir).importance("binary"))


def top_multiclass_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 day features the multiclass classifiers use."""
    return top_features(Study(spark, data_dir).importance("multiclass"))


def logistic_binary_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Binary logistic regression fitted on the training days, scored on the test days."""
    return Study(spark, data_dir).predictions("binary", "logistic_regression")


def forest_binary_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Binary random forest fitted on the training days, scored on the test days."""
    return Study(spark, data_dir).predictions("binary", "random_forest")


def boosted_binary_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gradient-boosted trees fitted on the training days, scored on the test days."""
    return Study(spark, data_dir).predictions("binary", "gradient_boosted_trees")


def logistic_multiclass_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Multinomial logistic regression of the day's fault combination."""
    return Study(spark, data_dir).predictions("multiclass", "logistic_regression")


def forest_multiclass_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Multiclass random forest of the day's fault combination."""
    return Study(spark, data_dir).predictions("multiclass", "random_forest")


def tree_multiclass_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Multiclass decision tree of the day's fault combination."""
    return Study(spark, data_dir).predictions("multiclass", "decision_tree")


def binary_fault_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three binary classifiers ranked by held-out weighted F1, then MCC."""
    return Study(spark, data_dir).comparison("binary").leaderboard


def multiclass_fault_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three multiclass classifiers ranked by held-out weighted F1, then MCC."""
    return Study(spark, data_dir).comparison("multiclass").leaderboard


def best_binary_model_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confusion matrix of the top-ranked binary classifier on the test days."""
    cmp = Study(spark, data_dir).comparison("binary")
    return ev.best_confusion(cmp.confusion, cmp.leaderboard).select("model", "target_binary", "prediction", "count")


def best_multiclass_model_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confusion matrix of the top-ranked multiclass classifier on the test days."""
    cmp = Study(spark, data_dir).comparison("multiclass")
    return ev.best_confusion(cmp.confusion, cmp.leaderboard).select(
        "model", "target_multiclass_index", "prediction", "count"
    )
