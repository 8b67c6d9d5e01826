"""Feature importance, classifiers and their evaluation with Spark MLlib.

Training data is assembled once per feature list: rows with a NULL or NaN
feature are skipped (``VectorAssembler(handleInvalid="skip")``), the
assembled set is cut from its lineage, and every model of a comparison
fits on the same rows. Metrics come from :mod:`faultline.operators.evaluation`
on the confusion matrix of the test rows, grouped by model, so one plan
scores all models of a comparison.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark import inheritable_thread_target
from pyspark.ml import Model
from pyspark.ml.classification import (
    DecisionTreeClassifier,
    GBTClassifier,
    LogisticRegression,
    RandomForestClassifier,
)
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from faultline.operators.evaluation import classification_metrics, confusion_matrix, rank_models
from faultline.storage import materialize

SEED = 42
FEATURES = "features"


def assemble_features(df: DataFrame, cols: list[str], out: str = FEATURES) -> DataFrame:
    """Pack ``cols`` into one vector column; rows with a NULL or NaN feature are dropped."""
    cast = df.withColumns({c: F.col(c).cast("double") for c in cols})
    return VectorAssembler(inputCols=cols, outputCol=out, handleInvalid="skip").transform(cast)


def with_numeric_label(df: DataFrame, label_col: str) -> DataFrame:
    """``df`` with a double label. An indexed label stays as it is, because a cast would lose its number of classes."""
    if isinstance(df.schema[label_col].dataType, T.DoubleType):
        return df
    return df.withColumn(label_col, F.col(label_col).cast("double"))


#: Training rows that are worth a task of their own in each of a learner's many passes.
TASK_ROWS = 10_000


def rebalanced(train: DataFrame, cols: list[str]) -> DataFrame:
    """Training rows in partitions of about ``TASK_ROWS``, in an order that the rows alone decide.

    Learners go through all rows once or more in every iteration, so many tiny
    partitions cost more than the fit itself, and few large ones leave most of a
    cluster idle. A forest draws its samples by the order of the rows.
    """
    parts = train.count() // TASK_ROWS
    spread = train.repartition(parts, *cols) if parts > 1 else train.hint("rebalance")
    return spread.sortWithinPartitions(*cols)


def feature_importance(
    train: DataFrame, cols: list[str], label_col: str, num_trees: int = 80, seed: int = SEED
) -> DataFrame:
    """Random-forest importance of every feature: ``attribute, importance``.

    Importances are each feature's share of the forest's impurity reduction;
    ordered by importance descending, then attribute.
    """
    data = rebalanced(with_numeric_label(assemble_features(train, cols), label_col), cols)
    data = materialize(data.select(label_col, FEATURES), "train")
    forest = RandomForestClassifier(labelCol=label_col, featuresCol=FEATURES, numTrees=num_trees, seed=seed)
    model = forest.fit(data)
    imp = model.featureImportances.toArray()
    spark = train.sparkSession
    table = spark.createDataFrame(
        [(c, float(imp[i])) for i, c in enumerate(cols)],
        T.StructType([T.StructField("attribute", T.StringType()), T.StructField("importance", T.DoubleType())]),
    )
    return table.orderBy(F.col("importance").desc(), F.col("attribute").asc())


def top_features(importances: DataFrame, k: int = 20) -> DataFrame:
    """The first ``k`` rows of an importance table: ``rank, attribute, importance``."""
    rows = importances.orderBy(F.col("importance").desc(), F.col("attribute").asc()).limit(k).collect()
    spark = importances.sparkSession
    return spark.createDataFrame(
        [(i + 1, r["attribute"], float(r["importance"])) for i, r in enumerate(rows)],
        "rank int, attribute string, importance double",
    )


def binary_models(label_col: str) -> dict[str, Callable[[], object]]:
    """The three binary classifiers of the study, by name."""
    return {
        "logistic_regression": lambda: LogisticRegression(labelCol=label_col, featuresCol=FEATURES, maxIter=50),
        "random_forest": lambda: RandomForestClassifier(
            labelCol=label_col, featuresCol=FEATURES, numTrees=100, maxDepth=8, seed=SEED
        ),
        "gradient_boosted_trees": lambda: GBTClassifier(
            labelCol=label_col, featuresCol=FEATURES, maxIter=50, maxDepth=5, seed=SEED
        ),
    }


def multiclass_models(label_col: str) -> dict[str, Callable[[], object]]:
    """The three multiclass classifiers of the study, by name."""
    return {
        "logistic_regression": lambda: LogisticRegression(
            labelCol=label_col, featuresCol=FEATURES, maxIter=50, family="multinomial"
        ),
        "random_forest": lambda: RandomForestClassifier(
            labelCol=label_col, featuresCol=FEATURES, numTrees=100, maxDepth=8, seed=SEED
        ),
        "decision_tree": lambda: DecisionTreeClassifier(labelCol=label_col, featuresCol=FEATURES, maxDepth=8, seed=SEED),
    }


@dataclass
class Comparison:
    """Scored test rows of several models, their confusion matrices and ranked metrics, and the fitted models by name."""

    predictions: DataFrame
    confusion: DataFrame
    leaderboard: DataFrame
    models: dict[str, Model]


def predict(
    train: DataFrame,
    test: DataFrame,
    features: list[str],
    label_col: str,
    estimator,
    keep: list[str],
) -> DataFrame:
    """Fit ``estimator`` on the assembled training rows and score the assembled test rows.

    Returns ``keep`` columns plus ``prediction`` (double) for every test row
    whose features are all defined. The rows are prepared exactly as in
    :func:`compare_models`, so a model fitted here equals the one ranked there.
    """
    tr, te = training_sets(train, test, features, label_col)
    scored = estimator.fit(tr).transform(te)
    return scored.select(*keep, F.col("prediction").cast("double").alias("prediction"))


def training_sets(train: DataFrame, test: DataFrame, features: list[str], label_col: str) -> tuple[DataFrame, DataFrame]:
    """Assembled training and test rows, each written once."""
    tr = rebalanced(with_numeric_label(assemble_features(train, features), label_col), features)
    return materialize(tr, "train"), materialize(assemble_features(test, features), "test")


def compare_models(
    train: DataFrame,
    test: DataFrame,
    features: list[str],
    label_col: str,
    models: dict[str, Callable[[], object]],
    keep: list[str],
    parallelism: int | None = None,
) -> Comparison:
    """Fit every model on the same assembled rows, score the test rows and rank the models.

    The assembled training and test sets are materialised once and shared
    by all fits, so each fit iterates over a cut lineage. Up to
    ``parallelism`` fits (default: all) run at the same time from driver
    threads, as MLlib's model-selection tools do; each fit is still a
    distributed Spark job, and iterative learners on small data no longer
    wait for one another's job scheduling.
    """
    tr, te = training_sets(train, test, features, label_col)

    def fit_and_score(item):
        name, make = item
        model = make().fit(tr)
        out = model.transform(te).select(
            F.lit(name).alias("model"), *keep, F.col("prediction").cast("double").alias("prediction")
        )
        return materialize(out, "predictions"), model

    workers = max(1, parallelism or len(models))
    with ThreadPoolExecutor(max_workers=workers) as pool:
        scored, fitted = zip(*pool.map(inheritable_thread_target(tr.sparkSession)(fit_and_score), models.items()))
    predictions = scored[0]
    for s in scored[1:]:
        predictions = predictions.unionByName(s)
    label_out = [c for c in keep if c == label_col][0]
    confusion = confusion_matrix(predictions, label_out, group_cols=["model"])
    metrics = classification_metrics(confusion, label_out, group_cols=["model"])
    return Comparison(predictions, confusion, rank_models(metrics), dict(zip(models, fitted)))
