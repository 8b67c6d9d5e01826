"""Classification metrics from confusion counts."""

from __future__ import annotations

import pytest
from pyspark.ml.evaluation import MulticlassClassificationEvaluator

from faultline.operators.evaluation import classification_metrics, confusion_matrix, per_class_metrics, rank_models

CELLS = [(0.0, 0.0, 5), (0.0, 1.0, 1), (1.0, 0.0, 2), (1.0, 1.0, 3), (2.0, 1.0, 1)]


def _predictions(spark, cells, model="m"):
    rows = [(model, lab, pred) for lab, pred, n in cells for _ in range(n)]
    return spark.createDataFrame(rows, "model string, label double, prediction double")


def test_weighted_metrics_and_mcc(spark):
    preds = _predictions(spark, CELLS)
    m = classification_metrics(confusion_matrix(preds, "label"), "label").first()
    assert m["accuracy"] == pytest.approx(0.666667, abs=1e-6)
    assert m["precision"] == pytest.approx(0.607143, abs=1e-6)
    assert m["recall"] == pytest.approx(0.666667, abs=1e-6)
    assert m["f1"] == pytest.approx(0.634615, abs=1e-6)
    assert m["mcc"] == pytest.approx(0.382774, abs=1e-6)
    ev = MulticlassClassificationEvaluator(labelCol="label", predictionCol="prediction")
    for ours, theirs in [("accuracy", "accuracy"), ("precision", "weightedPrecision"), ("recall", "weightedRecall"), ("f1", "f1")]:
        assert m[ours] == pytest.approx(ev.setMetricName(theirs).evaluate(preds), abs=1e-12)


def test_never_predicted_class_has_zero_precision(spark):
    per = {r["label"]: r for r in per_class_metrics(confusion_matrix(_predictions(spark, CELLS), "label"), "label").collect()}
    assert per[2.0]["precision"] == 0.0 and per[2.0]["predicted"] == 0 and per[2.0]["support"] == 1


def test_perfect_and_single_class_predictions(spark):
    perfect = _predictions(spark, [(0.0, 0.0, 4), (1.0, 1.0, 3), (2.0, 2.0, 2)])
    m = classification_metrics(confusion_matrix(perfect, "label"), "label").first()
    assert (m["accuracy"], m["precision"], m["recall"], m["f1"], m["mcc"]) == (1.0, 1.0, 1.0, 1.0, 1.0)
    single = _predictions(spark, [(0.0, 0.0, 4), (1.0, 0.0, 3)])
    assert classification_metrics(confusion_matrix(single, "label"), "label").first()["mcc"] == 0.0


def test_grouped_metrics_and_ranking(spark):
    preds = _predictions(spark, CELLS, "b").unionByName(_predictions(spark, [(0.0, 0.0, 2), (1.0, 1.0, 2)], "a"))
    board = rank_models(classification_metrics(confusion_matrix(preds, "label", group_cols=["model"]), "label", group_cols=["model"]))
    assert [r["model"] for r in board.collect()] == ["a", "b"]


def test_empty_input_gives_no_row(spark):
    empty = spark.createDataFrame([], "label double, prediction double")
    assert classification_metrics(confusion_matrix(empty, "label"), "label").count() == 0
