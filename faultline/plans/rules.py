"""Jobs that score fixed threshold rules against the reading labels.

The rules are transparent stand-in classifiers: they make every metric of
the evaluation operators reproducible on the real labelled readings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faultline.operators import evaluation as ev
from faultline.operators.rules import binary_rule_predictions, fires, multiclass_rule_prediction, u1_sag
from faultline.plans.labelling import labelled_cte
from faultline.plans.study import Study


def _sag(spark: SparkSession, data_dir: str) -> DataFrame:
    preds = binary_rule_predictions(Study(spark, data_dir).labelled, ["u1_sag"])
    return preds.select("label", "prediction")


def _sag_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.confusion_matrix(_sag(spark, data_dir), "label")


def rule_confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confusion matrix of the undervoltage rule against the binary reading labels."""
    return _sag_confusion(spark, data_dir)


def rule_per_class_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-class support, predicted count, precision, recall and F1 of the undervoltage rule."""
    per = ev.per_class_metrics(_sag_confusion(spark, data_dir), "label")
    return per.select("label", "support", "predicted", "precision", "recall", "f1").orderBy("label")


def rule_classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy, weighted precision, recall, F1 and MCC of the undervoltage rule."""
    return ev.classification_metrics(_sag_confusion(spark, data_dir), "label")


def rule_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of readings where the undervoltage rule agrees with the binary label."""
    return rule_classification_metrics(spark, data_dir).select("accuracy")


def rule_weighted_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Support-weighted precision, recall and F1 of the undervoltage rule."""
    return rule_classification_metrics(spark, data_dir).select("precision", "recall", "f1")


def rule_matthews_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Matthews correlation of the undervoltage rule against the binary label."""
    return rule_classification_metrics(spark, data_dir).select("mcc")


def rule_metrics_per_meter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Metrics of the undervoltage rule computed separately for every meter (NULL meter included)."""
    lab = Study(spark, data_dir).labelled
    preds = lab.select("eic", F.col("target_binary").cast("double").alias("label"), fires(u1_sag()).alias("prediction"))
    conf = ev.confusion_matrix(preds, "label", group_cols=["eic"])
    return ev.classification_metrics(conf, "label", group_cols=["eic"], with_rows=True)


def rule_multiclass_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Multiclass metrics of the three-rule fault-code classifier against the fault combinations."""
    lab = Study(spark, data_dir).labelled
    preds = lab.select(F.col("target_multiclass").alias("label"), multiclass_rule_prediction().alias("prediction"))
    return ev.classification_metrics(ev.confusion_matrix(preds, "label"), "label")


def _leaderboard(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    preds = binary_rule_predictions(Study(spark, data_dir).labelled)
    conf = ev.confusion_matrix(preds, "label", group_cols=["model"])
    return conf, ev.rank_models(ev.classification_metrics(conf, "label", group_cols=["model"]))


def rule_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three threshold rules ranked by weighted F1, then MCC, then name."""
    return _leaderboard(spark, data_dir)[1]


def best_rule_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confusion matrix of the top-ranked threshold rule."""
    conf, ranked = _leaderboard(spark, data_dir)
    return ev.best_confusion(conf, ranked).select("model", "label", "prediction", "count")


# -- DuckDB statements of the same results, over the tables registered as views ------------

_SAG = "CAST(CASE WHEN u1_norm < 0.95 AND NOT isnan(u1_norm) THEN 1 ELSE 0 END AS DOUBLE)"
_OVER = "CAST(CASE WHEN i2_norm > 1.2 AND NOT isnan(i2_norm) THEN 1 ELSE 0 END AS DOUBLE)"
_UNBALANCE = (
    "CAST(CASE WHEN abs(u1_norm - u2_norm) > 0.1 AND NOT isnan(u1_norm) AND NOT isnan(u2_norm) THEN 1 ELSE 0 END AS DOUBLE)"
)


def per_class_ctes(confusion: str, group_cols: list[str] | None = None) -> str:
    """CTEs ending in ``pm2``: per group and class ``k`` its t, p, tp, precision, recall and F1."""
    gsel = "".join(f"{c}, " for c in group_cols or [])
    return f"""
sides AS (
  SELECT {gsel}label AS k, count AS t, 0 AS p, CASE WHEN label = prediction THEN count ELSE 0 END AS tp FROM {confusion}
  UNION ALL SELECT {gsel}prediction AS k, 0 AS t, count AS p, 0 AS tp FROM {confusion}
),
per AS (
  SELECT {gsel}k, CAST(sum(t) AS DOUBLE) AS t, CAST(sum(p) AS DOUBLE) AS p, CAST(sum(tp) AS DOUBLE) AS tp
  FROM sides GROUP BY {gsel}k
),
pm AS (
  SELECT *, CASE WHEN p = 0 THEN 0.0 ELSE tp / p END AS prec, CASE WHEN t = 0 THEN 0.0 ELSE tp / t END AS rec FROM per
),
pm2 AS (SELECT *, CASE WHEN prec + rec = 0 THEN 0.0 ELSE 2 * prec * rec / (prec + rec) END AS f1 FROM pm)"""


def metrics_ctes(confusion: str, group_cols: list[str] | None = None, with_rows: bool = False) -> str:
    """CTEs ending in ``metrics``: accuracy, weighted precision, recall, F1 and MCC per group."""
    g = group_cols or []
    gsel = "".join(f"{c}, " for c in g)
    gby = f"GROUP BY {', '.join(g)}" if g else ""
    rows = "CAST(s AS BIGINT) AS rows, " if with_rows else ""
    return per_class_ctes(confusion, g) + f""",
tot AS (
  SELECT {gsel}sum(t) AS s, sum(tp) AS c, sum(t * prec) AS wp, sum(t * rec) AS wr, sum(t * f1) AS wf,
         sum(p * t) AS pt, sum(p * p) AS pp, sum(t * t) AS tt
  FROM pm2 {gby}
),
metrics AS (
  SELECT {gsel}{rows}c / s AS accuracy, wp / s AS precision, wr / s AS recall, wf / s AS f1,
         CASE WHEN s * s - pp > 0 AND s * s - tt > 0 THEN (c * s - pt) / sqrt((s * s - pp) * (s * s - tt))
              ELSE 0.0 END AS mcc
  FROM tot WHERE s > 0
)"""


_SAG_CONFUSION_CTE = f"""{labelled_cte()},
preds AS (SELECT CAST(target_binary AS DOUBLE) AS label, {_SAG} AS prediction FROM labelled),
cm AS (SELECT label, prediction, count(*) AS count FROM preds GROUP BY label, prediction)"""

RULE_CONFUSION_MATRIX_SQL = f"WITH {_SAG_CONFUSION_CTE} SELECT label, prediction, count FROM cm"

RULE_PER_CLASS_METRICS_SQL = f"""WITH {_SAG_CONFUSION_CTE}, {per_class_ctes("cm")}
SELECT k AS label, CAST(t AS BIGINT) AS support, CAST(p AS BIGINT) AS predicted, prec AS precision, rec AS recall, f1
FROM pm2 ORDER BY label"""

RULE_CLASSIFICATION_METRICS_SQL = f"""WITH {_SAG_CONFUSION_CTE}, {metrics_ctes("cm")}
SELECT accuracy, precision, recall, f1, mcc FROM metrics"""

RULE_ACCURACY_SQL = f"WITH {_SAG_CONFUSION_CTE}, {metrics_ctes('cm')} SELECT accuracy FROM metrics"

RULE_WEIGHTED_METRICS_SQL = f"WITH {_SAG_CONFUSION_CTE}, {metrics_ctes('cm')} SELECT precision, recall, f1 FROM metrics"

RULE_MATTHEWS_CORRELATION_SQL = f"WITH {_SAG_CONFUSION_CTE}, {metrics_ctes('cm')} SELECT mcc FROM metrics"

RULE_METRICS_PER_METER_SQL = f"""WITH {labelled_cte()},
preds AS (SELECT eic, CAST(target_binary AS DOUBLE) AS label, {_SAG} AS prediction FROM labelled),
cm AS (SELECT eic, label, prediction, count(*) AS count FROM preds GROUP BY eic, label, prediction),
{metrics_ctes("cm", ["eic"], with_rows=True)}
SELECT eic, rows, accuracy, precision, recall, f1, mcc FROM metrics"""

RULE_MULTICLASS_METRICS_SQL = f"""WITH {labelled_cte()},
codes AS (
  SELECT target_multiclass AS label,
         list_filter([CASE WHEN {_SAG} = 1.0 THEN '1' END, CASE WHEN {_OVER} = 1.0 THEN '2' END,
                      CASE WHEN {_UNBALANCE} = 1.0 THEN '10' END], lambda x: x IS NOT NULL) AS fired
  FROM labelled
),
preds AS (SELECT label, CASE WHEN len(fired) = 0 THEN '0' ELSE array_to_string(fired, '+') END AS prediction FROM codes),
cm AS (SELECT label, prediction, count(*) AS count FROM preds GROUP BY label, prediction),
{metrics_ctes("cm")}
SELECT accuracy, precision, recall, f1, mcc FROM metrics"""

_RULES_CONFUSION_CTE = f"""{labelled_cte()},
preds AS (
  SELECT 'u1_sag' AS model, CAST(target_binary AS DOUBLE) AS label, {_SAG} AS prediction FROM labelled
  UNION ALL SELECT 'i2_over', CAST(target_binary AS DOUBLE), {_OVER} FROM labelled
  UNION ALL SELECT 'either', CAST(target_binary AS DOUBLE), greatest({_SAG}, {_OVER}) FROM labelled
),
cm AS (SELECT model, label, prediction, count(*) AS count FROM preds GROUP BY model, label, prediction)"""

RULE_LEADERBOARD_SQL = f"""WITH {_RULES_CONFUSION_CTE}, {metrics_ctes("cm", ["model"])}
SELECT model, accuracy, precision, recall, f1, mcc FROM metrics ORDER BY f1 DESC, mcc DESC, model"""

BEST_RULE_CONFUSION_SQL = f"""WITH {_RULES_CONFUSION_CTE}, {metrics_ctes("cm", ["model"])},
best AS (SELECT model FROM metrics ORDER BY f1 DESC, mcc DESC, model LIMIT 1)
SELECT model, label, prediction, count FROM cm WHERE model IN (SELECT model FROM best)"""
