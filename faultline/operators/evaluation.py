"""Classification metrics as aggregations over a confusion matrix.

For class ``k``: ``t_k`` rows are labelled ``k``, ``p_k`` are predicted
``k`` and ``tp_k`` are both; ``s`` is all rows and ``c = sum(tp_k)``.

* per class: precision ``tp_k/p_k``, recall ``tp_k/t_k``, F1 their
  harmonic mean, each 0 when its denominator is 0;
* accuracy ``c/s``; precision, recall and F1 averaged with weights
  ``t_k/s`` (so weighted recall equals accuracy);
* Matthews correlation
  ``(c*s - sum p_k*t_k) / sqrt((s^2 - sum p_k^2) * (s^2 - sum t_k^2))``,
  0 when either factor is not positive.

Every function takes optional ``group_cols`` (for example the model name
or the meter), so one plan scores many models or meters at once. Counts
are carried as doubles, so the fourth-power products cannot overflow.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faultline.functions import safe_ratio


def confusion_matrix(
    predictions: DataFrame, label_col: str, pred_col: str = "prediction", group_cols: list[str] | None = None
) -> DataFrame:
    """Count of rows per (label, prediction) pair that occurs; absent pairs have no row."""
    group_cols = group_cols or []
    return predictions.groupBy(*group_cols, label_col, pred_col).agg(F.count(F.lit(1)).alias("count"))


def per_class_metrics(
    confusion: DataFrame, label_col: str, pred_col: str = "prediction", group_cols: list[str] | None = None
) -> DataFrame:
    """Support, predicted count, precision, recall and F1 of every class seen as label or prediction.

    Output: ``group_cols..., label, support, predicted, tp, precision, recall, f1``.
    """
    group_cols = group_cols or []
    label_type = dict(confusion.dtypes)[label_col]
    lab = F.col(label_col)
    pred = F.col(pred_col).cast(label_type)
    n = F.col("count").cast("long")
    sides = F.array(
        F.struct(lab.alias("k"), n.alias("t"), F.lit(0).cast("long").alias("p"), F.when(lab == pred, n).otherwise(F.lit(0).cast("long")).alias("tp")),
        F.struct(pred.alias("k"), F.lit(0).cast("long").alias("t"), n.alias("p"), F.lit(0).cast("long").alias("tp")),
    )
    cells = confusion.select(*group_cols, F.explode(sides).alias("_c")).select(*group_cols, "_c.*")
    per = cells.groupBy(*group_cols, "k").agg(
        F.sum("t").alias("support"), F.sum("p").alias("predicted"), F.sum("tp").alias("tp")
    )
    precision = safe_ratio(F.col("tp"), F.col("predicted"))
    recall = safe_ratio(F.col("tp"), F.col("support"))
    per = per.withColumn("precision", precision).withColumn("recall", recall)
    f1 = F.when(F.col("precision") + F.col("recall") == 0, F.lit(0.0)).otherwise(
        2 * F.col("precision") * F.col("recall") / (F.col("precision") + F.col("recall"))
    )
    return per.withColumn("f1", f1).withColumnRenamed("k", "label")


def classification_metrics(
    confusion: DataFrame,
    label_col: str,
    pred_col: str = "prediction",
    group_cols: list[str] | None = None,
    with_rows: bool = False,
) -> DataFrame:
    """Accuracy, weighted precision, recall and F1, and Matthews correlation per group.

    One row per group (one row in total without ``group_cols``); an empty
    confusion matrix gives no row. ``with_rows`` adds the group's row count
    ``rows`` after the group columns.
    """
    group_cols = group_cols or []
    per = per_class_metrics(confusion, label_col, pred_col, group_cols)
    t = F.col("support").cast("double")
    p = F.col("predicted").cast("double")
    agg = per.groupBy(*group_cols).agg(
        F.sum(t).alias("s"),
        F.sum(F.col("tp").cast("double")).alias("c"),
        F.sum(t * F.col("precision")).alias("wp"),
        F.sum(t * F.col("recall")).alias("wr"),
        F.sum(t * F.col("f1")).alias("wf"),
        F.sum(p * t).alias("pt"),
        F.sum(p * p).alias("pp"),
        F.sum(t * t).alias("tt"),
    ).where(F.col("s") > 0)
    s, c = F.col("s"), F.col("c")
    f_pred = s * s - F.col("pp")
    f_true = s * s - F.col("tt")
    mcc = F.when((f_pred > 0) & (f_true > 0), (c * s - F.col("pt")) / F.sqrt(f_pred * f_true)).otherwise(F.lit(0.0))
    rows = [s.cast("long").alias("rows")] if with_rows else []
    return agg.select(
        *group_cols,
        *rows,
        (c / s).alias("accuracy"),
        (F.col("wp") / s).alias("precision"),
        (F.col("wr") / s).alias("recall"),
        (F.col("wf") / s).alias("f1"),
        mcc.alias("mcc"),
    )


def rank_models(metrics: DataFrame, name_col: str = "model") -> DataFrame:
    """Order by F1 descending, then MCC descending, then name."""
    return metrics.orderBy(F.col("f1").desc(), F.col("mcc").desc(), F.col(name_col).asc())


def best_confusion(confusion: DataFrame, ranked: DataFrame, name_col: str = "model") -> DataFrame:
    """The confusion rows of the first model of ``ranked`` (a left-semi join on its name)."""
    best = ranked.limit(1).select(name_col)
    return confusion.join(best, on=name_col, how="left_semi")
