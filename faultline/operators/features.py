"""Day features: completeness, Pearson correlations and class indexing."""

from __future__ import annotations

import math

from pyspark.ml.feature import StringIndexer, StringIndexerModel, VectorAssembler
from pyspark.ml.stat import Correlation
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faultline.functions import is_missing
from faultline.schema import daily_feature_names
from faultline.storage import materialize

KEYS_AND_TARGETS = ["eic", "day", "target_binary", "target_multiclass", "target_multiclass_index"]


def numeric_features(df: DataFrame, exclude: list[str] = KEYS_AND_TARGETS) -> list[str]:
    """Integer, bigint and double columns other than keys and targets, in schema order."""
    return [c for c, t in df.dtypes if c not in exclude and t in ("int", "bigint", "double")]


def all_defined(cols: list[str]):
    """True when no column is NULL or NaN."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & ~is_missing(c)
    return cond


def missing_features(cols: list[str]):
    """Names of the columns that are NULL or NaN, ascending as text."""
    names = F.array(*[F.when(is_missing(c), F.lit(c)) for c in cols])
    return F.array_sort(F.array_compact(names))


def unscorable_days(profiles: DataFrame, features: list[str] | None = None) -> DataFrame:
    """Days a classifier skips because at least one feature is undefined, with those features."""
    features = features or daily_feature_names()
    out = profiles.select("eic", "day", missing_features(features).alias("missing_features"))
    return out.where(F.size("missing_features") > 0)


def correlation_pairs(df: DataFrame, features: list[str]) -> DataFrame:
    """Pearson correlation of every feature pair over the rows where all features are defined.

    One row per pair ``attribute_1`` before ``attribute_2`` in ``features``
    order, with ``correlation`` and ``abs_correlation``; both are NULL when a
    feature is constant or fewer than two rows remain. The rows are packed
    into vectors and MLlib computes the whole matrix in one distributed
    pass; only the ``len(features)``-square matrix reaches the driver.
    """
    spark = df.sparkSession
    assembled = materialize(
        VectorAssembler(inputCols=features, outputCol="_v", handleInvalid="skip")
        .transform(df.select(*[F.col(c).cast("double").alias(c) for c in features]))
        .select("_v")
    )
    n = assembled.count()
    k = len(features)
    matrix = Correlation.corr(assembled, "_v", "pearson").head()[0].toArray() if n >= 2 else None
    rows = []
    for i in range(k):
        for j in range(i + 1, k):
            r = None
            if matrix is not None:
                v = float(matrix[i, j])
                r = None if math.isnan(v) else max(-1.0, min(1.0, v))
            rows.append((features[i], features[j], r, None if r is None else abs(r)))
    schema = "attribute_1 string, attribute_2 string, correlation double, abs_correlation double"
    return spark.createDataFrame(rows, schema)


def top_correlations(pairs: DataFrame, features: list[str], k: int = 20) -> DataFrame:
    """The ``k`` pairs with the largest absolute correlation, NULLs last, ties in feature order."""
    pos = F.create_map(*[x for i, f in enumerate(features) for x in (F.lit(f), F.lit(i))])
    ordered = pairs.orderBy(
        F.col("abs_correlation").desc_nulls_last(), pos[F.col("attribute_1")], pos[F.col("attribute_2")]
    )
    return ordered.limit(k)


def fit_label_index(days: DataFrame, label_col: str = "target_multiclass", out: str = "target_multiclass_index") -> StringIndexerModel:
    """Index classes by frequency, most frequent first, ties by label text; unseen labels get the extra index."""
    indexer = StringIndexer(
        inputCol=label_col, outputCol=out, handleInvalid="keep", stringOrderType="frequencyDesc"
    )
    return indexer.fit(days)


def label_index_table(days: DataFrame, model: StringIndexerModel, label_col: str = "target_multiclass") -> DataFrame:
    """``label, index, count`` for every class the indexer knows."""
    spark = days.sparkSession
    mapping = spark.createDataFrame(
        [(lab, float(i)) for i, lab in enumerate(model.labels)], f"{label_col} string, {model.getOutputCol()} double"
    )
    counts = days.groupBy(label_col).agg(F.count(F.lit(1)).alias("count"))
    return mapping.join(counts, label_col, "left").orderBy(model.getOutputCol())
