"""Days on which the fault register and a classifier that never saw the meter disagree."""

from __future__ import annotations

from functools import reduce

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faultline.operators.models import FEATURES, assemble_features, binary_models, rebalanced
from faultline.operators.sampling import deal_into_groups
from faultline.plans.study import Study
from faultline.schema import KEY, daily_feature_names
from faultline.storage import materialize

GROUPS = 5
TARGET = "target_binary"


def fault_probabilities(profiles: DataFrame, groups: int = GROUPS) -> DataFrame:
    """Add ``probability`` of a faulty day, by a forest fitted on the meters of the other groups only.

    Days with an undefined feature are left out. Where all days of the other
    groups have one target, it is the probability; without such days it is NULL.
    """
    features = daily_feature_names()
    dealt = deal_into_groups(profiles, KEY, groups).withColumnRenamed(KEY, "_meter")
    rows = profiles.join(dealt, F.col(KEY).eqNullSafe(F.col("_meter"))).drop("_meter")
    rows = materialize(assemble_features(rows.withColumn("label", F.col(TARGET).cast("double")), features), "audit")
    counts = {(r["group"], r["label"]) for r in rows.select("group", "label").distinct().collect()}

    def score(group: int) -> DataFrame:
        own = rows.where(F.col("group") == group)
        labels = {label for other, label in counts if other != group}
        if len(labels) < 2:
            return own.withColumn("probability", F.lit(min(labels, default=None)).cast("double"))
        train = rebalanced(rows.where(F.col("group") != group), features).select("label", FEATURES)
        model = binary_models("label")["random_forest"]().fit(train)
        scored = model.setProbabilityCol("chances").transform(own)
        return scored.withColumn("probability", vector_to_array("chances")[1]).select(*rows.columns, "probability")

    return reduce(DataFrame.unionByName, map(score, range(groups))).drop("group", "label", FEATURES)


def register_label_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """All scorable days with what the classifier thinks of their register entries, the greatest doubts first."""
    days = fault_probabilities(Study(spark, data_dir).profiles)
    chance, faulty = F.col("probability"), F.col(TARGET) == 1
    finding = (
        F.when(chance.isNull(), None)
        .when(~faulty & (chance > 0.5), "unregistered")
        .when(faulty & (chance <= 0.5), "unconfirmed")
        .otherwise("agrees")
    )
    found = days.select(KEY, "day", TARGET, "target_multiclass", "probability", finding.alias("finding"))
    return found.orderBy(F.abs(F.col(TARGET) - chance).desc_nulls_last(), KEY, "day")
