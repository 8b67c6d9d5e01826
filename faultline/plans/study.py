"""The fault study as one object: each stage is built once, on demand, and reused.

A :class:`Study` reads one folder of tables and exposes every stage of the
analysis: labelled readings, cleaned readings, daily profiles, the
train/test split, the class index, selected features and fitted model
comparisons. Stages that many later steps reuse (daily profiles, the
split) are cut from their lineage once; the large per-reading stages stay
lazy plans, so their scans get column pruning and filter pushdown in every
job that uses them.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faultline.operators import cleaning as cl
from faultline.operators import features as feat
from faultline.operators import models as ml
from faultline.operators.profiles import DEFAULT_MIN_SAMPLES, daily_labels, daily_profiles
from faultline.operators.sampling import DEFAULT_SEED, stratified_split
from faultline.plans import tables
from faultline.plans.cleaning import report_fit
from faultline.plans.labelling import fault_codes, labelled
from faultline.storage import materialize

DAY_KEY = ["eic", "day"]
N_SELECTED = 20


class Study:
    """All stages of the fault study over the tables in ``data_dir``."""

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        min_samples: int = DEFAULT_MIN_SAMPLES,
        exact: bool = False,
        seed: int = DEFAULT_SEED,
        strategy: str = "auto",
    ):
        self.spark = spark
        self.data_dir = data_dir
        self.min_samples = min_samples
        self.exact = exact
        self.seed = seed
        self.strategy = strategy

    # -- inputs -----------------------------------------------------------------
    @cached_property
    def stored_readings(self) -> DataFrame:
        return tables.stored_readings(self.spark, self.data_dir)

    @cached_property
    def readings(self) -> DataFrame:
        return tables.readings(self.spark, self.data_dir)

    @cached_property
    def register(self) -> DataFrame:
        return tables.register(self.spark, self.data_dir)

    @cached_property
    def fault_types(self) -> DataFrame:
        return tables.fault_types(self.spark, self.data_dir)

    @cached_property
    def fault_codes(self) -> list[int]:
        """The fault types of the register, ascending: a short list, as they come from a dictionary."""
        return fault_codes(self.register)

    # -- readings ---------------------------------------------------------------
    @cached_property
    def labelled(self) -> DataFrame:
        return labelled(self.readings, self.register, strategy=self.strategy)

    @cached_property
    def cleaned(self) -> cl.Cleaned:
        return report_fit(cl.clean_channels(self.labelled, exact=self.exact, fit_on=self.readings))

    # -- days -------------------------------------------------------------------
    @cached_property
    def day_labels(self) -> DataFrame:
        return daily_labels(self.labelled, min_samples=self.min_samples, codes=self.fault_codes)

    @cached_property
    def raw_profiles(self) -> DataFrame:
        """Daily profiles of the labelled readings before cleaning."""
        return daily_profiles(self.labelled, min_samples=self.min_samples, codes=self.fault_codes)

    @cached_property
    def profiles(self) -> DataFrame:
        """Daily profiles of the cleaned readings, cut from their lineage."""
        return materialize(daily_profiles(self.cleaned.rows, min_samples=self.min_samples, codes=self.fault_codes))

    @cached_property
    def complete_days(self) -> DataFrame:
        """Complete days with their targets: from the profiles if these are there already, else from the labels alone."""
        targets = [*DAY_KEY, "target_binary", "target_multiclass"]
        if "profiles" in self.__dict__:
            return self.profiles.select(targets)
        return materialize(self.day_labels.where("complete").select(targets), "days")

    @cached_property
    def label_index(self):
        return feat.fit_label_index(self.complete_days)

    @cached_property
    def day_split(self) -> DataFrame:
        """Complete days with class index and ``is_train`` (stratified on the binary target)."""
        indexed = self.label_index.transform(self.complete_days)
        return materialize(stratified_split(indexed, "target_binary", DAY_KEY, seed=self.seed), "split")

    @cached_property
    def split(self) -> DataFrame:
        """The days of ``day_split`` with the features of their cleaned readings."""
        features = self.profiles.drop("target_binary", "target_multiclass")  # first, so that the readings are labelled once
        renamed = features.withColumnsRenamed({c: f"_{c}" for c in DAY_KEY})
        same_day = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in DAY_KEY]
        return materialize(self.day_split.join(renamed, same_day).drop(*(f"_{c}" for c in DAY_KEY)))

    @cached_property
    def train(self) -> DataFrame:
        return self.split.where(F.col("is_train")).drop("is_train")

    @cached_property
    def test(self) -> DataFrame:
        return self.split.where(~F.col("is_train")).drop("is_train")

    @property
    def candidates(self) -> list[str]:
        """Every numeric day column that is neither key nor target."""
        return feat.numeric_features(self.profiles)

    # -- features and models ----------------------------------------------------
    def importance(self, target: str) -> DataFrame:
        """Random-forest importance of all candidate features for ``target`` (binary or multiclass)."""
        if target not in self._importances:
            imp = ml.feature_importance(self.train, self.candidates, self.label_col(target), seed=self.seed)
            self._importances[target] = materialize(imp)
        return self._importances[target]

    @cached_property
    def _importances(self) -> dict[str, DataFrame]:
        return {}

    def selected(self, target: str) -> list[str]:
        rows = ml.top_features(self.importance(target), N_SELECTED).collect()
        return [r["attribute"] for r in sorted(rows, key=lambda r: r["rank"])]

    def label_col(self, target: str) -> str:
        return "target_binary" if target == "binary" else "target_multiclass_index"

    def estimators(self, target: str):
        label = self.label_col(target)
        return ml.binary_models(label) if target == "binary" else ml.multiclass_models(label)

    def predictions(self, target: str, model: str) -> DataFrame:
        label = self.label_col(target)
        estimator = self.estimators(target)[model]()
        return ml.predict(self.train, self.test, self.selected(target), label, estimator, ["eic", "day", label])

    def comparison(self, target: str) -> ml.Comparison:
        """All models of ``target`` fitted on the training days and scored on the test days."""
        if target not in self._comparisons:
            label = self.label_col(target)
            self._comparisons[target] = ml.compare_models(
                self.train, self.test, self.selected(target), label, self.estimators(target), ["eic", "day", label]
            )
        return self._comparisons[target]

    @cached_property
    def _comparisons(self) -> dict[str, ml.Comparison]:
        return {}
