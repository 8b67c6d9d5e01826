"""Jobs over the daily roll-up: profiles, class counts, correlations, class index and splits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faultline.operators import features as feat
from faultline.operators.sampling import stratified_sample
from faultline.operators.statistics import class_distribution, row_count
from faultline.plans.study import DAY_KEY, Study
from faultline.plans.cleaning import cleaned_exact_cte
from faultline.plans.labelling import labelled_cte
from faultline.schema import CHANNELS, FEATURE_STATS, daily_feature_names


def daily_fault_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per meter and UTC day, complete or not: reading count, fault-type union and both targets."""
    return Study(spark, data_dir).day_labels


def daily_channel_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per meter and complete UTC day: statistics of the raw channels and day targets."""
    return Study(spark, data_dir).raw_profiles


def daily_class_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complete meter-days per binary target and fault combination."""
    days = Study(spark, data_dir).day_labels.where(F.col("complete"))
    return class_distribution(days, "target_binary", "target_multiclass")


def unscorable_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complete meter-days with at least one undefined feature, naming those features."""
    return feat.unscorable_days(Study(spark, data_dir).raw_profiles)


def daily_feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation of every pair of day features over fully defined complete days."""
    return feat.correlation_pairs(Study(spark, data_dir).raw_profiles, daily_feature_names())


def top_feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 most strongly correlated pairs of day features."""
    features = daily_feature_names()
    return feat.top_correlations(feat.correlation_pairs(Study(spark, data_dir).raw_profiles, features), features)


def train_feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlations of day features on the cleaned training days, strongest first."""
    features = daily_feature_names()
    pairs = feat.correlation_pairs(Study(spark, data_dir).train, features)
    return pairs.orderBy(F.col("abs_correlation").desc_nulls_last(), "attribute_1", "attribute_2")


def daily_fault_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """One feature row per meter and complete UTC day, built on cleaned readings."""
    return Study(spark, data_dir).profiles


def daily_fault_profiles_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily feature rows built on readings cleaned with exact fences and medians."""
    return Study(spark, data_dir, exact=True).profiles


def multiclass_label_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class index of each day fault combination, most frequent first, ties by text."""
    study = Study(spark, data_dir)
    return feat.label_index_table(study.complete_days, study.label_index)


def stratified_day_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complete meter-days split 80/20 into train and test within each binary class."""
    split = Study(spark, data_dir).day_split
    return split.select(*DAY_KEY, "target_binary", "target_multiclass", "is_train")


def multiclass_day_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same split with the multiclass index of each day."""
    split = Study(spark, data_dir).day_split
    return split.select(*DAY_KEY, "target_binary", "target_multiclass", "target_multiclass_index", "is_train")


def split_class_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training and test days per binary class."""
    split = Study(spark, data_dir).day_split
    counts = split.groupBy("is_train", "target_binary").agg(F.count(F.lit(1)).alias("count"))
    return counts.orderBy(F.col("is_train").desc(), "target_binary")


def stratified_reading_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """A 10 % Bernoulli sample of the labelled readings within each binary class."""
    return stratified_sample(Study(spark, data_dir).labelled, "target_binary", 0.10)


def sample_class_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size of the 10 % reading sample per binary class."""
    sample = stratified_sample(Study(spark, data_dir).labelled, "target_binary", 0.10)
    return sample.groupBy("target_binary").agg(F.count(F.lit(1)).alias("count")).orderBy("target_binary")


def stage_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count of each stage, from stored readings to training and test days."""
    study = Study(spark, data_dir)
    split = study.day_split
    parts = [
        row_count(study.stored_readings, "readings"),
        row_count(study.register, "faults_loaded"),
        row_count(study.labelled, "labelled"),
        row_count(study.complete_days, "daily_profiles"),
        row_count(split.where(F.col("is_train")), "train"),
        row_count(split.where(~F.col("is_train")), "test"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# -- DuckDB statements of the same results, over the tables registered as views ------------

_FEATURES = daily_feature_names()
_STATS = [f"{c}_{s}" for c in CHANNELS for s in FEATURE_STATS]


def _clean(c: str) -> str:
    return f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END"


def profiles_cte(source: str) -> str:
    """CTE ``prof``: every (eic, UTC day) group of ``source`` with count, targets and statistics."""
    values = ", ".join(f"{_clean(c)} AS {c}" for c in CHANNELS)
    devs = ", ".join(f"{c} - avg({c}) OVER (PARTITION BY eic, day) AS d_{c}" for c in CHANNELS)
    stats = []
    for c in CHANNELS:
        flat = f"min({c}) = max({c})"
        stats += [
            f"avg({c}) AS {c}_avg",
            f"max({c}) AS {c}_max",
            f"min({c}) AS {c}_min",
            f"CASE WHEN {flat} THEN NULL ELSE avg(pow(d_{c}, 3)) / pow(avg(pow(d_{c}, 2)), 1.5) END AS {c}_skewness",
            f"CASE WHEN {flat} THEN NULL ELSE avg(pow(d_{c}, 4)) / pow(avg(pow(d_{c}, 2)), 2) - 3 END AS {c}_kurtosis",
        ]
    return f"""
dv AS (
  SELECT eic, CAST(timezone('UTC', t_utc) AS DATE) AS day, {values}, fault_types, target_binary FROM {source}
),
dd AS (SELECT *, {devs} FROM dv),
prof0 AS (
  SELECT eic, day, count(*) AS n_samples, CAST(max(target_binary) AS INTEGER) AS target_binary,
         {", ".join(stats)},
         list_sort(list_distinct(flatten(list(fault_types)))) AS daily_fault_types
  FROM dd GROUP BY eic, day
),
prof AS (
  SELECT *, CASE WHEN len(daily_fault_types) = 0 THEN '0' ELSE array_to_string(daily_fault_types, '+') END
            AS target_multiclass
  FROM prof0
)"""


PROFILE_COLUMNS = f"eic, day, n_samples, target_binary, {', '.join(_STATS)}, target_multiclass"

DAILY_FAULT_LABELS_SQL = f"""
WITH {labelled_cte()}, {profiles_cte("labelled")}
SELECT eic, day, n_samples, n_samples >= 144 AS complete, daily_fault_types, target_binary, target_multiclass
FROM prof
"""

DAILY_CHANNEL_PROFILES_SQL = f"""
WITH {labelled_cte()}, {profiles_cte("labelled")}
SELECT {PROFILE_COLUMNS} FROM prof WHERE n_samples >= 144
"""

DAILY_CLASS_DISTRIBUTION_SQL = f"""
WITH {labelled_cte()}, {profiles_cte("labelled")}
SELECT target_binary, target_multiclass, count(*) AS count FROM prof WHERE n_samples >= 144
GROUP BY target_binary, target_multiclass ORDER BY target_binary, target_multiclass
"""

UNSCORABLE_DAYS_SQL = f"""
WITH {labelled_cte()}, {profiles_cte("labelled")}, u AS (
  SELECT eic, day, list_sort(list_filter([{", ".join(
      f"CASE WHEN {f} IS NULL OR isnan(CAST({f} AS DOUBLE)) THEN '{f}' END" for f in _FEATURES)}],
      lambda x: x IS NOT NULL)) AS missing_features
  FROM prof WHERE n_samples >= 144
)
SELECT eic, day, missing_features FROM u WHERE len(missing_features) > 0
"""

DAILY_FAULT_PROFILES_EXACT_SQL = f"""
WITH {labelled_cte()}, {cleaned_exact_cte()}, {profiles_cte("cleaned")}
SELECT {PROFILE_COLUMNS} FROM prof WHERE n_samples >= 144
"""

_CORRELATION_PAIRS = [(a, b) for i, a in enumerate(_FEATURES) for b in _FEATURES[i + 1 :]]

DAILY_FEATURE_CORRELATIONS_SQL = f"""
WITH {labelled_cte()}, {profiles_cte("labelled")},
ok AS (
  SELECT * FROM prof WHERE n_samples >= 144 AND {" AND ".join(
      f"{f} IS NOT NULL AND NOT isnan(CAST({f} AS DOUBLE))" for f in _FEATURES)}
),
wide AS (SELECT count(*) AS n, {", ".join(
    f"corr(CAST({a} AS DOUBLE), CAST({b} AS DOUBLE)) AS c{j}" for j, (a, b) in enumerate(_CORRELATION_PAIRS))} FROM ok),
pairs AS ({" UNION ALL ".join(
    f"SELECT {j} AS j, '{a}' AS attribute_1, '{b}' AS attribute_2, c{j} AS r, n FROM wide"
    for j, (a, b) in enumerate(_CORRELATION_PAIRS))}),
clean AS (
  SELECT j, attribute_1, attribute_2,
         CASE WHEN n < 2 OR r IS NULL OR isnan(r) THEN NULL ELSE greatest(-1.0, least(1.0, r)) END AS correlation
  FROM pairs
)
SELECT attribute_1, attribute_2, correlation, abs(correlation) AS abs_correlation FROM clean
"""

TOP_FEATURE_CORRELATIONS_SQL = (
    DAILY_FEATURE_CORRELATIONS_SQL.replace(
        "SELECT attribute_1, attribute_2, correlation, abs(correlation) AS abs_correlation FROM clean",
        "SELECT attribute_1, attribute_2, correlation, abs(correlation) AS abs_correlation FROM clean "
        "ORDER BY abs(correlation) DESC NULLS LAST, j LIMIT 20",
    )
)

MULTICLASS_LABEL_INDEX_SQL = f"""
WITH {labelled_cte()}, {profiles_cte("labelled")}, c AS (
  SELECT target_multiclass, count(*) AS count FROM prof WHERE n_samples >= 144 GROUP BY target_multiclass
)
SELECT target_multiclass,
       CAST(row_number() OVER (ORDER BY count DESC, target_multiclass) - 1 AS DOUBLE) AS target_multiclass_index,
       count
FROM c
"""

SPLIT_CLASS_DISTRIBUTION_SQL = f"""
WITH {labelled_cte()}, {profiles_cte("labelled")}, n AS (
  SELECT target_binary, count(*) AS n FROM prof WHERE n_samples >= 144 GROUP BY target_binary
), parts AS (
  SELECT true AS is_train, target_binary, CAST(floor(n * 0.8) AS BIGINT) AS count FROM n
  UNION ALL SELECT false, target_binary, n - CAST(floor(n * 0.8) AS BIGINT) FROM n
)
SELECT is_train, target_binary, count FROM parts WHERE count > 0 ORDER BY is_train DESC, target_binary
"""

STAGE_ROW_COUNTS_SQL = f"""
WITH {labelled_cte()}, {profiles_cte("labelled")}, n AS (
  SELECT target_binary, count(*) AS n FROM prof WHERE n_samples >= 144 GROUP BY target_binary
)
SELECT 'readings' AS stage, (SELECT count(*) FROM readings) AS rows
UNION ALL SELECT 'faults_loaded', (SELECT count(*) FROM usable)
UNION ALL SELECT 'labelled', (SELECT count(*) FROM labelled)
UNION ALL SELECT 'daily_profiles', (SELECT count(*) FROM prof WHERE n_samples >= 144)
UNION ALL SELECT 'train', (SELECT coalesce(sum(CAST(floor(n * 0.8) AS BIGINT)), 0) FROM n)
UNION ALL SELECT 'test', (SELECT coalesce(sum(n - CAST(floor(n * 0.8) AS BIGINT)), 0) FROM n)
"""
