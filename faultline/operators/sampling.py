"""Reproducible stratified splits and Bernoulli samples.

The split puts exactly ``floor(ratio * n)`` rows of every class in train.
Rows are ordered by a seeded 64-bit hash of their key, which does not
depend on how the input is partitioned. Instead of ranking a whole class
in one task, the hash range is cut into ``2**bits`` buckets: a small table
of counts per class and bucket gives each bucket's offset within its
class, and rows are ranked only within their bucket. The rank
``offset + row_number`` equals the rank over the whole class.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_SEED = 42


def seeded_hash(seed: int, *cols: str) -> Column:
    """A 64-bit hash of the key columns mixed with ``seed``."""
    return F.xxhash64(F.lit(seed), *[F.col(c) for c in cols])


def stratified_split(
    df: DataFrame,
    label_col: str,
    key_cols: list[str],
    ratio: float = 0.8,
    seed: int = DEFAULT_SEED,
    bits: int = 12,
    flag: str = "is_train",
) -> DataFrame:
    """Add a Boolean ``flag``: true for exactly ``floor(ratio * n)`` rows of each class.

    ``key_cols`` must identify a row (for example ``eic, day``); ties of the
    hash are broken by the key, so the same input always gives the same
    split. A class of one row goes to test.
    """
    h = seeded_hash(seed, *key_cols)
    keyed = df.withColumn("_h", h).withColumn("_b", F.shiftright(F.col("_h"), 64 - bits))
    counts = keyed.groupBy(label_col, "_b").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(label_col).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(label_col)
    offsets = counts.select(
        F.col(label_col).alias("_label"),
        F.col("_b").alias("_ob"),
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"),
        F.sum("_n").over(whole).alias("_class_n"),
    )
    cond = F.col(label_col).eqNullSafe(F.col("_label")) & (F.col("_b") == F.col("_ob"))
    joined = keyed.join(offsets, cond, "inner")
    in_bucket = Window.partitionBy(label_col, "_b").orderBy("_h", *key_cols)
    rank = F.col("_offset") + F.row_number().over(in_bucket)
    flagged = joined.withColumn(flag, rank <= F.col("_class_n") * F.lit(ratio))
    return flagged.drop("_h", "_b", "_label", "_ob", "_offset", "_class_n")


def partition_by_flag(df: DataFrame, flag: str = "is_train") -> tuple[DataFrame, DataFrame]:
    """Split on a Boolean column and drop it: ``(rows where true, rows where false)``."""
    return df.where(F.col(flag)).drop(flag), df.where(~F.col(flag)).drop(flag)


def stratified_sample(
    df: DataFrame, label_col: str, fraction: float | dict = 0.10, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Keep each row independently with its class's probability (Bernoulli).

    ``fraction`` is one probability for every class or a mapping from class
    value to probability (classes not in the mapping are dropped). The draw
    is ``rand(seed)``, so it needs no pass over the classes beforehand.
    """
    if isinstance(fraction, dict):
        pairs = []
        for k, v in fraction.items():
            pairs += [F.lit(k), F.lit(float(v))]
        p = F.coalesce(F.create_map(*pairs)[F.col(label_col)], F.lit(0.0))
    else:
        p = F.lit(float(fraction))
    return df.where(F.rand(seed) < p)


def deal_into_groups(rows: DataFrame, key: str, groups: int, seed: int = DEFAULT_SEED, bits: int = 12) -> DataFrame:
    """The distinct values of ``key`` (NULL is one) with a random ``group`` from 0; group sizes differ by one at most.

    Values are ranked by hash bucket, as in ``stratified_split``; only the counts of the ``2**bits`` buckets meet in one task.
    """
    keyed = rows.select(key).distinct().withColumn("_h", seeded_hash(seed, key))
    keyed = keyed.withColumn("_b", F.shiftright("_h", 64 - bits))
    before = Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    counts = keyed.groupBy("_b").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select("_b", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    rank = F.col("_offset") + F.row_number().over(Window.partitionBy("_b").orderBy("_h", key))
    return keyed.join(offsets, "_b").select(key, (rank % groups).cast("int").alias("group"))
