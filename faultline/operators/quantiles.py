"""Approximate and exact quantiles of many columns, computed together.

* Approximate quantiles use ``percentile_approx``: each task builds a
  bounded sketch and the sketches merge, so the cost is one pass and the
  memory does not grow with the data. The result is an observed value whose
  rank is within ``rel_error * n`` of the exact rank.
* Exact quantiles follow the discrete definition: the smallest value ``v``
  with at least ``p * n`` of the ``n`` non-missing values ``<= v``. They are
  found by distributed histogram refinement: every pass counts the
  candidate values of all open targets in equal-width buckets (a small,
  partially aggregated result), keeps the one bucket that holds the wanted
  rank, and narrows the candidates to that bucket's observed range. Once the
  candidates of all open targets fit a fixed limit they are fetched and
  ranked directly. No pass sorts or gathers the whole column.

Missing values (NULL or NaN) never count. A column with no value fails the
job with an error that names it.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from faultline.functions import is_missing, nan_to_null
from faultline.storage import materialize


class EmptyColumnError(ValueError):
    """A quantile was asked of a column with no non-missing value."""


def approx_quantiles(
    df: DataFrame, cols: list[str], probs: list[float], rel_error: float = 0.01
) -> dict[str, list[float]]:
    """``percentile_approx`` of every column at ``probs``, in one aggregate."""
    accuracy = max(1, int(math.ceil(1.0 / rel_error)))
    clean = df.select(*[nan_to_null(c).alias(c) for c in cols])
    row = clean.agg(*[F.percentile_approx(c, list(probs), accuracy).alias(c) for c in cols]).first()
    out = {}
    for c in cols:
        if row[c] is None:
            raise EmptyColumnError(f"column {c} has no non-missing value")
        out[c] = [float(v) for v in row[c]]
    return out


def exact_quantiles(
    df: DataFrame,
    cols: list[str],
    probs: list[float],
    bins: int = 4096,
    max_rounds: int = 200,
    bracket_accuracy: int = 10_000,
) -> dict[str, list[float]]:
    """Exact discrete quantiles of every column at ``probs`` (see the module notes).

    The first pass also takes approximate quantiles just below and above each
    wanted probability; a second pass counts the values below and inside that
    bracket. When the counts confirm that the bracket holds the wanted rank
    (the sketch's error bound), refinement starts from the bracket instead of
    the whole range; otherwise it starts from the whole range.
    """
    clean = df.select(*[nan_to_null(c).alias(c) for c in cols])
    delta = 2.0 / bracket_accuracy
    edges = sorted({min(1.0, max(0.0, p + d)) for p in probs for d in (-delta, delta)})
    stats = clean.agg(
        *[F.count(c).alias(f"n{i}") for i, c in enumerate(cols)],
        *[F.min(c).alias(f"lo{i}") for i, c in enumerate(cols)],
        *[F.max(c).alias(f"hi{i}") for i, c in enumerate(cols)],
        *[F.percentile_approx(c, edges, bracket_accuracy).alias(f"e{i}") for i, c in enumerate(cols)],
    ).first()

    targets = []
    for i, c in enumerate(cols):
        n = int(stats[f"n{i}"])
        if n == 0:
            raise EmptyColumnError(f"column {c} has no non-missing value")
        lo, hi = float(stats[f"lo{i}"]), float(stats[f"hi{i}"])
        approx = dict(zip(edges, stats[f"e{i}"]))
        for p in probs:
            rank = min(n, max(1, math.ceil(p * n)))
            b_lo = approx[min(1.0, max(0.0, p - delta))] if p - delta > 0 else lo
            b_hi = approx[min(1.0, max(0.0, p + delta))] if p + delta < 1 else hi
            targets.append(
                {"col": c, "rank": rank, "lo": lo, "hi": hi, "below": 0, "count": n,
                 "b_lo": float(b_lo), "b_hi": float(b_hi), "answer": lo if lo == hi else None}
            )

    open_ids = [t for t, s in enumerate(targets) if s["answer"] is None]
    if open_ids:
        counts = clean.agg(
            *[F.count_if(F.col(targets[t]["col"]) < F.lit(targets[t]["b_lo"])).alias(f"b{t}") for t in open_ids],
            *[
                F.count_if(F.col(targets[t]["col"]).between(F.lit(targets[t]["b_lo"]), F.lit(targets[t]["b_hi"]))).alias(f"i{t}")
                for t in open_ids
            ],
        ).first()
        for t in open_ids:
            s = targets[t]
            below, inside = int(counts[f"b{t}"]), int(counts[f"i{t}"])
            if below < s["rank"] <= below + inside:
                s["lo"], s["hi"], s["below"], s["count"] = s["b_lo"], s["b_hi"], below, inside
                if s["lo"] == s["hi"]:
                    s["answer"] = s["lo"]

    for _ in range(max_rounds):
        open_ids = [t for t, s in enumerate(targets) if s["answer"] is None]
        if not open_ids:
            break
        entries = []
        for t in open_ids:
            s = targets[t]
            v = F.col(s["col"])
            inside = (v >= F.lit(s["lo"])) & (v <= F.lit(s["hi"]))
            bucket = F.least(
                F.floor((v - F.lit(s["lo"])) / F.lit(s["hi"] - s["lo"]) * F.lit(bins)).cast("int"), F.lit(bins - 1)
            )
            entries.append(F.when(inside, F.struct(F.lit(t).alias("t"), bucket.alias("b"), v.alias("v"))))
        exploded = clean.select(F.explode(F.array_compact(F.array(*entries))).alias("e")).select("e.*")

        hist = exploded.groupBy("t", "b").agg(F.count(F.lit(1)).alias("n"), F.min("v").alias("lo"), F.max("v").alias("hi"))
        by_target: dict[int, list] = {t: [] for t in open_ids}
        for r in hist.collect():
            by_target[r["t"]].append(r)
        for t in open_ids:
            s = targets[t]
            want = s["rank"] - s["below"]
            cum = 0
            for r in sorted(by_target[t], key=lambda r: r["b"]):
                if cum + r["n"] >= want:
                    s["below"] += cum
                    s["lo"], s["hi"], s["count"] = float(r["lo"]), float(r["hi"]), int(r["n"])
                    if s["lo"] == s["hi"]:
                        s["answer"] = s["lo"]
                    break
                cum += r["n"]
    else:
        raise RuntimeError("exact quantiles did not converge")

    out: dict[str, list[float]] = {c: [] for c in cols}
    for s in targets:
        out[s["col"]].append(float(s["answer"]))
    return out


#: Values of a group that a task may hold at once.
GROUP_VALUES = 200_000
_LARGEST = 1.7976931348623157e308


def grouped_quantiles(
    df: DataFrame, by: list[str], value: str, probs: list[float], most: int = GROUP_VALUES, bins: int = 4096
) -> DataFrame:
    """Exact discrete quantiles of every group: the ``by`` columns, ``n`` and ``quantiles`` (in the order of ``probs``).

    Missing values don't count; a group without any other has no row. NULL keys
    are groups of their own. A group of at most ``most`` values is sorted in
    one task. In a larger one, each wanted rank is first narrowed down by
    histograms over all of the group's rows, as in :func:`exact_quantiles`,
    until so few values are left around it. ``df`` is read twice, and once more
    for each histogram.
    """
    finite = F.greatest(F.least(nan_to_null(value).cast("double"), F.lit(_LARGEST)), F.lit(-_LARGEST))
    rows = df.select(F.struct(*by).alias("g"), F.when(~is_missing(value), finite).alias("v")).where("v is not null")
    large = rows.groupBy("g").agg(F.count("*").alias("n"), F.min("v").alias("lo"), F.max("v").alias("hi")).where(F.col("n") > most)
    large = materialize(large, "large-groups")
    picked = F.array(*(F.get("v", F.ceil(F.size("v") * F.lit(float(p))).cast("int") - 1) for p in probs))
    small = rows.join(large.select("g"), "g", "left_anti").groupBy("g").agg(F.sort_array(F.collect_list("v")).alias("v"))
    out = small.select("g", F.size("v").cast("bigint").alias("n"), picked.alias("quantiles"))
    if not large.isEmpty():
        out = out.unionByName(_large_group_quantiles(rows, large, probs, most, bins))
    infinite = F.transform("quantiles", lambda x: F.when(F.abs(x) == _LARGEST, F.signum(x) * F.lit(float("inf"))).otherwise(x))
    return out.select("g.*", "n", infinite.alias("quantiles"))


def _large_group_quantiles(rows: DataFrame, large: DataFrame, probs: list[float], most: int, bins: int) -> DataFrame:
    """Narrow each rank of each large group to a range with at most ``most`` values, then sort what lies in it."""
    rank = F.explode(F.array(*(F.struct(F.lit(i).alias("i"), F.ceil(F.col("n") * F.lit(float(p))).alias("rank")) for i, p in enumerate(probs))))
    targets = large.select("g", "n", "lo", "hi", F.col("n").alias("left"), rank.alias("t")).select("g", "n", "lo", "hi", "left", "t.*")
    while not targets.where((F.col("left") > most) & (F.col("lo") < F.col("hi"))).isEmpty():
        inside = rows.join(targets, "g").where(F.col("v").between(F.col("lo"), F.col("hi")))
        part = (F.col("v") / 2 - F.col("lo") / 2) / (F.col("hi") / 2 - F.col("lo") / 2)
        bucket = F.when(F.col("lo") == F.col("hi"), 0).otherwise(F.least(F.floor(part * bins), F.lit(bins - 1)))
        counts = inside.groupBy("g", "n", "i", "rank", bucket.alias("b")).agg(
            F.count("*").alias("left"), F.min("v").alias("lo"), F.max("v").alias("hi")
        )
        upto = F.sum("left").over(Window.partitionBy("g", "i").orderBy("b"))  # at most ``bins`` rows
        counts = counts.withColumn("before", upto - F.col("left"))
        held = counts.where((F.col("before") < F.col("rank")) & (F.col("rank") <= F.col("before") + F.col("left")))
        targets = materialize(held.select("g", "n", "lo", "hi", "left", "i", (F.col("rank") - F.col("before")).alias("rank")), "ranks")
    inside = rows.join(targets, "g").where(F.col("v").between(F.col("lo"), F.col("hi")))
    one = F.when(F.col("lo") == F.col("hi"), F.col("lo"))
    few = inside.where("lo < hi").groupBy("g", "i").agg(F.sort_array(F.collect_list("v")).alias("v"))
    found = targets.join(few, ["g", "i"], "left").withColumn("q", F.coalesce(one, F.get("v", (F.col("rank") - 1).cast("int"))))
    ordered = F.transform(F.sort_array(F.collect_list(F.struct("i", "q"))), lambda x: x["q"])
    return found.groupBy("g", "n").agg(ordered.alias("quantiles"))
