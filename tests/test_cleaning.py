"""Quantiles, fences, clipping and imputation, including the NaN policies."""

from __future__ import annotations

import math

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from faultline.operators import cleaning as cl
from faultline.operators.quantiles import EmptyColumnError, approx_quantiles, exact_quantiles

VALUES = [1.0, 2.0, 3.0, 4.0, 5.0, 6.0, 7.0, 100.0, None, float("nan")]


def _frame(spark, values, name="x"):
    return spark.createDataFrame([(v,) for v in values], f"{name} double")


def test_exact_quartiles_and_fences(spark):
    fences = cl.iqr_fences(_frame(spark, VALUES), ["x"], exact=True)
    f = fences[0]
    assert (f.q1, f.q3, f.lower, f.upper) == (2.0, 6.0, -4.0, 12.0)


@pytest.mark.parametrize(
    "nan, expected",
    [
        ("missing", [1, 2, 3, 4, 5, 6, 7, 12, 4, 4]),
        ("keep", [1, 2, 3, 4, 5, 6, 7, 12, 5, 12]),
    ],
)
def test_clip_then_impute(spark, nan, expected):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(VALUES)], "i int, x double")
    out = cl.clean_channels(df, ["x"], exact=True, nan=nan)
    got = [r["x"] for r in out.rows.orderBy("i").collect()]
    assert got == [float(v) for v in expected]


def test_clip_keeps_nulls_and_is_idempotent(spark):
    df = _frame(spark, VALUES)
    fences = cl.iqr_fences(df, ["x"], exact=True)
    once = cl.clip_outliers(df, fences)
    twice = cl.clip_outliers(once, fences)
    a = [r["x"] for r in once.collect()]
    assert a.count(None) == 2
    assert max(v for v in a if v is not None) == 12.0
    assert sorted(map(str, a)) == sorted(map(str, (r["x"] for r in twice.collect())))


def test_empty_column_is_named(spark):
    df = spark.createDataFrame([(1.0, None), (2.0, float("nan"))], "a double, empty double")
    with pytest.raises(EmptyColumnError, match="empty"):
        exact_quantiles(df, ["a", "empty"], [0.5])
    with pytest.raises(EmptyColumnError, match="empty"):
        approx_quantiles(df, ["a", "empty"], [0.5])


def _discrete(values, p):
    vals = sorted(v for v in values if v is not None and not math.isnan(v))
    return vals[min(len(vals), max(1, math.ceil(p * len(vals)))) - 1]


@settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))
@given(
    st.lists(
        st.one_of(st.none(), st.just(float("nan")), st.floats(-1e6, 1e6, allow_nan=False), st.sampled_from([0.0, 1.0, -2.5])),
        min_size=1,
        max_size=60,
    )
)
def test_exact_quantiles_match_brute_force(spark, values):
    if not any(v is not None and not math.isnan(v) for v in values):
        return
    df = _frame(spark, values)
    probs = [0.25, 0.5, 0.75]
    # A tiny bucket count forces several refinement passes.
    got = exact_quantiles(df, ["x"], probs, bins=4)["x"]
    assert got == [_discrete(values, p) for p in probs]


def test_exact_quantiles_on_many_rows(spark):
    df = spark.range(0, 200_000).select((F.col("id") % 977 * 1.5 - (F.col("id") % 13)).alias("x"))
    values = [r["x"] for r in df.collect()]
    got = exact_quantiles(df, ["x"], [0.25, 0.75], bins=64)["x"]
    assert got == [_discrete(values, 0.25), _discrete(values, 0.75)]


def test_approx_quantile_rank_error(spark):
    df = spark.range(0, 50_000).select(((F.col("id") * 7919) % 50_000).cast("double").alias("x"))
    n = 50_000
    q1, q3 = approx_quantiles(df, ["x"], [0.25, 0.75], rel_error=0.01)["x"]
    # Values are a permutation of 0..n-1, so a value's rank is the value plus one.
    assert abs((q1 + 1) - 0.25 * n) <= 0.01 * n
    assert abs((q3 + 1) - 0.75 * n) <= 0.01 * n
