"""Daily roll-up: moments, completeness and day targets."""

from __future__ import annotations

import datetime as dt

import pytest

from faultline.operators.profiles import daily_labels, daily_profiles
from faultline.schema import CHANNELS


def _labelled(spark, groups):
    rows = []
    for eic, values, types in groups:
        for i, v in enumerate(values):
            t = dt.datetime(2024, 1, 1) + dt.timedelta(minutes=10 * i)
            ft = types[i] if types else []
            rows.append((eic, t, v, *[1.0] * 5, ft, int(bool(ft))))
    ddl = "eic string, t_utc timestamp, " + ", ".join(f"{c} double" for c in CHANNELS)
    ddl += ", fault_types array<bigint>, target_binary int"
    return spark.createDataFrame(rows, ddl)


def test_population_moments(spark):
    df = _labelled(spark, [("a", [1.0, 2.0, 3.0, 10.0], None), ("b", [1.0, 2.0], None), ("c", [5.0], None), ("d", [3.0, 3.0, 3.0], None)])
    out = {r["eic"]: r for r in daily_profiles(df, min_samples=1).collect()}
    assert out["a"]["u1_norm_skewness"] == pytest.approx(1.018234, abs=1e-6)
    assert out["a"]["u1_norm_kurtosis"] == pytest.approx(-0.7696, abs=1e-4)
    assert out["b"]["u1_norm_skewness"] == pytest.approx(0.0, abs=1e-12)
    assert out["b"]["u1_norm_kurtosis"] == pytest.approx(-2.0, abs=1e-12)
    for k in ("c", "d"):
        assert out[k]["u1_norm_skewness"] is None and out[k]["u1_norm_kurtosis"] is None
    assert out["d"]["u1_norm_avg"] == 3.0


def test_missing_values_are_left_out(spark):
    df = _labelled(spark, [("a", [1.0, None, float("nan"), 3.0], None)])
    r = daily_profiles(df, min_samples=1).first()
    assert r["n_samples"] == 4
    assert (r["u1_norm_avg"], r["u1_norm_min"], r["u1_norm_max"]) == (2.0, 1.0, 3.0)


def test_day_targets_are_unions(spark):
    df = _labelled(spark, [("a", [1.0, 2.0, 3.0], [[10], [], [2, 10]]), ("b", [1.0, 2.0], [[], []])])
    labels = {r["eic"]: r for r in daily_labels(df, min_samples=3).collect()}
    assert labels["a"]["daily_fault_types"] == [2, 10]
    assert labels["a"]["target_multiclass"] == "2+10"
    assert labels["a"]["target_binary"] == 1 and labels["a"]["complete"]
    assert labels["b"]["target_multiclass"] == "0" and not labels["b"]["complete"]
    kept = [r["eic"] for r in daily_profiles(df, min_samples=3).collect()]
    assert kept == ["a"]
