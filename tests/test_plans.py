"""Physical plans: no Python in the hot path, pruned scans, pushed filters."""

from __future__ import annotations

import pytest

from faultline.plans import cleaning, daily, labelling, rules


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "job",
    [
        labelling.label_readings,
        labelling.fault_matches,
        daily.daily_channel_profiles,
        cleaning.clean_readings,
        rules.rule_leaderboard,
        rules.rule_metrics_per_meter,
    ],
)
def test_no_python_udf_in_plans(spark, data_root, job):
    plan = _plan(job(spark, f"{data_root}/sf0.001"))
    for marker in ("PythonUDF", "BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert marker not in plan


def test_channel_counts_read_only_channels(spark, data_root):
    plan = _plan(cleaning.channel_missing_counts(spark, f"{data_root}/sf0.001"))
    assert "ReadSchema: struct<u1_norm:double,u2_norm:double,u3_norm:double,i1_norm:double,i2_norm:double,i3_norm:double>" in plan


def test_register_filters_reach_the_scan(spark, data_root):
    plan = _plan(labelling.load_fault_register(spark, f"{data_root}/sf0.001"))
    assert "PushedFilters: [IsNotNull(eic), IsNotNull(fault_type)]" in plan
