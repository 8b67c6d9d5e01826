"""The whole-study report: its leaderboards equal the separate jobs and every report is written."""

from __future__ import annotations

import os

from faultline.plans import models, report


def test_report_stacks_both_leaderboards(spark, data_root, scratch):
    data_dir = f"{data_root}/sf0.001"
    out = os.path.join(scratch, "report")
    got = [tuple(r) for r in report.fault_study_report(spark, data_dir, output=out).collect()]
    want = [("binary", *r) for r in models.binary_fault_leaderboard(spark, data_dir).collect()]
    want += [("multiclass", *r) for r in models.multiclass_fault_leaderboard(spark, data_dir).collect()]
    assert got == [tuple(r) for r in want]
    written = set(os.listdir(out))
    for name in ("classes_labelled", "classes_sample", "classes_daily", "missing_counts", "channel_summary",
                 "channel_shape", "fences", "top_train_correlations", "top_binary_features",
                 "top_multiclass_features", "best_binary_confusion", "best_multiclass_confusion",
                 "stage_row_counts", "fault_types", "leaderboards"):
        assert name in written
