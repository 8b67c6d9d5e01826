"""Correcting the register: the listed days are those on which a full comparison of the labels differs."""

from __future__ import annotations

import glob

import pytest
from faultline.plans.cleaning import clean_readings
from faultline.plans.labelling import fault_register_validation, labelled
from faultline.schema import CHANNELS
from faultline.sources import load_fault_register
from faultline.storage import checkpoint_root


def test_dropped_faults_and_fences_are_written(spark, data_root, scratch):
    folder = f"{data_root}/odd"
    counts = {r["check"]: r["rows"] for r in fault_register_validation(spark, folder, f"{scratch}/dropped").collect()}
    dropped = spark.read.parquet(f"{scratch}/dropped")
    assert dropped.count() == counts["total"] - counts["usable"] > 0

    root = checkpoint_root(spark)
    tables_before = set(glob.glob(f"{root}/faultline/fences-*".removeprefix("file:")))
    clean_readings(spark, folder)
    (new,) = set(glob.glob(f"{root}/faultline/fences-*".removeprefix("file:"))) - tables_before
    fences = spark.read.parquet(new)
    assert fences.columns == ["attribute", "q1", "q3", "lower", "upper", "median"]
    assert fences.where("lower <= median and median <= upper").count() == len(CHANNELS)
