"""The channel history: statistics from summaries against sorted values, and deliveries that come twice."""

from __future__ import annotations

import datetime as dt
import glob
import math
from bisect import bisect_left, bisect_right
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from faultline.operators.history import QUARTILES, add_delivery, channel_history
from faultline.plans import tables
from faultline.plans.history import update_channel_history
from faultline.schema import CHANNELS


def check(got: list, rows: list) -> None:
    values = defaultdict(list)
    for r in rows:
        for c in CHANNELS:
            values[r["eic"], c] += [] if r[c] is None or math.isnan(r[c]) else [r[c]]
    assert sorted(((r["eic"], r["attribute"]) for r in got), key=repr) == sorted(values, key=repr)
    for r in got:
        have = sorted(values[r["eic"], r["attribute"]])
        n = len(have)
        assert r["values"] == n
        if not n:
            assert [r[c] for c in ("avg", "min", "max", *QUARTILES)] == [None] * 6
            continue
        assert r["avg"] == pytest.approx(math.fsum(have) / n)
        assert (r["min"], r["max"]) == (have[0], have[-1])
        for name, rank in QUARTILES.items():
            low, high = bisect_left(have, r[name]) + 1, bisect_right(have, r[name])
            want = math.ceil(rank * n)
            assert low <= high and low - 0.01 * n <= want <= high + 0.01 * n


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_statistics_and_repeated_deliveries(spark, data_root, scratch, scale):
    folder, history = f"{data_root}/{scale}", f"{scratch}/history"
    rows = tables.readings(spark, folder).select("eic", *CHANNELS).collect()
    rows += tables.raw_delivery(spark, folder).select("eic", *CHANNELS).collect()
    first = update_channel_history(spark, folder, history).collect()
    check(first, rows)
    stored = sorted(glob.glob(f"{history}/*/*/*"))
    assert not add_delivery(history, tables.RAW_READINGS, tables.raw_delivery(spark, folder))
    check(update_channel_history(spark, folder, history).collect(), rows)
    assert stored and sorted(glob.glob(f"{history}/*/*/*")) == stored


def test_a_range_of_months(spark, data_root, scratch):
    readings = tables.readings(spark, f"{data_root}/sf0.01")
    add_delivery(scratch, "one", readings)
    month = readings.select(F.date_trunc("month", F.max("t_utc")).cast("date")).first()[0]
    got = channel_history(spark, scratch, first=month, last=month).collect()
    check(got, readings.where(F.trunc("t_utc", "month") == F.lit(month)).select("eic", *CHANNELS).collect())
    assert channel_history(spark, scratch, first=month + dt.timedelta(days=40)).count() == 0


def test_names_are_checked(spark, data_root, scratch):
    with pytest.raises(ValueError, match="name"):
        add_delivery(scratch, "../other", tables.readings(spark, f"{data_root}/odd"))
