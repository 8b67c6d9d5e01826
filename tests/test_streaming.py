"""Streaming jobs: exactly-once ingest across restarts and agreement with the batch jobs."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from faultline.plans import cleaning, daily, labelling, streams, tables
from faultline.schema import READINGS_SCHEMA
from faultline.streaming import jobs
from faultline.streaming.sinks import append_rows, read_latest, run, upsert_log


def _split_file(src: str, folder: str, parts: int, prefix: str) -> list[str]:
    """Cut a Parquet table into ``parts`` files, rows shuffled so times arrive out of order."""
    table = pq.read_table(src)
    n = table.num_rows
    order = sorted(range(n), key=lambda i: (i * 7919) % n)
    table = table.take(order)
    paths = []
    for k in range(parts):
        path = os.path.join(folder, f"{prefix}-{k:03d}.parquet")
        pq.write_table(table.slice(k * n // parts, (k + 1) * n // parts - k * n // parts), path)
        paths.append(path)
    return paths


def _rows(df):
    return sorted(map(str, (tuple(r) for r in df.collect())))


def test_ingest_resumes_after_a_stop_exactly_once(spark, data_root, scratch):
    src = tables.table_path(f"{data_root}/odd", tables.RAW_READINGS)
    incoming = os.path.join(scratch, "incoming")
    os.makedirs(incoming)
    staged = os.path.join(scratch, "staged")
    os.makedirs(staged)
    files = _split_file(src, staged, 5, "raw")
    for f in files[:3]:
        os.rename(f, os.path.join(incoming, os.path.basename(f)))
    table, checkpoint = os.path.join(scratch, "table"), os.path.join(scratch, "checkpoint")

    first = jobs.raw_delivery_stream(spark, incoming, "raw-*.parquet", max_files=1)
    q = first.writeStream.format("parquet").option("path", table).option("checkpointLocation", checkpoint)
    run(q.trigger(once=True).start())  # stopped after one micro-batch
    partial = spark.read.schema(READINGS_SCHEMA).parquet(table).count()

    for f in files[3:]:
        os.rename(f, os.path.join(incoming, os.path.basename(f)))
    run(append_rows(jobs.raw_delivery_stream(spark, incoming, "raw-*.parquet", max_files=1), table, checkpoint))
    got = spark.read.schema(READINGS_SCHEMA).parquet(table)
    want = labelling.normalize_nanos(spark, f"{data_root}/odd")
    assert 0 < partial < want.count()
    assert _rows(got) == _rows(want)


def test_stream_labels_and_counts_match_batch(spark, data_root, scratch):
    odd = f"{data_root}/odd"
    labelled = streams.stream_label_readings(spark, odd, output=os.path.join(scratch, "label"))
    assert _rows(labelled) == _rows(labelling.label_readings(spark, odd))
    classes = streams.stream_class_distribution(spark, odd, output=os.path.join(scratch, "classes"))
    assert _rows(classes) == _rows(labelling.reading_class_distribution(spark, odd))
    missing = streams.stream_missing_counts(spark, odd, output=os.path.join(scratch, "missing"))
    assert _rows(missing) == _rows(cleaning.channel_missing_counts(spark, odd))


def test_daily_profiles_over_late_batches_match_batch(spark, data_root, scratch):
    odd = f"{data_root}/odd"
    folder = os.path.join(scratch, "arrivals")
    os.makedirs(folder)
    _split_file(tables.table_path(odd, tables.READINGS), folder, 4, "readings")
    stream = jobs.label_stream(jobs.readings_stream(spark, folder, "readings-*.parquet", max_files=1), tables.register(spark, odd))
    log, checkpoint = os.path.join(scratch, "log"), os.path.join(scratch, "cp")
    run(upsert_log(jobs.daily_profile_updates(stream), log, checkpoint))
    assert spark.read.parquet(log).select("_batch").distinct().count() == 4
    got = jobs.complete_profiles(read_latest(spark, log, ["eic", "day"]))
    want = daily.daily_channel_profiles(spark, odd)
    key = ["eic", "day"]
    a = {(r["eic"], r["day"]): r for r in got.collect()}
    b = {(r["eic"], r["day"]): r for r in want.collect()}
    assert a.keys() == b.keys()
    for k in a:
        for c in want.columns:
            x, y = a[k][c], b[k][c]
            if isinstance(x, float) and y is not None:
                assert abs(x - y) <= 1e-9 * max(1.0, abs(y)), (k, c, x, y)
            else:
                assert x == y, (k, c, x, y)
    assert got.where(F.col("n_samples") < 144).count() == 0 and key
