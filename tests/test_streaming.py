"""Streams give the batch result, across several micro-batches and a restart."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from dockyard.operators import ledger, reports
from dockyard.operators.movements import normalize_movements
from dockyard.sources.tables import read_table
from dockyard.streaming import jobs
from tests.conftest import sf_dir
from tests.oracle import assert_same_rows, spark_rows

NOW = dt.datetime(2026, 7, 1)
BASE = "odd"


def _land(df, order_col, folder, parts, pick):
    lo, hi = df.agg(F.min(order_col), F.max(order_col)).first()
    width = (hi - lo) // parts + 1
    for i in pick:
        df.filter((F.col(order_col) >= lo + i * width) & (F.col(order_col) < lo + (i + 1) * width)) \
            .coalesce(1).write.mode("append").parquet(folder)


def _scratch():
    root = tempfile.mkdtemp(prefix="dockyard-stream-")
    return [os.path.join(root, n) for n in ("landing", "sink", "checkpoint")]


@pytest.mark.parametrize("full_every", [50, 2])
def test_scan_allocation_stream_equals_batch_after_restart(spark, monkeypatch, full_every):
    monkeypatch.setattr(jobs, "FULL_BALANCES_EVERY", full_every)
    scans = read_table(spark, sf_dir(BASE), "scans")
    lines = read_table(spark, sf_dir(BASE), "receipt_lines")
    landing, sink, checkpoint = _scratch()
    _land(scans, "seq", landing, 5, range(0, 2))
    jobs.scan_allocation_stream(spark, landing, lines, sink, checkpoint)
    _land(scans, "seq", landing, 5, range(2, 5))
    jobs.scan_allocation_stream(spark, landing, lines, sink, checkpoint)
    streamed = spark.read.parquet(sink)
    batch = ledger.allocation_report(ledger.allocate_scans(scans, lines))
    assert_same_rows(spark_rows(streamed.select(*batch.columns)), spark_rows(batch), "scan_allocation_stream")


def test_productivity_stream_equals_batch_after_restart(spark):
    log = read_table(spark, sf_dir(BASE), "scan_log")
    landing, result, checkpoint = _scratch()
    start, end = "2026-03-01 00:00:00", "2026-04-01 00:00:00"
    _land(log, "id", landing, 4, range(0, 1))
    jobs.productivity_stream(spark, landing, result, checkpoint, start, end)
    _land(log, "id", landing, 4, range(1, 4))
    jobs.productivity_stream(spark, landing, result, checkpoint, start, end)
    batch = reports.productivity(log, start, end).select("user_id", "row_count", "distinct_parts", "pieces")
    streamed = jobs.latest_result(spark, result).select(*batch.columns)
    assert_same_rows(spark_rows(streamed), spark_rows(batch), "productivity_stream")


def test_movement_stream_keeps_repeats_and_loses_nothing(spark):
    raw = read_table(spark, sf_dir(BASE), "movements").withColumn("_k", F.pmod(F.xxhash64("log_id", "user_id"),
                                                                              F.lit(1000)))
    landing, sink, checkpoint = _scratch()
    _land(raw, "_k", landing, 3, range(0, 2))
    jobs.ingest_movements_stream(spark, landing, sink, checkpoint, NOW)
    # A restart with no new files must not repeat anything.
    jobs.ingest_movements_stream(spark, landing, sink, checkpoint, NOW)
    _land(raw, "_k", landing, 3, range(2, 3))
    jobs.ingest_movements_stream(spark, landing, sink, checkpoint, NOW)
    batch = normalize_movements(raw.drop("_k"), NOW)
    assert_same_rows(spark_rows(spark.read.parquet(sink).select(*batch.columns)), spark_rows(batch), "movements")


def test_files_with_old_dates_arrive_after_newer_ones(spark):
    raw = read_table(spark, sf_dir(BASE), "movements").limit(60)
    landing, sink, checkpoint = _scratch()
    raw.coalesce(1).write.parquet(landing)
    jobs.ingest_movements_stream(spark, landing, sink, checkpoint, NOW)
    before = set(os.listdir(landing))
    raw.coalesce(1).write.mode("append").parquet(landing)
    for name in set(os.listdir(landing)) - before:
        os.utime(os.path.join(landing, name), (1_000_000_000, 1_000_000_000))
    jobs.ingest_movements_stream(spark, landing, sink, checkpoint, NOW)
    assert spark.read.parquet(sink).count() == 120
