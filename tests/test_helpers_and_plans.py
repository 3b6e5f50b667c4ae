"""Sequencing helpers, sketches and the shape of the physical plans."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from dockyard.functions.sequencing import assign_consecutive_ids, equal_blocks, running_aggregates
from dockyard.operators import catalog, ledger, reports
from dockyard.plans import reports as report_jobs
from dockyard.sources.tables import Tables
from tests.conftest import sf_dir


def test_consecutive_ids_follow_order_across_blocks(spark):
    seqs = random.Random(5).sample(range(-50, 5000), 700)
    df = spark.createDataFrame([(s,) for s in seqs], "seq long")
    got = sorted((r["seq"], r["new_id"]) for r in assign_consecutive_ids(df, "seq", 41, blocks=16).collect())
    assert [i for _s, i in got] == list(range(42, 42 + len(seqs)))


def test_running_aggregates_match_python_on_a_hot_key(spark):
    rnd = random.Random(9)
    rows = [(rnd.choice([1, 1, 1, 2, 3]), seq, rnd.choice([None, 1, 2, 5])) for seq in rnd.sample(range(10000), 600)]
    df = spark.createDataFrame(rows, "k long, seq long, v long")
    out = running_aggregates(df, ["k"], "seq", [("v", "s", "sum", False), ("v", "m", "max", True)], blocks=32)
    got = {r["seq"]: (r["s"], r["m"]) for r in out.collect()}
    for k in (1, 2, 3):
        prior_sum, prior_max = None, None
        for _k, seq, v in sorted((r for r in rows if r[0] == k), key=lambda r: r[1]):
            incl_max = prior_max if v is None else (v if prior_max is None else max(prior_max, v))
            assert got[seq] == (prior_sum, incl_max)
            if v is not None:
                prior_sum = v if prior_sum is None else prior_sum + v
            prior_max = incl_max


@pytest.fixture(scope="module")
def tables(spark):
    return Tables(spark, sf_dir("sf0.01"))


def test_distinct_parts_estimate_is_exact_when_small_and_close_otherwise(spark, tables):
    est = {r["user_id"]: r["distinct_parts"] for r in reports.distinct_parts_approx(tables.scan_log).collect()}
    exact = {r["user_id"]: r["n"] for r in tables.scan_log.filter("status IS NOT NULL AND status <> 'E'")
             .groupBy("user_id").agg(F.countDistinct("pn").alias("n")).collect()}
    assert set(est) == set(exact)
    for user, n in exact.items():
        if n < 100:
            assert est[user] == n
        else:
            assert abs(est[user] - n) <= 0.05 * n


def test_distinct_parts_estimate_on_a_large_group(spark):
    rows = spark.range(0, 60000).select(F.lit(1).cast("long").alias("user_id"), F.lit("A").alias("status"),
                                        (F.col("id") % 20000).cast("string").alias("pn"))
    est = reports.distinct_parts_approx(rows).collect()[0]["distinct_parts"]
    assert abs(est - 20000) <= 0.05 * 20000


def test_lead_time_quantiles_are_within_one_percent_of_rank(spark, tables):
    got = {r["input_type"]: r for r in reports.lead_time_quantiles(tables.receipt_lines).collect()}
    live = tables.receipt_lines.filter("status IS NOT NULL AND status <> 'E' AND ended_at IS NOT NULL")
    hours = live.select("input_type", (F.timestamp_diff("MICROSECOND", "created_at", "ended_at") / 3.6e9).alias("h"))
    for key, group in _groups(hours.collect()).items():
        values = sorted(group)
        row = got[key]
        assert row["line_count"] == len(values)
        for q, col in ((0.5, "p50_hours"), (0.9, "p90_hours")):
            target = q * len(values)
            lo = values.index(min(values, key=lambda v: abs(v - row[col])))
            ranks = [i + 1 for i, v in enumerate(values) if abs(v - row[col]) < 1e-9]
            assert ranks, (key, col)
            assert min(abs(r - target) for r in ranks) <= 0.01 * len(values) + 1, (key, col, lo)


def _groups(rows):
    out = {}
    for r in rows:
        out.setdefault(r["input_type"], []).append(r["h"])
    return out


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _stored_lines(spark, folder):
    from tests.builders import line, rows_df
    rows_df(spark, "receipt_lines", [line(1, 10, revised=4), line(2, 5)]).write.parquet(str(folder / "lines"))
    return spark.read.parquet(str(folder / "lines"))


def _label_rows(spark):
    from decimal import Decimal
    from tests.builders import rows_df
    return rows_df(spark, "scan_log", [dict(id=11, line_id=1, reference="R1", waybill="W1", pn="P1",
                                            revised_qty=Decimal(3), status="I")])


def test_cancelling_reads_the_lines_once(spark, tmp_path):
    now = __import__("datetime").datetime(2026, 7, 1)
    ids = spark.createDataFrame([(11,)], "log_id long")
    lines, _log, _changed = ledger.cancel_scans(_stored_lines(spark, tmp_path), _label_rows(spark), ids, now)
    assert _plan(lines).count("FileScan") == 1
    assert {r["id"]: r["revised_qty"] for r in lines.collect()} == {1: 1, 2: 0}


def test_marking_a_few_labels_shuffles_few_rows(spark, tmp_path, monkeypatch):
    spark.range(20_000).selectExpr("id", "id AS line_id").write.parquet(str(tmp_path / "labels"))
    table = spark.read.parquet(str(tmp_path / "labels"))
    few = spark.createDataFrame([(i, True) for i in (5, 70, 19_999, 30_000)], "id int, listed boolean")
    seen = spark.sparkContext.accumulator(0)

    def joined(df, other, *args, of=type(table).join):
        if other is few:
            seen.add(df.count())
        return of(df, other, *args)

    monkeypatch.setattr(type(table), "join", joined)
    rows = ledger.join_few(table, few).collect()
    assert 3 <= seen.value < 100
    assert len(rows) == 20_000 and {r["id"] for r in rows if r["listed"]} == {5, 70, 19_999}
    monkeypatch.setattr(ledger, "KEY_WORDS", 1)
    assert sorted(ledger.join_few(table, few).collect()) == sorted(rows)


def test_posting_gives_all_lines_in_one_pass(spark, tmp_path):
    from tests.builders import rows_df, scan
    now = __import__("datetime").datetime(2026, 7, 1)
    stored = _stored_lines(spark, tmp_path)
    counts = ledger.allocate_scans(rows_df(spark, "scans", [scan(1, 1, 3)]), stored).localCheckpoint()
    lines = ledger.post_scans(stored, counts, now, every=True)
    assert _plan(lines).count("FileScan") == 1
    assert {r["id"]: (r["posted"], r["revised_qty"]) for r in lines.collect()} == {1: (True, 7), 2: (False, 0)}
    assert [r["id"] for r in ledger.post_scans(stored, counts, now).collect()] == [1]


def test_only_counts_that_open_lines_look_for_their_ids(spark):
    from tests.builders import line, rows_df, scan
    now = __import__("datetime").datetime(2026, 7, 1)
    scans = rows_df(spark, "scans", [scan(1, 1, 3), scan(2, 0, 2)])
    counts = ledger.allocate_scans(scans, rows_df(spark, "receipt_lines", [line(1, 10)])).localCheckpoint()
    rows = ledger.scan_log_rows(counts, ledger.undeclared_lines(scans, 50, now).localCheckpoint(), now)
    assert {r["seq"]: r["line_id"] for r in rows.collect()} == {1: 1, 2: 51}
    assert "Union" in _plan(rows)


def test_report_filters_reach_the_parquet_scan(spark):
    plan = _plan(report_jobs.part_line_search(spark, sf_dir("sf0.01")))
    assert "PushedFilters: [IsNotNull(pn), IsNotNull(status), Not(EqualTo(status,E)), EqualTo(pn," in plan
    assert "ReadSchema: struct<id:bigint,reference:string,waybill:string,pn:string,position:string,qty" in plan


@pytest.mark.parametrize("values,target", [
    ([i * 1_000_000_007 for i in range(300)], 32),
    ([*range(20_000), 10**15], 4000),
    ([-10**15, *range(0, 60_000, 3), 10**15], 100),
    ([*range(5000), *range(10**12, 10**12 + 5000)], 1000),
], ids=["widely spaced", "one outlier", "outliers and many blocks", "a gap"])
def test_blocks_hold_about_equally_many_rows(spark, values, target):
    df = spark.createDataFrame([(v,) for v in values], "seq long")
    blocks = equal_blocks(df, "seq", rows_per_block=target)
    sizes = [r["count"] for r in df.groupBy(blocks.of("seq")).count().collect()]
    assert max(sizes) <= 2 * target and len(sizes) <= 2 * len(values) / target + 10
    numbered = [r.b for r in df.orderBy("seq").select(blocks.of("seq").alias("b")).collect()]
    assert numbered == sorted(numbered)
    got = sorted((r["seq"], r["new_id"]) for r in assign_consecutive_ids(df, "seq", 0, blocks=blocks).collect())
    assert got == list(zip(sorted(values), range(1, len(values) + 1)))


def test_results_do_not_depend_on_the_session_time_zone(spark):
    import datetime as dt
    from dockyard.operators import lifecycle
    from tests.builders import line, rows_df
    now = dt.datetime(2026, 7, 1)
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        lines = rows_df(spark, "receipt_lines", [
            line(1, 1, status="A", input_type="national", created_at=dt.datetime(2026, 3, 8, 1, 0),
                 ended_at=dt.datetime(2026, 3, 8, 5, 0)),
        ])
        closed = lifecycle.close_shipments(lines, lines.select("reference", "waybill"), now).collect()[0]
        assert closed["ended_at"] == now
        lead = reports.lead_time_quantiles(lines).collect()[0]
        assert lead["p50_hours"] == 4.0
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_store_falls_back_to_a_private_folder_in_local_mode(spark, monkeypatch):
    from dockyard.sources import store
    sc = spark.sparkContext
    monkeypatch.setattr(type(sc), "getCheckpointDir", lambda self: None)
    original_get = type(spark.conf).get

    def without_checkpoint(self, key, *default):
        if key == store.CHECKPOINT_CONF:
            return None
        return original_get(self, key, *default)

    monkeypatch.setattr(type(spark.conf), "get", without_checkpoint)
    folder = store.checkpoint_dir(spark)
    assert "dockyard-checkpoint-" in folder


def test_allocation_never_gathers_data_rows_into_one_partition(spark, tables):
    from dockyard.operators.ledger import allocate_classified, classify_scans
    plan = _plan(allocate_classified(classify_scans(tables.scans, tables.receipt_lines)).select("seq", "labels"))
    assert "SinglePartition" not in plan
    assert "hashpartitioning(line_id" in plan
