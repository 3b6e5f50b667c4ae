"""Jobs find the tables that earlier jobs changed, added rows stay added, and failed runs leave an audit row."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from dockyard.operators import ledger
from dockyard.plans import enrichment, exchange, settings
from dockyard.plans.ledger import scan_posting_report
from dockyard.plans.recount import RECOUNT_SHIPMENTS_SQL, recount_shipments_report
from dockyard.sources import store
from dockyard.sources.tables import Tables
from tests.builders import line, rows_df, scan
from tests.conftest import sf_dir
from tests.oracle import assert_same_rows, duck_rows, spark_rows


def _folder(path, spark, **tables):
    for name, rows in tables.items():
        rows_df(spark, name, rows).write.parquet(f"{path}/{name}.parquet")
    return str(path)


LABEL = dict(reference="R1", waybill="W1", pn="P1", status="I", revised_qty=4, standard_qty=4, created_at=settings.RUN_TIME)


def test_a_later_job_cancels_a_label_that_an_earlier_one_posted(spark, tmp_path):
    base = _folder(tmp_path, spark, receipt_lines=[line(1, 10)], scan_log=[dict(LABEL, id=5, line_id=9)],
                   scans=[scan(1, 1, 3), scan(2, 1, 9)])
    scan_posting_report(spark, base).collect()
    now = Tables(spark, base, current=True)
    posted = now.scan_log.filter("id > 5").orderBy("id").collect()
    assert [(r.id, r.label_type, int(r.revised_qty)) for r in posted] == [(6, "N", 3), (7, "N", 7), (8, "L", 2)]
    assert Tables(spark, base).scan_log.count() == 1
    lines, log, _ = ledger.cancel_scans(now.receipt_lines, now.scan_log, spark.createDataFrame([(8,)], "log_id long"),
                                        settings.RUN_TIME)
    store.publish(lines, "receipt_lines")
    store.publish(log, "scan_log")
    now = Tables(spark, base, current=True)
    after, = now.receipt_lines.collect()
    assert (int(after.revised_qty), int(after.standard_qty), int(after.excess_qty)) == (10, 10, 0)
    assert {r.id: r.status for r in now.scan_log.collect()} == {5: "I", 6: "I", 7: "I", 8: "E"}


def test_staging_is_replaced_and_movements_are_added(spark):
    base = sf_dir("sf0.001")
    before = spark.table("dockyard_movements").count() if store.current_folders(spark, "movements") else 0
    sent = exchange.movement_ingest_report(spark, base).count()
    exchange.movement_ingest_report(spark, base)
    assert spark.table("dockyard_movements").count() == before + 2 * sent
    for job, name in ((enrichment.receipt_staging_report, "receipt_staging"), (enrichment.aaf_staging_report, "aaf_staging")):
        job(spark, base)
        assert job(spark, base).count() == spark.table(store.view_name(name)).count()


def test_many_additions_are_merged(spark, monkeypatch):
    monkeypatch.setattr(store, "MAX_ADDED_FOLDERS", 2)
    users = rows_df(spark, "users", [dict(id=1, name="Ana")])
    store.publish(users, "users")
    for k in range(2, 7):
        store.add_rows(users.withColumn("id", F.lit(k).cast("long")), "users")
        assert len(store.current_folders(spark, "users")) <= 3
    assert sorted(r.id for r in spark.table("dockyard_users").collect()) == [1, 2, 3, 4, 5, 6]


def test_recount_replaces_earlier_labels_by_the_new_counts(spark, tmp_path):
    base = _folder(
        tmp_path, spark,
        receipt_lines=[line(1, 10, 8, standard_qty=8), line(2, 5, 4, pn="P2", standard_qty=4), line(3, 5, 1, "R2"),
                       line(4, 5, None, pn="P4")],
        scan_log=[dict(LABEL, id=1, line_id=1), dict(LABEL, id=2, line_id=1), dict(LABEL, id=3, line_id=2, pn="P2"),
                  dict(LABEL, id=4, line_id=3, reference="R2"), dict(LABEL, id=5, line_id=1, status="E"),
                  dict(LABEL, id=6, line_id=1, status=None), dict(LABEL, id=7, line_id=77)],
        scans=[scan(1, 1, 12, damaged=True), scan(2, 4, 2, pn="P4"), scan(3, 99, 5, "R2"), scan(4, 0, 1, pn="NEW")])
    got = {r[0]: tuple(None if v is None else int(v) for v in r[1:]) for r in recount_shipments_report(spark, base).collect()}
    assert got == {1: (2, 1, 12, 10, 2, 0, 12), 2: (1, 0, 0, 0, 0, 0, 0), 4: (0, 1, 2, 2, 0, 0, 0)}
    now = Tables(spark, base, current=True)
    status = {r.id: r.status for r in now.scan_log.collect()}
    assert [status[i] for i in range(1, 8)] == ["E", "E", "E", "I", "E", None, "E"]
    assert len(status) == 7 + 4 and now.receipt_lines.count() == 5


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_recount_matches_sql(spark, folder):
    base = sf_dir(folder)
    assert_same_rows(spark_rows(recount_shipments_report(spark, base)), duck_rows(base, RECOUNT_SHIPMENTS_SQL), folder)


def test_replacing_rows_joins_once(spark):
    table, changed = (spark.range(10).withColumn("v", F.lit(v)) for v in ("old", "new"))
    out = ledger.replace_rows(table, changed.filter("id < 3"))
    assert sorted((r.id, r.v) for r in out.collect()) == [(i, "new" if i < 3 else "old") for i in range(10)]
    assert out._jdf.queryExecution().optimizedPlan().toString().count("Join") == 1
