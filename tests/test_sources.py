"""Typed table reads, schema conformance and the table store."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from dockyard import schemas
from dockyard.sources import store
from dockyard.sources.tables import conform, read_table, table_row_counts, write_by_day
from tests.conftest import sf_dir


def test_read_table_gives_declared_names_and_types(spark):
    for name in schemas.TABLES:
        df = read_table(spark, sf_dir("sf0.001"), name)
        assert [(f.name, f.dataType) for f in df.schema.fields] == [
            (f.name, f.dataType) for f in schemas.TABLES[name].fields], name


def test_read_table_fills_absent_columns_with_null(spark):
    folder = tempfile.mkdtemp(prefix="dockyard-table-")
    spark.createDataFrame([(1, "Ana")], "id long, name string").write.parquet(os.path.join(folder, "users.parquet"))
    row = read_table(spark, folder, "users").collect()[0]
    assert row["id"] == 1 and row["user_type"] is None and row["updated_at"] is None


def test_conform_orders_columns_and_keeps_extras(spark):
    df = spark.createDataFrame([("P1", 7)], "pn string, id long").withColumn("note", F.lit("x"))
    out = conform(df, "products", keep=["note"])
    assert out.columns == [f.name for f in schemas.PRODUCTS.fields] + ["note"]


def test_row_counts_include_every_row(spark):
    counts = {r["table_name"]: r["row_count"] for r in table_row_counts(spark, sf_dir("odd"), ["users", "movements"])
              .collect()}
    assert counts == {"users": read_table(spark, sf_dir("odd"), "users").count(),
                      "movements": read_table(spark, sf_dir("odd"), "movements").count()}


def test_publish_writes_a_fresh_folder_each_time(spark):
    df = spark.range(5)
    first, second = store.publish(df, "numbers"), store.publish(df, "numbers")
    assert first.inputFiles() != second.inputFiles()
    assert sorted(r["id"] for r in second.collect()) == [0, 1, 2, 3, 4]


def test_a_period_reads_only_its_days(spark, tmp_path):
    log = read_table(spark, sf_dir("sf0.001"), "scan_log")
    write_by_day(log, str(tmp_path / "scan_log.parquet"), "created_at")
    period = "created_at", "2026-03-02 10:00:00", "2026-03-20 12:00:00"
    found = read_table(spark, str(tmp_path), "scan_log", period)
    expected = log.filter("created_at BETWEEN '2026-03-02 10:00:00' AND '2026-03-20 12:00:00'")
    assert found.columns == log.columns
    assert sorted(r.id for r in found.collect()) == sorted(r.id for r in expected.collect()) != []
    assert read_table(spark, sf_dir("sf0.001"), "scan_log", period).count() == expected.count()
    scan = found._jdf.queryExecution().executedPlan().collectLeaves().apply(0)
    read = scan.metrics().get("numOutputRows").get().value()
    days = log.filter("to_date(created_at) BETWEEN '2026-03-02' AND '2026-03-20'").count()
    assert 0 < read <= days < log.count()
