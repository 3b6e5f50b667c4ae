"""Times have no zone: hours that New York's clocks skip are read and shown as they stand."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from dockyard.functions.cleansing import format_report_dates, iso_timestamp
from dockyard.operators import movements, reports
from tests.builders import rows_df

SKIPPED = dt.datetime(2026, 3, 8, 2, 30)


@pytest.fixture
def new_york(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    yield spark
    spark.conf.set("spark.sql.session.timeZone", before)


def test_event_times_are_read_as_they_stand(new_york):
    texts = {"2026-03-08 02:30:00": SKIPPED, " 2026-03-08 02:30:00.5\t": SKIPPED.replace(microsecond=500000),
             "2026-03-08 02:30:00.123456": SKIPPED.replace(microsecond=123456), "2026-02-30 01:00:00": None,
             "2026-03-08": None, "2026-03-08T02:30:00": None, "2026-03-08 02:30:00Z": None, "2026-3-8 2:30:00": None,
             "2026-03-08 24:00:00": None, "": None, "soon": None}
    df = new_york.createDataFrame([(t,) for t in texts], "text string")
    assert {r.text: r.t for r in df.select("text", iso_timestamp("text").alias("t")).collect()} == texts
    events = rows_df(new_york, "movements", [dict(log_id=1, user_id=1, created_at="2026-03-08 02:30:00")])
    row, = movements.normalize_movements(events, dt.datetime(2026, 7, 1)).collect()
    assert row.created_at == SKIPPED


def test_reports_show_times_as_they_stand(new_york):
    log = rows_df(new_york, "scan_log", [dict(id=1, pn="P", class_code="C", position="B", reference="R", created_at=SKIPPED,
                                              grn1=dt.date(2026, 3, 8)), dict(id=2)])
    shown = format_report_dates(log, ["grn1"], ["created_at"]).orderBy("id").select("grn1", "created_at").collect()
    assert [tuple(r) for r in shown] == [("08/03/2026", "08/03/2026 02:30:00"), (None, None)]
    text, none = [r.q for r in log.orderBy("id").select(reports.qr_text().alias("q")).collect()]
    assert text.endswith("Date: 2026-03-08 02:30:00") and none is None
    assert log.filter(F.col("created_at") == F.lit("2026-03-08 02:30:00").cast("timestamp_ntz")).count() == 1
