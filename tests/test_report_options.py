"""Report options beyond the standard runs: filters, patterns and orderings."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from dockyard.operators import reports
from tests.builders import line, rows_df

D = Decimal


def test_bin_patterns_treat_sql_wildcards_literally(spark):
    registry = spark.createDataFrame([(p,) for p in ["B-10-02-A", "B-1%-02", "B-1_X-02", "C-1-02", None]],
                                     "position string")
    got = sorted(r["position"] for r in reports.search_positions(registry, "B-1*-02", 1).collect())
    assert got == ["B-1%-02", "B-10-02-A", "B-1_X-02"]
    literal = sorted(r["position"] for r in reports.search_positions(registry, "B-1%", 1).collect())
    assert literal == ["B-1%-02"]
    assert sorted(r["position"] for r in reports.search_positions(registry, "C", 0).collect()) == ["C-1-02"]
    assert reports.search_positions(registry, "x", 7).count() == 5


def test_label_queue_orders_newest_first_then_label_rank(spark):
    t = dt.datetime(2026, 3, 1, 8)
    log = rows_df(spark, "scan_log", [
        dict(id=1, line_id=1, reference="R1", waybill="W1", pn="P1", label_type="F", created_at=t,
             class_code="C", position="B-1"),
        dict(id=2, line_id=1, reference="R1", waybill="W1", pn="P1", label_type="N", created_at=t,
             class_code="C", position="B-1"),
        dict(id=3, line_id=1, reference="R1", waybill="W1", pn="P1", label_type="A", created_at=t + dt.timedelta(1),
             class_code=None, position="B-1"),
        dict(id=4, line_id=2, reference="R1", waybill="W1", pn="P2", label_type="L", created_at=t),
    ])
    rows = reports.label_queue(log, pn="P1").collect()
    assert [r["id"] for r in rows] == [3, 2, 1]
    assert [r["rank"] for r in rows] == [4, 1, 3]
    assert rows[0]["qrcode"] is None
    assert rows[1]["qrcode"] == "PN: P1\nclasse: C\nPosition: B-1\nref: R1\nDate: 2026-03-01 08:00:00"
    assert [r["id"] for r in reports.label_queue(log, line_id=2).collect()] == [4]


def test_task_board_filters_apply_before_grouping_and_orderings(spark):
    lines = rows_df(spark, "receipt_lines", [
        line(1, 1, operator_id="13", criticality="E - AOG", status="A", started_at=dt.datetime(2026, 3, 2)),
        line(2, 1, pn="P2", operator_id="13", criticality="N - Normal", status="A"),
        line(3, 1, reference="R2", operator_id="7", criticality="E - AOG", status="I",
             ended_at=dt.datetime(2026, 3, 9)),
        line(4, 1, reference="R3", operator_id=None, status="E"),
    ])
    urgent = reports.task_board(lines, urgent=True, operator="3", columns="short").collect()
    assert [(r["reference"], r["line_count"], r["criticality"]) for r in urgent] == [("R1", 1, "E - AOG")]
    board = reports.task_board(lines)
    assert board.count() == 2
    assert [r["reference"] for r in reports.order_task_board(board, 1).collect()] == ["R1", "R2"]
    assert [r["reference"] for r in reports.order_task_board(board, 2).collect()] == ["R2", "R1"]
    with pytest.raises(ValueError):
        reports.task_board(lines, period=("shipped", "2026-01-01", "2026-02-01"))


def test_listing_filters_trim_keys_and_test_operator_substrings(spark):
    lines = rows_df(spark, "receipt_lines", [
        line(1, 5, revised=5, reference=" R1 ", operator_id="3, 7", status="A", damaged_qty=0,
             ended_at=dt.datetime(2026, 3, 1)),
        line(2, 5, revised=2, reference="R1", pn="P2", operator_id="4", status="E", damaged_qty=0),
        line(0, 5, revised=5, reference="R1", pn="P3", status="A", damaged_qty=0),
    ])
    assert [r["id"] for r in reports.list_rows(lines, reference="R1", situation=0).collect()] == [1]
    assert [r["id"] for r in reports.list_rows(lines, situation=1, discrepancy_kind=5).collect()] == [2]
    assert [r["id"] for r in reports.list_rows(lines, operator="7", finished=True).collect()] == [1]
    assert [r["id"] for r in reports.list_rows(lines, discrepancy_kind=1, order=1).collect()] == [1]
    assert [r["id"] for r in reports.list_rows(lines, order=5).collect()] in ([1, 2], [2, 1])
