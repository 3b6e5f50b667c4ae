"""Backlog, document trace, bin history, dock-to-stock percentiles and upload runs: hand-worked cases, models and SQL."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

import pytest

from dockyard.functions.sequencing import exact_percentiles
from dockyard.operators import backlog, movements, reports
from dockyard.plans import tracking
from tests.builders import line, rows_df
from tests.conftest import sf_dir
from tests.oracle import assert_same_rows, duck_rows, spark_rows

CASES = [
    (tracking.daily_backlog_report, tracking.DAILY_BACKLOG_SQL),
    (tracking.document_trace_report, tracking.DOCUMENT_TRACE_SQL),
    (tracking.label_bin_history_report, tracking.LABEL_BIN_HISTORY_SQL),
    (tracking.dock_to_stock_percentiles_report, tracking.DOCK_TO_STOCK_PERCENTILES_SQL),
    (tracking.inbound_upload_runs_report, tracking.INBOUND_UPLOAD_RUNS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, folder, job, sql):
    base = sf_dir(folder)
    assert_same_rows(spark_rows(job(spark, base)), duck_rows(base, sql), job.__name__)


def _day(n, hour=9):
    return dt.datetime(2026, 3, n, hour)


def test_backlog_counts_days_without_events(spark):
    rows = [line(1, 5, created_at=_day(2), ended_at=_day(5), criticality="E1"), line(2, 3, created_at=_day(2), ended_at=_day(2, 12)),
            line(3, None, created_at=_day(4), criticality="e"), line(4, 9, created_at=_day(3), status="E"),
            line(5, 9, created_at=_day(3), status=None), line(6, 2, created_at=_day(5), ended_at=_day(1))]
    got = [tuple(r) for r in backlog.daily_backlog(rows_df(spark, "receipt_lines", rows)).orderBy("day").collect()]
    five = Decimal("5.0000")
    assert [(r[0].day, *r[1:]) for r in got] == [
        (1, 0, 1, 0, 0, 0), (2, 2, 1, 1, 1, five), (3, 0, 0, 1, 1, five), (4, 1, 0, 2, 1, five), (5, 1, 1, 1, 0, 0)]
    assert backlog.daily_backlog(rows_df(spark, "receipt_lines", [])).collect() == []


def test_trace_rows_are_the_task_board_of_their_value(spark):
    rows = [line(1, 5, grn="G1", rnc=" ", aaf=dt.datetime(2026, 3, 1, 8, 0, 0, 120000), operator_id="3"),
            line(2, 5, grn="G1", grn1=dt.date(2026, 3, 2)), line(3, 5, grn="G1", operator_id="3", created_at=_day(1)),
            line(4, 5, grn="G1", status="E"), line(5, 5, grn="g1", process_date=dt.date(2026, 3, 2))]
    lines = rows_df(spark, "receipt_lines", rows)
    got = {(r.field, r.value, r.operator_id): r.line_count for r in backlog.document_trace(lines).collect()}
    assert got == {("grn", "G1", "3"): 2, ("grn", "G1", None): 1, ("grn", "g1", None): 1, ("grn1", "2026-03-02", None): 1,
                   ("aaf", "2026-03-01 08:00:00.120000", "3"): 1, ("process_date", "2026-03-02", None): 1}
    for field, value in {(f, v) for f, v, _ in got}:
        board = reports.task_board(lines, documents={field: f" {value} "}).collect()
        assert {(field, value, r.operator_id): r.line_count for r in board} == {
            k: n for k, n in got.items() if k[:2] == (field, value)}
    with pytest.raises(ValueError, match="unknown document field"):
        reports.task_board(lines, documents={"status": "I"})


def test_follow_up_of_finished_lines(spark):
    lines = rows_df(spark, "receipt_lines", [line(1, 5, created_at=_day(2), ended_at=_day(3)), line(2, 5, created_at=_day(2))])
    log = rows_df(spark, "scan_log", [dict(id=1, reference="R1", waybill="W1", pn="P1", user_id=7, updated_at=_day(3))])
    period = "2026-03-01 00:00:00", "2026-03-31 00:00:00"
    assert [r.line_rows for r in reports.follow_up(lines, log, *period).collect()] == [2]
    assert [r.line_rows for r in reports.follow_up(lines, log, *period, finished=True).collect()] == [1]


def _stays(events):
    """Stays of one label from its events in any order, one by one."""
    at = {}
    for time, place in events:
        if time and place and place.strip():
            at[time] = max(place, at.get(time, place))
    out = []
    for time in sorted(at):
        if out and out[-1][0] == at[time]:
            out[-1][3] += 1
            continue
        if out:
            out[-1][2] = time
        out.append([at[time], time, None, 1])
    return out


def test_history_of_a_hot_label_in_any_order(spark, monkeypatch):
    monkeypatch.setattr("dockyard.functions.sequencing.ROWS_PER_BLOCK", 16)
    draw = random.Random(6)
    events = [(draw.choice([1, 1, 1, 2, 3]), draw.choice([None, *range(300)]), draw.choice(["A", "A", "B", "C", " ", None]))
              for _ in range(900)]
    start = dt.datetime(2026, 3, 7, 22)
    times = {k: start + dt.timedelta(minutes=7 * k, microseconds=k) for k in range(300)}
    rows = [dict(log_id=i, user_id=1, position=p, created_at=None if k is None else times[k].isoformat(" ", "microseconds"))
            for i, k, p in events]
    for _ in range(2):
        got = movements.label_bin_history(rows_df(spark, "movements", rows + rows[:50])).orderBy("log_id", "stay").collect()
        expected = [(i, k, *stay) for i in (1, 2, 3) for k, stay in enumerate(
            _stays([(times.get(k), p) for n, k, p in events if n == i]), 1)]
        assert [tuple(r) for r in got] == expected
        draw.shuffle(rows)


def test_percentiles_equal_a_sorted_list(spark):
    draw = random.Random(7)
    rows = [(draw.choice(["a", "b", None]), draw.choice([-5, 0, 3, 3, 3, draw.randrange(10**12)])) for _ in range(700)]
    rows += [("one", 4), ("none", None)]
    df = spark.createDataFrame(rows, "k string, v long")
    got = {r.k: (r.n, r.p50, r.p90) for r in exact_percentiles(df, ["k"], "v", {"p50": 0.5, "p90": 0.9}).collect()}

    def at(values, p):
        rank = p * (len(values) - 1)
        low = values[int(rank)]
        return low + (rank - int(rank)) * (values[min(int(rank) + 1, len(values) - 1)] - low)

    for key in ("a", "b", None, "one"):
        values = sorted(v for k, v in rows if k == key)
        assert got.pop(key) == (len(values), pytest.approx(at(values, 0.5)), pytest.approx(at(values, 0.9)))
    assert got == {}
