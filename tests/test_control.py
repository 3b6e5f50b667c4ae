"""Control jobs: hand-worked cases, models that go step by step, second runs, and SQL."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from dockyard.operators import ledger, shifts, shortages, stock
from dockyard.plans import control, settings
from dockyard.sources import store
from dockyard.sources.tables import Tables
from tests.builders import line, rows_df
from tests.conftest import sf_dir
from tests.oracle import assert_same_rows, duck_rows, spark_rows

CASES = [
    (control.misplaced_stock_report, control.MISPLACED_STOCK_SQL),
    (control.bin_stock_by_day_report, control.BIN_STOCK_BY_DAY_SQL),
    (control.receipt_reconciliation_report, control.RECEIPT_RECONCILIATION_SQL),
    (control.match_shortages_report, control.MATCH_SHORTAGES_SQL),
    (control.rebuild_ledger_report, control.REBUILD_LEDGER_SQL),
    (control.archive_shipments_report, control.ARCHIVE_SHIPMENTS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, folder, job, sql):
    base = sf_dir(folder)
    assert_same_rows(spark_rows(job(spark, base)), duck_rows(base, sql), job.__name__)


def _day(n, hour=9):
    return dt.datetime(2026, 3, n, hour)


def _event(log_id, position, day):
    return dict(log_id=log_id, user_id=1, position=position, created_at=day and f"2026-03-{day:02} 09:00:00")


def _label(id, qty=1, line_id=1, status="I", **kw):
    return dict(id=id, line_id=line_id, reference="R1", waybill="W1", pn=kw.pop("pn", "P1"), revised_qty=qty, status=status, **kw)


def test_misplaced_stock(spark):
    log = [_label(1, 2), _label(2, None), _label(3, 4), _label(4, 8, status="E"), _label(5, 16, pn="P2"), _label(6, 32)]
    events = [_event(1, "A", 1), _event(1, " b ", 2), _event(1, " b ", 2), _event(2, "B", 2), _event(2, "A", 1), _event(2, "Z", None),
              _event(3, "B", 1), _event(3, "a", 3), _event(4, "B", 1), _event(5, "B", 1), _event(6, " ", 1)]
    products = [dict(id=1, pn="P1", position="B", status="I"), dict(id=2, pn="P1", position="a ", status="I"),
                dict(id=3, pn="P1", position="C", status="E"), dict(id=4, pn="P2", position=" ", status="I")]
    got = stock.misplaced_stock(*[rows_df(spark, n, r) for n, r in (("scan_log", log), ("movements", events), ("products", products))])
    assert [tuple(r) for r in got.collect()] == [("P1", "B", "A", 2, 2)]


def test_stock_of_a_bin_by_day(spark):
    events = [_event(1, "A", 1), _event(1, "B", 3), _event(1, "B", 3), _event(2, "A", 3), _event(3, "A", 1), _event(1, "A", 5)]
    got = stock.bin_stock_by_day(rows_df(spark, "movements", events),
                                 rows_df(spark, "scan_log", [_label(1, 2), _label(2, None), _label(3, 9, status=None)]))
    assert sorted((r.position, r.day.day, *r[2:]) for r in got.collect()) == [
        ("A", 1, 1, 0, 1, 2), ("A", 3, 1, 1, 1, 0), ("A", 5, 1, 0, 2, 2), ("B", 3, 1, 0, 1, 2), ("B", 5, 0, 1, 0, 0)]


def test_states_of_bookings(spark):
    lines = [line(1, 5, 5), line(2, 5, None, reference=" R1 "), line(3, 1, 1, pn="P2"), line(4, 1, pn="P3"), line(5, 1, pn="P4"),
             line(6, 1, 1, pn="P5", status="E")]
    receipt = dict(file_ref_prefix="R1 ", stock_flag="G", grn="7")
    feed = [receipt | dict(item="P1"), receipt | dict(item="P1", grn=" 7"), receipt | dict(item="P1", grn="8", stock_flag="S"),
            receipt | dict(item="P2", grn=" "), receipt | dict(item="P2", stock_flag="g"), receipt | dict(item="P3"), receipt | dict(item="P6")]
    got = stock.receipt_reconciliation(rows_df(spark, "receipt_lines", lines), rows_df(spark, "receipt_feed", feed))
    assert {r.pn: tuple(r)[2:] for r in got.collect()} == {
        "P1": (2, 10, 5, 2, "matched"), "P2": (1, 1, 1, 0, "not_booked"), "P3": (1, 1, 0, 1, "not_counted"),
        "P4": (1, 1, 0, 0, "open"), "P6": (0, 0, 0, 1, "not_counted")}


def _matched(rows):
    """The same matching piece by piece, from two queues."""
    order = sorted(rows, key=lambda r: (r["created_at"], r["id"]))
    left = {r["id"]: (r["revised_qty"] or 0) - r["qty"] for r in order if r["status"] == "I"}
    pairs = Counter()
    for same in (True, False):
        key = (lambda r: (r["reference"], r["pn"])) if same else (lambda r: r["pn"])
        for give in order:
            for take in order:
                if left.get(give["id"], 0) > 0 > left.get(take["id"], 0) and take["ended_at"] and key(give) == key(take):
                    n = min(left[give["id"]], -left[take["id"]])
                    left[give["id"]] -= n
                    left[take["id"]] += n
                    pairs[give["id"], take["id"], take["pn"], same] += n
    return pairs


def test_shortages_of_a_hot_part(spark, monkeypatch):
    monkeypatch.setattr("dockyard.functions.sequencing.ROWS_PER_BLOCK", 16)
    draw = random.Random(5)
    rows = [line(i, draw.randrange(6), draw.choice([None, *range(9)]), reference=draw.choice(["R1", "R2", "R3"]),
                 pn=draw.choice(["P1", "P1", "P1", "P2"]), created_at=_day(draw.randrange(1, 4)), ended_at=draw.choice([None, _day(9), _day(9)]),
                 status=draw.choice(["I", "I", "I", "E", None])) for i in range(1, 201)]
    got = shortages.match_shortages(rows_df(spark, "receipt_lines", rows)).collect()
    assert {tuple(r)[:4]: r.pieces for r in got} == _matched(rows)
    assert len(got) == len(_matched(rows))
    assert shortages.match_shortages(rows_df(spark, "receipt_lines", [])).collect() == []


def _folder(path, spark, **tables):
    for name, rows in tables.items():
        rows_df(spark, name, rows).write.parquet(f"{path}/{name}.parquet")
    return str(path)


def test_rebuilt_balances_forget_cancelled_labels(spark, tmp_path):
    log = [_label(1, 6, status="E"), _label(2, 3), _label(3, 4, label_type="A"), _label(4, 2, line_id=2), _label(5, 1, line_id=3),
           _label(6, 1, line_id=99)]
    base = _folder(tmp_path, spark, scan_log=log, receipt_lines=[
        line(1, 5, 7, standard_qty=0, excess_qty=7), line(2, None, 2, undeclared_qty=2, status=None), line(3, 5, 9, status="E"), line(4, 5, 1)])
    got = control.rebuild_ledger_report(spark, base)
    assert sorted(tuple(r) for r in got.collect()) == [
        (1, 7, 5, 2, 0, 4, True), (2, 2, 0, 0, 2, 0, False), (4, 0, 0, 0, 0, 0, True)]
    now = Tables(spark, base, current=True)
    assert {r.id: int(r.revised_qty) for r in now.receipt_lines.collect()} == {1: 7, 2: 2, 3: 9, 4: 0}
    again = ledger.rebuild_balances(now.receipt_lines, rows_df(spark, "scan_log", log))
    assert again.filter("changed").count() == 0


def _check_plan(rows, operators):
    for urgent_only in (False, True):
        counted = [r for r in rows if r.urgent or not urgent_only]
        loads = {o: sum(r.open_lines for r in counted if r.operator_id == o) for o in operators}
        assert max(loads.values()) - min(loads.values()) <= max((r.open_lines for r in counted), default=0)
    turns = defaultdict(list)
    for r in rows:
        turns[r.operator_id].append(r)
    for own in turns.values():
        own.sort(key=lambda r: r.turn)
        assert [r.turn for r in own] == list(range(1, len(own) + 1))
        assert [r.urgent for r in own] == sorted((r.urgent for r in own), reverse=True)


def test_shift_plan(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(shifts, "ROWS_PER_BLOCK", 20)
    draw = random.Random(8)
    lines = [line(i, 1, reference=f"R{int(draw.paretovariate(0.7)) % 90}", created_at=_day(draw.randrange(1, 9)),
                  criticality=draw.choice(["E1", "e", None, None, None]), ended_at=draw.choice([None, None, _day(9)]),
                  status=draw.choice(["I", "I", "E"])) for i in range(1, 500)]
    users = [dict(id=i, name="n", user_type=t, status=s) for i, t, s in (
        (3, " Operator", "I"), (5, "operator", "I"), (9, "OPERATOR ", "I"), (4, "operator", "E"), (6, "admin", "I"))]
    base = _folder(tmp_path, spark, receipt_lines=lines, users=users)
    plan = control.plan_shift_report(spark, base).collect()
    opened = Counter(r["reference"] for r in lines if r["status"] == "I" and not r["ended_at"])
    assert {r.reference: r.open_lines for r in plan} == opened
    _check_plan(plan, [3, 5, 9])
    oldest = {r["reference"]: min(x["created_at"] for x in lines if x["reference"] == r["reference"] and x["status"] == "I" and not x["ended_at"])
              for r in lines if r["reference"] in opened}
    for operator in (3, 5, 9):
        own = sorted((r for r in plan if r.operator_id == operator), key=lambda r: r.turn)
        assert own == sorted(own, key=lambda r: (not r.urgent, oldest[r.reference], r.reference))
    chosen = {r.reference: str(r.operator_id) for r in plan}
    now = Tables(spark, base, current=True).receipt_lines.collect()
    assert len(now) == len(lines) and all(r.operator_id == chosen.get(r.reference) for r in now)
    alone = shifts.plan_shift(rows_df(spark, "receipt_lines", lines), rows_df(spark, "users", users[3:])).collect()
    assert {(r.operator_id, r.turn) for r in alone} == {(None, None)} and len(alone) == len(plan)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_shift_plan_of_whole_tables(spark, folder):
    t = Tables(spark, sf_dir(folder))
    staff = [r.id for r in t.users.filter("status <> 'E' AND lower(trim(user_type)) = 'operator'").collect()]
    plan = control.plan_shift_report(spark, sf_dir(folder)).collect()
    assert len(plan) == shifts.open_shipments(t.receipt_lines).count() > 0
    _check_plan(plan, staff)


def test_archive_keeps_every_row_once(spark, tmp_path):
    lines = [line(1, 1, ended_at=_day(2)), line(2, 1, ended_at=_day(4), reference=" R1", status="E"),
             line(3, 1, ended_at=_day(2), reference="R2"), line(4, 1, reference="R2"), line(5, 1, ended_at=_day(30), reference="R3"),
             line(6, 1, ended_at=dt.datetime(2026, 4, 1), reference="R4")]
    log = [_label(1), _label(2, status="E"), _label(3, line_id=3), _label(4, line_id=None), _label(5, line_id=99)]
    events = [_event(1, "A", 1), _event(1, "A", 1), _event(3, "A", 1), _event(77, "A", None)]
    base = _folder(tmp_path, spark, receipt_lines=lines, scan_log=log, movements=events)
    archives = ("receipt_lines_archive", "scan_log_archive", "movements_archive")

    def archived():
        return [spark.table(store.view_name(n)).count() if store.current_folders(spark, n) else 0 for n in archives]

    before = archived()
    got = control.archive_shipments_report(spark, base)
    assert sorted((r.reference, r.finished_on.day, *r[3:]) for r in got.collect()) == [("R1", 4, 2, 2, 2), ("R3", 30, 1, 0, 0)]
    assert [b - a for a, b in zip(before, archived())] == [3, 2, 2]
    now = Tables(spark, base, current=True)
    assert [now.receipt_lines.count(), now.scan_log.count(), now.movements.count()] == [3, 3, 2]
    after = archived()
    assert control.archive_shipments(now, settings.ARCHIVE_BEFORE, settings.RUN_TIME).count() == 0
    assert archived() == after
    plan = spark.table(store.view_name("receipt_lines_archive")).filter(F.col("finished_on") == dt.date(2026, 3, 30))
    assert "PartitionFilters: [isnotnull(finished_on" in plan._jdf.queryExecution().toString()
