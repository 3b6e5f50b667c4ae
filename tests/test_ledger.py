"""Allocation, label rows, posting, undeclared lines, cancel and restore."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

from dockyard.operators import ledger
from tests.builders import line, rows_df, scan

NOW = dt.datetime(2026, 7, 1)
D = Decimal


def _alloc(spark, lines, scans, **kw):
    out = ledger.allocate_scans(rows_df(spark, "scans", scans), rows_df(spark, "receipt_lines", lines), **kw)
    return {r["seq"]: r for r in ledger.allocation_report(out).collect()}


def test_golden_sequence_cumulative_excess(spark):
    got = _alloc(spark, [line(1, 10)], [scan(1, 1, 6), scan(2, 1, 7), scan(3, 1, 2)])
    assert (got[1]["standard_qty"], got[1]["excess_qty"], got[1]["labels"]) == (D(6), D(0), "N")
    assert (got[2]["standard_qty"], got[2]["excess_qty"], got[2]["labels"]) == (D(4), D(3), "NL")
    assert (got[3]["standard_qty"], got[3]["excess_qty"], got[3]["labels"]) == (D(0), D(5), "L")
    assert got[3]["counted_before"] == D(13)


def test_incremental_excess_books_the_scan(spark):
    got = _alloc(spark, [line(1, 10)], [scan(1, 1, 6), scan(2, 1, 7), scan(3, 1, 2)], excess="incremental")
    assert got[3]["excess_qty"] == D(2)


def test_single_cases_and_rejects(spark):
    lines = [
        line(1, 10), line(2, 0, pn="P2"), line(3, 5, status="E", pn="P3"), line(4, None, pn="P4"),
        line(5, 5, status=None, pn="P5"),
    ]
    scans = [
        scan(1, 1, 10), scan(2, 2, 4, pn="P2"), scan(3, 3, 1, pn="P3"), scan(4, 99, 1),
        scan(5, 1, 1, pn="OTHER"), scan(6, 0, 3, pn="NEW"), scan(7, 4, 2, pn="P4"), scan(8, 5, 1, pn="P5"),
        scan(9, 1, 0),
    ]
    got = _alloc(spark, lines, scans)
    assert (got[1]["standard_qty"], got[1]["labels"]) == (D(10), "N")
    assert (got[2]["undeclared_qty"], got[2]["labels"]) == (D(4), "F")
    assert got[3]["outcome"] == "rejected" and got[3]["labels"] is None and got[3]["standard_qty"] is None
    assert got[4]["outcome"] == "rejected" and got[5]["outcome"] == "rejected"
    assert (got[6]["outcome"], got[6]["undeclared_qty"], got[6]["counted_before"]) == ("new_line", D(3), D(0))
    assert got[7]["labels"] == "F"          # a NULL expectation counts as 0
    assert got[8]["outcome"] == "allocated"  # NULL status is live
    assert (got[9]["labels"], got[9]["standard_qty"]) == ("N", D(0))  # a zero count on a just-full line

    reasons = {r["seq"]: r["reason"] for r in ledger.scan_rejects(
        rows_df(spark, "scans", scans), rows_df(spark, "receipt_lines", lines)).collect()}
    assert reasons == {3: "deleted_line", 4: "unknown_id", 5: "key_mismatch"}


def _sequential_model(lines, scans):
    """Process scans one at a time, as a locked row-by-row posting would."""
    table = {l["id"]: l for l in lines}
    balance = {i: D(l["revised_qty"] or 0) for i, l in table.items()}
    out = {}
    for s in sorted(scans, key=lambda s: s["seq"]):
        q = D(s["qty"])
        if s["line_id"] == 0:
            out[s["seq"]] = ("new_line", D(0), D(0), D(0), q, "F")
            continue
        l = table.get(s["line_id"])
        if l is None or l["status"] == "E" or (l["reference"], l["waybill"], l["pn"]) != (
                s["reference"], s["waybill"], s["pn"]):
            out[s["seq"]] = ("rejected", None, None, None, None, None)
            continue
        p, b = D(l["qty"] or 0), balance[l["id"]]
        d = b + q - p
        if p <= 0:
            row = (D(0), D(0), q, "F")
        elif d <= 0:
            row = (q, D(0), D(0), "N")
        elif d >= q:
            row = (D(0), d, D(0), "L")
        else:
            row = (q - d, d, D(0), "NL")
        out[s["seq"]] = ("allocated", b, *row)
        balance[l["id"]] = b + q
    return out


def _random_batch(seed: int, n_lines: int = 12, n_scans: int = 150):
    rnd = random.Random(seed)
    lines = []
    for i in range(1, n_lines + 1):
        lines.append(line(
            i, rnd.choice([None, 0, 1, 5, 10, 12.5]), revised=rnd.choice([None, 0, 2, 7]),
            pn=f"P{i}", status=rnd.choice(["I", "A", "E", None]),
        ))
    scans = []
    seqs = rnd.sample(range(1, 10 * n_scans), n_scans)
    for seq in seqs:
        # One line takes a third of the counts, as a hot key would.
        target = 1 if rnd.random() < 0.33 else rnd.randint(0, n_lines + 2)
        pn = f"P{target}" if rnd.random() > 0.05 else "WRONG"
        scans.append(scan(seq, target, rnd.choice([0, 1, 2, 3, 0.5, 7]), pn=pn, volume=rnd.randint(0, 9)))
    return lines, scans


def test_matches_sequential_model_with_small_blocks(spark, monkeypatch):
    for seed in (1, 2, 3):
        lines, scans = _random_batch(seed)
        expected = _sequential_model(lines, scans)
        # Narrow blocks so every line spans many of them.
        monkeypatch.setattr(ledger, "running_aggregates",
                            _narrow(ledger.running_aggregates, 7))
        got = _alloc(spark, lines, scans)
        actual = {k: (r["outcome"], r["counted_before"], r["standard_qty"], r["excess_qty"], r["undeclared_qty"],
                      r["labels"]) for k, r in got.items()}
        assert actual == expected


def _narrow(fn, width):
    def wrapped(*a, **kw):
        kw["blocks"] = width
        return fn(*a, **kw)
    return wrapped


def test_split_batch_carrying_balances_gives_same_rows(spark):
    lines, scans = _random_batch(7)
    whole = _alloc(spark, lines, scans)
    cut = sorted(s["seq"] for s in scans)[len(scans) // 2]
    first = [s for s in scans if s["seq"] < cut]
    second = [s for s in scans if s["seq"] >= cut]
    part1 = _alloc(spark, lines, first)
    carried = []
    for l in lines:
        add = sum((D(s["qty"]) for s in first if part1[s["seq"]]["outcome"] == "allocated" and s["line_id"] == l["id"]),
                  D(0))
        carried.append({**l, "revised_qty": D(l["revised_qty"] or 0) + add})
    part2 = _alloc(spark, carried, second)
    assert {**part1, **part2} == whole


def test_label_rows_for_damaged_split(spark):
    lines = rows_df(spark, "receipt_lines", [line(1, 10, revised=6, volume=4)])
    scans = rows_df(spark, "scans", [scan(1, 1, 7, damaged=True, user_id=" 12 ", volume=3)])
    allocated = ledger.allocate_scans(scans, lines)
    new_lines = ledger.undeclared_lines(scans, 1, NOW)
    rows = sorted(ledger.scan_log_rows(allocated, new_lines, NOW).collect(), key=lambda r: r["part"])
    assert [(r["part"], r["label_type"], r["revised_qty"], r["damaged_qty"]) for r in rows] == [
        (1, "A", D(4), D(7)), (2, "A", D(3), D(7))]
    assert all(r["qty"] == D(7) and r["released_qty"] == D(7) and r["volume"] == 4 and r["user_id"] == 12
               for r in rows)
    posted = ledger.post_scans(lines, allocated, NOW).collect()[0]
    assert posted["damaged_qty"] == D(7) and posted["label_type"] == "A"
    assert (posted["revised_qty"], posted["standard_qty"], posted["excess_qty"]) == (D(13), D(4), D(3))


def test_posting_appends_exact_user_tokens(spark):
    lines = rows_df(spark, "receipt_lines", [line(1, 10, user_ids=["0"]), line(2, 10, pn="P2", user_ids=["19", "5"])])
    scans = rows_df(spark, "scans", [
        scan(1, 1, 1, user_id="19"), scan(2, 1, 1, user_id="9"), scan(3, 1, 1, user_id=" 19"),
        scan(4, 2, 1, pn="P2", user_id="9"), scan(5, 2, 1, pn="P2", user_id=""), scan(6, 2, 1, pn="P2", user_id="5"),
    ])
    posted = {r["id"]: r for r in ledger.post_scans(lines, ledger.allocate_scans(scans, lines), NOW).collect()}
    assert posted[1]["user_ids"] == ["19", "9"]
    assert posted[2]["user_ids"] == ["19", "5", "9"]
    assert posted[1]["started_at"] == NOW and posted[1]["status"] == "A"


def test_posting_keeps_damage_when_no_scan_is_damaged(spark):
    lines = rows_df(spark, "receipt_lines", [line(1, 10, damaged_qty=None, volume=None)])
    scans = rows_df(spark, "scans", [scan(1, 1, 2, damaged=None, volume=6, description="d1"),
                                     scan(2, 1, 2, damaged=False, volume=2, description="d2")])
    posted = ledger.post_scans(lines, ledger.allocate_scans(scans, lines), NOW).collect()[0]
    assert posted["damaged_qty"] is None and posted["volume"] == 6 and posted["description"] == "d2"
    assert posted["label_type"] == "N"


def test_undeclared_scans_always_open_new_lines(spark):
    scans = rows_df(spark, "scans", [scan(5, 0, 2, reference=" R1 ", damaged=True, user_id=""),
                                     scan(3, 0, 1, user_id=" 7")])
    new = {r["seq"]: r for r in ledger.undeclared_lines(scans, 100, NOW).collect()}
    assert (new[3]["id"], new[5]["id"]) == (101, 102)
    assert new[5]["reference"] == "R1" and new[5]["label_type"] == "F" and new[5]["damaged_qty"] == D(2)
    assert new[5]["user_ids"] == [] and new[3]["user_ids"] == ["7"]


def test_cancel_twice_restore_twice(spark):
    lines = rows_df(spark, "receipt_lines", [line(1, 10, revised=8, standard_qty=8, excess_qty=0)])
    log = rows_df(spark, "scan_log", [dict(id=11, line_id=1, reference="R1", waybill="W1", pn="P1", revised_qty=D(3),
                                           standard_qty=D(3), excess_qty=None, status="I")])
    ids = spark.createDataFrame([(11,)], "log_id long")
    lines1, log1, changed1 = ledger.cancel_scans(lines, log, ids, NOW)
    assert changed1.collect()[0]["revised_qty"] == D(5)
    lines2, log2, changed2 = ledger.cancel_scans(lines1, log1, ids, NOW)
    assert changed2.count() == 0 and lines2.collect()[0]["revised_qty"] == D(5)
    assert log2.collect()[0]["status"] == "E"
    lines3, log3, _c, res3 = ledger.restore_scans(lines2, log2, ids, NOW)
    assert res3.collect()[0]["restored"] and lines3.collect()[0]["revised_qty"] == D(8)
    assert log3.collect()[0]["status"] == "A"
    _l4, _g4, _c4, res4 = ledger.restore_scans(lines3, log3, ids, NOW)
    assert not res4.collect()[0]["restored"]


def test_allocation_does_not_depend_on_partitioning(spark):
    lines, scans = _random_batch(21, n_lines=6, n_scans=120)
    lines_df = rows_df(spark, "receipt_lines", lines)
    scans_df = rows_df(spark, "scans", scans)
    one = ledger.allocation_report(ledger.allocate_scans(scans_df.coalesce(1), lines_df.coalesce(1))).collect()
    many = ledger.allocation_report(ledger.allocate_scans(scans_df.repartition(7), lines_df.repartition(5))).collect()
    assert sorted(map(tuple, one)) == sorted(map(tuple, many))
