"""Receipt and AAF enrichment, patches, lifecycle commands, users, feeds and the listing export."""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile
from decimal import Decimal

from dockyard.operators import enrichment, lifecycle, users
from dockyard.sources import feeds, sinks
from tests.builders import line, rows_df

NOW = dt.datetime(2026, 7, 1)
D = Decimal


def _receipt(seq, flag, issue="2026-02-01", receipt="2026-02-03", grn="5000000001", prefix="R1", item="P1"):
    return dict(seq=seq, doc_type="GRN", file_ref=f"{prefix}/1", file_ref_prefix=prefix, item=item, stock_flag=flag,
                receipt_date=receipt, issue_date=issue, grn=grn)


def test_receipt_flag_g_fills_issue_date_and_number_on_lines_but_all_on_the_log(spark):
    lines = rows_df(spark, "receipt_lines", [line(1, 1, reference=" R1"), line(2, 1, pn="P2")])
    log = rows_df(spark, "scan_log", [dict(id=5, line_id=1, reference="R1", waybill="W1", pn="P1")])
    feed = rows_df(spark, "receipt_feed", [_receipt(1, "G")])
    got = {r["id"]: r for r in enrichment.apply_receipts(lines, feed).collect()}
    assert (got[1]["grn1"], got[1]["grn3"], got[1]["grn"], got[1]["changed"]) == (
        dt.date(2026, 2, 1), None, "5000000001", True)
    assert not got[2]["changed"]
    on_log = enrichment.apply_receipts(log, feed, flag_filter=False).collect()[0]
    assert on_log["grn3"] == dt.date(2026, 2, 3)


def test_receipt_fill_versus_overwrite_and_maximum_of_conflicts(spark):
    lines = rows_df(spark, "receipt_lines", [line(1, 1, grn1=dt.date(2026, 1, 1), grn="")])
    feed = rows_df(spark, "receipt_feed", [
        _receipt(1, "S", issue="2026-02-01", grn="5000000002"), _receipt(2, "s", issue="2026-03-01", grn="5000000009"),
        _receipt(3, "S", issue=" ", receipt="bad", grn=" "),
    ])
    fill = enrichment.apply_receipts(lines, feed).collect()[0]
    assert (fill["grn1"], fill["grn3"], fill["grn"]) == (dt.date(2026, 1, 1), dt.date(2026, 2, 3), "5000000002")
    over = enrichment.apply_receipts(lines, feed, overwrite=True).collect()[0]
    assert over["grn1"] == dt.date(2026, 3, 1) and over["grn1_set"]


def _aaf(seq, ref, aaf, crit="E - AOG", flag="NO", code="C1"):
    return dict(seq=seq, flag_yes=flag, reference=ref, waybill="W1", aaf=aaf, criticality=crit, grn1=None,
                import_ref_code=code)


def test_aaf_first_row_fills_last_row_overwrites(spark):
    lines = rows_df(spark, "receipt_lines", [line(1, 1, reference="R1"), line(2, 1, reference="R1", pn="P2",
                                                                               aaf=dt.datetime(2026, 1, 1))])
    feed = rows_df(spark, "aaf_feed", [
        _aaf(1, " R1 ", "2026-02-01 10:00:00", crit=" H "), _aaf(2, "R1", "2026-03-01 10:00:00.5"),
        _aaf(3, "R1", "pendente"), _aaf(4, "R1", "2026-04-01 10:00:00", flag="YES"),
    ])
    fill = {r["id"]: r for r in enrichment.apply_aaf(lines, feed, NOW).collect()}
    assert (fill[1]["aaf"], fill[1]["criticality"], fill[1]["aaf_updated_at"]) == (
        dt.datetime(2026, 2, 1, 10), "H", NOW)
    assert fill[2]["aaf"] == dt.datetime(2026, 1, 1) and fill[2]["aaf_updated_at"] is None
    over = {r["id"]: r for r in enrichment.apply_aaf(lines, feed, NOW, overwrite=True).collect()}
    # The flagged row still counts: the import uses the whole feed.
    assert over[1]["aaf"] == dt.datetime(2026, 4, 1, 10) and over[2]["aaf"] == dt.datetime(2026, 4, 1, 10)


def test_aaf_staging_and_reconcile(spark):
    lines = rows_df(spark, "receipt_lines", [
        line(1, 1, reference="R1", aaf=dt.datetime(2026, 2, 1, 10), aaf_updated_at=dt.datetime(2026, 7, 1, 9)),
        line(2, 1, reference="R1", pn="P2", aaf=dt.datetime(2026, 2, 1, 10)),
        line(3, 1, reference="R1", pn="P3"),
    ])
    feed = rows_df(spark, "aaf_feed", [
        _aaf(1, " R1", "2026-02-01 10:00:00 "), _aaf(2, "R9", "2026-02-01 10:00:00"),
        _aaf(3, "R1", "x", flag="YES"), _aaf(4, "R1", "x", code="GRN No"), _aaf(5, "R8", None, flag=None),
    ])
    staged = enrichment.stage_aaf_feed(feed, NOW)
    assert sorted(r["seq"] for r in staged.collect()) == [1, 2, 5]
    got = {(r["seq"], r["line_id"]): (r["result"], r["note"]) for r in
           enrichment.reconcile_aaf(staged, lines, NOW.date()).collect()}
    assert got == {
        (1, 1): ("ATUALIZADO", "AAF atualizado hoje"), (1, 2): ("OK", ""), (1, 3): ("DIVERGENTE", "AAF diferente"),
        (2, None): ("DIVERGENTE", "AAF diferente"), (5, None): ("OK", ""),
    }


def test_patches_last_usable_value_wins_and_empty_patch_is_rejected(spark):
    lines = rows_df(spark, "receipt_lines", [line(1, 1, rnc="old"), line(2, 1, status="E")])
    patches = spark.createDataFrame([
        ("R1", "W1", "P1", 1, "5/1/2026", "", "", "", "RNC-1", ""),
        ("R1", "W1", "P1", 2, "31/02/2026", "", "", "", "", ""),
        ("R1", "W1", "P1", 3, "", "", "", "", "", ""),
        ("R1", "W1", "P1", 4, "", "  /  /    ", "07/03/2026", "01/02/2026", "", "G9"),
    ], "reference string, waybill string, pn string, patch_order long, grn1 string, grn3 string, "
       "process_date string, aaf string, rnc string, grn string")
    patched, rejected = enrichment.patch_receipt_fields(lines, patches)
    rows = {r["id"]: r for r in patched.collect()}
    for i in (1, 2):
        assert rows[i]["grn1"] == dt.date(2026, 1, 5) and rows[i]["rnc"] == "RNC-1"
        assert rows[i]["process_date"] == dt.date(2026, 3, 7) and rows[i]["aaf"] == dt.datetime(2026, 2, 1)
        assert rows[i]["grn3"] is None and rows[i]["grn"] == "G9"
    assert [r["patch_order"] for r in rejected.collect()] == [3]


def test_operator_assignment_needs_a_live_line(spark):
    lines = rows_df(spark, "receipt_lines", [
        line(1, 1, reference="R1", status="E"), line(2, 1, reference="R1", pn="P2", status="A"),
        line(3, 1, reference="R2", status="E"), line(4, 1, reference=" R3 ", status=None),
    ])
    cmds = spark.createDataFrame([("R1", "W1", "9"), ("R2", "W1", "9"), ("R3", "W1", "7")],
                                 "reference string, waybill string, operator_id string")
    assigned = {r["id"]: r["operator_id"] for r in lifecycle.assign_operator(lines, cmds).collect()}
    assert assigned == {1: "9", 2: "9", 3: None, 4: None}
    forced = {r["id"]: r["operator_id"] for r in lifecycle.set_operator(lines, cmds).collect()}
    assert forced == {1: "9", 2: "9", 3: "9", 4: "7"}


def test_close_and_reopen(spark):
    lines = rows_df(spark, "receipt_lines", [line(1, 1), line(2, 1, reference="R2", ended_at=dt.datetime(2026, 1, 1))])
    log = rows_df(spark, "scan_log", [dict(id=1, line_id=1, reference="R1", waybill="W1", pn="P1", user_id=7),
                                      dict(id=2, line_id=1, reference="R1", waybill="W1", pn="P1", user_id=8)])
    shipments = spark.createDataFrame([("R1", "W1"), ("R9", "W9")], "reference string, waybill string")
    closed = {r["id"]: r["ended_at"] for r in lifecycle.close_shipments(lines, shipments, NOW).collect()}
    assert closed == {1: NOW, 2: dt.datetime(2026, 1, 1)}
    user_cmd = spark.createDataFrame([("R1", "W1", 7)], "reference string, waybill string, user_id long")
    by_user = {r["id"]: r["ended_at"] for r in lifecycle.close_user_scans(log, user_cmd, NOW).collect()}
    assert by_user == {1: NOW, 2: None}
    _l, _g, counts = lifecycle.reopen_shipments(lines, log, shipments)
    got = {(r["reference"], r["line_rows"], r["log_rows"], r["total"]) for r in counts.collect()}
    assert got == {("R1", 1, 2, 3), ("R9", 0, 0, 0)}


def test_mark_printed_uses_both_ids_independently(spark):
    lines = rows_df(spark, "receipt_lines", [line(1, 1), line(2, 1, pn="P2")])
    log = rows_df(spark, "scan_log", [dict(id=10, line_id=1, reference="R1", waybill="W1", pn="P1")])
    cmds = spark.createDataFrame([(10, 2, "T", 2, "Q10")],
                                 "log_id long, line_id long, print_flag string, print_qty int, qrcode string")
    next_lines, next_log = lifecycle.mark_printed(lines, log, cmds)
    assert {r["id"]: r["print_flag"] for r in next_lines.collect()} == {1: None, 2: "T"}
    row = next_log.collect()[0]
    assert (row["print_flag"], row["print_qty"], row["qrcode"]) == ("T", 2, "Q10")


def _users(spark):
    # Made-up users for the test.
    return rows_df(spark, "users", [
        dict(id=1, name="Ana", user_type="operator", status="A", has_password=True),
        dict(id=2, name="Ana", user_type="lead", status="I", has_password=False),
        dict(id=3, name="BRUNO", user_type="operator", status="E", has_password=True),
        dict(id=4, name="Caio", user_type="operator", status=None, has_password=True),
    ])


def test_user_listings_and_lookup(spark):
    u = _users(spark)
    assert [r["id"] for r in users.list_users(u).collect()] in ([1, 2], [2, 1])
    assert [r["id"] for r in users.export_sync_users(u).collect()] == [1]
    names = spark.createDataFrame([("Ana",), ("BRUNO",), ("Nobody Here",)], "name string")
    got = {r["name"]: (r["found"], r["user_id"]) for r in users.lookup_users(names, u).collect()}
    assert got == {"Ana": (True, 1), "BRUNO": (False, None), "Nobody Here": (False, None)}


def test_save_block_and_upkeep(spark):
    u = _users(spark)
    cmds = spark.createDataFrame([
        (1, "insert", None, "Ana", "operator"), (2, "update", 3, "BRUNO", "lead"), (3, "update", 1, "Bob", "lead"),
        (4, "delete", 1, "Ana", None),
    ], "cmd int, mode string, id long, name string, user_type string")
    next_users, actions = users.save_users(u, cmds, NOW)
    assert {r["cmd"]: r["action"] for r in actions.collect()} == {1: "inserted", 2: "updated", 3: "no_match",
                                                                  4: "rejected"}
    rows = {r["id"]: r for r in next_users.collect()}
    assert rows[3]["user_type"] == "lead" and rows[5]["name"] == "Ana" and rows[5]["status"] == "I"
    blocked = {r["id"]: r["status"] for r in users.block_users(u, spark.createDataFrame([(1,), (99,)], "id long"),
                                                               NOW).collect()}
    assert blocked == {1: "E", 2: "I", 3: "E", 4: None}
    day = spark.createDataFrame([
        (1, "update", 4, "Caio", "lead"), (2, "block", 4, None, None), (3, "update", 4, "Caio", "operator"),
        (4, "purge", 1, None, None), (5, "block", 99, None, None),
    ], "seq long, mode string, id long, name string, user_type string")
    upkept, acts, history = users.upkeep_users(u, day, NOW)
    assert {r["seq"]: r["action"] for r in acts.collect()} == {1: "updated", 2: "blocked", 3: "updated",
                                                               4: "rejected", 5: "no_match"}
    changes = sorted((r["seq"], r["field"], r["old_value"], r["new_value"]) for r in history.collect())
    assert changes == [(1, "user_type", "operator", "lead"), (2, "status", None, "E"),
                       (3, "user_type", "lead", "operator")]
    final = {r["id"]: (r["user_type"], r["status"]) for r in upkept.collect()}
    assert final[4] == ("operator", "E")


def test_feed_intake_quarantines_missing_and_mistyped_fields(spark):
    folder = tempfile.mkdtemp(prefix="dockyard-feed-")
    # Made-up upload records for the test, including deliberately broken ones.
    records = [
        {"seq": 1, "line_id": 5, "pn": "P1", "reference": "R1", "waybill": "W1", "qty": 2.5},
        {"seq": 2, "line_id": 5, "pn": "P1", "reference": "R1"},
        {"seq": 3, "line_id": "five", "pn": "P1", "reference": "R1", "waybill": "W1"},
        {"seq": 4, "line_id": 0, "pn": "P2", "reference": "R1", "waybill": "W1", "damaged": True, "volume": 3},
    ]
    with open(os.path.join(folder, "part-0.json"), "w") as fh:
        fh.write("\n".join(json.dumps(r) for r in records) + "\n")
    report, quarantine, typed = feeds.intake(spark, {"scans": folder})
    assert {r["seq"]: r["valid"] for r in report.collect()} == {1: True, 2: False, 3: False, 4: True}
    problems = {r["seq"]: r["problems"] for r in quarantine.collect()}
    assert problems == {2: ["waybill"], 3: ["line_id"]}
    rows = {r["seq"]: r for r in typed["scans"].collect()}
    assert rows[1]["qty"] == D("2.5") and rows[1]["damaged"] is False and rows[1]["description"] == ""
    assert rows[4]["qty"] == D(0) and rows[4]["volume"] == 3


def test_listing_export_round_trip_keeps_nulls(spark):
    lines = rows_df(spark, "receipt_lines", [line(1, D("1.2345"), revised=None, grn1=dt.date(2026, 1, 5),
                                                  created_at=dt.datetime(2026, 1, 5, 8, 9, 10, 500))])
    out = os.path.join(tempfile.mkdtemp(prefix="dockyard-listing-"), "listing")
    sinks.export_listing(lines, out)
    text = "".join(open(os.path.join(out, f)).read() for f in sorted(os.listdir(out)) if f.endswith(".json"))
    objects = [json.loads(t) for t in text.splitlines() if t.strip()]
    assert len(objects) == 1
    obj = objects[0]
    assert set(obj) == set(sinks.LISTING_FIELDS) and obj["revised_qty"] is None and obj["ended_at"] is None
    assert obj["grn1"] == "05/01/2026" and obj["created_at"] == "05/01/2026 08:09:10"
    assert D(str(obj["qty"])) == D("1.2345")


def test_manifest_upload_quarantines_mistyped_and_corrupt_records(spark):
    folder = tempfile.mkdtemp(prefix="dockyard-manifest-")
    # Made-up upload lines for the test; the last one is deliberately not JSON.
    text = "\n".join([
        json.dumps({"seq": 1, "pn": "P1", "description": "d", "reference": "R1", "qty": 3.5, "waybill": "W1",
                    "process_lines": "2"}),
        json.dumps({"seq": 2, "pn": "P1", "description": "d", "reference": "R1", "qty": "lots", "waybill": "W1",
                    "process_lines": "2"}),
        '{"seq": 3, "pn": "P1", "descr',
    ]) + "\n"
    with open(os.path.join(folder, "part-0.json"), "w") as fh:
        fh.write(text)
    typed, bad = feeds.read_feed(spark, "manifest_feed", folder)
    assert [(r["seq"], r["qty"]) for r in typed.collect()] == [(1, D("3.5"))]
    problems = sorted((r["seq"] is None, tuple(r["problems"])) for r in bad.collect())
    assert problems == [(False, ("qty",)),
                        (True, ("pn", "description", "reference", "qty", "waybill", "process_lines"))]
