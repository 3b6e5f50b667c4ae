"""Imports, catalog upkeep and cleansing: the hand-worked cases."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from dockyard.functions.cleansing import clean_dates, clean_quantities
from dockyard.operators import catalog
from tests.builders import line, rows_df

NOW = dt.datetime(2026, 7, 1)
D = Decimal


def _manifest(spark, rows):
    return rows_df(spark, "manifest_feed", rows)


def _inbound_row(seq, pn, qty, **kw):
    row = dict(seq=seq, kind="A020", flag="", field01="F", pn=pn, description="desc", qty=qty, reference="R1",
               waybill="W1", process_lines="1", use_pn_as_description=False)
    row.update(kw)
    return row


def test_clean_quantities_rules(spark):
    values = ["1.234,56", "1.5", "", None, "abc", " 12 \r\n", "7,5", "--", "1,2,3"]
    feed = rows_df(spark, "inbound_feed", [_inbound_row(i, "P", v, process_lines="12,0") for i, v in enumerate(values)])
    got = {r["seq"]: (r["qty_value"], r["ok"]) for r in clean_quantities(feed).collect()}
    assert got[0] == (D("1234.56"), True) and got[1] == (D(15), True)
    assert got[2] == (D(0), True) and got[3] == (D(0), True)
    assert got[4] == (None, False) and got[7] == (None, False) and got[8] == (None, False)
    assert got[5] == (D(12), True) and got[6] == (D("7.5"), True)
    assert {r["process_lines_int"] for r in clean_quantities(feed).collect()} == {12}


def test_clean_dates_rules(spark):
    texts = ["05/01/2026", "5/1/2026", "31/02/2026", "", "   ", "  /  /    ", "null", "NULL", None, "2026-01-05"]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "seq long, d string")
    got = {r["seq"]: r["value"] for r in clean_dates(df, "seq", ["d"]).collect()}
    assert got[0] == dt.date(2026, 1, 5) and got[1] == dt.date(2026, 1, 5)
    assert all(got[i] is None for i in range(2, 10))


def _products(spark, rows):
    return rows_df(spark, "products", rows)


def test_dedupe_takes_each_maximum_independently(spark):
    feed = rows_df(spark, "catalog_feed", [
        dict(seq=1, pn="P1", description="a", position="Z"), dict(seq=2, pn="P1", description="b", position="Y"),
        dict(seq=3, pn="  ", description="c"), dict(seq=4, pn="p1", description="q"),
    ])
    got = {r["pn"]: (r["description"], r["position"]) for r in catalog.dedupe_catalog(feed).collect()}
    assert got == {"P1": ("b", "Z"), "p1": ("q", None)}


def test_merge_overwrites_unchanged_and_skips_deleted_parts(spark):
    products = _products(spark, [
        dict(id=1, pn="BOLT", description="Bolt", status="A"),
        dict(id=2, pn="GONE", description="x", status="E"),
        dict(id=3, pn="NUT", description="nut", status="I"),
        dict(id=4, pn="NUT", description="old", status="E"),
    ])
    feed = rows_df(spark, "catalog_feed", [
        dict(seq=1, pn="BOLT", description=" BOLT "), dict(seq=2, pn="GONE", description="y"),
        dict(seq=3, pn="NEW2", description="n2"), dict(seq=4, pn="NEW1", description="n1"),
        dict(seq=0, pn="NEW1", description="n0"), dict(seq=5, pn="NUT", description="Nut2"),
    ])
    next_products, diff, counts = catalog.merge_catalog(products, feed, NOW)
    actions = {(r["pn"], r["product_id"]): r["action"] for r in diff.collect()}
    assert actions == {("BOLT", 1): "unchanged", ("NUT", 3): "changed", ("NEW1", None): "new",
                       ("NEW2", None): "new"}
    rows = {r["id"]: r for r in next_products.collect()}
    assert (rows[1]["description"], rows[1]["status"], rows[1]["updated_at"]) == (" BOLT ", "A", NOW)
    assert rows[2]["status"] == "E" and rows[2]["description"] == "x"
    assert rows[4]["description"] == "old"
    assert {rows[5]["pn"], rows[6]["pn"]} == {"NEW1", "NEW2"} and rows[5]["pn"] == "NEW1"
    assert rows[5]["description"] == "n1" and rows[5]["status"] == "I"
    assert {r["count_name"]: r["n"] for r in counts.collect()} == {"received": 6, "unchanged": 1, "changed": 1,
                                                                   "new": 2}


def test_register_positions_modes(spark):
    products = _products(spark, [dict(id=i, pn=f"P{i}", position=p) for i, p in
                                 enumerate(["A-1", "A-1", " ", None, "B-2", "C-3 "])])
    registry = spark.createDataFrame([("B-2",), (None,), ("",)], "position string")
    added = sorted(r["position"] for r in catalog.register_positions(products, registry).collect()
                   if r["position"])
    assert added == ["A-1", "B-2", "C-3 "]
    assert catalog.register_positions(products, registry, mode="blank").count() == 3


def test_backfill_fills_blank_bins_and_classes_independently(spark):
    products = _products(spark, [dict(id=1, pn="P1", position=" ", class_code="K1"),
                                 dict(id=2, pn="P1", position="B-1", class_code=None, status="E")])
    lines = rows_df(spark, "receipt_lines", [line(1, 1, position="", class_code="X"), line(2, 1, position=None,
                                                                                        pn="P2")])
    got = {r["id"]: r for r in catalog.backfill_from_catalog(lines, products).collect()}
    assert (got[1]["position"], got[1]["class_code"], got[1]["position_filled"], got[1]["class_filled"]) == (
        "B-1", "X", True, False)
    assert got[2]["position"] is None and not got[2]["position_filled"]


def _manifest_model(lines, feed, start_id):
    """Apply manifest rows one at a time against a growing table."""
    table = [dict(l) for l in lines]
    next_id = start_id
    out = {}
    for row in sorted(feed, key=lambda r: r["seq"]):
        key = (row["reference"].strip(), row["waybill"].strip(), row["pn"].strip())
        live = [l for l in table if (l["reference"], l["waybill"], l["pn"]) == key and l["status"] not in (None, "E")]
        if not live:
            next_id += 1
            table.append(dict(id=next_id, reference=key[0], waybill=key[1], pn=key[2], revised_qty=D(0), status="I"))
            out[row["seq"]] = ("inserted", next_id)
            continue
        m = min(live, key=lambda l: l["id"])
        if m["revised_qty"] is not None and m["revised_qty"] == 0 and m["status"] == "I":
            for l in live:
                l["status"] = "A"
            out[row["seq"]] = ("updated", m["id"])
        else:
            out[row["seq"]] = ("ignored", None)
    return out


def test_catalog_merge_matches_sql_apart_from_new_ids(spark):
    from pyspark.sql import functions as F
    from dockyard.plans import catalog as catalog_jobs
    from dockyard.sources.tables import Tables
    from tests.conftest import sf_dir
    from tests.oracle import assert_same_rows, duck_rows, spark_rows
    for folder in ("sf0.01", "odd"):
        t = Tables(spark, sf_dir(folder))
        top = t.products.agg(F.max("id")).first()[0]
        merged, _diff, _counts = catalog.merge_catalog(t.products, t.catalog_feed, NOW)
        new_ids = [r["id"] for r in merged.filter(F.col("id") > top).collect()]
        assert len(new_ids) == len(set(new_ids))
        actual = merged.withColumn("id", F.when(F.col("id") <= top, F.col("id")))
        assert_same_rows(spark_rows(actual), duck_rows(sf_dir(folder), catalog_jobs.CATALOG_MERGE_WITHOUT_NEW_IDS_SQL),
                         f"catalog_merge {folder}")
