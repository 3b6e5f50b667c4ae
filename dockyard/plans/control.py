"""Control jobs: misplaced stock, bin stock, bookings, shortages, rebuilt balances, shift plans and the archive."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockyard.operators import archive, audit, ledger, shifts, shortages, stock
from dockyard.plans import settings as cfg
from dockyard.plans.reports import CURRENT_PRODUCTS_SQL
from dockyard.plans.tracking import EVENT_TIME, LABEL_BIN_HISTORY_SQL
from dockyard.sources import store
from dockyard.sources.tables import Tables, conform

_LIVE = "status IS NOT NULL AND status <> 'E'"


def misplaced_stock_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stock lying in another bin than the catalog names for its part."""
    t = Tables(spark, base_dir)
    return stock.misplaced_stock(t.scan_log, t.movements, t.products)


MISPLACED_STOCK_SQL = f"""
WITH e AS (SELECT log_id AS id, arg_max(upper(trim(position)), struct_pack(t := {EVENT_TIME}, p := upper(trim(position)))) AS position
           FROM movements WHERE {EVENT_TIME} IS NOT NULL AND trim(coalesce(position, '')) <> '' GROUP BY log_id),
p AS (SELECT pn, upper(trim(position)) AS catalog_position FROM ({CURRENT_PRODUCTS_SQL}) WHERE trim(coalesce(position, '')) <> '')
SELECT g.pn, e.position, p.catalog_position, count(*) AS label_rows,
  CAST(sum(coalesce(g.revised_qty, 0)) AS DECIMAL(28,4)) AS pieces
FROM scan_log g JOIN e USING (id) JOIN p ON p.pn = g.pn
WHERE g.status IS NOT NULL AND g.status <> 'E' AND e.position <> p.catalog_position GROUP BY ALL
"""


def bin_stock_by_day_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Labels that arrived in and left every bin, and what lay there at the end of the day."""
    t = Tables(spark, base_dir)
    return stock.bin_stock_by_day(t.movements, t.scan_log, materialize=store.publish)


BIN_STOCK_BY_DAY_SQL = f"""
WITH s AS (SELECT h.position, CAST(h.arrived_at AS DATE) AS a, CAST(h.left_at AS DATE) AS l, coalesce(g.revised_qty, 0) AS q
           FROM ({LABEL_BIN_HISTORY_SQL}) h JOIN scan_log g ON g.id = h.log_id WHERE g.status IS NOT NULL AND g.status <> 'E'),
d AS (SELECT position, a AS day, 1 AS arrived, 0 AS gone, q FROM s
      UNION ALL SELECT position, l, 0, 1, -q FROM s WHERE l IS NOT NULL),
t AS (SELECT position, day, sum(arrived) AS arrived, sum(gone) AS moved_away, sum(q) AS q FROM d GROUP BY ALL)
SELECT position, day, arrived, moved_away, sum(arrived - moved_away) OVER w AS label_rows,
  CAST(sum(q) OVER w AS DECIMAL(28,4)) AS pieces
FROM t WINDOW w AS (PARTITION BY position ORDER BY day)
"""


def receipt_reconciliation_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Goods counted but not booked, and booked but not counted."""
    t = Tables(spark, base_dir)
    return stock.receipt_reconciliation(t.receipt_lines, t.receipt_feed)


RECEIPT_RECONCILIATION_SQL = f"""
WITH l AS (SELECT trim(reference) AS reference, trim(pn) AS pn, count(*) AS n, sum(coalesce(qty, 0)) AS e,
             sum(coalesce(revised_qty, 0)) AS c FROM receipt_lines WHERE {_LIVE} GROUP BY ALL),
b AS (SELECT trim(file_ref_prefix) AS reference, trim(item) AS pn, count(DISTINCT trim(grn)) AS bookings FROM receipt_feed
      WHERE stock_flag IN ('G', 'S') AND trim(coalesce(grn, '')) <> '' GROUP BY ALL)
SELECT reference, pn, coalesce(n, 0) AS line_count, CAST(coalesce(e, 0) AS DECIMAL(28,4)) AS expected,
  CAST(coalesce(c, 0) AS DECIMAL(28,4)) AS counted, coalesce(bookings, 0) AS bookings,
  CASE WHEN c > 0 AND bookings > 0 THEN 'matched' WHEN c > 0 THEN 'not_booked' WHEN bookings > 0 THEN 'not_counted'
       ELSE 'open' END AS state
FROM l FULL JOIN b USING (reference, pn)
"""


def match_shortages_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where missing goods may have gone: short lines matched with lines counted beyond expectation."""
    return shortages.match_shortages(Tables(spark, base_dir).receipt_lines, materialize=store.publish)


def _overlaps(surplus: str, shortage: str, keys: str) -> str:
    queue = f"SELECT *, sum(n) OVER (PARTITION BY {keys} ORDER BY created_at, id) AS upto FROM"
    return f"""SELECT s.id AS surplus_id, h.id AS shortage_id, s.pn,
      least(s.upto, h.upto) - greatest(s.upto - s.n, h.upto - h.n) AS pieces
    FROM ({queue} {surplus}) s JOIN ({queue} {shortage}) h USING ({keys})
    WHERE least(s.upto, h.upto) > greatest(s.upto - s.n, h.upto - h.n)"""


MATCH_SHORTAGES_SQL = f"""
WITH l AS (SELECT id, trim(reference) AS reference, trim(waybill) AS waybill, trim(pn) AS pn, created_at, ended_at,
             coalesce(revised_qty, 0) - coalesce(qty, 0) AS d FROM receipt_lines WHERE {_LIVE}),
s AS (SELECT *, d AS n FROM l WHERE d > 0), h AS (SELECT *, -d AS n FROM l WHERE d < 0 AND ended_at IS NOT NULL),
near AS ({_overlaps('s', 'h', 'reference, waybill, pn')}),
s2 AS (SELECT * REPLACE (n - coalesce((SELECT sum(pieces) FROM near WHERE surplus_id = id), 0) AS n) FROM s),
h2 AS (SELECT * REPLACE (n - coalesce((SELECT sum(pieces) FROM near WHERE shortage_id = id), 0) AS n) FROM h),
far AS ({_overlaps('(SELECT * FROM s2 WHERE n > 0)', '(SELECT * FROM h2 WHERE n > 0)', 'pn')})
SELECT surplus_id, shortage_id, pn, true AS same_shipment, CAST(pieces AS DECIMAL(28,4)) AS pieces FROM near
UNION ALL SELECT surplus_id, shortage_id, pn, false, CAST(pieces AS DECIMAL(28,4)) FROM far
"""


def rebuild_ledger(t: Tables, now: dt.datetime) -> DataFrame:
    """Recount the balances of all lines from their live labels and make them the current ones."""
    with audit.audited("rebuild_ledger", now, t.spark, store.append) as elapsed:
        balances = store.publish(ledger.rebuild_balances(t.receipt_lines, t.scan_log), "rebuilt_balances")
        store.publish(ledger.with_balances(t.receipt_lines, balances), "receipt_lines")
    actions = balances.select(F.lit("rebuild_ledger").alias("operation"), F.when(F.col("changed"), "updated").otherwise("kept").alias("action"))
    store.append(audit.audit_runs(actions, now, {"rebuild_ledger": elapsed()}, always=True, runs=("rebuild_ledger",)), "run_audit")
    return balances


def rebuild_ledger_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Balances of all lines rebuilt from the labels that still count."""
    return rebuild_ledger(Tables(spark, base_dir), cfg.RUN_TIME)


REBUILD_LEDGER_SQL = f"""
WITH g AS (SELECT line_id, id, coalesce(revised_qty, 0) AS q, label_type,
             coalesce(sum(coalesce(revised_qty, 0)) OVER (PARTITION BY line_id ORDER BY id
                      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS b FROM scan_log WHERE {_LIVE}),
a AS (SELECT l.id, q, g.label_type, coalesce(l.qty, 0) AS p, b + q - coalesce(l.qty, 0) AS d FROM g JOIN receipt_lines l ON l.id = g.line_id),
n AS (SELECT id, sum(q) AS r, sum(CASE WHEN p <= 0 THEN 0 WHEN d <= 0 THEN q WHEN d >= q THEN 0 ELSE q - d END) AS s,
        sum(CASE WHEN p <= 0 OR d <= 0 THEN 0 ELSE d END) AS e, sum(CASE WHEN p <= 0 THEN q ELSE 0 END) AS u,
        sum(q) FILTER (label_type = 'A') AS m FROM a GROUP BY id),
z AS (SELECT l.*, CAST(coalesce(r, 0) AS DECIMAL(18,4)) AS r, CAST(coalesce(s, 0) AS DECIMAL(18,4)) AS s,
        CAST(coalesce(e, 0) AS DECIMAL(18,4)) AS e, CAST(coalesce(u, 0) AS DECIMAL(18,4)) AS u,
        CAST(coalesce(m, 0) AS DECIMAL(18,4)) AS m
      FROM receipt_lines l LEFT JOIN n USING (id) WHERE l.status IS DISTINCT FROM 'E')
SELECT id, r AS revised_qty, s AS standard_qty, e AS excess_qty, u AS undeclared_qty, m AS damaged_qty,
  r <> coalesce(revised_qty, 0) OR s <> coalesce(standard_qty, 0) OR e <> coalesce(excess_qty, 0)
    OR u <> coalesce(undeclared_qty, 0) OR m <> coalesce(damaged_qty, 0) AS changed
FROM z
"""


def plan_shift(t: Tables) -> DataFrame:
    """Share the open shipments out and make the operators those of the current lines."""
    plan = store.publish(shifts.plan_shift(t.receipt_lines, t.users, materialize=store.publish), "shift_plan")
    store.publish(shifts.hand_out(t.receipt_lines, plan), "receipt_lines")
    return plan


def plan_shift_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """All open shipments shared out among the operators at the start of a shift."""
    return plan_shift(Tables(spark, base_dir))


def archive_shipments(t: Tables, before: dt.datetime, now: dt.datetime) -> DataFrame:
    """Move shipments finished before a time from the current tables to ``<table>_archive``, kept by finishing day.

    The archives are complete before any current table is replaced, so a job
    that fails in between loses no row.
    """
    with audit.audited("archive_shipments", now, t.spark, store.append) as elapsed:
        split, summary = archive.split_finished(t.receipt_lines, t.scan_log, t.movements, before, materialize=store.publish)
        summary = store.publish(summary, "archived_shipments")
        for name, (moved, _) in split.items():
            spread = moved.repartition(archive.FINISHED_ON, F.pmod(F.xxhash64(moved.columns[0]), F.lit(8)))
            store.add_rows(spread, f"{name}_archive", by=(archive.FINISHED_ON,))
        for name, (_, rest) in split.items():
            store.publish(conform(rest, name), name)
    rows = F.col("line_rows") + F.col("log_rows") + F.col("event_rows")
    moved = F.coalesce(F.sum(rows), F.lit(0))
    counts = summary.agg(moved.alias("updates"), moved.alias("total")).select(
        F.lit("archive_shipments").alias("operation"), F.lit(0).alias("inserts"), "updates", "total", F.lit(False).alias("failed"))
    store.append(audit.audit_counts(counts, now, {"archive_shipments": elapsed()}, always=True), "run_audit")
    return summary


def archive_shipments_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Archive the shipments finished before the standard cut-off."""
    return archive_shipments(Tables(spark, base_dir), cfg.ARCHIVE_BEFORE, cfg.RUN_TIME)


ARCHIVE_SHIPMENTS_SQL = """
WITH k AS (SELECT *, trim(reference) AS r, trim(waybill) AS w FROM receipt_lines),
s AS (SELECT r, w, CAST(max(ended_at) AS DATE) AS finished_on FROM k GROUP BY ALL
      HAVING count(*) = count(ended_at) AND max(ended_at) < TIMESTAMP '2026-04-01 00:00:00'),
l AS (SELECT k.id, r, w, finished_on FROM k JOIN s USING (r, w)),
g AS (SELECT g.id, r, w FROM scan_log g JOIN l ON l.id = g.line_id),
m AS (SELECT r, w FROM movements m JOIN g ON g.id = m.log_id)
SELECT r AS reference, w AS waybill, finished_on, count(*) AS line_rows,
  (SELECT count(*) FROM g WHERE g.r = l.r AND g.w = l.w) AS log_rows,
  (SELECT count(*) FROM m WHERE m.r = l.r AND m.w = l.w) AS event_rows
FROM l GROUP BY ALL
"""
