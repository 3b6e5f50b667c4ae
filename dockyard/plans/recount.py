"""Recounting shipments: the labels of the shipments in a batch of counts are cancelled, then the batch is posted."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockyard.functions.predicates import ntz
from dockyard.functions.sequencing import max_id
from dockyard.operators import audit, ledger
from dockyard.plans import settings as cfg
from dockyard.plans.ledger import SCAN_ALLOCATION_SQL, numbered_label_rows
from dockyard.sources import store
from dockyard.sources.tables import Tables, conform


def recount_shipments(t: Tables, now: dt.datetime) -> tuple[DataFrame, DataFrame]:
    """Recount the shipments that the batch ``t.scans`` names; returns ``(changed lines, allocated counts)``.

    Cancelled labels and posted counts are signed changes of their lines: the
    cancelled quantities lower the opening balances, from which the counts are
    then allocated in arrival order. The next lines and the next scan log are
    current tables afterwards, and rejected counts are quarantined.
    """
    classified = store.publish(ledger.classify_scans(t.scans, t.receipt_lines), "classified_scans")
    store.publish(classified.filter(F.col("outcome") == "rejected").select(*t.scans.columns, "reason"), "scan_quarantine")
    flagged = ledger.recounted_labels(t.scan_log, classified)
    changes = store.publish(ledger.cancelled_changes(flagged), "recount_cancelled")
    lines = ledger.after_cancelling(t.receipt_lines, changes)

    lowered = changes.select(F.col("id").alias("line_id"), F.col("_d_revised_qty").alias("_less"))
    allocated = store.publish(ledger.allocate_classified(classified, lowered=lowered), "scan_allocation")
    new_lines = store.publish(ledger.undeclared_lines(t.scans, max_id(t.receipt_lines), now), "undeclared_lines")
    posted = conform(ledger.post_scans(lines, allocated, now, every=True), "receipt_lines", keep=["posted"])
    next_lines = store.publish(posted.unionByName(
        conform(new_lines.withColumn("posted", F.lit(False)), "receipt_lines", keep=["posted"])), "receipt_lines")
    store.publish(next_lines.filter("posted").drop("posted"), "posted_lines")
    marked = flagged.select(*[
        F.when(F.col("cancelled"), value).otherwise(F.col(c)).alias(c)
        if (value := {"status": F.lit("E"), "updated_at": ntz(now)}.get(c)) is not None else F.col(c)
        for c in t.scan_log.columns])
    rows = numbered_label_rows(t, allocated, new_lines, now)
    store.publish(marked.unionByName(conform(rows, "scan_log")), "scan_log")

    counted = allocated.filter(F.col("outcome") == "allocated").groupBy(F.col("line_id").alias("id")).agg(
        F.count(F.lit(1)).alias("accepted_scans"))
    touched = changes.select("id", "cancelled_rows").join(counted, "id", "full")
    zero = F.lit(0)
    changed = next_lines.filter(F.col("id") <= max_id(t.receipt_lines)).join(touched, "id").select(
        "id", F.coalesce("cancelled_rows", zero).alias("cancelled_rows"),
        F.coalesce("accepted_scans", zero).alias("accepted_scans"),
        *[F.coalesce(F.col(c), zero).cast(next_lines.schema[c].dataType).alias(c) for c in ledger.QUANTITIES])
    return changed, allocated


def recount_shipments_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Recount the shipments of the day's counts: cancel their live labels, then post the counts to what is left."""
    t = Tables(spark, base_dir)
    with audit.audited("recount_shipments", cfg.RUN_TIME, spark, store.append) as elapsed:
        changed, allocated = recount_shipments(t, cfg.RUN_TIME)
    actions = allocated.select(F.lit("recount_shipments").alias("operation"), F.when(
        F.col("outcome") == "new_line", "inserted").when(F.col("outcome") == "allocated", "updated")
        .otherwise("rejected").alias("action"))
    store.append(audit.audit_runs(actions, cfg.RUN_TIME, {"recount_shipments": elapsed()}), "run_audit")
    return changed


# The allocation statement reads the lines as the cancellation left them.
RECOUNT_SHIPMENTS_SQL = f"""
WITH outcome AS ({SCAN_ALLOCATION_SQL}),
named AS (SELECT DISTINCT s.reference, s.waybill FROM scans s JOIN outcome o USING (seq) WHERE o.outcome <> 'rejected'),
gone AS (SELECT g.line_id AS id, count(*) AS cancelled_rows, sum(coalesce(g.revised_qty, 0)) AS r,
           sum(coalesce(g.standard_qty, 0)) AS s, sum(coalesce(g.excess_qty, 0)) AS e,
           sum(coalesce(g.undeclared_qty, 0)) AS u, sum(coalesce(g.damaged_qty, 0)) AS d
         FROM scan_log g JOIN named n ON n.reference = g.reference AND n.waybill = g.waybill
         WHERE g.status IS NOT NULL AND g.status <> 'E' GROUP BY g.line_id),
lowered AS (SELECT l.* REPLACE (coalesce(l.revised_qty, 0) - coalesce(g.r, 0) AS revised_qty),
              coalesce(l.standard_qty, 0) - coalesce(g.s, 0) AS s1, coalesce(l.excess_qty, 0) - coalesce(g.e, 0) AS e1,
              coalesce(l.undeclared_qty, 0) - coalesce(g.u, 0) AS u1, coalesce(l.damaged_qty, 0) - coalesce(g.d, 0) AS d1,
              coalesce(g.cancelled_rows, 0) AS cancelled_rows
            FROM receipt_lines l LEFT JOIN gone g ON g.id = l.id),
again AS ({SCAN_ALLOCATION_SQL.replace('receipt_lines', 'lowered')}),
added AS (SELECT a.line_id AS id, count(*) AS n, sum(s.qty) AS q, sum(a.standard_qty) AS s, sum(a.excess_qty) AS e,
            sum(a.undeclared_qty) AS u, sum(CASE WHEN s.damaged THEN s.qty ELSE 0 END) AS d
          FROM again a JOIN scans s USING (seq) WHERE a.outcome = 'allocated' GROUP BY a.line_id)
SELECT l.id, l.cancelled_rows, coalesce(a.n, 0) AS accepted_scans,
  CAST(l.revised_qty + coalesce(a.q, 0) AS DECIMAL(18,4)) AS revised_qty,
  CAST(l.s1 + coalesce(a.s, 0) AS DECIMAL(18,4)) AS standard_qty,
  CAST(l.e1 + coalesce(a.e, 0) AS DECIMAL(18,4)) AS excess_qty,
  CAST(l.u1 + coalesce(a.u, 0) AS DECIMAL(18,4)) AS undeclared_qty,
  CAST(l.d1 + coalesce(a.d, 0) AS DECIMAL(18,4)) AS damaged_qty
FROM lowered l LEFT JOIN added a ON a.id = l.id WHERE l.cancelled_rows > 0 OR a.n > 0
"""
