"""Ledger jobs: allocate a batch of counts, write label rows, post balances,
open undeclared lines and quarantine rejected counts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockyard.functions.sequencing import assign_consecutive_ids, equal_blocks, max_id
from dockyard.operators import audit, ledger
from dockyard.plans import settings as cfg
from dockyard.sources import store
from dockyard.sources.tables import Tables, conform


def scan_allocation_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Standard, excess and undeclared split of every count of the batch, in arrival order."""
    t = Tables(spark, base_dir)
    return ledger.allocation_report(ledger.allocate_scans(t.scans, t.receipt_lines))


SCAN_ALLOCATION_SQL = """
WITH c AS (
  SELECT s.seq, s.line_id, s.qty AS q, coalesce(l.qty, 0) AS p, coalesce(l.revised_qty, 0) AS b0,
    CASE WHEN s.line_id = 0 THEN 'new_line'
         WHEN l.id IS NULL OR l.status IS NOT DISTINCT FROM 'E'
           OR NOT coalesce(l.reference = s.reference AND l.waybill = s.waybill AND l.pn = s.pn, false)
         THEN 'rejected' ELSE 'allocated' END AS outcome
  FROM scans s LEFT JOIN receipt_lines l ON l.id = s.line_id),
a AS (
  SELECT *, b0 + coalesce(sum(q) OVER (PARTITION BY line_id ORDER BY seq
                          ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS b
  FROM c WHERE outcome = 'allocated'),
d AS (SELECT *, b + q - p AS d FROM a)
SELECT seq, line_id, outcome, CAST(b AS DECIMAL(18,4)) AS counted_before,
  CAST(CASE WHEN p <= 0 THEN 0 WHEN d <= 0 THEN q WHEN d >= q THEN 0 ELSE q - d END AS DECIMAL(18,4)) AS standard_qty,
  CAST(CASE WHEN p <= 0 OR d <= 0 THEN 0 ELSE d END AS DECIMAL(18,4)) AS excess_qty,
  CAST(CASE WHEN p <= 0 THEN q ELSE 0 END AS DECIMAL(18,4)) AS undeclared_qty,
  CASE WHEN p <= 0 THEN 'F' WHEN d <= 0 THEN 'N' WHEN d >= q THEN 'L' ELSE 'NL' END AS labels
FROM d
UNION ALL
SELECT seq, line_id, outcome,
  CASE WHEN outcome = 'new_line' THEN CAST(0 AS DECIMAL(18,4)) END,
  CASE WHEN outcome = 'new_line' THEN CAST(0 AS DECIMAL(18,4)) END,
  CASE WHEN outcome = 'new_line' THEN CAST(0 AS DECIMAL(18,4)) END,
  CASE WHEN outcome = 'new_line' THEN CAST(q AS DECIMAL(18,4)) END,
  CASE WHEN outcome = 'new_line' THEN 'F' END
FROM c WHERE outcome <> 'allocated'
"""


def scan_rejects_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts that cannot be posted, quarantined with their full input row and the reason."""
    t = Tables(spark, base_dir)
    quarantined = store.publish(ledger.scan_rejects(t.scans, t.receipt_lines), "scan_quarantine")
    return quarantined.select("seq", "line_id", "reason")


SCAN_REJECTS_SQL = """
SELECT s.seq, s.line_id,
  CASE WHEN l.id IS NULL THEN 'unknown_id' WHEN l.status = 'E' THEN 'deleted_line' ELSE 'key_mismatch' END AS reason
FROM scans s LEFT JOIN receipt_lines l ON l.id = s.line_id
WHERE s.line_id <> 0 AND (l.id IS NULL OR l.status IS NOT DISTINCT FROM 'E'
  OR NOT coalesce(l.reference = s.reference AND l.waybill = s.waybill AND l.pn = s.pn, false))
"""


def undeclared_lines_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """New lines opened by counts of items that were not on the manifest."""
    t = Tables(spark, base_dir)
    new_lines = ledger.undeclared_lines(t.scans, max_id(t.receipt_lines), cfg.RUN_TIME)
    return new_lines.select(
        "seq", "id", "reference", "waybill", "pn", "qty", "revised_qty", "undeclared_qty", "damaged_qty",
        "label_type", "status", "class_code", "volume", "user_ids",
    )


UNDECLARED_LINES_SQL = """
SELECT seq, (SELECT coalesce(max(id), 0) FROM receipt_lines) + row_number() OVER (ORDER BY seq) AS id,
  regexp_replace(reference, '^\\s+|\\s+$', '', 'g') AS reference,
  regexp_replace(waybill, '^\\s+|\\s+$', '', 'g') AS waybill, pn,
  CAST(0 AS DECIMAL(18,4)) AS qty, qty AS revised_qty, qty AS undeclared_qty,
  CASE WHEN coalesce(damaged, false) THEN qty ELSE CAST(0 AS DECIMAL(18,4)) END AS damaged_qty,
  'F' AS label_type, 'I' AS status, CAST(NULL AS VARCHAR) AS class_code, volume,
  CASE WHEN coalesce(regexp_replace(user_id, '^\\s+|\\s+$', '', 'g'), '') <> ''
       THEN [regexp_replace(user_id, '^\\s+|\\s+$', '', 'g')] ELSE CAST([] AS VARCHAR[]) END AS user_ids
FROM scans WHERE line_id = 0
"""


def numbered_label_rows(t: Tables, allocated: DataFrame, new_lines: DataFrame, now: dt.datetime) -> DataFrame:
    """Label rows with log ids after the current maximum, in (seq, part) order.

    The order key is about twice ``seq``, so its blocks come from the
    written allocation instead of another pass over the label rows.
    """
    rows = ledger.scan_log_rows(allocated, new_lines, now)
    ordered = rows.withColumn("_order", F.col("seq") * 2 + F.col("part") - 1)
    blocks = equal_blocks(allocated, "seq").scaled(2)
    return assign_consecutive_ids(ordered, "_order", max_id(t.scan_log), "id", blocks=blocks).drop("_order")


LABEL_ROW_COLUMNS = [
    "seq", "part", "line_id", "reference", "waybill", "pn", "label_type", "qty", "revised_qty", "released_qty",
    "standard_qty", "excess_qty", "undeclared_qty", "damaged_qty", "volume", "user_id", "print_flag", "status",
    "created_at",
]


def publish_allocation(t: Tables) -> DataFrame:
    """Classify and allocate the batch, publishing each step so later steps read written tables."""
    classified = store.publish(ledger.classify_scans(t.scans, t.receipt_lines), "classified_scans")
    return store.publish(ledger.allocate_classified(classified), "scan_allocation")


def label_rows_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Label rows a batch of counts appends to the scan log, with new log ids."""
    t = Tables(spark, base_dir)
    allocated = publish_allocation(t)
    new_lines = store.publish(ledger.undeclared_lines(t.scans, max_id(t.receipt_lines), cfg.RUN_TIME),
                              "undeclared_lines")
    rows = numbered_label_rows(t, allocated, new_lines, cfg.RUN_TIME)
    appended = store.add_rows(conform(rows, "scan_log", keep=["seq", "part"]), "scan_log", t.folders("scan_log"))
    return appended.select(*LABEL_ROW_COLUMNS)


POSTED_COLUMNS = [
    "id", "revised_qty", "standard_qty", "excess_qty", "undeclared_qty", "damaged_qty", "volume", "started_at",
    "description", "position", "class_code", "label_type", "status", "print_flag", "user_ids",
]


def scan_posting_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Post a batch of counts: balances, label rows, undeclared lines and the audit row.

    The allocation is written once and read back, so the label rows, the
    posted balances and the new lines all derive from one computation.
    """
    t = Tables(spark, base_dir)
    with audit.audited("scan_posting", cfg.RUN_TIME, spark, store.append) as elapsed:
        allocated = publish_allocation(t)
        new_lines = store.publish(
            ledger.undeclared_lines(t.scans, max_id(t.receipt_lines), cfg.RUN_TIME), "undeclared_lines"
        )
        rows = numbered_label_rows(t, allocated, new_lines, cfg.RUN_TIME)
        store.add_rows(conform(rows, "scan_log"), "scan_log", t.folders("scan_log"))
        posted = conform(ledger.post_scans(t.receipt_lines, allocated, cfg.RUN_TIME, every=True), "receipt_lines",
                         keep=["posted"])
        next_lines = store.publish(posted.unionByName(
            conform(new_lines.withColumn("posted", F.lit(False)), "receipt_lines", keep=["posted"])), "receipt_lines")
        posted = store.publish(next_lines.filter("posted").drop("posted"), "posted_lines")
    actions = allocated.select(
        F.lit("scan_posting").alias("operation"),
        F.when(F.col("outcome") == "new_line", "inserted").when(F.col("outcome") == "allocated", "updated")
        .otherwise("rejected").alias("action"),
    )
    store.append(audit.audit_runs(actions, cfg.RUN_TIME, {"scan_posting": elapsed()}), "run_audit")
    return posted.select(*POSTED_COLUMNS)


_STRIP_SQL = "regexp_replace({0}, '^\\s+|\\s+$', '', 'g')"

# The allocation with the scan's own columns and the line's stored volume,
# as the shared base of the label-row and posting statements.
_ALLOCATED_SCANS_SQL = f"""
WITH a AS ({SCAN_ALLOCATION_SQL}),
s AS (SELECT sc.*, l.volume AS line_volume FROM scans sc LEFT JOIN receipt_lines l ON l.id = sc.line_id)
SELECT a.seq, a.line_id, a.outcome, a.counted_before, a.standard_qty AS std, a.excess_qty AS exc,
  a.undeclared_qty AS und, a.labels, s.qty, s.volume, s.line_volume, s.reference, s.waybill, s.pn, s.description,
  s.position, s.class_code, coalesce(s.damaged, false) AS damaged, {_STRIP_SQL.format('s.user_id')} AS token
FROM a JOIN s USING (seq)
"""

LABEL_ROWS_SQL = f"""
WITH x AS ({_ALLOCATED_SCANS_SQL}),
n AS (SELECT seq, (SELECT coalesce(max(id), 0) FROM receipt_lines) + row_number() OVER (ORDER BY seq) AS new_id
      FROM x WHERE outcome = 'new_line'),
v AS (SELECT x.*, CASE WHEN outcome = 'new_line' THEN volume
        ELSE greatest(coalesce(line_volume, 0), max(volume) OVER (PARTITION BY line_id ORDER BY seq
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)) END AS run_volume
      FROM x WHERE outcome = 'allocated'
      UNION ALL SELECT x.*, volume FROM x WHERE outcome = 'new_line'),
p AS (
  SELECT v.*, 1 AS part, CASE WHEN labels = 'NL' THEN 'N' ELSE labels END AS label,
    CASE WHEN labels = 'NL' THEN std ELSE qty END AS rev,
    std AS s_share, CASE WHEN labels = 'NL' THEN 0 ELSE exc END AS e_share,
    CASE WHEN labels = 'NL' THEN 0 ELSE und END AS u_share
  FROM v
  UNION ALL
  SELECT v.*, 2, 'L', exc, 0, exc, 0 FROM v WHERE labels = 'NL')
SELECT p.seq, p.part, coalesce(n.new_id, p.line_id) AS line_id, {_STRIP_SQL.format('p.reference')} AS reference,
  {_STRIP_SQL.format('p.waybill')} AS waybill, {_STRIP_SQL.format('p.pn')} AS pn,
  CASE WHEN p.damaged THEN 'A' ELSE p.label END AS label_type, p.qty, CAST(p.rev AS DECIMAL(18,4)) AS revised_qty,
  p.qty AS released_qty, CAST(p.s_share AS DECIMAL(18,4)) AS standard_qty, CAST(p.e_share AS DECIMAL(18,4)) AS excess_qty,
  CAST(p.u_share AS DECIMAL(18,4)) AS undeclared_qty,
  CASE WHEN p.damaged THEN p.qty ELSE CAST(0 AS DECIMAL(18,4)) END AS damaged_qty, CAST(p.run_volume AS INTEGER) AS volume,
  TRY_CAST(p.token AS BIGINT) AS user_id, 'F' AS print_flag, 'I' AS status,
  TIMESTAMP '2026-07-01 00:00:00' AS created_at
FROM p LEFT JOIN n USING (seq)
"""

SCAN_POSTING_SQL = f"""
WITH x AS ({_ALLOCATED_SCANS_SQL}),
acc AS (SELECT * FROM x WHERE outcome = 'allocated'),
g AS (
  SELECT line_id, sum(qty) AS add_rev, sum(std) AS add_std, sum(exc) AS add_exc, sum(und) AS add_und,
    sum(CASE WHEN damaged THEN qty END) AS add_dmg, max(volume) AS max_vol,
    arg_max_null(description, seq) AS description, arg_max_null(position, seq) AS position,
    arg_max_null(class_code, seq) AS class_code, arg_max(damaged, seq) AS last_damaged
  FROM acc GROUP BY line_id),
t AS (SELECT line_id, token, min(seq) AS first_seq FROM acc WHERE token IS NOT NULL AND token <> ''
      GROUP BY line_id, token),
tl AS (SELECT line_id, list(token ORDER BY first_seq) AS toks FROM t GROUP BY line_id)
SELECT l.id,
  CAST(coalesce(l.revised_qty, 0) + g.add_rev AS DECIMAL(18,4)) AS revised_qty,
  CAST(coalesce(l.standard_qty, 0) + g.add_std AS DECIMAL(18,4)) AS standard_qty,
  CAST(coalesce(l.excess_qty, 0) + g.add_exc AS DECIMAL(18,4)) AS excess_qty,
  CAST(coalesce(l.undeclared_qty, 0) + g.add_und AS DECIMAL(18,4)) AS undeclared_qty,
  CASE WHEN g.add_dmg IS NOT NULL THEN CAST(coalesce(l.damaged_qty, 0) + g.add_dmg AS DECIMAL(18,4))
       ELSE l.damaged_qty END AS damaged_qty,
  CAST(greatest(coalesce(l.volume, 0), g.max_vol) AS INTEGER) AS volume,
  coalesce(l.started_at, TIMESTAMP '2026-07-01 00:00:00') AS started_at,
  g.description, g.position, g.class_code, CASE WHEN g.last_damaged THEN 'A' ELSE 'N' END AS label_type,
  'A' AS status, 'F' AS print_flag,
  list_concat(list_filter(coalesce(l.user_ids, []), lambda u: u <> '0'),
    list_filter(coalesce(tl.toks, []),
                lambda u: NOT list_contains(list_filter(coalesce(l.user_ids, []), lambda w: w <> '0'), u))) AS user_ids
FROM receipt_lines l JOIN g ON g.line_id = l.id LEFT JOIN tl ON tl.line_id = l.id
"""
