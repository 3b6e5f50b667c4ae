"""Report jobs over receipt lines, label rows, movements and users."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockyard.functions.cleansing import format_report_dates
from dockyard.operators import catalog, movements, reports, users
from dockyard.plans import settings as cfg
from dockyard.sources.tables import Tables, table_row_counts


def task_board_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Task board of live lines per shipment and operator, without filters."""
    board = reports.task_board(Tables(spark, base_dir).receipt_lines)
    return board.select(
        "reference", "waybill", "operator_id", "line_count", "grn1", "process_lines", "process_date", "grn",
        "grn3", "aaf", "rnc", "ended_at", "created_at", "started_at", "criticality",
    )


TASK_BOARD_SQL = """
SELECT reference, waybill, operator_id, count(reference) AS line_count, max(grn1) AS grn1,
       max(process_lines) AS process_lines, max(process_date) AS process_date, max(grn) AS grn,
       max(grn3) AS grn3, max(aaf) AS aaf, max(rnc) AS rnc, max(ended_at) AS ended_at,
       min(created_at) AS created_at, min(started_at) AS started_at, min(criticality) AS criticality
FROM receipt_lines WHERE status IS NOT NULL AND status <> 'E'
GROUP BY reference, waybill, operator_id
"""


def urgent_task_board_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Task board of urgent live lines created in the monthly period."""
    return reports.task_board(
        Tables(spark, base_dir).within("receipt_lines", "created_at", cfg.MONTH_START, cfg.MONTH_END), urgent=True,
        period=("created", cfg.MONTH_START, cfg.MONTH_END), columns="short",
    )


URGENT_TASK_BOARD_SQL = """
SELECT reference, waybill, operator_id, count(*) AS line_count, min(created_at) AS created_at,
       min(started_at) AS started_at, max(ended_at) AS ended_at, min(criticality) AS criticality
FROM receipt_lines
WHERE status IS NOT NULL AND status <> 'E' AND starts_with(criticality, 'E')
  AND created_at BETWEEN TIMESTAMP '2026-03-01 00:00:00' AND TIMESTAMP '2026-04-01 00:00:00'
GROUP BY reference, waybill, operator_id
"""


def productivity_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Label rows, distinct parts and pieces per user over the monthly period."""
    log = Tables(spark, base_dir).within("scan_log", "created_at", cfg.MONTH_START, cfg.MONTH_END)
    return reports.productivity(log, cfg.MONTH_START, cfg.MONTH_END).select(
        "user_id", "row_count", "distinct_parts", "pieces"
    )


PRODUCTIVITY_SQL = """
SELECT user_id, count(*) AS row_count, count(DISTINCT pn) AS distinct_parts,
       CAST(sum(revised_qty) AS DECIMAL(28,4)) AS pieces
FROM scan_log
WHERE status IS NOT NULL AND status <> 'E'
  AND created_at BETWEEN TIMESTAMP '2026-03-01 00:00:00' AND TIMESTAMP '2026-04-01 00:00:00'
GROUP BY user_id
"""


def hourly_productivity_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Productivity per user and hour of the posting time, pooled over the monthly period."""
    return reports.productivity(
        Tables(spark, base_dir).within("scan_log", "created_at", cfg.MONTH_START, cfg.MONTH_END),
        cfg.MONTH_START, cfg.MONTH_END, by_hour=True
    ).select("user_id", "hour", "row_count", "distinct_parts", "pieces")


HOURLY_PRODUCTIVITY_SQL = """
SELECT user_id, CAST(hour(updated_at) AS INTEGER) AS hour, count(*) AS row_count,
       count(DISTINCT pn) AS distinct_parts, CAST(sum(revised_qty) AS DECIMAL(28,4)) AS pieces
FROM scan_log
WHERE status IS NOT NULL AND status <> 'E'
  AND created_at BETWEEN TIMESTAMP '2026-03-01 00:00:00' AND TIMESTAMP '2026-04-01 00:00:00'
GROUP BY user_id, hour(updated_at)
"""


def follow_up_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Shipments created in the follow-up period, through their label rows."""
    t = Tables(spark, base_dir)
    lines = t.within("receipt_lines", "created_at", cfg.FOLLOW_UP_START, cfg.FOLLOW_UP_END)
    return reports.follow_up(lines, t.scan_log, cfg.FOLLOW_UP_START, cfg.FOLLOW_UP_END)


FOLLOW_UP_SQL = """
SELECT min(l.created_at) AS created_at, l.reference, l.aaf, l.grn1, l.grn, l.grn3, s.user_id,
       CAST(s.updated_at AS DATE) AS posting_date, min(l.started_at) AS started_at,
       max(l.ended_at) AS ended_at, l.process_lines, l.rnc, count(*) AS line_rows, count(*) AS log_rows
FROM receipt_lines l JOIN scan_log s
  ON s.reference = l.reference AND s.waybill = l.waybill AND s.pn = l.pn
WHERE l.created_at BETWEEN TIMESTAMP '2026-03-01 00:00:00' AND TIMESTAMP '2026-03-31 00:00:00'
GROUP BY CAST(l.created_at AS DATE), l.reference, l.aaf, l.grn1, l.grn, l.grn3, l.process_lines, l.rnc,
         s.user_id, CAST(s.updated_at AS DATE)
"""


def missing_lines_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Shipments with uncounted expected lines."""
    return reports.missing_lines(Tables(spark, base_dir).receipt_lines)


MISSING_LINES_SQL = """
SELECT reference, waybill,
       coalesce(bool_or(qty > 0 AND revised_qty = 0), false) AS found,
       count(*) FILTER (WHERE qty > 0 AND revised_qty = 0) AS missing_count,
       coalesce(bool_or(qty > 0 AND revised_qty = 0 AND
           len(list_filter(string_split(coalesce(operator_id, ''), ','), lambda t: regexp_replace(t, '^\\s+|\\s+$', '', 'g') <> '')) > 1), false)
         AS multi_operator
FROM receipt_lines GROUP BY reference, waybill
"""


def shipment_completion_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Open and total lines per shipment and whether it is complete."""
    return reports.shipment_completion(Tables(spark, base_dir).receipt_lines)


SHIPMENT_COMPLETION_SQL = """
SELECT reference, waybill, count(*) AS line_count, count(*) FILTER (WHERE ended_at IS NULL) AS open_count,
       count(*) FILTER (WHERE ended_at IS NULL) = 0 AS complete
FROM receipt_lines GROUP BY reference, waybill
"""


def discrepancy_listing(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every line (id > 0, any status) once per discrepancy kind it shows."""
    lines = Tables(spark, base_dir).receipt_lines.filter(F.col("id") > 0)
    return reports.filter_discrepancy(lines).select("id", "reference", "waybill", "pn", "kind")


_KINDS_SQL = """
  SELECT 1 AS kind UNION ALL SELECT 2 UNION ALL SELECT 3 UNION ALL SELECT 4 UNION ALL SELECT 5
"""
_KIND_TEST_SQL = """
  coalesce(CASE k.kind
    WHEN 1 THEN l.qty = l.revised_qty AND l.damaged_qty = 0
    WHEN 2 THEN l.excess_qty > 0
    WHEN 3 THEN l.undeclared_qty > 0
    WHEN 4 THEN l.damaged_qty > 0
    WHEN 5 THEN l.qty > l.revised_qty AND l.damaged_qty = 0 END, false)
"""

DISCREPANCY_LISTING_SQL = f"""
SELECT l.id, l.reference, l.waybill, l.pn, k.kind
FROM receipt_lines l, ({_KINDS_SQL}) k
WHERE l.id > 0 AND {_KIND_TEST_SQL}
"""


def discrepancy_summary_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Live lines and quantities per shipment and discrepancy kind."""
    return reports.discrepancy_summary(Tables(spark, base_dir).receipt_lines)


DISCREPANCY_SUMMARY_SQL = f"""
SELECT l.reference, l.waybill, k.kind, count(*) AS line_count,
       CAST(sum(l.qty) AS DECIMAL(28,4)) AS expected, CAST(sum(l.revised_qty) AS DECIMAL(28,4)) AS counted
FROM receipt_lines l, ({_KINDS_SQL}) k
WHERE l.status IS NOT NULL AND l.status <> 'E' AND {_KIND_TEST_SQL}
GROUP BY l.reference, l.waybill, k.kind
"""


def line_listing(spark: SparkSession, base_dir: str) -> DataFrame:
    """Live, finished lines with excess of the listed operator created in the listing period."""
    rows = reports.list_rows(
        Tables(spark, base_dir).receipt_lines, situation=0, discrepancy_kind=2, finished=True,
        operator=cfg.LISTING_OPERATOR, period=("created", cfg.LISTING_START, cfg.LISTING_END), order=1,
    )
    return rows.select("id", "reference", "waybill", "pn", "operator_id", "excess_qty", "created_at", "ended_at")


LINE_LISTING_SQL = """
SELECT id, reference, waybill, pn, operator_id, excess_qty, created_at, ended_at
FROM receipt_lines
WHERE id > 0 AND status IS NOT NULL AND status <> 'E' AND excess_qty > 0 AND ended_at IS NOT NULL
  AND contains(operator_id, '3')
  AND created_at BETWEEN TIMESTAMP '2026-02-01 00:00:00' AND TIMESTAMP '2026-05-01 00:00:00'
ORDER BY id
"""


def deleted_label_listing(spark: SparkSession, base_dir: str) -> DataFrame:
    """Deleted, damaged label rows of the listed user created in the year."""
    rows = reports.list_rows(
        Tables(spark, base_dir).scan_log, situation=1, discrepancy_kind=4, user_id=cfg.LOG_LISTING_USER,
        period=("created", cfg.LOG_LISTING_START, cfg.LOG_LISTING_END),
    )
    return rows.select("id", "line_id", "reference", "waybill", "pn", "label_type", "damaged_qty", "created_at")


DELETED_LABEL_LISTING_SQL = """
SELECT id, line_id, reference, waybill, pn, label_type, damaged_qty, created_at
FROM scan_log
WHERE id > 0 AND status = 'E' AND user_id = 7 AND damaged_qty > 0
  AND created_at BETWEEN TIMESTAMP '2026-01-01 00:00:00' AND TIMESTAMP '2026-12-31 00:00:00'
"""


def document_period_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines in the document-number range (as text) and, separately, in the receipt-date range."""
    lines = Tables(spark, base_dir).receipt_lines.select("id", "grn", "grn3")
    by_grn = reports.filter_period(lines, "grn", cfg.GRN_FROM, cfg.GRN_TO).withColumn("field", F.lit("grn"))
    by_grn3 = reports.filter_period(lines, "grn3", cfg.GRN3_FROM, cfg.GRN3_TO).withColumn("field", F.lit("grn3"))
    return by_grn.unionByName(by_grn3).select("field", "id", "grn", "grn3")


DOCUMENT_PERIOD_SQL = """
SELECT 'grn' AS field, id, grn, grn3 FROM receipt_lines WHERE grn BETWEEN '5000100000' AND '5000300000'
UNION ALL
SELECT 'grn3' AS field, id, grn, grn3 FROM receipt_lines WHERE grn3 BETWEEN DATE '2026-02-01' AND DATE '2026-02-28'
"""


def part_line_search(spark: SparkSession, base_dir: str) -> DataFrame:
    """Live lines of the searched part in bins containing the searched text."""
    return reports.search_lines(
        Tables(spark, base_dir).receipt_lines, line_id=0, pn=cfg.SEARCH_PN, position=cfg.SEARCH_BIN
    ).select("id", "reference", "waybill", "pn", "position", "qty", "revised_qty")


PART_LINE_SEARCH_SQL = """
SELECT id, reference, waybill, pn, position, qty, revised_qty FROM receipt_lines
WHERE status IS NOT NULL AND status <> 'E' AND pn = '4471-0093-A2' AND contains(position, 'A-0')
"""


def bin_search(spark: SparkSession, base_dir: str) -> DataFrame:
    """Registry bins from a starting bin (mode 0) and by a wildcard prefix (mode 1)."""
    positions = Tables(spark, base_dir).positions
    from_bin = reports.search_positions(positions, cfg.BIN_FROM, 0).select(F.lit(0).alias("mode"), "position")
    by_pattern = reports.search_positions(positions, cfg.BIN_PATTERN, 1).select(F.lit(1).alias("mode"), "position")
    return from_bin.unionByName(by_pattern)


BIN_SEARCH_SQL = """
SELECT 0 AS mode, position FROM positions WHERE position >= 'D'
UNION ALL
SELECT 1 AS mode, position FROM positions WHERE position LIKE 'B-1%-02%'
"""


def part_label_queue(spark: SparkSession, base_dir: str) -> DataFrame:
    """Label rows of the searched part with QR text, newest first."""
    return reports.label_queue(Tables(spark, base_dir).scan_log, pn=cfg.SEARCH_PN)


PART_LABEL_QUEUE_SQL = """
SELECT id, line_id, pn, user_id, created_at, label_type,
       'PN: ' || pn || chr(10) || 'classe: ' || class_code || chr(10) || 'Position: ' || position || chr(10) ||
       'ref: ' || reference || chr(10) || 'Date: ' || strftime(created_at, '%Y-%m-%d %H:%M:%S') AS qrcode,
       CAST(CASE label_type WHEN 'N' THEN 1 WHEN 'L' THEN 2 WHEN 'F' THEN 3 ELSE 4 END AS INTEGER) AS rank
FROM scan_log WHERE pn = '4471-0093-A2'
"""


def open_scans_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Open label rows per shipment of the receipt lines."""
    t = Tables(spark, base_dir)
    return reports.open_scans(t.scan_log, t.receipt_lines)


OPEN_SCANS_SQL = """
SELECT sh.reference, sh.waybill, count(s.reference) AS open_rows,
       coalesce(list_sort(list_distinct(list(s.user_id) FILTER (WHERE s.user_id IS NOT NULL))), []) AS users
FROM (SELECT DISTINCT reference, waybill FROM receipt_lines) sh
LEFT JOIN scan_log s ON s.reference = sh.reference AND s.waybill = sh.waybill AND s.ended_at IS NULL
GROUP BY sh.reference, sh.waybill
"""


def movement_search(spark: SparkSession, base_dir: str) -> DataFrame:
    """Confirmed placement events in bins containing the searched text, in the movement period."""
    t = Tables(spark, base_dir)
    return movements.search_movements(
        t.movements, t.users, position=cfg.MOVEMENT_BIN, confirm=cfg.MOVEMENT_CONFIRM, user_id=0,
        start=cfg.MOVEMENT_START, end=cfg.MOVEMENT_END,
    )


_MOVEMENT_TS_SQL = ("coalesce(try_strptime(trim(m.created_at), '%Y-%m-%d %H:%M:%S.%f'), "
                    "try_strptime(trim(m.created_at), '%Y-%m-%d %H:%M:%S'))")

MOVEMENT_SEARCH_SQL = f"""
SELECT m.log_id, m.user_id, u.name AS user_name, m.pn, m.position, m.reference,
       {_MOVEMENT_TS_SQL} AS created_at, m.confirm
FROM movements m LEFT JOIN users u ON u.id = m.user_id
WHERE contains(m.position, 'B-1') AND m.confirm = 'S'
  AND {_MOVEMENT_TS_SQL} BETWEEN TIMESTAMP '2026-02-01 00:00:00' AND TIMESTAMP '2026-03-01 00:00:00'
"""


def current_part_positions_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each part's bin from its latest placement event."""
    return movements.current_part_positions(Tables(spark, base_dir).movements)


CURRENT_PART_POSITIONS_SQL = f"""
WITH u AS (
  SELECT m.pn, m.position, m.log_id, {_MOVEMENT_TS_SQL} AS created_at FROM movements m
), k AS (SELECT * FROM u WHERE pn IS NOT NULL AND created_at IS NOT NULL)
SELECT pn, arg_max_null(position, (created_at, log_id, position IS NOT NULL, position)) AS position,
       arg_max_null(log_id, (created_at, log_id, position IS NOT NULL, position)) AS log_id,
       max(created_at) AS created_at, count(*) AS events
FROM k GROUP BY pn
"""


def item_lookup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Live line, live catalog row and label totals per line key seen in the label rows."""
    t = Tables(spark, base_dir)
    return reports.lookup_items(t.scan_log, t.receipt_lines, t.products, t.scan_log, with_totals=True)


ITEM_LOOKUP_SQL = """
WITH keys AS (SELECT DISTINCT reference, waybill, pn FROM scan_log),
line AS (SELECT reference, waybill, pn, min(id) AS line_id FROM receipt_lines
         WHERE status IS NOT NULL AND status <> 'E' GROUP BY ALL),
prod AS (SELECT pn, max(id) AS product_id, arg_max_null(position, id) AS product_position FROM products
         WHERE status IS NOT NULL AND status <> 'E' GROUP BY pn),
tot AS (SELECT reference, waybill, pn,
          CAST(sum(standard_qty) AS DECIMAL(28,4)) AS standard_qty, CAST(sum(excess_qty) AS DECIMAL(28,4)) AS excess_qty,
          CAST(sum(undeclared_qty) AS DECIMAL(28,4)) AS undeclared_qty, CAST(sum(damaged_qty) AS DECIMAL(28,4)) AS damaged_qty
        FROM scan_log WHERE status IS NOT NULL AND status <> 'E' AND revised_qty > 0 GROUP BY ALL)
SELECT k.reference, k.waybill, k.pn, line.line_id, prod.product_id, prod.product_position,
  CASE WHEN line.line_id IS NULL THEN tot.standard_qty END AS standard_qty,
  CASE WHEN line.line_id IS NULL THEN tot.excess_qty END AS excess_qty,
  CASE WHEN line.line_id IS NULL THEN tot.undeclared_qty END AS undeclared_qty,
  CASE WHEN line.line_id IS NULL THEN tot.damaged_qty END AS damaged_qty
FROM keys k
LEFT JOIN line USING (reference, waybill, pn)
LEFT JOIN prod USING (pn)
LEFT JOIN tot USING (reference, waybill, pn)
"""


def scan_totals_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bucket totals of live counted label rows per line key of the receipt lines."""
    t = Tables(spark, base_dir)
    return reports.scan_totals(t.scan_log, t.receipt_lines)


SCAN_TOTALS_SQL = """
WITH keys AS (SELECT DISTINCT reference, waybill, pn FROM receipt_lines),
tot AS (SELECT reference, waybill, pn,
          CAST(sum(standard_qty) AS DECIMAL(28,4)) AS standard_qty, CAST(sum(excess_qty) AS DECIMAL(28,4)) AS excess_qty,
          CAST(sum(undeclared_qty) AS DECIMAL(28,4)) AS undeclared_qty, CAST(sum(damaged_qty) AS DECIMAL(28,4)) AS damaged_qty
        FROM scan_log WHERE status IS NOT NULL AND status <> 'E' AND revised_qty > 0 GROUP BY ALL)
SELECT k.reference, k.waybill, k.pn, tot.standard_qty, tot.excess_qty, tot.undeclared_qty, tot.damaged_qty
FROM keys k LEFT JOIN tot USING (reference, waybill, pn)
"""


def duplicate_line_keys_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Line keys held by several live lines."""
    return reports.duplicate_line_keys(Tables(spark, base_dir).receipt_lines)


DUPLICATE_LINE_KEYS_SQL = """
SELECT reference, waybill, pn, count(*) AS line_count, list_sort(list(id)) AS ids
FROM receipt_lines WHERE status IS NOT NULL AND status <> 'E'
GROUP BY reference, waybill, pn HAVING count(*) >= 2
"""


def ledger_consistency_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines whose counted balance differs from their live label rows, and orphaned label rows."""
    t = Tables(spark, base_dir)
    return reports.ledger_consistency(t.receipt_lines, t.scan_log)


LEDGER_CONSISTENCY_SQL = """
WITH logged AS (
  SELECT line_id, CAST(sum(coalesce(revised_qty, 0)) AS DECIMAL(28,4)) AS logged FROM scan_log
  WHERE status IS NOT NULL AND status <> 'E' GROUP BY line_id)
SELECT l.id, l.reference, l.waybill, l.pn, CAST(coalesce(l.revised_qty, 0) AS DECIMAL(28,4)) AS stored,
       coalesce(g.logged, 0) AS logged,
       CAST(coalesce(l.revised_qty, 0) - coalesce(g.logged, 0) AS DECIMAL(28,4)) AS difference
FROM receipt_lines l LEFT JOIN logged g ON g.line_id = l.id
WHERE (l.status IS NULL OR l.status <> 'E') AND coalesce(l.revised_qty, 0) <> coalesce(g.logged, 0)
UNION ALL
SELECT o.line_id AS id, NULL, NULL, NULL, NULL, coalesce(g.logged, 0), NULL
FROM (SELECT DISTINCT line_id FROM scan_log) o LEFT JOIN logged g ON g.line_id = o.line_id
WHERE o.line_id NOT IN (SELECT id FROM receipt_lines)
"""


def lead_time_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Median and 90th percentile lead time per input type."""
    return reports.lead_time_quantiles(Tables(spark, base_dir).receipt_lines)


def distinct_parts_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated distinct parts per user over live label rows."""
    return reports.distinct_parts_approx(Tables(spark, base_dir).scan_log)


def report_dates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Receipt lines' dates and times rendered day-first."""
    lines = Tables(spark, base_dir).receipt_lines.select(
        "id", "grn1", "grn3", "process_date", "created_at", "ended_at", "aaf"
    )
    return format_report_dates(lines, ["grn1", "grn3", "process_date"], ["created_at", "ended_at", "aaf"])


REPORT_DATES_SQL = """
SELECT id, strftime(grn1, '%d/%m/%Y') AS grn1, strftime(grn3, '%d/%m/%Y') AS grn3,
       strftime(process_date, '%d/%m/%Y') AS process_date,
       strftime(created_at, '%d/%m/%Y %H:%M:%S') AS created_at, strftime(ended_at, '%d/%m/%Y %H:%M:%S') AS ended_at,
       strftime(aaf, '%d/%m/%Y %H:%M:%S') AS aaf
FROM receipt_lines
"""


def user_listing(spark: SparkSession, base_dir: str) -> DataFrame:
    """Live users by name."""
    return users.list_users(Tables(spark, base_dir).users)


USER_LISTING_SQL = """
SELECT id, name, user_type FROM users WHERE status IS NOT NULL AND status <> 'E'
"""


def sync_user_export(spark: SparkSession, base_dir: str) -> DataFrame:
    """Live users with a password set, without credentials."""
    return users.export_sync_users(Tables(spark, base_dir).users)


SYNC_USER_EXPORT_SQL = """
SELECT id, name, user_type FROM users WHERE status IS NOT NULL AND status <> 'E' AND has_password
"""


def current_products_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """The live catalog row with the highest id per part."""
    return catalog.current_products(Tables(spark, base_dir).products)


CURRENT_PRODUCTS_SQL = """
SELECT pn, max(id) AS id, arg_max_null(description, id) AS description, arg_max_null(position, id) AS position,
       arg_max_null(position_aux, id) AS position_aux, arg_max_null(class_code, id) AS class_code
FROM products WHERE status IS NOT NULL AND status <> 'E' GROUP BY pn
"""


LOADED_TABLES = ["products", "receipt_lines", "scan_log", "movements", "users", "positions"]


def table_load_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Row counts of the domain tables read with their declared schemas."""
    return table_row_counts(spark, base_dir, LOADED_TABLES)


TABLE_LOAD_SQL = " UNION ALL ".join(
    f"SELECT '{n}' AS table_name, count(*) AS row_count FROM {n}" for n in LOADED_TABLES
)


def putaway_backlog_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counted label rows still waiting for a placement event, per shipment and age band."""
    t = Tables(spark, base_dir)
    return reports.putaway_backlog(t.scan_log, t.movements, cfg.RUN_TIME.strftime("%Y-%m-%d %H:%M:%S"))


PUTAWAY_BACKLOG_SQL = """
WITH w AS (
  SELECT s.*, (epoch_us(TIMESTAMP '2026-07-01 00:00:00') - epoch_us(s.created_at)) / 3600000000.0 AS age
  FROM scan_log s
  WHERE s.status IS NOT NULL AND s.status <> 'E'
    AND NOT EXISTS (SELECT 1 FROM movements m WHERE m.log_id = s.id))
SELECT reference, waybill, count(*) AS waiting_rows, CAST(sum(revised_qty) AS DECIMAL(28,4)) AS waiting_pieces,
  min(created_at) AS oldest_created_at, count(*) FILTER (WHERE age < 24) AS under_1_day,
  count(*) FILTER (WHERE age >= 24 AND age <= 72) AS from_1_to_3_days, count(*) FILTER (WHERE age > 72) AS over_3_days
FROM w GROUP BY reference, waybill
"""


def operator_cancel_rate_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of each user's label rows that were cancelled, per week of creation."""
    return reports.operator_cancel_rate(Tables(spark, base_dir).scan_log)


OPERATOR_CANCEL_RATE_SQL = """
SELECT user_id, CAST(date_trunc('week', created_at) AS DATE) AS week, count(*) AS label_rows,
  count(*) FILTER (WHERE status = 'E') AS cancelled_rows,
  round(count(*) FILTER (WHERE status = 'E') / count(*), 6) AS cancel_rate
FROM scan_log GROUP BY ALL
"""


def dock_to_stock_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hours from a shipment's first line to the last placement of its label rows."""
    t = Tables(spark, base_dir)
    return movements.dock_to_stock(t.receipt_lines, t.scan_log, t.movements)


_LATEST_PLACEMENT_SQL = f"""
SELECT m.log_id AS id, max({_MOVEMENT_TS_SQL}) AS placed_at,
  arg_max_null(m.position, ({_MOVEMENT_TS_SQL}, m.position IS NOT NULL, m.position)) AS bin
FROM movements m WHERE {_MOVEMENT_TS_SQL} IS NOT NULL GROUP BY m.log_id
"""

DOCK_TO_STOCK_SQL = f"""
WITH p AS ({_LATEST_PLACEMENT_SQL}),
c AS (SELECT reference, waybill, min(created_at) AS first_created_at FROM receipt_lines GROUP BY ALL),
s AS (SELECT l.reference, l.waybill, count(*) AS label_rows, count(p.placed_at) AS placed_rows,
        max(p.placed_at) AS last_placed_at
      FROM scan_log l LEFT JOIN p ON p.id = l.id WHERE l.status IS NOT NULL AND l.status <> 'E' GROUP BY ALL)
SELECT c.reference, c.waybill, c.first_created_at, s.last_placed_at, s.label_rows, s.placed_rows,
  s.placed_rows = s.label_rows AS fully_placed,
  (epoch_us(s.last_placed_at) - epoch_us(c.first_created_at)) / 3600000000.0 AS hours
FROM c JOIN s USING (reference, waybill)
"""


def bin_utilisation_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Live counted pieces per bin from each label row's latest placement event."""
    t = Tables(spark, base_dir)
    return movements.bin_utilisation(t.scan_log, t.movements, t.positions)


BIN_UTILISATION_SQL = f"""
WITH p AS ({_LATEST_PLACEMENT_SQL})
SELECT p.bin, count(*) AS label_rows, CAST(sum(l.revised_qty) AS DECIMAL(28,4)) AS pieces,
  p.bin IN (SELECT position FROM positions WHERE position IS NOT NULL) AS registered
FROM scan_log l JOIN p ON p.id = l.id
WHERE l.status IS NOT NULL AND l.status <> 'E' AND p.bin IS NOT NULL
GROUP BY p.bin
"""


def operator_hourly_load_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Label rows and placements per user and hour of day, to plan shifts."""
    t = Tables(spark, base_dir)
    return movements.operator_hourly_load(t.scan_log, t.movements)


OPERATOR_HOURLY_LOAD_SQL = f"""
WITH c AS (SELECT user_id, CAST(hour(created_at) AS INTEGER) AS hour, count(*) AS label_rows FROM scan_log
           WHERE status IS NOT NULL AND status <> 'E' GROUP BY ALL),
p AS (SELECT m.user_id, CAST(hour({_MOVEMENT_TS_SQL}) AS INTEGER) AS hour, count(*) AS placements FROM movements m
      WHERE {_MOVEMENT_TS_SQL} IS NOT NULL GROUP BY ALL)
SELECT coalesce(c.user_id, p.user_id) AS user_id, coalesce(c.hour, p.hour) AS hour,
  coalesce(c.label_rows, 0) AS label_rows, coalesce(p.placements, 0) AS placements
FROM c FULL OUTER JOIN p ON c.user_id IS NOT DISTINCT FROM p.user_id AND c.hour = p.hour
"""
