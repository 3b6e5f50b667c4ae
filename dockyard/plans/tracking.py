"""Tracking jobs: the daily backlog, document trace, bin history, dock-to-stock times and upload runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockyard.functions.sequencing import max_id
from dockyard.operators import audit, backlog, inbound, movements
from dockyard.plans import settings as cfg
from dockyard.plans.imports import INBOUND_IMPORT_SQL
from dockyard.sources import store
from dockyard.sources.tables import Tables, conform

_LIVE = "status IS NOT NULL AND status <> 'E'"
# The time of a placement event, or NULL where the text does not read as one.
EVENT_TIME = ("coalesce(try_strptime(trim(created_at), '%Y-%m-%d %H:%M:%S.%f'), "
               "try_strptime(trim(created_at), '%Y-%m-%d %H:%M:%S'))")


def daily_backlog_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines opened, finished and still open on every day, with the urgent ones and the pieces expected."""
    return backlog.daily_backlog(Tables(spark, base_dir).receipt_lines)


DAILY_BACKLOG_SQL = f"""
WITH l AS (SELECT CAST(created_at AS DATE) AS c, CAST(ended_at AS DATE) AS e, criticality, qty
           FROM receipt_lines WHERE {_LIVE}),
days AS (SELECT CAST(unnest(generate_series(least(min(c), min(e)), greatest(max(c), max(e)), INTERVAL 1 DAY)) AS DATE) AS day
         FROM l)
SELECT day, count(*) FILTER (c = day) AS opened, count(*) FILTER (e = day) AS finished,
  count(*) FILTER (c <= day AND (e IS NULL OR e > day)) AS open_lines,
  count(*) FILTER (c <= day AND (e IS NULL OR e > day) AND criticality LIKE 'E%') AS open_urgent,
  CAST(coalesce(sum(qty) FILTER (c <= day AND (e IS NULL OR e > day)), 0) AS DECIMAL(28,4)) AS open_expected
FROM days CROSS JOIN l GROUP BY day
"""


def document_trace_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Shipments and operators covered by every document number, code and date."""
    return backlog.document_trace(Tables(spark, base_dir).receipt_lines)


DOCUMENT_TRACE_SQL = " UNION ALL ".join(f"""
SELECT '{field}' AS field, {text} AS value, reference, waybill, operator_id, count(*) AS line_count,
  min(created_at) AS created_at, min(started_at) AS started_at, max(ended_at) AS ended_at
FROM receipt_lines WHERE {_LIVE} AND trim(coalesce({text}, '')) <> '' GROUP BY ALL
""" for field, text in (
    ("grn1", "CAST(grn1 AS VARCHAR)"), ("grn3", "CAST(grn3 AS VARCHAR)"), ("process_date", "CAST(process_date AS VARCHAR)"),
    ("aaf", "strftime(aaf, '%Y-%m-%d %H:%M:%S.%f')"), ("rnc", "rnc"), ("grn", "grn")))


def label_bin_history_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every stay of a label row's goods in a bin, from arrival to the next move."""
    return movements.label_bin_history(Tables(spark, base_dir).movements, materialize=store.publish)


LABEL_BIN_HISTORY_SQL = f"""
WITH e AS (SELECT log_id, {EVENT_TIME} AS moment, max(position) AS position FROM movements
           WHERE {EVENT_TIME} IS NOT NULL AND trim(coalesce(position, '')) <> '' GROUP BY ALL),
m AS (SELECT *, lag(position) OVER (PARTITION BY log_id ORDER BY moment) IS DISTINCT FROM position AS starts FROM e),
s AS (SELECT *, CAST(sum(starts::INT) OVER (PARTITION BY log_id ORDER BY moment) AS INT) AS stay FROM m),
g AS (SELECT log_id, stay, any_value(position) AS position, min(moment) AS arrived_at, count(*) AS events FROM s GROUP BY ALL)
SELECT log_id, stay, position, arrived_at, lead(arrived_at) OVER (PARTITION BY log_id ORDER BY stay) AS left_at, events FROM g
"""


def dock_to_stock_percentiles_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Median and 90th percentile dock-to-stock hours per input type and week, for shipments fully placed."""
    t = Tables(spark, base_dir)
    return movements.dock_to_stock_percentiles(t.receipt_lines, t.scan_log, t.movements)


DOCK_TO_STOCK_PERCENTILES_SQL = f"""
WITH f AS (SELECT trim(reference) AS reference, trim(waybill) AS waybill,
             min(struct_pack(c := created_at, i := id, t := input_type)) AS first
           FROM receipt_lines WHERE {_LIVE} GROUP BY ALL),
p AS (SELECT log_id AS id, max({EVENT_TIME}) AS placed_at FROM movements GROUP BY log_id),
d AS (SELECT trim(reference) AS reference, trim(waybill) AS waybill, max(p.placed_at) AS last
      FROM scan_log g LEFT JOIN p ON p.id = g.id WHERE {_LIVE} GROUP BY ALL
      HAVING count(*) = count(p.id) AND max(p.placed_at) IS NOT NULL),
h AS (SELECT first.t AS input_type, CAST(date_trunc('week', first.c) AS DATE) AS week,
        (epoch_us(last) - epoch_us(first.c)) / 3600000000.0 AS hours FROM f JOIN d USING (reference, waybill))
SELECT input_type, week, count(*) AS shipments, quantile_cont(hours, 0.5) AS p50_hours, quantile_cont(hours, 0.9) AS p90_hours
FROM h GROUP BY ALL
"""


def inbound_upload_runs_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Import every inbound upload wholly or not at all, publish the next lines and log each run."""
    t = Tables(spark, base_dir)
    with audit.audited("inbound_upload_runs", cfg.RUN_TIME, spark, store.append) as elapsed:
        next_lines, runs = inbound.import_uploads(
            t.receipt_lines, t.inbound_feed, max_id(t.receipt_lines), cfg.RUN_TIME, materialize=store.publish)
        runs = store.publish(runs, "inbound_upload_runs")
        store.publish(conform(next_lines, "receipt_lines"), "receipt_lines")
    logged = runs.select(
        F.concat(F.lit("inbound_upload "), F.coalesce("reference", F.lit(""))).alias("operation"), "inserts", "updates",
        "total", (F.col("status") == "ERROR").alias("failed"))
    store.append(audit.audit_counts(logged, cfg.RUN_TIME, always=True, description=f"job took {elapsed()} ms"), "run_audit")
    return runs


INBOUND_UPLOAD_RUNS_SQL = f"""
WITH a AS ({INBOUND_IMPORT_SQL}),
u AS (SELECT regexp_replace(f.reference, '^\\s+|\\s+$', '', 'g') AS reference, a.seq, a.action
      FROM a JOIN inbound_feed f USING (seq) WHERE a.action <> 'skipped'),
g AS (SELECT reference, count(*) AS n, count(*) FILTER (action = 'inserted') AS i, count(*) FILTER (action = 'updated') AS u,
        min(seq) FILTER (action = 'rejected') AS failed_seq FROM u GROUP BY reference)
SELECT reference, CASE WHEN failed_seq IS NULL THEN 'SUCCESS' ELSE 'ERROR' END AS status,
  CASE WHEN failed_seq IS NULL THEN i ELSE 0 END AS inserts, CASE WHEN failed_seq IS NULL THEN u ELSE 0 END AS updates,
  CASE WHEN failed_seq IS NULL THEN n ELSE 0 END AS total, failed_seq
FROM g
"""
