"""Enrichment jobs: stage and apply the goods-receipt and AAF feeds, reconcile AAF dates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockyard.operators import audit, enrichment
from dockyard.plans import settings as cfg
from dockyard.sources import store
from dockyard.sources.tables import Tables

_S = "regexp_replace({0}, '^\\s+|\\s+$', '', 'g')"


def receipt_staging_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Replace the goods-receipt staging table with the upload's distinct rows."""
    t = Tables(spark, base_dir)
    with audit.stopwatch() as elapsed:
        staged = store.publish(enrichment.stage_receipt_feed(t.receipt_feed, cfg.RUN_TIME), "receipt_staging")
    # Inserts are the staged records; the total is every uploaded row, repeats included.
    actions = t.receipt_feed.select(F.lit("receipt_staging").alias("operation"), F.lit("received").alias("action")) \
        .unionByName(staged.select(F.lit("receipt_staging").alias("operation"), F.lit("inserted").alias("action")))
    run = actions.groupBy("operation").agg(
        F.count_if(F.col("action") == "inserted").alias("inserts"), F.lit(0).alias("updates"),
        F.count_if(F.col("action") == "received").alias("total"), F.lit(False).alias("failed"))
    store.append(audit.audit_counts(run, cfg.RUN_TIME, {"receipt_staging": elapsed()},
                                    description="staged goods-receipt records"), "run_audit")
    return staged


RECEIPT_STAGING_SQL = """
SELECT DISTINCT doc_type, file_ref, file_ref_prefix, item, stock_flag, receipt_date, issue_date, grn, pmp,
  'I' AS status, TIMESTAMP '2026-07-01 00:00:00' AS staged_at
FROM receipt_feed
"""


def _apply_receipts_job(spark: SparkSession, base_dir: str, overwrite: bool) -> DataFrame:
    t = Tables(spark, base_dir)
    applied = store.publish(enrichment.apply_receipts(t.receipt_lines, t.receipt_feed, overwrite=overwrite),
                            "receipt_lines_receipts")
    store.publish(applied.groupBy().agg(*[F.count_if(f"{c}_set").alias(f"{c}_updates")
                                          for c in ("grn1", "grn3", "grn")]), "receipt_apply_counts")
    store.publish(applied.drop("grn1_set", "grn3_set", "grn_set", "changed"), "receipt_lines")
    return applied.select("id", "grn1", "grn3", "grn", "changed")


def receipt_apply_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fill blank goods-receipt fields of receipt lines from the receipt feed."""
    return _apply_receipts_job(spark, base_dir, overwrite=False)


def receipt_apply_overwrite_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Replace differing goods-receipt fields of receipt lines with the receipt feed's values."""
    return _apply_receipts_job(spark, base_dir, overwrite=True)


_RECEIPT_VALUES_SQL = """
SELECT trim(file_ref_prefix) AS rk, trim(item) AS pk,
  max(try_strptime({issue}, '%Y-%m-%d')::DATE) AS v1,
  max(CASE WHEN {flag3} THEN try_strptime({receipt}, '%Y-%m-%d')::DATE END) AS v3,
  max(CASE WHEN {flagg} AND grn IS NOT NULL AND trim(grn) <> '' THEN grn END) AS vg
FROM receipt_feed GROUP BY 1, 2
"""


def _receipt_sql(table: str, overwrite: bool, flag_filter: bool, with_changed: bool) -> str:
    values = _RECEIPT_VALUES_SQL.format(
        issue=_S.format("issue_date"), receipt=_S.format("receipt_date"),
        flag3="stock_flag = 'S'" if flag_filter else "true",
        flagg="stock_flag IN ('G', 'S')" if flag_filter else "true",
    )
    if overwrite:
        s1, s3, sg = ("v1 IS NOT NULL AND t.grn1 IS DISTINCT FROM v1", "v3 IS NOT NULL AND t.grn3 IS DISTINCT FROM v3",
                      "vg IS NOT NULL AND t.grn IS DISTINCT FROM vg")
    else:
        s1, s3, sg = ("v1 IS NOT NULL AND t.grn1 IS NULL", "v3 IS NOT NULL AND t.grn3 IS NULL",
                      "vg IS NOT NULL AND (t.grn IS NULL OR t.grn = '')")
    changed = f", coalesce(({s1}) OR ({s3}) OR ({sg}), false) AS changed" if with_changed else ""
    return f"""
WITH v AS ({values})
SELECT t.id, CASE WHEN {s1} THEN v1 ELSE t.grn1 END AS grn1, CASE WHEN {s3} THEN v3 ELSE t.grn3 END AS grn3,
  CASE WHEN {sg} THEN vg ELSE t.grn END AS grn{changed}
FROM {table} t LEFT JOIN v ON trim(t.reference) = v.rk AND trim(t.pn) = v.pk
"""


RECEIPT_APPLY_SQL = _receipt_sql("receipt_lines", overwrite=False, flag_filter=True, with_changed=True)
RECEIPT_APPLY_OVERWRITE_SQL = _receipt_sql("receipt_lines", overwrite=True, flag_filter=True, with_changed=True)
RECEIPT_APPLY_TO_LOG_SQL = _receipt_sql("scan_log", overwrite=False, flag_filter=False, with_changed=False)


def receipt_apply_to_log_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fill blank goods-receipt fields of the scan log from the receipt feed, any stock flag."""
    t = Tables(spark, base_dir)
    applied = store.publish(
        enrichment.apply_receipts(t.scan_log, t.receipt_feed, overwrite=False, flag_filter=False)
        .drop("grn1_set", "grn3_set", "grn_set", "changed"), "scan_log")
    return applied.select("id", "grn1", "grn3", "grn")


def unmatched_receipts_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Receipt rows whose shipment and part match no receipt line."""
    t = Tables(spark, base_dir)
    return enrichment.unmatched_receipts(t.receipt_feed, t.receipt_lines).select("seq", "file_ref_prefix", "item")


UNMATCHED_RECEIPTS_SQL = """
SELECT f.seq, f.file_ref_prefix, f.item FROM receipt_feed f
WHERE NOT EXISTS (SELECT 1 FROM receipt_lines l
                  WHERE trim(l.reference) = trim(f.file_ref_prefix) AND trim(l.pn) = trim(f.item))
"""


def aaf_staging_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Replace the AAF staging table with the upload's kept rows."""
    t = Tables(spark, base_dir)
    return store.publish(enrichment.stage_aaf_feed(t.aaf_feed, cfg.RUN_TIME), "aaf_staging")


AAF_STAGING_SQL = f"""
SELECT seq, {_S.format('reference')} AS reference, {_S.format('waybill')} AS waybill, {_S.format('aaf')} AS aaf,
  {_S.format('criticality')} AS criticality, {_S.format('grn1')} AS grn1,
  {_S.format('import_ref_code')} AS import_ref_code, 'I' AS status, TIMESTAMP '2026-07-01 00:00:00' AS staged_at
FROM aaf_feed
WHERE flag_yes IS DISTINCT FROM 'YES' AND import_ref_code IS DISTINCT FROM 'GRN No'
"""


def _apply_aaf_job(spark: SparkSession, base_dir: str, overwrite: bool, to_log: bool) -> DataFrame:
    t = Tables(spark, base_dir)
    applied = store.publish(enrichment.apply_aaf(t.receipt_lines, t.aaf_feed, cfg.RUN_TIME, overwrite=overwrite),
                            "receipt_lines_aaf")
    counts = applied.filter("aaf_set").groupBy().agg(
        F.countDistinct("reference").alias("references_applied"), F.count(F.lit(1)).alias("rows_updated"))
    store.publish(counts, "aaf_apply_counts")
    store.publish(applied.drop("aaf_set"), "receipt_lines")
    if to_log:
        store.publish(enrichment.apply_aaf(t.scan_log, t.aaf_feed, None, overwrite=overwrite).drop("aaf_set"),
                      "scan_log")
    return applied.select("id", "aaf", "criticality", "aaf_updated_at")


def aaf_apply_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fill the AAF milestone and criticality of lines without one, first feed row winning."""
    return _apply_aaf_job(spark, base_dir, overwrite=False, to_log=True)


def aaf_apply_overwrite_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Set the AAF milestone and criticality on every line of a reference, last feed row winning."""
    return _apply_aaf_job(spark, base_dir, overwrite=True, to_log=False)


_AAF_TS_SQL = ("coalesce(try_strptime({0}, '%Y-%m-%d %H:%M:%S.%f'), try_strptime({0}, '%Y-%m-%d %H:%M:%S'))")


def _aaf_sql(overwrite: bool) -> str:
    ts = _AAF_TS_SQL.format(_S.format("aaf"))
    pick = "arg_max" if overwrite else "arg_min"
    hit = "v.ref IS NOT NULL" if overwrite else "v.ref IS NOT NULL AND l.aaf IS NULL"
    return f"""
WITH u AS (SELECT seq, {_S.format('reference')} AS ref, {ts} AS a, {_S.format('criticality')} AS c FROM aaf_feed),
v AS (SELECT ref, {pick}(a, seq) AS a, {pick}_null(c, seq) AS c FROM u WHERE a IS NOT NULL GROUP BY ref)
SELECT l.id, CASE WHEN {hit} THEN v.a ELSE l.aaf END AS aaf,
  CASE WHEN {hit} THEN v.c ELSE l.criticality END AS criticality,
  CASE WHEN {hit} THEN TIMESTAMP '2026-07-01 00:00:00' ELSE l.aaf_updated_at END AS aaf_updated_at
FROM receipt_lines l LEFT JOIN v ON v.ref = l.reference
"""


AAF_APPLY_SQL = _aaf_sql(overwrite=False)
AAF_APPLY_OVERWRITE_SQL = _aaf_sql(overwrite=True)


def aaf_reconcile_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Staged AAF dates against the lines of their reference: updated today, divergent or OK."""
    t = Tables(spark, base_dir)
    staged = enrichment.stage_aaf_feed(t.aaf_feed, cfg.RUN_TIME)
    return enrichment.reconcile_aaf(staged, t.receipt_lines, cfg.RUN_DAY)


AAF_RECONCILE_SQL = f"""
WITH s AS ({AAF_STAGING_SQL}),
p AS (SELECT s.seq, l.id AS line_id, s.reference, {_AAF_TS_SQL.format('s.aaf')} AS staged_aaf, l.aaf AS line_aaf,
        s.import_ref_code AS imported_criticality,
        coalesce(CAST(l.aaf_updated_at AS DATE) = DATE '2026-07-01', false) AS today
      FROM s LEFT JOIN receipt_lines l ON l.reference = s.reference)
SELECT seq, line_id, reference, staged_aaf, line_aaf, imported_criticality,
  CASE WHEN today THEN 'ATUALIZADO' WHEN staged_aaf IS DISTINCT FROM line_aaf THEN 'DIVERGENTE' ELSE 'OK' END AS result,
  CASE WHEN today THEN 'AAF atualizado hoje' WHEN staged_aaf IS DISTINCT FROM line_aaf THEN 'AAF diferente' ELSE ''
  END AS note
FROM p
"""
