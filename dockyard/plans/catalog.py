"""Catalog jobs: reduce, classify and merge an upload; register bins; backfill lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockyard.operators import audit, catalog
from dockyard.plans import settings as cfg
from dockyard.sources import store
from dockyard.sources.tables import Tables

_STRIP_PN = "regexp_replace(pn, '^\\s+|\\s+$', '', 'g')"


def dedupe_catalog_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """The catalog upload reduced to one row per part number."""
    return catalog.dedupe_catalog(Tables(spark, base_dir).catalog_feed).select(
        "pn", "description", "position", "position_aux", "class_code")


DEDUPE_CATALOG_SQL = f"""
SELECT pn, max(description) AS description, max(position) AS position, max(position_aux) AS position_aux,
       max(class_code) AS class_code
FROM catalog_feed WHERE pn IS NOT NULL AND {_STRIP_PN} <> '' GROUP BY pn
"""


def diff_catalog_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """New, changed and unchanged parts of the reduced upload against the catalog."""
    t = Tables(spark, base_dir)
    return catalog.diff_catalog(catalog.dedupe_catalog(t.catalog_feed), t.products)


DIFF_CATALOG_SQL = f"""
WITH r AS ({DEDUPE_CATALOG_SQL}),
n AS (SELECT r.pn, p.id,
        coalesce(trim(upper(r.description)), '') <> coalesce(trim(upper(p.description)), '')
        OR coalesce(trim(upper(r.position)), '') <> coalesce(trim(upper(p.position)), '')
        OR coalesce(trim(upper(r.position_aux)), '') <> coalesce(trim(upper(p.position_aux)), '')
        OR coalesce(trim(upper(r.class_code)), '') <> coalesce(trim(upper(p.class_code)), '') AS differs
      FROM r JOIN products p ON p.pn = r.pn WHERE p.status IS NOT NULL AND p.status <> 'E')
SELECT pn, id AS product_id, CASE WHEN differs THEN 'changed' ELSE 'unchanged' END AS action FROM n
UNION ALL
SELECT pn, CAST(NULL AS BIGINT), 'new' FROM r WHERE pn NOT IN (SELECT pn FROM products WHERE pn IS NOT NULL)
"""


def catalog_merge_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Merge the catalog upload and publish the next catalog with its counts and audit row."""
    t = Tables(spark, base_dir)
    with audit.stopwatch() as elapsed:
        next_products, diff, counts = catalog.merge_catalog(t.products, t.catalog_feed, cfg.RUN_TIME)
        published = store.publish(next_products, "products")
        diff = store.publish(diff, "catalog_diff")
        counts = store.publish(counts, "catalog_merge_counts")
    def count_of(*names: str):
        return F.coalesce(F.sum(F.when(F.col("count_name").isin(*names), F.col("n"))), F.lit(0))

    run = counts.groupBy().agg(
        F.lit("catalog_merge").alias("operation"),
        count_of("new").alias("inserts"),
        count_of("changed", "unchanged").alias("updates"),
        count_of("received").alias("total"),
        F.lit(False).alias("failed"),
    )
    store.append(audit.audit_counts(run, cfg.RUN_TIME, {"catalog_merge": elapsed()}), "run_audit")
    return published.select("id", "pn", "description", "position", "position_aux", "class_code", "status",
                            "updated_at")


def register_positions_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Publish the bin registry with the catalog's unregistered bins added."""
    t = Tables(spark, base_dir)
    return store.publish(catalog.register_positions(t.products, t.positions), "positions")


REGISTER_POSITIONS_SQL = """
SELECT position FROM positions
UNION ALL
SELECT DISTINCT position FROM products
WHERE position IS NOT NULL AND trim(position) <> ''
  AND position NOT IN (SELECT position FROM positions WHERE position IS NOT NULL)
"""


def backfill_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fill blank bins and classes of receipt lines from the catalog and publish the lines."""
    t = Tables(spark, base_dir)
    filled = store.publish(catalog.backfill_from_catalog(t.receipt_lines, t.products), "receipt_lines_backfilled")
    counts = filled.groupBy().agg(
        F.count_if("position_filled").alias("positions_filled"), F.count_if("class_filled").alias("classes_filled"))
    store.publish(counts, "backfill_counts")
    store.publish(filled.drop("position_filled", "class_filled"), "receipt_lines")
    return filled.select("id", "position", "class_code", "position_filled", "class_filled")


BACKFILL_SQL = """
WITH f AS (SELECT pn, max(CASE WHEN trim(position) <> '' THEN position END) AS p,
                  max(CASE WHEN trim(class_code) <> '' THEN class_code END) AS k
           FROM products GROUP BY pn)
SELECT l.id,
  CASE WHEN (l.position IS NULL OR trim(l.position) = '') AND f.p IS NOT NULL THEN f.p ELSE l.position END AS position,
  CASE WHEN (l.class_code IS NULL OR trim(l.class_code) = '') AND f.k IS NOT NULL THEN f.k ELSE l.class_code END
    AS class_code,
  coalesce((l.position IS NULL OR trim(l.position) = '') AND f.p IS NOT NULL, false) AS position_filled,
  coalesce((l.class_code IS NULL OR trim(l.class_code) = '') AND f.k IS NOT NULL, false) AS class_filled
FROM receipt_lines l LEFT JOIN f ON f.pn = l.pn
"""


# The next catalog with the ids of appended parts left out (NULL), since only
# their order relative to existing ids is fixed.
CATALOG_MERGE_WITHOUT_NEW_IDS_SQL = f"""
WITH r AS ({DEDUPE_CATALOG_SQL})
SELECT p.id, p.pn,
  CASE WHEN r.pn IS NOT NULL AND p.status IS NOT NULL AND p.status <> 'E' THEN r.description ELSE p.description END,
  CASE WHEN r.pn IS NOT NULL AND p.status IS NOT NULL AND p.status <> 'E' THEN r.position ELSE p.position END,
  CASE WHEN r.pn IS NOT NULL AND p.status IS NOT NULL AND p.status <> 'E' THEN r.position_aux ELSE p.position_aux END,
  CASE WHEN r.pn IS NOT NULL AND p.status IS NOT NULL AND p.status <> 'E' THEN r.class_code ELSE p.class_code END,
  CASE WHEN r.pn IS NOT NULL AND p.status IS NOT NULL AND p.status <> 'E' THEN 'A' ELSE p.status END,
  CASE WHEN r.pn IS NOT NULL AND p.status IS NOT NULL AND p.status <> 'E' THEN TIMESTAMP '2026-07-01 00:00:00'
       ELSE p.updated_at END
FROM products p LEFT JOIN r ON r.pn = p.pn
UNION ALL
SELECT NULL, r.pn, r.description, r.position, r.position_aux, r.class_code, 'I', TIMESTAMP '2026-07-01 00:00:00'
FROM r WHERE r.pn NOT IN (SELECT pn FROM products WHERE pn IS NOT NULL)
"""
