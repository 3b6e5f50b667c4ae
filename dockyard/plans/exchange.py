"""Exchange jobs: movement ingest and the JSON listing export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dockyard.operators.movements import normalize_movements
from dockyard.plans import settings as cfg
from dockyard.sources import sinks, store
from dockyard.sources.tables import Tables

MOVEMENT_TS_SQL = ("coalesce(try_strptime(trim({0}), '%Y-%m-%d %H:%M:%S.%f'), "
                   "try_strptime(trim({0}), '%Y-%m-%d %H:%M:%S'), TIMESTAMP '2026-07-01 00:00:00')")


def movement_ingest_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Append the received placement events, defaults filled, and return the appended rows."""
    t = Tables(spark, base_dir)
    return store.add_rows(normalize_movements(t.movements, cfg.RUN_TIME), "movements")


MOVEMENT_INGEST_SQL = f"""
SELECT log_id, user_id, pn, position, standard_position, reference, {MOVEMENT_TS_SQL.format('created_at')} AS created_at,
  cont, status, CASE WHEN confirm IS NULL OR confirm = '' THEN 'N' ELSE confirm END AS confirm,
  {MOVEMENT_TS_SQL.format('updated_at')} AS updated_at,
  CASE WHEN synchronize IS NULL OR synchronize = '' THEN 'F' ELSE synchronize END AS synchronize
FROM movements
"""

LISTING_SCHEMA = (
    "id long, reference string, waybill string, pn string, qty decimal(18,4), revised_qty decimal(18,4), "
    "operator_id string, "
    "status string, grn1 string, grn3 string, process_date string, created_at string, ended_at string"
)


def listing_export_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Export every receipt line as JSON lines and return the export read back."""
    t = Tables(spark, base_dir)
    path = store.new_location(spark, "listing_export")
    sinks.export_listing(t.receipt_lines, path)
    return spark.read.schema(LISTING_SCHEMA).json(path)


LISTING_EXPORT_SQL = """
SELECT id, reference, waybill, pn, qty, revised_qty, operator_id, status, strftime(grn1, '%d/%m/%Y') AS grn1,
  strftime(grn3, '%d/%m/%Y') AS grn3, strftime(process_date, '%d/%m/%Y') AS process_date,
  strftime(created_at, '%d/%m/%Y %H:%M:%S') AS created_at, strftime(ended_at, '%d/%m/%Y %H:%M:%S') AS ended_at
FROM receipt_lines
"""
