"""Where the goods are: stock in the wrong bin, stock of every bin by day, and goods counted but not booked."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dockyard import schemas
from dockyard.functions.cleansing import iso_timestamp
from dockyard.functions.predicates import is_live
from dockyard.functions.text import blank_after_trim
from dockyard.operators.catalog import current_products
from dockyard.operators.movements import label_bin_history


def _bin(name: str) -> Column:
    return F.upper(F.trim(name))


def _total(quantity: str | Column) -> Column:
    """Sum with NULL as 0, and 0 over nothing."""
    return F.coalesce(F.sum(quantity), F.lit(0)).cast(schemas.SUM_QTY)


def misplaced_stock(scan_log: DataFrame, movements: DataFrame, products: DataFrame) -> DataFrame:
    """Live labels lying in another bin than the catalog names for their part, per part and actual bin.

    A label lies where its latest readable event put it; of events at one time
    the greatest bin counts. Bins are compared in upper case without surrounding
    spaces. Labels without a bin, or of parts without one in the catalog, are
    left out. Events shrink to one row per label before they meet the labels.
    """
    events = movements.select("log_id", _bin("position").alias("position"), iso_timestamp("created_at").alias("at"))
    latest = events.filter(F.col("at").isNotNull() & (F.col("position") != "")).groupBy(F.col("log_id").alias("id")).agg(
        F.max(F.struct("at", "position")).alias("last"))
    labels = scan_log.filter(is_live("status")).select("id", "pn", "revised_qty").join(latest, "id")
    lying = labels.groupBy("pn", F.col("last.position").alias("position")).agg(
        F.count(F.lit(1)).alias("label_rows"), _total("revised_qty").alias("pieces"))
    named = current_products(products).select("pn", _bin("position").alias("catalog_position"))
    return lying.join(named.filter("catalog_position <> ''"), "pn").filter("position <> catalog_position").select(
        "pn", "position", "catalog_position", "label_rows", "pieces")


def bin_stock_by_day(movements: DataFrame, scan_log: DataFrame,
                     materialize: Callable[[DataFrame, str], DataFrame] = lambda df, _: df) -> DataFrame:
    """Labels that arrived in and left every bin per day, and the stock at the end of that day.

    Every stay of a live label adds to the day it began and takes off on the day
    it ended. The changes are summed per bin and day first, so the running stock
    orders one row per bin and day, however busy the bin is.
    """
    live = scan_log.filter(is_live("status")).select(
        F.col("id").alias("log_id"), F.coalesce("revised_qty", F.lit(0)).cast(schemas.QTY).alias("pieces"))
    stays = label_bin_history(movements, materialize).join(live, "log_id")

    def change(moment: str, sign: int) -> Column:
        return F.struct(F.to_date(moment).alias("day"), F.lit(int(sign > 0)).alias("arrived"),
                        F.lit(int(sign < 0)).alias("moved_away"), (F.col("pieces") * sign).alias("change"))

    changes = stays.select("position", F.inline(F.array(change("arrived_at", 1), change("left_at", -1))))
    days = changes.filter("day IS NOT NULL").groupBy("position", "day").agg(
        F.sum("arrived").alias("arrived"), F.sum("moved_away").alias("moved_away"), F.sum("change").alias("change"))
    upto = Window.partitionBy("position").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return days.select(
        "position", "day", "arrived", "moved_away", F.sum(F.col("arrived") - F.col("moved_away")).over(upto).alias("label_rows"),
        F.sum("change").over(upto).cast(schemas.SUM_QTY).alias("pieces"))


def receipt_reconciliation(lines: DataFrame, receipts: DataFrame) -> DataFrame:
    """Goods counted against goods receipts booked, per shipment reference and part.

    ``state`` is 'matched', 'not_booked' (counted only), 'not_counted' (booked
    only) or 'open' (neither). Both sides shrink to one row per key before they
    meet, so neither repeated receipts nor several lines of a key multiply.
    """
    counted = lines.filter(is_live("status")).groupBy(F.trim("reference").alias("reference"), F.trim("pn").alias("pn")).agg(
        F.count(F.lit(1)).alias("line_count"), _total("qty").alias("expected"), _total("revised_qty").alias("counted"))
    booked = receipts.filter(F.col("stock_flag").isin("G", "S") & ~blank_after_trim("grn")).select(
        F.trim("file_ref_prefix").alias("reference"), F.trim("item").alias("pn"), F.trim("grn").alias("grn")).distinct()
    booked = booked.groupBy("reference", "pn").agg(F.count(F.lit(1)).alias("bookings"))
    zero, is_counted, is_booked = F.lit(0), F.col("counted") > 0, F.col("bookings") > 0
    both = counted.join(booked, ["reference", "pn"], "full").select(
        "reference", "pn", F.coalesce("line_count", zero).cast("long").alias("line_count"),
        *[F.coalesce(c, zero).cast(schemas.SUM_QTY).alias(c) for c in ("expected", "counted")],
        F.coalesce("bookings", zero).cast("long").alias("bookings"))
    return both.withColumn("state", F.when(is_counted & is_booked, "matched").when(is_counted, "not_booked")
                           .when(is_booked, "not_counted").otherwise("open"))
