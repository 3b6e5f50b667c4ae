"""Shipment lifecycle: operator assignment, closing and reopening shipments
and users' label rows, and recording printed labels.

Commands arrive as DataFrames and are reduced to one per key (the highest
``seq`` wins where a command table has one) before they are joined, so a
command table never fans out an update.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockyard import schemas
from dockyard.functions.predicates import is_live, ntz, true_or_false

SHIPMENT = ["reference", "waybill"]


def _last_per_key(commands: DataFrame, keys: list[str], value: str) -> DataFrame:
    if "seq" in commands.columns:
        picked = F.max_by(F.col(value), F.col("seq"))
    else:
        picked = F.max(F.col(value))
    return commands.groupBy(*keys).agg(picked.alias(f"_new_{value}"))


def _set(target: DataFrame, hit: Column, values: dict[str, Column]) -> DataFrame:
    return target.select(*[
        F.when(hit, values[c]).otherwise(F.col(c)).alias(c) if c in values else F.col(c)
        for c in target.columns if not c.startswith("_")
    ])


def assign_operator(lines: DataFrame, commands: DataFrame) -> DataFrame:
    """Set ``operator_id`` on every line (deleted ones too) of shipments that still have a live line."""
    live_shipments = lines.filter(is_live("status")).select(*SHIPMENT).distinct()
    guarded = commands.join(live_shipments, SHIPMENT, "left_semi")
    return set_operator(lines, guarded, trim_reference=False)


def set_operator(lines: DataFrame, commands: DataFrame, trim_reference: bool = True) -> DataFrame:
    """Set ``operator_id`` on every line of the commanded shipments, with no live-line check.

    With ``trim_reference`` the reference matches after removing surrounding
    spaces on both sides; the waybill always matches exactly.
    """
    if trim_reference:
        cmds = commands.withColumn("reference", F.trim("reference"))
        ref = F.trim(F.col("reference"))
    else:
        cmds, ref = commands, F.col("reference")
    per = _last_per_key(cmds, SHIPMENT, "operator_id").withColumnRenamed("reference", "_c_ref") \
        .withColumnRenamed("waybill", "_c_wb")
    joined = lines.join(per, (ref == F.col("_c_ref")) & (F.col("waybill") == F.col("_c_wb")), "left")
    hit = F.col("_c_ref").isNotNull()
    return _set(joined, hit, {"operator_id": F.col("_new_operator_id")})


def close_user_scans(scan_log: DataFrame, commands: DataFrame, now: dt.datetime) -> DataFrame:
    """Stamp ``ended_at`` on a user's label rows of a shipment (any status), replacing earlier stamps."""
    keys = ["reference", "waybill", "user_id"]
    listed = commands.select(*keys).distinct().withColumn("_hit", F.lit(True))
    joined = scan_log.join(listed, keys, "left")
    return _set(joined, true_or_false(F.col("_hit")), {"ended_at": ntz(now)})


def close_shipments(lines: DataFrame, shipments: DataFrame, now: dt.datetime) -> DataFrame:
    """Stamp ``ended_at`` on every line of the listed shipments, with no completeness check."""
    listed = shipments.select(*SHIPMENT).distinct().withColumn("_hit", F.lit(True))
    joined = lines.join(listed, SHIPMENT, "left")
    return _set(joined, true_or_false(F.col("_hit")), {"ended_at": ntz(now)})


def reopen_shipments(lines: DataFrame, scan_log: DataFrame, shipments: DataFrame
                     ) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Clear ``ended_at`` on the lines and label rows of the listed shipments.

    Returns ``(next_lines, next_scan_log, counts)``; counts has one row per
    shipment with the matching line and label rows (whether already open or
    not) and their total.
    """
    listed = shipments.select(*SHIPMENT).distinct()
    flags = listed.withColumn("_hit", F.lit(True))
    next_lines = _set(lines.join(flags, SHIPMENT, "left"), true_or_false(F.col("_hit")),
                      {"ended_at": F.lit(None).cast(schemas.TS)})
    next_log = _set(scan_log.join(flags, SHIPMENT, "left"), true_or_false(F.col("_hit")),
                    {"ended_at": F.lit(None).cast(schemas.TS)})
    line_counts = lines.join(listed, SHIPMENT, "left_semi").groupBy(*SHIPMENT).agg(
        F.count(F.lit(1)).alias("line_rows"))
    log_counts = scan_log.join(listed, SHIPMENT, "left_semi").groupBy(*SHIPMENT).agg(
        F.count(F.lit(1)).alias("log_rows"))
    counts = (
        listed.join(line_counts, SHIPMENT, "left").join(log_counts, SHIPMENT, "left")
        .select(*SHIPMENT, F.coalesce("line_rows", F.lit(0)).alias("line_rows"),
                F.coalesce("log_rows", F.lit(0)).alias("log_rows"))
        .withColumn("total", F.col("line_rows") + F.col("log_rows"))
    )
    return next_lines, next_log, counts


def mark_printed(lines: DataFrame, scan_log: DataFrame, commands: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Record printed labels.

    Each command (``log_id``, ``line_id``, ``print_flag``, ``print_qty``,
    ``qrcode``) sets the print flag on the line ``line_id`` and flag, count and
    QR text on the label row ``log_id``; the two ids act independently.
    """
    on_line = _last_per_key(commands.withColumnRenamed("line_id", "id"), ["id"], "print_flag")
    next_lines = _set(lines.join(on_line, "id", "left"), F.col("_new_print_flag").isNotNull(),
                      {"print_flag": F.col("_new_print_flag")})
    order = F.col("seq") if "seq" in commands.columns else F.col("log_id")
    on_log = commands.groupBy(F.col("log_id").alias("id")).agg(
        F.max_by(F.struct("print_flag", "print_qty", "qrcode"), order).alias("_c"))
    next_log = _set(scan_log.join(on_log, "id", "left"), F.col("_c").isNotNull(), {
        "print_flag": F.col("_c.print_flag"), "print_qty": F.col("_c.print_qty"), "qrcode": F.col("_c.qrcode"),
    })
    return next_lines, next_log
