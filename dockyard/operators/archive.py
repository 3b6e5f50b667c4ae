"""Tell finished shipments, with their labels and placement events, from those still at work."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockyard.functions.predicates import ntz

SHIPMENT = ["reference", "waybill"]
FINISHED_ON = "finished_on"


def finished_shipments(lines: DataFrame, before: dt.datetime) -> DataFrame:
    """Shipments whose lines, deleted ones included, have all ended, the last of them earlier than ``before``."""
    ended = lines.groupBy(*[F.trim(c).alias(c) for c in SHIPMENT]).agg(
        F.count_if(F.col("ended_at").isNull()).alias("open"), F.max("ended_at").alias("last"))
    return ended.filter((F.col("open") == 0) & (F.col("last") < ntz(before))).select(
        *SHIPMENT, F.to_date("last").alias(FINISHED_ON))


def split_finished(lines: DataFrame, scan_log: DataFrame, movements: DataFrame, before: dt.datetime,
                   materialize: Callable[[DataFrame, str], DataFrame] = lambda df, _: df
                   ) -> tuple[dict[str, tuple[DataFrame, DataFrame]], DataFrame]:
    """``({table: (rows to archive, rows that stay)}, one summary row per archived shipment)``.

    Labels follow their line and events their label, whatever their status.
    Rows to archive carry the day on which their shipment finished. One join per
    table against unique ids tells them apart, so repeated events stay repeated.
    """
    columns = ["_owner", *[f"_{c}" for c in SHIPMENT], FINISHED_ON]
    done = finished_shipments(lines, before)
    keyed = lines.select(F.col("id").alias("_owner"), *[F.trim(c).alias(c) for c in SHIPMENT]).join(done, SHIPMENT)
    line_owners = materialize(keyed.select("_owner", *[F.col(c).alias(f"_{c}") for c in SHIPMENT], FINISHED_ON), "finished_lines")
    labels = scan_log.select("id", "line_id").join(line_owners, F.col("line_id") == F.col("_owner"))
    label_owners = materialize(labels.drop("_owner").withColumnRenamed("id", "_owner").select(*columns), "finished_labels")

    split, counts = {}, None
    for name, table, key, owners in (("receipt_lines", lines, "id", line_owners), ("scan_log", scan_log, "line_id", line_owners),
                                     ("movements", movements, "log_id", label_owners)):
        owned = F.col(key) == F.col("_owner")
        moved = table.join(owners, owned)
        split[name] = moved.select(*table.columns, FINISHED_ON), table.join(owners, owned, "left_anti")
        count = moved.groupBy(*columns[1:]).agg(F.count(F.lit(1)).alias("n")).withColumn("table", F.lit(name))
        counts = count if counts is None else counts.unionByName(count)
    summary = counts.groupBy(*columns[1:]).agg(*[
        F.coalesce(F.sum(F.when(F.col("table") == name, F.col("n"))), F.lit(0)).alias(out)
        for name, out in (("receipt_lines", "line_rows"), ("scan_log", "log_rows"), ("movements", "event_rows"))])
    return split, summary.withColumnsRenamed({f"_{c}": c for c in SHIPMENT})
