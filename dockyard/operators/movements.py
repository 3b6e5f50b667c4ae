"""Bin placement events: ingest with defaults, search and current bin per part."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockyard.functions.cleansing import iso_timestamp
from dockyard.functions.predicates import as_timestamp, hours_between, is_live, ntz, wall_micros
from dockyard.functions.sequencing import exact_percentiles, running_aggregates
from dockyard.functions.text import blank_after_trim, contains


def _default_if_empty(c: str, default: str):
    return F.when(F.col(c).isNull() | (F.col(c) == ""), F.lit(default)).otherwise(F.col(c))


def normalize_movements(events: DataFrame, now: dt.datetime) -> DataFrame:
    """Typed movement rows as stored: absent ``confirm`` is 'N', absent ``synchronize`` 'F',
    and missing or unreadable times are ``now``. Nothing is deduplicated."""
    now_col = ntz(now)
    return events.select(
        "log_id", "user_id", "pn", "position", "standard_position", "reference",
        F.coalesce(iso_timestamp("created_at"), now_col).alias("created_at"),
        "cont", "status",
        _default_if_empty("confirm", "N").alias("confirm"),
        F.coalesce(iso_timestamp("updated_at"), now_col).alias("updated_at"),
        _default_if_empty("synchronize", "F").alias("synchronize"),
    )


def search_movements(
    movements: DataFrame, users: DataFrame,
    log_id: int | None = None, pn: str | None = None, reference: str | None = None,
    position: str | None = None, confirm: str | None = None, user_id: int | None = None,
    start=None, end=None,
) -> DataFrame:
    """Placement events with the user's name; every filter is optional.

    ``movements`` holds the raw event text; its ``created_at`` is read as a
    timestamp and each date bound is inclusive. The user dimension is joined
    by id (left join, so unknown users keep their events with a NULL name).
    """
    events = movements.withColumn("created_at", iso_timestamp("created_at"))
    if log_id:
        events = events.filter(F.col("log_id") == log_id)
    if pn:
        events = events.filter(F.col("pn") == pn)
    if reference:
        events = events.filter(F.col("reference") == reference)
    if position:
        events = events.filter(contains("position", position))
    if confirm:
        events = events.filter(F.col("confirm") == confirm)
    if user_id:
        events = events.filter(F.col("user_id") == user_id)
    if start is not None:
        events = events.filter(F.coalesce(F.col("created_at") >= as_timestamp(start), F.lit(False)))
    if end is not None:
        events = events.filter(F.coalesce(F.col("created_at") <= as_timestamp(end), F.lit(False)))
    names = users.select(F.col("id").alias("user_id"), F.col("name").alias("user_name"))
    return events.join(names, "user_id", "left").select(
        "log_id", "user_id", "user_name", "pn", "position", "reference", "created_at", "confirm",
    )


def current_part_positions(movements: DataFrame) -> DataFrame:
    """Each part's bin from its latest placement event (ties: highest log id, then greatest bin).

    One aggregate per part: the maximum of (created_at, log_id, position) as a
    struct, merged across partitions, so a part with many events never sits in
    one task.
    """
    usable = movements.withColumn("created_at", iso_timestamp("created_at")).filter(
        F.col("pn").isNotNull() & F.col("created_at").isNotNull()
    )
    latest = usable.groupBy("pn").agg(
        F.max(F.struct("created_at", "log_id", "position")).alias("_m"),
        F.count(F.lit(1)).alias("events"),
    )
    return latest.select("pn", "_m.position", "_m.log_id", "_m.created_at", "events")


def _latest_placement_per_label(movements: DataFrame) -> DataFrame:
    """Each label row's latest readable placement event (ties: greatest bin, NULL lowest)."""
    usable = movements.withColumn("created_at", iso_timestamp("created_at")).filter(F.col("created_at").isNotNull())
    return usable.groupBy("log_id").agg(F.max(F.struct("created_at", "position")).alias("_m")).select(
        F.col("log_id").alias("id"), F.col("_m.created_at").alias("placed_at"), F.col("_m.position").alias("bin"))


def dock_to_stock(lines: DataFrame, scan_log: DataFrame, movements: DataFrame) -> DataFrame:
    """Per shipment: from the first line created to the last placement of its live label rows.

    ``hours`` is NULL until a label row of the shipment has been placed;
    ``fully_placed`` tells whether every live label row has a placement event.
    """
    created = lines.groupBy("reference", "waybill").agg(F.min("created_at").alias("first_created_at"))
    placed = scan_log.filter(is_live("status")).select("id", "reference", "waybill").join(
        _latest_placement_per_label(movements), "id", "left")
    per_shipment = placed.groupBy("reference", "waybill").agg(
        F.count(F.lit(1)).alias("label_rows"),
        F.count("placed_at").alias("placed_rows"),
        F.max("placed_at").alias("last_placed_at"),
    )
    return created.join(per_shipment, ["reference", "waybill"]).select(
        "reference", "waybill", "first_created_at", "last_placed_at", "label_rows", "placed_rows",
        (F.col("placed_rows") == F.col("label_rows")).alias("fully_placed"),
        hours_between(F.col("first_created_at"), F.col("last_placed_at")).alias("hours"),
    )


def bin_utilisation(scan_log: DataFrame, movements: DataFrame, positions: DataFrame) -> DataFrame:
    """Live counted pieces per bin, each label row in the bin of its latest placement event.

    ``registered`` tells whether the bin is in the registry; label rows never
    placed are not counted.
    """
    live = scan_log.filter(is_live("status")).select("id", "revised_qty")
    placed = live.join(_latest_placement_per_label(movements), "id").filter(F.col("bin").isNotNull())
    registry = positions.filter(F.col("position").isNotNull()).select(F.col("position").alias("bin")).distinct() \
        .withColumn("registered", F.lit(True))
    return placed.groupBy("bin").agg(
        F.count(F.lit(1)).alias("label_rows"),
        F.sum("revised_qty").cast("decimal(28,4)").alias("pieces"),
    ).join(registry, "bin", "left").withColumn("registered", F.coalesce("registered", F.lit(False)))


def operator_hourly_load(scan_log: DataFrame, movements: DataFrame) -> DataFrame:
    """Live label rows counted and placement events made per user and hour of day, pooled over days.

    Both sides are reduced per (user, hour) before one full outer join, so a
    busy user never fans out; hours with activity on one side only show 0 on
    the other. Placements with unreadable times are left out.
    """
    counted = scan_log.filter(is_live("status")).groupBy(
        "user_id", F.hour("created_at").alias("hour")).agg(F.count(F.lit(1)).alias("label_rows"))
    placed = movements.withColumn("_t", iso_timestamp("created_at")).filter(F.col("_t").isNotNull()).groupBy(
        "user_id", F.hour("_t").alias("hour")).agg(F.count(F.lit(1)).alias("placements"))
    joined = counted.join(placed, (counted["user_id"].eqNullSafe(placed["user_id"])) &
                          (counted["hour"] == placed["hour"]), "full")
    return joined.select(
        F.coalesce(counted["user_id"], placed["user_id"]).alias("user_id"),
        F.coalesce(counted["hour"], placed["hour"]).alias("hour"),
        F.coalesce("label_rows", F.lit(0)).alias("label_rows"),
        F.coalesce("placements", F.lit(0)).alias("placements"),
    )


def label_bin_history(movements: DataFrame, materialize: Callable[[DataFrame, str], DataFrame] = lambda df, _: df
                      ) -> DataFrame:
    """Where each label row's goods have lain: one row per stay in a bin.

    Events without a readable time or a bin are left out; of several events of a
    label at one time the greatest bin counts, so repeated and late events
    change nothing. A stay begins where the bin differs from the event before.
    The event before and the number of the stay come from running aggregates
    that split a label with very many events over blocks of time.
    ``materialize`` may write the steps that are read more than once.
    """
    read = movements.select("log_id", "position", iso_timestamp("created_at").alias("at")).filter(
        F.col("at").isNotNull() & ~blank_after_trim("position"))
    events = read.groupBy("log_id", "at").agg(F.max("position").alias("position")).withColumn("micros", wall_micros("at"))
    events = materialize(events.withColumn("here", F.struct("micros", "position")), "bin_events")
    moved = running_aggregates(events, ["log_id"], "micros", [("here", "before", "max", False)])
    moved = moved.withColumn("starts", (~F.col("position").eqNullSafe(F.col("before.position"))).cast("int"))
    moved = materialize(moved.drop("here", "before"), "bin_changes")
    stays = running_aggregates(moved, ["log_id"], "micros", [("starts", "stay", "sum", True)])
    stays = materialize(stays.groupBy("log_id", "stay", "position").agg(
        F.min("at").alias("arrived_at"), F.count(F.lit(1)).alias("events")), "bin_stays")
    following = stays.select("log_id", (F.col("stay") - 1).alias("stay"), F.col("arrived_at").alias("left_at"))
    return stays.join(following, ["log_id", "stay"], "left").select(
        "log_id", F.col("stay").cast("int").alias("stay"), "position", "arrived_at", "left_at", "events")


def dock_to_stock_percentiles(lines: DataFrame, scan_log: DataFrame, movements: DataFrame) -> DataFrame:
    """Median and 90th percentile hours from dock to stock, per input type and week of the shipment's first line.

    Shipments count once every live label row has a placement event, with or
    without a time; the last readable time ends the shipment. Surrounding spaces
    of shipment keys are ignored.
    """
    shipment = [F.trim(c).alias(c) for c in ("reference", "waybill")]
    first = lines.filter(is_live("status")).groupBy(*shipment).agg(F.min_by(
        F.struct("created_at", "input_type"), F.struct("created_at", "id")).alias("first"))
    placed = movements.groupBy(F.col("log_id").alias("id")).agg(
        F.max(iso_timestamp("created_at")).alias("placed_at"), F.lit(True).alias("placed"))
    labels = scan_log.filter(is_live("status")).select("id", *shipment).join(placed, "id", "left")
    done = labels.groupBy("reference", "waybill").agg(
        F.count_if(F.col("placed").isNull()).alias("waiting"), F.max("placed_at").alias("last")).filter("waiting = 0")
    spans = first.join(done, ["reference", "waybill"]).select(
        "first.input_type", F.to_date(F.date_trunc("week", F.to_date("first.created_at"))).alias("week"),
        (wall_micros("last") - wall_micros("first.created_at")).alias("micros"))
    found = exact_percentiles(spans, ["input_type", "week"], "micros", {"p50": 0.5, "p90": 0.9})
    return found.select("input_type", "week", F.col("n").alias("shipments"), (F.col("p50") / 3.6e9).alias("p50_hours"),
                        (F.col("p90") / 3.6e9).alias("p90_hours"))
