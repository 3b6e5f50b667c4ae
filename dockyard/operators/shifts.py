"""Share open shipments out among the operators of a shift."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dockyard.functions.predicates import is_live, true_or_false, wall_micros
from dockyard.functions.sequencing import ROWS_PER_BLOCK, assign_consecutive_ids, running_aggregates

SHIPMENT = ["reference", "waybill"]
# Later than any time in microseconds: ordinary shipments queue behind all urgent ones.
_AFTER_URGENT = 1 << 60


def open_shipments(lines: DataFrame) -> DataFrame:
    """Shipments with live lines not yet finished: their number, whether one is urgent, and the oldest."""
    opened = lines.filter(is_live("status") & F.col("ended_at").isNull())
    return opened.groupBy(*[F.trim(c).alias(c) for c in SHIPMENT]).agg(
        F.count(F.lit(1)).alias("open_lines"), F.bool_or(true_or_false(F.col("criticality").startswith("E"))).alias("urgent"),
        F.min("created_at").alias("oldest"))


def _ranked(shipments: DataFrame, total: int) -> DataFrame:
    """Number the urgent and the other shipments from 0, largest first.

    Shipments of one size may come in any order, so each size is split by a hash
    of its keys and only the counts of these parts are ordered together.
    """
    parts = total // ROWS_PER_BLOCK + 1
    split = shipments.withColumn("part", F.pmod(F.xxhash64(*SHIPMENT), F.lit(parts)))
    group = ["urgent", "open_lines", "part"]
    before = Window.partitionBy("urgent").orderBy(F.desc("open_lines"), "part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = split.groupBy(*group).agg(F.count(F.lit(1)).alias("n")).select(
        *group, F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset"))
    inside = F.row_number().over(Window.partitionBy(*group).orderBy(*SHIPMENT))
    return split.withColumn("inside", inside).join(offsets, group).withColumn(
        "rank", F.col("offset") + F.col("inside") - 1).drop("part", "inside", "offset")


def plan_shift(lines: DataFrame, users: DataFrame,
               materialize: Callable[[DataFrame, str], DataFrame] = lambda df, _: df) -> DataFrame:
    """One operator and a turn for every open shipment.

    Shipments are dealt like cards, largest first: urgent ones from the first
    operator to the last, the others from the last to the first. Loads of either
    kind then differ by at most its largest shipment, and as the two lean in
    opposite directions, so do their sums. ``turn`` puts urgent shipments first,
    then the oldest. Without operators both stay NULL.
    """
    staff = users.filter(is_live("status") & (F.lower(F.trim("user_type")) == "operator")).select("id").distinct()
    staff = materialize(assign_consecutive_ids(staff, "id", -1, "seat"), "shift_operators")
    seats = staff.count()
    shipments = materialize(open_shipments(lines), "open_shipments")
    if not seats:
        return shipments.select(*SHIPMENT, F.lit(None).cast("long").alias("operator_id"), "open_lines", "urgent",
                                F.lit(None).cast("int").alias("turn"))
    card = F.col("rank") % seats
    dealt = _ranked(shipments, shipments.count()).withColumn(
        "seat", F.when(F.col("urgent"), card).otherwise(seats - 1 - card))
    dealt = dealt.join(staff.withColumnRenamed("id", "operator_id"), "seat").select(
        "operator_id", *SHIPMENT, "open_lines", "urgent",
        (wall_micros("oldest") + F.when(F.col("urgent"), 0).otherwise(_AFTER_URGENT)).alias("due"))
    dealt = materialize(dealt, "dealt_shipments")
    moments = dealt.groupBy("operator_id", "due").agg(F.count(F.lit(1)).alias("n"))
    earlier = running_aggregates(moments, ["operator_id"], "due", [("n", "earlier", "sum", False)]).drop("n")
    tie = F.row_number().over(Window.partitionBy("operator_id", "due").orderBy(*SHIPMENT))
    return dealt.withColumn("tie", tie).join(earlier, ["operator_id", "due"]).select(
        *SHIPMENT, "operator_id", "open_lines", "urgent",
        (F.coalesce("earlier", F.lit(0)) + F.col("tie")).cast("int").alias("turn"))


def hand_out(lines: DataFrame, plan: DataFrame) -> DataFrame:
    """``lines`` with the planned operator on every line of a planned shipment, deleted ones too."""
    planned = plan.filter("operator_id IS NOT NULL").select(
        *[F.col(c).alias(f"_{c}") for c in SHIPMENT], F.col("operator_id").cast("string").alias("_operator"))
    joined = lines.join(planned, (F.trim("reference") == F.col("_reference")) & (F.trim("waybill") == F.col("_waybill")), "left")
    return joined.select(*[F.coalesce("_operator", c).alias(c) if c == "operator_id" else F.col(c) for c in lines.columns])
