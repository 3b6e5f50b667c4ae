"""Match lines counted short with lines of the same part counted beyond expectation."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockyard import schemas
from dockyard.functions.predicates import is_live, wall_micros
from dockyard.functions.sequencing import running_aggregates

# Quantities have four decimals; whole units of the last one add up exactly.
UNITS = 10_000


def _queued(lines: DataFrame, keys: list[str]) -> DataFrame:
    """Each line's span ``[start, end)`` in the queue of its keys, ordered by creation and then id.

    Times may repeat, so a line starts after the total of earlier times and of
    smaller ids at its own time.
    """
    times = lines.groupBy(*keys, "micros").agg(F.sum("units").alias("total"))
    times = running_aggregates(times, keys, "micros", [("total", "earlier", "sum", False)]).drop("total")
    within = running_aggregates(lines, [*keys, "micros"], "id", [("units", "same_time", "sum", False)])
    start = F.coalesce("earlier", F.lit(0)) + F.coalesce("same_time", F.lit(0))
    return within.join(times, [*keys, "micros"]).select(*keys, "id", start.alias("start"), (start + F.col("units")).alias("end"))


def _exchange(surplus: DataFrame, shortage: DataFrame, keys: list[str], materialize) -> DataFrame:
    """``surplus_id``, ``shortage_id`` and ``units`` of all lines whose spans in the two queues overlap.

    An overlap begins where one of its lines does. So every start looks up the
    latest line of either side by a running maximum, and no pairs are tried out.
    """
    starts = None
    for side, lines in (("surplus", surplus), ("shortage", shortage)):
        spans = _queued(lines, keys).withColumn(side, F.struct("start", "end", "id"))
        other = "shortage" if side == "surplus" else "surplus"
        spans = spans.withColumn(other, F.lit(None).cast(spans.schema[side].dataType)).select(*keys, "start", "surplus", "shortage")
        starts = spans if starts is None else starts.unionByName(spans)
    starts = materialize(starts.groupBy(*keys, "start").agg(
        F.max("surplus").alias("surplus"), F.max("shortage").alias("shortage")), "shortage_queues")
    met = running_aggregates(starts, keys, "start", [("surplus", "giver", "max", True), ("shortage", "taker", "max", True)])
    return met.select(
        F.col("giver.id").alias("surplus_id"), F.col("taker.id").alias("shortage_id"), *keys,
        (F.least("giver.end", "taker.end") - F.col("start")).alias("units"),
    ).filter("surplus_id IS NOT NULL AND shortage_id IS NOT NULL AND units > 0")


def match_shortages(lines: DataFrame, materialize: Callable[[DataFrame, str], DataFrame] = lambda df, _: df) -> DataFrame:
    """Pairs of live lines that may have exchanged pieces: ``surplus_id`` has too many of a part, ``shortage_id`` too few.

    Surpluses fill shortages within the shipment first and then, with what is
    left, across shipments; in both rounds the oldest come first. Only finished
    lines can be short. Per part the pieces add up to the smaller of total
    surplus and total shortage. ``materialize`` may write the steps that are
    read more than once.
    """
    over = F.coalesce("revised_qty", F.lit(0)) - F.coalesce("qty", F.lit(0))
    shipment = ["reference", "waybill", "pn"]
    live = lines.filter(is_live("status")).select(
        "id", *[F.trim(c).alias(c) for c in shipment], wall_micros("created_at").alias("micros"),
        (over * UNITS).cast("long").alias("over"), F.col("ended_at").isNotNull().alias("ended"))
    live = materialize(live.filter("over > 0 OR (over < 0 AND ended)"), "uneven_lines")
    surplus, shortage = (live.filter(f"over {sign} 0").withColumn("units", F.abs("over")) for sign in "><")

    same = materialize(_exchange(surplus, shortage, shipment, materialize), "matched_in_shipment")

    def left(side: DataFrame, key: str) -> DataFrame:
        used = same.groupBy(F.col(key).alias("id")).agg(F.sum("units").alias("used"))
        rest = side.join(used, "id", "left").withColumn("units", F.col("units") - F.coalesce("used", F.lit(0)))
        return rest.filter("units > 0").drop("used")

    across = _exchange(left(surplus, "surplus_id"), left(shortage, "shortage_id"), ["pn"], materialize)
    pairs = same.withColumn("same_shipment", F.lit(True)).drop("reference", "waybill").unionByName(
        across.withColumn("same_shipment", F.lit(False)))
    return pairs.select("surplus_id", "shortage_id", "pn", "same_shipment",
                        (F.col("units") / F.lit(UNITS).cast("decimal(5,0)")).cast(schemas.SUM_QTY).alias("pieces"))
