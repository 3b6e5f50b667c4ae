"""How receiving progresses: the backlog of open lines by day, and what every document covers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dockyard import schemas
from dockyard.functions.predicates import is_live, true_or_false
from dockyard.functions.text import blank_after_trim
from dockyard.operators.reports import DOCUMENT_FIELDS


def daily_backlog(lines: DataFrame) -> DataFrame:
    """Live lines opened, finished and still open per calendar day, days without events included.

    Each line adds to the day it was created and takes off on the day it ended;
    running sums over the calendar give the open lines, how many of them are
    urgent and the quantity they expect. Only one row per day is ever ordered.
    A line that ended before the day of its creation was never open.
    """
    live = lines.filter(is_live("status")).select(
        F.to_date("created_at").alias("created"), F.to_date("ended_at").alias("ended"),
        true_or_false(F.col("criticality").startswith("E")).cast("long").alias("urgent"),
        F.coalesce(F.col("qty"), F.lit(0)).alias("qty"))

    def event(day: str, sign: int, counts: Column) -> Column:
        change = F.when(counts, F.lit(sign)).otherwise(F.lit(0))
        return F.struct(
            F.col(day).alias("day"), F.lit(int(sign > 0)).alias("opened"), F.lit(int(sign < 0)).alias("finished"),
            change.alias("open_lines"), (change * F.col("urgent")).alias("open_urgent"),
            (change * F.col("qty")).cast(schemas.SUM_QTY).alias("open_expected"))

    was_open = F.col("ended").isNull() | (F.col("ended") >= F.col("created"))
    events = live.select(F.inline(F.array(event("created", 1, was_open), event("ended", -1, was_open)))).filter(
        "day IS NOT NULL")
    measures = ["opened", "finished", "open_lines", "open_urgent", "open_expected"]
    changes = events.groupBy("day").agg(*[F.sum(m).alias(m) for m in measures])
    calendar = changes.agg(F.min("day").alias("first"), F.max("day").alias("last")).filter("first IS NOT NULL").select(
        F.explode(F.sequence("first", "last")).alias("day"))
    upto = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    zero = F.lit(0)
    return calendar.join(changes, "day", "left").select(
        "day", *[F.coalesce(m, zero).cast("long").alias(m) for m in measures[:2]],
        *[F.sum(F.coalesce(m, zero)).over(upto).cast("long").alias(m) for m in measures[2:4]],
        F.coalesce(F.sum("open_expected").over(upto), zero).cast(schemas.SUM_QTY).alias("open_expected"))


def document_trace(lines: DataFrame) -> DataFrame:
    """Shipments and operators behind every document number, code and date of live lines.

    The six document fields are turned into rows before one aggregate, so a
    value's rows are the task board of the lines that carry it. Dates are text as
    yyyy-MM-dd, times with six digits of fraction; blank values give no row.
    """

    def as_text(name: str) -> Column:
        text = F.col(name).cast("string")
        if name != "aaf":
            return text
        return F.concat(F.substring(text, 1, 19), F.lit("."), F.rpad(F.substring(text, 21, 6), 6, "0"))

    values = F.array(*[F.struct(F.lit(n).alias("field"), as_text(n).alias("value")) for n in DOCUMENT_FIELDS])
    rows = lines.filter(is_live("status")).select(
        "reference", "waybill", "operator_id", "created_at", "started_at", "ended_at", F.inline(values))
    return rows.filter(~blank_after_trim("value")).groupBy("field", "value", "reference", "waybill", "operator_id").agg(
        F.count(F.lit(1)).alias("line_count"), F.min("created_at").alias("created_at"),
        F.min("started_at").alias("started_at"), F.max("ended_at").alias("ended_at"))
