"""Row predicates shared by reports and updates."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from dockyard.functions.text import col_

DELETED = "E"


def is_live(status: str | Column = "status") -> Column:
    """Live rows: status neither NULL nor deleted."""
    s = col_(status)
    return s.isNotNull() & (s != DELETED)


def not_deleted(status: str | Column = "status") -> Column:
    """Rows not marked deleted; a NULL status counts as live."""
    s = col_(status)
    return s.isNull() | (s != DELETED)


def true_or_false(cond: Column) -> Column:
    """SQL three-valued condition collapsed to two values (NULL is false)."""
    return F.coalesce(cond, F.lit(False))


# Discrepancy kinds of a receipt line or label row. They overlap, and a
# comparison with NULL fails, so NULL damage fails kinds 1 and 5.
DISCREPANCY_KINDS = {
    1: "matched",
    2: "excess",
    3: "undeclared",
    4: "damaged",
    5: "short",
}


def discrepancy(kind: int) -> Column:
    qty, revised = F.col("qty"), F.col("revised_qty")
    damaged = F.col("damaged_qty")
    conds = {
        1: (qty == revised) & (damaged == 0),
        2: F.col("excess_qty") > 0,
        3: F.col("undeclared_qty") > 0,
        4: damaged > 0,
        5: (qty > revised) & (damaged == 0),
    }
    if kind not in conds:
        raise ValueError(f"unknown discrepancy kind {kind}")
    return true_or_false(conds[kind])


def ntz(value: dt.datetime) -> Column:
    """A zone-less timestamp literal, built from text so that no time zone applies."""
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def hours_between(start: Column, end: Column) -> Column:
    """``end - start`` in hours, on the zone-less wall-clock values."""
    return F.timestamp_diff("MICROSECOND", start, end) / F.lit(3_600_000_000.0)


def wall_micros(c: str | Column) -> Column:
    """A zone-less timestamp as microseconds since 1970 on its own clock."""
    return F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), col_(c))


def as_timestamp(value: str | dt.datetime | dt.date) -> Column:
    """A literal bound. A date-only text means midnight of that day."""
    if isinstance(value, dt.datetime):
        return ntz(value)
    if isinstance(value, dt.date):
        return ntz(dt.datetime(value.year, value.month, value.day))
    text = value.strip()
    if len(text) == 10:
        text += " 00:00:00"
    return F.to_timestamp_ntz(F.lit(text), F.lit("yyyy-MM-dd HH:mm:ss"))


def between(c: str | Column, start, end) -> Column:
    """Inclusive range test for filters; both bounds are required and a NULL value is filtered out.

    The plain comparison lets Spark push the period down to the scan. Wrap it in
    ``true_or_false`` before negating or returning it.
    """
    if start is None or end is None:
        raise ValueError("a period needs both bounds")
    return col_(c).between(start, end)
