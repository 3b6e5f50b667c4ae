"""Sinks: the JSON listing export and the movement table append."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame

from dockyard.functions.cleansing import format_report_dates
from dockyard.operators.movements import normalize_movements

LISTING_FIELDS = ["id", "reference", "waybill", "pn", "qty", "revised_qty", "operator_id", "status",
                  "grn1", "grn3", "process_date", "created_at", "ended_at"]


def listing_rows(lines: DataFrame) -> DataFrame:
    """The receipt-line listing with day-first dates, one row per line of any status."""
    rows = lines.select(*LISTING_FIELDS)
    return format_report_dates(rows, ["grn1", "grn3", "process_date"], ["created_at", "ended_at"])


def export_listing(lines: DataFrame, path: str) -> None:
    """Write the listing as JSON lines, every field present and NULL written as ``null``.

    Quantities are JSON numbers with four decimals, so a reader that declares
    ``decimal(18,4)`` gets the stored values back exactly. An existing
    ``path`` is never replaced: the write fails instead.
    """
    listing_rows(lines).write.mode("errorifexists").option("ignoreNullFields", False).json(path)


def append_movements(events: DataFrame, path: str, now: dt.datetime) -> None:
    """Append placement events to the movement table, defaults filled, nothing deduplicated."""
    normalize_movements(events, now).write.mode("append").parquet(path)


def write_table_jdbc(df: DataFrame, url: str, table: str, properties: dict[str, str], mode: str = "append",
                     batch_size: int = 5000) -> None:
    """Write a table to a database over JDBC; each task sends its rows in batches of ``batch_size``."""
    df.write.option("batchsize", batch_size).jdbc(url, table, mode=mode, properties=properties)
