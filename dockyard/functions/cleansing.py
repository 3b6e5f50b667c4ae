"""Cleansing projections for feed text: numbers, dates and report formats."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockyard import schemas
from dockyard.functions.text import col_, strip_ws

# Day-first input dates accept one or two digit day and month.
INPUT_DAY_FIRST = "d/M/yyyy"
# Masked empty date sent by the data-entry screens.
EMPTY_DATE_MASK = "  /  /    "
# Feed timestamps: 'yyyy-MM-dd HH:mm:ss', with an optional fraction of up to six digits.
ISO_TIMESTAMP = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?$"
ISO_DATE = "yyyy-MM-dd"


def brazilian_number(c: str | Column) -> tuple[Column, Column]:
    """Parse Brazilian-format number text ('1.234,56') into ``decimal(18,4)``.

    Returns ``(value, ok)``. The text is stripped; NULL or empty is 0; then
    CR and LF are removed, every '.' (thousands separator) is dropped and ','
    becomes the decimal point, so '1.5' reads as 15. Text that still is not a
    number gives NULL with ``ok`` false.
    """
    stripped = strip_ws(col_(c))
    cleaned = F.replace(
        F.regexp_replace(F.regexp_replace(stripped, "[\r\n]", ""), r"\.", ""), F.lit(","), F.lit(".")
    )
    parsed = cleaned.try_cast(schemas.QTY)
    is_empty = col_(c).isNull() | (stripped == "")
    value = F.when(is_empty, F.lit(0).cast(schemas.QTY)).otherwise(parsed)
    return value, value.isNotNull()


def day_first_date(c: str | Column) -> Column:
    """Parse day-first date text; blanks, the empty mask, 'NULL' and invalid dates give NULL."""
    c = col_(c)
    text = strip_ws(c)
    usable = c.isNotNull() & (text != "") & (c != EMPTY_DATE_MASK) & (F.upper(text) != "NULL")
    return F.when(usable, F.try_to_date(text, INPUT_DAY_FIRST))


def iso_timestamp(c: str | Column) -> Column:
    """Read 'yyyy-MM-dd HH:mm:ss[.ffffff]' text (surrounding whitespace stripped); other text gives NULL.

    No time zone applies, so hours that a zone's clocks skip are read as they stand.
    """
    text = strip_ws(col_(c).cast("string"))
    return F.when(text.rlike(ISO_TIMESTAMP), text.try_cast("timestamp_ntz"))


def _day_first(c: str) -> Column:
    text = F.col(c).cast("string")
    return F.concat_ws("/", F.substring(text, 9, 2), F.substring(text, 6, 2), F.substring(text, 1, 4))


def iso_date(c: str | Column) -> Column:
    """Read 'yyyy-MM-dd' text; blank or unreadable text gives NULL."""
    return F.try_to_date(strip_ws(col_(c)), ISO_DATE)


def format_report_dates(df: DataFrame, dates: list[str], timestamps: list[str]) -> DataFrame:
    """Render date columns as dd/MM/yyyy and timestamps as dd/MM/yyyy HH:mm:ss text.

    NULL stays NULL; fractions of a second are dropped.
    """
    out = df
    for c in dates:
        out = out.withColumn(c, F.when(F.col(c).isNotNull(), _day_first(c)))
    for c in timestamps:
        time = F.substring(F.col(c).cast("string"), 12, 8)
        out = out.withColumn(c, F.when(F.col(c).isNotNull(), F.concat(_day_first(c), F.lit(" "), time)))
    return out


def clean_quantities(feed: DataFrame) -> DataFrame:
    """Convert the inbound feed's quantity and process-line text.

    One row per feed row: ``seq``, ``qty_value``, ``process_lines_int``
    (truncated toward zero) and ``ok`` (both readable).
    """
    qty, qty_ok = brazilian_number("qty")
    lines, lines_ok = brazilian_number("process_lines")
    return feed.select(
        "seq",
        qty.alias("qty_value"),
        lines.try_cast("int").alias("process_lines_int"),
        (qty_ok & lines_ok & lines.try_cast("int").isNotNull()).alias("ok"),
    )


def clean_dates(df: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """Parse day-first text columns; one row per input row and column name."""
    stacked = F.inline(
        F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("text")) for c in columns])
    )
    return df.select(key, stacked).select(key, "column_name", day_first_date("text").alias("value"))
