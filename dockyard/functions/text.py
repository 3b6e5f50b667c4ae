"""Text helpers.

Spark's ``trim`` removes spaces only, like SQL ``TRIM``. Feeds that were
cleaned with a general whitespace strip (tabs, CR, LF too) use ``strip_ws``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WHITESPACE_EDGES = r"^\s+|\s+$"


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: str | Column) -> Column:
    """Remove surrounding whitespace (space, tab, CR, LF, VT, FF); NULL stays NULL."""
    return F.regexp_replace(col_(c), WHITESPACE_EDGES, "")


def blank_after_trim(c: str | Column) -> Column:
    """NULL, or empty once surrounding spaces are trimmed."""
    c = col_(c)
    return c.isNull() | (F.trim(c) == "")


def blank_after_strip(c: str | Column) -> Column:
    """NULL, or empty once surrounding whitespace is stripped."""
    c = col_(c)
    return c.isNull() | (strip_ws(c) == "")


def nonblank_or_null(c: str | Column) -> Column:
    """The value, or NULL when it is NULL or only spaces."""
    c = col_(c)
    return F.when(~blank_after_trim(c), c)


def contains(c: str | Column, needle: str) -> Column:
    """Case-sensitive substring test; NULL fails."""
    c = col_(c)
    return F.coalesce(F.instr(c, needle) > 0, F.lit(False))
