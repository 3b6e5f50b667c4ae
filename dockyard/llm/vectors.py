"""Embedding columns made fit for calculation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def finite_vectors(rows: DataFrame, column: str = "embedding") -> DataFrame:
    """``rows`` whose vector is there and holds only finite numbers, as arrays of doubles of one length.

    A vector shorter than the longest one is taken to end in zeros.
    """
    kept = rows.filter(F.col(column).isNotNull() & F.forall(
        column, lambda c: F.coalesce(F.abs(c.cast("double")) < float("inf"), F.lit(False))))
    kept = kept.withColumn(column, F.col(column).cast("array<double>"))
    shortest, longest = kept.agg(F.min(F.size(column)), F.max(F.size(column))).first()
    if shortest != longest:
        kept = kept.withColumn(column, F.concat(column, F.array_repeat(F.lit(0.0), F.lit(longest) - F.size(column))))
    return kept


def whole_steps(column: str | Column, steps: int, limit: int = 1 << 52) -> Column:
    """A vector's entries counted in steps of ``1 / steps``, rounded down, as longs of at most ``limit`` either way."""
    return F.transform(column, lambda c: F.floor(F.greatest(F.least(c * steps, F.lit(float(limit))),
                                                            F.lit(float(-limit)))))
