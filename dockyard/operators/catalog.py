"""Product catalog upkeep: reduce an upload, classify it, merge it, register
bins and backfill receipt lines from the catalog."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockyard.functions.predicates import is_live, ntz
from dockyard.functions.sequencing import assign_consecutive_ids
from dockyard.functions.text import blank_after_strip, blank_after_trim, nonblank_or_null

ATTRIBUTES = ["description", "position", "position_aux", "class_code"]


def dedupe_catalog(feed: DataFrame) -> DataFrame:
    """One row per part number; each attribute is its maximum over the part's rows, independently.

    Rows with a NULL or whitespace-only part number are dropped. A result row
    may combine values of different input rows.
    """
    return (
        feed.filter(~blank_after_strip("pn"))
        .groupBy("pn")
        .agg(*[F.max(c).alias(c) for c in ATTRIBUTES])
    )


def _normalized(c: str, side: str) -> Column:
    return F.coalesce(F.trim(F.upper(F.col(f"{side}.{c}"))), F.lit(""))


def diff_catalog(reduced: DataFrame, products: DataFrame) -> DataFrame:
    """Classify a reduced upload against the catalog.

    One row per (reduced part, live catalog row of that part): 'changed' when
    any attribute differs after upper-casing, trimming and NULL-to-empty, else
    'unchanged'. A part with no catalog row of any status gives one 'new' row
    with a NULL ``product_id``; a part with only deleted rows gives none.
    """
    live = products.filter(is_live("status")).select("id", "pn", *ATTRIBUTES)
    known = products.select("pn").distinct()
    matched = (
        reduced.alias("f").join(live.alias("p"), F.col("f.pn") == F.col("p.pn"))
        .select(
            F.col("f.pn").alias("pn"),
            F.col("p.id").alias("product_id"),
            F.when(
                F.greatest(*[(_normalized(c, "f") != _normalized(c, "p")) for c in ATTRIBUTES]),
                F.lit("changed"),
            ).otherwise(F.lit("unchanged")).alias("action"),
        )
    )
    new = reduced.join(known, "pn", "left_anti").select(
        "pn", F.lit(None).cast("long").alias("product_id"), F.lit("new").alias("action")
    )
    return matched.unionByName(new)


def merge_catalog(products: DataFrame, feed: DataFrame, now: dt.datetime) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Merge one upload into the catalog.

    Every live row of a part in the upload takes the reduced attributes, status
    'A' and ``updated_at = now``, even when nothing differs; parts with no
    catalog row of any status are appended as 'I' with new ids above the
    current maximum. Parts present only as deleted rows are left alone.
    Returns ``(next_products, diff, counts)``; counts has ``received`` (raw
    feed rows) and the new, changed and unchanged counts of the diff.
    """
    now_col = ntz(now)
    reduced = dedupe_catalog(feed)
    diff = diff_catalog(reduced, products)
    incoming = reduced.select("pn", *[F.col(c).alias(f"_new_{c}") for c in ATTRIBUTES], F.lit(True).alias("_hit"))
    joined = products.join(incoming, "pn", "left")
    hit = F.coalesce(F.col("_hit"), F.lit(False)) & is_live("status")
    updated = joined.select(
        "id", "pn",
        *[F.when(hit, F.col(f"_new_{c}")).otherwise(F.col(c)).alias(c) for c in ATTRIBUTES],
        F.when(hit, F.lit("A")).otherwise(F.col("status")).alias("status"),
        F.when(hit, now_col).otherwise(F.col("updated_at")).alias("updated_at"),
    )
    start = products.agg(F.coalesce(F.max("id"), F.lit(0)).alias("m")).first()["m"]
    new_parts = reduced.join(products.select("pn").distinct(), "pn", "left_anti")
    # New ids follow the upload order of each part's first row.
    first_seq = feed.groupBy("pn").agg(F.min("seq").alias("_first_seq"))
    appended = assign_consecutive_ids(new_parts.join(first_seq, "pn"), "_first_seq", int(start), "id").select(
        "id", "pn", *ATTRIBUTES, F.lit("I").alias("status"), now_col.alias("updated_at")
    )
    counts = _catalog_counts(feed, diff)
    return updated.unionByName(appended), diff, counts


def _catalog_counts(feed: DataFrame, diff: DataFrame) -> DataFrame:
    received = feed.groupBy().agg(F.count(F.lit(1)).alias("n")).select(F.lit("received").alias("count_name"), "n")
    by_action = diff.groupBy(F.col("action").alias("count_name")).agg(F.count(F.lit(1)).alias("n"))
    return received.unionByName(by_action)


def register_positions(products: DataFrame, positions: DataFrame, mode: str = "missing") -> DataFrame:
    """Next bin registry: existing rows unchanged plus catalog bins not yet registered.

    ``mode='missing'`` adds each distinct catalog bin that is not blank and not
    already registered (exact text, untrimmed); a NULL in the registry blocks
    nothing. ``mode='blank'`` adds only blank or NULL catalog bins that are not
    registered, and nothing at all when the registry holds a NULL, as a SQL
    ``NOT IN`` over the registry would.
    """
    if mode == "missing":
        candidates = products.select("position").filter(~blank_after_trim("position")).distinct()
        added = candidates.join(positions.filter(F.col("position").isNotNull()), "position", "left_anti")
    elif mode == "blank":
        candidates = products.select("position").filter(blank_after_trim("position")).distinct()
        added = candidates.join(positions, candidates["position"] == positions["position"], "left_anti") \
            .filter(F.col("position").isNotNull())
        has_null = positions.filter(F.col("position").isNull()).limit(1).count() > 0
        if has_null:
            added = added.limit(0)
    else:
        raise ValueError(f"unknown mode {mode!r}")
    return positions.unionByName(added.select("position"))


def backfill_from_catalog(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Fill blank bins and, independently, blank classes of lines from the catalog.

    Per part the fill value is the maximum non-blank value over its catalog
    rows of any status. Adds ``position_filled`` and ``class_filled``.
    """
    fill = products.groupBy("pn").agg(
        F.max(nonblank_or_null("position")).alias("_p"),
        F.max(nonblank_or_null("class_code")).alias("_k"),
    )
    joined = lines.join(fill, "pn", "left")
    position_filled = blank_after_trim("position") & F.col("_p").isNotNull()
    class_filled = blank_after_trim("class_code") & F.col("_k").isNotNull()
    return (
        joined.withColumn("position_filled", position_filled)
        .withColumn("class_filled", class_filled)
        .withColumn("position", F.when(F.col("position_filled"), F.col("_p")).otherwise(F.col("position")))
        .withColumn("class_code", F.when(F.col("class_filled"), F.col("_k")).otherwise(F.col("class_code")))
        .drop("_p", "_k")
    )


def current_products(products: DataFrame) -> DataFrame:
    """The live catalog row with the highest id per part number."""
    return (
        products.filter(is_live("status"))
        .groupBy("pn")
        .agg(F.max_by(F.struct("id", *ATTRIBUTES), F.col("id")).alias("_p"))
        .select("pn", "_p.id", *[f"_p.{c}" for c in ATTRIBUTES])
    )
