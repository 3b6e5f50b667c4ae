"""Shards of near-equal size whose documents are alike, by recursive cuts along their metadata.

Every cut divides a part of the corpus at the weighted median of the metadata
dimension in which that part is widest, like the inner nodes of a k-d tree.
Medians come from histograms that Spark sums before the shuffle and refines where
the median lies. Everything is made of DataFrame expressions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dockyard.sources.store import checkpoint_dir
from dockyard.sources.tables import table_path

# A position has a place along the dimension in front and bits of a hash behind, so that ties can be cut too.
PLACE_BITS, TIE_BITS = 28, 32
CELL_BITS = 15
# Tables with one row per shard are broadcast up to this many shards.
BROADCAST_SHARDS = 100_000
ROWS_PER_BLOCK = 50_000


def text_place(value: str | Column) -> Column:
    """Where a string stands in the alphabet, as a number from its first seven bytes; NULL comes first."""
    value = F.col(value) if isinstance(value, str) else value
    return F.coalesce(F.conv(F.rpad(F.hex(F.substring(value.cast("binary"), 1, 7)), 14, "0"), 16, 10).cast("double"), F.lit(-1.0))


def shard_documents(docs: DataFrame, size: Column, places: dict[str, Column], shards: int | None = None,
                    target_bytes: int | None = None) -> DataFrame:
    """``docs`` with two new columns: ``shard`` from 0, and ``slot``, the row's place in its shard without gaps.

    ``size`` is a row's weight (0 or more) and ``places`` gives its number in each metadata
    dimension; NULL counts as lowest. Give the number of shards, or the bytes that
    a shard should have. A part of ``n`` shards is cut so that its lower side
    gets the share of ``n // 2`` of them, hence all shards come out near equal,
    up to about the size of one document. Repeated rows are kept and get slots of
    their own. An empty table stays empty. Columns named ``shard`` or ``slot`` are
    replaced.
    """
    checkpoint_dir(docs.sparkSession)
    tie = F.xxhash64(*[F.col(f"`{c}`") for c in docs.columns])
    kept = [F.col(f"`{c}`") for c in docs.columns if c.lower() not in ("shard", "slot")]
    rows = docs.select(F.struct(*kept).alias("doc"), size.cast("long").alias("size"), F.shiftrightunsigned(
        tie, 64 - TIE_BITS).alias("tie"), *[F.coalesce(p.cast("double"), F.lit(-1.0)).alias(f"p{i}") for i, p in enumerate(places.values())])
    rows = rows.checkpoint()
    dims = range(len(places))
    span = rows.agg(F.sum("size").alias("bytes"), *[f(f"p{i}").alias(f"{n}{i}") for i in dims for n, f in (("low", F.min), ("high", F.max))]).first()
    if shards is None:
        shards = max(1, math.ceil((span["bytes"] or 0) / target_bytes))
    for i in dims:
        low, high = span[f"low{i}"] or 0.0, span[f"high{i}"] or 0.0
        scale = ((1 << PLACE_BITS) - 1) / (high - low) if high > low else 0.0
        rows = rows.withColumn(f"p{i}", ((F.col(f"p{i}") - low) * scale).cast("long"))
    # A part is named by its first shard; ``n`` shards are still to be cut out of it.
    rows = rows.withColumns({"part": F.lit(0), "n": F.lit(shards)})
    for _ in range(math.ceil(math.log2(shards)) if shards > 1 else 0):
        rows = _halved(rows, dims, shards)
    blocks = F.pmod("tie", F.lit(max(1, -(-rows.count() // ROWS_PER_BLOCK))))
    rows = rows.select("doc", F.col("part").alias("shard"), "tie", blocks.alias("block"))
    before = rows.groupBy("shard", "block").count().withColumn("before", F.sum("count").over(
        Window.partitionBy("shard").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)))
    within = F.row_number().over(Window.partitionBy("shard", "block").orderBy("tie"))
    rows = rows.withColumn("within", within).join(before, ["shard", "block"])
    return rows.select("doc.*", "shard", (F.coalesce("before", F.lit(0)) + F.col("within") - 1).alias("slot"))


def _halved(rows: DataFrame, dims: range, shards: int) -> DataFrame:
    """Cut every part that has more than one shard to give."""
    few = F.broadcast if shards <= BROADCAST_SHARDS else lambda table: table
    parts = rows.filter("n > 1").groupBy("part", "n").agg(
        F.sum("size").alias("bytes"), *[(F.max(f"p{i}") - F.min(f"p{i}")).alias(f"w{i}") for i in dims])
    widest = F.greatest(*[F.struct(F.col(f"w{i}").alias("width"), F.lit(-i).alias("i")) for i in dims]) if len(dims) > 1 else F.struct(F.lit(0).alias("i"))
    parts = parts.select("part", (-widest["i"]).alias("dim"), (F.col("bytes") * F.floor(F.col("n") / 2) / F.col("n")).alias("wanted"),
                         F.lit(0).cast("long").alias("start")).checkpoint()
    position = F.element_at(F.array(*[F.col(f"p{i}") for i in dims]), F.col("dim") + 1) * (1 << TIE_BITS) + F.col("tie")
    left = PLACE_BITS + TIE_BITS
    while left > 0:
        left = max(0, left - CELL_BITS)
        cell = F.shiftright("position", left)
        inside = rows.select("part", "size", "tie", *[f"p{i}" for i in dims]).join(few(parts), "part").withColumn("position", position)
        cells = inside.filter(F.shiftright("position", min(62, left + CELL_BITS)) == F.shiftright("start", min(62, left + CELL_BITS)))
        cells = cells.groupBy("part", "dim", "wanted", cell.alias("cell")).agg(F.sum("size").alias("size"))
        order = Window.partitionBy("part").orderBy("cell")
        cells = cells.withColumn("over", F.sum("size").over(order)).withColumn("most", F.max("size").over(Window.partitionBy("part")))
        # The first cell that reaches the wanted weight holds the cut; what lies below it is settled.
        cut = cells.filter("over >= wanted").groupBy("part", "dim").agg(F.min(F.struct("cell", "over", "size", "wanted")).alias("at"))
        parts = cut.select("part", "dim", (F.col("at")["wanted"] - F.col("at")["over"] + F.col("at")["size"]).alias("wanted"),
                           F.shiftleft(F.col("at")["cell"], left).alias("start")).checkpoint()
    placed = rows.join(few(parts), "part", "left").withColumn("position", position)
    upper = F.coalesce(F.col("position") > F.col("start"), F.lit(False))
    half = F.floor(F.col("n") / 2).cast("int")
    cut = F.col("start").isNotNull()
    return placed.select(
        "doc", "size", "tie", *[f"p{i}" for i in dims],
        F.when(upper, F.col("part") + half).otherwise(F.col("part")).alias("part"),
        F.when(~cut, F.col("n")).when(upper, F.col("n") - half).otherwise(half).alias("n"))


def document_shards_report(spark: SparkSession, base_dir: str, shards: int = 16) -> DataFrame:
    """A shard and a slot in it for every document; shards have near-equal bytes and alike language, source and length."""
    docs = spark.read.parquet(table_path(base_dir, "documents"))
    binary = F.coalesce("text", F.lit("")).cast("binary")
    docs = docs.select("doc_id", (F.octet_length(binary) + 1).cast("long").alias("size"), F.crc32(binary).alias("text_crc32"),
                       "lang", "source")
    placed = shard_documents(docs, F.col("size"), {
        "lang": text_place("lang"), "source": text_place("source"), "length": F.log("size")}, shards)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), F.col("shard").cast("int").alias("shard"),
                         F.col("slot").cast("long").alias("slot"), F.lit(None).cast("int").alias("grown_shard"))
