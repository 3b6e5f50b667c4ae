"""Near-duplicate documents by SimHash, linked where fingerprints differ in a few bits."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dockyard.llm.bitslices import close_pairs, lowest_reachable
from dockyard.llm.columns import unused_name
from dockyard.llm.components import component_labels
from dockyard.sources.store import checkpoint_dir
from dockyard.sources.tables import table_path

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
HASH_SEED = 42

# Fingerprints wanted per bucket, and the most that one side of a comparison holds.
ROWS_PER_BUCKET = 2048
ROWS_PER_PART = 4096

_HASHES_AT_ONCE = 1 << 16


def simhash(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The 64-bit SimHash of one text: a bit is set if over half of the shingles' hashes have it.

    A-Z count as a-z and ASCII white space separates words. A text of fewer
    words than a shingle is one shingle; a text without words gives 0.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    size = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*[words[k:] for k in range(size)]))
    hashes = np.fromiter((xxhash.xxh64_intdigest(s, HASH_SEED) for s in shingles), "<u8")
    counts = np.zeros(64, np.int64)
    for k in range(0, len(hashes), _HASHES_AT_ONCE):
        part = hashes[k : k + _HASHES_AT_ONCE].view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int32)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view("<u8")[0])


def fingerprint(text: str | Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """SimHash column (a long with the fingerprint's 64 bits) of a text column."""

    def of(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([simhash(t, shingle_words) for t in texts], np.uint64).view(np.int64))

    return F.pandas_udf(of, "long")(text)


def fingerprint_text(value: str | Column) -> Column:
    """A fingerprint as 16 lower-case hex digits."""
    return F.lower(F.lpad(F.hex(value), 16, "0"))


def _link_cell(radius: int):
    def link(cell: pd.DataFrame) -> pd.DataFrame:
        """Links that connect all fingerprints of the cell which are within the radius of each other, none twice."""
        prints = cell["print"].to_numpy().view(np.uint64)
        first = cell["part"].to_numpy() == cell["low"].to_numpy()
        left, right = np.flatnonzero(first), np.flatnonzero(~first)
        if cell["low"].iat[0] == cell["high"].iat[0]:
            right = left
        kept = np.empty((2, 0), np.int64)
        labels = np.arange(len(prints))
        for i, j in close_pairs(prints[left], prints[right], radius):
            i, j = np.concatenate([left[i], kept[0]]), np.concatenate([right[j], kept[1]])
            labels = lowest_reachable(len(prints), i, j)
            moved = np.flatnonzero(labels != np.arange(len(prints)))
            kept = np.stack([moved, labels[moved]])
        return pd.DataFrame({"a": prints[kept[0]].view(np.int64), "b": prints[kept[1]].view(np.int64)})

    return link


def link_fingerprints(prints: DataFrame, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Links ``(a, b)`` that connect exactly the fingerprints connected by distances up to ``max_distance``.

    ``prints`` has one long column ``print`` of distinct values. The 64 bits are
    cut into one block more than the distance, so two close fingerprints agree
    in some block. Each fingerprint goes to one bucket per block, named by the
    block's leading bits; more bits are used the more fingerprints there are.
    Buckets above ``ROWS_PER_PART`` are cut into parts and every two parts are
    compared in a task of their own. A task returns a spanning forest of what it
    found, never all pairs.
    """
    width = 64 // (max_distance + 1)
    bits = min(width, max(0, math.ceil(math.log2(max(1, prints.count()) / ROWS_PER_BUCKET))))
    places = [F.struct(F.lit(k).alias("block"), F.shiftrightunsigned("print", 64 - k * width - bits)
                       .bitwiseAND(F.lit((1 << bits) - 1)).alias("bucket")) for k in range(max_distance + 1)]
    if not bits:
        places = [F.struct(F.lit(0).alias("block"), F.lit(0).cast("long").alias("bucket"))]
    placed = prints.select("print", F.explode(F.array(*places)).alias("at")).select("print", "at.*")
    crowded = placed.groupBy("block", "bucket").agg(F.ceil(F.count(F.lit(1)) / ROWS_PER_PART).alias("parts"))
    placed = placed.join(crowded.filter("parts > 1"), ["block", "bucket"], "left").select(
        "print", "block", "bucket", F.coalesce("parts", F.lit(1)).alias("parts"))
    cells = placed.withColumn("part", F.pmod(F.xxhash64("print"), F.col("parts"))).withColumn(
        "other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
    cells = cells.select("print", "block", "bucket", "part", F.least("part", "other").alias("low"),
                         F.greatest("part", "other").alias("high"))
    return cells.groupBy("block", "bucket", "low", "high").applyInPandas(_link_cell(max_distance), "a long, b long")


def fingerprint_groups(prints: DataFrame, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """The group of every distinct fingerprint, from ``prints`` with columns ``id`` and ``print``.

    Gives ``print``, its smallest id ``first_id``, the smallest id of its group
    ``component_id`` (NULL if the group has no ids) and ``leads``, true for the
    one fingerprint of each group that has this id.
    """
    checkpoint_dir(prints.sparkSession)
    distinct = prints.groupBy("print").agg(F.min("id").alias("first_id")).checkpoint()
    labels = component_labels(link_fingerprints(distinct.select("print"), max_distance))
    linked = distinct.join(labels.withColumnRenamed("node", "print"), "print").checkpoint()
    lead = F.min(F.struct(F.col("first_id").isNull().alias("no_id"), "first_id", "print")).alias("lead")
    leads = linked.groupBy("label").agg(lead).checkpoint()
    linked = linked.join(leads, "label").select("print", "lead")
    return distinct.join(linked, "print", "left").select(
        "print", "first_id",
        F.when(F.col("lead").isNull(), F.col("first_id")).otherwise(F.col("lead.first_id")).alias("component_id"),
        F.coalesce(F.col("lead.print") == F.col("print"), F.lit(True)).alias("leads"))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    shingle_words: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """One row per document: its id, ``fingerprint`` and ``component_id``, the smallest id it is linked to.

    Links are transitive. Rows may repeat and ids may be NULL; each row comes
    back once. Texts without words share fingerprint 0.
    """
    checkpoint_dir(docs.sparkSession)
    prints = docs.select(F.col(id_col).alias("id"), fingerprint(text_col, shingle_words).alias("print")).checkpoint()
    groups = fingerprint_groups(prints, max_distance).select("print", "component_id")
    return prints.join(groups, "print").select(
        F.col("id").alias(id_col), fingerprint_text("print").alias("fingerprint"), "component_id")


def keep_one_per_group(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       shingle_words: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """``docs`` with only the document of smallest id of every near-duplicate group; columns are unchanged.

    Of rows that share that id, one stays. Where no row of a group has an id, one row stays.
    """
    checkpoint_dir(docs.sparkSession)
    mark = fingerprint(text_col, shingle_words)
    prints = docs.select(F.col(id_col).alias("id"), mark.alias("print")).checkpoint()
    kept = fingerprint_groups(prints, max_distance).filter("leads")
    key = unused_name(docs, "_kept_by")

    def keyed(value: str, ident: str) -> Column:
        return F.concat_ws(":", F.col(value), F.col(ident)).alias(key)

    chosen = kept.select(keyed("print", "first_id"))
    marked = docs.select("*", mark.alias(key)).withColumn(key, keyed(key, id_col))
    return marked.join(chosen, key, "left_semi").dropDuplicates([key]).drop(key)


def document_groups_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return near_duplicates(spark.read.parquet(table_path(base_dir, "documents")))
