"""Document fingerprints whose distance reflects shared wording, and a search for close ones.

The fingerprint is a 64-bit SimHash: every word votes on each bit by the same bit
of its hash, with a weight. Everything is made of DataFrame expressions.
"""

from __future__ import annotations

import math
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Longer words are rarer and say more about a text: a word weighs its squared length, counted up to this many characters.
LONGEST_WORD = 32


def text_key(text: str | Column) -> Column:
    """A short key that only equal texts share; NULL counts as an empty text."""
    text = F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))
    return F.struct(F.xxhash64(text).alias("first"), F.crc32(text.cast("binary")).alias("second"))


def fingerprints(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """The fingerprint ``print`` (a long) of every distinct text, by its ``text_key``.

    Words are separated by white space and compared in lower case. A bit is set
    if the words whose hash has it outweigh the others; a text without words
    gives 0. Votes are summed before the shuffle, so copies of one text are no
    burden however many there are.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    # The key must be ready before the words are exploded, or it is computed again for every word.
    words = docs.select(text_key(text_col).alias("text_key"), F.split(F.lower(text), r"\s+").alias("words"))
    terms = words.select("text_key", F.explode("words").alias("word")).select(
        "text_key", F.xxhash64("word").alias("hash"), F.least(F.length("word"), F.lit(LONGEST_WORD)).alias("length"))
    terms = terms.select("text_key", "hash", (F.col("length") * F.col("length")).cast("long").alias("weight"))
    votes = [F.sum(F.shiftrightunsigned("hash", k).bitwiseAND(F.lit(1)) * F.col("weight")).alias(f"votes{k}")
             for k in range(64)]
    sums = terms.groupBy("text_key").agg(F.sum("weight").alias("weight"), *votes)
    signs = F.lit(0).cast("long")
    for k in range(64):
        bit = F.lit((1 << k) - (1 << 64 if k == 63 else 0)).cast("long")
        signs = signs.bitwiseOR(F.when(2 * F.col(f"votes{k}") > F.col("weight"), bit).otherwise(F.lit(0).cast("long")))
    return sums.select("text_key", signs.alias("print"))


def fingerprint_text(value: str | Column) -> Column:
    """A fingerprint as 16 lower-case hex digits."""
    return F.lower(F.lpad(F.hex(value), 16, "0"))


def distance(a: str | Column, b: str | Column) -> Column:
    """Number of differing bits."""
    a, b = (F.col(x) if isinstance(x, str) else x for x in (a, b))
    return F.bit_count(a.bitwiseXOR(b))


def likeness(a: str | Column, b: str | Column) -> Column:
    """Estimated cosine similarity of two fingerprints' texts: 1 for equal fingerprints, 0 from half of the bits on."""
    return F.greatest(F.lit(0.0), F.cos(distance(a, b) * (math.pi / 64)))


def close_fingerprints(queries: DataFrame, prints: DataFrame, radius: int = 3, tables: int | None = None) -> DataFrame:
    """All pairs ``(query, print, distance, copies)`` of fingerprints that differ in at most ``radius`` bits.

    Both inputs have one long column ``print``; NULL values are left out and
    repeated ones stand in one pair, with their number in ``prints`` as
    ``copies``. The bits are cut into ``tables`` blocks, more than the radius. In
    each of the permuted tables ``radius`` blocks move to the back and the others
    in front are the key, so two close fingerprints share a key in some table;
    the pair counts in the first of them. By default there is one block more than
    the radius, hence ``radius + 1`` tables; more blocks give longer keys, which
    fewer strangers share, and more tables. A hot key is split by Spark's handling
    of skewed joins. The number of pairs is that of the answer, so ask for a
    stated set of queries, not for all of a corpus with large groups of near copies.
    """
    blocks = max(tables or radius + 1, radius + 1)
    edges = [round(64 * k / blocks) for k in range(blocks + 1)]
    masks = []
    for front in combinations(range(blocks), blocks - radius):
        mask = sum((1 << edges[k + 1]) - (1 << edges[k]) for k in front)
        masks.append(F.lit(mask - (1 << 64 if mask >> 63 else 0)).cast("long"))

    def keyed(df: DataFrame, name: str, copies: str) -> DataFrame:
        keys = F.array(*[F.struct(F.lit(n).alias("table"), F.col("print").bitwiseAND(m).alias("key")) for n, m in enumerate(masks)])
        df = df.filter("print IS NOT NULL").groupBy("print").agg(F.count(F.lit(1)).alias(copies))
        return df.select(F.col("print").alias(name), copies, F.explode(keys).alias("at")).select(name, copies, "at.*")

    pairs = keyed(queries, "query", "asked").join(keyed(prints, "print", "copies"), ["table", "key"])
    differing = F.col("query").bitwiseXOR(F.col("print"))
    first = F.coalesce(*[F.when(differing.bitwiseAND(m) == 0, F.lit(n)) for n, m in enumerate(masks)])
    return pairs.filter((F.bit_count(differing) <= radius) & (first == F.col("table"))).select(
        "query", "print", F.bit_count(differing).alias("distance"), "copies")


def count_close(queries: DataFrame, prints: DataFrame, radius: int = 3, tables: int | None = None) -> DataFrame:
    """How many rows of ``prints`` lie within ``radius`` bits of each distinct ``print`` of ``queries``, as ``n_close``.

    The pairs are those of ``close_fingerprints``; a fingerprint without any is left out.
    """
    return close_fingerprints(queries, prints, radius, tables).groupBy(F.col("query").alias("print")).agg(
        F.sum("copies").alias("n_close"))
