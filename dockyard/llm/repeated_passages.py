"""Removing long passages that occur more than once in a corpus, in one document or in several.

Every string of ``WINDOW`` bytes has a hash. Comparing all of them would shuffle
many times the corpus, so neighbouring strings that share the smallest hash of a
short string inside them, their seed, form a run, which depends on the text
alone. Runs that are repeated whole are settled at once. Equal strings have equal
seeds, so the bytes of the remaining runs are gathered by seed and compared there.
Only for seeds with very many different runs, such as those of a notice that
stands in much of the corpus, are the single strings shuffled.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dockyard.llm.columns import unused_name
from dockyard.sources.store import checkpoint_dir, publish
from dockyard.sources.tables import table_path

WINDOW = 400
_SEED = 64
_ROWS_AT_ONCE = 50_000
# Bytes of different runs that one task compares for a seed.
MAX_SEED_BYTES = 1 << 20
_MIX = [np.uint64(m) for m in np.random.default_rng(11).integers(1 << 62, 1 << 63, 16, dtype=np.int64) * 2 + 1]
_BYTES = np.random.default_rng(12).integers(0, 1 << 63, 256, dtype=np.int64).astype(np.uint64)


def _join(a: np.ndarray, b: np.ndarray, level: int) -> np.ndarray:
    """Hashes of strings from those of their two halves."""
    x = (a ^ (a >> np.uint64(29))) * _MIX[level] + b
    return (x ^ (x >> np.uint64(32))) * _MIX[level + 1]


def _doubled(data: np.ndarray) -> dict[int, np.ndarray]:
    """Hashes of all strings of 1, 2, 4 and so on up to 256 bytes; only the sizes that are used again are kept."""
    sized, half, size = {}, _BYTES[data], 1
    while size < 256:
        if size in (16, _SEED, 128):
            sized[size] = half
        half = _join(half[:-size], half[size:], size.bit_length())
        size *= 2
    return sized | {256: half}


def _whole(sized: dict[int, np.ndarray], count: int) -> np.ndarray:
    return _join(_join(sized[256][:count], sized[128][256 : 256 + count], 10), sized[16][384 : 384 + count], 12)


def window_hashes(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """For every string of ``WINDOW`` bytes its hash, and the smallest hash of a short string in it."""
    count = len(data) - WINDOW + 1
    if count <= 0:
        return np.empty(0, np.uint64), np.empty(0, np.uint64)
    sized = _doubled(np.frombuffer(data, np.uint8))
    least, size, wanted = sized[_SEED], 1, WINDOW - _SEED + 1
    while 2 * size <= wanted:
        least = np.minimum(least[:-size], least[size:])
        size *= 2
    return _whole(sized, count), np.minimum(least[:count], least[wanted - size : wanted - size + count])


def _joined(parts: Iterable[dict[str, np.ndarray]]) -> Iterator[pd.DataFrame]:
    """Tables of bounded size made of the small ones of single texts."""
    held, rows = [], 0
    for part in parts:
        held.append(pd.DataFrame(part))
        rows += len(held[-1])
        if rows >= _ROWS_AT_ONCE:
            yield pd.concat(held)
            held, rows = [], 0
    if held:
        yield pd.concat(held)


def _runs_of(key: int, text: str) -> dict[str, np.ndarray]:
    whole, seed = window_hashes(text.encode())
    first = np.flatnonzero(np.append(True, seed[1:] != seed[:-1]))
    last = np.append(first[1:], len(seed)) - 1
    # The first and the last string of a run of normal length meet, so they tell all of it.
    kind = _join(whole[first], whole[last], 14) + (last - first).astype(np.uint64)
    # Longer runs need the strings between them too, each starting where the one before ends.
    for i in np.flatnonzero(last - first > WINDOW):
        for at in range(first[i] + WINDOW, last[i], WINDOW):
            kind[i : i + 1] = _join(kind[i : i + 1], whole[at : at + 1], 14)
    values = whole.tolist()
    # In periodic text a run may repeat strings of its own.
    odd = [b - a >= WINDOW or len(set(values[a : b + 1])) <= b - a for a, b in zip(first.tolist(), last.tolist())]
    return {"key": key, "start": first, "end": last, "seed": seed[first].view(np.int64), "kind": kind.view(np.int64), "odd": odd}


def _runs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    return _joined(_runs_of(k, t) for batch in batches for k, t in zip(batch["key"], batch["text"])
                   if len(t.encode()) >= WINDOW)


def _strings_of(key: int, text: str, runs) -> dict[str, np.ndarray]:
    at = np.concatenate([np.arange(r["start"], r["end"] + 1) for r in runs])
    return {"key": key, "at": at, "hash": window_hashes(text.encode())[0].view(np.int64)[at]}


def _strings(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    return _joined(_strings_of(*row) for batch in batches for row in zip(batch["key"], batch["text"], batch["runs"]))


def _pieces(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The bytes that the strings of each run cover."""
    for batch in batches:
        for key, text, runs in zip(batch["key"], batch["text"], batch["runs"]):
            data = text.encode()
            yield pd.DataFrame([(r["seed"], key, r["start"], data[r["start"] : r["end"] + WINDOW]) for r in runs],
                               columns=["seed", "key", "start", "piece"])


def _repeats(pieces: list[tuple[int, int, int, bytes]]) -> pd.DataFrame:
    """Spans ``(key, start, end)`` of the strings that occur more than once in the given pieces."""
    sizes = np.array([len(p[3]) for p in pieces])
    data = np.frombuffer(b"".join(p[3] for p in pieces), np.uint8)
    hashes = _whole(_doubled(data), len(data) - WINDOW + 1)
    begins = np.cumsum(sizes) - sizes
    counts = sizes - WINDOW + 1
    of = np.repeat(np.arange(len(pieces)), counts)
    inside = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    _, which, often = np.unique(hashes[begins[of] + inside], return_inverse=True, return_counts=True)
    again = np.flatnonzero(often[which] > 1)
    of, inside = of[again], inside[again]
    # Strings that start at neighbouring bytes make one span.
    new = np.append(True, (of[1:] != of[:-1]) | (inside[1:] != inside[:-1] + 1))[: len(of)]
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(of))[: len(first)] - 1
    starts = np.array([p[2] for p in pieces])[of]
    return pd.DataFrame({"key": np.array([p[1] for p in pieces], np.int64)[of[first]], "start": (starts + inside)[first],
                         "end": (starts + inside)[last] + WINDOW})


def _compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Pieces come sorted by seed; those of one seed are compared together."""
    held: list[tuple[int, int, int, bytes]] = []
    size = 0
    for batch in batches:
        for row in zip(batch["seed"], batch["key"], batch["start"], batch["piece"]):
            if size >= MAX_SEED_BYTES and row[0] != held[-1][0]:
                yield _repeats(held)
                held, size = [], 0
            held.append(row)
            size += len(row[3])
    if held:
        yield _repeats(held)


def _cut(texts: pd.Series, spans: pd.Series) -> pd.DataFrame:
    rows = []
    for text, own in zip(texts, spans):
        data = (text or "").encode()
        kept, end, removed, count = [], 0, 0, 0
        for start, stop in sorted((s["start"], s["end"]) for s in own) if own is not None else ():
            if start > end or not count:
                kept.append(data[end:start])
                count += 1
                end = start
            removed += max(0, stop - end)
            end = max(end, stop)
        rows.append((len(data), removed, count, b"".join([*kept, data[end:]])))
    return pd.DataFrame(rows, columns=["n_bytes", "n_removed", "n_spans", "kept"])


def cut_repeated_passages(docs: DataFrame, text_col: str = "text", out_col: str = "cut") -> DataFrame:
    """``docs`` with a struct column ``out_col``: ``kept`` (the remaining bytes), ``n_bytes``, ``n_removed``, ``n_spans``.

    Removed is every byte inside a string of ``WINDOW`` bytes that also starts
    elsewhere in the table. All copies go, the first one too. NULL is an empty text.
    Texts and strings count as equal if their 64-bit hashes are.
    """
    checkpoint_dir(docs.sparkSession)
    docs = docs.drop(out_col)
    text = F.coalesce(F.col(text_col), F.lit(""))
    key = unused_name(docs, "_text_key")
    docs = docs.withColumn(key, F.xxhash64(text))
    texts = docs.select(F.col(key).alias("key"), text.alias("text"))
    runs = publish(texts.mapInPandas(_runs, "key long, start int, end int, seed long, kind long, odd boolean"), "passage_runs")
    kinds = runs.groupBy("seed", "kind", "odd").agg(F.count(F.lit(1)).alias("n"), F.min(F.struct("key", "start", "end")).alias("one"))
    kinds = publish(kinds, "passage_run_kinds")
    # Runs are compared where one differs from others of its seed, or may repeat a string itself.
    seeds = kinds.groupBy("seed").agg(
        F.count(F.lit(1)).alias("kinds"), F.max("odd").alias("any_odd"),
        (F.sum(F.col("one.end") - F.col("one.start") + WINDOW) > MAX_SEED_BYTES).alias("crowded"))
    differing = kinds.join(seeds.filter("kinds > 1 OR any_odd").select("seed", "crowded"), "seed")

    # Copies of a text add nothing here: all their runs are repeated whole.
    distinct = texts.dropDuplicates(["key"])

    def with_text(chosen: DataFrame) -> DataFrame:
        single = chosen.groupBy("one.key").agg(F.collect_list(F.struct("one.start", "one.end", "seed")).alias("runs"))
        return distinct.join(single, "key").select("key", "text", "runs")

    pieces = with_text(differing.filter("NOT crowded")).mapInPandas(_pieces, "seed long, key long, start int, piece binary")
    near = pieces.repartition("seed").sortWithinPartitions("seed").mapInPandas(_compare, "key long, start int, end int")
    strings = with_text(differing.filter("crowded")).mapInPandas(_strings, "key long, at int, hash long")
    repeated = strings.withColumn("n", F.count(F.lit(1)).over(Window.partitionBy("hash"))).filter("n > 1").select(
        "key", F.col("at").alias("start"), (F.col("at") + WINDOW).alias("end"))
    found = near.unionByName(repeated)
    whole = runs.join(kinds.filter("n > 1").select("seed", "kind", "odd"), ["seed", "kind", "odd"]).select(
        "key", "start", (F.col("end") + WINDOW).alias("end"))
    spans = found.unionByName(whole).distinct().groupBy(F.col("key").alias(key)).agg(
        F.collect_list(F.struct("start", "end")).alias("spans"))
    spans_col = unused_name(docs, "_spans")
    cut = F.pandas_udf(_cut, "n_bytes long, n_removed long, n_spans long, kept binary")
    return docs.join(spans.withColumnRenamed("spans", spans_col), key, "left").withColumn(
        out_col, cut(text_col, spans_col)).drop(key, spans_col)


def repeated_passages_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """How much of every document repeats text found elsewhere, and a digest of what remains."""
    docs = spark.read.parquet(table_path(base_dir, "documents")).select("doc_id", "text")
    return cut_repeated_passages(docs).select(
        "doc_id", "cut.n_bytes", "cut.n_removed", "cut.n_spans", F.sha2("cut.kept", 256).alias("kept_sha256"))
