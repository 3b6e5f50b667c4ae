"""Hard negatives: for an anchor and each of its positives, the likest rows of other labels within a window of scores.

The rows are sorted into tiles that lie together in space, and each tile is
packed into an R-tree: leaves of rows, boxes around leaves, boxes around boxes.
A box bounds every coordinate, and so the inner product of the anchor with all
that lies inside. The search opens boxes by falling upper bound and leaves those
alone that lie outside the window or below the last place.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dockyard.llm.vectors import finite_vectors, whole_steps
from dockyard.sources.store import checkpoint_dir

STEPS = 256
POSITIVES, NEGATIVES = 5, 10
# A negative's score in percent of the positive's.
LOW, HIGH = 30, 90
# Numbers that a task holds for its tile (128 MB).
TILE_VALUES = 1 << 24
# Dimensions that decide which rows share a tile.
TILE_DIMENSIONS = 3
LEAF_ROWS = 128
BOX_CHILDREN = 16

_ANY_SCORE = (-(1 << 63), (1 << 63) - 1)


def pack(vectors: np.ndarray, leaf_rows: int) -> np.ndarray:
    """Order of the rows that cuts them into slabs along one wide dimension after the other, down to leaves."""
    leaves = -(-len(vectors) // leaf_rows)
    widest = np.argsort(-np.ptp(vectors, axis=0), kind="stable")[: max(1, int(math.log2(max(2, leaves))))]
    order = np.arange(len(vectors))

    def cut(start: int, end: int, depth: int) -> None:
        if end - start <= leaf_rows or depth == len(widest):
            return
        part = order[start:end]
        part[:] = part[np.argsort(vectors[part, widest[depth]], kind="stable")]
        slabs = math.ceil((-(-(end - start) // leaf_rows)) ** (1 / (len(widest) - depth)))
        size = leaf_rows * -(-(end - start) // (leaf_rows * slabs))
        for at in range(start, end, size):
            cut(at, min(end, at + size), depth + 1)

    cut(0, len(order), 0)
    return order


class BoxTree:
    """R-tree over the rows of one tile. Vectors hold whole numbers; scores are exact."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray,
                 leaf_rows: int = LEAF_ROWS, children: int = BOX_CHILDREN):
        order = pack(vectors, leaf_rows)
        self.ids, self.labels, self.vectors = ids[order], labels[order], vectors[order]
        self.leaf_rows, self.children = leaf_rows, children
        # Products of doubles are fast, and exact as long as all sums stay below 2**53.
        largest = int(np.abs(vectors).max()) if vectors.size else 0
        self.exact = largest**2 * vectors.shape[1] < 1 << 52
        if self.exact:
            self.vectors = self.vectors.astype(np.float64)
        starts = np.arange(0, len(ids), leaf_rows)
        self.levels = [(np.minimum.reduceat(self.vectors, starts), np.maximum.reduceat(self.vectors, starts))]
        while len(self.levels[-1][0]) > 1:
            low, high = self.levels[-1]
            starts = np.arange(0, len(low), children)
            self.levels.append((np.minimum.reduceat(low, starts), np.maximum.reduceat(high, starts)))

    def search(self, anchor: int, label, vector: np.ndarray, same: bool, windows: list[tuple[int, int]],
               count: int) -> list[list[tuple[int, int]]]:
        """Per window ``(low, high)``, the first ``count`` rows ``(score, id)`` with a score inside.

        Only rows of the anchor's label (``same``) or of others are searched,
        never the anchor itself. Rows of one id and score count once.
        """
        if self.exact and int(np.abs(vector).max(initial=0)) ** 2 * len(vector) < 1 << 52:
            vector = vector.astype(np.float64)
        up, down = np.maximum(vector, 0), np.minimum(vector, 0)
        best: list[list[tuple[int, int]]] = [[] for _ in windows]
        floor = [low for low, _ in windows]
        queue = [(-math.inf, len(self.levels), 0)]
        while queue:
            bound, level, node = heapq.heappop(queue)
            if -bound < min(floor):
                break
            if level:
                low, high = self.levels[level - 1]
                first = node * self.children if level < len(self.levels) else 0
                low, high = low[first : first + self.children], high[first : first + self.children]
                most, least = high @ up + low @ down, low @ up + high @ down
                for k in range(len(most)):
                    if any(most[k] >= f and least[k] <= w[1] for f, w in zip(floor, windows)):
                        heapq.heappush(queue, (-most[k], level - 1, first + k))
                continue
            rows = slice(node * self.leaf_rows, (node + 1) * self.leaf_rows)
            scores = self.vectors[rows] @ vector
            fit = (scores >= min(floor)) & ((self.labels[rows] == label) == same) & (self.ids[rows] != anchor)
            found = [(int(s), int(i)) for s, i in zip(scores[fit], self.ids[rows][fit])]
            for k, (_, high) in enumerate(windows):
                new = [x for x in found if floor[k] <= x[0] <= high]
                if new:
                    best[k] = sorted({*best[k], *new}, key=lambda x: (-x[0], x[1]))[:count]
                    if len(best[k]) == count:
                        floor[k] = best[k][-1][0]
        return best


def _search_tiles(same: bool, count: int):
    """Rows come tile by tile, a tile's own rows before the anchors that search it."""

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tile, parts, tree = None, [], None
        for batch in batches:
            out = []
            for (number, asks), rows in batch.groupby(["tile", "asks"], sort=True):
                if number != tile:
                    tile, parts, tree = number, [], None
                if not asks:
                    parts.append((rows["id"].to_numpy(), rows["label"].to_numpy(), np.stack(rows["vector"].to_list())))
                    continue
                if tree is None:
                    tree = BoxTree(*map(np.concatenate, zip(*parts)))
                    parts = []
                for anchor, label, vector, windows in zip(rows["id"], rows["label"], rows["vector"], rows["windows"]):
                    limits = [(int(w["low"]), int(w["high"])) for w in windows]
                    for window, best in zip(windows, tree.search(anchor, label, vector, same, limits, count)):
                        out += [(anchor, window["of"], score, ident) for score, ident in best]
            yield pd.DataFrame(out, columns=["anchor_id", "of", "score", "id"])

    return search


def _place(rows: DataFrame, width: int) -> DataFrame:
    """``rows`` with a column ``tile``; tiles are about equally large, also where many rows are alike.

    The widest dimensions are cut at quantiles into slabs, rows are sorted by
    slab in one dimension after the other, and every range of this order is a tile.
    """
    total = rows.count()
    spread = rows.select(F.posexplode("vector")).groupBy("pos").agg(F.stddev_pop("col").alias("s"))
    widest = [r["pos"] for r in spread.orderBy(F.desc("s"), "pos").limit(TILE_DIMENSIONS).collect()]
    tiles = max(rows.sparkSession.sparkContext.defaultParallelism, -(-total * width // TILE_VALUES))
    slabs = math.ceil(tiles ** (1 / max(1, len(widest))))
    cuts = rows.agg(*[F.percentile_approx(F.col("vector")[k], [i / slabs for i in range(1, slabs)] or [0.5])
                      for k in widest]).first() if widest else []
    order = [sum((F.col("vector")[k] > at).cast("int") for at in c) for k, c in zip(widest, cuts)]
    return rows.repartitionByRange(tiles, *order, "id").withColumn("tile", F.spark_partition_id())


def _ask(placed: DataFrame, tiles: list[int], anchors: DataFrame, same: bool, count: int) -> DataFrame:
    """The first ``count`` rows per anchor and window over all tiles, with their rank."""
    asked = anchors.select(F.explode(F.array(*map(F.lit, tiles))).alias("tile"), F.lit(1).alias("asks"),
                           "id", "label", "vector", "windows")
    rows = placed.select("tile", F.lit(0).alias("asks"), "id", "label", "vector",
                         F.lit(None).cast(anchors.schema["windows"].dataType).alias("windows"))
    dealt = rows.unionByName(asked).repartition(len(tiles), "tile").sortWithinPartitions("tile", "asks")
    found = dealt.mapInPandas(_search_tiles(same, count), "anchor_id long, of long, score long, id long")
    order = Window.partitionBy("anchor_id", "of").orderBy(F.desc("score"), "id")
    return found.distinct().withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= count)


def hard_negatives(rows: DataFrame, anchors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                   label_col: str = "label", positives: int = POSITIVES, negatives: int = NEGATIVES,
                   low: int = LOW, high: int = HIGH, steps: int = STEPS) -> DataFrame:
    """Up to ``negatives`` rows of other labels for each of an anchor's ``positives`` likest rows of its own label.

    A score is the inner product of two vectors counted in whole ``1 / steps``,
    so ties are exact; they go to the smaller id. A negative's score lies from
    ``low`` to ``high`` percent of the positive's. Gives ``anchor_id``,
    ``positive_id``, ``rank`` from 1, ``negative_id`` and both scores.

    Ids and labels are whole numbers. ``anchors`` has a column ``id_col`` and
    names rows of ``rows``. Rows with a NULL or non-finite part take no part;
    repeated rows count once. Every anchor meets every tile, each in a task of
    its own, so the work grows with anchors times rows.
    """
    checkpoint_dir(rows.sparkSession)
    usable = rows.filter(F.col(id_col).isNotNull() & F.col(label_col).isNotNull())
    usable = finite_vectors(usable.select(id_col, label_col, vector_col), vector_col)
    first = usable.select(F.size(vector_col)).first()
    width = first[0] if first else 0
    # So bounded, every score fits in a long.
    usable = usable.select(
        F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("long").alias("label"),
        whole_steps(vector_col, steps, math.isqrt((1 << 62) // max(1, width))).alias("vector"))
    placed = _place(usable, width).checkpoint()
    tiles = sorted(r["tile"] for r in placed.select("tile").distinct().collect())
    tiles = tiles or [0]
    asking = placed.join(anchors.select(F.col(id_col).cast("long").alias("id")).distinct(), "id", "left_semi")
    asking = asking.select("id", "label", "vector").dropDuplicates(["id"]).checkpoint()
    anywhere = F.array(F.struct(F.lit(0).cast("long").alias("of"), *[
        F.lit(v).cast("long").alias(n) for n, v in zip(("low", "high"), _ANY_SCORE)]))
    near = _ask(placed, tiles, asking.withColumn("windows", anywhere), True, positives).select(
        F.col("anchor_id").alias("id"), F.col("id").alias("positive_id"), F.col("score").alias("positive_score"))
    near = near.checkpoint()
    score = F.col("positive_score").cast("decimal(20,0)")
    window = F.struct(F.col("positive_id").alias("of"), F.ceil(score * low / 100).cast("long").alias("low"),
                      F.floor(score * high / 100).cast("long").alias("high"))
    windows = near.select("id", window.alias("w")).filter("w.low <= w.high").groupBy("id").agg(
        F.collect_list("w").alias("windows"))
    far = _ask(placed, tiles, asking.join(windows, "id"), False, negatives)
    scores = near.withColumnRenamed("id", "anchor_id")
    return far.withColumnRenamed("of", "positive_id").join(scores, ["anchor_id", "positive_id"]).select(
        "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score",
        F.col("score").alias("negative_score"))
