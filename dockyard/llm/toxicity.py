"""Toxicity scores from a factorization machine over hashed terms.

Every term has a weight and a short vector. A text's score adds the weights of
its terms and the products of all pairs of their vectors, so a term that is
harmless alone can count in company of another.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dockyard.sources.store import checkpoint_dir
from dockyard.sources.tables import table_path

# At most about this many labelled texts of each class train the model.
SAMPLE_PER_CLASS = 4000
# Terms get a weight if the sample's classes differ in them by this chi-squared value, the clearest ones first.
MIN_CHI_SQUARED = 12.0
MAX_TERMS = 20_000
FACTORS = 4
EPOCHS = 30
BATCH = 256
STEP = 0.05
DECAY = 1e-4
# Leading bytes of a word that are terms of their own, so that inflected forms share evidence.
STEMS = (4, 5)

HELD_OUT_FOLDS = 5

_NOT_WORD = bytes([*range(0x30), *range(0x3A, 0x61), *range(0x7B, 0x80)])
_FOLD = bytes.maketrans(_NOT_WORD, b" " * len(_NOT_WORD))

_WORDS_REMEMBERED = 200_000


def distinct_words(text: str | None) -> set[bytes]:
    return set((text or "").lower().encode().translate(_FOLD).split())


def word_terms(word: bytes) -> list[int]:
    """Hashes of a word and of its first letters."""
    return [zlib.crc32(word), *(zlib.crc32(word[:n] + b"*") for n in STEMS if len(word) >= n)]


def hashed_terms(text: str | None) -> set[int]:
    """Hashes of the distinct lower-case words of a text and of their first letters."""
    return {t for word in distinct_words(text) for t in word_terms(word)}


@dataclass
class FactorizationMachine:
    """``terms`` are sorted hashes; ``weights`` and ``vectors`` belong to them in order."""

    bias: float
    terms: np.ndarray
    weights: np.ndarray
    vectors: np.ndarray

    def __post_init__(self):
        self._row = {int(t): k for k, t in enumerate(self.terms)}
        self._known: dict[bytes, tuple[int, ...]] = {}

    def _rows(self, text: str | None) -> list[int]:
        found: set[int] = set()
        known, row = self._known, self._row
        for word in distinct_words(text):
            at = known.get(word)
            if at is None:
                if len(known) >= _WORDS_REMEMBERED:
                    known.clear()
                at = known[word] = tuple(row[t] for t in word_terms(word) if t in row)
            if at:
                found.update(at)
        return sorted(found)

    def score(self, text: str | None) -> float:
        """Probability that a text is toxic; a text without known terms gets the bias alone."""
        rows = self._rows(text)
        total = self.bias
        if rows:
            vectors = self.vectors[rows]
            total += self.weights[rows].sum() + 0.5 * (vectors.sum(axis=0) ** 2 - (vectors**2).sum(axis=0)).sum()
        return float(1 / (1 + np.exp(-np.clip(total, -30, 30)))) if total > -np.inf else 0.0


def telling_terms(texts: DataFrame) -> np.ndarray:
    """Sorted hashes of the terms whose share of texts differs clearly between the classes.

    ``texts`` has columns ``toxic`` and ``terms``. The terms are counted and
    chosen in Spark; at most ``MAX_TERMS`` hashes are fetched.
    """
    sizes = texts.agg(F.count(F.lit(1)).cast("double").alias("n"), F.sum("toxic").cast("double").alias("n1")).first()
    if not sizes["n"]:
        return np.empty(0, np.int64)
    n, n1 = F.lit(sizes["n"]), F.lit(sizes["n1"])
    counts = texts.select("toxic", F.explode("terms").alias("term")).groupBy("term").agg(
        F.count(F.lit(1)).cast("double").alias("some"), F.sum("toxic").cast("double").alias("both"))
    spread = n1 * (n - n1) * F.col("some") * (n - F.col("some"))
    difference = n * F.col("both") - n1 * F.col("some")
    scored = counts.filter(spread > 0).select("term", (n * difference * difference / spread).alias("score"))
    best = scored.filter(F.col("score") >= MIN_CHI_SQUARED).orderBy(F.desc("score"), "term").limit(MAX_TERMS)
    return np.sort(np.array([r["term"] for r in best.collect()], dtype=np.int64))


def fit(terms: np.ndarray, texts: list[np.ndarray], labels: np.ndarray, seed: int = 7) -> FactorizationMachine:
    """Train on labelled texts, given as those of the sorted ``terms`` they hold, by adapted gradient steps.

    Both classes weigh the same in the steps. Without texts of both classes or
    without telling terms nothing can be learned, and every text scores 0.
    """
    if len(np.unique(labels)) < 2 or not len(terms):
        return FactorizationMachine(-np.inf, np.empty(0, np.int64), np.empty(0), np.empty((0, FACTORS)))
    rows = [np.searchsorted(terms, t) for t in texts]
    random = np.random.default_rng(seed)
    weights, vectors = np.zeros(len(terms)), random.normal(0, 0.01, (len(terms), FACTORS))
    bias, bias_sum = 0.0, 1e-6
    weight_sum, vector_sum = np.full(len(terms), 1e-6), np.full(vectors.shape, 1e-6)
    share = np.where(labels == 1, 0.5 / max(1, (labels == 1).sum()), 0.5 / max(1, (labels == 0).sum())) * len(labels)
    for _ in range(EPOCHS):
        order = random.permutation(len(rows))
        for k in range(0, len(order), BATCH):
            batch = order[k : k + BATCH]
            sizes = np.array([len(rows[i]) for i in batch])
            flat, of = np.concatenate([rows[i] for i in batch]), np.repeat(np.arange(len(batch)), sizes)
            v = vectors[flat]
            sums = np.stack([np.bincount(of, v[:, f], len(batch)) for f in range(FACTORS)], axis=1)
            squares = np.bincount(of, (v**2).sum(axis=1), len(batch))
            total = bias + np.bincount(of, weights[flat], len(batch)) + 0.5 * ((sums**2).sum(axis=1) - squares)
            error = share[batch] * (1 / (1 + np.exp(-np.clip(total, -30, 30))) - labels[batch]) / len(batch)
            used, place = np.unique(flat, return_inverse=True)
            slope = np.bincount(place, error[of], len(used)) + DECAY * weights[used]
            weight_sum[used] += slope**2
            weights[used] -= STEP * slope / np.sqrt(weight_sum[used])
            pull = error[of, None] * (sums[of] - v)
            slopes = np.stack([np.bincount(place, pull[:, f], len(used)) for f in range(FACTORS)], axis=1)
            slopes += DECAY * vectors[used]
            vector_sum[used] += slopes**2
            vectors[used] -= 0.2 * STEP * slopes / np.sqrt(vector_sum[used])
            bias_sum += error.sum() ** 2
            bias -= STEP * error.sum() / np.sqrt(bias_sum)
    return FactorizationMachine(bias, terms, weights, vectors)


def held_out(id_col: str | Column = "doc_id") -> Column:
    """True for the fifth of the documents, by a checksum of the id, whose labels never train a model."""
    ident = F.col(id_col) if isinstance(id_col, str) else id_col
    return F.coalesce(F.crc32(ident.cast("string").cast("binary")) % HELD_OUT_FOLDS == 0, F.lit(False))


def train(docs: DataFrame, labels: DataFrame, sample_per_class: int = SAMPLE_PER_CLASS) -> FactorizationMachine:
    """Fit on labelled documents outside the held-out fold.

    ``labels`` has ``doc_id`` and ``toxic``; rows with a NULL in either are
    skipped. Each class gives at most ``sample_per_class`` ids, the first by a
    hash, so the sample is the same in every run and small enough to send to
    every task. Only the telling terms of its texts reach the driver.
    """
    usable = labels.filter("doc_id IS NOT NULL AND toxic IN (0, 1)").filter(~held_out()).select("doc_id", "toxic")
    first = [usable.filter(F.col("toxic") == k).orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_per_class)
             for k in (0, 1)]
    sample = first[0].unionByName(first[1]).distinct()

    def terms(texts: pd.Series) -> pd.Series:
        return pd.Series([sorted(hashed_terms(t)) for t in texts], dtype=object)

    checkpoint_dir(docs.sparkSession)
    rows = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").dropDuplicates(["doc_id", "toxic"])
    rows = rows.select("doc_id", "toxic", F.pandas_udf(terms, "array<long>")("text").alias("terms")).checkpoint()
    chosen = telling_terms(rows)

    def telling(texts: pd.Series) -> pd.Series:
        return pd.Series([np.intersect1d(chosen, t, assume_unique=True).tobytes() for t in texts], dtype=object)

    table = rows.select("doc_id", "toxic", F.pandas_udf(telling, "binary")("terms").alias("terms")).toPandas()
    table = table.sort_values(["doc_id", "toxic"], kind="stable")
    return fit(chosen, [np.frombuffer(t, np.int64) for t in table["terms"]], table["toxic"].to_numpy(np.float64))


def toxicity(model: FactorizationMachine, text: str | Column = "text") -> Column:
    """Score column from 0 to 1 for a text column."""

    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([model.score(t) for t in texts], dtype="float64")

    return F.pandas_udf(of, "double")(text)


def drop_toxic(docs: DataFrame, labels: DataFrame, limit: float = 0.5) -> DataFrame:
    """``docs`` without those that a model trained on their labels scores at ``limit`` or above.

    All documents stay if the labels do not show both classes.
    """
    return docs.filter(toxicity(train(docs, labels)) < limit)


def toxicity_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity score and decision of every document, from a model that never saw the held-out fold."""
    docs = spark.read.parquet(table_path(base_dir, "documents"))
    model = train(docs, spark.read.parquet(table_path(base_dir, "labels")))
    return docs.select("doc_id", held_out().alias("held_out"), toxicity(model).alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.5).cast("int"))
