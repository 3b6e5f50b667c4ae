"""Text quality scores learned without labels.

Simple labellers vote on every text or abstain. Expectation-maximisation over
the counts of all vote patterns estimates how far each labeller can be trusted,
which gives every text a probability of being good. A linear model over hashed
word shapes learns these probabilities and scores all texts.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from dataclasses import dataclass, field
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dockyard.sources.tables import table_path

LABELLERS = ("repeats", "symbols", "capitals", "tables", "function words", "top word")
# Votes: 1 for good, 0 for bad, -1 for none. Texts below this many words get no votes.
MIN_WORDS = 5

# Frequent short words of running English, German, French and Spanish text.
FUNCTION_WORDS = frozenset(
    "a and are as be by for from in is it of on that the this to was with "
    "als auf das dem den der die ein eine im mit nicht sich und von zu "
    "dans des du elle en est et la le les par pour que qui sur un une "
    "al con del el las lo los por se su y".split())

# At most about this many texts train the linear model.
SAMPLE = 8000
BUCKETS = 1 << 14
EPOCHS = 20
_WORDS_REMEMBERED = 200_000
_SYMBOLS = frozenset("#$%&*@^~<>{}=\\_")
_RUNS = re.compile(r"(.)\1+")
# Longer words, such as running text of scripts without spaces, are cut into pieces that count as words.
MAX_WORD = 64
_PIECES = re.compile(rf"\S{{1,{MAX_WORD}}}")


class _Shapes(dict):
    """Stand-ins of characters by code point: X and x for capitals and other letters, 9 for digits, else themselves."""

    def __missing__(self, code: int) -> str:
        c = chr(code)
        found = self[code] = "X" if c.isupper() else "x" if c.isalpha() else "9" if c.isdigit() else c
        return found


_shapes = _Shapes()


def _traits(word: str) -> tuple[int, bool, bool, bool, bool]:
    """Bucket of the word's shape, and whether it holds symbols, is in capitals, is a table bar, is a function word."""
    shape = word.translate(_shapes)
    return (zlib.crc32(_RUNS.sub(r"\1+", shape).encode()) % (BUCKETS - 2), not _SYMBOLS.isdisjoint(word),
            "x" not in shape and shape.count("X") > 1, word == "|", word.strip(".,;:!?").lower() in FUNCTION_WORDS)


class _Remembered(dict):
    """Traits by word, worked out when a word is first met and forgotten once there are too many."""

    def __missing__(self, word: str) -> tuple[int, bool, bool, bool, bool]:
        if len(self) >= _WORDS_REMEMBERED:
            self.clear()
        found = self[word] = _traits(word)
        return found


_known = _Remembered()


def describe(text: str | None) -> tuple[list[int], list[int], list[float]]:
    """The labellers' votes on a text, and the buckets and weights of its features."""
    words = (text or "").split()
    if not words:
        return [-1] * len(LABELLERS), [], []
    if len(max(words, key=len)) > MAX_WORD:
        words = _PIECES.findall(text)
    n, symbols, capitals, bars, function = len(words), 0, 0, 0, 0
    shapes: Counter[int] = Counter()
    # Words share few traits, so those are counted instead of looked at word by word.
    for (shape, a, b, c, d), count in Counter(map(_known.__getitem__, words)).items():
        shapes[shape] += count
        symbols += a * count
        capitals += b * count
        bars += c * count
        function += d * count
    repeats = sum(map(eq, words, words[1:]))
    shapes[BUCKETS - 2] = repeats
    shapes[BUCKETS - 1] = function
    buckets = sorted(shapes)
    weights = [(shapes[b] / n) ** 0.5 for b in buckets]
    if n < MIN_WORDS:
        return [-1] * len(LABELLERS), buckets, weights
    votes = [int(repeats < 0.05 * n), int(symbols < 0.05 * n), int(capitals < 0.1 * n), int(bars < 0.02 * n),
             -1 if n < 25 else int(function > 0.05 * n),
             -1 if n < 50 else int(max(Counter(words).values()) < 0.2 * n)]
    return votes, buckets, weights


def trust(patterns: np.ndarray, counts: np.ndarray, rounds: int = 100) -> np.ndarray:
    """Probability of being good for every vote pattern, by expectation-maximisation.

    A text is good or has one main fault, and each labeller knows one kind of
    fault. How often every labeller votes bad on good texts and on texts of each
    fault is estimated from the counts; given that truth, votes are independent.
    At the start bad votes are believed, and several share the blame.
    """
    voted, bad = patterns >= 0, patterns == 0
    truth = np.column_stack([~bad.any(axis=1), bad]) + 0.01
    for _ in range(rounds):
        truth /= truth.sum(axis=1, keepdims=True)
        weight = truth * counts[:, None]
        fires = (weight.T @ bad + 0.5) / (weight.T @ voted + 1)
        odds = np.log(fires) @ bad.T + np.log(1 - fires) @ (voted & ~bad).T
        odds += np.log((weight.sum(axis=0) + 1) / (weight.sum() + weight.shape[1]))[:, None]
        truth = np.exp(odds - odds.max(axis=0)).T
    return truth[:, 0] / truth.sum(axis=1)


@dataclass
class QualityModel:
    posterior: dict[str, float]
    bias: float = 0.0
    weights: np.ndarray = field(default_factory=lambda: np.zeros(BUCKETS))

    def score(self, buckets: list[int], weights: list[float]) -> float:
        total = self.bias + float(self.weights[buckets] @ np.asarray(weights)) if buckets else self.bias
        return float(1 / (1 + np.exp(-np.clip(total, -30, 30))))


def _pattern(votes: list[int]) -> str:
    return "".join("-01"[v + 1] for v in votes)


def train(docs: DataFrame, text_col: str = "text", sample: int = SAMPLE, seed: int = 7) -> QualityModel:
    """Weigh the labellers over all texts and fit the linear model on at most ``sample`` texts, chosen by a hash.

    NULL and empty texts teach nothing and are left out. Copies of a text are
    one text, which weighs more by the logarithm of their number.
    """

    def vote(texts: pd.Series) -> pd.Series:
        return pd.Series([_pattern(describe(t)[0]) for t in texts], dtype=object)

    def features(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([(_pattern(v), b, w) for v, b, w in map(describe, texts)],
                            columns=["pattern", "buckets", "weights"])

    table = docs.select(F.pandas_udf(vote, "string")(text_col).alias("pattern")).groupBy("pattern").count().orderBy("pattern").collect()
    patterns = np.array([["-01".index(c) - 1 for c in r.pattern] for r in table], int).reshape(-1, len(LABELLERS))
    counts = np.array([r["count"] for r in table], float)
    model = QualityModel(dict(zip([r.pattern for r in table], trust(patterns, counts).tolist())))
    share = sample / max(1.0, counts.sum())
    chosen = docs.select(F.col(text_col).alias("text"), F.xxhash64(text_col).alias("key")).filter("text <> ''")
    chosen = chosen.filter(F.pmod("key", F.lit(1_000_000)) < share * 1_000_000)
    chosen = chosen.groupBy("key").agg(F.min("text").alias("text"), F.count(F.lit(1)).alias("copies"))
    chosen = chosen.orderBy("key").limit(sample)
    features = F.pandas_udf(features, "pattern string, buckets array<int>, weights array<double>")
    rows = chosen.select("key", "copies", features("text").alias("f")).select("key", "copies", "f.*").toPandas()
    rows = rows.sort_values("key")
    rows = [(model.posterior[p], b, np.asarray(w), 1 + np.log(n)) for p, b, w, n in zip(
        rows["pattern"], rows["buckets"], rows["weights"], rows["copies"]) if len(b)]
    random, squares = np.random.default_rng(seed), np.full(BUCKETS, 1e-6)
    bias_square = 1e-6
    for _ in range(EPOCHS):
        for i in random.permutation(len(rows)):
            target, buckets, weights, worth = rows[i]
            error = 1 / (1 + np.exp(-np.clip(model.bias + model.weights[buckets] @ weights, -30, 30))) - target
            error *= worth
            slope = error * weights
            squares[buckets] += slope**2
            model.weights[buckets] -= 0.3 * slope / np.sqrt(squares[buckets])
            bias_square += error**2
            model.bias -= 0.3 * error / bias_square**0.5
    return model


def quality(model: QualityModel, text: str | Column = "text") -> Column:
    """Struct column with ``posterior``, from the votes on the text alone, and the linear model's ``score``; both 0 to 1."""

    def of(texts: pd.Series) -> pd.DataFrame:
        found = [describe(t) for t in texts]
        return pd.DataFrame({"posterior": [model.posterior.get(_pattern(v), 0.5) for v, _, _ in found],
                             "score": [model.score(b, w) for _, b, w in found]}, dtype="float64")

    return F.pandas_udf(of, "posterior double, score double")(text)


def text_quality_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality score of every document, with the labellers' joint verdict it was learned from."""
    docs = spark.read.parquet(table_path(base_dir, "documents")).select("doc_id", "text")
    scored = docs.select("doc_id", quality(train(docs)).alias("q"))
    return scored.select("doc_id", "q.posterior", "q.score", (F.col("q.score") >= 0.5).cast("int").alias("predicted"))
