"""Toxicity: the choice of terms against plain counts, learning of word pairs, and labels that teach nothing.

All texts are made up for the tests.
"""

import random
from collections import Counter

import pytest

from dockyard.llm import toxicity

WORDS = [f"word{i}" for i in range(200)]


def _labelled(count, seed=1):
    """A text is toxic if it holds both 'grim' and 'folk'; either alone is harmless."""
    draw = random.Random(seed)
    rows = []
    for i in range(count):
        extra = draw.choice([["grim"], ["folk"], ["grim", "folk"], ["grim", "folk"], []])
        rows.append((i, " ".join(draw.choices(WORDS, k=12) + extra), int(len(extra) == 2)))
    return rows


@pytest.fixture(scope="module")
def tables(spark):
    rows = _labelled(3000)
    extra = [(9001, None), (9002, ""), (9003, "word1 " * 20000), (None, "no id"), (5, rows[5][1])]
    docs = spark.createDataFrame([r[:2] for r in rows] + extra, "doc_id long, text string")
    labels = spark.createDataFrame([(i, t) for i, _, t in rows] + [(9001, 0), (None, 1), (9002, None), (5, rows[5][2])],
                                   "doc_id long, toxic int")
    return docs, labels


def test_pairs_of_harmless_words_are_learned(tables):
    docs, labels = tables
    model = toxicity.train(docs, labels)
    fresh = _labelled(500, seed=2)
    assert sum((model.score(text) >= 0.5) == toxic for _, text, toxic in fresh) > 0.98 * len(fresh)
    kept = toxicity.drop_toxic(docs, labels).collect()
    assert {r.doc_id for r in kept} >= {9001, 9002, 9003, None}
    assert abs(len(kept) - sum(1 - t for *_, t in _labelled(3000)) - 4) < 40


@pytest.mark.parametrize("only", [None, 0, 1])
def test_labels_of_one_class_or_none_reject_nothing(tables, only):
    docs, labels = tables
    labels = labels.filter("false" if only is None else f"toxic = {only}")
    assert toxicity.drop_toxic(docs, labels).count() == docs.count()


def test_labels_that_no_word_explains_reject_nothing(spark):
    docs = spark.createDataFrame([(i, "same words") for i in range(60)], "doc_id long, text string")
    labels = docs.selectExpr("doc_id", "cast(doc_id % 2 as int) AS toxic")
    assert toxicity.drop_toxic(docs, labels).count() == 60
    assert toxicity.drop_toxic(docs.limit(0), labels).count() == 0


def test_telling_terms_match_plain_counts(spark):
    rows = [(t, sorted(toxicity.hashed_terms(text))) for _, text, t in _labelled(400)]
    n, n1 = len(rows), sum(t for t, _ in rows)
    some, both = Counter(w for _, ws in rows for w in ws), Counter(w for t, ws in rows for w in ws if t)
    expected = sorted(w for w in some if some[w] < n and n * (n * both[w] - n1 * some[w]) ** 2 /
                      (n1 * (n - n1) * some[w] * (n - some[w])) >= toxicity.MIN_CHI_SQUARED)
    found = toxicity.telling_terms(spark.createDataFrame(rows, "toxic int, terms array<long>"))
    assert expected and found.tolist() == expected


def test_sample_is_bounded_and_held_out_labels_are_never_used(tables):
    docs, labels = tables
    flipped = labels.withColumn("toxic", toxicity.held_out().cast("int").bitwiseXOR(labels["toxic"]))
    first, second = toxicity.train(docs, labels, 300), toxicity.train(docs, flipped, 300)
    assert first.terms.tolist() == second.terms.tolist() and first.weights.tolist() == second.weights.tolist()
