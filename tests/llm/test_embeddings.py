"""Whitening and hard negatives against plain calculations over all rows."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from dockyard.llm.hard_negatives import BoxTree, hard_negatives
from dockyard.llm.vectors import finite_vectors
from dockyard.llm.whitening import fit_whitening


def test_finite_vectors_drops_unusable_rows_and_fills_short_ones(spark):
    rows = spark.createDataFrame(
        [(1, [1.0, 2.0]), (2, None), (3, [1.0, None]), (4, [float("nan"), 1.0]), (5, [1.0, float("-inf")]), (6, [3.0]),
         (7, [])], "vec_id long, embedding array<float>")
    assert sorted(map(tuple, finite_vectors(rows).collect())) == [(1, [1.0, 2.0]), (6, [3.0, 0.0]), (7, [0.0, 0.0])]


def _vectors(random, rows, width):
    """Whole numbers far from zero whose directions vary very differently."""
    spread = 10.0 ** np.linspace(4, 0, width)
    mixed = random.normal(size=(rows, width)) * spread @ np.linalg.qr(random.normal(size=(width, width)))[0]
    return np.floor(mixed).astype(np.int64) + 10**9


def test_whitening_matches_the_covariance_of_distinct_vectors(spark):
    vectors = _vectors(np.random.default_rng(1), 300, 6)
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(1000 + i, vectors[0].tolist()) for i in range(200)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<long>")
    found = fit_whitening(df, components=4)
    centred = (len(vectors) * vectors - vectors.sum(axis=0)) / len(vectors)
    values, directions = np.linalg.eigh(centred.T @ centred / len(vectors))
    assert found.size == 300 and found.sums == vectors.sum(axis=0).tolist()
    np.testing.assert_allclose(found.variances, values[::-1][:4], rtol=1e-9)
    np.testing.assert_allclose(found.total_variance, values.sum(), rtol=1e-12)
    np.testing.assert_allclose(np.abs(np.sum(found.components * directions.T[::-1][:4], axis=1)), 1, rtol=1e-9)
    assert found.identity_error < 1e-9
    got = {r.vec_id: r.w for r in df.select("vec_id", found.whitened("embedding").alias("w")).collect()}
    expected = centred @ found.components.T / np.sqrt(found.variances)
    np.testing.assert_allclose(np.array([got[i] for i in range(300)]), expected, atol=1e-7)
    assert got[1000] == got[0]


def test_whitening_returns_only_directions_that_vary(spark):
    random = np.random.default_rng(2)
    base = random.integers(-50, 50, (80, 2))
    flat = np.column_stack([base, base.sum(axis=1), np.full(80, 7)])
    found = fit_whitening(spark.createDataFrame([(v.tolist(),) for v in flat], "embedding array<long>"))
    assert len(found.components) == 2 and found.identity_error < 1e-9
    same = spark.createDataFrame([([1.5, 2.5],)] * 3, "embedding array<double>")
    assert len(fit_whitening(same).components) == 0
    assert fit_whitening(same.limit(0)) is None


def _expected_negatives(rows, anchors, positives, negatives, low, high, steps):
    rows = sorted({(i, label, tuple(int(np.floor(steps * c)) for c in v)) for i, label, v in rows
                   if i is not None and label is not None and v is not None and None not in v and np.isfinite(v).all()})
    out = []
    for anchor, label, vector in rows:
        if anchor not in anchors:
            continue
        scored = sorted((-sum(a * b for a, b in zip(vector, v)), i, other) for i, other, v in rows if i != anchor)
        for score, positive, _ in [s for s in scored if s[2] == label][:positives]:
            fit = [s for s in scored if s[2] != label and low * -score <= 100 * -s[0] <= high * -score][:negatives]
            out += [(anchor, positive, k, i, -score, -s) for k, (s, i, _) in enumerate(fit, 1)]
    return sorted(out)


@pytest.mark.parametrize("scale", [1.0, 3e5])
def test_hard_negatives_match_all_pairs(spark, scale):
    random = np.random.default_rng(3)
    vectors = np.round(random.normal(size=(400, 5)) + 1, 1) * scale
    rows = [(i, int(random.integers(0, 3)), v.tolist()) for i, v in enumerate(vectors)]
    rows += [(500 + i, i % 2, vectors[3].tolist()) for i in range(150)]
    rows += [rows[7], rows[7], (700, None, vectors[1].tolist()), (701, 1, None), (702, 1, [1.0, None, 1.0, 1.0, 1.0]),
             (703, 1, [float("nan")] * 5), (None, 1, vectors[2].tolist())]
    df = spark.createDataFrame(rows, "vec_id long, label int, embedding array<double>").withColumn("tile", F.lit("x"))
    got = hard_negatives(df, df.filter("vec_id % 50 = 0 OR vec_id = 7"), positives=3, negatives=4, steps=16)
    expected = _expected_negatives(rows, {*range(0, 1000, 50), 7}, 3, 4, 30, 90, 16)
    assert expected and sorted(map(tuple, got.collect())) == expected


def test_hard_negatives_of_empty_tables(spark):
    rows = spark.createDataFrame([], "vec_id long, label int, embedding array<float>")
    assert hard_negatives(rows, rows).collect() == []
    one = spark.createDataFrame([(1, 1, [1.0])], rows.schema)
    assert hard_negatives(one, one).collect() == []


def test_search_leaves_boxes_alone_that_cannot_hold_results():
    random = np.random.default_rng(4)
    centres = np.eye(8, dtype=np.int64) * 1000
    vectors = np.concatenate([c + random.integers(-9, 9, (64, 8)) for c in centres])
    tree = BoxTree(np.arange(512), np.zeros(512, np.int64), vectors, leaf_rows=16, children=4)
    opened = []
    rows = tree.vectors

    class Counted:
        def __getitem__(self, part):
            opened.append(part)
            return rows[part]

    tree.vectors = Counted()
    best, = tree.search(-1, 0, centres[2], True, [(0, 1 << 40)], 3)
    scores = vectors @ centres[2]
    assert best == [(int(scores[i]), int(i)) for i in np.lexsort((np.arange(512), -scores))[:3]]
    assert len(opened) <= 8
