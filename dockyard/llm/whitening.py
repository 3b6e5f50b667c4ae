"""Whitening of embeddings: uncorrelated components of unit variance, the widest first.

The centred vectors form a tall matrix that no machine holds. Shifted CholeskyQR
splits it into orthonormal columns and a small triangle: a pass over the rows
sums their products, the Cholesky factor of the sums gives a triangle, and
solving each row against it makes the columns nearly orthogonal. Repeating this
three times makes them so to double precision, even where some directions vary
a million times less than others. The triangles' product has the singular
values and directions of the whole matrix.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockyard.sources.store import checkpoint_dir

COMPONENTS = 16
PASSES = 3
# Directions whose spread is below this share of the widest one's are rounding noise.
LEAST_SPREAD = 1e-12


def solve_rows(rows: np.ndarray, triangle: np.ndarray) -> np.ndarray:
    """``X`` in ``X @ triangle = rows`` for an upper triangle."""
    out = np.empty_like(rows)
    for k in range(rows.shape[1]):
        out[:, k] = (rows[:, k] - out[:, :k] @ triangle[:k, k]) / triangle[k, k]
    return out


@dataclass
class Whitening:
    """Fitted on ``size`` distinct vectors with the per-dimension ``sums``.

    ``components`` are unit vectors in rows, ``variances`` the variance along
    each, ``total_variance`` that along all directions. ``identity_error`` is
    the largest entry by which the whitened vectors' covariance, measured over
    all fitted vectors, differs from the identity matrix.
    """

    size: int
    sums: list
    components: np.ndarray
    variances: np.ndarray
    total_variance: float
    identity_error: float = 0.0
    triangles: list[np.ndarray] = field(default_factory=list)
    rotation: np.ndarray | None = None

    def __post_init__(self):
        # Whole numbers are centred exactly: the mean's whole part is taken off first, then the rest of it.
        self._whole = np.array([s // self.size if isinstance(s, int) else s / self.size for s in self.sums])
        self._rest = np.array([s % self.size / self.size if isinstance(s, int) else 0.0 for s in self.sums])

    def orthogonal(self, vectors: pd.Series) -> np.ndarray:
        """The vectors centred and solved against the triangles found so far."""
        rows = np.stack(vectors.to_list()) if len(vectors) else np.empty((0, len(self.sums)))
        rows = (rows - self._whole).astype(np.float64) - self._rest
        for triangle in self.triangles:
            rows = solve_rows(rows, triangle)
        return rows

    def whiten(self, vectors: pd.Series) -> np.ndarray:
        return self.orthogonal(vectors) @ self.rotation

    def whitened(self, column: str | Column) -> Column:
        """The whitened vector of an array column of the fitted type; it has one entry per component."""

        def of(vectors: pd.Series) -> pd.Series:
            return pd.Series(list(self.whiten(vectors)), dtype=object)

        return F.pandas_udf(of, "array<double>")(column)


def _products(vectors: DataFrame, rows_of, size: int) -> np.ndarray:
    """Sum of all rows' products of every two columns; rows are made from the vectors by ``rows_of``."""
    i, j = np.triu_indices(size)

    def partial(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((size, size))
        for batch in batches:
            rows = rows_of(batch["vector"])
            total += rows.T @ rows
        yield pd.DataFrame({"i": i, "j": j, "value": total[i, j]})

    cells = vectors.mapInPandas(partial, "i int, j int, value double").groupBy("i", "j").agg(F.sum("value").alias("value"))
    table = cells.toPandas()
    out = np.zeros((size, size))
    out[table["i"], table["j"]] = out[table["j"], table["i"]] = table["value"]
    return out


def fit_whitening(rows: DataFrame, column: str = "embedding", components: int = COMPONENTS) -> Whitening | None:
    """Fit on the distinct vectors of an array column; copies of a vector count once.

    The vectors need one length and finite entries (see ``vectors.finite_vectors``).
    Fewer components come back if the vectors vary in fewer directions; None if
    there are no vectors. The distinct vectors are written once and read five
    times; only sums over dimensions and pairs of dimensions reach the driver.
    """
    checkpoint_dir(rows.sparkSession)
    vectors = rows.select(F.col(column).alias("vector")).distinct().checkpoint()
    totals = vectors.select(F.posexplode("vector")).groupBy("pos").agg(F.sum("col").alias("s")).orderBy("pos").collect()
    if not totals:
        return None
    found = Whitening(vectors.count(), [r["s"] for r in totals], np.empty((0, len(totals))), np.empty(0), 0.0)
    width = len(totals)
    whole = np.eye(width)
    for number in range(PASSES):
        products = _products(vectors, found.orthogonal, width)
        if number == 0:
            found.total_variance = float(np.trace(products)) / found.size
        if not found.total_variance:
            return found
        # The shift keeps the factorisation possible where directions hardly vary or not at all.
        shift = 32 * np.finfo(float).eps * np.trace(products)
        triangle = np.linalg.cholesky(products + shift * np.eye(width)).T
        found.triangles.append(triangle)
        whole = triangle @ whole
    turn, spread, directions = np.linalg.svd(whole)
    count = min(components, int((spread > LEAST_SPREAD * spread[0]).sum()))
    found.components, found.variances = directions[:count], spread[:count] ** 2 / found.size
    found.rotation = turn[:, :count] * np.sqrt(found.size)
    covariance = _products(vectors, found.whiten, count) / found.size
    found.identity_error = float(np.abs(covariance - np.eye(count)).max())
    return found
