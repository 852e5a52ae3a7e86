"""Whitens embeddings with a covariance found by polarisation.

Entries become whole numbers, so sums of squares are exact at any number of rows and in
any order.  Tasks add up the squared centred values of every dimension and of the sum of
every two dimensions.  Half of what the variance of a sum exceeds the two variances by is
the covariance of the two, which gives the whole matrix for the eigenvectors.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from settlr.sinks.tables import materialize

#: Steps in one unit of an entry and the number that stands for zero.
SCALE, ZERO = 64, 1_000_000
#: Entries from here on are no embedding's and leave their vector out.
LARGEST = float(1 << 36)
#: Eigenvalues below this share of the largest are rounding noise.
NOISE = 1e-12
#: Rows handled at once: squares of 21 bits add up within 62 bits.
ROWS = 4_096
TOTAL = pa.decimal128(38, 0)


@dataclass
class Fit:
    """What whitens vectors of one length.

    ``centre`` is the mean rounded to a whole number and ``rest`` the sum of what the
    rounding leaves, so that ``n * x - sum = n * (x - centre) - rest``.
    """

    n: int
    centre: np.ndarray
    rest: np.ndarray
    axes: np.ndarray | None = None
    shares: np.ndarray | None = None

    def whitened(self, x: np.ndarray) -> np.ndarray:
        return (x - self.centre - self.rest / self.n) @ self.axes


def squares(values: np.ndarray) -> list[int]:
    """The exact sum of squares of each column of whole numbers below 2**42."""
    high, low = values >> 21, values & ((1 << 21) - 1)
    sums = [np.einsum("ij,ij->j", a, b).tolist() for a, b in ((high, high), (high, low), (low, low))]
    return [(a << 42) + (b << 22) + c for a, b, c in zip(*sums, strict=True)]


def _matrices(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Vectors as matrices of bounded height, those of each length apart."""
    for batch in batches:
        column = batch.column("x")
        lengths = column.value_lengths().to_numpy()
        for length in np.unique(lengths):
            part = column.filter(pa.array(lengths == length))
            for at in range(0, len(part), ROWS):
                yield part.slice(at, ROWS).flatten().to_numpy().reshape(-1, length)


def totals(vectors: DataFrame, measure: Callable[[np.ndarray], dict[tuple[int, int], int]]) -> dict[int, dict]:
    """Sums of ``measure`` over all rows, by vector length and cell; a task sends one number a cell."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[tuple[int, int, int], int] = {}
        for x in _matrices(batches):
            for (a, b), value in measure(x).items():
                sums[x.shape[1], a, b] = sums.get((x.shape[1], a, b), 0) + value
        keys = np.array(list(sums), np.int32).reshape(-1, 3).T
        yield pa.RecordBatch.from_arrays(
            [*map(pa.array, keys), pa.array([Decimal(v) for v in sums.values()], TOTAL)], ["width", "a", "b", "total"])

    found = vectors.mapInArrow(run, "width int, a int, b int, total decimal(38,0)").groupBy("width", "a", "b").agg(
        F.sum("total").alias("total"))
    out: dict[int, dict] = {}
    for width, a, b, total in found.collect():  # as many rows as the covariance matrix has cells
        out.setdefault(width, {})[a, b] = int(total)
    return out


def covariance(fit: Fit, sums: dict[tuple[int, int], int]) -> np.ndarray:
    """The covariance matrix from sums of squares; ``(i, i)`` is a dimension's, ``(i, j)`` that of a sum of two."""
    width, rest = len(fit.centre), fit.rest.tolist()
    spread = {(i, j): fit.n * total - (rest[i] if i == j else rest[i] + rest[j]) ** 2 for (i, j), total in sums.items()}
    matrix = np.empty((width, width))
    for (i, j), value in spread.items():
        double = 2 * value if i == j else value - spread[i, i] - spread[j, j]
        matrix[i, j] = matrix[j, i] = double / (2 * fit.n ** 2)  # a quotient of whole numbers is rounded once
    return matrix


def fitted(vectors: DataFrame, components: int) -> tuple[dict[int, Fit], float]:
    """A fit for each vector length, and how far whitened covariances are from the identity at most."""
    sums = totals(vectors, lambda x: {(-1, 0): len(x)} | dict(enumerate_cells((x - ZERO).sum(axis=0))))
    fits = {}
    for width, found in sums.items():
        n = found.pop((-1, 0))
        whole = [found[k, k] for k in range(width)]
        centre = [(2 * s + n) // (2 * n) for s in whole]
        fits[width] = Fit(n, np.array(centre) + ZERO, np.array([s - n * c for s, c in zip(whole, centre, strict=True)]))

    def polarised(x: np.ndarray) -> dict[tuple[int, int], int]:
        x = x - fits[x.shape[1]].centre
        cells = dict(enumerate_cells(squares(x)))
        for i in range(x.shape[1] - 1):
            cells |= {(i, i + 1 + k): s for k, s in enumerate(squares(x[:, i:i + 1] + x[:, i + 1:]))}
        return cells

    for width, found in totals(vectors, polarised).items():
        fit = fits[width]
        matrix = covariance(fit, found)
        values, axes = np.linalg.eigh(matrix)
        order = np.argsort(-values)[:components]
        order = order[values[order] > NOISE * values.max()]
        fit.axes, fit.shares = axes[:, order] / np.sqrt(values[order]), values[order] / np.trace(matrix)

    # Products of whitened values, rounded to whole numbers of 2**-40, so that their sum is the same in any order.
    def products(x: np.ndarray) -> dict[tuple[int, int], int]:
        y = fits[x.shape[1]].whitened(x)
        return {(i, j): round(v * (1 << 40)) for (i, j), v in np.ndenumerate(y.T @ y)}

    error = 0.0
    for width, found in totals(vectors, products).items():
        for (i, j), total in found.items():
            error = max(error, abs(total / (fits[width].n << 40) - (i == j)))
    return fits, error


def enumerate_cells(values) -> Iterator[tuple[tuple[int, int], int]]:
    """Each dimension's value as a cell of the diagonal."""
    return (((k, k), int(v)) for k, v in enumerate(values))


SCHEMA = ("vec_id long, component int, n long, deviation decimal(38,0), whitened double, explained double, "
          "identity_error double")


def whiten(embeddings: DataFrame, components: int = 16) -> DataFrame:
    """The first whitened components of each row of ``embeddings(vec_id, embedding)``, one row each.

    An entry ``c`` counts as the whole number ``floor(64 * c) + 1000000``.  The fit uses every
    distinct vector once: ``n`` of them.  ``deviation`` is the exact sum over dimensions of
    ``(n * x - sum)**2``, ``whitened`` the centred vector on the component's axis in units of
    its standard deviation, ``explained`` the component's share of the variance and
    ``identity_error`` the largest gap between the whitened covariance and the identity.

    A vector that is NULL or empty or holds NULL or a number that is not finite, or is beyond
    2**36, is left out.  Vectors of each length have a fit of their own.  Directions without
    variance have no component, so vectors that are all equal give no rows.  Repeated rows and
    rows without vec_id stay; other columns are not read.
    """
    sound = (F.size("embedding") > 0) & F.forall(
        "embedding", lambda c: F.coalesce(F.abs(c.cast("double")) < LARGEST, F.lit(False)))
    x = F.transform("embedding", lambda c: F.floor(c.cast("double") * SCALE) + F.lit(ZERO).cast("long"))
    rows = embeddings.where(F.coalesce(sound, F.lit(False))).select(F.col("vec_id").cast("long").alias("vec_id"), x.alias("x"))
    fits, error = fitted(materialize(rows.select("x").distinct(), "vectors"), components)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = batch.column("x").value_lengths().to_numpy()
            for width in np.unique(lengths):
                part, fit = batch.filter(pa.array(lengths == width)), fits[int(width)]
                held = part.column("x").flatten().to_numpy().reshape(-1, width)
                found = fit.whitened(held)
                apart = (held - fit.centre).astype(object) * fit.n - fit.rest.astype(object)
                deviation = pa.array([Decimal(int(d)) for d in (apart * apart).sum(axis=1)], TOTAL)
                count, size = found.shape
                each = pa.array(np.repeat(np.arange(count), size))
                yield pa.RecordBatch.from_arrays(
                    [part.column("vec_id").take(each), pa.array(np.tile(np.arange(1, size + 1, dtype=np.int32), count)),
                     pa.array(np.full(count * size, fit.n)), deviation.take(each), pa.array(found.ravel()),
                     pa.array(np.tile(fit.shares, count)), pa.array(np.full(count * size, error))],
                    [c.split()[0] for c in SCHEMA.split(", ")])

    return rows.mapInArrow(run, SCHEMA)
