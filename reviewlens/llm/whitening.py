"""Whiten embedding vectors: uncorrelated components of variance one, strongest first.

Entries are held as whole numbers of steps, so all sums are exact however the rows are dealt. The
covariance comes from variances alone: for two dimensions, the variance of their sum exceeds the
sum of their variances by twice their covariance. Tasks add up squared centred values for every
dimension and for the sum of every two; only these totals, whose number depends on the dimensions
and not on the rows, reach the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

STEPS = 1024
LARGEST = 2.0**40


@dataclass(frozen=True)
class Whitening:
    """A fitted transformation. ``centre`` and ``rest`` give the mean in steps: centre + rest / n."""

    n: int
    steps: int
    centre: np.ndarray
    rest: np.ndarray
    directions: np.ndarray
    explained: np.ndarray


def usable_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """``id, vector`` of the rows that can be whitened.

    Left out are null and empty vectors and those with null, non-finite or huge (``LARGEST``)
    entries. Repeated rows and null ids stay.
    """
    rows = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))
    return rows.where(F.size("vector") > 0).where(F.forall("vector", lambda c: F.coalesce(F.abs(c) < LARGEST, F.lit(False))))


def fit_whitening(usable: DataFrame, components: int = 8, steps: int = STEPS) -> Whitening | None:
    """Fit to all ``usable_vectors``, or None if there are none. Vectors of several lengths can't be
    compared, so that raises."""
    lengths = usable.groupBy(F.size("vector").alias("length")).count().limit(2).collect()
    if not lengths:
        return None
    if len(lengths) > 1:
        raise ValueError("the vectors differ in length")
    (width, n), = lengths
    sums = _totals(usable, steps, lambda x: x.sum(axis=0))
    centre = [s // n for s in sums]
    rest = [s - n * c for s, c in zip(sums, centre, strict=True)]
    squares = _totals(usable, steps, lambda x: _squares(x - np.array(centre)))

    # Variances and covariances times n squared, as exact whole numbers.
    own = [n * q - r * r for q, r in zip(squares, rest, strict=False)]
    covariance = np.diag([v / n**2 for v in own])
    pairs = ((i, j) for i in range(width) for j in range(i + 1, width))
    for (i, j), q in zip(pairs, squares[width:], strict=True):
        both = n * q - (rest[i] + rest[j]) ** 2
        covariance[i, j] = covariance[j, i] = (both - own[i] - own[j]) / (2 * n**2)
    values, vectors = np.linalg.eigh(covariance)
    values, vectors = values[::-1][:components], vectors[:, ::-1][:, :components]
    varies = values > max(values[0], 0) * width * np.finfo(float).eps
    scale = np.where(varies, 1 / np.sqrt(np.where(varies, values, 1)), 0)
    total = np.trace(covariance)
    return Whitening(n, steps, np.array(centre), np.array(rest, object), vectors * scale, values * varies / (total or 1))


def whiten(usable: DataFrame, fit: Whitening) -> DataFrame:
    """``id, whitened, deviation`` for every usable vector. ``deviation`` is the squared distance from
    the mean, in steps, times n squared: an exact whole number. A component along which the
    vectors don't vary is 0."""
    schema = f"id {usable.schema['id'].dataType.simpleString()}, whitened array<double>, deviation decimal(38,0)"

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        offset = (fit.rest / fit.n).astype(float)
        rest_squared = int((fit.rest**2).sum())
        for batch in batches:
            y = _exact(_in_steps(batch, fit.steps) - fit.centre)
            scores = (y.astype(float) - offset) @ fit.directions
            far, along = (y * y).sum(axis=1).tolist(), (y.astype(object) @ fit.rest).tolist()
            deviation = [Decimal(fit.n**2 * a - 2 * fit.n * b + rest_squared) for a, b in zip(far, along, strict=True)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(list(scores)), pa.array(deviation, pa.decimal128(38, 0))],
                ["id", "whitened", "deviation"],
            )

    return usable.mapInArrow(apply, schema)


def identity_error(whitened: DataFrame, components: int) -> float:
    """The largest difference between the covariance of whitened vectors and the identity."""
    pairs = [(i, j) for i in range(components) for j in range(i, components)]
    found = whitened.agg(*[
        F.covar_pop(F.col("whitened")[i], F.col("whitened")[j]).alias(f"c{i}_{j}") for i, j in pairs
    ]).first()
    return max(abs(c - (i == j)) for c, (i, j) in zip(found, pairs, strict=True))


def _in_steps(batch: pa.RecordBatch, steps: int) -> np.ndarray:
    """The vectors of a batch as rows of whole numbers."""
    values = batch.column("vector").flatten().to_numpy(zero_copy_only=False)
    return np.floor(values * steps).astype(np.int64).reshape(batch.num_rows, -1)


def _exact(y: np.ndarray) -> np.ndarray:
    """``y`` as it is if sums of its squares fit 64 bits, else as Python's unbounded numbers."""
    most = int(np.abs(y).max(initial=0))
    return y if 4 * most**2 * max(y.shape) < 2**63 else y.astype(object)


def _squares(y: np.ndarray) -> np.ndarray:
    """Sums over the rows of the squares of each dimension, then of the sum of every two."""
    y = _exact(y)
    pairs = [((y[:, i + 1 :] + y[:, i : i + 1]) ** 2).sum(axis=0) for i in range(y.shape[1] - 1)]
    return np.concatenate([(y * y).sum(axis=0), *pairs])


def _totals(usable: DataFrame, steps: int, terms: Callable[[np.ndarray], np.ndarray]) -> list[int]:
    """``terms`` of all rows: each task adds up those of its batches."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(terms(_in_steps(batch, steps)).astype(object) for batch in batches if batch.num_rows)
        if isinstance(total, np.ndarray):
            yield pa.RecordBatch.from_pydict({"place": range(len(total)), "total": [str(t) for t in total]})

    parts = usable.select("vector").mapInArrow(add, "place long, total string")
    totals = parts.groupBy("place").agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total"))
    return [int(r.total) for r in sorted(totals.collect())]
