"""Whitening of vectors: centred, turned onto their main axes, scaled to variance 1.

Each task keeps the eigenvalues and eigenvectors of the scatter of the vectors it
has seen. A further vector changes the scatter by one centred rank-one term, whose
new eigenvalues are the roots of a secular equation; directions that the term does
not touch, and repeated eigenvalues, are set aside first (deflation). Two tasks'
results combine in the same way: one's eigenpairs and the distance of the means are
rank-one terms to the other. A last pass over all vectors computes their covariance
in the basis found so far and solves that small problem (Rayleigh-Ritz), which takes
away what rounding has left.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from urbanheat.llm.common import settled

#: Halvings of the interval that holds a root.
HALVINGS = 40
#: Spectra that one task combines.
FAN_IN = 8
_TINY = 1e-14
_SPECTRUM = "place long, number long, sums array<long>, mean array<double>, values array<double>, vectors array<double>"


def _rises(gaps: np.ndarray, square: np.ndarray) -> np.ndarray:
    """How far each eigenvalue rises: the roots of 1 + sum(``square`` / (gap - rise)),
    one below each next eigenvalue, found by halving."""
    low, high = np.zeros(len(square)), np.append(np.diagonal(gaps, -1), square.sum())
    for _ in range(HALVINGS):
        middle = (low + high) / 2
        above = (square[:, None] / (gaps - middle)).sum(axis=0) < -1
        low, high = np.where(above, middle, low), np.where(above, high, middle)
    return (low + high) / 2


def add_term(values: np.ndarray, vectors: np.ndarray, term: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues (rising) and eigenvectors (columns) after ``term`` times itself is
    added to the symmetric matrix that has ``values`` and ``vectors``."""
    z, vectors = term @ vectors, vectors.copy()
    scale = max(values[-1], z @ z)
    if scale == 0:
        return values, vectors
    live = np.flatnonzero(np.abs(z) > _TINY * np.sqrt(scale))
    for k in np.flatnonzero(np.diff(values[live]) <= _TINY * scale):  # turn equal directions until one holds the whole term
        i, j = live[k], live[k + 1]
        length = np.hypot(z[i], z[j])
        c, s = z[j] / length, z[i] / length
        vectors[:, [i, j]] = vectors[:, [i, j]] @ np.array([[c, s], [-s, c]])
        z[i], z[j] = 0.0, length
    live = live[np.abs(z[live]) > _TINY * np.sqrt(scale)]
    if not len(live):
        return values, vectors
    old, square = values[live], z[live] ** 2
    gaps = old[:, None] - old[None, :]
    rise = _rises(gaps, square)
    moved = gaps.T + rise  # new value of column j less old value of row i
    np.fill_diagonal(gaps, -1.0)
    weight = np.sqrt(np.abs(np.prod(moved / -gaps, axis=1)))  # the term these roots belong to exactly
    turned = np.copysign(weight, z[live])[:, None] / -moved
    turned /= np.linalg.norm(turned, axis=0)
    values = values.copy()
    values[live], vectors[:, live] = old + rise, vectors[:, live] @ turned
    order = np.argsort(values)
    return values[order], vectors[:, order]


@dataclass
class Spectrum:
    """Number, exact sums, mean and scatter (as eigenpairs) of some vectors."""

    count: int
    sums: np.ndarray
    mean: np.ndarray
    values: np.ndarray
    vectors: np.ndarray

    @classmethod
    def empty(cls, size: int) -> Spectrum:
        return cls(0, np.zeros(size, np.int64), np.zeros(size), np.zeros(size), np.eye(size))

    @classmethod
    def from_row(cls, row) -> Spectrum:
        size = len(row.sums)
        return cls(row.number, *(np.array(part) for part in (row.sums, row.mean, row.values)), np.array(row.vectors).reshape(size, size))

    def row(self, place: int) -> dict:
        return {"place": place, "number": self.count, "sums": self.sums, "mean": self.mean, "values": self.values, "vectors": self.vectors.ravel()}

    def merge(self, other: Spectrum) -> None:
        """Adds the vectors of ``other``; a single vector is one with no scatter."""
        total = self.count + other.count
        apart = other.mean - self.mean
        terms = [np.sqrt(value) * vector for value, vector in zip(other.values, other.vectors.T) if value > 0]
        for term in [*terms, np.sqrt(self.count * other.count / total) * apart]:
            self.values, self.vectors = add_term(self.values, self.vectors, term)
        self.count, self.sums, self.mean = total, self.sums + other.sums, self.mean + apart * (other.count / total)


@dataclass
class Whitener:
    """Main axes of ``count`` distinct vectors: ``axes`` has a column for each of the
    ``variances``, which fall; ``total`` is the variance of all directions."""

    count: int
    sums: np.ndarray
    axes: np.ndarray
    variances: np.ndarray
    total: float

    def apply(self, vectors: np.ndarray) -> np.ndarray:
        return (vectors - self.sums / self.count) @ (self.axes / np.sqrt(self.variances))


def quantized(vectors: DataFrame, column: str = "embedding", steps: int = 256) -> DataFrame:
    """``vectors`` with the column ``x`` in place of ``column``: its entries in whole
    ``1 / steps``, rounded down. Rows whose vector is null, empty or has a null or
    non-finite entry are left out, and so are those not of the commonest length."""
    entries = F.transform(F.col(column), lambda entry: entry.cast("double"))
    usable = F.forall(entries, lambda entry: F.coalesce(F.abs(entry) < float("inf"), F.lit(False)))
    rows = vectors.where(usable & (F.size(entries) > 0)).withColumn("x", F.transform(entries, lambda entry: F.floor(entry * steps))).drop(column)
    length = rows.groupBy(F.size("x").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    return rows.where(F.size("x") == length["length"]) if length else rows


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().reshape(len(column), -1)


def _spectrum(points: DataFrame) -> Spectrum | None:
    """The spectrum of all ``x`` of ``points``, combined in a tree of tasks."""

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = None
        for batch in batches:
            for x in _matrix(batch["x"]) if batch.num_rows else ():
                found = found or Spectrum.empty(len(x))
                found.merge(Spectrum(1, x, x.astype(float), np.zeros(0), np.zeros((len(x), 0))))
        if found:
            row = found.row(0)
            yield pa.record_batch({name: pa.array([value]) for name, value in row.items()})

    def combined(rows: pd.DataFrame) -> pd.DataFrame:
        first, *others = (Spectrum.from_row(row) for row in rows.sort_values("part").itertuples())
        for other in others:
            first.merge(other)
        return pd.DataFrame([first.row(rows["place"].iloc[0])])

    level = settled(points.mapInArrow(summed, _SPECTRUM).withColumn("part", F.spark_partition_id().cast("long")))
    width = (level.agg(F.max("part")).first()[0] or 0) + 1
    while True:
        level = level.withColumn("place", F.floor(F.col("part") / FAN_IN)).groupBy("place").applyInPandas(combined, _SPECTRUM)
        if width <= FAN_IN:
            row = level.first()
            return Spectrum.from_row(row) if row else None
        level, width = level.withColumn("part", F.col("place")), -(-width // FAN_IN)


def fit(points: DataFrame, components: int = 4) -> Whitener | None:
    """The axes of greatest variance of the vectors ``x`` (whole numbers, of one
    length) of ``points``, at most ``components``; repeated vectors count each time.

    Axes without variance are left out. None if ``points`` is empty.
    """
    found = _spectrum(points)
    if found is None:
        return None
    basis, _ = np.linalg.qr(found.vectors)
    mean = found.sums / found.count

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(basis.shape)
        for batch in batches:
            if batch.num_rows:
                turned = (_matrix(batch["x"]) - mean) @ basis
                total += turned.T @ turned
        yield pa.record_batch([pa.array(np.arange(total.size)), pa.array(total.ravel())], ["cell", "product"])

    cells = points.select("x").mapInArrow(products, "cell long, product double").groupBy("cell").agg(F.sum("product").alias("product"))
    covariance = np.array([row["product"] for row in cells.orderBy("cell").collect()]).reshape(basis.shape) / found.count
    variances, turned = np.linalg.eigh((covariance + covariance.T) / 2)
    kept = [i for i in np.argsort(-variances)[:components] if variances[i] > _TINY * variances.sum()]
    return Whitener(found.count, found.sums, basis @ turned[:, kept], variances[kept], float(variances.sum()))


def whiten(points: DataFrame, model: Whitener) -> DataFrame:
    """``points`` with the column ``whitened``: each ``x`` on the axes of ``model``."""
    rows = points.select(F.struct("*").alias("row"), "x")

    def applied(x: pd.Series) -> pd.Series:
        return pd.Series(list(model.apply(np.stack(x)))) if len(x) else pd.Series([], dtype=object)

    return rows.select("row.*", F.pandas_udf(applied, "array<double>")("x").alias("whitened"))


def identity_error(points: DataFrame, model: Whitener) -> float:
    """How far the covariance of the whitened ``points`` is from the identity, at most."""
    size = len(model.variances)

    def entry(i: int, j: int) -> Column:
        return F.abs(F.covar_pop(F.col("whitened")[i], F.col("whitened")[j]) - float(i == j))

    pairs = [entry(i, j).alias(f"{i}_{j}") for i in range(size) for j in range(i + 1)]
    return max(whiten(points.select("x"), model).agg(*pairs).first()) if pairs else 0.0
