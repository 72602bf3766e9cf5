"""Whitening of embeddings: uncorrelated components of variance 1.

The vectors are read for the sums of each dimension, then for the covariance
around the exact means, of which every task returns one small matrix. The leading
eigenvectors of that matrix are found on the driver and travel with the tasks that
project the vectors. Its size depends on the number of dimensions alone.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from repopulse.llm.eigen import leading_eigenpairs

ROWS = 4096  # vectors multiplied at once
NOISE = 1e-12  # share of the greatest eigenvalue below which a component is rounding error


def usable(vector: str) -> Column:
    """Whether a vector is there and all its entries are finite numbers."""
    return F.coalesce(
        F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))), F.lit(False)
    )


@dataclass(frozen=True)
class Whitening:
    """What is known of the vectors: their number, sums by dimension, and leading components."""

    count: int
    sums: list
    eigenvalues: np.ndarray
    axes: np.ndarray  # one unit vector a row
    trace: float

    def centred(self, vectors: np.ndarray) -> np.ndarray:
        """The vectors minus their mean; of whole numbers, with one rounding at the end."""
        return (vectors * self.count - np.array(self.sums)) / self.count


def _matrices(batches: Iterator[pa.RecordBatch], dimensions: int) -> Iterator[np.ndarray]:
    """The vectors of the right length, in blocks."""
    for batch in batches:
        for start in range(0, batch.num_rows, ROWS):
            vectors = batch.column("vector").slice(start, ROWS)
            yield vectors.flatten().to_numpy(zero_copy_only=False).reshape(-1, dimensions)


def _totals(vectors: DataFrame) -> tuple[int, list]:
    """Number and sums of the vectors of the most frequent length (of equally frequent ones, the greatest)."""
    entries = vectors.select(F.size("vector").alias("length"), F.posexplode("vector").alias("position", "x"))
    sums = entries.groupBy("length", "position").agg(F.count("x").alias("n"), F.sum("x").alias("total"))
    most = sums.groupBy("length").agg(F.max("n").alias("n")).orderBy(F.desc("n"), F.desc("length")).first()
    if most is None:
        return 0, []
    rows = sums.where(F.col("length") == most["length"]).orderBy("position").collect()
    return most["n"], [row["total"] for row in rows]


def covariance(vectors: DataFrame) -> tuple[int, list, np.ndarray]:
    """Number, sums and covariance (divisor: the number) of the column ``vector``."""
    count, sums = _totals(vectors)
    dimensions = len(sums)
    if not dimensions:
        return count, sums, np.zeros((0, 0))
    around = Whitening(count, sums, np.zeros(0), np.zeros(0), 0.0)

    def scatter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((dimensions, dimensions))
        for block in _matrices(batches, dimensions):
            centred = around.centred(block)
            total += centred.T @ centred
        if total.any():
            yield pa.RecordBatch.from_arrays(
                [pa.array(range(dimensions), pa.int32()), pa.array(list(total))], ["line", "entries"]
            )

    parts = vectors.where(F.size("vector") == dimensions).select("vector").mapInArrow(
        scatter, "line int, entries array<double>"
    )
    cells = parts.select("line", F.posexplode("entries").alias("position", "x"))
    matrix = np.zeros((dimensions, dimensions))
    for row in cells.groupBy("line", "position").agg(F.sum("x").alias("x")).collect():
        matrix[row["line"], row["position"]] = row["x"] / count
    return count, sums, (matrix + matrix.T) / 2


def fit(vectors: DataFrame, components: int = 32) -> Whitening:
    """Learn the whitening of all vectors.

    ``vectors`` needs ``vector``, an array of whole numbers or doubles without null
    or non-finite entries. Whole numbers are summed exactly. Vectors whose length is
    not the most frequent one take no part. Components without variance are left out,
    so there may be fewer than asked for, and none for an empty table.
    """
    count, sums, matrix = covariance(vectors)
    values, axes = leading_eigenpairs(matrix, components)
    kept = values > NOISE * values.max(initial=0)
    return Whitening(count, sums, values[kept], axes[kept], float(np.trace(matrix)))


def project(vectors: DataFrame, model: Whitening, id_column: str) -> DataFrame:
    """``id_column``, ``vector`` and ``whitened``, its components in falling order of variance.

    Repeated and null ids are kept. Vectors of another length than the model's give no row.
    """
    dimensions, width = len(model.sums), len(model.axes)
    shared = vectors.sparkSession.sparkContext.broadcast(model)

    def whiten(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scaled = (shared.value.axes / np.sqrt(shared.value.eigenvalues)[:, None]).T
        for batch in batches:
            blocks = [shared.value.centred(block) @ scaled for block in _matrices([batch], dimensions)]
            flat = np.concatenate([np.zeros((0, width)), *blocks]).ravel()
            bounds = np.arange(batch.num_rows + 1, dtype=np.int32) * width
            whitened = pa.ListArray.from_arrays(pa.array(bounds), pa.array(flat))
            yield pa.RecordBatch.from_arrays([*batch.columns, whitened], [*batch.schema.names, "whitened"])

    kept = vectors.where(F.size("vector") == dimensions).select(id_column, "vector")
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema.fields)
    return kept.mapInArrow(whiten, f"{fields}, whitened array<double>")


def identity_error(projected: DataFrame) -> float:
    """The greatest absolute difference between the covariance of ``whitened`` and the identity."""
    _, _, matrix = covariance(projected.select(F.col("whitened").alias("vector")))
    return float(np.abs(matrix - np.eye(len(matrix))).max(initial=0))
