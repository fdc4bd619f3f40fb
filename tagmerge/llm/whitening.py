"""Whitening of embeddings: uncorrelated components of unit variance, largest variance first.

Mean and covariance are summed up by Spark over the distinct vectors, each one once, so that
copies carry no weight. Only one matrix of the vectors' length reaches the driver, which finds
its eigenvectors by mixed-precision refinement.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagmerge.llm.symmetric_eigen import decompose
from tagmerge.llm.vectors import matrix
from tagmerge.llm.words import map_batches
from tagmerge.workspace import new_run_dir

COMPONENTS = 16
_SMALL = 1 << 26  # squares of such numbers can be added up in 64 bits


@dataclass(frozen=True)
class Whitening:
    """`n` distinct vectors with exact sums `sums`, and the components found from them.

    `axes` holds the eigenvectors as columns, `variances` their eigenvalues, `total` the sum of
    all eigenvalues. `identity_error` is the largest difference between the measured covariance
    of the whitened distinct vectors and the identity.
    """

    n: int
    sums: tuple[int, ...]
    axes: np.ndarray
    variances: np.ndarray
    total: float
    identity_error: float = 0.0

    def centred(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rows minus the rounded mean, as integers, and minus the mean itself."""
        base = np.array([s // self.n for s in self.sums], dtype=np.int64)
        rest = np.array([s % self.n / self.n for s in self.sums])
        return rows - base, (rows - base) - rest

    def whiten(self, rows: np.ndarray) -> np.ndarray:
        return self.centred(rows)[1] @ self.axes / np.sqrt(self.variances)

    def deviations(self, rows: np.ndarray) -> list[int]:
        """The squared length of n * row - sums, exactly."""
        whole, _ = self.centred(rows)
        rest = [s % self.n for s in self.sums]
        wide = np.abs(whole).max(initial=0) > _SMALL or self.n > 1 << 30
        whole = whole.astype(object if wide else np.int64)
        squares, mixed = (whole * whole).sum(axis=1), whole @ np.array(rest, dtype=whole.dtype)
        own = sum(r * r for r in rest)
        return [self.n**2 * int(s) - 2 * self.n * int(m) + own for s, m in zip(squares, mixed, strict=True)]


def _sum_up(vectors: DataFrame, size: int, add, rows: int, width: int, kind: str) -> list[list]:
    """Add up a small matrix over all vectors: per batch in numpy, per task and over tasks by Spark."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            part = add(matrix(batch.column("v")))
            yield pa.RecordBatch.from_pydict({"row": pa.array(range(rows), pa.int32()), "part": pa.array(list(part))})

    parts = map_batches(vectors.where(F.size("v") == size).select("v"), run, f"row INT, part ARRAY<{'DOUBLE' if kind == 'DOUBLE' else 'BIGINT'}>")
    sums = [F.sum(F.col("part")[i].cast(kind)).alias(f"c{i}") for i in range(width)]
    return [list(r)[1:] for r in parts.groupBy("row").agg(*sums).orderBy("row").collect()]


def fit(vectors: DataFrame, components: int = COMPONENTS) -> Whitening | None:
    """Learn the whitening from the distinct vectors in column `v`, arrays of longs.

    Vectors of another length than most are left out; of equally frequent lengths the greatest
    counts. Components whose variance is no more than rounding are not returned. None if there are no vectors.
    """
    spark, folder = vectors.sparkSession, new_run_dir(vectors.sparkSession, "distinct_vectors")
    vectors.where("size(v) > 0").select("v").distinct().write.parquet(folder)
    distinct = spark.read.parquet(folder)
    sizes = distinct.groupBy(F.size("v").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    if sizes is None:
        return None
    size, n = sizes
    sums = tuple(int(s) for s in _sum_up(distinct, size, lambda x: x.sum(axis=0)[None, :], 1, size, "DECIMAL(38,0)")[0])
    model = Whitening(n, sums, np.eye(size), np.ones(size), 1.0)

    def squares(of: Whitening, width: int) -> np.ndarray:
        def add(x: np.ndarray) -> np.ndarray:
            y = of.whiten(x)
            return y.T @ y

        return np.array(_sum_up(distinct, size, add, width, width, "DOUBLE")) / n

    covariance = squares(model, size)
    variances, axes = decompose(covariance)
    kept = np.flatnonzero(variances > size * np.finfo(float).eps * variances[0])[:components]
    found = Whitening(n, sums, axes[:, kept], variances[kept], float(np.trace(covariance)))
    error = float(np.abs(squares(found, len(kept)) - np.eye(len(kept))).max()) if len(kept) else 0.0
    return Whitening(n, sums, found.axes, found.variances, found.total, error)


def transform(vectors: DataFrame, model: Whitening | None) -> DataFrame:
    """Add `whitened`, an array with one value per component, and `deviation` to every row.

    `deviation` is the squared length of n * v - sums, exact, or null beyond 38 digits. Rows whose
    `v` has another length than the model's are left out, as are all rows without a model.
    Columns of these names are replaced; rows that repeat others are kept.
    """
    source = vectors.drop("whitened", "deviation")
    fields = [*source.schema.fields]
    shape = source.withColumns({"whitened": F.array().cast("array<double>"), "deviation": F.lit(None).cast("decimal(38,0)")}).schema
    if model is None:
        return vectors.sparkSession.createDataFrame([], shape)
    shared = vectors.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = matrix(batch.column("v")) if len(batch) else np.zeros((0, len(model.sums)), np.int64)
            exact = [Decimal(d) if d < 10**38 else None for d in shared.value.deviations(rows)]
            new = [pa.array(list(shared.value.whiten(rows)), pa.list_(pa.float64())), pa.array(exact, pa.decimal128(38, 0))]
            yield pa.RecordBatch.from_arrays([*(batch.column(f.name) for f in fields), *new], names=shape.names)

    return map_batches(source.where(F.size("v") == len(model.sums)), run, shape)
