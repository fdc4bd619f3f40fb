"""Vectors with integer components: made in SQL, and handled as numpy matrices within tasks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

#: Scaled components are held within this size, far beyond any embedding's.
LARGEST = 1 << 50
_WHOLE = "forall({0}, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('inf'))"


def fixed_point(vectors: DataFrame, scale: int, offset: int = 0, column: str = "embedding") -> DataFrame:
    """Replace the vector column by `v`, floor(scale * x) + offset of each component as a long.

    Rows whose vector is null or holds a null or non-finite component are left out.
    Scaled components beyond 2**50 count as 2**50.
    """
    value = f"CAST(floor(greatest(least({scale} * CAST(x AS DOUBLE), {LARGEST}D), -{LARGEST}D)) AS BIGINT) + {offset}"
    whole = vectors.where(f"`{column}` IS NOT NULL AND " + _WHOLE.format(f"`{column}`"))
    others = [f"`{c}`" for c in vectors.columns if c not in (column, "v")]
    return whole.selectExpr(*others, f"transform(`{column}`, x -> {value}) AS v")


def matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """A column of equally long integer vectors as rows of a matrix."""
    rows = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return rows.flatten().to_numpy(zero_copy_only=False).reshape(len(rows), -1 if len(rows) else 0)


def gather(batches: Iterator[pa.RecordBatch], limit: int) -> Iterator[pa.Table]:
    """Put batches together until they hold `limit` rows or more."""
    held, size = [], 0
    for batch in batches:
        held.append(batch)
        size += len(batch)
        if size >= limit:
            yield pa.Table.from_batches(held)
            held, size = [], 0
    if size:
        yield pa.Table.from_batches(held)


def inner_products(rows: np.ndarray, query: np.ndarray) -> np.ndarray:
    """Exact inner product of each integer row with the query, held within 64 bits."""
    most = float(np.abs(rows).max(initial=0)) * float(np.abs(query).max(initial=0)) * max(1, len(query))
    if most < 1 << 62:
        return rows.astype(np.int64, copy=False) @ query.astype(np.int64)
    products = rows.astype(object) @ query.astype(object)
    return np.array([max(-(2**63) + 1, min(2**63 - 1, p)) for p in products], dtype=np.int64)
