"""Exact top-k search by inner product, score at a time over impact-ordered postings.

Each task keeps its share of the vectors as posting lists. A list holds the vectors whose
component in one dimension has a certain impact, a power of two of its size. Lists are read
from the highest impact down, each adding to the scores of its own vectors only. What the
unread lists can still add is bounded by the length of the remaining components. Once that bound
proves that only few vectors can be among the best k, reading stops and just those are scored
exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tagmerge.llm.vectors import fixed_point, gather, matrix
from tagmerge.llm.words import map_batches
from tagmerge.workspace import new_run_dir

#: Vectors that one index holds, and queries searched in one pass over all vectors.
BLOCK_ROWS, BLOCK_QUERIES = 1 << 14, 1 << 14
#: Queries whose scores a task holds at once.
_QUERIES_AT_ONCE = 256
#: Share of all components from which on the lists of one impact are kept as a matrix.
_FULL = 0.03


def quantised(vectors: DataFrame, scale: int = 64) -> DataFrame:
    """vec_id and floor(scale * x) of each component, for vectors that are whole and finite."""
    return fixed_point(vectors.where("vec_id IS NOT NULL").selectExpr("CAST(vec_id AS LONG) AS vec_id", "embedding"), scale)


class ImpactIndex:
    """Postings of some vectors, by descending impact; `read` counts the postings used so far."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        order = np.argsort(ids, kind="stable")  # ties then go to the smaller id by position
        self.ids, self.vectors, self.read = ids[order], vectors[order].astype(np.int64), 0
        dimension, row = np.nonzero(self.vectors.T)
        value = self.vectors[row, dimension].astype(np.float64)
        impact = np.frexp(np.abs(value))[1]
        squares = np.zeros(len(self.ids)) + (self.vectors.astype(np.float64) ** 2).sum(axis=1)
        self.length, self.levels = np.sqrt(squares), []
        for level in np.unique(impact)[::-1]:
            own = np.flatnonzero(impact == level)
            if len(own) > _FULL * self.vectors.size:
                # Long lists are read together, as one matrix product.
                lists = np.zeros(self.vectors.shape)
                lists[row[own], dimension[own]] = value[own]
            else:
                parts = np.split(own, np.flatnonzero(np.diff(dimension[own])) + 1)
                lists = [(int(dimension[at[0]]), row[at], value[at]) for at in parts]
            squares = squares - np.bincount(row[own], value[own] ** 2, len(self.ids))
            # Rounding in the subtraction must not make the rest look shorter than it is.
            rest = np.sqrt(np.maximum(squares, 0) + self.length**2 * 1e-13)
            self.levels.append((lists, len(own), rest))
        if self.levels:
            self.levels[-1] = (*self.levels[-1][:2], self.length * 1e-6)

    def search(self, query_ids: np.ndarray, queries: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Query index, vector id and score of the best k vectors for each query."""
        scores = np.zeros((len(self.ids), len(queries)))
        asked = np.ascontiguousarray(queries.T, dtype=np.float64)
        length = np.sqrt((asked**2).sum(axis=0))
        own, wanted = self.ids[:, None] == query_ids[None, :], min(k, len(self.ids))
        possible = ~own
        for lists, size, rest in self.levels:
            self.read += size
            if isinstance(lists, np.ndarray):
                scores += lists @ asked
            else:
                for dimension, row, value in lists:
                    scores[row] += value[:, None] * asked[dimension]
            if np.median(rest) > np.median(self.length) / 2:
                continue  # too much is unread for a proof to be worth trying
            slack = np.outer(rest, length) + 1e-6
            least = np.where(own, -np.inf, scores - slack)
            # The k-th best of the best of each group is no higher than the k-th best of all.
            groups = max(512, wanted)
            if len(least) > 2 * groups:
                least = least[: len(least) // groups * groups].reshape(-1, groups, len(queries)).max(axis=0)
            proven = np.partition(least, -wanted, axis=0)[-wanted]
            possible = (scores + slack >= proven) & ~own
            if possible.sum() <= max(0.05 * possible.size, 2 * wanted * len(queries)):
                break
        query, vector = np.nonzero(possible.T)
        exact = _products(queries[query], self.vectors[vector])
        order = np.lexsort((vector, -exact, query))
        query, vector, exact = query[order], vector[order], exact[order]
        best = np.arange(len(query)) - np.searchsorted(query, query) < k
        return query[best], self.ids[vector[best]], exact[best]


def _products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of rows side by side, held within 64 bits."""
    most = np.abs(a).max(axis=1, initial=0).astype(float) * np.abs(b).max(axis=1, initial=0) * a.shape[1]
    out, wide = np.einsum("ij,ij->i", a.astype(np.int64), b), np.flatnonzero(most >= 1 << 62)
    for i in wide:
        out[i] = max(-(2**63) + 1, min(2**63 - 1, sum(int(x) * int(y) for x, y in zip(a[i], b[i], strict=True))))
    return out


def _search(vectors: DataFrame, asked: pa.Table, k: int) -> DataFrame:
    """The best k vectors within each task for some queries."""
    shared = vectors.sparkSession.sparkContext.broadcast(asked)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, values = shared.value["vec_id"].to_numpy(), matrix(shared.value["v"])
        best = [np.zeros(0, np.int64)] * 3  # query, vector and score, by query and falling score
        for part in gather(batches, BLOCK_ROWS):
            index, found = ImpactIndex(part["vec_id"].to_numpy(), matrix(part["v"])), [best]
            for low in range(0, len(ids), _QUERIES_AT_ONCE):
                query, vector, score = index.search(ids[low : low + _QUERIES_AT_ONCE], values[low : low + _QUERIES_AT_ONCE], k)
                found.append([query + low, vector, score])
            query, vector, score = (np.concatenate(c) for c in zip(*found, strict=True))
            order = np.lexsort((vector, -score, query))
            query = query[order]
            order = order[np.arange(len(query)) - np.searchsorted(query, query) < k]
            best = [c[order] for c in (np.concatenate([f[0] for f in found]), vector, score)]
        yield pa.RecordBatch.from_arrays([pa.array(ids[best[0]]), pa.array(best[1]), pa.array(best[2])], names=["query_id", "vec_id", "score"])

    return map_batches(vectors.select("vec_id", "v"), run, "query_id long, vec_id long, score long")


def search(vectors: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """The k vectors with the greatest inner product for each query: rank, vec_id and score.

    Both inputs hold vec_id and integer components `v`. Ties go to the smaller vec_id and no
    vector is found by its own id. Vectors meet only queries with as many components. Rows that
    share a vec_id count as one, the greatest vector. Scores beyond 64 bits are held there.

    The vectors stay where they are; the queries come to them in blocks of bounded size.
    """
    spark, folder = vectors.sparkSession, new_run_dir(vectors.sparkSession, "vector_search")
    for name, rows in (("vectors", vectors), ("queries", queries)):
        single = rows.groupBy("vec_id").agg(F.max("v").alias("v"))
        single.withColumn("size", F.size("v")).where("size > 0").write.parquet(f"{folder}/{name}")
    known, asked = (spark.read.parquet(f"{folder}/{name}") for name in ("vectors", "queries"))
    found = []
    for size, count in sorted(asked.groupBy("size").count().collect()):
        blocks = -(-count // BLOCK_QUERIES)
        dealt = asked.where(F.col("size") == size).withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)))
        for b in range(blocks):
            block = dealt.where(F.col("block") == b).select("vec_id", "v").toArrow()
            found.append(_search(known.where(F.col("size") == size), block, k))
    if not found:
        return spark.createDataFrame([], "query_id LONG, rank INT, vec_id LONG, score LONG")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = reduce(DataFrame.union, found).withColumn("rank", F.row_number().over(order))
    return ranked.where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
