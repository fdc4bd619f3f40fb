"""Hard negatives for contrastive training: rows of other labels that score close to a positive.

Each task keeps its share of the rows in an inverted multi-index. The vectors are cut into
halves, each half is assigned to the nearest of a few centroids, and the rows with the same two
centroids form a cell. By its centroids and their radii, no row of a cell can score above the sum
of two half bounds. A heap over the two sorted lists of half bounds visits the cells by falling
sum, and the search ends once the next sum proves that nothing better can follow. Results are
therefore exact, however well or badly the centroids fit.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tagmerge.llm.vectors import gather, inner_products, matrix
from tagmerge.llm.words import map_batches
from tagmerge.workspace import new_run_dir

#: Centroids of each half, and the rows they are fitted on, at most.
CENTROIDS, SAMPLE_ROWS = 16, 20_000
#: Rows that one index holds, and anchors searched in one pass over all rows.
INDEX_ROWS, ANCHORS_AT_ONCE = 1 << 16, 1 << 14
_ROWS_AT_ONCE = 4096
_LEAST, _MOST = -(2**63), 2**63 - 1


def fit_centroids(half: np.ndarray, k: int = CENTROIDS, rounds: int = 8) -> np.ndarray:
    """Lloyd's k-means over half vectors; fewer centroids if there are fewer distinct ones."""
    points = np.unique(half.astype(np.float64), axis=0) if half.shape[1] else np.zeros((1, 0))
    centres = points[np.linspace(0, len(points) - 1, min(k, len(points))).astype(int)]
    for _ in range(rounds):
        nearest = _nearest(half, centres)[0]
        counts = np.bincount(nearest, minlength=len(centres))
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, half)
        centres[counts > 0] = sums[counts > 0] / counts[counts > 0, None]
    return centres


def _nearest(half: np.ndarray, centres: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest centroid of each half vector and a distance that is never too small."""
    half = half.astype(np.float64)
    square = (half**2).sum(axis=1)[:, None] - 2 * half @ centres.T + (centres**2).sum(axis=1)
    nearest = square.argmin(axis=1)
    return nearest, np.linalg.norm(half - centres[nearest], axis=1) * (1 + 1e-9)


class MultiIndex:
    """Some rows, ordered by cell."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, centroids: tuple[np.ndarray, np.ndarray]):
        middle = vectors.shape[1] // 2
        self.halves, cell = [], np.zeros(len(ids), dtype=np.int64)
        for half, centres in zip((vectors[:, :middle], vectors[:, middle:]), centroids, strict=True):
            nearest, distance = _nearest(half, centres)
            radius = np.zeros(len(centres))
            np.maximum.at(radius, nearest, distance)
            self.halves.append((centres, radius))
            cell = cell * len(centres) + nearest
        order = np.argsort(cell, kind="stable")
        self.ids, self.labels, self.vectors = ids[order], labels[order], vectors[order]
        counts = np.bincount(cell, minlength=len(centroids[0]) * len(centroids[1]))
        self.begin = np.concatenate([[0], np.cumsum(counts)])

    def cells(self, query: np.ndarray) -> Iterator[tuple[float, int, int]]:
        """Every cell with rows as (highest possible score, begin, end), by falling score."""
        bounds, middle = [], len(query) // 2
        for half, (centres, radius) in zip((query[:middle], query[middle:]), self.halves, strict=True):
            bounds.append(centres @ half + np.linalg.norm(half) * radius)
        first, second = (np.argsort(-b) for b in bounds)
        tops = [bounds[0][first].tolist(), bounds[1][second].tolist()]
        width = len(second)
        heap = [(-(tops[0][0] + tops[1][0]), 0, 0)]
        while heap:
            bound, i, j = heapq.heappop(heap)
            cell = int(first[i]) * width + int(second[j])
            if self.begin[cell] < self.begin[cell + 1]:
                yield -bound, int(self.begin[cell]), int(self.begin[cell + 1])
            # Each pair is entered once: along the row from its left neighbour, down the first column.
            if j + 1 < width:
                heapq.heappush(heap, (-(tops[0][i] + tops[1][j + 1]), i, j + 1))
            if j == 0 and i + 1 < len(first):
                heapq.heappush(heap, (-(tops[0][i + 1] + tops[1][0]), i + 1, 0))


@dataclass
class Wanted:
    """Score windows of one anchor and the best rows found in each so far, `k` per window."""

    anchor: int
    label: int
    query: np.ndarray
    same_label: bool
    low: np.ndarray
    high: np.ndarray
    scores: list[np.ndarray]
    ids: list[np.ndarray]

    def open_from(self, k: int) -> int:
        """The lowest score that could still change a result."""
        least = [max(int(low), int(s[-1])) if len(s) == k else int(low) for low, s in zip(self.low, self.scores, strict=True)]
        return min(least)

    def search(self, index: MultiIndex, k: int) -> int:
        """Look for better rows in an index; returns how many rows were scored."""
        parts, size, scored = [], 0, 0
        for bound, begin, end in index.cells(self.query):
            # The bound is a float; a margin keeps its rounding from hiding a row.
            if bound + abs(bound) * 1e-9 + 1 < self.open_from(k):
                break
            parts.append(np.arange(begin, end))
            size += end - begin
            if size >= _ROWS_AT_ONCE:
                self._take(index, np.concatenate(parts), k)
                parts, size, scored = [], 0, scored + size
        if parts:
            self._take(index, np.concatenate(parts), k)
        return scored + size

    def _take(self, index: MultiIndex, rows: np.ndarray, k: int) -> None:
        scores = inner_products(index.vectors[rows], self.query)
        fits = ((index.labels[rows] == self.label) == self.same_label) & (index.ids[rows] != self.anchor) & (scores >= self.open_from(k))
        scores, ids = scores[fits], index.ids[rows[fits]]
        for w, (low, high) in enumerate(zip(self.low, self.high, strict=True)):
            inside = (scores >= low) & (scores <= high)
            if inside.any():
                all_scores, all_ids = np.append(self.scores[w], scores[inside]), np.append(self.ids[w], ids[inside])
                best = np.lexsort((all_ids, -all_scores))[:k]
                self.scores[w], self.ids[w] = all_scores[best], all_ids[best]


def _search(rows: DataFrame, anchors: pa.Table, centroids, same_label: bool, k: int) -> DataFrame:
    """The best k rows within each task for each anchor and window: anchor_id, low, high, score, vec_id.

    `anchors` holds a row for each window: vec_id, label, v, low, high.
    """
    shared = rows.sparkSession.sparkContext.broadcast((anchors, centroids))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        asked, centres = shared.value
        wanted, none = {}, np.zeros(0, np.int64)
        queries = matrix(asked["v"])
        for n, (anchor, label, low, high) in enumerate(zip(*(asked[c].to_pylist() for c in ("vec_id", "label", "low", "high")), strict=True)):
            own = wanted.setdefault(anchor, (label, queries[n], [], []))
            own[2].append(low)
            own[3].append(high)
        wanted = [
            Wanted(a, label, q, same_label, np.array(low), np.array(high), [none] * len(low), [none] * len(low))
            for a, (label, q, low, high) in wanted.items()
        ]
        for part in gather(batches, INDEX_ROWS):
            index = MultiIndex(part["vec_id"].to_numpy(), part["label"].to_numpy(), matrix(part["v"]), centres)
            for one in wanted:
                one.search(index, k)
        for one in wanted:
            counts = [len(s) for s in one.scores]
            columns = [np.full(sum(counts), one.anchor), np.repeat(one.low, counts), np.repeat(one.high, counts)]
            columns += [np.concatenate(one.scores), np.concatenate(one.ids)]
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=names)

    names = ["anchor_id", "low", "high", "score", "vec_id"]
    return map_batches(rows.select("vec_id", "label", "v"), run, ", ".join(f"{n} LONG" for n in names))


def _best(found: list[DataFrame], by: list[str], k: int) -> DataFrame:
    order = Window.partitionBy(*by).orderBy(F.desc("score"), "vec_id")
    every = reduce(DataFrame.union, found)
    return every.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def mine(
    vectors: DataFrame, anchors: str, positives: int = 5, negatives: int = 10, between: tuple[int, int] = (30, 90)
) -> DataFrame:
    """Hard negatives for each anchor and positive: anchor_id, positive_id, rank, negative_id and both scores.

    `vectors` holds vec_id, label and integer components `v`; `anchors` is a condition that picks
    the rows to mine for. Scores are inner products. An anchor's positives are its best rows
    with the same label; the negatives of a positive are the best rows with another label whose
    score lies between two percentages of the positive's. Ties go to the smaller vec_id.

    Rows with a null vec_id, label or vector take no part. Rows that share a vec_id count as one,
    the greatest by label and vector. Vectors are compared with others of their length only.
    All rows are searched for all anchors, in blocks of anchors small enough to be broadcast.
    """
    spark, folder = vectors.sparkSession, new_run_dir(vectors.sparkSession, "hard_negatives")
    known = vectors.where("vec_id IS NOT NULL AND label IS NOT NULL AND size(v) > 0")
    chosen = F.max(F.struct(F.col("label").cast("long").alias("label"), "v")).alias("one")
    single = known.groupBy(F.col("vec_id").cast("long").alias("vec_id")).agg(chosen).select("vec_id", "one.*")
    single.withColumn("size", F.size("v")).write.parquet(f"{folder}/rows")
    rows = spark.read.parquet(f"{folder}/rows")
    asked = rows.where(anchors)
    out = []
    for size, count in sorted(asked.groupBy("size").count().collect()):
        same_size = rows.where(F.col("size") == size)
        sample = matrix(same_size.orderBy(F.xxhash64("vec_id")).limit(SAMPLE_ROWS).select("v").toArrow()["v"])
        centroids = fit_centroids(sample[:, : size // 2]), fit_centroids(sample[:, size // 2 :])
        blocks = -(-count // ANCHORS_AT_ONCE)
        dealt = asked.where(F.col("size") == size).withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)))
        every = [dealt.where(F.col("block") == b).select("vec_id", "label", "v") for b in range(blocks)]

        whole = [b.withColumns({"low": F.lit(_LEAST), "high": F.lit(_MOST)}).toArrow() for b in every]
        pairs = _best([_search(same_size, a, centroids, True, positives) for a in whole], ["anchor_id"], positives)
        pairs = pairs.selectExpr("anchor_id", "vec_id AS positive_id", "score AS positive_score")
        # Exact whole-number ends of the window, in decimals so that no product overflows.
        share = "CAST({0}(CAST(positive_score AS DECIMAL(38,0)) * {1} / 100) AS BIGINT) AS {2}"
        pairs.selectExpr("*", share.format("ceil", between[0], "low"), share.format("floor", between[1], "high")).write.parquet(f"{folder}/pairs-{size}")
        pairs = spark.read.parquet(f"{folder}/pairs-{size}")

        windows = pairs.where("low <= high").select(F.col("anchor_id").alias("vec_id"), "low", "high").distinct()
        ranges = [b.join(windows, "vec_id").toArrow() for b in every]
        near = _best([_search(same_size, a, centroids, False, negatives) for a in ranges], ["anchor_id", "low", "high"], negatives)
        out.append(pairs.join(near, ["anchor_id", "low", "high"]))
    columns = ["anchor_id", "positive_id", "rank", "vec_id AS negative_id", "positive_score", "score AS negative_score"]
    if not out:
        return spark.createDataFrame([], "anchor_id LONG, positive_id LONG, rank INT, negative_id LONG, positive_score LONG, negative_score LONG")
    return reduce(DataFrame.union, out).selectExpr(*columns)
