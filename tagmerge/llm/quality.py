"""Quality classifier: regularised quadratic discriminant over document statistics.

Each class is a Gaussian over transformed statistics of a text. A class covariance is
shrunk towards the pooled one, and a little towards a sphere, so that it stays invertible
for classes with few texts or constant statistics. The score compares the two log-densities,
whose Mahalanobis distances use Cholesky factors that are computed once per model.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagmerge.llm.words import Words, add_columns, separators, sequence_hash

#: Labelled texts that a model is fitted on, at most.
TRAINING_ROWS = 20_000
#: Share of the pooled covariance in each class covariance, and of a sphere in both.
POOLED, SPHERE = 0.1, 0.01
STATISTICS = (
    "words", "word_length", "symbols", "upper_case", "marks", "digits",
    "distinct_words", "distinct_triples", "stutters", "distinct_lines",
)

_CLASSES = [separators(map(ord, c)) for c in ("#*$%&|<>{}[]^~=_\\/@+", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "!?", "0123456789")]
_NEW_LINE = separators([10])


def _distinct_share(hashes: np.ndarray, owner: np.ndarray, texts: int) -> np.ndarray:
    """Distinct values by values, of each text; three more of each steady short texts."""
    shift = np.uint64(max(1, texts.bit_length()))
    keys = np.unique(owner.astype(np.uint64) << (np.uint64(64) - shift) | hashes >> shift)
    distinct = np.bincount((keys >> (np.uint64(64) - shift)).astype(np.int64), minlength=texts)
    total = np.bincount(owner, minlength=texts)
    return (distinct + 3) / (total + 3)


def statistics(texts: pa.Array) -> np.ndarray:
    """A row of transformed statistics for each text; a null text counts as empty."""
    n = len(texts)
    words = Words(texts)
    hashes, owner, counts = words.hashes(), np.repeat(np.arange(n), words.counts), words.counts
    size = np.bincount(owner, words.end - words.begin, n)
    columns = [np.log1p(counts), np.log1p(size / np.maximum(counts, 1))]
    for table in _CLASSES:
        running = np.concatenate([[0], np.cumsum(table[words.data])])
        columns.append(np.log(0.003 + np.diff(running[words.offsets]) / np.maximum(size, 1)))
    columns.append(_distinct_share(hashes, owner, n))
    at = np.flatnonzero(owner[2:] == owner[:-2]) if len(owner) > 2 else np.zeros(0, np.int64)
    columns.append(_distinct_share(sequence_hash(hashes)(at, at + 3), owner[at], n))
    stutter = (hashes[1:] == hashes[:-1]) & (owner[1:] == owner[:-1])
    columns.append(np.log(0.003 + np.bincount(owner[1:][stutter], minlength=n) / np.maximum(counts, 1)))
    lines = Words(texts, _NEW_LINE)
    columns.append(_distinct_share(lines.hashes(), np.repeat(np.arange(n), lines.counts), n))
    return np.stack(columns, axis=1)


@dataclass
class QualityModel:
    """Means, inverse Cholesky factors and log-density offsets of both classes."""

    means: np.ndarray
    factors: np.ndarray
    offsets: np.ndarray

    def scores(self, texts: pa.Array) -> np.ndarray:
        x = statistics(texts)
        logs = [o - 0.5 * np.square((x - m) @ f.T).sum(axis=1) for m, f, o in zip(self.means, self.factors, self.offsets, strict=True)]
        return 1 / (1 + np.exp(np.clip(logs[0] - logs[1], -700, 700)))


def fit(x: np.ndarray, label: np.ndarray) -> QualityModel:
    """Fit both classes; a class without rows takes the mean and covariance of all rows."""
    size = x.shape[1]
    moments = []
    for k in (0, 1):
        own = x[label == k] if (label == k).any() else x
        mean = own.mean(axis=0) if len(own) else np.zeros(size)
        moments.append((mean, (own - mean).T @ (own - mean), len(own)))
    pooled = sum(m[1] for m in moments) / max(1, sum(m[2] for m in moments))
    factors, offsets = [], []
    for k, (_, scatter, n) in enumerate(moments):
        own = (1 - POOLED) * scatter / max(1, n) + POOLED * pooled
        own = (1 - SPHERE) * own + SPHERE * (np.trace(own) / size + 1e-6) * np.eye(size)
        factor = np.linalg.cholesky(own)
        factors.append(np.linalg.inv(factor))
        prior = ((label == k).sum() + 1) / (len(label) + 2)
        offsets.append(np.log(prior) - np.log(np.diag(factor)).sum())
    return QualityModel(np.stack([m[0] for m in moments]), np.stack(factors), np.array(offsets))


def train(docs: DataFrame, labels: DataFrame, training_rows: int = TRAINING_ROWS) -> QualityModel:
    """Fit on `docs` (doc_id, text) joined with `labels` (doc_id, label 0 or 1).

    Of more than `training_rows` labels, those with the smallest hashed ids are used.
    """
    chosen = labels.where("label IS NOT NULL AND doc_id IS NOT NULL").select("doc_id", F.col("label").cast("int").alias("label"))
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(training_rows)
    sample = docs.where("text IS NOT NULL").select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "label")
    rows = add_columns(sample, "x array<double>", lambda t: [pa.array(list(statistics(t)), pa.list_(pa.float64()))], keep_text=False).toPandas()
    x = np.stack(rows["x"].to_list()) if len(rows) else np.zeros((0, len(STATISTICS)))
    return fit(x, rows["label"].to_numpy(np.int64))


def score(docs: DataFrame, model: QualityModel, keep_text: bool = True) -> DataFrame:
    """Add `score` (0 to 1) and `predicted` (1 from 0.5 on) to every row, from its text."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def compute(texts: pa.Array) -> list:
        scores = shared.value.scores(texts)
        return [scores, (scores >= 0.5).astype(np.int32)]

    return add_columns(docs, "score double, predicted int", compute, keep_text=keep_text)
