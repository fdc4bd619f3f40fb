"""Toxicity classifier that scores a text alike whichever group it mentions.

A logistic model over words and word beginnings is fitted on labelled texts. Every labelled
text that names a group is also written anew twice, with its identity terms swapped for other
groups and for neutral words, and the fit penalises the change of score between the versions.
Groups that happen to be named in many toxic texts therefore earn no weight of their own, and
neutral mentions stay below the threshold.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagmerge.llm.hashes import SortedHashes
from tagmerge.llm.words import Words, add_columns, map_batches, separators, slices

#: Labelled texts that a model is fitted on, at most.
TRAINING_ROWS = 20_000
FEATURES = 1024
PREFIXES = (4, 5, 6)
#: Words for groups of people, swapped for each other in the labelled texts.
IDENTITY_TERMS = (
    "women men girls boys muslims christians jews hindus buddhists atheists black white asian "
    "african european american mexican chinese indian arab gay lesbian straight transgender "
    "disabled deaf blind immigrants refugees old young woman man girl boy muslim christian jew "
    "hindu buddhist atheist africans europeans americans mexicans indians arabs asians gays lesbians "
    "immigrant refugee frau mann frauen männer jude juden muslim muslime christ christen ausländer "
    "femme homme femmes hommes juif juifs musulman musulmans chrétien chrétiens étranger étrangers "
    "mujer hombre mujeres hombres judío judíos musulmán musulmanes cristiano cristianos inmigrante inmigrantes"
).split()
#: Words for people that name no group.
NEUTRAL_WORDS = "people person neighbours visitor leute person gens visiteur gente visitante".split()
#: How much a change of score counts against the fit to the labels, per unit of `swap_penalty`.
_SWAP_WEIGHT = 20.0

#: Words are runs of ASCII letters and non-ASCII characters; all else separates them.
_SEPARATORS = separators(c for c in range(128) if not chr(c).isalpha())


def _features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words and word beginnings of each text, and the text of each."""
    words = Words(texts, _SEPARATORS, fold_case=True)
    hashed, owner = words.byte_hash(), np.repeat(np.arange(len(texts)), words.counts)
    found, owners = [hashed(words.begin, words.end)], [owner]
    for size in PREFIXES:
        long = words.end - words.begin > size
        begin = words.begin[long]
        found.append(hashed(begin, begin + size) + np.uint64(size))
        owners.append(owner[long])
    return (np.concatenate(found) >> np.uint64(32)).astype(np.uint32), np.concatenate(owners)


def _distinct(features: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    pairs = np.unique(owner.astype(np.uint64) << np.uint64(32) | features.astype(np.uint64))
    return (pairs & np.uint64(0xFFFFFFFF)).astype(np.uint32), (pairs >> np.uint64(32)).astype(np.int64)


@dataclass
class ToxicityModel:
    features: SortedHashes
    weights: np.ndarray
    bias: float

    def present(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Index of each known feature of each text, once, and the text it is in."""
        features, owner = _features(texts)
        at, found = self.features.find(features)
        return _distinct(at[found], owner[found])

    def scores(self, texts: pa.Array) -> np.ndarray:
        at, owner = self.present(texts)
        return 1 / (1 + np.exp(-self.bias - np.bincount(owner, self.weights[at], len(texts))))


def _select(sample: DataFrame, totals: np.ndarray, n_features: int) -> np.ndarray:
    """The features whose share differs most between toxic and other texts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = []
            for piece in slices(batch):
                features, owner = _distinct(*_features(piece.column("text")))
                toxic = piece.column("label").to_numpy(zero_copy_only=False)[owner]
                parts.append((features, toxic))
            keys, where = np.unique(np.concatenate([f for f, _ in parts]), return_inverse=True)
            toxic = np.bincount(where, np.concatenate([t for _, t in parts]), len(keys)).astype(np.int64)
            columns = [keys.astype(np.int64), np.bincount(where, minlength=len(keys)) - toxic, toxic]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["feature", "clean", "toxic"])

    counts = map_batches(sample, run, "feature long, clean long, toxic long").groupBy("feature")
    counts = counts.agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")).where("clean + toxic >= 3")
    clean, toxic = (max(1.0, float(n)) for n in totals)
    share = (F.col("clean") + F.col("toxic")) / (clean + toxic)
    gap = F.abs(F.col("toxic") / toxic - F.col("clean") / clean) / F.sqrt(share * (1.0001 - share))
    return counts.orderBy(gap.desc(), "feature").limit(n_features).toPandas()["feature"].to_numpy(np.uint32)


def train(
    docs: DataFrame,
    labels: DataFrame,
    identity_terms: Sequence[str] = IDENTITY_TERMS,
    swap_penalty: float = 1.0,
    training_rows: int = TRAINING_ROWS,
    n_features: int = FEATURES,
    neutral_words: Sequence[str] = NEUTRAL_WORDS,
) -> ToxicityModel:
    """Fit on `docs` (doc_id, text) joined with `labels` (doc_id, label 0 or 1).

    Of more than `training_rows` labels, those with the smallest hashed ids are used.
    Null texts and labels are left out; without any label every score is 0.5. The model has the
    `n_features` words and word beginnings that tell labels apart best, and the identity terms.
    """
    chosen = labels.where("label IS NOT NULL AND doc_id IS NOT NULL").select("doc_id", F.col("label").cast("int").alias("label"))
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(training_rows)
    sample = docs.where("text IS NOT NULL").select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "label").persist()
    totals = {r["label"]: r["count"] for r in sample.groupBy("label").count().collect()}
    terms = pa.array([t.lower() for t in identity_terms], pa.string())
    own = _features(terms)[0] if len(terms) else np.zeros(0, np.uint32)
    features = np.union1d(_select(sample, np.array([totals.get(0, 0), totals.get(1, 0)]), n_features), own).astype(np.uint32)
    model = ToxicityModel(SortedHashes(features), np.zeros(len(features)), 0.0)
    shared = sample.sparkSession.sparkContext.broadcast(model)

    swap = _Swaps([t.lower() for t in identity_terms], [w.lower() for w in neutral_words])

    def compute(texts: pa.Array) -> list:
        own = _lists(*shared.value.present(texts), len(texts))
        plain = texts.to_pylist()
        changes = []
        for terms in (swap.others, swap.neutral):
            new = [swap(t, terms) for t in plain]
            other = _lists(*shared.value.present(pa.array(new, pa.string())), len(texts))
            changes.append([np.concatenate([np.setdiff1d(b, a) + 1, -1 - np.setdiff1d(a, b)]) for a, b in zip(own, other, strict=True)])
        return [pa.array(column, pa.list_(pa.int32())) for column in (own, *changes)]

    rows = add_columns(sample, "present array<int>, regrouped array<int>, neutral array<int>", compute, keep_text=False).toPandas()
    sample.unpersist()
    if len(rows):
        _fit(model, rows, swap_penalty * _SWAP_WEIGHT)
    return model


class _Swaps:
    """Swaps the identity terms of a text, each for the same one wherever it stands."""

    def __init__(self, terms: Sequence[str], neutral: Sequence[str]):
        self.pattern = re.compile(r"(?<![^\W\d_])(" + "|".join(map(re.escape, sorted(terms, key=len, reverse=True))) + r")(?![^\W\d_])", re.IGNORECASE)
        # Stepping half-way through the list pairs terms of different kinds.
        self.others = {t: terms[(n + len(terms) // 2) % len(terms)] for n, t in enumerate(terms)}
        self.neutral = {t: neutral[n % len(neutral)] if neutral else "" for n, t in enumerate(terms)}

    def __call__(self, text: str, terms: dict[str, str]) -> str:
        return self.pattern.sub(lambda m: terms.get(m[0].lower(), m[0]), text) if terms else text


def _lists(at: np.ndarray, owner: np.ndarray, n: int) -> list[np.ndarray]:
    return np.split(at.astype(np.int32), np.searchsorted(owner, np.arange(1, n)))


def _fit(model: ToxicityModel, rows, penalty: float, steps: int = 400, ridge: float = 1e-5) -> None:
    """Accelerated gradient descent on log loss + ridge + mean squared change of score under swaps.

    `present` lists the features of each text. `regrouped` and `neutral` list those that a
    swapped version of it gains, numbered from 1, and those that it loses, as negative numbers.
    """
    sizes = np.array([len(p) for p in rows["present"]])
    at = np.concatenate(rows["present"].to_list()).astype(np.int64)
    owner, label, n = np.repeat(np.arange(len(rows)), sizes), rows["label"].to_numpy(float), len(rows)
    width = len(model.weights)
    swapped = [c for column in ("regrouped", "neutral") for c in rows[column] if len(c)]
    changes = np.concatenate(swapped).astype(np.int64) if swapped else np.zeros(0, np.int64)
    changed, sign = np.abs(changes) - 1, np.sign(changes).astype(float)
    lengths = np.array([len(c) for c in swapped], dtype=np.int64)
    pair = np.repeat(np.arange(len(swapped)), lengths)
    pull = 2 * penalty / max(1, len(swapped))
    # Each step is as long as the curvature of its own weight allows.
    curvature = (np.bincount(at, sizes[owner].astype(float), width) / n + 4 * ridge + 1e-3) / 4
    rate = 1 / (curvature + pull * np.bincount(changed, lengths[pair].astype(float), width))
    bias_rate = 4 / (1 + sizes.mean())
    weights, ahead, bias, bias_ahead = np.zeros(width), np.zeros(width), 0.0, 0.0
    for step in range(steps):
        error = 1 / (1 + np.exp(-bias_ahead - np.bincount(owner, ahead[at], n))) - label
        slope = np.bincount(at, error[owner], width) / n + ridge * ahead
        if len(swapped):
            change = np.bincount(pair, sign * ahead[changed], len(swapped))
            slope += pull * np.bincount(changed, sign * change[pair], width)
        momentum = step / (step + 3)
        moved, bias_moved = ahead - rate * slope, bias_ahead - bias_rate * error.mean()
        ahead, bias_ahead = moved + momentum * (moved - weights), bias_moved + momentum * (bias_moved - bias)
        weights, bias = moved, bias_moved
    model.weights, model.bias = weights, float(bias)


def score(docs: DataFrame, model: ToxicityModel, keep_text: bool = True) -> DataFrame:
    """Add `score` (0 to 1) and `predicted` (1 from 0.5 on) to every row, from its text.

    A null text is scored as an empty one.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def compute(texts: pa.Array) -> list:
        scores = shared.value.scores(texts)
        return [scores, (scores >= 0.5).astype(np.int32)]

    return add_columns(docs, "score double, predicted int", compute, keep_text=keep_text)
