"""Language identification with interpolated Kneser-Ney character models.

One model per language gives the probability of each character after the three before it.
A text belongs to the language whose model needs the fewest nats per character; a text that
fits even that model far worse than the texts it was calibrated on is rejected.

All languages share sorted arrays of n-gram hashes, so that a text is scored for every
language with one binary search per character and order.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagmerge.llm.hashes import SortedHashes
from tagmerge.llm.words import add_columns, map_batches, mix, slices
from tagmerge.workspace import new_run_dir

ORDER = 4
UNKNOWN = "und"
#: With so many texts, a language's own distances count as much as those usual over all languages.
EQUAL_TEXTS = 1_000
_DISCOUNT = 0.75
_SPACE = 32


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """Code of each code point: its lower-case letter folded to 16 bits, else a space."""
    table = np.full(0x110000, _SPACE, dtype=np.uint64)
    for code in range(0x110000):
        char = chr(code)
        if char.isalpha() or (code > 0x2FF and unicodedata.category(char)[0] == "M"):
            low = char.lower()
            code = ord(low[0])
            table[ord(char)] = (code ^ (code >> 16) * 0x9E37) & 0xFFFF
    return table


_PAD = " " * (ORDER - 1)


def _keys(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The last four characters at each position, 16 bits each, and each text's range.

    Runs of anything but letters count as one space. Spaces before each text stand for
    the context of its first letters, so that no context reaches into the text before.
    """
    joined = [f"{_PAD}{t or ''} " for t in texts.to_pylist()]
    starts = np.concatenate([[0], np.cumsum(np.fromiter(map(len, joined), np.int64, len(joined)))])
    points = np.frombuffer("".join(joined).encode("utf-32-le", "surrogatepass"), np.uint32)
    codes = _letters()[points]
    keep = codes != _SPACE
    keep[1:] |= keep[:-1]
    for i in range(len(_PAD)):
        keep[starts[:-1] + i] = True
    kept = np.concatenate([[0], np.cumsum(keep)])[starts]
    keys = codes[keep]
    codes = keys.copy()
    for back in range(1, ORDER):
        keys[back:] |= codes[:-back] << np.uint64(16 * back)
    return keys, kept[:-1] + len(_PAD), kept[1:]


def _hash(keys: np.ndarray) -> np.ndarray:
    """A 64-bit hash that differs for different n-grams."""
    return mix(keys + np.uint64(1))


def _range_sums(begin: np.ndarray, end: np.ndarray):
    """A function that adds up values between each begin and end."""
    edges = np.stack([begin, end], axis=1).ravel()

    def total(values: np.ndarray) -> np.ndarray:
        sums = np.add.reduceat(np.append(values, 0).astype(np.float64), edges)[::2] if len(edges) else np.zeros(0)
        return np.where(end > begin, sums, 0.0)

    return total


@dataclass
class LanguageModel:
    """`index[n]` finds n-grams and `logs[n]` has their log-probability, a row for each
    language; `context_index[n]` and `backoffs[n]` do so for the weight that a context of
    n characters leaves to shorter ones."""

    languages: list[str]
    index: dict[int, SortedHashes]
    logs: dict[int, np.ndarray]
    context_index: dict[int, SortedHashes]
    backoffs: dict[int, np.ndarray]
    floor: float
    typical: np.ndarray | None = None
    spread: np.ndarray | None = None
    limit: np.ndarray | None = None

    def log_probabilities(self, keys: np.ndarray) -> np.ndarray:
        """Log-probability of each key's last character in each language."""
        out = np.zeros((len(self.languages), len(keys)), dtype=np.float32)
        rows = np.arange(len(keys))
        for n in range(ORDER, 0, -1):
            suffix = keys & np.uint64((1 << 16 * n) - 1)
            at, found = self.index[n].find(_hash(suffix))
            for sums, logs in zip(out, self.logs[n], strict=True):
                sums[rows[found]] += logs[at[found]]
            rows, keys, suffix = rows[~found], keys[~found], suffix[~found]
            if n > 1 and len(rows):
                at, found = self.context_index[n - 1].find(_hash(suffix >> np.uint64(16)))
                for sums, logs in zip(out, self.backoffs[n - 1], strict=True):
                    sums[rows[found]] += logs[at[found]]
        out[:, rows] += self.floor
        return out

    def entropies(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Nats per character of each text in each language, and its number of letters."""
        keys, begin, end = _keys(texts)
        total = _range_sums(begin, end)
        fits = np.stack([-total(x) for x in self.log_probabilities(keys)], axis=1)
        letters = total(keys & np.uint64(0xFFFF) != _SPACE)
        return fits / np.maximum(end - begin, 1)[:, None], letters.astype(np.int64)


def count_grams(docs: DataFrame) -> DataFrame:
    """How often each four-character sequence occurs in each language, over all texts.

    Each task first adds up its own counts, so that the shuffle carries distinct n-grams.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str, list] = {}

        def merged(parts: list) -> list:
            keys, where = np.unique(np.concatenate([k for k, _ in parts]), return_inverse=True)
            return [(keys, np.bincount(where, np.concatenate([n for _, n in parts])).astype(np.int64))]

        for batch in batches:
            for piece in slices(batch):
                languages = piece.column("lang").to_numpy(zero_copy_only=False)
                for language in set(languages):
                    keys, begin, end = _keys(piece.column("text").filter(pa.array(languages == language)))
                    inside = np.zeros(len(keys) + 1, dtype=np.int8)
                    inside[begin] += 1
                    inside[end] -= 1
                    parts = held.setdefault(language, [])
                    parts.append(np.unique(keys[np.cumsum(inside[:-1], dtype=np.int8) > 0], return_counts=True))
                    if len(parts) > 32:
                        held[language] = merged(parts)
        for language, parts in held.items():
            for keys, counts in merged(parts):
                yield pa.RecordBatch.from_arrays(
                    [pa.array([language] * len(keys)), pa.array(keys.view(np.int64)), pa.array(counts)],
                    names=["lang", "gram", "n"],
                )

    texts = docs.where("text IS NOT NULL AND lang IS NOT NULL").select("lang", "text")
    counts = map_batches(texts, run, "lang string, gram long, n long")
    return counts.groupBy("lang", "gram").agg(F.sum("n").alias("n"))


def train(docs: DataFrame) -> LanguageModel:
    """Fit one model per value of `lang` on all rows with a text and a language.

    A model holds every n-gram of its language, so that rare languages are as complete as others.
    """
    grams = count_grams(docs).toPandas()
    languages = sorted(grams["lang"].unique())
    column = grams["lang"].map({k: i for i, k in enumerate(languages)}).to_numpy(np.int64)
    model = _fit(languages, column, grams["gram"].to_numpy(np.int64).view(np.uint64), grams["n"].to_numpy(np.float64))
    return _calibrate(model, docs) if languages else model


def _fit(languages: list[str], language: np.ndarray, grams: np.ndarray, counts: np.ndarray) -> LanguageModel:
    width = len(languages)

    def table(keys, values):
        """Sum values by key (rows) and language (columns)."""
        rows, where = np.unique(keys, return_inverse=True)
        flat = np.bincount(where * width + owner, values, len(rows) * width)
        return rows, flat.reshape(len(rows), width)

    # Shorter n-grams count the different characters seen before them, not their frequency.
    levels, owner = {}, language
    for n in range(ORDER, 0, -1):
        levels[n] = (grams, owner, counts)
        suffixes = grams & np.uint64((1 << 16 * (n - 1)) - 1) | owner.astype(np.uint64) << np.uint64(48)
        suffixes, kinds = np.unique(suffixes, return_counts=True)
        grams, owner = suffixes & np.uint64((1 << 48) - 1), (suffixes >> np.uint64(48)).astype(np.int64)
        counts = kinds.astype(np.float64)
    alphabet = max(2, len(np.unique(levels[1][0])))
    model = LanguageModel(languages, {}, {}, {}, {}, float(-np.log(alphabet + 1)))
    below = None
    for n in range(1, ORDER + 1):
        grams, owner, counts = levels[n]
        contexts, totals = table(grams >> np.uint64(16), counts)
        _, kinds = table(grams >> np.uint64(16), np.ones(len(counts)))
        left = np.where(totals > 0, _DISCOUNT * kinds / np.maximum(totals, 1), 1.0)
        keys, seen = table(grams, counts)
        context = np.searchsorted(contexts, keys >> np.uint64(16))
        lower = np.full((len(keys), width), 1 / (alphabet + 1)) if n == 1 else below[1][np.searchsorted(below[0], keys & np.uint64((1 << 16 * (n - 1)) - 1))]
        chance = np.maximum(seen - _DISCOUNT, 0) / np.maximum(totals[context], 1) + left[context] * lower
        below = (keys, chance)
        model.index[n], model.logs[n] = _sorted(keys, np.log(chance))
        if n > 1:
            model.context_index[n - 1], model.backoffs[n - 1] = _sorted(contexts, np.log(left))
    return model


def _sorted(keys: np.ndarray, logs: np.ndarray) -> tuple[SortedHashes, np.ndarray]:
    hashes, first = np.unique(_hash(keys), return_index=True)
    return SortedHashes(hashes), np.ascontiguousarray(logs[first].T, dtype=np.float32)


def _calibrate(model: LanguageModel, docs: DataFrame) -> LanguageModel:
    """Learn from all known texts how far a text's fit may lie from what is usual.

    The allowed distance widens for short texts, whose fit varies more.
    """
    n, spark = len(model.languages), docs.sparkSession
    shared, folder = spark.sparkContext.broadcast(model), new_run_dir(spark, "language-fits")
    known = docs.where("text IS NOT NULL AND lang IS NOT NULL").select("lang", "text")
    fits = add_columns(known, "fits array<double>, letters long", lambda t: _fits(shared.value, t), keep_text=False)
    place = (F.array_position(F.lit(model.languages), F.col("lang")) - 1).cast("int")
    fits.where("letters > 0").select(place.alias("place"), F.get("fits", place).alias("fit"), "letters").write.parquet(folder)
    fits = spark.read.parquet(folder)

    def summary(value: Column, missing: float) -> np.ndarray:
        """A value for each language and, at the end, one for the texts of all."""
        found = np.full(n + 1, missing, dtype=np.float64)
        for at, x in fits.rollup("place").agg(value).collect():
            found[n if at is None else at] = x
        return found

    def own(values: np.ndarray) -> Column:
        return F.get(F.lit(values[:n].tolist()), F.col("place"))

    counts = summary(F.count("*"), 0)[:n]

    def widened(values: np.ndarray) -> np.ndarray:
        """A language's own value, raised towards the one for all the more, the fewer texts it has."""
        return values[:n] + np.maximum(values[n] - values[:n], 0) * EQUAL_TEXTS / (counts + EQUAL_TEXTS)

    typical = summary(F.percentile_approx("fit", 0.5), -model.floor)
    spread = summary(F.sqrt(F.avg((F.col("fit") - own(typical)) ** 2 * F.col("letters"))), 1.0)
    spread[:n] = widened(spread)
    beyond = F.col("fit") - 6 * own(spread) / F.sqrt("letters")
    limit = np.maximum(summary(F.percentile_approx(beyond, 0.999), -model.floor) + 0.25 * typical, 1.25 * typical)
    limit[:n] = widened(limit)
    model.typical, model.spread, model.limit = typical[:n], spread[:n], limit[:n]
    return model


def _fits(model: LanguageModel, texts: pa.Array) -> list:
    fits, letters = model.entropies(texts)
    offsets = np.arange(len(fits) + 1, dtype=np.int32) * len(model.languages)
    return [pa.ListArray.from_arrays(pa.array(offsets), pa.array(fits.ravel())), pa.array(letters, pa.int64())]


def identify(docs: DataFrame, model: LanguageModel, keep_text: bool = True) -> DataFrame:
    """Add `lang_pred`, `score` (0 to 1) and `rejected` to every row, from its text alone.

    A null text or one without a letter is `und`, with score 0, and rejected. So is every
    text if the model has learned no language.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def compute(texts: pa.Array) -> list:
        m = shared.value
        names = np.array([*m.languages, UNKNOWN], dtype=object)
        if not m.languages:
            return [pa.array([UNKNOWN] * len(texts)), np.zeros(len(texts)), np.ones(len(texts), bool)]
        fits, letters = m.entropies(texts)
        best = fits.argmin(axis=1)
        least = fits[np.arange(len(fits)), best]
        odds = np.exp(-20 * (fits - least[:, None])).sum(axis=1)
        # Marks and signs that go with letters are none themselves.
        none = np.array([not any(map(str.isalpha, t or "")) for t in texts.to_pylist()], dtype=bool)
        far = least > m.limit[best] + 6 * m.spread[best] / np.sqrt(np.maximum(letters, 1))
        best[none] = len(m.languages)
        return [pa.array(names[best], pa.string()), np.where(none, 0.0, 1 / odds), none | far]

    return add_columns(docs, "lang_pred string, score double, rejected boolean", compute, keep_text=keep_text)
