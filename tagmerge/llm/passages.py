"""Removal of passages that an earlier document already holds, word for word.

A window is a fixed number of consecutive words. Comparing all windows of a corpus would shuffle
one row per word. Instead each window is represented by its anchor, the smallest hash of the
short runs of words in it: equal windows have equal anchors, and neighbouring windows mostly
share one. A count-min sketch of the anchors tells which windows may repeat at all, and only
those are grouped, by 128-bit hashes of the whole window.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tagmerge.llm.joins import join_facts
from tagmerge.llm.sketch import RepeatSketch, count_repeats
from tagmerge.llm.words import Words, map_batches, sequence_hash, slices
from tagmerge.workspace import new_run_dir

WINDOW = 50
_RUN = 8


def _window_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The least of `width` neighbours from each position on."""
    step = 1
    while 2 * step <= width:
        values = np.minimum(values[:-step], values[step:])
        step *= 2
    return np.minimum(values[: len(values) - (width - step)], values[width - step :])


class Windows:
    """All windows of some texts: first word, text and anchor of each."""

    def __init__(self, words: Words, window: int):
        self.hashes, run = words.hashes(), min(_RUN, window)
        n = len(self.hashes)
        owner = np.repeat(np.arange(len(words.counts)), words.counts)
        if n < window:
            self.start = self.owner = np.zeros(0, np.int64)
            self.anchor = np.zeros(0, np.uint64)
            return
        begin = np.arange(n - run + 1)
        anchors = _window_minimum(sequence_hash(self.hashes)(begin, begin + run), window - run + 1)
        self.start = np.flatnonzero(owner[: n - window + 1] == owner[window - 1 :])
        self.owner, self.anchor = owner[self.start], anchors[self.start]


def _anchors(texts: pa.Array, window: int) -> np.ndarray:
    """The anchors of each text, once per text."""
    found = Windows(Words(texts), window)
    new = np.ones(len(found.start), dtype=bool)
    new[1:] = (found.anchor[1:] != found.anchor[:-1]) | (found.owner[1:] != found.owner[:-1])
    pairs = np.empty(int(new.sum()), dtype=[("owner", np.int64), ("anchor", np.uint64)])
    pairs["owner"], pairs["anchor"] = found.owner[new], found.anchor[new]
    order = np.lexsort((pairs["anchor"], pairs["owner"]))
    pairs = pairs[order]
    once = np.ones(len(pairs), dtype=bool)
    once[1:] = pairs[1:] != pairs[:-1]
    return pairs["anchor"][once]


def _repeated_runs(docs: DataFrame, sketch: RepeatSketch, window: int) -> DataFrame:
    """Runs of neighbouring windows with one anchor that may stand in another document.

    Each row has the run's place, a hash of all its words and one hash for each window.
    """
    shared = docs.sparkSession.sparkContext.broadcast(sketch)
    source = docs.select("doc_id", F.xxhash64("text").alias("copy"), "text").where("doc_id IS NOT NULL")
    fields = [("copy", T.LongType()), ("anchor", T.LongType()), ("run", T.LongType()), ("start", T.IntegerType()), ("windows", T.ArrayType(T.LongType()))]
    schema = T.StructType([source.schema["doc_id"], *(T.StructField(*f) for f in fields)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in slices(batch):
                found = Windows(Words(piece.column("text")), window)
                start, owner, anchor = found.start, found.owner, found.anchor
                new = np.ones(len(start), dtype=bool)
                new[1:] = (anchor[1:] != anchor[:-1]) | (start[1:] != start[:-1] + 1)
                first = np.flatnonzero(new)
                size = np.diff(np.append(first, len(start)))
                wanted = shared.value.may_repeat(anchor[first])
                inside = np.repeat(wanted, size)
                first, size, begin = first[wanted], size[wanted], start[inside]
                whole = sequence_hash(found.hashes)(start[first], start[first] + size + window - 1)
                each = sequence_hash(found.hashes, 1)(begin, begin + window)
                rows, first_word = pa.array(owner[first]), np.searchsorted(start, start[np.searchsorted(owner, owner[first])])
                windows = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(size)), pa.int32()), pa.array(each.view(np.int64)))
                yield pa.RecordBatch.from_arrays(
                    [
                        piece.column("doc_id").take(rows),
                        piece.column("copy").take(rows),
                        pa.array(anchor[first].view(np.int64)),
                        pa.array(whole.view(np.int64)),
                        pa.array((start[first] - start[first_word]).astype(np.int32)),
                        windows,
                    ],
                    names=schema.names,
                )

    return map_batches(source, run, schema)


def repeated_ranges(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Word ranges (doc_id, copy, start, size) of windows that start in an earlier document.

    Runs that an earlier document holds as a whole are found by their own hash. Where documents
    share an anchor but not the words around it, as at the ends of a passage, the single
    windows of the first document with each such run are compared.
    """
    spark, folder = docs.sparkSession, new_run_dir(docs.sparkSession, "passages")
    sketch = count_repeats(docs, lambda texts: _anchors(texts, window))
    _repeated_runs(docs, sketch, window).write.parquet(f"{folder}/runs")
    runs = spark.read.parquet(f"{folder}/runs")
    ends = F.min("doc_id").alias("first"), F.max("doc_id").alias("last"), F.count("*").alias("holders")
    firsts = runs.groupBy("anchor", "run").agg(*ends)
    mixed = firsts.groupBy("anchor").agg((F.count("*") > 1).alias("mixed"))
    firsts = firsts.join(mixed, "anchor").where("mixed OR first < last").drop("last")
    shared = join_facts(runs, firsts, ["anchor", "run"], "holders", f"{folder}/firsts").where("mixed OR first < doc_id")
    shared.drop("holders", "mixed").write.parquet(f"{folder}/shared")
    found = spark.read.parquet(f"{folder}/shared")
    whole = found.where("first < doc_id").select("doc_id", "copy", "start", (F.size("windows") + window - 1).alias("size"))
    single = found.where("first = doc_id").select("anchor", "doc_id", "copy", "start", F.posexplode("windows").alias("place", "words"))
    earliest = single.groupBy("anchor", "words").agg(*ends).where("first < last").drop("last")
    parts = join_facts(single, earliest, ["anchor", "words"], "holders", f"{folder}/earliest").where("first < doc_id")
    return whole.unionByName(parts.select("doc_id", "copy", (F.col("start") + F.col("place")).alias("start"), F.lit(window).alias("size")))


def _keep_words(texts: pa.Array, ranges: pa.Array, own_spacing: bool) -> list[pa.Array]:
    """Texts without the words in their ranges, and the numbers of words before and removed."""
    words, n = Words(texts), len(texts)
    counts = np.diff(np.append(0, np.cumsum([len(r) if r is not None else 0 for r in ranges.to_pylist()])))
    flat = ranges.flatten()
    first = np.repeat(words.first[:-1], counts)
    change = np.zeros(len(words.begin) + 1, dtype=np.int64)
    begin, size = (flat.field(i).to_numpy(zero_copy_only=False).astype(np.int64) for i in (0, 1))
    np.add.at(change, first + begin, 1)
    np.add.at(change, first + begin + size, -1)
    kept = np.cumsum(change[:-1]) == 0
    owner = np.repeat(np.arange(n), words.counts)
    at = np.flatnonzero(kept)
    last = np.ones(len(at), dtype=bool)
    last[:-1] = owner[at[1:]] != owner[at[:-1]]
    data = words.data.copy()
    if own_spacing:  # a word goes with the white space after it
        end = np.append(words.begin[1:], len(data))[at]
        end = np.minimum(end, words.offsets[owner[at] + 1])
    else:
        end = words.end[at] + ~last
        data[words.end[at][~last]] = 0x20
    edges = np.zeros(len(data) + 1, dtype=np.int8)
    edges[words.begin[at]] += 1
    np.subtract.at(edges, end, 1)
    stay = np.cumsum(edges[:-1], dtype=np.int8) > 0
    offsets = np.append(0, np.cumsum(stay))[words.offsets]
    out = pa.LargeStringArray.from_buffers(n, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data[stay]))
    removed = np.bincount(owner[~kept], minlength=n)
    return [out.cast(pa.string()), pa.array(words.counts.astype(np.int64)), pa.array(removed.astype(np.int64))]


def remove_repeats(docs: DataFrame, window: int = WINDOW, own_spacing: bool = False) -> DataFrame:
    """Replace `text` by its words outside repeated passages; add n_words and n_removed.

    A word goes if it lies in a window of `window` words that also starts in a document with a
    smaller doc_id. Windows are judged on the texts as given. Rows that share a doc_id count as
    one document, and rows without one keep all words. The words left are joined by single
    spaces, or with `own_spacing` by the white space that followed them. A null text becomes ''.
    """
    kept = [c for c in docs.columns if c not in ("n_words", "n_removed", "__copy", "__ranges")]
    ranges = repeated_ranges(docs, window).groupBy("doc_id", "copy").agg(F.collect_list(F.struct("start", "size")).alias("__ranges"))
    ranges = ranges.withColumnsRenamed({"doc_id": "__id", "copy": "__copy"})
    source = docs.select(*[docs[f"`{c}`"] for c in kept])
    joined = source.join(ranges, (F.col("doc_id") == F.col("__id")) & (F.xxhash64("text") == F.col("__copy")), "left")
    joined = joined.select(*[source[f"`{c}`"] for c in kept], "__ranges")
    counts = [T.StructField(n, T.LongType()) for n in ("n_words", "n_removed")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in slices(batch):
                text, *numbers = _keep_words(piece.column("text"), piece.column("__ranges"), own_spacing)
                yield pa.RecordBatch.from_arrays([text if c == "text" else piece.column(c) for c in kept] + numbers, names=[*kept, "n_words", "n_removed"])

    return map_batches(joined, run, T.StructType([*source.schema.fields, *counts]))
