"""Packing of tokenised documents into sequences of fixed length.

Which lengths share a sequence depends only on how many pieces have each length, a table of
at most `capacity` counts. The plan is made from those counts: a gap is closed by one, two or
three pieces whose lengths add up to it exactly, and where no such pieces are left, by the
longest piece that fits. Every document piece then takes its place in the plan by its length
and its number among the pieces of that length, so that no task ever holds all documents.
"""

from __future__ import annotations

import json
import os
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

from tagmerge.llm.words import keep_for_next_task, map_batches, release_memory, slices
from tagmerge.workspace import new_run_dir

CAPACITY = 2048
SEPARATOR_ID = 0
#: Words, and pieces of words, whose tokens a Python worker remembers before it starts afresh.
REMEMBERED = 500_000


#: Words of visible ASCII and Latin letters, which no normalisation but lower case changes.
_LATIN = regex.compile("[!-~\u00a1-\u024f]+")


def _byte_letters() -> dict[int, int]:
    """The character that byte-level vocabularies write for each byte: itself if it is visible
    in Latin-1, else the next one from U+0100 on."""
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in visible]
    return dict(zip(visible + hidden, visible + [0x100 + n for n in range(len(hidden))], strict=True))


@dataclass
class WordTokenizer:
    """A tokenizer that treats words alike wherever they stand between spaces.

    It is held as its file's text, so that every Python worker builds its own. A worker
    remembers the tokens of words and, where the tokenizer is of a kind that allows it, of the
    pieces that Latin words are split into. Only new pieces go through the library's BPE model,
    thousands in one call.
    """

    definition: str
    remembered: dict[str, bytes] = field(default_factory=dict)
    pieces: dict[str, bytes] = field(default_factory=dict)

    def __post_init__(self):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
        self.tokenizer = Tokenizer.from_str(self.definition)
        self.tokenizer.encode_special_tokens = True
        self.pattern, parts = None, json.loads(self.definition)
        suffix = parts["model"].get("end_of_word_suffix")
        if suffix and parts["normalizer"] == _NORMALIZER and (pattern := _split_pattern(parts["pre_tokenizer"])):
            self.pattern = regex.compile(f"{pattern}| ")
            self.model = Tokenizer(self.tokenizer.model)
            vocabulary = self.tokenizer.get_vocab(with_added_tokens=False)
            self.last = np.zeros(max(vocabulary.values()) + 1, dtype=bool)  # tokens that end a piece
            self.last[[i for token, i in vocabulary.items() if token.endswith(suffix)]] = True
            self.letters = _byte_letters()

    def __reduce__(self):
        return _tokenizer, (self.definition,)

    def encode_batch(self, texts: list[str]) -> list[bytes]:
        """Token ids of each text as little-endian unsigned 32-bit integers."""
        if max(len(self.remembered), len(self.pieces)) > REMEMBERED:
            self.forget()
        split = [t.replace("\n", " ").split(" ") for t in texts]
        known = self.remembered
        new = list(set().union(*split).difference(known))
        if self.pattern:
            self._encode_latin(new if _LATIN.fullmatch("".join(new)) and "" not in new else [w for w in new if _LATIN.fullmatch(w)])
            new = [w for w in new if w not in known]
        ids = self.tokenizer.encode_batch_fast(new, add_special_tokens=False)
        known.update((w, np.array(e.ids, dtype="<u4").tobytes()) for w, e in zip(new, ids, strict=True))
        return [b"".join(map(known.__getitem__, words)) for words in split]

    def forget(self) -> None:
        """Free the memory of all remembered tokens."""
        self.remembered.clear()
        self.pieces.clear()

    def _encode_latin(self, words: list[str]) -> None:
        lowered = " ".join(words).lower().split(" ") if words else []
        # A word of letters alone is one piece; the others are split by the tokenizer's pattern.
        whole = {w: l for w, l in zip(words, lowered, strict=True) if l.isalpha()}
        mixed = [(w, l) for w, l in zip(words, lowered, strict=True) if w not in whole]
        found = self.pattern.findall(" ".join(l for _, l in mixed))
        self._encode_pieces({*whole.values(), *found} - {" "})
        held = self.pieces
        self.remembered.update(zip(whole, map(held.__getitem__, whole.values()), strict=True))
        own, ends = [], iter(mixed)
        for piece in [*found, " "] if mixed else ():
            if piece == " ":
                self.remembered[next(ends)[0]] = b"".join(own)
                own = []
            else:
                own.append(held[piece])

    def _encode_pieces(self, pieces: set[str]) -> None:
        new = list(pieces.difference(self.pieces))
        if new:
            spelled = [p if p.isascii() else p.encode().decode("latin-1").translate(self.letters) for p in new]
            encoded = self.model.encode_batch_fast([spelled], is_pretokenized=True, add_special_tokens=False)
            ids = np.array(encoded[0].ids, dtype="<u4")
            data, ends = ids.tobytes(), (np.flatnonzero(self.last[ids]) + 1) * 4
            begins = [0, *ends.tolist()]
            self.pieces.update((p, data[b:e]) for p, b, e in zip(new, begins, begins[1:], strict=False))


#: The normalisation that leaves Latin words as they are, but for their case.
_NORMALIZER = {
    "type": "Sequence",
    "normalizers": [{"type": "NFC"}, {"type": "Replace", "pattern": {"Regex": "\\s+"}, "content": " "}, {"type": "Lowercase"}],
}


def _split_pattern(pre_tokenizer: dict) -> str | None:
    """The pattern of the pieces that a tokenizer splits texts into before it turns to bytes."""
    steps = pre_tokenizer.get("pretokenizers", [])
    if [s["type"] for s in steps] != ["Split", "ByteLevel"]:
        return None
    split, letters = steps
    plain = split["behavior"] == "Removed" and split["invert"] and not letters["add_prefix_space"] and not letters["use_regex"]
    return split["pattern"].get("Regex") if plain else None


@lru_cache(maxsize=2)
def _tokenizer(definition: str) -> WordTokenizer:
    return WordTokenizer(definition)


def read_tokenizer(path: str) -> WordTokenizer:
    with open(path, encoding="utf-8") as file:
        return WordTokenizer(file.read())


@dataclass
class Plan:
    """Where the n-th piece of each length goes.

    Entry i covers the pieces of one length from a first number on: `first[i]` is
    length << 40 | number. Piece n goes to sequence `sequence[i]` + (n - number), at `offset[i]`.
    """

    first: np.ndarray
    sequence: np.ndarray
    offset: np.ndarray
    sequences: int

    def place(self, length: np.ndarray, number: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        wanted = length.astype(np.int64) << 40 | number.astype(np.int64)
        at = np.searchsorted(self.first, wanted, "right") - 1
        return self.sequence[at] + wanted - self.first[at], self.offset[at]


def _close(gap: int, left: np.ndarray) -> tuple[int, ...]:
    """Up to three available lengths that add up to the gap exactly, or nothing."""
    if left[gap] > 0:
        return (gap,)

    def pair(total: int, left: np.ndarray) -> tuple[int, ...]:
        low = np.arange(1, total // 2 + 1)
        hits = np.flatnonzero((left[low] > 0) & (left[total - low] > (low * 2 == total)))
        return (total - int(low[hits[0]]), int(low[hits[0]])) if len(hits) else ()

    if found := pair(gap, left):
        return found
    # All sums of two available lengths at once: the available lengths convolved with themselves.
    size = 1 << (2 * gap).bit_length()
    spectrum = np.fft.rfft(left[: gap + 1] > 0, size)
    sums = np.fft.irfft(spectrum * spectrum, size)[: gap + 1] > 0.5
    for first in np.flatnonzero((left[1:gap] > 0) & sums[gap - 1 : 0 : -1])[::-1] + 1:
        left[first] -= 1
        rest = pair(gap - int(first), left)
        left[first] += 1
        if rest:
            return (int(first), *rest)
    return ()


def make_plan(counts: dict[int, int], capacity: int = CAPACITY) -> Plan:
    """Plan the sequences for so many pieces of each length (1 to `capacity`)."""
    left = np.zeros(capacity + 1, dtype=np.int64)
    for length, n in counts.items():
        left[length] = n
    used, sequences = np.zeros(capacity + 1, dtype=np.int64), 0
    entries = []
    for longest in range(capacity, 0, -1):
        while left[longest] > 0:
            members, gap = [longest], capacity - longest
            left[longest] -= 1
            while gap > 0:
                exact = _close(gap, left)
                fitting = exact or tuple(np.flatnonzero(left[1 : gap + 1])[-1:] + 1)
                if not fitting:
                    break
                for length in fitting:
                    members.append(int(length))
                    left[length] -= 1
                    gap -= int(length)
            # The same lengths fill as many sequences as there are pieces for.
            each = Counter(members)
            times = 1 + min(int(left[length]) // n for length, n in each.items())
            offset = 0
            for length in members:
                entries.append((length << 40 | int(used[length]), sequences, offset))
                used[length] += times
                offset += length
            for length, n in each.items():
                left[length] -= n * (times - 1)
            sequences += times
    entries.sort()
    first, sequence, offset = np.array(entries, dtype=np.int64).reshape(-1, 3).T
    return Plan(first, sequence, offset, sequences)


def tokenize(docs: DataFrame, tokenizer: WordTokenizer, capacity: int = CAPACITY, keep_ids: bool = False) -> DataFrame:
    """Cut each document's tokens, closed by a separator, into pieces of up to `capacity`.

    Returns doc_id, piece, start, length, ids_crc32, the ids if wanted, and for numbering the
    task (`part`) and the number among its pieces of that length (`place`). A null text is
    an empty one: its only token is the separator.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer)
    key = docs.select("doc_id").schema[0]
    names = ["piece", "start", "length", "ids_crc32", "part", "place"]
    schema = T.StructType([key, *(T.StructField(n, T.LongType()) for n in names)])
    if keep_ids:
        schema.add("ids", T.ArrayType(T.IntegerType()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keep_for_next_task(__name__, shared.value.forget)
        part, seen = TaskContext.get().partitionId(), [0] * (capacity + 1)
        for batch in batches:
            for piece in slices(batch):
                rows, owners, ids = [], [], []
                for owner, data in enumerate(shared.value.encode_batch([t or "" for t in piece.column("text").to_pylist()])):
                    data += SEPARATOR_ID.to_bytes(4, "little")
                    for number, start in enumerate(range(0, len(data), 4 * capacity)):
                        own = data[start : start + 4 * capacity]
                        length = len(own) // 4
                        rows.append((number, start // 4, length, zlib.crc32(own), part, seen[length]))
                        owners.append(owner)
                        seen[length] += 1
                        if keep_ids:
                            ids.append(np.frombuffer(own, "<u4").astype(np.int32))
                columns = [piece.column("doc_id").take(pa.array(owners, pa.int64()))]
                columns += [pa.array(c, pa.int64()) for c in zip(*rows, strict=True)]
                if keep_ids:
                    columns.append(pa.array(ids, pa.list_(pa.int32())))
                yield pa.RecordBatch.from_arrays(columns, names=schema.names)
            release_memory()

    return map_batches(docs.select("doc_id", "text"), run, schema)


def pack(docs: DataFrame, tokenizer: WordTokenizer, capacity: int = CAPACITY, keep_ids: bool = False) -> DataFrame:
    """Place every document piece in a sequence: `sequence_id` and `offset` within it.

    Tokens are made once and kept in the shared folder; only their lengths are counted.
    Rows that repeat a document are packed as often as they occur.
    """
    spark = docs.sparkSession
    folder = new_run_dir(spark, "packing")
    tokenize(docs, tokenizer, capacity, keep_ids).write.parquet(f"{folder}/pieces")
    pieces = spark.read.parquet(f"{folder}/pieces")
    counts = pieces.groupBy("length", "part").agg(F.count("*").alias("n"))
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    begins = counts.select("length", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("begin"))
    # Read back, its size is known: Spark broadcasts it if it is small, and no token ids are shuffled.
    begins.write.parquet(f"{folder}/begins")
    begins = spark.read.parquet(f"{folder}/begins")
    plan = make_plan({r["length"]: r["n"] for r in counts.groupBy("length").agg(F.sum("n").alias("n")).collect()}, capacity)
    shared = spark.sparkContext.broadcast(plan)

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, number: pd.Series) -> pd.DataFrame:
        sequence, offset = shared.value.place(length.to_numpy(), number.to_numpy())
        return pd.DataFrame({"sequence_id": sequence, "offset": offset})

    numbered = pieces.join(begins, ["length", "part"]).withColumn("at", place("length", F.col("begin") + F.col("place")))
    kept = ["doc_id", "piece", "start", "length", "ids_crc32", *(["ids"] if keep_ids else [])]
    return numbered.select(*kept, "at.sequence_id", "at.offset")
