"""Vectorised word splitting and hashing over Arrow text columns.

Spark hands each task Arrow batches; these helpers cut a batch into slices of a few MB of
text, so that memory stays bounded whatever the batch holds, and hash every word of a
slice with a handful of numpy passes instead of a Python loop over words.
"""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

SLICE_BYTES = 1 << 19
_BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"
#: ASCII white space: the space and \t \n \v \f \r. Everything else belongs to words.
SPACES = (0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D)

_BYTE_BASE = 0x9E3779B97F4A7C15
_WORD_BASES = (0xD6E8FEB86659FD93, 0xA0761D6478BD642F)


def mix(x: np.ndarray) -> np.ndarray:
    """A 64-bit finaliser: every input bit reaches every output bit."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=16)
def _powers(base: int, exponent: int) -> np.ndarray:
    """base ** (0 .. 2**exponent), wrapping at 64 bits."""
    out = np.full((1 << exponent) + 1, base, dtype=np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


def powers(base: int, n: int) -> np.ndarray:
    return _powers(base, max(20, n.bit_length()))[: n + 1]


class RollingHash:
    """Hashes of any stretch of a sequence from one running sum (polynomial, mod 2**64)."""

    def __init__(self, values: np.ndarray, base: int):
        n = len(values)
        self.inverse = powers(pow(base, -1, 1 << 64), n)
        self.total = np.zeros(n + 1, dtype=np.uint64)
        np.cumsum(values * powers(base, n)[:n], out=self.total[1:])

    def __call__(self, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self.total[end] - self.total[begin]) * self.inverse[begin])


@lru_cache(maxsize=2)
def _byte_values(fold_case: bool) -> np.ndarray:
    values = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BYTE_BASE))
    if fold_case:
        values[65:91] = values[97:123]
    return values


def separators(codes) -> np.ndarray:
    table = np.zeros(256, dtype=bool)
    table[list(codes)] = True
    return table


SPACE_TABLE = separators(SPACES)


class Words:
    """The words of some texts: byte range and, through `hashes`, a 64-bit hash of each.

    `first[i]` is the index of text i's first word and `first[i + 1]` the end of its words.
    """

    def __init__(self, texts: pa.Array, separator: np.ndarray = SPACE_TABLE, fold_case: bool = False):
        self.data, self.offsets = text_bytes(texts)
        self.fold_case = fold_case
        inside = ~separator[self.data]
        opens = np.zeros(len(inside) + 1, dtype=bool)  # a text starts at this byte
        opens[self.offsets] = True
        begins, ends = inside.copy(), inside.copy()
        begins[1:] &= ~inside[:-1] | opens[1:-1]
        ends[:-1] &= ~inside[1:] | opens[1:-1]
        self.begin, self.end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
        self.first = np.searchsorted(self.begin, self.offsets)

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def byte_hash(self) -> RollingHash:
        return RollingHash(_byte_values(self.fold_case)[self.data], _BYTE_BASE)

    def hashes(self) -> np.ndarray:
        return self.byte_hash()(self.begin, self.end)


def sequence_hash(hashes: np.ndarray, which: int = 0) -> RollingHash:
    """Hashes of word sequences; `which` picks one of two independent functions."""
    return RollingHash(hashes if which == 0 else mix(hashes ^ np.uint64(_BYTE_BASE)), _WORD_BASES[which])


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts (null: empty) and the n + 1 offsets between them."""
    texts = texts.cast(pa.large_string()).fill_null("")
    if len(texts) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def slices(batch: pa.RecordBatch, column: str = "text", limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that no slice holds more than `limit` bytes of text, or one row."""
    _, offsets = text_bytes(batch.column(column))
    low = 0
    while low < len(batch):
        high = max(low + 1, int(np.searchsorted(offsets, offsets[low] + limit, "right")) - 1)
        yield batch.slice(low, high - low)
        low = high


def add_columns(
    docs: DataFrame,
    fields: str | T.StructType,
    compute: Callable[[pa.Array], list],
    text: str = "text",
    keep_text: bool = True,
) -> DataFrame:
    """Add columns computed from the text of each row, slice by slice.

    `compute` gets the texts of a slice and returns one array per new field. A column of
    the input that has the name of a new field is replaced.
    """
    fields = T.StructType.fromDDL(fields) if isinstance(fields, str) else fields
    source = docs.select(*[docs[f"`{c}`"] for c in docs.columns if c not in fields.names])
    kept = [f for f in source.schema if keep_text or f.name != text]
    names = [f.name for f in kept] + fields.names

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in slices(batch, text):
                new = [a if isinstance(a, pa.Array) else pa.array(a) for a in compute(piece.column(text))]
                old = [piece.column(f.name) for f in kept]
                yield pa.RecordBatch.from_arrays(old + new, names=names)

    return map_batches(source, run, T.StructType([*kept, *fields.fields]))


_kept: dict[str, Callable[[], None]] = {}


def keep_for_next_task(module: str, free: Callable[[], None]) -> None:
    """Let this Python worker keep memory for later tasks of a module; `free` gives it back."""
    _kept[module] = free


def free_kept(module: str) -> None:
    """Give back what tasks of other modules keep in this Python worker."""
    for other in [m for m in _kept if m != module]:
        _kept.pop(other)()


def release_memory() -> None:
    """Return memory that is free to the system, which Arrow and the C library keep for later use.

    The workers of an executor share its memory with the JVM and with each other, so what one
    keeps without need is missing elsewhere.
    """
    pa.default_memory_pool().release_unused()
    if trim := getattr(ctypes.CDLL(None), "malloc_trim", None):  # only the GNU C library has it
        trim(0)


def map_batches(rows: DataFrame, run: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]], schema: T.StructType | str) -> DataFrame:
    """`mapInArrow` for rows that hold whole texts.

    Batches of Spark's default 10,000 rows would hold tens of MB of text at once in the JVM and
    in Python, so the session gets smaller ones unless it has a setting of its own. Python
    workers on this machine can import this package from where the driver did. What tasks of
    another module keep in a worker is freed first, and after a task unused memory is released.
    """
    module = run.__module__

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        free_kept(module)
        yield from run(batches)
        _powers.cache_clear()
        release_memory()

    spark = rows.sparkSession
    spark.sparkContext.environment.setdefault("PYTHONPATH", str(Path(__file__).resolve().parents[2]))
    if spark.conf.get(_BATCH_ROWS) == "10000":
        spark.conf.set(_BATCH_ROWS, "1000")
    return rows.mapInArrow(task, schema)


def crc_remainder(key: str, divisor: int):
    """crc32 of a key written as text, modulo a divisor: a split that never changes."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % divisor
