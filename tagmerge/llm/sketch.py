"""A count-min sketch that tells which hashes may occur in more than one row.

Each task adds up the cells of its own rows and Spark merges these partial sketches, so what is
shuffled and broadcast depends on the number of cells. Cells are shared, so a count is never
too low: a hash that does repeat is always reported. In a corpus with far more hashes than
cells most are reported, which costs time in the exact step that follows, never a result.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagmerge.llm.words import map_batches, mix, slices

#: Cells of each of the two rows of a sketch; a bit of each is broadcast (16 MB in all).
CELLS = 1 << 26
_ROWS = (0x51ED270B27B2D3C5, 0x2545F4914F6CDD1D)


def _cells(hashes: np.ndarray) -> list[np.ndarray]:
    """The cell of each hash in both rows, the second row's after the first's."""
    return [(mix(hashes ^ np.uint64(r)) % np.uint64(CELLS)).astype(np.int64) + i * CELLS for i, r in enumerate(_ROWS)]


class RepeatSketch:
    """Bits of the cells that were counted twice or more."""

    def __init__(self, bits: np.ndarray):
        self.bits = bits

    def may_repeat(self, hashes: np.ndarray) -> np.ndarray:
        """False only for hashes that occur in one row at most."""
        first, second = (may_hold(self.bits, c) for c in _cells(hashes))
        return first & second


def count_repeats(docs: DataFrame, distinct_hashes: Callable[[pa.Array], np.ndarray]) -> RepeatSketch:
    """Count hashes over all rows.

    `distinct_hashes` gets the texts of a slice and returns the hashes of each text, every hash
    once per text.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [distinct_hashes(piece.column("text")) for piece in slices(batch)]
            cells, counts = np.unique(np.concatenate([c for h in found for c in _cells(h)]), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(cells + 1), pa.array(np.minimum(counts, 2))], names=["cell", "n"])

    cells = map_batches(docs.select("text"), run, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n")).where("n > 1")
    return RepeatSketch(_bits(cells, 2 * CELLS))


def _bits(cells: DataFrame, size: int) -> np.ndarray:
    """A bit for each of `size` cells, set for those in the column `cell` (numbered from 1)."""
    block = F.bitmap_bucket_number("cell").alias("block")
    blocks = cells.groupBy(block).agg(F.bitmap_construct_agg(F.bitmap_bit_position("cell")).alias("bits"))
    bits = np.zeros(size // 8, dtype=np.uint8)
    for row in blocks.toLocalIterator():
        own = np.frombuffer(row["bits"], np.uint8)
        start = (row["block"] - 1) * 4096
        bits[start : start + len(own)] = own[: len(bits) - start]
    return bits


class KeyFilter:
    """Tells for a value whether it may be among some keys: yes for each of them and few others.

    It lets a wide table drop most rows that a join would, without being shuffled. Its size is
    fixed (8 MB); an exact join has to follow where a wrong row matters.
    """

    def __init__(self, keys: DataFrame, key: str):
        hashed = keys.select((self.cell(key) + 1).alias("cell"))
        self.shared = keys.sparkSession.sparkContext.broadcast(_bits(hashed, CELLS))

    @staticmethod
    def cell(column: str) -> Column:
        return F.pmod(F.xxhash64(column), F.lit(CELLS))

    def column(self, column: str) -> Column:
        """The answer for each row of a table."""
        shared = self.shared

        @F.pandas_udf("boolean")
        def known(cells: pd.Series) -> pd.Series:
            return pd.Series(may_hold(shared.value, cells.to_numpy()))

        return known(self.cell(column))


def may_hold(bits: np.ndarray, cells: np.ndarray) -> np.ndarray:
    return (bits[cells >> 3] >> (cells & 7).astype(np.uint8) & 1).astype(bool)
