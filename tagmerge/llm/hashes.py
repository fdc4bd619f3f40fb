"""Lookup of many hashes at once in a sorted array."""

from __future__ import annotations

import numpy as np


class SortedHashes:
    """A sorted array of 32-bit or 64-bit hashes; their leading bits say where to start looking."""

    def __init__(self, hashes: np.ndarray):
        kind = hashes.dtype.type
        self.hashes = np.append(hashes, kind(0))
        self.size = len(hashes)
        bits = min(22, max(8, self.size.bit_length() + 1))
        self.shift = kind(8 * hashes.dtype.itemsize - bits)
        self.start = np.searchsorted(hashes >> self.shift, np.arange(1 << bits)).astype(np.int32)
        self.longest = int(np.bincount((hashes >> self.shift).astype(np.int64), minlength=1).max()) if self.size else 0

    def find(self, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where each hash stands, and whether it is there at all."""
        at = self.start[wanted >> self.shift]
        found = (self.hashes[at] == wanted) & (at < self.size)
        open_ = np.flatnonzero(~found)
        for step in range(1, self.longest):
            place = np.minimum(at[open_] + step, self.size)
            hit = (self.hashes[place] == wanted[open_]) & (place < self.size)
            at[open_[hit]], found[open_[hit]] = place[hit], True
            open_ = open_[~hit & (self.hashes[place] < wanted[open_])]
        return at, found
