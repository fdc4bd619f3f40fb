"""Byte-level BPE encoding and decoding in numpy matrices.

A text is split into pieces by a pattern and each piece is encoded by itself. The distinct
pieces of a slice are dealt into matrices of similar length, a row of byte tokens each. In
each round every row merges its leftmost pair of lowest rank; rows without a pair leave.
"""

from __future__ import annotations

import base64
import hashlib
import heapq
from dataclasses import dataclass, field
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from tagmerge.llm.hashes import SortedHashes
from tagmerge.llm.words import add_columns

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Pieces whose tokens a task remembers, at most; it then starts afresh.
REMEMBERED = 400_000
#: Longer pieces merge through a heap: a matrix would take time with the square of the length.
MATRIX_BYTES = 512
_MATRIX_CELLS = 1 << 20
_NONE = np.int32(2**31 - 1)


def _key(left: np.ndarray, right: np.ndarray, size: int) -> np.ndarray:
    """A different 32-bit value for each pair of tokens, spread evenly."""
    key = (left.astype(np.uint64) * np.uint64(size + 1) + right.astype(np.uint64)).astype(np.uint32)
    key = (key ^ (key >> np.uint32(16))) * np.uint32(0x45D9F3B)
    return key ^ (key >> np.uint32(15))


@dataclass
class BytePairCodec:
    """A vocabulary (bytes of each token, by rank) with its pair lookup."""

    tokens: list[bytes]
    pattern: str = PATTERN
    remembered: dict[str, bytes] = field(default_factory=dict)

    def __post_init__(self):
        if len(self.tokens) > 65_535:
            raise ValueError("pairs of more than 65,535 tokens do not fit the lookup")
        self.ranks = {t: i for i, t in enumerate(self.tokens)}
        pairs = [
            (self.ranks[t[:i]], self.ranks[t[i:]], rank)
            for t, rank in self.ranks.items()
            for i in range(1, len(t))
            if t[:i] in self.ranks and t[i:] in self.ranks
        ]
        left, right, rank = np.array(pairs, dtype=np.int64).reshape(-1, 3).T
        keys = _key(left, right, len(self.tokens))
        order = np.argsort(keys)
        self.pairs, self.merged = SortedHashes(keys[order]), np.append(rank[order], _NONE).astype(np.int32)
        self.bytes_ids = np.array([self.ranks[bytes([b])] for b in range(256)], dtype=np.int32)
        self.lengths = np.array([len(t) for t in self.tokens], dtype=np.int64)
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.data = np.frombuffer(b"".join(self.tokens), np.uint8)
        self.split = regex.compile(self.pattern).findall

    def __reduce__(self):
        return _codec, (tuple(self.tokens), self.pattern)

    def _pair_ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        at, found = self.pairs.find(_key(left, right, len(self.tokens)).ravel())
        return np.where(found, self.merged[at], _NONE).reshape(left.shape)

    def _encode_matrix(self, pieces: list[bytes], width: int) -> list[bytes]:
        """Tokens of pieces of at most `width` bytes, as little-endian 32-bit ids."""
        pad = len(self.tokens)
        sizes = np.array([len(p) for p in pieces])
        cells = np.frombuffer(b"".join(p.ljust(width, b"\0") for p in pieces), np.uint8).reshape(-1, width)
        ids = np.where(np.arange(width) < sizes[:, None], self.bytes_ids[cells], pad).astype(np.int32)
        ranks = self._pair_ranks(ids[:, :-1], ids[:, 1:])
        rows, out = np.arange(len(pieces)), [b""] * len(pieces)
        while len(rows):
            place = ranks.argmin(axis=1) if ranks.shape[1] else np.zeros(len(rows), np.int64)
            lowest = ranks[np.arange(len(rows)), place] if ranks.shape[1] else np.full(len(rows), _NONE)
            done = lowest == _NONE
            if done.any():
                sizes = (ids[done] != pad).sum(axis=1)
                for row, values, size in zip(rows[done], ids[done].astype("<u4"), sizes, strict=True):
                    out[row] = values[:size].tobytes()
                rows, ids, ranks, place, lowest = (x[~done] for x in (rows, ids, ranks, place, lowest))
                if not len(rows):
                    break
            # Merge, then close the gap: every row loses the cell after the merged one.
            each, columns = np.arange(len(rows)), np.arange(ids.shape[1])
            ids[each, place] = lowest
            ids = ids[columns != (place + 1)[:, None]].reshape(len(rows), -1)
            ranks = ranks[columns[:-1] != place[:, None]].reshape(len(rows), -1)
            after = np.flatnonzero(place < ranks.shape[1])
            ranks[after, place[after]] = self._pair_ranks(ids[after, place[after]], ids[after, place[after] + 1])
            before = np.flatnonzero(place > 0)
            ranks[before, place[before] - 1] = self._pair_ranks(ids[before, place[before] - 1], ids[before, place[before]])
        return out

    def _encode_long(self, piece: bytes) -> bytes:
        """The same merges in the same order, taken from a heap of (rank, place)."""
        tokens: list[bytes | None] = [bytes([b]) for b in piece]
        following, previous = list(range(1, len(piece) + 1)), list(range(-1, len(piece) - 1))
        rank = lambda i: self.ranks.get(tokens[i] + tokens[following[i]]) if following[i] < len(tokens) else None
        heap = [(r, i) for i in range(len(piece)) if (r := rank(i)) is not None]
        heapq.heapify(heap)
        while heap:
            r, i = heapq.heappop(heap)
            if tokens[i] is None or rank(i) != r:
                continue
            gone = following[i]
            tokens[i], tokens[gone], following[i] = tokens[i] + tokens[gone], None, following[gone]
            if following[i] < len(tokens):
                previous[following[i]] = i
            for j in (i, previous[i]):
                if j >= 0 and (r := rank(j)) is not None:
                    heapq.heappush(heap, (r, j))
        return np.array([self.ranks[t] for t in tokens if t is not None], dtype="<u4").tobytes()

    def _learn(self, pieces: list[str]) -> None:
        """Encode pieces that are not remembered yet."""
        buckets: dict[int, list[tuple[str, bytes]]] = {}
        for piece in pieces:
            data = piece.encode("utf-8", "surrogatepass")
            if data in self.ranks:
                self.remembered[piece] = self.ranks[data].to_bytes(4, "little")
            elif len(data) > MATRIX_BYTES:
                self.remembered[piece] = self._encode_long(data)
            else:
                width = len(data) + -len(data) % 4 if len(data) <= 32 else 1 << len(data).bit_length()
                buckets.setdefault(width, []).append((piece, data))
        for width, rows in buckets.items():
            step = max(1, _MATRIX_CELLS // width)
            for low in range(0, len(rows), step):
                part = rows[low : low + step]
                self.remembered.update(zip([p for p, _ in part], self._encode_matrix([d for _, d in part], width), strict=True))

    def encode_batch(self, texts: list[str]) -> list[bytes]:
        """Token ids of each text as little-endian unsigned 32-bit integers."""
        if len(self.remembered) > REMEMBERED:
            self.remembered.clear()
        split = [self.split(t) for t in texts]
        self._learn(list(set().union(*split) - self.remembered.keys()))
        return [b"".join(map(self.remembered.__getitem__, pieces)) for pieces in split]

    def decode(self, ids: np.ndarray) -> bytes:
        """The bytes that some token ids stand for."""
        lengths = self.lengths[ids]
        ends = np.cumsum(lengths)
        total = int(ends[-1]) if len(ends) else 0
        return self.data[np.repeat(self.starts[ids] - ends + lengths, lengths) + np.arange(total)].tobytes()


@lru_cache(maxsize=2)
def _codec(tokens: tuple[bytes, ...], pattern: str) -> BytePairCodec:
    """One codec per vocabulary and Python worker, so that tasks share what it remembers."""
    return BytePairCodec(list(tokens), pattern)


def read_codec(path: str, pattern: str = PATTERN) -> BytePairCodec:
    """Read a rank file: a base64 token and its rank on each line, ranks from 0."""
    with open(path, "rb") as lines:
        ranks = {int(rank): base64.b64decode(token) for token, rank in map(bytes.split, lines)}
    return BytePairCodec([ranks[i] for i in range(len(ranks))], pattern)


def encode(docs: DataFrame, codec: BytePairCodec, keep_text: bool = True) -> DataFrame:
    """Add `token_ids` to every row. A null text has the tokens of an empty one: none."""
    shared = docs.sparkSession.sparkContext.broadcast(codec)

    def compute(texts: pa.Array) -> list:
        ids = shared.value.encode_batch([t or "" for t in texts.to_pylist()])
        return [pa.array([np.frombuffer(i, "<u4").astype(np.int32) for i in ids], pa.list_(pa.int32()))]

    return add_columns(docs, "token_ids array<int>", compute, keep_text=keep_text)


def round_trip(docs: DataFrame, codec: BytePairCodec) -> DataFrame:
    """Encode every text, decode the ids again, and add a digest of both in place of the text.

    `n_tokens` counts the ids, `ids_sha256` is the digest of the ids as little-endian 32-bit
    integers, `decoded_sha256` that of the decoded bytes: the digest of the UTF-8 text.
    """
    shared = docs.sparkSession.sparkContext.broadcast(codec)

    def compute(texts: pa.Array) -> list:
        codec = shared.value
        encoded = codec.encode_batch([t or "" for t in texts.to_pylist()])
        decoded = (codec.decode(np.frombuffer(i, "<u4")) for i in encoded)
        return [
            pa.array([len(i) // 4 for i in encoded], pa.int64()),
            pa.array([hashlib.sha256(i).hexdigest() for i in encoded], pa.string()),
            pa.array([hashlib.sha256(d).hexdigest() for d in decoded], pa.string()),
        ]

    return add_columns(docs, "n_tokens long, ids_sha256 string, decoded_sha256 string", compute, keep_text=False)
