"""Licence statements in texts: phrases found word for word, and notices found by set similarity.

A notice is found wherever a block of text holds at least a given share of its distinct words,
so changed names, line breaks and small edits do not hide it. This is an exact set-similarity
join of all blocks with all notices. Words are ordered by how many texts hold them, rarest first.
A block that holds share t of a notice of m words must hold one of its m - ceil(t * m) + 1 rarest
words; only blocks with such a word are looked at. The number of notice words in a block, and how
many can still follow the first shared one in either order, rule out most of those before the
shared words are counted. None of these filters loses a match.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagmerge.llm.licence_notices import NOTICES, PHRASES
from tagmerge.llm.words import Words, add_columns, map_batches, separators, slices

#: Share of a notice's distinct words that a block must hold.
THRESHOLD = 0.8
#: All ASCII characters but letters and digits stand between words.
SEPARATORS = separators([*range(0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)])


def split(texts: Sequence[str] | pa.Array) -> Words:
    return Words(texts if isinstance(texts, pa.Array) else pa.array(texts, pa.string()), SEPARATORS, fold_case=True)


@dataclass(frozen=True)
class Notice:
    """A notice's distinct words as ranks, rarest first, and the length of the blocks it is sought in."""

    label: str
    ranks: np.ndarray
    length: int
    needed: int

    @property
    def prefix(self) -> np.ndarray:
        return self.ranks[: len(self.ranks) - self.needed + 1]


class Notices:
    """Notices ready for the join, given how many texts hold each of their words."""

    def __init__(self, notices: Sequence[tuple[str, str]], frequency: dict[int, int], threshold: float = THRESHOLD):
        words = split([text for _, text in notices])
        hashes = words.hashes()
        known = np.unique(hashes)
        rarest = sorted(range(len(known)), key=lambda i: (frequency.get(int(known[i].astype(np.int64)), 0), int(known[i])))
        self.hashes, self.rank = known, np.empty(len(known), dtype=np.int64)
        self.rank[rarest] = np.arange(len(known))
        self.notices = []
        for (label, _), begin, end in zip(notices, words.first, words.first[1:], strict=False):
            ranks = np.sort(self.rank[np.searchsorted(known, np.unique(hashes[begin:end]))])
            if len(ranks):
                self.notices.append(Notice(label, ranks, 2 * int(end - begin), max(1, math.ceil(threshold * len(ranks) - 1e-9))))

    def find(self, hashes: np.ndarray) -> list[tuple[str, int, int, float]]:
        """Label, first and last shared word, and share held, for each notice and block that match.

        A notice of n words is sought in blocks of 2n words that start every n words, so every
        passage of up to n words lies in one whole. The last block may be shorter.
        """
        at = np.searchsorted(self.hashes, hashes)
        at[at == len(self.hashes)] = 0
        place = np.flatnonzero(self.hashes[at] == hashes) if len(self.hashes) else np.zeros(0, np.int64)
        if not len(place):
            return []
        ranks, out = self.rank[at[place]], []
        for notice in self.notices:
            step = notice.length // 2
            begun = place[np.isin(ranks, notice.prefix)] // step  # a block begins here, and one a step before
            for block in np.unique(np.concatenate([begun, np.maximum(begun - 1, 0)])):
                low, high = np.searchsorted(place, (block * step, block * step + notice.length))
                held = np.unique(ranks[low:high])
                if len(held) < notice.needed:
                    continue
                first = np.isin(held, notice.prefix).argmax()
                after = len(notice.ranks) - np.searchsorted(notice.ranks, held[first])
                if min(len(held) - first, after) < notice.needed:
                    continue
                shared = np.isin(ranks[low:high], notice.ranks)
                count = len(np.unique(ranks[low:high][shared]))
                if count >= notice.needed:
                    own = place[low:high][shared]
                    out.append((notice.label, int(own[0]), int(own[-1]), count / len(notice.ranks)))
        return out


def word_frequency(docs: DataFrame, notices: Sequence[tuple[str, str]] = NOTICES) -> dict[int, int]:
    """In how many texts each word of the notices occurs, by its hash; no more rows than such words."""
    known = np.unique(split([text for _, text in notices]).hashes())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(known), dtype=np.int64)
        for batch in batches:
            for piece in slices(batch):
                words = split(piece.column("text"))
                hashes = words.hashes()
                at = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
                hits = np.flatnonzero(known[at] == hashes)
                text = np.searchsorted(words.first, hits, "right")
                counts += np.bincount(np.unique(text * len(known) + at[hits]) % len(known), minlength=len(known))
        yield pa.RecordBatch.from_arrays([pa.array(known.astype(np.int64)), pa.array(counts)], names=["word", "n"])

    if not len(known):
        return {}
    found = map_batches(docs.select("text"), run, "word LONG, n LONG")
    return dict(found.groupBy("word").agg(F.sum("n")).collect())


def scan(
    docs: DataFrame,
    notices: Sequence[tuple[str, str]] = NOTICES,
    phrases: dict[str, str] = PHRASES,
    threshold: float = THRESHOLD,
    keep_text: bool = True,
) -> DataFrame:
    """Add the licence statements of each text.

    - n_words: words of the text; n_base: places where a phrase's words stand one after the other;
      first_word, last_word: the smallest and greatest word number where one starts, else null
    - base_labels: labels of the phrases found; labels: those and the labels of the notices found;
      both distinct, sorted, joined by commas, and empty without any
    - score: the greatest share of a notice's words in a block that matches, 1 for a phrase, else 0
    - notices: label, first_word, last_word and share of every block that matches

    A null text is an empty one. Rows that repeat others are scanned alike. Columns of the input
    with these names are replaced. The notices are a short list that every task gets whole.
    """
    ready = Notices(notices, word_frequency(docs, notices), threshold)
    sought = [(label, split([phrase]).hashes()) for phrase, label in phrases.items()]
    names = [field.partition(" ")[0] for field in _FIELDS]

    def compute(texts: pa.Array) -> list:
        words = split(texts)
        hashes, first = words.hashes(), words.first
        counts = words.counts
        last_of_text = np.repeat(first[1:], counts)
        starts = [[] for _ in range(len(texts))]
        labels = [set() for _ in range(len(texts))]
        for label, phrase in sought:
            at = np.arange(max(0, len(hashes) - len(phrase) + 1))
            for n, word in enumerate(phrase):
                at = at[hashes[at + n] == word]
            at = at[at + len(phrase) <= last_of_text[at]] if len(at) else at
            for place, text in zip(at.tolist(), (np.searchsorted(first, at, "right") - 1).tolist(), strict=True):
                starts[text].append(place - int(first[text]))
                labels[text].add(label)
        rows = []
        for text, (own, base) in enumerate(zip(starts, labels, strict=True)):
            found = ready.find(hashes[first[text] : first[text + 1]])
            more = base | {label for label, *_ in found}
            score = 1.0 if base else max((share for *_, share in found), default=0.0)
            blocks = [dict(zip(("label", "first_word", "last_word", "share"), f, strict=True)) for f in found]
            rows.append((int(counts[text]), len(own), min(own, default=None), max(own, default=None),
                         ",".join(sorted(base)), ",".join(sorted(more)), score, blocks))
        types = [pa.int64()] * 4 + [pa.string()] * 2 + [pa.float64(), _BLOCKS]
        columns = zip(*rows, strict=True) if rows else [[]] * len(names)
        return [pa.array(list(c), t) for c, t in zip(columns, types, strict=True)]

    return add_columns(docs, ", ".join(_FIELDS), compute, keep_text=keep_text)


_FIELDS = [
    "n_words LONG", "n_base LONG", "first_word LONG", "last_word LONG", "base_labels STRING", "labels STRING", "score DOUBLE",
    "notices ARRAY<STRUCT<label: STRING, first_word: LONG, last_word: LONG, share: DOUBLE>>",
]
_BLOCKS = pa.list_(pa.struct([("label", pa.string()), ("first_word", pa.int64()), ("last_word", pa.int64()), ("share", pa.float64())]))
