"""The named corpus jobs over whole tables, against plain Python over the same rows."""

import hashlib
import os
import re
import zlib

import pytest

from tagmerge.llm import jobs
from tests.conftest import data_root

WORD = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module")
def folder():
    return f"{data_root()}/sf0.001"


@pytest.fixture(scope="module")
def texts(spark, folder):
    return {r.doc_id: r.text or "" for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()}


@pytest.mark.parametrize(
    ("job", "divisor", "held", "columns"),
    [
        (jobs.identify_languages, 5, 0, ["doc_id", "held_out", "lang_pred", "score", "rejected"]),
        (jobs.score_toxicity, 5, 0, ["doc_id", "held_out", "score", "predicted"]),
        (jobs.score_quality, 3, 1, ["doc_id", "held_out", "score", "predicted"]),
    ],
)
def test_predictions_cover_every_document_and_mark_the_held_out(spark, folder, texts, job, divisor, held, columns):
    found = job(spark, folder)
    assert found.columns == columns
    rows = found.collect()
    assert sorted(r.doc_id for r in rows) == sorted(texts)
    for r in rows:
        assert r.held_out == (zlib.crc32(str(r.doc_id).encode()) % divisor == held)
        assert 0 <= r.score <= 1
        if "predicted" in columns:
            assert r.predicted == int(r.score >= 0.5)


def test_repeated_passages_are_removed_word_by_word(spark, folder, texts):
    words, first = {i: WORD.findall(t) for i, t in texts.items()}, {}
    for i in sorted(words):
        for at in range(len(words[i]) - 49):
            first.setdefault(tuple(words[i][at : at + 50]), i)
    expected = {}
    for i, own in words.items():
        removed = set()
        for at in range(len(own) - 49):
            if first[tuple(own[at : at + 50])] < i:
                removed.update(range(at, at + 50))
        kept = " ".join(w for n, w in enumerate(own) if n not in removed)
        expected[i] = (len(own), len(removed), hashlib.sha256(kept.encode()).hexdigest())
    found = jobs.remove_repeated_passages(spark, folder).collect()
    assert len(found) == len(expected) and any(n for _, n, _ in expected.values())
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept_sha256) for r in found} == expected


def test_near_duplicates_match_a_comparison_of_all_pairs(spark, folder, texts):
    fold = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    sets = {}
    for i, text in texts.items():
        own = WORD.findall(text.translate(fold))
        sets[i] = {tuple(own[at : at + 5]) for at in range(max(1, len(own) - 4))} if own else set()
    group = {i: i for i in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            if a < b and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]) > 0 and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    found = jobs.group_near_duplicates(spark, folder).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in found} == {i: (len(s), group[i], group[i] == i) for i, s in sets.items()}


def test_byte_pairs_and_packing_keep_every_text_whole(spark, folder, texts):
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    decoded = {r.doc_id: r.decoded_sha256 for r in jobs.round_trip_byte_pairs(spark, folder).collect()}
    assert decoded == {i: hashlib.sha256(t.encode()).hexdigest() for i, t in texts.items()}
    ends, sequences = dict.fromkeys(texts, 0), {}
    for r in sorted(jobs.pack_documents(spark, folder).collect(), key=lambda r: (r.doc_id, r.piece)):
        assert r.start == ends[r.doc_id]
        ends[r.doc_id] += r.length
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    assert min(ends.values()) >= 1
    for members in sequences.values():
        end = 0
        for offset, length in sorted(members):
            assert offset == end
            end += length
        assert end <= 2048
