import re
import zlib
from pathlib import Path
from types import SimpleNamespace

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tagmerge.llm import packing
from tagmerge.llm.words import free_kept, keep_for_next_task, map_batches
from tests.llm.test_byte_pairs import ODD, folder


@pytest.fixture(scope="module")
def tokenizer():
    return packing.read_tokenizer(f"{folder()}/word_bpe_49k.json")


def test_word_by_word_encoding_matches_whole_texts(tokenizer):
    whole = Tokenizer.from_file(f"{folder()}/word_bpe_49k.json")
    whole.encode_special_tokens = True
    texts = [*ODD, "ΟΔΟΣ Σ ς.\nÉcole é <|endoftext|> a\x1cb ́x", "Don't  DON'T'S"]
    for text, ids in zip(texts, tokenizer.encode_batch(texts), strict=True):
        assert np.frombuffer(ids, "<u4").tolist() == whole.encode(text, add_special_tokens=False).ids, text[:40]


@settings(max_examples=300, deadline=None)
@given(st.lists(st.text(st.one_of(st.characters(max_codepoint=0x24F), st.sampled_from("abcs' .,ÉßİÀ9½e\u0301Σ")), max_size=12), min_size=1, max_size=6))
def test_words_of_any_letters_encode_as_in_the_library(tokenizer, parts):
    text = " ".join(parts)
    expected = tokenizer.tokenizer.encode(text, add_special_tokens=False).ids
    assert np.frombuffer(tokenizer.encode_batch([text, "other"])[0], "<u4").tolist() == expected


@settings(max_examples=100, deadline=None)
@given(st.dictionaries(st.integers(1, 64), st.integers(1, 50)))
def test_a_plan_places_every_piece_once_without_gaps(counts):
    plan = packing.make_plan(counts, 64)
    held = {}
    for length, n in counts.items():
        sequence, offset = plan.place(np.full(n, length), np.arange(n))
        for s, o in zip(sequence, offset, strict=True):
            held.setdefault(int(s), []).append((int(o), length))
    assert sorted(held) == list(range(plan.sequences))
    for members in held.values():
        end = 0
        for offset, length in sorted(members):
            assert offset == end
            end += length
        assert end <= 64
    total = sum(length * n for length, n in counts.items())
    assert plan.sequences <= 2 * total / 64 + 1


def test_triples_close_gaps_exactly():
    assert packing.make_plan({10: 3, 3: 3, 2: 3, 1: 3}, 16).sequences == 3


def test_pack_keeps_all_tokens_of_odd_rows(spark, tokenizer):
    rows = [(1, None), (2, ""), (3, "word " * 5000), (4, "a b"), (4, "a b"), (None, "c")]
    docs = spark.createDataFrame([(*r, 7) for r in rows], "doc_id long, text string, length int").repartition(3)
    out = packing.pack(docs, tokenizer, keep_ids=True).toPandas()
    assert out.length.sum() == 1 + 1 + 5001 + 3 + 3 + 2
    long = out[out.doc_id == 3].sort_values("piece")
    assert long.start.tolist() == [0, 2048, 4096] and long.length.tolist() == [2048, 2048, 905]
    assert all(zlib.crc32(np.array(i, "<u4").tobytes()) == c for i, c in zip(out.ids, out.ids_crc32, strict=True))
    assert out.sequence_id.nunique() == 3
    assert packing.pack(docs.limit(0), tokenizer).count() == 0


def test_workers_free_remembered_tokens_before_other_work():
    freed = []
    keep_for_next_task("packing", lambda: freed.append("packing"))
    free_kept("packing")
    assert freed == []
    free_kept("passages")
    free_kept("passages")
    assert freed == ["packing"]


def test_tasks_give_unused_memory_back(spark):
    def held_mb():
        return int(re.search(r"VmRSS:\s+(\d+)", Path("/proc/self/status").read_text())[1]) / 1024

    kept = []

    def run(batches):
        chunks = [bytes([n % 256]) * 2000 for n in range(100_000)]
        kept.append(chunks[-1])  # what lies before it in memory is free, but not at the end
        del chunks
        yield from batches

    task = map_batches(SimpleNamespace(sparkSession=spark, mapInArrow=lambda task, schema: task), run, "n long")
    before = held_mb()
    assert list(task(iter([]))) == []
    assert held_mb() - before < 50
