import os

import numpy as np
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from tagmerge.llm import byte_pairs


def folder() -> str:
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="module")
def codec():
    return byte_pairs.read_codec(f"{folder()}/byte_bpe_multi_50k.tiktoken")


@pytest.fixture(scope="module")
def reference(codec):
    return tiktoken.Encoding("own", pat_str=byte_pairs.PATTERN, mergeable_ranks=codec.ranks, special_tokens={})


ODD = [
    "", " ", "a", "\n\n  x", "it's we'll THEY'RE", "x" * 3000, "ab" * 700 + " end", "é" * 600, "日本語テキスト", "🙂👩‍👩‍👧 ok",
    "tab\tnbsp  em\x1c\x1d\x1f\x85", "1234567890 12,5 ½ ²", "a\r\n\r\nb   ", "#*$%&|<>" * 90, "ſK İ ẞ",
]


def test_matches_the_public_encoder_on_odd_texts(codec, reference):
    for text, ids in zip(ODD, codec.encode_batch(ODD), strict=True):
        assert np.frombuffer(ids, "<u4").tolist() == reference.encode_ordinary(text), text[:40]


@settings(max_examples=200, deadline=None)
@given(st.text(max_size=80))
def test_matches_the_public_encoder_and_decodes_exactly(codec, reference, text):
    ids = np.frombuffer(codec.encode_batch([text])[0], "<u4")
    assert ids.tolist() == reference.encode_ordinary(text)
    assert codec.decode(ids) == text.encode()


def test_long_pieces_merge_as_in_the_matrix(codec):
    rng = np.random.default_rng(3)
    for size in (2, 9, 40, 300):
        piece = bytes(rng.choice(list(b"aenrst"), size).tolist())
        assert codec._encode_long(piece) == codec._encode_matrix([piece], size + 3)[0]


def test_column_operators_keep_rows_and_other_columns(spark, codec):
    rows = [(1, None, "x"), (1, "", "y"), (None, "a b a b", None), (2, "a b a b", "z")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_tokens string")
    out = byte_pairs.round_trip(docs, codec).collect()
    assert [r.n_tokens for r in out] == [0, 0, 4, 4]
    assert out[2].decoded_sha256 == out[3].decoded_sha256 != out[0].decoded_sha256
    assert [r.token_ids for r in byte_pairs.encode(docs, codec).collect()][0] == []
    assert byte_pairs.round_trip(docs.limit(0), codec).count() == 0
