"""Tests for byte-pair encoding, using the ``tokenizers`` library as the reference."""

import os
import sys
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from riskweave.llm import bpe
from riskweave.llm.bpe import decode_tokens, encode_texts, load_codec
from riskweave.llm.jobs import TOKENIZER_FILE, load_default_codec
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_preserves_input_columns,
    table,
    with_clashing_columns,
)

FRAGMENTS = [
    "a",
    "aaa",
    " ",
    "  ",
    "\n",
    "'s",
    "'LL",
    "1",
    "²",
    "é",
    "\x1c",
    " ",
    "😀",
    "<|endoftext|>",
    "<|",
    ".",
]


@pytest.fixture(scope="module")
def codec():
    return load_default_codec()


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(str(Path(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)))


@settings(deadline=None, database=None, max_examples=300)
@given(
    text=st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=4), max_size=20).map(
        "".join
    )
)
def test_encode_matches_reference_and_round_trips(codec, library, text):
    encoded = codec.encode(pa.array([text.encode()]))
    assert encoded.to_pylist() == [library.encode(text, add_special_tokens=False).ids]
    assert codec.decode(encoded).to_pylist() == [text]


@settings(deadline=None, database=None)
@given(ids=st.lists(st.integers(0, 300) | st.integers(0, 50_300), max_size=12))
def test_decode_matches_reference(codec, library, ids):
    decoded = codec.decode(pa.array([ids], pa.list_(pa.int32())))
    assert decoded.to_pylist() == [library.decode(ids, skip_special_tokens=False)]


def test_encode_matches_reference_across_unicode_planes(codec, library, monkeypatch):
    monkeypatch.setattr(bpe, "CACHED_WORDS", 100)
    text = "".join(
        f"{chr(code_point)}'s "
        for code_point in range(0, sys.maxunicode, 37)
        if not 0xD800 <= code_point < 0xE000
    )
    encoded = codec.encode(pa.array([text.encode()]), cache := {})
    assert (
        encoded.to_pylist() == [library.encode(text, add_special_tokens=False).ids]
        and len(cache) <= 100
    )


def test_edge_case_rows_round_trip(spark, codec, library):
    documents_df = with_clashing_columns(
        table(spark, EDGE_CASE_ROWS), "token_ids", "decoded"
    )
    rows = decode_tokens(encode_texts(documents_df, codec), codec).collect()
    assert_preserves_input_columns(rows)
    assert [row.decoded for row in rows] == [text or "" for _, text in EDGE_CASE_ROWS]
    assert all(
        row.token_ids == library.encode(row.decoded, add_special_tokens=False).ids
        for row in rows
    )


def test_null_and_unknown_ids_are_skipped(spark, codec):
    token_ids_df = table(
        spark, [[None], [[]], [[64, None, -1, 10**6, 65]]], "token_ids array<int>"
    )
    assert [row.decoded for row in decode_tokens(token_ids_df, codec).collect()] == [
        None,
        "",
        "ab",
    ]


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        load_codec(Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
