"""The byte-pair encoder against the tiktoken library."""

from __future__ import annotations

import os

import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from binscope.llm.byte_bpe import BytePairs, codec, read_ranks

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
FILE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")

with open(FILE, "rb") as f:
    RANKS = read_ranks(f.read())
PAIRS = BytePairs(RANKS)
LIBRARY = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=RANKS, special_tokens={})


@settings(max_examples=400, deadline=None)
@given(st.lists(st.text(st.sampled_from("aabest'''  \n\té1२日.!-lvrd 　x𝒳") | st.characters(codec="utf-8", max_codepoint=0x2FFF), max_size=30), max_size=4))
def test_same_ids_as_the_library(texts):
    ids = list(PAIRS.encode_all(texts))
    assert [x.tolist() for x in ids] == [LIBRARY.encode_ordinary(t) for t in texts]
    assert [PAIRS.decode(x) for x in ids] == [t.encode() for t in texts]


@pytest.mark.parametrize("text", ["a" * 3000, "=-" * 2000, " " * 900 + "x", "xkcdqz" * 300, "thequickbrown" * 200])
def test_long_pieces(text):
    assert next(PAIRS.encode_all([text])).tolist() == LIBRARY.encode_ordinary(text)


def test_columns_with_odd_rows(spark):
    encode, decode = codec(FILE)
    texts = [None, "", "It's  a\ntest", "It's  a\ntest", "<|endoftext|>"]
    df = spark.createDataFrame([(t,) for t in texts], "text string").select("text", encode("text").alias("ids"))
    rows = df.select("text", "ids", decode("ids").alias("raw")).collect()
    assert [r.ids for r in rows] == [LIBRARY.encode_ordinary(t or "") for t in texts]
    assert [bytes(r.raw) for r in rows] == [(t or "").encode() for t in texts]
    assert df.limit(0).select(decode("ids")).count() == 0
