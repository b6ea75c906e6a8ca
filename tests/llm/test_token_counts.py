"""Token counts against the tokenizers library."""

from __future__ import annotations

import json
import os
import random
import time

import pytest
from tokenizers import Tokenizer

from binscope.llm.token_counts import read_vocabulary, token_counter

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def counts():
    with open(FILE, "rb") as f:
        return read_vocabulary(f.read())


def test_counts_equal_the_library(counts):
    library, pick = Tokenizer.from_file(FILE), random.Random(5)
    pieces = ["the", " river", "'s", "'ll", " ", "\n", "\t", "é", "中文", "\U0001f600", "1", "²", "_", "!?", "\x00", "​", "<|endoftext|>", "<|end", "́"]
    texts = ["".join(pick.choices(pieces, k=pick.randrange(60))) for _ in range(3000)]
    texts += ["", "a" * 5000, "".join(pick.choices("abcde", k=5000)), " " * 999, "<|endoftext|>"]
    assert [counts.of_text(t) for t in texts] == [len(e.ids) for e in library.encode_batch(texts, add_special_tokens=False)]


def test_long_words_take_time_near_their_length(counts):
    word = "".join(random.Random(6).choices("abcdefgh", k=200_000))
    began = time.perf_counter()
    counts.of_text(word)
    assert time.perf_counter() - began < 10


def test_other_vocabularies_are_refused():
    with open(FILE, "rb") as f:
        changed = json.load(f) | {"normalizer": {"type": "Lowercase"}}
    with pytest.raises(ValueError):
        read_vocabulary(json.dumps(changed).encode())


def test_column(spark):
    df = spark.createDataFrame([("a b",), (None,), ("",)], "text string")
    assert [r[0] for r in df.select(token_counter(FILE)("text")).collect()] == [2, 0, 0]
