"""Language identification and quality scores: exact statistics and held-out accuracy."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from binscope.llm.language_id import ORDER, ContextTrees, grams, language_of, learn_languages
from binscope.llm.quality import grow_trees, learn_quality, quality_of


def plain_log_probability(texts, text):
    """Code length of ``text`` by partial matching, from the definition."""
    pad, seen = b"\n" * ORDER, Counter()
    for t in texts:
        raw = pad + t.encode()
        seen.update((raw[i - o : i], raw[i]) for i in range(ORDER, len(raw)) for o in range(ORDER + 1))
    total = 0.0
    raw = pad + text.encode()
    for i in range(ORDER, len(raw)):
        for order in range(ORDER, -1, -1):
            after = {b: n for (c, b), n in seen.items() if c == raw[i - order : i]}
            whole = sum(after.values()) + len(after)
            if raw[i] in after:
                total += math.log(after[raw[i]] / whole)
                break
            total += math.log(len(after) / whole) if after else 0.0
        else:
            total -= math.log(256)
    return total


def test_code_lengths_are_exact():
    texts = {0: ["abra cadabra", "abc"], 1: ["zebra crossing"]}
    parts = [(l, *np.unique(grams(t), return_counts=True)) for l, ts in texts.items() for t in ts]
    language = np.concatenate([np.full(len(g), l) for l, g, _ in parts])
    trees = ContextTrees(["a", "z"], language, np.concatenate([g for _, g, _ in parts]), np.concatenate([n for _, _, n in parts]))
    for text in ("abra", "zebra cab", "qqq", "é"):
        got = trees.log_probabilities(grams(text)).sum(axis=0)
        assert got == pytest.approx([plain_log_probability(texts[l], text) for l in (0, 1)])


def test_languages_of_texts_not_learned_from(spark):
    rng = random.Random(4)
    words = {"en": ["the", "thing", "which", "and"], "de": ["der", "nicht", "schön", "und"]}
    rows = [(i, " ".join(rng.choices(words[l], k=12)), l) for i in range(200) for l in [rng.choice(["en", "de"])]]
    df = spark.createDataFrame([*rows, (900, None, "en"), (901, "x", None)], "doc_id long, text string, lang string")
    trees = learn_languages(df.where("doc_id % 2 = 0"), sample_texts=30)
    found = df.select("doc_id", "lang", language_of(trees, df)("text").alias("p")).where("doc_id % 2 = 1 and doc_id < 900").collect()
    assert all(r.lang == r.p.lang and r.p.score > 0.9 for r in found)
    odd = spark.createDataFrame([(None,), ("",), ("123 !!",), ("the thing " * 20_000,)], "text string")
    assert [r[0].lang for r in odd.select(language_of(trees, df)("text")).collect()] == ["und", "und", "und", "en"]
    untaught = learn_languages(df.limit(0))
    assert odd.select(language_of(untaught, df)("text").alias("p")).where("p.lang <> 'und'").count() == 0


def test_trees_learn_a_rule_of_two_columns():
    x = np.random.default_rng(0).random((4000, 5))
    y = ((x[:, 1] > 0.5) ^ (x[:, 3] > 0.3)).astype(float)
    scores = grow_trees(x[:3000], y[:3000]).scores(x[3000:])
    assert ((scores >= 0.5) == y[3000:]).mean() > 0.95
    assert grow_trees(x[:0], y[:0]).scores(x[:2]) == pytest.approx([0.5, 0.5])


def test_quality_of_texts_not_learned_from(spark):
    rng = random.Random(6)
    word = lambda: "".join(rng.choices("abcdefgh", k=rng.randint(2, 8)))
    rows = [(i, " ".join(word() + "!!" * (i % 2) for _ in range(40)), 1 - i % 2) for i in range(400)]
    df = spark.createDataFrame(rows, "doc_id long, text string, label int")
    extra = spark.createDataFrame([(1, None), (None, 1), (5000, 1)], "doc_id long, label int")
    trees = learn_quality(df.select("doc_id", "text"), df.where("doc_id < 300").select("doc_id", "label").union(extra))
    scored = df.where("doc_id >= 300").select("label", quality_of(trees, df)("text").alias("score"))
    assert scored.where((F.col("score") >= 0.5).cast("int") != F.col("label")).count() == 0
    odd = spark.createDataFrame([(None,), ("",), ("x" * 300_000,)], "text string").select(quality_of(trees, df)("text"))
    assert all(0 <= r[0] <= 1 for r in odd.collect())
