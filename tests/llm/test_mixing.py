"""Mixing sources against the same rule in plain Python."""

from __future__ import annotations

import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from binscope.llm.mixing import cyclic_weights, mix_sources, word_count, write_out_copies

ROWS = [
    *[(i, "word " * (i % 7 + 1), "big") for i in range(60)],
    *[(100 + i, "a b c\td", "Small") for i in range(4)],
    *[(200 + i, "x " * 50, None) for i in range(5)],
    (300, "", "empty"),
    (301, None, "empty"),
    (302, "one two", ""),
    (303, "long " * 40_000, "long"),
    (302, "one two", ""),
]
SCHEMA = "doc_id long, text string, source string"


def expected_targets(rows):
    size = defaultdict(int)
    for _, text, source in rows:
        size[source] += len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))
    weight = {s: i % 3 + 1 for i, s in enumerate(sorted(size, key=lambda s: (s is None, s)))}
    total, capped = sum(size.values()), set()
    while True:
        free = sum(w for s, w in weight.items() if s not in capped) or 1
        left = total - sum(3 * size[s] for s in capped)
        over = {s for s in size if s not in capped and left * weight[s] / free >= 3 * size[s]}
        if not over:
            return {s: 3 * size[s] if s in capped else left * weight[s] / free for s in size}, size
        capped |= over


def mixed(spark, rows):
    docs = spark.createDataFrame(rows, SCHEMA).withColumn("mix", F.lit("taken name"))
    return mix_sources(docs, cyclic_weights(docs), word_count(F.col("text")))


def test_sources_meet_their_targets(spark):
    targets, sizes = expected_targets(ROWS)
    rows = mixed(spark, ROWS).collect()
    assert len(rows) == len(ROWS)
    taken = defaultdict(int)
    for r in rows:
        taken[r.source] += r.mix.taken
        assert 0 <= r.mix.taken <= 3 * r.mix.size
        assert r.mix.source_size == sizes[r.source]
        assert r.mix.target == pytest.approx(targets[r.source])
    for source, words in taken.items():
        assert abs(words - targets[source]) <= 0.5
    assert sorted(mixed(spark, ROWS).select("doc_id", "mix").collect()) == sorted((r.doc_id, r.mix) for r in rows)


def test_copies_are_written_out(spark):
    out = mixed(spark, ROWS)
    wanted = sum(r.mix.copies for r in out.collect())
    written = write_out_copies(out)
    assert written.columns == ["doc_id", "text", "source"]
    assert written.count() == wanted > 0


def test_empty_table(spark):
    assert mixed(spark, []).count() == 0
