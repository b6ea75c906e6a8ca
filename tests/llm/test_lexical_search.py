"""Ranked search against a plain version that scores every document for every item."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from binscope.llm.lexical_search import top_documents

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def words(text):
    return TERM.findall(re.sub("[A-Z]", lambda c: c[0].lower(), text or ""))


def plain_ranking(docs, items, k):
    bags = [(doc, Counter(words(text))) for doc, text in docs]
    size, total = sum(bool(b) for _, b in bags), sum(b.total() for _, b in bags)
    df = Counter(w for _, b in bags for w in b)
    out = set()
    for item, text in items:
        scored = []
        for doc, bag in bags:
            m = 50 + 50 * bag.total() * size // max(total, 1)
            score = sum(math.floor(1000 * math.log((2 * size + 2) / (2 * df[w] + 1))) * (10**9 * bag[w] // (1000 * bag[w] + 20 * m)) for w in {*words(text)} if bag[w])
            if score and doc is not None:
                scored.append((-score, doc))
        out |= {(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scored)[:k], start=1)}
    return out


@pytest.fixture(scope="module")
def corpus():
    pick = random.Random(3)
    vocabulary = ["river", "River", "stone", "Éa", "éa", "x1", "light", "a_b", "中", "under", "the", "the", "the"]
    docs = [(i, " ,\x7f".join(pick.choices(vocabulary, k=pick.randrange(12)))) for i in range(300)]
    docs += [(1000 + i, "river stone river") for i in range(90)]  # copies that tie
    docs += [(7, "the stone"), (7, "the stone"), (2000, None), (2001, ""), (None, "river of light"), (2002, "light " * 3000)]
    items = [(1, "river STONE"), (2, "the éa, the light! river"), (3, "nowhere"), (4, None), (5, "中 x1 b"), (None, "under")]
    return docs, items


@pytest.mark.parametrize("k, block_bytes", [(50, 1 << 20), (3, 20)])
def test_ranking_equals_the_plain_version(spark, corpus, k, block_bytes):
    docs, items = corpus
    found = top_documents(
        spark.createDataFrame(docs, "doc_id long, text string").repartition(5),
        spark.createDataFrame(items, "item_id long, text string"),
        k,
        block_bytes=block_bytes,
    )
    rows = [tuple(r) for r in found.collect()]
    assert len(rows) == len(set(rows)) and set(rows) == plain_ranking(docs, items, k)


def test_empty_tables(spark, corpus):
    docs, items = spark.createDataFrame(corpus[0], "doc_id long, text string"), spark.createDataFrame(corpus[1], "item_id long, text string")
    assert top_documents(docs.limit(0), items).count() == top_documents(docs, items.limit(0)).count() == 0
