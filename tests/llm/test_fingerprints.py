"""Sketches and edited texts against plain Python."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from binscope.llm.fingerprints import KEPT_SHARE, as_text, compared_with_next, containment, fingerprint, fingerprint_containment, from_text, merged, similarity, sketch, with_next_text
from binscope.llm.shingles import shingle_hashes


def text(first, last):
    return " ".join(f"w{i}" for i in range(first, last)).encode()


def test_estimates_are_near_the_truth():
    a, b, part = sketch(text(0, 9000)), sketch(text(3000, 12000)), sketch(text(500, 1500))
    assert similarity(a, b) == pytest.approx(0.5, abs=0.05)
    assert containment(part, a) == 1 and containment(a, part) == pytest.approx(1 / 9, abs=0.03)
    assert similarity(sketch(b""), sketch(None)) == 1 and similarity(sketch(b""), sketch(b"x")) == 0
    assert (from_text(as_text(a)) == a).all()


def test_sketches_keep_the_hashes_below_the_threshold():
    for raw in (text(0, 400), text(0, 6), b"one"):
        hashes = sorted({h >> 32 for h in shingle_hashes(raw, 5).tolist()})
        assert sketch(raw).tolist() == ([h for h in hashes if h < KEPT_SHARE * 2**32] or hashes[:1])


def test_merged_sketches_are_those_of_all_shingles():
    parts = [text(i, i + 5) for i in range(60)]  # one shingle each, most of them above the threshold
    together = sketch(parts[0])
    for number, part in enumerate(parts):
        together = merged(together, sketch(part))
        assert together.tolist() == sketch(text(0, number + 5)).tolist()


def test_shingles():
    assert len(shingle_hashes(b"a b  c\nd e F", 5)) == 2
    assert shingle_hashes(b"A b", 5).tolist() == shingle_hashes(b" a\tb ", 5).tolist()
    assert len(shingle_hashes(b"a b", 5)) == 1 and len(shingle_hashes(b" ", 5)) == 0


def test_next_and_edited_texts(spark):
    rows = [(i * 3 - 50, "é😀xyz"[: i % 6] * (i % 11)) for i in range(300)] + [(2**60 + 1, None), (2**60 + 2, "end " * 9)]
    df = spark.createDataFrame(rows, "doc_id long, text string").repartition(7).withColumn("range", F.lit(1))
    found = {r.doc_id: r for r in compared_with_next(df).collect()}
    assert len(found) == len(rows)
    for (doc, own), (_, following) in zip(rows, [*rows[1:], rows[0]]):
        own, following, row = own or "", following or "", found[doc]
        quarter = len(own) // 4
        assert (row.n_chars, row.edited) == (len(own), own[: len(own) - quarter] + following[:quarter])
        a, b, c = (sketch(t.encode()) for t in (own, row.edited, following))
        assert (row.fingerprint, row.edited_fingerprint, row.near_edited, row.near_next) == (as_text(a), as_text(b), similarity(a, b), similarity(a, c))


def test_one_python_function_compares_texts(spark):
    plan = compared_with_next(spark.createDataFrame([(1, "a")], "doc_id long, text string"))._jdf.queryExecution().executedPlan().toString()
    after_shuffle = plan[: plan.index("Exchange")]
    assert after_shuffle.count("MapInArrow") == 1 and "ArrowEvalPython" not in after_shuffle


def test_single_repeated_and_missing_rows(spark):
    df = spark.createDataFrame([(1, "a b c d")], "doc_id long, text string")
    assert with_next_text(df).first().next_text == "a b c d"
    assert with_next_text(df.union(df)).count() == 2
    assert with_next_text(df.limit(0)).count() == 0
    f = df.select(fingerprint("text").alias("f")).select(fingerprint_containment("f", "f")).first()
    assert f[0] == 1.0
