"""Splits of exact size and folds in hash order, against plain Python."""

from __future__ import annotations

import hashlib
import math

import pytest

from binscope.operators.splits import exact_split


def plain_split(rows, fraction, folds):
    rows = sorted(rows, key=lambda r: (hashlib.md5(f"9:{r[0]}:{r[1]}".encode()).hexdigest(), r))
    size, seen, out = math.ceil(round(fraction * len(rows), 9)), {}, {}
    for place, (a, b, label) in enumerate(rows):
        if place >= size:
            seen[label] = seen.get(label, -1) + 1
        out[a, b] = (label, place < size, seen[label] % folds if place >= size else None)
    return out


@pytest.mark.parametrize("fraction, bucket_rows", [(0.3, 100_000), (0.3, 5), (0.07, 40), (0.0, 50), (1.0, 50)])
def test_split_has_exact_size_for_any_identity(spark, fraction, bucket_rows):
    rows = [(f"k{i % 7}", i, "yes" if i % 3 else None if i % 2 else "no") for i in range(301)]
    df = spark.createDataFrame(rows, "kind string, number int, answer string").repartition(5)
    found = exact_split(df, ("kind", "number"), "answer", fraction, seed=9, folds=4, bucket_rows=bucket_rows)
    assert found.columns == ["kind", "number", "answer", "in_test", "fold"]
    assert {(r.kind, r.number): (r.answer, r.in_test, r.fold) for r in found.collect()} == plain_split(rows, fraction, 4)


def test_empty_table(spark):
    assert exact_split(spark.createDataFrame([], "id long, label int"), ("id",)).count() == 0
