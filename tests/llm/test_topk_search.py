"""Top-k search against a brute-force search."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from binscope.llm.topk_search import quantized, top_k


def brute_force(rows, k):
    out = []
    for own, (q, a) in enumerate(rows):
        if q % 10 == 0:
            scores = sorted((-sum(x * y for x, y in zip(a, b)), v) for other, (v, b) in enumerate(rows) if other != own and len(b) == len(a))
            out += [(q, rank + 1, v, -s) for rank, (s, v) in enumerate(scores[:k])]
    return sorted(out)


def test_matches_brute_force_with_ties_and_odd_rows(spark):
    rng = np.random.default_rng(1)
    good = {i: rng.integers(-2, 3, 4).tolist() for i in range(120)}
    good |= {i: [1, 1, 1, 1] for i in range(200, 240)}  # many equal vectors
    good |= {500: [2**40, 1, 0, 0], 510: [2**20 + 1, 1, 1, 1], 600: [5, 5], 601: [1, 2], 610: []}
    rows = [*good.items(), (3, good[3]), (7, [2, 2, 2, 2]), (7, [2, -2, 2, -2]), (20, [-2, 2, 2, 2]), (20, good[20])]  # ids that occur again
    odd = [(700, None), (None, [1, 1, 1, 1])]
    df = spark.createDataFrame([*rows, *odd], "vec_id long, vec array<long>")
    for block in (7, 4096):
        found = top_k(df, F.col("vec_id") % 10 == 0, 5, block_rows=block).collect()
        assert sorted(map(tuple, found)) == brute_force(rows, 5)
    assert top_k(df.limit(0), F.col("vec_id") % 10 == 0).count() == 0


def test_quantized_components(spark):
    rows = [([0.5, -0.001],), ([float("nan")],), ([None],), (None,), ([float("-inf"), 1.0],), ([],)]
    got = [r[0] for r in spark.createDataFrame(rows, "e array<float>").select(quantized(F.col("e"))).collect()]
    assert got == [[128, -1], None, None, None, None, []]
