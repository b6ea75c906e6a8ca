"""Scorers of the caller's own, beside the built-in metrics."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from binscope.operators.metrics import custom_metrics


def test_own_scorers_per_group(spark):
    pairs = {"a": [(1, 1), (1, 0), (0, 0), (0, 0), (0, 1)], None: [(1, 1), (0, 1)], "b": [(0, 0)]}
    rows = [(group, *pair) for group, found in pairs.items() for pair in found]
    scorers = {"error_rate": lambda a, p: F.avg((a != p).cast("double")), "cost": lambda a, p: F.sum(F.when((a == 1) & (p == 0), 5).otherwise(p))}
    found = {r["grp"]: r for r in custom_metrics(spark.createDataFrame(rows, "grp string, actual int, predicted int"), scorers, by=("grp",)).collect()}
    assert set(found) == set(pairs)
    for group, r in found.items():
        wrong = sum(a != p for a, p in pairs[group]) / len(pairs[group])
        assert r["error_rate"] == pytest.approx(wrong) and r["accuracy"] == pytest.approx(1 - wrong)
        assert r["cost"] == sum(5 if (a, p) == (1, 0) else p for a, p in pairs[group])
        assert (r["tp"], r["fp"], r["tn"], r["fn"]) == tuple(pairs[group].count(cell) for cell in ((1, 1), (0, 1), (0, 0), (1, 0)))
