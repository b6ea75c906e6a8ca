"""The single-feature study: its folder, its tables, and its use on another table."""

from __future__ import annotations

import os
import tempfile

import numpy as np
import pytest
from binscope.operators.scaling import fit_moments


def rows_of(df) -> list[tuple]:
    return sorted(map(tuple, df.collect()), key=repr)


def files_below(folder: str) -> dict[str, float]:
    return {p: os.path.getmtime(p) for d, _, names in os.walk(folder) for p in (os.path.join(d, n) for n in names)}


def test_constant_features_have_no_deviation(spark):
    df = spark.createDataFrame([(0.1 + 0.2,)] * 1001, "x double").repartition(13)
    assert fit_moments(df, ["x"]).std["x"] == 0.0
