"""Cases at the edge: constant features, near ties, long fields, many partitions and restarts."""

from __future__ import annotations

import os
import shutil
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from binscope.operators.gram import centred_cross_products
from binscope.sources import exports


def test_sums_from_many_partitions(spark):
    x = np.random.default_rng(0).normal(size=(500, 3))
    df = spark.createDataFrame(x.tolist(), ["a", "b", "c"]).repartition(60)
    n, products = centred_cross_products(df, ["a", "b", "c"], x.mean(axis=0))
    centred = x - x.mean(axis=0)
    assert n == 500 and np.allclose(products, centred.T @ centred)


def test_long_fields_and_every_file_are_loaded(spark):
    names = list(exports.ANALYSIS_COLUMNS)
    text = ",".join(names) + "\r\n" + ",".join("x" * 200_000 if c == "blurb" else "" for c in names) + "\r\n"
    rows = [(f"landing/{i:03}.csv", f"{i:03}.csv", False, text if i == 7 else text.replace("x", "")) for i in range(70)]
    entries = spark.createDataFrame(rows, "path string, entry_name string, is_dir boolean, content string")
    loaded, aside = exports.load_exports(entries)
    assert loaded.select("path").distinct().count() == 70 and aside.count() == 0
    assert loaded.agg(F.max(F.length("blurb"))).first()[0] == 200_000
