"""Models over all words, against dense NumPy versions of them."""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from binscope.operators import sparse
from binscope.plans import word_jobs
from tests.numeric import newton_logistic


@pytest.fixture(scope="module")
def pitches(spark, small_dir):
    """Words and labels of finished campaigns, and their 0/1 table, in plain Python."""
    order = ["scraped_at", "loaded_at", "source_file", "row_no"]
    rows = spark.read.parquet(f"{small_dir}/campaign_rows.parquet").toPandas().sort_values(order).drop_duplicates("campaign_id", keep="last")
    rows = rows[rows.state.isin(["successful", "failed"])]
    lower = lambda text: re.sub("[A-Z]", lambda m: m[0].lower(), text)
    held = [set(lower(f"{n or ''} {b or ''}").split()) for n, b in zip(rows.name, rows.blurb)]
    words = sorted(set().union(*held))
    place = {w: i for i, w in enumerate(words)}
    x = np.zeros((len(held), len(words)))
    for i, ws in enumerate(held):
        x[i, [place[w] for w in ws]] = 1
    return words, x, (rows.state == "successful").to_numpy().astype(float)


def test_word_model_is_the_minimum(spark, small_dir, pitches):
    words, x, y = pitches
    got = word_jobs.pitch_word_model(spark, small_dir).toPandas().set_index("word")
    assert len(got) == len(words) + 1
    expected = newton_logistic(x, y, 1.0, True, iters=12)
    overall = got[got.index.isna()].iloc[0]
    assert (overall.campaigns, overall.successful) == (len(y), y.sum()) and abs(overall.coefficient - expected[0]) < 1e-3
    got = got.loc[words]
    assert (got.campaigns == x.sum(axis=0)).all() and (got.successful == y @ x).all()
    assert np.abs(got.coefficient - expected[1:]).max() < 1e-4


def test_word_components_solve_the_covariance(spark, small_dir, pitches):
    words, x, _ = pitches
    got = word_jobs.pitch_word_components(spark, small_dir).toPandas()
    v = got.pivot(index="word", columns="component", values="loading").loc[words].to_numpy()
    found = got.groupby("component").variance.first().to_numpy()
    assert (got.groupby("component").variance.nunique() == 1).all()
    covariance = np.cov(x, rowvar=False)
    assert np.allclose(found, np.linalg.eigvalsh(covariance)[::-1][:10], rtol=0.01)
    assert np.abs(v.T @ v - np.eye(10)).max() < 1e-6
    assert (np.linalg.norm(covariance @ v - v * found, axis=0) <= 0.05 * found).all()
    assert (v.max(axis=0) >= -v.min(axis=0)).all()


def test_many_levels_are_numbered_in_order(spark, tmp_path):
    # Made-up rows: every row holds "all" and two of 100,000 other levels.
    n = 100_000
    name = lambda c: F.format_string("t%06d", c % n)
    rows = spark.range(n).select("id", F.array(F.lit("all"), name(F.col("id")), name(F.col("id") + 1)).alias("tags"))
    rows = rows.unionByName(spark.createDataFrame([(-1, []), (-2, None)], "id long, tags array<string>"))
    uses = rows.select(F.explode("tags").alias("tag")).groupBy("tag").agg(F.count("*").alias("uses"))
    levels = sparse.numbered_levels(uses.repartition(7), "tag", f"{tmp_path}/levels")
    found = {r.id: r.features for r in sparse.sparse_rows(rows, "tags", levels, "tag", "uses").collect()}
    assert found.pop(-1) == found.pop(-2) == []
    assert found == {i: sorted([0, i + 1, (i + 1) % n + 1]) for i in range(n)}


def test_few_levels_and_one_label(spark):
    # Made-up rows with three levels, one of them in every row.
    held = [[0], [0, 1], [0, 1, 2], [0, 2], [0]]
    rows = spark.createDataFrame([(h, int(i > 2)) for i, h in enumerate(held)], "features array<long>, label int")
    x = np.array([[float(j in h) for j in range(3)] for h in held])
    v, variances = sparse.leading_components(rows, 3)
    assert v.shape == (3, 3) and np.allclose(variances, np.linalg.eigvalsh(np.cov(x, rowvar=False))[::-1])
    coefficients, intercept = sparse.fit_logistic(rows, 3)
    assert np.allclose([intercept, *coefficients], newton_logistic(x, np.array([0, 0, 0, 1, 1.0]), 1.0, True), atol=1e-3)
    with pytest.raises(ValueError, match="both labels"):
        sparse.fit_logistic(rows.where("label = 0"), 3)
