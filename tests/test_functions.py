"""Column functions and metric expressions on small made-up rows, odd values included."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from binscope.functions import rounded_ratio, utc_month, whole_days, word_count
from binscope.operators import metrics
from binscope.operators.campaigns import category_root
from binscope.operators.encoding import dummy_columns, sorted_levels
from binscope.operators.scaling import fit_moments
from binscope.operators.splits import _fold_boundaries


def test_word_counts(spark):
    rows = [(None,), ("",), ("   ",), ("a  b",), ("a b",), ("a​b",), ("a\tb\nc　d",), ("a\u001fb",)]
    got = [r[0] for r in spark.createDataFrame(rows, "t string").select(word_count(F.col("t"))).collect()]
    assert got == [None, 0, 0, 2, 2, 1, 4, 2]


def test_month_and_durations_ignore_session_time_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame([(1612137600, 1614729600, 1609459200)], "l long, d long, c long")
        row = df.select(utc_month(F.col("l")), whole_days(F.col("d"), F.col("l")), whole_days(F.col("d"), F.col("c"))).collect()[0]
        assert tuple(row) == (2, 30, 61)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    diffs = spark.createDataFrame([(0, 86399), (0, 86400), (3600, 0)], "s long, e long")
    assert [r[0] for r in diffs.select(whole_days(F.col("e"), F.col("s"))).collect()] == [0, 1, -1]


def test_category_roots(spark):
    # Made-up category texts, including broken and slug-less ones.
    texts = ['{"slug":"games/dice"}', '{"id":1, "slug": "art"}', '{"slug":"film\\/shorts","id":2}', '{"id":3}', '{"slug":"ga', '{"slug":7}', None]
    df = spark.createDataFrame([(t,) for t in texts], "c string")
    assert [r[0] for r in df.select(category_root(F.col("c"))).collect()] == ["games", "art", "film", None, None, None, None]


def test_dummies_drop_first_level(spark):
    df = spark.createDataFrame([("a",), ("b",), ("c",), (None,)], "v string")
    levels = sorted_levels(df, "v")
    out = df.select(*dummy_columns(F.col("v"), levels, "v")).collect()
    assert levels == ["a", "b", "c"]
    assert [tuple(r) for r in out] == [(0.0, 0.0), (1.0, 0.0), (0.0, 1.0), (0.0, 0.0)]


def test_population_scaling(spark):
    df = spark.createDataFrame([(1.0, 5.0), (2.0, 5.0), (3.0, 5.0)], "x double, k double")
    m = fit_moments(df, ["x", "k"])
    got = [tuple(r) for r in df.select(m.scaled("x"), m.scaled("k")).collect()]
    assert [round(a, 6) for a, _ in got] == [-1.224745, 0.0, 1.224745]
    assert all(b == 0.0 for _, b in got)


def test_metric_example(spark):
    counts = spark.createDataFrame([(3, 1, 4, 2)], "tp long, fp long, tn long, fn long")
    row = counts.select(
        metrics.accuracy(), metrics.sensitivity(), metrics.specificity(), metrics.ppv(), metrics.npv(),
        metrics.balanced_accuracy(), metrics.f1(), metrics.bic(),
    ).collect()[0]
    assert [round(v, 6) for v in row] == [0.7, 0.6, 0.8, 0.75, 0.666667, 0.7, 0.666667, 26.231362]
    none = spark.createDataFrame([(0, 0, 5, 0)], "tp long, fp long, tn long, fn long")
    r = none.select(metrics.ppv(), metrics.f1(), metrics.balanced_accuracy(), metrics.sensitivity()).collect()[0]
    assert r[0] is None and r[1] == 0.0 and r[2] == 1.0 and r[3] is None


def test_fold_sizes_follow_positions():
    n0, n1, k = 37, 23, 15
    b0, b1 = _fold_boundaries(0, n0, k), _fold_boundaries(n0, n1, k)
    assert b0[-1] == n0 and b1[-1] == n1
    sizes1 = [b - a for a, b in zip([0] + b1[:-1], b1)]
    assert sizes1 == [sum(1 for p in range(n0, n0 + n1) if p % k == i) for i in range(k)]


@pytest.mark.parametrize("num,den,want", [(10.0, 4, 2.5), (0.125, 1, 0.12), (1.0, 0, None), (None, 3, None), (1.0, 3, 0.33)])
def test_rounded_ratio(spark, num, den, want):
    df = spark.createDataFrame([(num, den)], "n double, d long")
    assert df.select(rounded_ratio(F.col("n"), F.col("d"))).collect()[0][0] == want
