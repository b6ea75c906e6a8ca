"""Jobs that fit many models at once, against NumPy fits of one model at a time."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from binscope.operators import joint_fits
from binscope.operators.joint_fits import Design, chosen_features, fit_together, judge
from binscope.operators.metrics import auc
from binscope.plans import components, validation
from binscope.plans.campaign_jobs import feature_matrix, holdout_split
from tests.numeric import newton_logistic

IDS = ["source_file", "row_no", "copy"]


@pytest.fixture(scope="module")
def sides(spark, small_dir):
    """The feature names, and (inputs, labels) of the fit and the test rows."""
    matrix = feature_matrix(spark, small_dir)
    rows = matrix.df.join(holdout_split(spark, small_dir).select(*IDS, "in_30"), IDS).toPandas()
    return matrix.features, *[(r[matrix.features].to_numpy(), r["label"].to_numpy(float)) for r in (rows[~rows.in_30], rows[rows.in_30])]


def test_penalized_fits_are_minima(spark):
    rng = np.random.default_rng(5)
    x = rng.normal(size=(300, 4))
    y = (x[:, 0] - x[:, 1] / 2 + rng.logistic(size=300) > 0.3).astype(int)
    groups = rng.integers(0, 3, 300)
    names = list("abcd")
    df = spark.createDataFrame([(int(g), int(t), *map(float, r)) for g, t, r in zip(groups, y, x)], ["g", "label", *names]).repartition(20)
    ridge = Design(chosen_features(names, ["a", "c"]), frozenset({0, 2}), C=0.5)
    lasso = Design(chosen_features(names, names), frozenset({0, 1, 2}), C=0.1, penalty="l1")
    models = fit_together(df, names, [ridge, lasso], "g")
    want = newton_logistic(x[groups != 1][:, [0, 2]], y[groups != 1].astype(float), 0.5, True)
    assert np.allclose([models[0].intercept, *models[0].coefficients], [want[0], want[1], 0, want[2], 0], atol=1e-8)

    w = models[1].coefficients
    p = 1 / (1 + np.exp(-(x @ w + models[1].intercept)))
    slope = 0.1 * x.T @ (p - y)
    assert abs((p - y).sum()) < 1e-7 and (w == 0).any() and (w != 0).any()
    assert np.allclose(slope[w != 0], -np.sign(w[w != 0]), atol=1e-7) and (np.abs(slope[w == 0]) <= 1).all()

    [(n, right, loss)] = judge(df, models[1:], [frozenset({1})], "g")
    at = groups == 1
    assert n == at.sum() and right == pytest.approx(((p > 0.5) == y)[at].mean())
    assert loss == pytest.approx(-np.log(np.where(y == 1, p, 1 - p))[at].mean())


def test_auc_counts_pairs(spark):
    rng = np.random.default_rng(1)
    rows = [(g, int(rng.integers(0, 2)), float(rng.integers(-9, 9)) / 3) for g in (1, 2) for _ in range(80)] + [(3, 1, 0.5)]
    found = {r["g"]: r["auc"] for r in auc(spark.createDataFrame(rows, "g int, label int, margin double"), ["g"]).collect()}
    for g in (1, 2):
        ones, zeros = ([m for h, y, m in rows if h == g and y == label] for label in (1, 0))
        assert found[g] == pytest.approx(np.mean([(a > b) + (a == b) / 2 for a in ones for b in zeros]))
    assert found[3] is None


def test_joint_feature_importance(spark, small_dir, sides):
    names, (x, y), (x_test, y_test) = sides
    rows = {r["left_out"]: r for r in validation.joint_feature_importance(spark, small_dir).collect()}
    assert len(rows) == 9
    for left_out, prefix in (("none", "-"), ("goal", "goal"), ("category", "category_"), ("staff_pick", "staff_pick_")):
        used = [i for i, n in enumerate(names) if not n.startswith(prefix)]
        b = newton_logistic(x[:, used], y, 1.0, True)
        m = b[0] + x_test[:, used] @ b[1:]
        row = rows[left_out]
        assert row["n_features"] == len(used) and row["accuracy"] == pytest.approx(((m > 0) == y_test).mean())
        assert row["log_loss"] == pytest.approx((np.logaddexp(0, m) - y_test * m).mean(), abs=1e-8)


def test_holdout_classifier(spark, small_dir, sides):
    _, (x, y), (x_test, y_test) = sides
    centred = x - x.mean(axis=0)
    top = np.linalg.svd(centred, full_matrices=False)[2][:20].T
    b = newton_logistic(centred @ top, y, 10.0, False)
    row = components.pca_logreg_holdout(spark, small_dir).first()
    right = [((z - x.mean(axis=0)) @ top @ b > 0) == t for z, t in ((x, y), (x_test, y_test))]
    assert tuple(row) == pytest.approx((len(y), len(y_test), right[0].mean(), right[1].mean()))


def test_tuned_model_is_refitted_and_can_be_read(spark, small_dir, sides):
    names, (x, y), (x_test, y_test) = sides
    terms = components.tune_refit_classifier(spark, small_dir)
    first = terms.first()
    model = components.read_model(terms)
    assert sorted(model.features) == sorted(names)
    w = np.array([model.coefficients[model.features.index(n)] for n in names])
    assert ((x_test @ w + model.intercept > 0) == y_test).mean() == pytest.approx(first["test_accuracy"])
    if first["penalty"] == "l2":
        centred = x - x.mean(axis=0)
        top = np.linalg.svd(centred, full_matrices=False)[2][:20].T
        b = newton_logistic(centred @ top, y, first["c"], first["fit_intercept"])
        assert np.allclose(w, top @ b[-20:], atol=1e-5)
    table = components.grid_search_pca_logreg(spark, small_dir).toPandas()
    assert len(table) == 16 and table.best.sum() == 1
    assert table[table.best].mean_test_accuracy.iloc[0] == pytest.approx(first["cv_accuracy"])


def test_l1_steps_are_exact_when_inputs_are_nearly_the_same():
    # Made-up Hessian of two inputs that differ little: plain coordinate descent creeps along their sum.
    draw = np.random.default_rng(8)
    z = draw.normal(0, 1, (4_000, 6))
    z[:, 1] = z[:, 0] + 1e-3 * z[:, 1]
    h, g, charged = z.T @ z, z.T @ draw.normal(0, 1, 4_000) - 3 * (z.T @ z)[:, 0], np.r_[0.0, np.ones(5)]
    new = joint_fits._l1_step(np.zeros(6), g, h, charged)
    slope = g + h @ new
    assert np.allclose((slope + charged * np.sign(new))[(new != 0)], 0, atol=1e-6)
    assert (np.abs(slope[new == 0]) <= charged[new == 0] + 1e-6).all()


def test_fits_of_large_tables_start_near_their_end(spark, monkeypatch):
    # Made-up rows with two inputs; the label follows the first one.
    rows = spark.range(4_000).select((F.col("id") % 5).cast("int").alias("fold"), F.randn(1).alias("a"), F.randn(2).alias("b"), F.rand(3).alias("r"))
    rows = rows.withColumn("label", (F.col("r") < 1 / (1 + F.exp(-2 * F.col("a")))).cast("int")).persist()
    designs = [joint_fits.Design(np.eye(3)[1:], frozenset(range(5)) - {k}, penalty=p) for k in range(2) for p in ("l1", "l2")]
    passes, sums = [], joint_fits._sums_per_model
    monkeypatch.setattr(joint_fits, "_sums_per_model", lambda *a: passes.append(1) or sums(*a))
    cold = joint_fits.fit_together(rows, ["a", "b"], designs, "fold")
    before = len(passes)
    monkeypatch.setattr(joint_fits, "START_ROWS", 1_000)
    warm = joint_fits.fit_together(rows, ["a", "b"], designs, "fold")
    assert len(passes) - before < before
    for x, y in zip(cold, warm):
        assert np.allclose(np.r_[x.intercept, x.coefficients], np.r_[y.intercept, y.coefficients], atol=1e-8)
