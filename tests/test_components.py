"""Component tables, scores and reports of whole jobs, against NumPy and the csv module."""

from __future__ import annotations

import csv
import io

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from binscope.operators.campaigns import campaign_recipe
from binscope.operators.features import feature_values
from binscope.plans import campaign_jobs, components, export_jobs
from binscope.sources.exports import ANALYSIS_COLUMNS
from tests.numeric import newton_logistic

IDS = ["source_file", "row_no", "copy"]


@pytest.fixture(scope="module")
def table(spark, small_dir):
    """(names, rows) of the standardized matrix, with each row's side of the hold-out split."""
    matrix = campaign_jobs.feature_matrix(spark, small_dir)
    rows = matrix.df.join(campaign_jobs.holdout_split(spark, small_dir).select(*IDS, "in_30"), IDS).toPandas()
    return matrix.features, rows.sort_values(IDS, ignore_index=True)


def test_component_tables(spark, small_dir, table):
    names, rows = table
    x = rows[names].to_numpy()
    values, vectors = np.linalg.eigh(np.cov(x.T))
    share = np.maximum(values[::-1], 0) / values.sum()

    ratios = components.pca_explained_variance(spark, small_dir).orderBy("component").toPandas()
    assert np.allclose(ratios.variance_ratio, share, atol=1e-9)
    assert np.allclose(ratios.cumulative_ratio, share.cumsum(), atol=1e-9)

    scores = components.pca_scores_labeled(spark, small_dir).toPandas().sort_values(IDS, ignore_index=True)
    assert scores[[*IDS, "label"]].equals(rows[[*IDS, "label"]])
    for c in (1, 2):
        want = (x - x.mean(axis=0)) @ vectors[:, -c]
        assert np.allclose(scores[f"pc{c}"], want * np.sign(want @ scores[f"pc{c}"]), atol=1e-7)

    size = dict(zip(names, np.abs(vectors[:, -2])))
    ranked = components.pca_loadings_ranked(spark, small_dir).orderBy("rank").toPandas()
    assert sorted(ranked.feature) == sorted(names) and list(ranked["rank"]) == list(range(1, len(names) + 1))
    assert np.allclose(ranked.abs_loading, [size[f] for f in ranked.feature], atol=1e-8)
    assert (np.diff(ranked.abs_loading) <= 1e-9).all()

    top = components.pca_top_loadings(spark, small_dir).orderBy("rank").toPandas()
    assert list(top.feature) == list(ranked.feature[:10])
    assert np.allclose(top.loading.abs(), ranked.abs_loading[:10])
    signed = np.corrcoef((x - x.mean(axis=0))[:, [names.index(f) for f in top.feature]] @ top.loading, scores.pc2)[0, 1]
    assert signed > 0


def test_finished_and_live_campaigns_are_scored(spark, small_dir, table):
    names, rows = table
    b = newton_logistic(rows[names].to_numpy(), rows.label.to_numpy(float), 1.0, True)
    margin = b[0] + rows[names].to_numpy() @ b[1:]
    found = components.logreg_predict(spark, small_dir).toPandas().sort_values(IDS, ignore_index=True)
    assert found[[*IDS, "label"]].equals(rows[[*IDS, "label"]])
    assert np.allclose(found.margin, margin, atol=1e-6) and np.allclose(found.probability, 1 / (1 + np.exp(-margin)), atol=1e-7)
    assert (found.prediction == (found.margin > 0)).all()

    # Live rows get their unscaled features as if they had failed, then the finished rows' scale.
    live = campaign_jobs.campaign_rows(spark, small_dir).where("state = 'live'").withColumn("state", F.lit("failed"))
    raw = feature_values(live, campaign_recipe())[0].toPandas().sort_values(IDS, ignore_index=True)
    moments = campaign_jobs.feature_moments(spark, small_dir).toPandas().set_index("feature")
    column = lambda n: raw[n] if n in raw else (raw.category == n.removeprefix("category_"))
    x = np.column_stack([(column(n).astype(float) - moments["mean"][n]) / (moments["std"][n] or np.inf) for n in names])
    want = pd.DataFrame({"source_file": raw.source_file, "row_no": raw.row_no, "p": 1 / (1 + np.exp(-b[0] - x @ b[1:]))})
    scored = components.score_live_campaigns(spark, small_dir).toPandas()
    assert len(scored) == len(want) > 0
    by = ["source_file", "row_no"]
    assert np.allclose(scored.sort_values(by).probability, want.sort_values(by).p, atol=1e-6)
    assert (scored.prediction == (scored.probability > 0.5)).all()


def test_holdout_report_and_sweep(spark, small_dir, table):
    names, rows = table
    fit, test = rows[~rows.in_30], rows[rows.in_30]
    mean = fit[names].mean().to_numpy()
    top = np.linalg.svd(fit[names].to_numpy() - mean, full_matrices=False)[2][:20].T
    x, z, y = (fit[names] - mean).to_numpy() @ top, (test[names] - mean).to_numpy() @ top, test.label.to_numpy()

    guess = z @ newton_logistic(x, fit.label.to_numpy(float), 10.0, False) > 0
    report = {r["entry"]: r for r in components.holdout_classification_report(spark, small_dir).collect()}
    assert set(report) == {"0", "1", "accuracy", "macro avg", "weighted avg"}
    for c in (0, 1):
        hit = ((guess == c) & (y == c)).sum()
        row = report[str(c)]
        assert (row["precision"], row["recall"], row["support"]) == pytest.approx((hit / (guess == c).sum(), hit / (y == c).sum(), (y == c).sum()))
    assert report["accuracy"]["f1"] == pytest.approx((guess == y).mean())

    b = newton_logistic(x, fit.label.to_numpy(float), 1.0, True)
    [row] = components.component_sweep(spark, small_dir).collect()
    assert tuple(row) == pytest.approx((20, ((b[0] + z @ b[1:] > 0) == y).mean()))


def test_headers_of_export_files(spark, small_dir):
    files = spark.read.parquet(f"{small_dir}/export_files.parquet").toPandas()
    found = {r["path"]: r for r in export_jobs.export_header_check(spark, small_dir).collect()}
    checked = 0
    for f in files[~files.is_dir].itertuples():
        if f.path not in found:
            assert not f.entry_name.endswith(".csv") or f.path != f"landing/{f.entry_name}"
            continue
        text = f.content.decode() if isinstance(f.content, bytes) else f.content
        header, *records = csv.reader(io.StringIO(text.removeprefix("\ufeff"), newline=""))
        missing = sorted(set(ANALYSIS_COLUMNS) - set(header))
        row = found[f.path]
        assert (row["n_columns"], row["missing"], row["ok"], row["n_records"]) == (len(header), missing, not missing, len(records))
        checked += 1
    assert checked == len(found) > 0
