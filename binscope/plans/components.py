"""Component study and logistic models of campaign success.

Principal components of the standardized matrix, a 20-component logistic
classifier trained on the 70% side of the hold-out split, its grid search,
and a whole-matrix logistic model that scores live campaigns.
"""

from __future__ import annotations

import itertools
import math

import numpy as np
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from binscope.operators import splits
from binscope.operators.campaigns import IDENTITY
from binscope.operators.features import FeatureMatrix, Recipe, score_rows
from binscope.operators.joint_fits import Design, fit_alone, fit_together, judge
from binscope.operators.logreg import LogisticModel, accuracy_of, fit_newton
from binscope.operators.metrics import classification_report, confusion_counts
from binscope.operators.pca import (
    PcaModel,
    components_table,
    explained_variance_table,
    fit_pca,
    fit_pca_without_each,
    ranked_loadings,
)
from binscope.plans.campaign_jobs import campaign_rows, feature_matrix, stored_feature_matrix
from binscope.plans.screens import leaderboard, screen
from binscope.session import new_run_folder, write_table

N_COMPONENTS = 20
LOADING_COMPONENT = 2
TOP_LOADINGS = 10
HOLDOUT_C = 10.0
GRID_FOLDS = 5
GRID = {"penalty": ["l1", "l2"], "fit_intercept": [True, False], "C": [0.001, 0.01, 1.0, 10.0]}


def _matrix(spark: SparkSession, data_dir: str) -> FeatureMatrix:
    m = feature_matrix(spark, data_dir)
    return m.with_columns(m.df.persist(StorageLevel.MEMORY_AND_DISK))


# ---------------------------------------------------------------- exploration


def pca_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every component's eigenvalue and signed unit loadings."""
    m = _matrix(spark, data_dir)
    return components_table(spark, fit_pca(m.df, m.features))


def pca_explained_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of variance of each component and the running total."""
    m = _matrix(spark, data_dir)
    return explained_variance_table(spark, fit_pca(m.df, m.features))


def labelled_scores(matrix: FeatureMatrix, model: PcaModel) -> DataFrame:
    return model.scores(matrix.df, 2, [*IDENTITY, "label"])


def pca_scores_labeled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every kept row on the first two components, with its success label."""
    m = _matrix(spark, data_dir)
    return labelled_scores(m, fit_pca(m.df, m.features))


def pca_loadings_ranked(spark: SparkSession, data_dir: str) -> DataFrame:
    """All features by decreasing absolute loading on the second component."""
    m = _matrix(spark, data_dir)
    return ranked_loadings(spark, fit_pca(m.df, m.features), LOADING_COMPONENT).drop("loading")


def top_loadings(spark: SparkSession, model: PcaModel) -> DataFrame:
    ranked = ranked_loadings(spark, model, LOADING_COMPONENT)
    return ranked.where(F.col("rank") <= TOP_LOADINGS).select("rank", "feature", "loading")


def pca_top_loadings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten largest absolute loadings on the second component, signs kept."""
    m = _matrix(spark, data_dir)
    return top_loadings(spark, fit_pca(m.df, m.features))


# ---------------------------------------------------------------- whole-matrix model


def whole_matrix_model(matrix: FeatureMatrix, C: float = 1.0) -> LogisticModel:
    return fit_newton(matrix.df, matrix.features, C=C, fit_intercept=True)


def logreg_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Intercept and coefficients of the L2 (C = 1) logistic model on all features."""
    m = _matrix(spark, data_dir)
    return whole_matrix_model(m).terms(spark)


def logreg_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Margin, probability and hard label of every kept row under that model."""
    m = _matrix(spark, data_dir)
    model = whole_matrix_model(m)
    return model.predict(m.df, [*IDENTITY, "label"])


def live_rows(rows: DataFrame, recipe: Recipe) -> DataFrame:
    """Rows of running campaigns that have all that the model needs."""
    return rows.where((F.col("state") == F.lit("live")) & recipe.complete())


def live_scores(matrix: FeatureMatrix, model: LogisticModel, rows: DataFrame) -> DataFrame:
    """Probability and prediction of live rows, standardized like the kept rows."""
    keep = ["source_file", "row_no", "campaign_id"]
    return model.predict(score_rows(live_rows(rows, matrix.recipe), matrix, keep), keep).drop("margin")


def score_live_campaigns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chance of success of live campaigns under the finished-campaign model.

    The scores are written as a table.
    """
    m = _matrix(spark, data_dir)
    scores = live_scores(m, whole_matrix_model(m), campaign_rows(spark, data_dir))
    return write_table(scores, f"{new_run_folder(spark, 'score_live_campaigns')}/live_scores")


# ---------------------------------------------------------------- hold-out classifier


def _sides(matrix: FeatureMatrix) -> tuple[DataFrame, DataFrame]:
    sided = splits.holdout_split(matrix.df).persist(StorageLevel.MEMORY_AND_DISK)
    return sided.where(~F.col("in_30")), sided.where(F.col("in_30"))


def component_scores(model: PcaModel, df: DataFrame, k: int) -> tuple[DataFrame, list[str]]:
    scored = model.scores(df, k, [*IDENTITY, "label"]).persist(StorageLevel.MEMORY_AND_DISK)
    return scored, [f"pc{c}" for c in range(1, k + 1)]


def holdout_classifier(matrix: FeatureMatrix):
    """PCA on fit rows, 20 scores, C = 10 logistic fit without intercept."""
    fit_rows, test_rows = _sides(matrix)
    pca = fit_pca(fit_rows, matrix.features)
    fit_scores, names = component_scores(pca, fit_rows, N_COMPONENTS)
    test_scores, _ = component_scores(pca, test_rows, N_COMPONENTS)
    model = fit_alone(fit_scores, names, C=HOLDOUT_C, fit_intercept=False)
    return model, fit_scores, test_scores, pca


def holdout_accuracy(spark: SparkSession, model: LogisticModel, fit_scores: DataFrame, test_scores: DataFrame) -> DataFrame:
    n_fit, train_acc = accuracy_of(model, fit_scores)
    n_test, test_acc = accuracy_of(model, test_scores)
    return spark.createDataFrame(
        [(n_fit, n_test, train_acc, test_acc)],
        "n_fit bigint, n_test bigint, train_accuracy double, test_accuracy double",
    )


def pca_logreg_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and test accuracy of the 20-component classifier."""
    model, fit_scores, test_scores, _ = holdout_classifier(_matrix(spark, data_dir))
    return holdout_accuracy(spark, model, fit_scores, test_scores)


def holdout_report(model: LogisticModel, test_scores: DataFrame) -> DataFrame:
    pred = model.predict(test_scores, ["label"]).select(F.col("label").alias("actual"), F.col("prediction").alias("predicted"))
    return classification_report(confusion_counts(pred))


def holdout_classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classification report of the 20-component classifier on its test rows."""
    model, _, test_scores, _ = holdout_classifier(_matrix(spark, data_dir))
    return holdout_report(model, test_scores)


def sweep(spark: SparkSession, matrix: FeatureMatrix, ks: tuple[int, ...] = (N_COMPONENTS,)) -> DataFrame:
    fit_rows, test_rows = _sides(matrix)
    pca = fit_pca(fit_rows, matrix.features)
    kmax = min(max(ks), len(matrix.features))
    fit_scores, _ = component_scores(pca, fit_rows, kmax)
    test_scores, _ = component_scores(pca, test_rows, kmax)
    out = []
    for k in ks:
        names = [f"pc{c}" for c in range(1, min(k, kmax) + 1)]
        model = fit_alone(fit_scores, names, C=1.0, fit_intercept=True)
        out.append((int(k), accuracy_of(model, test_scores)[1]))
    return spark.createDataFrame(out, "k int, test_accuracy double")


def component_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test accuracy of a default classifier (C = 1, intercept) per component count."""
    return sweep(spark, _matrix(spark, data_dir))


# ---------------------------------------------------------------- grid search


def grid_candidates() -> list[dict]:
    """The settings to try, as arguments of ``Design``."""
    return [dict(zip(GRID, values)) for values in itertools.product(*GRID.values())]


def grid_search(matrix: FeatureMatrix, folds: int = GRID_FOLDS) -> list[list[float]]:
    """Held-out accuracies of every candidate over stratified folds of the fit rows.

    Each fold has its own components, from its training rows. All candidates of
    all folds are fitted together.
    """
    fit_rows, _ = _sides(matrix)
    folded = splits.stratified_folds(fit_rows, k=folds).persist(StorageLevel.MEMORY_AND_DISK)
    designs, held_out = [], []
    components = fit_pca_without_each(folded, matrix.features, "fold")
    for fold in range(folds):
        others = frozenset(range(folds)) - {fold}
        scores = components[fold].score_weights(N_COMPONENTS)
        designs += [Design(scores, others, **candidate) for candidate in grid_candidates()]
        held_out += [frozenset({fold})] * len(grid_candidates())
    models = fit_together(folded, matrix.features, designs, "fold")
    accuracy = [a for _, a, _ in judge(folded, models, held_out, "fold")]
    folded.unpersist()
    return [accuracy[c :: len(grid_candidates())] for c in range(len(grid_candidates()))]


def grid_table(spark: SparkSession, accuracies: list[list[float]]) -> DataFrame:
    """One row per candidate: mean and deviation of its accuracy over folds, rank and the best flag."""
    rows = [(i, c["penalty"], c["fit_intercept"], float(c["C"]), a) for i, (c, a) in enumerate(zip(grid_candidates(), accuracies))]
    table = spark.createDataFrame(rows, "candidate int, penalty string, fit_intercept boolean, C double, accuracy array<double>")
    scored = table.withColumn("accuracy", F.explode("accuracy")).groupBy("candidate", "penalty", "fit_intercept", "C").agg(
        F.avg("accuracy").alias("mean_test_accuracy"), F.stddev_pop("accuracy").alias("std_test_accuracy")
    )
    order = Window.orderBy(F.col("mean_test_accuracy").desc(), "candidate")
    return scored.withColumn("rank", F.row_number().over(order).cast("int")).withColumn("best", F.col("rank") == 1)


def grid_search_pca_logreg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Penalty, intercept and C of the 20-component classifier by 5-fold accuracy."""
    return grid_table(spark, grid_search(_matrix(spark, data_dir)))


def refit_best(matrix: FeatureMatrix, accuracies: list[list[float]]) -> DataFrame:
    """The best candidate refitted on all fit rows, one row per term over the standardized features."""
    means = [math.fsum(a) / len(a) for a in accuracies]
    best = max(range(len(means)), key=means.__getitem__)
    chosen = grid_candidates()[best]
    sided = splits.holdout_split(matrix.df).withColumn("side", F.col("in_30").cast("int")).persist(StorageLevel.MEMORY_AND_DISK)
    scores = fit_pca(sided.where("side = 0"), matrix.features).score_weights(N_COMPONENTS)
    models = fit_together(sided, matrix.features, [Design(scores, frozenset({0}), **chosen)], "side")
    [(_, test_accuracy, _)] = judge(sided, models, [frozenset({1})], "side")
    sided.unpersist()
    return models[0].terms(matrix.df.sparkSession).select(
        "*",
        F.lit(chosen["penalty"]).alias("penalty"),
        F.lit(chosen["fit_intercept"]).alias("fit_intercept"),
        F.lit(float(chosen["C"])).alias("c"),
        F.lit(means[best]).alias("cv_accuracy"),
        F.lit(test_accuracy).alias("test_accuracy"),
    )


def tune_refit_classifier(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """The tuned 20-component classifier as terms over the features, with its scores.

    The model is written to ``path`` (a folder of its own if none is given), from
    where ``read_model`` gets it for scoring.
    """
    matrix = _matrix(spark, data_dir)
    path = path or f"{new_run_folder(spark, 'tune_refit_classifier')}/model"
    return write_table(refit_best(matrix, grid_search(matrix)), path)


def read_model(terms: DataFrame) -> LogisticModel:
    """The model in a table of terms, as ``tune_refit_classifier`` and ``logreg_fit`` return it."""
    found = {r["term"]: r["coefficient"] for r in terms.select("term", "coefficient").collect()}
    intercept = found.pop("intercept")
    return LogisticModel(list(found), np.array(list(found.values())), intercept)


# ---------------------------------------------------------------- study


def pca_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """The component study end to end; returns the balanced screen's leaderboard.

    Writes the feature table; variance ratios, labelled scores and top
    loadings; grid-search scores per candidate; hold-out accuracies and the
    classification report; and the balanced screen's score table.
    """
    folder = new_run_folder(spark, "pca_study")
    matrix = stored_feature_matrix(spark, data_dir, folder)
    pca = fit_pca(matrix.df, matrix.features)
    write_table(explained_variance_table(spark, pca), f"{folder}/variance_ratios")
    write_table(labelled_scores(matrix, pca), f"{folder}/labelled_scores")
    write_table(top_loadings(spark, pca), f"{folder}/top_loadings")
    write_table(sweep(spark, matrix), f"{folder}/component_sweep")
    accuracies = grid_search(matrix)
    write_table(grid_table(spark, accuracies), f"{folder}/grid_search")
    write_table(refit_best(matrix, accuracies), f"{folder}/tuned_model")
    model, fit_scores, test_scores, _ = holdout_classifier(matrix)
    write_table(holdout_accuracy(spark, model, fit_scores, test_scores), f"{folder}/holdout_accuracy")
    write_table(holdout_report(model, test_scores), f"{folder}/classification_report")
    _, table = screen(matrix, "balanced")
    table = write_table(table, f"{folder}/balanced_score_table")
    return write_table(leaderboard(table), f"{folder}/leaderboard")
