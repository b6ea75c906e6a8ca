"""Cross-validation of any models on the same folds.

A model is a function that takes ``FoldedRows`` and returns one column: for every
row the prediction (1 or 0) of the model fitted without that row's fold. So a
model fits all its folds in whatever passes suit it, and all models together are
judged in one more pass.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from binscope.operators.joint_fits import Design, chosen_features, fit_together
from binscope.operators.metrics import confusion_counts
from binscope.operators.pca import fit_pca_without_each
from binscope.operators.screening import fit_centered, fold_scores, score_table, value_counts


@dataclass(frozen=True)
class FoldedRows:
    """Rows with ``fold``, ``label`` (0 or 1) and feature columns; persisted, as every model reads them."""

    df: DataFrame
    features: list[str]

    def label_counts(self) -> dict[int, tuple[int, int]]:
        """Rows of label 0 and of label 1 in every fold."""
        rows = self.df.groupBy("fold").agg(F.count_if(F.col("label") == 0), F.count_if(F.col("label") == 1)).collect()
        return {fold: (zeros, ones) for fold, zeros, ones in sorted(rows)}

    def training_counts(self) -> dict[int, tuple[int, int]]:
        """Rows of label 0 and of label 1 outside every fold."""
        own = self.label_counts()
        total = [sum(n) for n in zip(*own.values())]
        return {fold: (total[0] - zeros, total[1] - ones) for fold, (zeros, ones) in own.items()}


Model = Callable[[FoldedRows], Column]


def by_fold(predictions: Mapping[int, Column]) -> Column:
    """Each row's prediction by the model that its fold was held out from."""
    return F.coalesce(*[F.when(F.col("fold") == fold, p) for fold, p in predictions.items()])


def _fitted(rows: FoldedRows, designs: dict[int, Design]) -> Column:
    models = fit_together(rows.df, rows.features, list(designs.values()), "fold")
    return by_fold({fold: (m.margin() > 0).cast("int") for fold, m in zip(designs, models)})


def logistic(C: float = 1.0, balanced: bool = False) -> Model:
    """L2-regularized logistic regression on all features; ``balanced`` gives both labels the same weight."""

    def predict(rows: FoldedRows) -> Column:
        designs = {}
        for fold, sizes in (counts := rows.training_counts()).items():
            weights = tuple(sum(sizes) / (2 * n) if n else 0.0 for n in sizes) if balanced else (1.0, 1.0)
            designs[fold] = Design(chosen_features(rows.features, rows.features), frozenset(counts) - {fold}, C=C, weights=weights)
        return _fitted(rows, designs)

    return predict


def component_classifier(k: int, C: float) -> Model:
    """Logistic regression without intercept on the ``k`` leading components of the training rows."""

    def predict(rows: FoldedRows) -> Column:
        parts = fit_pca_without_each(rows.df, rows.features, "fold")
        return _fitted(rows, {f: Design(p.score_weights(k), frozenset(parts) - {f}, C=C, fit_intercept=False) for f, p in parts.items()})

    return predict


def single_feature(feature: str) -> Model:
    """The sign rule of the centred single-feature screen."""

    def predict(rows: FoldedRows) -> Column:
        fitted = fit_centered(value_counts(rows.df, [feature], "fold"), held_out=True).collect()
        rule = lambda m, s: F.when(F.lit(s) * (F.col(feature) - F.lit(m)) > 0, 1).otherwise(0)
        return by_fold({r["model"]: rule(r["m"], r["s"]) for r in fitted})

    return predict


def majority(rows: FoldedRows) -> Column:
    """Always the commoner training label, 0 on a tie."""
    return by_fold({fold: F.lit(int(ones > zeros)) for fold, (zeros, ones) in rows.training_counts().items()})


def cross_validate(rows: FoldedRows, models: Mapping[str, Model]) -> tuple[DataFrame, DataFrame]:
    """(every fold's scores, their mean and spread) of all models by the seven metrics of the screens.

    The first has ``model, fold, metric``, the confusion counts and ``value``,
    the second ``model, metric, mean, spread``.
    """
    predicted = rows.df.select("fold", "label", *[model(rows).cast("int").alias(name) for name, model in models.items()])
    long = predicted.unpivot(["fold", "label"], list(models), "feature", "predicted").withColumnRenamed("fold", "model")
    scores = fold_scores(confusion_counts(long, "label", "predicted", ("feature", "model")))
    return scores.withColumnRenamed("feature", "model"), score_table(scores).withColumnRenamed("feature", "model")
