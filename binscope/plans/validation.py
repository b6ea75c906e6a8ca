"""How far the success model can be trusted: over time, and attribute by attribute."""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from binscope.functions import utc_year
from binscope.operators import splits
from binscope.operators.campaigns import CATEGORY, NEWEST_ORDER, campaign_recipe
from binscope.operators.comparison import FoldedRows, Model, component_classifier, cross_validate, logistic, majority, single_feature
from binscope.operators.features import Recipe, feature_values
from binscope.operators.joint_fits import Design, chosen_features, fit_together, judge
from binscope.operators.metrics import auc
from binscope.plans.campaign_jobs import campaign_rows, feature_matrix
from binscope.plans.components import HOLDOUT_C, N_COMPONENTS
from binscope.plans.screens import C_SCREEN, with_folds
from binscope.sources.keyed_table import newest_per_key


def attribute_of(feature: str) -> str:
    """The campaign attribute that a feature encodes."""
    return next((a for a in (CATEGORY, "staff_pick") if feature.startswith(f"{a}_")), feature)


def joint_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test log loss and accuracy of the joint model without each attribute in turn, and with all."""
    matrix = feature_matrix(spark, data_dir)
    sided = splits.holdout_split(matrix.df).withColumn("side", F.col("in_30").cast("int")).persist(StorageLevel.MEMORY_AND_DISK)
    left_out = ["none", *dict.fromkeys(map(attribute_of, matrix.features))]
    used = [[f for f in matrix.features if attribute_of(f) != a] for a in left_out]
    designs = [Design(chosen_features(matrix.features, names), frozenset({0})) for names in used]
    models = fit_together(sided, matrix.features, designs, "side")
    judged = judge(sided, models, [frozenset({1})] * len(models), "side")
    sided.unpersist()
    rows = [(a, len(names), float(loss), float(accuracy)) for a, names, (_, accuracy, loss) in zip(left_out, used, judged)]
    return spark.createDataFrame(rows, "left_out string, n_features int, log_loss double, accuracy double")


def compare_success_models(spark: SparkSession, data_dir: str, more: Mapping[str, Model] | None = None) -> DataFrame:
    """Seven cross-validated metrics of several success models, and of ``more`` that the caller brings, on the same 15 folds."""
    matrix = feature_matrix(spark, data_dir)
    rows = FoldedRows(with_folds(matrix).persist(StorageLevel.MEMORY_AND_DISK), matrix.features)
    models = {
        "logistic": logistic(C=1.0),
        "balanced": logistic(C=C_SCREEN, balanced=True),
        "components": component_classifier(N_COMPONENTS, HOLDOUT_C),
        "goal": single_feature("goal"),
        "majority": majority,
    }
    return cross_validate(rows, {**models, **(more or {})})[1]


def _standardized_inputs(recipe: Recipe, levels: dict[str, list[str]], stats: list, names: list[str]) -> np.ndarray:
    """Weights of (1, unscaled features) that standardize them over the rows that ``stats`` describe.

    Features constant there are left out, and so is the first level found there of each category.
    """
    n = np.array([s["n"] for s in stats], float)
    of = lambda what: np.array([[s[f"{what}{i}"] for i in range(len(names))] for s in stats], float)
    means, low, high = of("mean"), of("low").min(axis=0), of("high").max(axis=0)
    mean = n @ means / n.sum()
    deviation = np.sqrt(n @ (of("deviation") ** 2 + (means - mean) ** 2) / n.sum())
    dropped = {next((f"{c}_{level}" for level in found if high[names.index(f"{c}_{level}")] > 0), None) for c, found in levels.items()}
    kept = [i for i, name in enumerate(names) if low[i] < high[i] and name not in dropped]
    inputs = np.eye(len(names) + 1)[[i + 1 for i in kept]] / deviation[kept, None]
    inputs[:, 0] = -mean[kept] / deviation[kept]
    return inputs


def yearly_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each launch year, how well a model of the campaigns decided before it predicts the year's campaigns.

    Encoding and standardization come from each year's training campaigns. All
    years are fitted together, over one table of unscaled features.
    """
    recipe = campaign_recipe()
    columns = ["launched_at", "deadline", "created_at", "goal", "staff_pick", "state", "name", "blurb", "category"]
    newest = newest_per_key(campaign_rows(spark, data_dir).select("campaign_id", *NEWEST_ORDER, *columns), "campaign_id", NEWEST_ORDER)
    dated = newest.withColumn("launched", utc_year(F.col("launched_at"))).withColumn("decided", utc_year(F.greatest("launched_at", "deadline")))
    values, levels = feature_values(dated, recipe, keep=("launched", "decided"))
    design = recipe.design(levels, drop_first=False)
    names = list(design)
    rows = values.select("launched", "decided", "label", *[c.alias(n) for n, c in design.items()]).persist(StorageLevel.MEMORY_AND_DISK)

    measures = {"mean": F.avg, "deviation": F.stddev_pop, "low": F.min, "high": F.max}
    stats = rows.groupBy("decided").agg(
        F.count("*").alias("n"), F.sum("label").alias("ones"), *[f(n).alias(f"{m}{i}") for m, f in measures.items() for i, n in enumerate(names)]
    ).collect()
    designs = {}
    for (year,) in sorted(rows.select("launched").distinct().collect()):
        past = [s for s in stats if s["decided"] < year]
        n_train = sum(s["n"] for s in past)
        if 0 < sum(s["ones"] for s in past) < n_train:
            designs[year] = n_train, Design(_standardized_inputs(recipe, levels, past, names), frozenset(s["decided"] for s in past))
    schema = "year int, n_train bigint, n_test bigint, success_rate double, accuracy double, auc double"
    if not designs:
        return spark.createDataFrame([], schema)

    models = fit_together(rows, names, [d for _, d in designs.values()], "decided")
    margin = F.lit(None).cast("double")
    for year, model in zip(designs, models):
        margin = F.when(F.col("launched") == year, model.margin()).otherwise(margin)
    tested = rows.select(F.col("launched").alias("year"), "label", margin.alias("margin")).where(F.col("margin").isNotNull())
    tested = tested.persist(StorageLevel.MEMORY_AND_DISK)
    right = (F.col("margin") > 0).cast("int") == F.col("label")
    scores = tested.groupBy("year").agg(
        F.count("*").alias("n_test"), F.avg("label").alias("success_rate"), F.avg(right.cast("double")).alias("accuracy")
    )
    sizes = spark.createDataFrame([(year, n) for year, (n, _) in designs.items()], "year int, n_train bigint")
    return sizes.join(scores, "year").join(auc(tested, ["year"]), "year").select("year", "n_train", "n_test", "success_rate", "accuracy", "auc")
