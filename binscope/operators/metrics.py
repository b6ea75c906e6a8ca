"""Classification metrics from one confusion-count aggregation.

Every metric is an expression over the four counts ``tp, fp, tn, fn`` of a
group (class 1 is the positive class), so any number of metrics costs one
hash aggregation with map-side partial counts. Undefined ratios are null,
never an error: ``try_divide`` returns null on a zero denominator.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Clip used by the hard-label log loss: probabilities are kept in [e, 1 - e].
LOG_LOSS_EPS = 2.0**-52

# The seven metrics of the single-feature screens, in report order.
SCREEN_METRICS = ("BIC", "sensitivity", "specificity", "PPV", "NPV", "balanced_accuracy", "f1")

COUNTS = ("tp", "fp", "tn", "fn")


def confusion_counts(pred: DataFrame, actual: str = "actual", predicted: str = "predicted", by: tuple[str, ...] = ()) -> DataFrame:
    """``by`` columns plus ``tp, fp, tn, fn`` as bigint."""
    a, p = F.col(actual), F.col(predicted)
    return pred.groupBy(*by).agg(
        F.count_if((a == 1) & (p == 1)).cast("bigint").alias("tp"),
        F.count_if((a == 0) & (p == 1)).cast("bigint").alias("fp"),
        F.count_if((a == 0) & (p == 0)).cast("bigint").alias("tn"),
        F.count_if((a == 1) & (p == 0)).cast("bigint").alias("fn"),
    )


def _c(name: str) -> Column:
    return F.col(name).cast("double")


def sensitivity() -> Column:
    return F.try_divide(_c("tp"), _c("tp") + _c("fn"))


def specificity() -> Column:
    return F.try_divide(_c("tn"), _c("tn") + _c("fp"))


def ppv() -> Column:
    return F.try_divide(_c("tp"), _c("tp") + _c("fp"))


def npv() -> Column:
    return F.try_divide(_c("tn"), _c("tn") + _c("fn"))


def n_rows() -> Column:
    return F.col("tp") + F.col("fp") + F.col("tn") + F.col("fn")


def accuracy() -> Column:
    return F.try_divide((_c("tp") + _c("tn")), n_rows().cast("double"))


def balanced_accuracy() -> Column:
    """Mean recall over the actual classes present; null for an empty group."""
    sens, spec = sensitivity(), specificity()
    present = F.when(sens.isNotNull(), 1).otherwise(0) + F.when(spec.isNotNull(), 1).otherwise(0)
    total = F.coalesce(sens, F.lit(0.0)) + F.coalesce(spec, F.lit(0.0))
    return F.try_divide(total, present.cast("double"))


def f1() -> Column:
    """Positive-class F1, 2tp / (2tp + fp + fn); 0 when undefined."""
    return F.coalesce(F.try_divide(2.0 * _c("tp"), 2.0 * _c("tp") + _c("fp") + _c("fn")), F.lit(0.0))


def hard_log_loss(eps: float = LOG_LOSS_EPS) -> Column:
    """Mean cross-entropy of hard predictions clipped to [eps, 1 - eps]."""
    wrong = -math.log(eps)
    right = -math.log1p(-eps)
    n = n_rows().cast("double")
    return F.try_divide((_c("fp") + _c("fn")) * wrong + (_c("tp") + _c("tn")) * right, n)


def bic(num_params: int = 2, eps: float = LOG_LOSS_EPS) -> Column:
    """2 x hard log loss + num_params x ln(n), n the scored rows.

    This is the score the screens report as BIC: the mean loss of hard labels,
    not the summed log-likelihood of probabilities, so it equals
    2 * (-ln eps) * error_rate + num_params * ln(n) up to a tiny term.
    """
    n = n_rows().cast("double")
    return F.when(n > 0, 2.0 * hard_log_loss(eps) + F.lit(float(num_params)) * F.log(n))


def screen_metric_columns() -> dict[str, Column]:
    """The seven screen metrics as expressions over ``tp, fp, tn, fn``."""
    return {
        "BIC": bic(),
        "sensitivity": sensitivity(),
        "specificity": specificity(),
        "PPV": ppv(),
        "NPV": npv(),
        "balanced_accuracy": balanced_accuracy(),
        "f1": f1(),
    }


def metrics_long(counts: DataFrame, keys: list[str], metrics: Mapping[str, Column] | None = None) -> DataFrame:
    """One row per key and metric: ``<keys>, metric, value`` (counts kept)."""
    metrics = dict(metrics or screen_metric_columns())
    entries = F.array(*[F.struct(F.lit(m).alias("metric"), c.cast("double").alias("value")) for m, c in metrics.items()])
    return counts.select(*keys, *COUNTS, F.inline(entries))


def confusion_cells(counts: DataFrame, by: list[str]) -> DataFrame:
    """Four rows per group, ``actual, predicted, n``, empty cells included."""
    cells = F.array(
        F.struct(F.lit(0).alias("actual"), F.lit(0).alias("predicted"), F.col("tn").alias("n")),
        F.struct(F.lit(0).alias("actual"), F.lit(1).alias("predicted"), F.col("fp").alias("n")),
        F.struct(F.lit(1).alias("actual"), F.lit(0).alias("predicted"), F.col("fn").alias("n")),
        F.struct(F.lit(1).alias("actual"), F.lit(1).alias("predicted"), F.col("tp").alias("n")),
    )
    return counts.select(*by, F.inline(cells))


def normalized_confusion_cells(counts: DataFrame, by: list[str]) -> DataFrame:
    """Confusion cells with ``share`` = n / rows of the group with that actual class."""
    actual0 = F.col("tn") + F.col("fp")
    actual1 = F.col("tp") + F.col("fn")
    with_totals = counts.withColumn("__a0", actual0).withColumn("__a1", actual1)
    cells = confusion_cells(with_totals.select(*by, *COUNTS, "__a0", "__a1"), by + ["__a0", "__a1"])
    total = F.when(F.col("actual") == 0, F.col("__a0")).otherwise(F.col("__a1"))
    return cells.select(
        *by, "actual", "predicted", "n", F.try_divide(F.col("n").cast("double"), total.cast("double")).alias("share")
    )


def classification_report(counts: DataFrame) -> DataFrame:
    """Per-class precision, recall, F1 and support, with accuracy and averages.

    ``counts`` holds one row of ``tp, fp, tn, fn``. An undefined ratio is 0.
    """
    def z(c: Column) -> Column:
        return F.coalesce(c, F.lit(0.0))

    tp, fp, tn, fn = (_c(x) for x in COUNTS)
    n = tp + fp + tn + fn
    p1, r1 = z(F.try_divide(tp, tp + fp)), z(F.try_divide(tp, tp + fn))
    p0, r0 = z(F.try_divide(tn, tn + fn)), z(F.try_divide(tn, tn + fp))
    f1_1 = z(F.try_divide(2 * tp, 2 * tp + fp + fn))
    f1_0 = z(F.try_divide(2 * tn, 2 * tn + fn + fp))
    s0, s1 = tn + fp, tp + fn
    acc = z(F.try_divide(tp + tn, n))

    def row(entry: str, precision, recall, f1v, support) -> Column:
        return F.struct(
            F.lit(entry).alias("entry"),
            precision.cast("double").alias("precision"),
            recall.cast("double").alias("recall"),
            f1v.cast("double").alias("f1"),
            support.cast("bigint").alias("support"),
        )

    def wavg(a: Column, b: Column) -> Column:
        return z(F.try_divide(a * s0 + b * s1, n))

    rows = F.array(
        row("0", p0, r0, f1_0, s0),
        row("1", p1, r1, f1_1, s1),
        row("accuracy", F.lit(None), F.lit(None), acc, n),
        row("macro avg", (p0 + p1) / 2, (r0 + r1) / 2, (f1_0 + f1_1) / 2, n),
        row("weighted avg", wavg(p0, p1), wavg(r0, r1), wavg(f1_0, f1_1), n),
    )
    return counts.select(F.inline(rows))


Scorer = Callable[[Column, Column], Column]


def custom_metrics(
    pred: DataFrame,
    scorers: Mapping[str, Scorer],
    actual: str = "actual",
    predicted: str = "predicted",
    by: tuple[str, ...] = (),
    include_builtin: bool = True,
) -> DataFrame:
    """Evaluate named scorers together with the built-in metrics, per group.

    A scorer maps ``(actual, predicted)`` columns to an aggregate ``Column``,
    e.g. ``lambda a, p: F.avg((a == p).cast("double"))``. All scorers and the
    confusion counts run in one aggregation.
    """
    a, p = F.col(actual), F.col(predicted)
    aggs = [
        F.count_if((a == 1) & (p == 1)).cast("bigint").alias("tp"),
        F.count_if((a == 0) & (p == 1)).cast("bigint").alias("fp"),
        F.count_if((a == 0) & (p == 0)).cast("bigint").alias("tn"),
        F.count_if((a == 1) & (p == 0)).cast("bigint").alias("fn"),
    ]
    aggs += [fn(a, p).alias(name) for name, fn in scorers.items()]
    out = pred.groupBy(*by).agg(*aggs)
    if include_builtin:
        builtin = {"accuracy": accuracy(), **screen_metric_columns()}
        out = out.select("*", *[c.alias(m) for m, c in builtin.items()])
    return out


def auc(scored: DataFrame, by: list[str], margin: str = "margin", label: str = "label", ranges: int = 1 << 12) -> DataFrame:
    """``by`` columns and ``auc``: how often a row with label 1 has the greater margin than one with label 0.

    Equal margins count half; null if a group has only one label. Rows are
    counted per margin, then added up by ranges of the margin's probability, so
    that no task holds a whole group.
    """
    m = F.col(margin)
    counted = scored.groupBy(*by, m.alias("m")).agg(F.count_if(F.col(label) == 1).alias("ones"), F.count_if(F.col(label) == 0).alias("zeros"))
    counted = counted.withColumn("part", F.floor(F.lit(float(ranges)) / (1 + F.exp(-F.col("m")))))
    running = lambda keys, order: Window.partitionBy(*keys).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    below = lambda keys, order: F.coalesce(F.sum("zeros").over(running(keys, order)), F.lit(0))
    parts = counted.groupBy(*by, "part").agg(F.sum("zeros").alias("zeros")).select(*by, "part", below(by, "part").alias("before"))
    same = [F.col(f"c.{k}").eqNullSafe(F.col(f"p.{k}")) for k in [*by, "part"]]
    inside = counted.withColumn("inside", below([*by, "part"], "m")).alias("c").join(parts.alias("p"), same)
    won = F.col("ones") * (F.col("before") + F.col("inside") + F.col("zeros") / 2)
    pairs = F.sum("ones").cast("double") * F.sum("zeros")
    return inside.groupBy(*[F.col(f"c.{k}").alias(k) for k in by]).agg(F.try_divide(F.sum(won), pairs).alias("auc"))
