"""Many logistic models fitted side by side over one table.

Cross-validation, leave-one-out comparisons and backtests fit dozens of models
that differ in their inputs, penalty or training rows. Here each pass over the
table sums the gradient and Hessian of every unfinished model, so the number of
passes is that of the slowest model, not the sum over all of them. On large tables
the fits start from those of a bounded sample, which leaves few passes over all rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from binscope.operators.gram import added_up
from binscope.operators.logreg import LogisticModel

MAX_STEPS = 100
TOLERANCE = 1e-9
#: Rows of the sample that gives the fits of much larger tables their start.
START_ROWS = 50_000
_ROWS_AT_ONCE = 2048
#: A model as its number, groups of rows, weights of the two labels and coefficients.
Model = tuple[int, frozenset[int], tuple[float, float], np.ndarray]


@dataclass(frozen=True)
class Design:
    """One model: ``C * sum (ln(1 + e^m) - y m) + penalty``, minimized over its training rows.

    Its inputs are ``inputs @ (1, features)``: one row of numbers per input. The
    penalty is the sum of |w| (l1) or of w^2 / 2 (l2) and spares the intercept.
    Rows whose group is among ``groups`` are trained on; those of label 0 and 1
    weigh as ``weights`` say.
    """

    inputs: np.ndarray
    groups: frozenset[int]
    C: float = 1.0
    penalty: str = "l2"
    fit_intercept: bool = True
    weights: tuple[float, float] = (1.0, 1.0)

    def all_inputs(self) -> np.ndarray:
        one = np.eye(1, self.inputs.shape[1])
        return np.vstack([one, self.inputs]) if self.fit_intercept else self.inputs

    def charged(self) -> np.ndarray:
        """1 for inputs with a penalty, 0 for the intercept."""
        free = int(self.fit_intercept)
        return np.r_[np.zeros(free), np.ones(len(self.inputs))]

    def cost(self, w: np.ndarray) -> float:
        w = w * self.charged()
        return float(np.abs(w).sum() if self.penalty == "l1" else (w**2).sum() / 2)


def chosen_features(features: list[str], chosen: list[str]) -> np.ndarray:
    """``Design.inputs`` that are some of the features as they are."""
    return np.eye(len(features) + 1)[[1 + features.index(f) for f in chosen]]


def _arrow_rows(df: DataFrame, features: list[str], group: str, label: str) -> DataFrame:
    numbers = [F.col(c).cast("double").alias(f"c{i}") for i, c in enumerate(features)]
    return df.select(F.col(group).cast("double").alias("group"), F.col(label).cast("double").alias("label"), *numbers)


def _partial_sums(frames: Iterator[pd.DataFrame], models: list[Model], with_slopes: bool) -> np.ndarray:
    """A row per model: rows, rows predicted right and loss, then gradient and Hessian if asked for.

    All models share the matrix products of a block of rows; rows outside a model's groups weigh 0.
    """
    width = len(models[0][3])
    betas = np.column_stack([beta for *_, beta in models])
    by_label = np.array([weights for _, _, weights, _ in models])
    total = np.zeros((len(models), 3 + (width + width**2) * with_slopes))
    slopes = total[:, 3 + width :].reshape(len(models), width, -1)
    for frame in frames:
        values = frame.to_numpy(float)
        for rows in np.array_split(values, len(values) // _ROWS_AT_ONCE + 1):
            y, z = rows[:, 1:2], np.hstack([np.ones((len(rows), 1)), rows[:, 2:]])
            used = np.column_stack([np.isin(rows[:, 0], list(groups)) for _, groups, _, _ in models])
            w = used * np.where(y == 1, by_label[:, 1], by_label[:, 0])
            m = z @ betas
            small = np.exp(-np.abs(m))
            total[:, 0] += used.sum(axis=0)
            total[:, 1] += (used & ((m > 0) == y)).sum(axis=0)
            total[:, 2] += (w * (np.maximum(m, 0.0) + np.log1p(small) - y * m)).sum(axis=0)
            if with_slopes:
                p = np.where(m > 0, 1.0, small) / (1.0 + small)
                total[:, 3 : 3 + width] += (w * (p - y)).T @ z
                curve = (w * small / (1.0 + small) ** 2).T
                for i in range(width):
                    slopes[:, i, i:] += curve @ (z[:, i:] * z[:, i : i + 1])
    if with_slopes:
        below = np.tril_indices(width, -1)
        slopes[:, below[0], below[1]] = slopes[:, below[1], below[0]]
    return total


def _sums_per_model(rows: DataFrame, models: list[Model], with_slopes: bool) -> dict[int, np.ndarray]:
    """``_partial_sums`` over the whole table, by model number."""

    def reduce(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        yield pd.DataFrame({"model": [number for number, *_ in models], "sums": list(_partial_sums(frames, models, with_slopes))})

    return added_up(rows.mapInPandas(reduce, "model int, sums array<double>"), "model", F.col("sums"))


def _l1_step(w: np.ndarray, g: np.ndarray, h: np.ndarray, charged: np.ndarray) -> np.ndarray:
    """The minimum of the quadratic model around ``w`` plus the sum of charged |w|.

    Sweeps of coordinate descent find the signs. After each, a linear system gives
    the minimum with these signs, and the numbers move there until one reaches 0.
    """
    curved = np.diag(h) > 0
    new, slope = w.copy(), g.copy()  # slope: of the quadratic model at ``new``
    for _ in range(10_000):
        moved = 0.0
        for j in np.flatnonzero(curved):
            aim = h[j, j] * new[j] - slope[j]
            to = np.sign(aim) * max(0.0, abs(aim) - charged[j]) / h[j, j]
            step = to - new[j]
            slope += step * h[:, j]
            new[j] = to
            moved = max(moved, abs(step))
        if moved <= 1e-13 * (1 + np.abs(new).max(initial=0)):
            break
        free, pull = curved & ((new != 0) | (charged == 0)), charged * np.sign(new)
        step = np.zeros_like(new)
        step[free] = -np.linalg.lstsq(h[np.ix_(free, free)], (slope + pull)[free], rcond=None)[0]
        turning = (charged > 0) & (new * (new + step) < 0)
        share = np.divide(-new, step, out=np.ones_like(new), where=turning)
        new = np.where(turning & (share == share.min()), 0.0, new + share.min() * step)
        slope = g + h @ (new - w)
        solved = np.abs(slope + pull) <= 1e-11 * (1 + np.abs(g).max(initial=0))
        if not turning.any() and np.where(free, solved, (np.abs(slope) <= charged) | ~curved).all():
            break
    return new - w


def _fitted(sums_of: Callable[[list[Model]], dict[int, np.ndarray]], designs: list[Design], starts: list[np.ndarray]) -> tuple[list[np.ndarray], int]:
    """The weights of all ``designs`` by damped Newton steps, and how many of them did not settle.

    ``sums_of`` gives the sums of ``_partial_sums`` over all rows.
    """
    inputs, weights = [d.all_inputs() for d in designs], [w.copy() for w in starts]
    base, direction = [w.copy() for w in weights], [np.zeros_like(w) for w in weights]
    length, best = np.ones(len(designs)), np.full(len(designs), np.inf)
    todo = list(range(len(designs)))
    for _ in range(MAX_STEPS):
        sums = sums_of([(k, designs[k].groups, designs[k].weights, inputs[k].T @ weights[k]) for k in todo])
        going_on = []
        for k in todo:
            d, z = designs[k], inputs[k]
            width = z.shape[1]
            _, _, loss, *slopes = sums.get(k, np.zeros(3 + width + width**2))
            cost = d.C * loss + d.cost(weights[k])
            if cost > best[k] + 1e-12 * abs(best[k]):
                length[k] /= 2
            else:
                best[k], length[k], base[k] = cost, 1.0, weights[k]
                g = d.C * (z @ np.array(slopes[:width]))
                h = d.C * (z @ np.array(slopes[width:]).reshape(width, width) @ z.T)
                if d.penalty == "l1":
                    direction[k] = _l1_step(weights[k], g, h, d.charged())
                else:
                    direction[k] = -np.linalg.lstsq(h + np.diag(d.charged()), g + d.charged() * weights[k], rcond=None)[0]
            new = base[k] + length[k] * direction[k]
            if (np.abs(new - weights[k]) > TOLERANCE * (1 + np.abs(new))).any():
                going_on.append(k)
            weights[k] = new
        todo = going_on
        if not todo:
            break
    return weights, len(todo)


def _starts(rows: DataFrame, designs: list[Design]) -> list[np.ndarray]:
    """Weights to start from: those fitted to a sample of a large table, 0 for others."""
    nothing = [np.zeros(len(d.all_inputs())) for d in designs]
    size = rows.count()
    if size < 4 * START_ROWS:
        return nothing
    sample = rows.sample(START_ROWS / size, seed=7).toPandas()
    scaled = [replace(d, C=d.C * size / max(len(sample), 1)) for d in designs]
    sums_of = lambda models: dict(zip([number for number, *_ in models], _partial_sums(iter([sample]), models, True)))
    found, unsettled = _fitted(sums_of, scaled, nothing)
    return nothing if unsettled else found


def fit_together(df: DataFrame, features: list[str], designs: list[Design], group: str, label: str = "label") -> list[LogisticModel]:
    """The models of all ``designs``, over ``features`` of ``df``, by damped Newton steps.

    ``df`` is read once per step, so it should be persisted or stored.
    """
    rows = _arrow_rows(df, features, group, label)
    weights, unsettled = _fitted(lambda models: _sums_per_model(rows, models, True), designs, _starts(rows, designs))
    if unsettled:
        raise RuntimeError(f"{unsettled} logistic fits did not converge in {MAX_STEPS} steps")
    betas = [d.all_inputs().T @ w for d, w in zip(designs, weights)]
    return [LogisticModel(list(features), b[1:], float(b[0])) for b in betas]


def fit_alone(df: DataFrame, features: list[str], C: float, fit_intercept: bool) -> LogisticModel:
    """One model with an L2 penalty, fitted to all rows of ``df``."""
    design = Design(chosen_features(features, features), frozenset({0}), C=C, fit_intercept=fit_intercept)
    return fit_together(df.withColumn("all", F.lit(0)), features, [design], "all")[0]


def judge(df: DataFrame, models: list[LogisticModel], groups: list[frozenset[int]], group: str, label: str = "label") -> list[tuple[int, float, float]]:
    """(rows, accuracy, mean log loss) of each model on the rows of its groups, in one pass.

    All models have the same features. Means over no rows are nan.
    """
    rows = _arrow_rows(df, models[0].features, group, label)
    sums = _sums_per_model(rows, [(k, groups[k], (1.0, 1.0), np.r_[m.intercept, m.coefficients]) for k, m in enumerate(models)], False)
    found = [sums.get(k, np.zeros(3)) for k in range(len(models))]
    return [(int(n), float(right / n), float(loss / n)) if n else (0, np.nan, np.nan) for n, right, loss in found]
