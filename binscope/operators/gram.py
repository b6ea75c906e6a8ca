"""Per-partition NumPy reductions for small dense statistics.

Models over tens of columns need sums of outer products (a covariance, a
Newton Hessian). Writing those as hundreds of SQL aggregate expressions makes
code generation slow, so each partition reduces its Arrow batches with NumPy
into one row of partial sums, and the executors add those up as whole arrays.
The driver gets the finished sums only; row data never leaves its task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PARTIAL_SCHEMA = "n double, s array<double>, ss array<double>, extra array<double>"


def added_up(partials: DataFrame, key: str, sums: Column) -> dict[int, np.ndarray]:
    """The sum of the equally long arrays ``sums`` for every ``key``; each partition sends one row per key."""
    parts = partials.groupBy(key).agg(F.collect_list(sums).alias("parts"))
    nothing = F.transform(F.get("parts", F.lit(0)), lambda x: F.lit(0.0))
    total = F.aggregate("parts", nothing, lambda a, b: F.zip_with(a, b, lambda x, y: x + y))
    return {row[0]: np.array(row[1]) for row in parts.select(key, total).collect()}


def _collect_sum(partials: DataFrame, p: int, extra_len: int):
    parts = F.concat(F.array("n"), "s", "ss", "extra")
    total = added_up(partials.withColumn("all", F.lit(0)), "all", parts).get(0, np.zeros(1 + p + p * p + extra_len))
    n, s, ss, extra = np.split(total, [1, 1 + p, 1 + p + p * p])
    return float(n[0]), s, ss.reshape(p, p), extra


def centred_cross_products(df: DataFrame, columns: list[str], mean: np.ndarray) -> tuple[float, np.ndarray]:
    """Row count and sum over rows of (x - mean)(x - mean)^T."""
    p = len(columns)
    centre = np.asarray(mean, dtype=float)

    def reduce(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        n, s, ss = 0.0, np.zeros(p), np.zeros((p, p))
        for b in batches:
            x = b.to_numpy(dtype=float) - centre
            n += x.shape[0]
            s += x.sum(axis=0)
            ss += x.T @ x
        yield pd.DataFrame({"n": [n], "s": [s.tolist()], "ss": [ss.ravel().tolist()], "extra": [[]]})

    data = df.select(*[F.col(c).cast("double").alias(f"c{i}") for i, c in enumerate(columns)])
    n, _, ss, _ = _collect_sum(data.mapInPandas(reduce, PARTIAL_SCHEMA), p, 0)
    return n, ss


def products_by_group(df: DataFrame, columns: list[str], group: str) -> dict[int, np.ndarray]:
    """For every value of the int column ``group`` the sum over its rows of z z^T, z being (1, columns)."""
    p = len(columns) + 1

    def reduce(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total: dict[int, np.ndarray] = {}
        for b in batches:
            rows = b.to_numpy(dtype=float)
            z = np.hstack([np.ones((len(rows), 1)), rows[:, 1:]])
            for g in np.unique(rows[:, 0]):
                part = z[rows[:, 0] == g]
                total[int(g)] = total.get(int(g), 0.0) + part.T @ part
        if total:
            yield pd.DataFrame({"group": list(total), "sums": [x.ravel().tolist() for x in total.values()]})

    numbers = [F.col(c).cast("double").alias(f"c{i}") for i, c in enumerate(columns)]
    partials = df.select(F.col(group).cast("double").alias("group"), *numbers).mapInPandas(reduce, "group int, sums array<double>")
    return {g: x.reshape(p, p) for g, x in added_up(partials, "group", F.col("sums")).items()}


def logistic_newton_terms(df: DataFrame, columns: list[str], beta: np.ndarray, label: str, weight: str | None):
    """Weighted loss, gradient and Hessian sums of the logistic loss at ``beta``.

    ``columns`` are the model's inputs in order (an intercept is a column of
    ones). Returns (loss, g, H) with g = sum w (p - y) z and
    H = sum w p (1 - p) z z^T.
    """
    p = len(columns)
    b = np.asarray(beta, dtype=float)

    def reduce(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        loss, g, h, n = 0.0, np.zeros(p), np.zeros((p, p)), 0.0
        for bt in batches:
            z = bt.iloc[:, :p].to_numpy(dtype=float)
            y = bt["__y"].to_numpy(dtype=float)
            w = bt["__w"].to_numpy(dtype=float)
            m = z @ b
            prob = 1.0 / (1.0 + np.exp(-m))
            loss += float(np.sum(w * (np.logaddexp(0.0, m) - y * m)))
            g += z.T @ (w * (prob - y))
            h += (z * (w * prob * (1.0 - prob))[:, None]).T @ z
            n += z.shape[0]
        yield pd.DataFrame({"n": [n], "s": [g.tolist()], "ss": [h.ravel().tolist()], "extra": [[loss]]})

    w_col = F.col(weight).cast("double") if weight else F.lit(1.0)
    data = df.select(*[F.col(c).cast("double").alias(f"c{i}") for i, c in enumerate(columns)], F.col(label).cast("double").alias("__y"), w_col.alias("__w"))
    _, g, h, extra = _collect_sum(data.mapInPandas(reduce, PARTIAL_SCHEMA), p, 1)
    return float(extra[0]), g, h
