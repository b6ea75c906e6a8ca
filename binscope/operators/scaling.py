"""Standardization: mean and population deviation, fitted in one aggregation."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Moments:
    """Fitted standardization: per-feature mean and population deviation."""

    n: int
    mean: dict[str, float]
    std: dict[str, float]

    def scaled(self, feature: str, value: Column | None = None) -> Column:
        """(x - mean) / std, or 0.0 for a constant feature."""
        x = F.col(feature) if value is None else value
        std = self.std[feature]
        if std == 0.0:
            return F.lit(0.0)
        return (x.cast("double") - F.lit(self.mean[feature])) / F.lit(std)


def fit_moments(df: DataFrame, features: list[str]) -> Moments:
    """Mean and population standard deviation of every feature, in one pass.

    A constant feature has deviation 0 exactly, however its sums are rounded.
    """
    aggs = [F.count(F.lit(1)).alias("__n")]
    for i, f in enumerate(features):
        aggs.append(F.avg(F.col(f).cast("double")).alias(f"m{i}"))
        spread = F.when(F.min(f) == F.max(f), F.lit(0.0)).otherwise(F.stddev_pop(F.col(f).cast("double")))
        aggs.append(spread.alias(f"s{i}"))
    row = df.agg(*aggs).collect()[0]
    n = int(row["__n"])
    mean = {f: float(row[f"m{i}"]) if row[f"m{i}"] is not None else 0.0 for i, f in enumerate(features)}
    std = {f: float(row[f"s{i}"]) if row[f"s{i}"] is not None else 0.0 for i, f in enumerate(features)}
    return Moments(n=n, mean=mean, std=std)
