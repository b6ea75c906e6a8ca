"""Guarded arithmetic."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def rounded_ratio(numerator: Column, denominator: Column, scale: int = 2) -> Column:
    """numerator / denominator rounded half-to-even at ``scale`` decimals.

    Null when either input is null or the denominator is 0. The ratio is
    scaled to whole units of 10^-scale before rounding, as binary doubles are.
    """
    factor = float(10**scale)
    ratio = F.try_divide(numerator.cast("double"), denominator.cast("double"))
    return F.bround(ratio * factor, 0) / factor
