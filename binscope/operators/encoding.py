"""One-hot encoding with explicitly sorted levels.

Levels are the distinct non-null values in code-point order (Spark compares
strings by their UTF-8 bytes, which is code-point order). Only the level list
reaches the driver, and its size is checked before it is collected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_LEVELS = 4096


def sorted_levels(df: DataFrame, column: str, max_levels: int = MAX_LEVELS) -> list[str]:
    """Distinct non-null values of ``column`` in code-point order."""
    distinct = df.select(column).where(F.col(column).isNotNull()).distinct()
    found = distinct.limit(max_levels + 1).collect()
    if len(found) > max_levels:
        raise ValueError(f"{column} has more than {max_levels} levels; one-hot encoding is not sensible")
    return sorted(r[0] for r in found)


def dummy_columns(value: Column, levels: list[str], prefix: str, drop_first: bool = True) -> list[Column]:
    """One 0.0/1.0 column per level (the first dropped when ``drop_first``).

    A null value, or a value not among the levels, gives 0.0 in every column.
    """
    kept = levels[1:] if drop_first else levels
    return [
        F.when(value.eqNullSafe(F.lit(level)), F.lit(1.0)).otherwise(F.lit(0.0)).alias(f"{prefix}_{level}")
        for level in kept
    ]
