"""Running totals over groups of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from binscope.session import write_table


def totals_before(rows: DataFrame, by: list[str], order: str, path: str, sums: tuple[str, ...] = (), maxima: tuple[str, ...] = ()) -> DataFrame:
    """``rows`` with ``before_<column>``: the sum (null counts as 0) or maximum of the group's rows that come earlier by ``order``.

    Groups are formed by ``by``, without nulls; no two rows of a group share their ``order``.

    The rows are stored at ``path`` in ranges of (group, order), so a large
    group spans many of them and no task sees all of it. Each range adds up its
    own rows. Only its first group can have begun in an earlier range, so what
    came before is one small row per range at most.
    """
    ranges = rows.repartitionByRange(*by, order).withColumn("__range", F.spark_partition_id())
    stored = write_table(ranges, path)
    totals = [F.sum(c).alias(c) for c in sums] + [F.max(c).alias(c) for c in maxima]
    earlier = Window.partitionBy(*by).orderBy("__range").rowsBetween(Window.unboundedPreceding, -1)
    carried = stored.groupBy(*by, "__range").agg(*totals).select(
        *by,
        "__range",
        F.row_number().over(Window.partitionBy(*by).orderBy("__range")).alias("__nth"),
        *[F.sum(c).over(earlier).alias(f"__{c}") for c in sums],
        *[F.max(c).over(earlier).alias(f"__{c}") for c in maxima],
    )
    carried = carried.where("__nth > 1").drop("__nth")
    inside = Window.partitionBy("__range", *by).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    zero = F.lit(0)
    return stored.join(F.broadcast(carried), [*by, "__range"], "left").select(
        *rows.columns,
        *[(F.coalesce(F.sum(c).over(inside), zero) + F.coalesce(f"__{c}", zero)).alias(f"before_{c}") for c in sums],
        *[F.greatest(F.max(c).over(inside), f"__{c}").alias(f"before_{c}") for c in maxima],
    )
