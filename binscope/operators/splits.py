"""Hold-out splits, stratified folds and class-balancing weights.

Splits are defined by hashes of row identities and by explicit ranks, never by
``randomSplit`` or partition order, so they do not change when the data is
repartitioned or re-read.
"""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from binscope.functions import hex8_bucket

HASH_SCALE = 10000


def holdout_flag(seed: int = 123, fraction: float = 0.3, ids: tuple[str, ...] = ("source_file", "row_no", "copy")):
    """True for the ``fraction`` side of the seeded split of rows with identity ``ids``.

    The hash is the first 8 hex digits of MD5('<seed>:<id1>:<id2>:...').
    """
    text = F.concat_ws(":", F.lit(str(seed)), *[F.col(c).cast("string") for c in ids])
    threshold = int(round(fraction * HASH_SCALE))
    return (hex8_bucket(text) % HASH_SCALE) < F.lit(threshold)


def holdout_split(
    df: DataFrame, seed: int = 123, fraction: float = 0.3, flag: str = "in_30", ids: tuple[str, ...] = ("source_file", "row_no", "copy")
) -> DataFrame:
    """Add the boolean ``flag`` column of the seeded hold-out split of rows with identity ``ids``."""
    return df.withColumn(flag, holdout_flag(seed, fraction, ids))


def exact_split(
    df: DataFrame,
    ids: tuple[str, ...],
    label: str = "label",
    fraction: float = 0.3,
    seed: int = 123,
    folds: int = 5,
    bucket_rows: int = 100_000,
) -> DataFrame:
    """Add ``in_test`` and ``fold``: a test set of exact size, and stratified folds of the other rows.

    Rows are ordered by the MD5 of '<seed>:<id1>:<id2>:...'. The first
    ceil(fraction * n) are the test set. The others are numbered within their
    label in the same order and dealt to folds 0 to ``folds`` - 1 in turn; test
    rows have no fold. Few labels are expected; null counts as one.

    No task sorts all rows: the first digits of the hash cut them into buckets
    of about ``bucket_rows``, whose counts tell where each bucket begins.
    """
    total = df.count()
    size = math.ceil(Fraction(str(fraction)) * total)
    digits = max(1, math.ceil(math.log(max(total / bucket_rows, 1), 16)))
    hashed = F.md5(F.concat_ws(":", F.lit(str(seed)), *[F.col(c).cast("string") for c in ids]))
    rows = df.select(F.struct(*df.columns).alias("row"), F.col(label).alias("label"), hashed.alias("hash"), F.substring(hashed, 1, digits).alias("bucket"))
    order = ["hash", *[F.col("row")[c] for c in ids]]

    before = lambda *by: F.coalesce(F.sum("n").over(Window.partitionBy(*by).orderBy("bucket").rangeBetween(Window.unboundedPreceding, -1)), F.lit(0))
    # Buckets are numbered, so that a range of them can end before the current one.
    counts = rows.groupBy(F.conv("bucket", 16, 10).cast("long").alias("bucket"), "label").agg(F.count("*").alias("n"))
    starts = counts.select("bucket", "label", "n", before().alias("before"), before("label").alias("before_in_label"))

    # Test rows of each label: those before the bucket in which the test set ends, and its first ones in there.
    number = F.conv("bucket", 16, 10).cast("long")
    edge = starts.where(F.col("before") < size).agg(F.max(F.struct("bucket", "before"))).first()[0]
    tested: dict = {}
    if edge:
        inside = rows.where(number == edge["bucket"]).orderBy(*order).limit(size - edge["before"]).groupBy("label").count()
        for value, n in [*starts.where(F.col("bucket") < edge["bucket"]).groupBy("label").agg(F.sum("n")).collect(), *inside.collect()]:
            tested[value] = tested.get(value, 0) + n
    in_label: Column = F.lit(0)
    for value, n in tested.items():
        in_label = F.when(F.col("label").eqNullSafe(F.lit(value)), F.lit(n)).otherwise(in_label)

    first = starts.select(F.col("bucket").alias("b"), F.col("label").alias("l"), "before", "before_in_label")
    placed = rows.join(first, (number == F.col("b")) & F.col("label").eqNullSafe(F.col("l")))
    place = lambda *by: F.row_number().over(Window.partitionBy("bucket", *by).orderBy(*order)) - 1
    ranked = placed.select("row", "label", (F.col("before") + place()).alias("place"), (F.col("before_in_label") + place("label")).alias("place_in_label"))
    fold = F.when(F.col("place") >= size, F.pmod(F.col("place_in_label") - in_label, F.lit(folds)).cast("int"))
    return ranked.select("row.*", (F.col("place") < size).alias("in_test"), fold.alias("fold"))


def _fold_boundaries(n_before: int, n_class: int, k: int) -> list[int]:
    """Cumulative fold sizes of one class whose positions start at ``n_before``.

    Fold i takes as many of the class's rows as there are positions p in
    [n_before, n_before + n_class) with p mod k = i.
    """
    def upto(n: int, i: int) -> int:
        return (n + k - 1 - i) // k if n > i else 0

    sizes = [upto(n_before + n_class, i) - upto(n_before, i) for i in range(k)]
    out, total = [], 0
    for s in sizes:
        total += s
        out.append(total)
    return out


def stratified_folds(
    df: DataFrame,
    k: int = 15,
    label: str = "label",
    groups: tuple[str, ...] = ("source_file",),
    position_col: str = "row_no",
    ties: tuple[str, ...] = ("copy",),
    block_rows: int = 4096,
) -> DataFrame:
    """Add ``fold`` (0 to k-1): stratified folds, contiguous within each label.

    Rows of each label are ordered by (groups, position_col, ties); the
    first rows fill fold 0, the next fold 1, and so on, with the fold sizes of
    ``_fold_boundaries``. Labels are 0 and 1.

    The rank inside each label is computed without sending a label's rows to
    one task: rows are cut into blocks of at most ``block_rows`` positions of
    one group, block counts are accumulated on the small block table, and each
    row is ranked only inside its block.
    """
    blocked = df.withColumn("__block", F.floor(F.col(position_col) / block_rows))
    keys = [label, *groups, "__block"]
    counts = blocked.groupBy(*keys).agg(F.count(F.lit(1)).alias("__rows"))
    w_offset = Window.partitionBy(label).orderBy(*groups, "__block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("__offset", F.coalesce(F.sum("__rows").over(w_offset), F.lit(0)))
    per_label = {int(r[0]): int(r[1]) for r in counts.groupBy(label).agg(F.sum("__rows")).collect()}
    n0, n1 = per_label.get(0, 0), per_label.get(1, 0)
    bounds = {0: _fold_boundaries(0, n0, k), 1: _fold_boundaries(n0, n1, k)}

    w_rank = Window.partitionBy(*keys).orderBy(position_col, *ties)
    ranked = blocked.join(offsets.select(*keys, "__offset"), keys, "inner").withColumn(
        "__rank", F.col("__offset") + F.row_number().over(w_rank) - 1
    )

    def fold_of(b: list[int]):
        expr = F.lit(0)
        for edge in b[:-1]:
            expr = expr + F.when(F.col("__rank") >= F.lit(edge), F.lit(1)).otherwise(F.lit(0))
        return expr

    fold = F.when(F.col(label) == 0, fold_of(bounds[0])).otherwise(fold_of(bounds[1])).cast("int")
    return ranked.withColumn("fold", fold).drop("__block", "__offset", "__rank")


def balanced_weights(df: DataFrame, label: str = "label") -> DataFrame:
    """One row per label present: ``label, rows, weight`` with weight n / (2 n_label)."""
    counts = df.groupBy(label).agg(F.count(F.lit(1)).alias("rows"))
    total = F.sum("rows").over(Window.partitionBy())
    return counts.select(
        F.col(label).cast("int").alias("label"),
        F.col("rows").cast("bigint").alias("rows"),
        (total / (F.lit(2.0) * F.col("rows"))).alias("weight"),
    )
