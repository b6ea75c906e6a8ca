"""Mixing sources to target weights, with DataFrame operations only.

Every document gets a hash-random key. A source's documents are taken in key
order until the source's budget of words is used up; a source smaller than its
budget is gone through again, up to ``max_repeats`` times. Keys are uniform, so
their leading bits cut each source into ranges of even size. Words are summed
per range first and then inside each range, which gives every document its
exact place in the source's order while no task ever holds a whole source.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from binscope.session import checkpoint_root

RANGE_BITS = 12


def word_count(text: Column) -> Column:
    """Number of runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def sorted_positions(rows: DataFrame, column: str) -> DataFrame:
    """Add ``position``: each row's 0-based place in ascending order, nulls last.

    The sort is distributed: a row's place is its number inside its sorted
    partition plus the sizes of the partitions before it.
    """
    checkpoint_root(rows.sparkSession)
    numbered = (
        rows.orderBy(F.col(column).asc_nulls_last())
        .withColumn("_row", F.monotonically_increasing_id())
        .checkpoint()
        .withColumn("_part", F.shiftright("_row", 33))
    )
    parts = numbered.groupBy("_part").agg(F.count("*").alias("_rows"))
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = parts.select("_part", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_start"))
    inside = F.col("_row").bitwiseAND(F.lit((1 << 33) - 1))
    return numbered.join(starts, "_part").withColumn("position", F.col("_start") + inside).drop("_row", "_part", "_rows", "_start")


def cyclic_weights(docs: DataFrame, cycle: tuple[float, ...] = (1, 2, 3), source: str = "source") -> DataFrame:
    """Weights repeating ``cycle`` over the sources in code-point order, null last."""
    ranked = sorted_positions(docs.select(F.col(source).alias("source")).distinct(), "source")
    values = F.array(*[F.lit(float(w)) for w in cycle])
    return ranked.select("source", F.get(values, (F.col("position") % len(cycle)).cast("int")).alias("weight"))


def share_budget(sources: DataFrame, budget: float, max_repeats: float) -> DataFrame:
    """Add ``target``: ``budget`` shared by ``weight``, at most ``max_repeats`` times ``source_size``.

    What a capped source leaves is shared again among the others by weight,
    until no share is above its cap. A round is one aggregation that returns
    three numbers; the rate per unit of weight only rises, so rounds end.
    """
    cap = F.col("source_size") * float(max_repeats)
    rate, capped_before = 0.0, -1
    while True:
        capped = cap <= F.col("weight") * F.lit(rate)
        row = sources.agg(
            F.sum(F.when(capped, cap)).alias("used"),
            F.sum(F.when(~capped, F.col("weight"))).alias("weight"),
            F.sum(capped.cast("long")).alias("capped"),
        ).first()
        if not row["weight"] or row["capped"] == capped_before:
            break
        rate, capped_before = max(rate, (budget - (row["used"] or 0.0)) / row["weight"]), row["capped"]
    share = F.when(F.lit(bool(row["weight"])), F.least(cap, F.col("weight") * F.lit(rate))).when(F.col("weight") > 0, cap).otherwise(0.0)
    return sources.withColumn("target", share)


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    size: Column,
    *,
    doc_id: str = "doc_id",
    source: str = "source",
    budget: float | None = None,
    max_repeats: int = 3,
    seed: int = 42,
) -> DataFrame:
    """Add the struct column ``mix`` that says how much of each document the mix takes.

    ``weights`` has one row (source, weight) per source; sources without one
    weigh 0. ``budget`` is the mix's total size, all sizes together if not given.
    ``mix`` holds ``size``, ``source_size``, ``target`` (the source's budget),
    ``taken`` (the size the mix takes of the document, repeats counted) and
    ``copies`` (whole copies to write: the last, cut copy counts if at least
    half of it is taken).

    The sizes taken from a source add up to its rounded target. Null sources
    form a source of their own. Rows that repeat are documents of their own;
    empty documents take 0. An empty table gives an empty table. A column
    named ``mix`` is replaced; all others are kept. Reruns give the same mix.
    """
    # A string that differs for null and empty names, so that joins and windows need no special case.
    named = lambda c: F.coalesce(F.concat(F.lit("="), c), F.lit(""))
    key = F.xxhash64(F.col(doc_id), F.lit(seed))
    part = F.struct(
        named(F.col(source)).alias("source"),
        F.shiftrightunsigned(key, 64 - RANGE_BITS).alias("range"),
        key.alias("key"),
        size.cast("long").alias("size"),
    )
    # The rows travel packed, so that no name of theirs can clash with one made here.
    kept = [c for c in docs.columns if c != "mix"]
    keyed = docs.select(F.struct(*kept).alias("_row"), part.alias("_p"))

    ranges = keyed.groupBy(F.col("_p.source").alias("_source"), F.col("_p.range").alias("_range")).agg(F.sum("_p.size").alias("_words"))
    ranges = ranges.checkpoint() if checkpoint_root(docs.sparkSession) else ranges
    sizes = ranges.groupBy("_source").agg(F.sum("_words").alias("source_size"))
    if budget is None:
        budget = float(ranges.agg(F.sum("_words")).first()[0] or 0)
    weigh = weights.select(named(F.col("source")).alias("_source"), F.col("weight").cast("double"))
    sources = share_budget(
        sizes.join(weigh, "_source", "left").select("_source", "source_size", F.coalesce("weight", F.lit(0.0)).alias("weight")),
        budget,
        max_repeats,
    )

    earlier = Window.partitionBy("_source").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    placed = (
        ranges.withColumn("_before", F.coalesce(F.sum("_words").over(earlier), F.lit(0)))
        .join(sources, "_source")
        .select("_source", "_range", "_before", F.struct("source_size", "target").alias("_s"))
    )

    inside = (
        Window.partitionBy("_p.source", "_p.range")
        .orderBy("_p.key", F.col("_row")[doc_id], "_p.size")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    here = (F.col("_p.source") == F.col("_source")) & (F.col("_p.range") == F.col("_range"))
    rows = keyed.withColumn("_running", F.sum("_p.size").over(inside)).join(placed, here)
    words, whole = F.col("_p.size"), F.col("_s.source_size")
    total = F.round("_s.target").cast("long")
    epochs = F.when(whole > 0, F.floor(total / whole)).otherwise(0).cast("long")
    left = total - epochs * whole - (F.col("_before") + F.col("_running") - words)
    last = F.greatest(F.lit(0), F.least(words, left))
    mix = F.struct(
        words.alias("size"),
        whole.alias("source_size"),
        F.col("_s.target").alias("target"),
        (epochs * words + last).alias("taken"),
        (epochs + ((last > 0) & (last * 2 >= words)).cast("long")).alias("copies"),
    )
    return rows.select("_row.*", mix.alias("mix"))


def write_out_copies(mixed: DataFrame) -> DataFrame:
    """One row for each whole copy that ``mix`` asks for, without the column ``mix``."""
    rows = F.struct(*[c for c in mixed.columns if c != "mix"])
    return mixed.select(F.explode(F.array_repeat(rows, F.col("mix.copies").cast("int"))).alias("row")).select("row.*")
