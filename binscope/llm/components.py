"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from binscope.session import checkpoint_root


def connected_components(links: DataFrame) -> DataFrame:
    """Return (node, component) for every node of ``links`` (a long, b long).

    ``component`` is the smallest node that can be reached. Each step links all
    neighbours of a node to the smallest of them, first the larger neighbours,
    then the smaller ones, until only stars around the smallest nodes are left;
    the number of steps grows with the logarithm of the longest path. Every
    step is a join of grouped minima, so a node with very many links is never
    gathered in one place. Self-links and repeated links change nothing.
    """
    checkpoint_root(links.sparkSession)
    tidy = lambda a, b: F.struct(F.greatest(a, b).alias("a"), F.least(a, b).alias("b"))
    mark = lambda df: df.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
    edges = links.where("a <> b").select(tidy(F.col("a"), F.col("b")).alias("e")).select("e.*").distinct().checkpoint()
    before = mark(edges)
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        larger = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).where("a <> b").distinct()
        larger = larger.checkpoint()
        least = larger.groupBy("a").agg(F.min("b").alias("m"))
        smaller = larger.join(least, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        edges = smaller.unionByName(least.withColumnRenamed("m", "b")).distinct().checkpoint()
        now = mark(edges)
        if now == before:
            break
        before = now
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)
