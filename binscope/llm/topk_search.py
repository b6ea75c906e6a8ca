"""Exact top-k search by inner product.

Queries and candidates are dealt into blocks of bounded size. Every pair of a
query block and a candidate block is one tile: a matrix product that keeps only
the k best candidates of each query. The short lists of a query are then merged
in a tree, so that no task sees more than ``FAN_IN`` lists of a query at once.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from binscope.session import checkpoint_root

BLOCK_ROWS = 4096
FAN_IN = 64
STRIPE_ROWS = 256


def quantized(embedding: Column, scale: int = 256) -> Column:
    """floor(scale * x) of every component; null if the vector or a component is null or not finite."""
    values = F.transform(embedding, lambda x: x.cast("double"))
    odd = F.exists(values, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.when(~odd, F.transform(values, lambda x: F.floor(x * scale).cast("long")))


def best_of_tile(queries: np.ndarray, query_ids: np.ndarray, rows: np.ndarray, row_ids: np.ndarray, k: int):
    """(query number, row number, score) of each query's k best rows, ties to the first ones.

    A row with the query's id is left out. Products run in double precision where every sum
    is exactly representable, else in 64-bit integers.
    """
    width = queries.shape[1]
    largest = float(np.abs(queries).max(initial=0)) * float(np.abs(rows).max(initial=0)) * max(width, 1)
    kind = np.float64 if largest < 2**53 else np.int64
    turned = rows.astype(kind).T
    found = []
    for start in range(0, len(queries), STRIPE_ROWS):
        scores = (queries[start : start + STRIPE_ROWS].astype(kind) @ turned).astype(np.int64)
        own = query_ids[start : start + STRIPE_ROWS, None] == row_ids[None, :]
        allowed = ~own
        scores[own] = np.iinfo(np.int64).min
        if len(row_ids) > k:
            bar = np.partition(scores, len(row_ids) - k, axis=1)[:, -k][:, None]
            above = scores > bar
            ties = scores == bar
            room = k - above.sum(axis=1, keepdims=True)
            allowed &= above | (ties & (np.cumsum(ties, axis=1) <= room))
        q, r = np.nonzero(allowed)
        found.append((q + start, r, scores[q, r]))
    return tuple(np.concatenate(x) for x in zip(*found))


def top_k(vectors: DataFrame, is_query: Column, k: int = 5, *, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """The k rows with the highest inner product for every query, other than the query itself.

    ``vectors`` has ``vec_id`` (long) and ``vec`` (array of long); ``is_query``
    tells queries by ``vec_id``. Returns query_id, rank (from 1), vec_id and
    score; equal scores go by ascending vec_id. Queries with fewer than k
    partners get them all.

    Rows with a null id or vector take no part. Rows that share a vec_id all
    count: a query leaves out only its own row, and each query row has a list of
    its own. Vectors are compared only with vectors of the same length. An empty table gives an empty result.
    """
    spark = vectors.sparkSession
    checkpoint_root(spark)
    rows = (
        vectors.where(F.col("vec_id").isNotNull() & F.col("vec").isNotNull())
        .select("vec_id", "vec", F.size("vec").alias("width"), F.monotonically_increasing_id().alias("row"))
        .checkpoint()
    )
    queries = rows.where(is_query)
    row_blocks = max(1, -(-rows.count() // block_rows))
    query_blocks = max(1, -(-queries.count() // block_rows))
    block = lambda n: F.pmod(F.xxhash64("row"), F.lit(n)).cast("int")
    each = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    left = queries.withColumn("query_block", block(query_blocks)).withColumn("row_block", each(row_blocks))
    right = rows.withColumn("row_block", block(row_blocks)).withColumn("query_block", each(query_blocks))

    def tile(rows: pd.DataFrame) -> pd.DataFrame:
        q, r = rows[rows["asks"]], rows[~rows["asks"]].sort_values(["vec_id", "row"])
        if q.empty or r.empty:
            return pd.DataFrame({"query": [], "query_id": [], "vec_id": [], "score": [], "list": []}).astype("int64")
        asking = q["row"].to_numpy()
        at, to, score = best_of_tile(np.stack(q["vec"]), asking, np.stack(r["vec"]), r["row"].to_numpy(), k)
        return pd.DataFrame({"query": asking[at], "query_id": q["vec_id"].to_numpy()[at], "vec_id": r["vec_id"].to_numpy()[to], "score": score, "list": r["row_block"].iloc[0]})

    both = left.withColumn("asks", F.lit(True)).unionByName(right.withColumn("asks", F.lit(False)))
    lists = both.groupBy("width", "query_block", "row_block").applyInPandas(tile, "query long, query_id long, vec_id long, score long, list long")

    order = [F.col("score").desc(), F.col("vec_id")]
    count = row_blocks
    while count > FAN_IN:
        count = -(-count // FAN_IN)
        lists = lists.withColumn("list", F.floor(F.col("list") / FAN_IN))
        merged = Window.partitionBy("query", "list").orderBy(*order)
        lists = lists.withColumn("rank", F.row_number().over(merged)).where(F.col("rank") <= k).drop("rank")
    last = Window.partitionBy("query").orderBy(*order)
    return lists.withColumn("rank", F.row_number().over(last)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
