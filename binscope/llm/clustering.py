"""Centroid clustering with zone maps along a space-filling curve.

Vectors are sorted by their place on a Hilbert curve and cut into blocks, so a
block holds vectors that are near each other. Each block knows the box its
vectors lie in. A centroid can be nearest to one of them only if its least
distance to the box is not above the smallest of all greatest distances; the
block's vectors are compared exactly with these centroids alone.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from binscope.session import checkpoint_root

BLOCK_ROWS = 256
CURVE_BITS = 2
#: Squared distances of vectors within this bound fit 64 bits up to 8,192 components.
LARGEST = 1 << 24


def curve_places(cells: np.ndarray, bits: int) -> list[bytes]:
    """Each row's place on the Hilbert curve through a grid of 2^bits cells a side, as bytes that sort like it.

    Skilling's transform: undo the excess rotations from the highest bit down, then take the Gray code.
    """
    axes = cells.T.astype(np.int64).copy()
    for bit in range(bits - 1, 0, -1):
        below = (1 << bit) - 1
        for axis in axes:
            inverted = (axis >> bit & 1).astype(bool)
            swapped = np.where(inverted, 0, (axes[0] ^ axis) & below)
            axes[0] ^= np.where(inverted, below, swapped)
            axis ^= swapped
    for i in range(1, len(axes)):
        axes[i] ^= axes[i - 1]
    turned = np.zeros(len(cells), np.int64)
    for bit in range(bits - 1, 0, -1):
        turned ^= np.where(axes[-1] >> bit & 1, (1 << bit) - 1, 0)
    axes ^= turned
    planes = np.stack([axes >> bit & 1 for bit in range(bits - 1, -1, -1)])  # highest bits of all axes first
    packed = np.packbits(planes.transpose(2, 0, 1).reshape(len(cells), -1).astype(np.uint8), axis=1)
    return [row.tobytes() for row in packed]


def box_candidates(low: np.ndarray, high: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Numbers of the centroids that can be nearest to a vector inside the box."""
    outside = np.maximum(0, np.maximum(low - centroids, centroids - high))
    across = np.maximum(np.abs(centroids - low), np.abs(high - centroids))
    return np.flatnonzero((outside**2).sum(axis=1) <= (across**2).sum(axis=1).min())


def nearest(vectors: np.ndarray, low: np.ndarray, high: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(centroid, squared distance) of every vector of a block; ties go to the smaller number."""
    chosen = box_candidates(low, high, centroids)
    distances = np.stack([((vectors - c) ** 2).sum(axis=1) for c in centroids[chosen]])
    best = distances.argmin(axis=0)
    return chosen[best], distances[best, np.arange(len(vectors))]


def _blocks(vectors: DataFrame) -> DataFrame:
    """Rows of (ids, flattened vectors, low, high), each a stretch of the curve."""
    low, high = vectors.agg(F.min(F.array_min("vec")), F.max(F.array_max("vec"))).first()
    side = max(1, (high or 0) - (low or 0) + 1)

    @F.arrow_udf("binary")
    def place(rows: pa.Array) -> pa.Array:
        x = rows.flatten().to_numpy().reshape(len(rows), -1)
        return pa.array(curve_places((x - (low or 0) << CURVE_BITS) // side, CURVE_BITS), pa.binary())

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), BLOCK_ROWS):
                ids, rows = batch.slice(at, BLOCK_ROWS).columns
                x = rows.flatten().to_numpy().reshape(len(rows), -1)
                columns = [ids.to_numpy(), x.ravel(), x.min(axis=0), x.max(axis=0)]
                yield pa.record_batch([pa.array([c], pa.list_(pa.int64())) for c in columns], names=["ids", "vectors", "low", "high"])

    # Copies of one vector share a place; their ids spread them over several ranges.
    ordered = vectors.withColumn("place", place("vec")).repartitionByRange("place", "vec_id").sortWithinPartitions("place", "vec_id")
    packed = ordered.select("vec_id", "vec").mapInArrow(pack, "ids array<long>, vectors array<long>, low array<long>, high array<long>")
    return packed.checkpoint()


def _each_block(batches: Iterator[pa.RecordBatch], centroids: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
    """(ids, vectors, centroid, squared distance) of every block."""
    for batch in batches:
        for ids, flat, low, high in zip(*batch.columns):
            ids, flat, low, high = (x.values.to_numpy() for x in (ids, flat, low, high))
            vectors = flat.reshape(len(ids), -1)
            yield ids, vectors, *nearest(vectors, low, high, centroids)


def _totals(blocks: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """For every centroid the sum of its vectors' components, their number last."""
    k, width = centroids.shape

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((k, width + 1), np.int64)
        for _, vectors, cluster, _ in _each_block(batches, centroids):
            np.add.at(total, cluster, np.hstack([vectors, np.ones((len(vectors), 1), np.int64)]))
        yield pa.record_batch([pa.array(np.arange(total.size)), pa.array(total.ravel())], names=["place", "total"])

    sums = blocks.mapInArrow(add, "place long, total long").groupBy("place").agg(F.sum(F.col("total").cast("decimal(38, 0)")).alias("total"))
    out = np.zeros(k * (width + 1), object)
    for place, total in sums.collect():  # k * (width + 1) rows
        out[place] = int(total)
    return out.reshape(k, width + 1)


def hashed_starts(vectors: DataFrame, k: int, seed: int) -> np.ndarray:
    """The vectors whose ids, written behind the seed, have the ``k`` smallest SHA-256 hashes, in that order."""
    key = F.sha2(F.concat_ws(":", F.lit(str(seed)), F.col("vec_id").cast("string")), 256)
    return np.array([r["vec"] for r in vectors.orderBy(key, "vec").limit(k).collect()], np.int64)


def usable(vectors: DataFrame, width: int) -> DataFrame:
    """Vectors with an id and exactly ``width`` components, none null or beyond ``LARGEST``."""
    fits = lambda x: x.isNotNull() & (F.abs(x) <= LARGEST)
    return vectors.select("vec_id", "vec").where(F.col("vec_id").isNotNull() & (F.size("vec") == width) & F.forall("vec", fits))


def cluster(vectors: DataFrame, width: int, starts: Callable[[DataFrame], np.ndarray], rounds: int = 5) -> DataFrame:
    """Lloyd's algorithm in whole numbers over ``vectors`` (vec_id, vec as array of long).

    ``starts`` picks the first centroids from the vectors. Each of ``rounds``
    rounds moves every centroid that has vectors to their componentwise mean,
    rounded down; then vectors are assigned once more. Returns vec_id, cluster,
    distance (squared), the sums of distances over the cluster
    (``cluster_inertia``) and over all vectors (``inertia``), and ``centroid``.

    Ties go to the smaller centroid number. Vectors that are not ``usable``
    take no part; rows that repeat count each time. With no vectors left the
    result is empty.
    """
    spark = vectors.sparkSession
    checkpoint_root(spark)
    kept = usable(vectors, width)
    centroids = starts(kept)
    schema = "vec_id long, cluster int, distance long"
    if not len(centroids):
        return spark.createDataFrame([], f"{schema}, cluster_inertia long, inertia long, centroid array<long>")
    blocks = _blocks(kept)
    for _ in range(rounds):
        totals = _totals(blocks, centroids)
        moved = [[x // row[-1] for x in row[:-1]] if row[-1] else old.tolist() for row, old in zip(totals.tolist(), centroids)]
        centroids = np.array(moved, np.int64)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, _, number, distance in _each_block(batches, centroids):
            yield pa.record_batch([pa.array(ids), pa.array(number.astype(np.int32)), pa.array(distance)], names=["vec_id", "cluster", "distance"])

    assigned = blocks.mapInArrow(assign, schema).checkpoint()
    inertia = dict(assigned.groupBy("cluster").agg(F.sum("distance")).collect())  # a row per centroid
    rows = [(c, int(inertia[c]), int(sum(inertia.values())), centroids[c].tolist()) for c in inertia]
    clusters = spark.createDataFrame(rows, "cluster int, cluster_inertia long, inertia long, centroid array<long>")
    return assigned.join(F.broadcast(clusters), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid")
