"""A quality classifier: histogram gradient-boosted trees over document statistics.

Statistics of whole texts are computed on the executors. The trees are grown on
a bounded sample of labelled rows, kept as flat arrays, and followed for all
texts of a batch at once.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

SAMPLE_ROWS = 12_000
SYMBOLS = b"!*$%&#|.,;:?\"'()-_/=<>[]{}@+"


def text_statistics(text: bytes) -> list[float]:
    """Numbers that describe the form of a UTF-8 text, not what it is about."""
    size = max(1, len(text))
    octets = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    share = octets / size
    words = text.split()
    lines = text.split(b"\n")
    seen = Counter(words)
    count = max(1, len(words))
    used = share[share > 0]
    return [
        np.log1p(len(text)),
        np.log1p(len(words)),
        np.log1p(len(lines)),
        len(text) / count,
        len(seen) / count,
        max(seen.values(), default=0) / count,
        len(set(lines)) / len(lines),
        sum(w[-1:] in b"!*$%&#" for w in words) / count,
        -float((used * np.log(used)).sum()),
        share[65:91].sum(),
        share[97:123].sum(),
        share[48:58].sum(),
        share[128:].sum(),
        share[[*range(9, 14), 32]].sum(),
        *share[list(SYMBOLS)],
    ]


@dataclass
class Trees:
    """Complete binary trees of equal depth; node i has children 2i + 1 and 2i + 2."""

    base: float
    feature: np.ndarray
    bound: np.ndarray
    leaf: np.ndarray

    def scores(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of statistics."""
        margin = np.full(len(x), self.base)
        rows = np.arange(len(x))
        inner = self.feature.shape[1]
        for feature, bound, leaf in zip(self.feature, self.bound, self.leaf):
            node = np.zeros(len(x), np.int64)
            while len(node) and node[0] < inner:
                node = 2 * node + 1 + (x[rows, feature[node]] > bound[node])
            margin += leaf[node - inner]
        return 1 / (1 + np.exp(-margin))


def grow_trees(x: np.ndarray, y: np.ndarray, *, trees: int = 60, depth: int = 4, bins: int = 32, rate: float = 0.2, smooth: float = 5.0) -> Trees:
    """Boosted trees for log loss on rows ``x`` with labels ``y`` (0 or 1).

    Values are binned once by quantiles; a level's splits come from histograms
    of gradients and curvatures over (node, bin).
    """
    inner, n, width = 2**depth - 1, len(y), x.shape[1] if x.ndim == 2 else 0
    positive = (y.sum() + 1) / (n + 2)
    out = Trees(float(np.log(positive / (1 - positive))), np.zeros((0, inner), np.int64), np.zeros((0, inner)), np.zeros((0, inner + 1)))
    if n == 0 or y.min() == y.max():
        return out
    cuts = np.quantile(x, np.arange(1, bins) / bins, axis=0)
    binned = np.stack([np.searchsorted(cuts[:, j], x[:, j]) for j in range(width)])
    margin = np.full(n, out.base)
    for _ in range(trees):
        p = 1 / (1 + np.exp(-margin))
        gradient, curvature = y - p, p * (1 - p)
        feature, bound = np.zeros(inner, np.int64), np.full(inner, np.inf)
        node = np.zeros(n, np.int64)
        for level in range(depth):
            first, nodes = 2**level - 1, 2**level
            at = (node - first) * bins
            sums = lambda w: np.stack([np.bincount(at + b, w, nodes * bins) for b in binned]).reshape(width, nodes, bins)
            g, h = sums(gradient).cumsum(axis=2), sums(curvature).cumsum(axis=2)
            all_g, all_h = g[:, :, -1:], h[:, :, -1:]
            gain = g**2 / (h + smooth) + (all_g - g) ** 2 / (all_h - h + smooth) - all_g**2 / (all_h + smooth)
            gain[:, :, -1] = 0
            flat = gain.transpose(1, 0, 2).reshape(nodes, -1)
            best = flat.argmax(axis=1)
            split = flat[np.arange(nodes), best] > 1e-9
            which, cut = np.divmod(best, bins)
            feature[first : first + nodes] = which
            bound[first : first + nodes] = np.where(split, cuts[np.minimum(cut, bins - 2), which], np.inf)
            node = 2 * node + 1 + (x[np.arange(n), feature[node]] > bound[node])
        leaf = rate * np.bincount(node - inner, gradient, inner + 1) / (np.bincount(node - inner, curvature, inner + 1) + smooth)
        margin += leaf[node - inner]
        out.feature, out.bound, out.leaf = np.vstack([out.feature, feature]), np.vstack([out.bound, bound]), np.vstack([out.leaf, leaf])
    return out


def _statistics(texts: pa.Array) -> np.ndarray:
    return np.array([text_statistics(t or b"") for t in texts.cast(pa.binary()).to_pylist()], float).reshape(len(texts), -1)


@F.arrow_udf(ArrayType(DoubleType()))
def statistics(texts: pa.Array) -> pa.Array:
    """``text_statistics`` of a text column; a null text counts as empty."""
    return pa.array(list(_statistics(texts)), pa.list_(pa.float64()))


def learn_quality(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> Trees:
    """Trees that tell label 1 from label 0.

    ``docs`` has doc_id and text, ``labels`` doc_id and label; rows without a
    label of 0 or 1 are not used. About ``sample_rows`` labelled rows are
    learned from, chosen by a hash of doc_id, and only their statistics reach
    the driver.
    """
    known = labels.where("label in (0, 1)").select("doc_id", "label")
    share = min(1.0, sample_rows / max(1, known.count()))
    chosen = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < F.lit(share * (1 << 20))
    measured = docs.where(chosen).select("doc_id", statistics("text").alias("x"))
    rows = measured.join(known.where(chosen), "doc_id").select("doc_id", "x", "label").toArrow().sort_by("doc_id")
    x = np.array(rows.column("x").to_pylist(), float)
    return grow_trees(x, rows.column("label").to_numpy().astype(float))


def quality_of(trees: Trees, df: DataFrame) -> Callable[[Column], Column]:
    """A function from a text column to the probability of label 1; null counts as empty."""
    shared = df.sparkSession.sparkContext.broadcast(trees)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(shared.value.scores(_statistics(texts)))

    return score
