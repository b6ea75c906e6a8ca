"""Models over very many 0/1 features, such as all words of a corpus.

A row lists the numbers of the features that it has; nothing is stored for the
others. Levels (words, ids, tags) get their numbers from a distributed sort, so
the list of levels never reaches the driver. The logistic fit needs gradients
only and the components need products with the covariance only: each step is one
pass over the rows, and no features x features matrix exists anywhere.

Each Python worker holds a few numbers per feature (three for the logistic fit,
twice ``components + SPARE`` for components), and the driver those of the last
``MEMORY`` steps. ``MAX_NUMBERS`` bounds what is sent to a worker.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from binscope.operators.gram import added_up
from binscope.session import write_table

MAX_NUMBERS = 20_000_000  # 160 MB
BLOCK_NUMBERS = 4096
FREQUENT = 4096
MEMORY = 30
SPARE = 6

Respond = Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]


def numbered_levels(levels: DataFrame, column: str, path: str) -> DataFrame:
    """``levels`` (one row per level) with ``number``: its place from 0 in the order of ``column``.

    The sorted table is stored at ``path``; only its partitions' sizes are added up in one task.
    """
    stored = write_table(levels.orderBy(column).withColumn("place", F.monotonically_increasing_id()), path)
    part = F.shiftrightunsigned("place", 33)
    sizes = stored.groupBy(part.alias("part")).agg(F.count("*").alias("size"))
    before = F.sum("size").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    starts = sizes.select("part", F.coalesce(before, F.lit(0)).alias("before"))
    number = F.col("before") + F.col("place").bitwiseAND(F.lit((1 << 33) - 1))
    return stored.join(F.broadcast(starts), part == F.col("part")).select(*levels.columns, number.alias("number"))


def sparse_rows(rows: DataFrame, held: str, levels: DataFrame, column: str, uses: str) -> DataFrame:
    """``rows`` with the array ``held`` of distinct levels replaced by ``features``, their sorted numbers.

    The other columns identify a row. ``levels`` has ``column``, ``number`` and
    ``uses``, the rows that hold the level. A level in more than one of ``FREQUENT``
    uses would crowd one task of a join; there are fewer than ``FREQUENT`` such
    levels, so those are broadcast.
    """
    others = [c for c in rows.columns if c != held]
    total = levels.agg(F.sum(uses)).first()[0] or 0
    frequent = F.broadcast(levels.where(F.col(uses) * FREQUENT > total).select(column, "number"))
    rare = levels.where(F.col(uses) * FREQUENT <= total).select(column, "number")
    pairs = rows.select(*others, F.explode(held).alias(column))
    found = pairs.join(frequent, column).unionByName(pairs.join(frequent, column, "left_anti").join(rare, column))
    every = found.select(*others, "number").unionByName(rows.select(*others, F.lit(None).cast("long").alias("number")))
    return every.groupBy(*others).agg(F.sort_array(F.collect_list("number")).alias("features"))


def products(rows: DataFrame, vectors: np.ndarray, respond: Respond, label: Column) -> tuple[np.ndarray, np.ndarray]:
    """Sum over rows x of x r^T, and of the totals, where (r, totals) = ``respond(x^T vectors, label)``.

    ``respond`` gets a batch of rows: their products with ``vectors`` and their
    labels. It returns one row of answers each, and totals of the batch.
    """
    width = len(vectors)
    if vectors.size > MAX_NUMBERS:
        raise ValueError(f"{width} features with {vectors.shape[1]} numbers each are more than a worker holds")
    shared = rows.sparkSession.sparkContext.broadcast(vectors)

    def reduce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        v, sums, totals = shared.value, None, None
        for batch in batches:
            if not batch.num_rows:
                continue
            lists = batch.column(0)
            row = np.repeat(np.arange(len(lists)), pc.list_value_length(lists).to_numpy(zero_copy_only=False))
            used, place = np.unique(lists.flatten().to_numpy(zero_copy_only=False).astype(np.int64), return_inverse=True)
            scores = np.column_stack([np.bincount(row, weights=x[place], minlength=len(lists)) for x in v[used].T])
            answers, part = respond(scores, batch.column(1).to_numpy(zero_copy_only=False))
            if sums is None:
                sums, totals = np.zeros((width, answers.shape[1])), np.zeros(len(part))
            totals += part
            sums[used] += np.column_stack([np.bincount(place, weights=a[row], minlength=len(used)) for a in answers.T])
        if sums is None:
            return
        step = max(1, BLOCK_NUMBERS // sums.shape[1])
        yield pa.RecordBatch.from_pydict({"start": pa.array([-1], pa.int64()), "sums": pa.array([totals], pa.list_(pa.float64()))})
        for start in range(0, width, step):
            block = sums[start : start + step]
            if block.any():
                yield pa.RecordBatch.from_pydict({"start": pa.array([start], pa.int64()), "sums": pa.array([block.ravel()], pa.list_(pa.float64()))})

    partials = rows.select("features", label.cast("double").alias("label")).mapInArrow(reduce, "start long, sums array<double>")
    blocks = added_up(partials, "start", F.col("sums"))
    shared.destroy()
    totals = blocks.pop(-1)
    columns = respond(np.zeros((1, vectors.shape[1])), np.zeros(1))[0].shape[1]
    out = np.zeros((width, columns))
    for start, block in blocks.items():
        block = block.reshape(-1, columns)
        out[start : start + len(block)] = block
    return out, totals


def fit_logistic(rows: DataFrame, width: int, label: str = "label", C: float = 1.0, tolerance: float = 1e-5, max_passes: int = 1000) -> tuple[np.ndarray, float]:
    """Coefficients and intercept that minimize ``logreg.fit_newton``'s objective, by limited-memory BFGS.

    Stops when the gradient is no longer than ``tolerance``. The penalty makes
    the objective curve by at least 1 along every coefficient, so that bounds
    their distance from the minimum.
    """
    counts = rows.agg(F.count("*").alias("n"), F.sum(label).alias("ones")).first()
    if not 0 < (counts["ones"] or 0) < counts["n"]:
        raise ValueError("a logistic model needs rows of both labels")

    def evaluate(at: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        intercept = at[-1]

        def respond(scores: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            m = scores[:, 0] + intercept
            p = np.exp(-np.logaddexp(0, -m))
            spread = p * (1 - p)
            return np.column_stack([p - y, spread]), np.array([np.sum(np.logaddexp(0, m) - y * m), np.sum(p - y), spread.sum()])

        sums, (loss, slope, curve) = products(rows, at[:-1, None], respond, F.col(label))
        gradient = C * np.append(sums[:, 0], slope)
        gradient[:-1] += at[:-1]
        diagonal = C * np.append(sums[:, 1], curve)
        diagonal[:-1] += 1
        return C * loss + at[:-1] @ at[:-1] / 2, gradient, np.maximum(diagonal, 1e-12)

    at = np.zeros(width + 1)
    at[-1] = np.log(counts["ones"] / (counts["n"] - counts["ones"]))
    value, gradient, diagonal = evaluate(at)
    past: list[tuple[np.ndarray, np.ndarray]] = []
    passes = 1
    while np.linalg.norm(gradient) > tolerance:
        direction = -_inverse_times(gradient, past, diagonal)
        size = 1.0
        while True:
            if passes == max_passes:
                raise RuntimeError(f"the logistic fit did not converge in {max_passes} passes")
            new = evaluate(at + size * direction)
            passes += 1
            if new[0] <= value + 1e-4 * size * (gradient @ direction) + 1e-13 * abs(value):
                break
            size /= 2
        past = [*past, (size * direction, new[1] - gradient)][-MEMORY:]
        at = at + size * direction
        value, gradient, diagonal = new
    return at[:-1], float(at[-1])


def _inverse_times(gradient: np.ndarray, past: list[tuple[np.ndarray, np.ndarray]], diagonal: np.ndarray) -> np.ndarray:
    """The gradient times the inverse Hessian, estimated from past (step, change of gradient) and its diagonal."""
    q, shares = gradient.copy(), []
    for step, change in reversed(past):
        shares.append((step @ q) / (step @ change))
        q -= shares[-1] * change
    q /= diagonal
    for (step, change), share in zip(past, reversed(shares)):
        q += (share - (change @ q) / (step @ change)) * step
    return q


def leading_components(rows: DataFrame, width: int, k: int = 10, tolerance: float = 0.005, max_passes: int = 500) -> tuple[np.ndarray, np.ndarray]:
    """Unit loadings (features x components) and variances of the ``k`` leading principal components.

    Block conjugate gradients: each pass multiplies the covariance with what the
    current components still miss, and the best components are taken from the
    span of the current ones, that and the last change. Stops when
    ``|C v - l v| <= tolerance * l`` for every component v with variance l. The
    largest loading of each is positive.
    """
    size = width if width <= 3 * (k + SPARE) else k + SPARE
    nothing = F.lit(0.0)

    def with_ones(scores: np.ndarray, _: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        ones = np.ones((len(scores), 1))
        return np.hstack([scores, ones]), np.array([len(scores)])

    def times_covariance(v: np.ndarray) -> np.ndarray:
        sums, (n,) = products(rows, v, with_ones, nothing)
        uses = sums[:, -1]
        return (sums[:, :-1] - np.outer(uses / n, uses @ v)) / max(n - 1, 1)

    basis = np.eye(width) if size == width else np.linalg.qr(np.random.default_rng(0).normal(size=(width, size)))[0]
    image = times_covariance(basis)
    for _ in range(max_passes):
        small = basis.T @ image
        values, turn = np.linalg.eigh((small + small.T) / 2)
        values, turn = values[::-1][:size], turn[:, ::-1][:, :size]
        v, cv = basis @ turn, image @ turn
        missing = cv - v * values
        if (np.linalg.norm(missing[:, :k], axis=0) <= tolerance * values[:k] + 1e-10 * abs(values[0])).all():
            break
        change, c_change = _perpendicular(basis[:, size:] @ turn[size:], image[:, size:] @ turn[size:], v, cv)
        held = np.hstack([v, change])
        fresh, _ = _perpendicular(missing, missing, held, held)
        fresh, _ = _perpendicular(fresh, fresh, held, held)
        basis, image = np.hstack([held, fresh]), np.hstack([cv, c_change, times_covariance(fresh)])
    else:
        raise RuntimeError(f"the components did not converge in {max_passes} passes")
    top = v[:, :k]
    largest = top[np.abs(top).argmax(axis=0), np.arange(top.shape[1])]
    return top * np.where(largest < 0, -1.0, 1.0), np.clip(values[:k], 0.0, None)


def _perpendicular(x: np.ndarray, cx: np.ndarray, to: np.ndarray, c_to: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Unit vectors that span the part of ``x`` perpendicular to ``to``, and their images, given those of both."""
    along = to.T @ x
    x, cx = x - to @ along, cx - c_to @ along
    lengths = np.linalg.norm(x, axis=0)
    x, cx = x[:, lengths > 0] / lengths[lengths > 0], cx[:, lengths > 0] / lengths[lengths > 0]
    squares, turn = np.linalg.eigh(x.T @ x)
    turn = turn[:, squares > 1e-10] / np.sqrt(squares[squares > 1e-10])
    return x @ turn, cx @ turn


def numbers_of(number: Column, table: np.ndarray, df: DataFrame) -> Column:
    """Row ``number`` of ``table`` (features x columns) as an array; the executors look it up."""
    shared = df.sparkSession.sparkContext.broadcast(table)

    @F.pandas_udf("array<double>")
    def look_up(n: pd.Series) -> pd.Series:
        return pd.Series(list(shared.value[n.to_numpy()]), index=n.index)

    return look_up(number)
