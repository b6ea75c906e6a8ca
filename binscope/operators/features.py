"""Standardized feature matrices, made from a table by a recipe.

A recipe names the columns that identify a row, the label and the features:
numbers, categories (one 0/1 column for every level but the first in code-point
order) and flags. Each feature is standardized over the rows used, with the
population deviation; a constant feature becomes 0.

The matrix is kept wide (one column per feature) because every model reads
whole rows; ``to_long`` gives the one-row-per-feature form.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field, replace
from functools import reduce
from operator import and_

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from binscope.operators.encoding import dummy_columns, sorted_levels
from binscope.operators.scaling import Moments, fit_moments


@dataclass(frozen=True)
class Recipe:
    """What to make a feature matrix of.

    ``identity`` are the columns that name a row; the last is a number that gives
    the rows their order within the others. With ``copies``, rows may share an
    identity if they are equal, and are told apart by ``copy`` (1, 2, ...).
    ``labels`` maps values of the column ``outcome`` to 1 and 0. Rows with other
    outcomes, or without one of the columns ``required``, are not used.
    """

    identity: tuple[str, ...]
    outcome: str
    labels: Mapping[str, int]
    numbers: Mapping[str, Column]
    categories: Mapping[str, Column] = field(default_factory=dict)
    flags: Mapping[str, Column] = field(default_factory=dict)
    required: tuple[str, ...] = ()
    copies: bool = False

    @property
    def ids(self) -> tuple[str, ...]:
        return (*self.identity, "copy") if self.copies else self.identity

    def complete(self) -> Column:
        """Whether a row has all required columns."""
        return reduce(and_, [F.col(c).isNotNull() for c in self.required], F.lit(True))

    def label(self) -> Column:
        """1, 0 or null by the row's outcome (exact match)."""
        return reduce(lambda rest, v: F.when(F.col(self.outcome) == F.lit(v), F.lit(self.labels[v])).otherwise(rest), self.labels, F.lit(None).cast("int"))

    def values(self, rows: DataFrame, keep: list[str | Column]) -> DataFrame:
        """``keep`` and the recipe's numbers, category levels and flags."""
        numbers = {**self.numbers, **self.flags}
        return rows.select(
            *keep,
            *[value.cast("double").alias(name) for name, value in numbers.items()],
            *[value.alias(name) for name, value in self.categories.items()],
        )

    def design(self, levels: Mapping[str, list[str]], drop_first: bool = True) -> dict[str, Column]:
        """Unscaled feature columns over ``values``, by name, in matrix order."""
        names = [f"{c}_{level}" for c, found in levels.items() for level in found[int(drop_first) :]]
        dummies = [col for c, found in levels.items() for col in dummy_columns(F.col(c), found, c, drop_first)]
        return {**{n: F.col(n) for n in self.numbers}, **dict(zip(names, dummies)), **{n: F.col(n) for n in self.flags}}


@dataclass(frozen=True)
class FeatureMatrix:
    """Wide standardized matrix ``(<ids>, label, <features>)`` and what it was made with."""

    df: DataFrame
    features: list[str]
    moments: Moments
    levels: dict[str, list[str]]
    recipe: Recipe

    def with_columns(self, df: DataFrame) -> FeatureMatrix:
        return replace(self, df=df)


def with_copy_number(rows: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    """Number identical rows sharing ``keys`` as copy 1, 2, ...

    Copies of one record are identical, so their order inside a key does not
    matter; each key holds only the few copies of one record.
    """
    w = Window.partitionBy(*keys).orderBy(*keys)
    return rows.withColumn("copy", F.row_number().over(w).cast("int"))


def feature_values(rows: DataFrame, recipe: Recipe, keep: tuple[str, ...] = ()) -> tuple[DataFrame, dict[str, list[str]]]:
    """The rows a matrix is made of as ``(<ids>, label, <keep>, <values>)``, persisted, and their category levels.

    Values are computed before copies are numbered, so texts are never shuffled.
    """
    used = rows.where(F.col(recipe.outcome).isin(*recipe.labels) & recipe.complete())
    raw = recipe.values(used, [*recipe.identity, recipe.label().alias("label"), *keep])
    if recipe.copies:
        raw = with_copy_number(raw, recipe.identity)
    raw = raw.persist(StorageLevel.MEMORY_AND_DISK)
    return raw, {c: sorted_levels(raw, c) for c in recipe.categories}


def unscaled_matrix(rows: DataFrame, recipe: Recipe) -> tuple[DataFrame, list[str], dict[str, list[str]]]:
    """``(<ids>, label, <unscaled features>)``, the features' names and the category levels."""
    raw, levels = feature_values(rows, recipe)
    columns = recipe.design(levels)
    return raw.select(*recipe.ids, "label", *[c.alias(n) for n, c in columns.items()]), list(columns), levels


def build_feature_matrix(rows: DataFrame, recipe: Recipe) -> FeatureMatrix:
    """The rows of a table that ``recipe`` uses, as a standardized wide matrix."""
    design, names, levels = unscaled_matrix(rows, recipe)
    moments = fit_moments(design, names)
    scaled = design.select(*recipe.ids, "label", *[moments.scaled(f).alias(f) for f in names])
    return FeatureMatrix(scaled, names, moments, levels, recipe)


def to_long(matrix: FeatureMatrix) -> DataFrame:
    """One row per matrix row and feature: ``(<ids>, label, feature, value)``."""
    return matrix.df.unpivot([*matrix.recipe.ids, "label"], matrix.features, "feature", "value")


def unscaled_rows(rows: DataFrame, recipe: Recipe, levels: Mapping[str, list[str]], keep: list[str | Column]) -> DataFrame:
    """``keep`` and the unscaled features of other rows of the same kind, with the category levels of a matrix.

    A category level not among them gives 0 in every column of its category, as a null does.
    """
    values = recipe.values(rows, keep)
    return values.select(*values.columns[: len(keep)], *[c.alias(n) for n, c in recipe.design(levels).items()])


def score_rows(rows: DataFrame, matrix: FeatureMatrix, keep: list[str]) -> DataFrame:
    """Other rows of the same kind, standardized as the matrix's rows were."""
    design = unscaled_rows(rows, matrix.recipe, matrix.levels, keep)
    return design.select(*keep, *[matrix.moments.scaled(f).alias(f) for f in matrix.features])
