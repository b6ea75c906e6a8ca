"""Campaign export records: kept rows, outcome labels and raw features.

A campaign export record is one row of ``campaign_rows``. Rows that share
``(source_file, row_no)`` are identical copies (a file landed twice); every
copy is kept and told apart by ``copy`` (1, 2, ...), so each point has the
identity ``(source_file, row_no, copy)``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from binscope.functions import json_string_member, slug_root, utc_month, whole_days, word_count
from binscope.operators.features import Recipe, with_copy_number

# Outcome states the analysis learns from, with their label values.
OUTCOME_LABELS = {"failed": 0, "successful": 1}

# Every state a campaign export may carry.
VALID_STATES = ("live", "successful", "failed", "canceled", "suspended")

# Columns a record needs before it can become a row of the feature matrix.
REQUIRED_FOR_FEATURES = ("goal", "staff_pick", "launched_at", "deadline", "created_at")

IDENTITY = ("source_file", "row_no", "copy")

# Order that decides which of a campaign's records is the newest.
NEWEST_ORDER = ["scraped_at", "loaded_at", "source_file", "row_no"]

# The category features are named category_<root>.
CATEGORY = "category"

# The six numeric features, in matrix order.
NUMERIC_FEATURES = (
    "goal",
    "launched_month",
    "launch_duration",
    "created_duration",
    "name_word_len",
    "blurb_word_len",
)


def outcome_label(state: Column) -> Column:
    """1 for 'successful', 0 for 'failed', null for anything else (exact match)."""
    expr = F.lit(None).cast("int")
    for name, value in OUTCOME_LABELS.items():
        expr = F.when(state == F.lit(name), F.lit(value)).otherwise(expr)
    return expr


def category_slug(category: Column) -> Column:
    return json_string_member(category, "slug")


def category_root(category: Column) -> Column:
    """Top-level category of a category JSON text; null when it has no string slug."""
    return slug_root(category_slug(category))


def finished_rows(rows: DataFrame) -> DataFrame:
    """Rows whose state is exactly 'successful' or 'failed', with ``label``."""
    return rows.where(F.col("state").isin(*OUTCOME_LABELS)).withColumn("label", outcome_label(F.col("state")))


def kept_rows(rows: DataFrame, with_copy: bool = True) -> DataFrame:
    """Rows the feature matrix is built from, with ``label`` (and ``copy``).

    Kept: state exactly 'successful' or 'failed' and every column in
    ``REQUIRED_FOR_FEATURES`` present. Repeated records are all kept.
    """
    cond = F.lit(True)
    for c in REQUIRED_FOR_FEATURES:
        cond = cond & F.col(c).isNotNull()
    kept = finished_rows(rows).where(cond)
    return with_copy_number(kept, IDENTITY[:2]) if with_copy else kept


def numeric_features() -> dict[str, Column]:
    """The numeric features of ``NUMERIC_FEATURES`` as expressions over campaign rows."""
    values = (
        F.col("goal").cast("double"),
        utc_month(F.col("launched_at")),
        whole_days(F.col("deadline"), F.col("launched_at")),
        whole_days(F.col("deadline"), F.col("created_at")),
        F.coalesce(word_count(F.col("name")), F.lit(0)),
        F.coalesce(word_count(F.col("blurb")), F.lit(0)),
    )
    return dict(zip(NUMERIC_FEATURES, values))


def campaign_recipe() -> Recipe:
    """The feature matrix of finished campaigns: what is known at launch, and whether they succeeded."""
    picked = lambda value: F.when(F.col("staff_pick") == F.lit(value), F.lit(1.0)).otherwise(F.lit(0.0))
    return Recipe(
        identity=IDENTITY[:2],
        outcome="state",
        labels=OUTCOME_LABELS,
        numbers=numeric_features(),
        categories={CATEGORY: category_root(F.col("category"))},
        flags={"staff_pick_0": picked(False), "staff_pick_1": picked(True)},
        required=REQUIRED_FOR_FEATURES,
        copies=True,
    )


def raw_features(rows: DataFrame) -> DataFrame:
    """Add the numeric features and ``root`` to campaign rows."""
    return rows.withColumns({**numeric_features(), "root": category_root(F.col("category"))})
