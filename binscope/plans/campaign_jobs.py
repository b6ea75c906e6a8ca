"""Feature-preparation and profiling jobs over the campaign export records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from binscope.functions import char_count, rounded_ratio, utc_month, whole_days, word_count
from binscope.operators import splits
from binscope.operators.campaigns import (
    CATEGORY,
    IDENTITY,
    NEWEST_ORDER,
    REQUIRED_FOR_FEATURES,
    campaign_recipe,
    category_root,
    category_slug,
    finished_rows,
    kept_rows,
    raw_features,
)
from binscope.operators.encoding import sorted_levels
from binscope.operators.features import FeatureMatrix, build_feature_matrix, to_long, unscaled_matrix
from binscope.operators.scaling import fit_moments
from binscope.session import new_run_folder, read_table, write_table
from binscope.sources.keyed_table import newest_per_key


def campaign_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "campaign_rows")


def feature_matrix(spark: SparkSession, data_dir: str) -> FeatureMatrix:
    """The standardized matrix of the kept rows of ``campaign_rows``."""
    return build_feature_matrix(campaign_rows(spark, data_dir), campaign_recipe())


def stored_feature_matrix(spark: SparkSession, data_dir: str, folder: str) -> FeatureMatrix:
    """The feature matrix, written as a table in ``folder`` and read back."""
    matrix = feature_matrix(spark, data_dir)
    stored = write_table(matrix.df, f"{folder}/features")
    return matrix.with_columns(stored)


def prepare_campaign_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardized feature matrix of kept rows, one row per row and feature.

    Drops rows not exactly successful or failed (or missing a required
    column), derives date, text, category and flag features, fits the
    standardization on all kept rows and writes the feature table.
    """
    matrix = stored_feature_matrix(spark, data_dir, new_run_folder(spark, "prepare_campaign_features"))
    return to_long(matrix)


def campaign_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Successful and failed records with 0/1 ``label`` and ``staff_pick_flag``."""
    rows = finished_rows(campaign_rows(spark, data_dir))
    return rows.select(
        "source_file",
        "row_no",
        "campaign_id",
        F.col("label").cast("int"),
        F.col("staff_pick").cast("int").alias("staff_pick_flag"),
    )


def campaign_time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Launch month (UTC) and launch and creation durations in whole days."""
    rows = campaign_rows(spark, data_dir)
    return rows.select(
        "source_file",
        "row_no",
        utc_month(F.col("launched_at")).alias("launched_month"),
        whole_days(F.col("deadline"), F.col("launched_at")).alias("launch_duration"),
        whole_days(F.col("deadline"), F.col("created_at")).alias("created_duration"),
    )


def campaign_text_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word and code-point counts of names and blurbs."""
    rows = campaign_rows(spark, data_dir)
    return rows.select(
        "source_file",
        "row_no",
        word_count(F.col("name")).alias("name_word_len"),
        word_count(F.col("blurb")).alias("blurb_word_len"),
        char_count(F.col("name")).alias("name_char_len"),
        char_count(F.col("blurb")).alias("blurb_char_len"),
    )


def category_roots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Slug and root of each distinct category text, with its row count.

    Rows are counted per text first (partial aggregation), so the JSON is
    parsed once per distinct text rather than once per row.
    """
    per_text = campaign_rows(spark, data_dir).groupBy("category").agg(F.count(F.lit(1)).alias("rows"))
    slug = category_slug(F.col("category"))
    return per_text.select(
        "category",
        slug.alias("slug"),
        category_root(F.col("category")).alias("root"),
        F.col("rows").cast("bigint"),
    )


def category_dummies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unscaled one-hot category columns of kept rows, one row per row and level."""
    design, names, _ = unscaled_matrix(campaign_rows(spark, data_dir), campaign_recipe())
    dummies = [n for n in names if n.startswith(f"{CATEGORY}_")]
    if not dummies:
        return design.select(*IDENTITY, F.lit(None).cast("string").alias("feature"), F.lit(None).cast("double").alias("value")).limit(0)
    return design.select(*IDENTITY, *dummies).unpivot(list(IDENTITY), dummies, "feature", "value")


def feature_moments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and population deviation of every unscaled feature over kept rows."""
    design, names, _ = unscaled_matrix(campaign_rows(spark, data_dir), campaign_recipe())
    moments = fit_moments(design, names)
    rows = [(f, moments.n, moments.mean[f], moments.std[f], moments.std[f] == 0.0) for f in names]
    return spark.createDataFrame(rows, "feature string, n bigint, mean double, std double, constant boolean")


def pledge_per_backer(spark: SparkSession, data_dir: str) -> DataFrame:
    """US dollars pledged per backer, rounded half-to-even to cents."""
    rows = campaign_rows(spark, data_dir)
    return rows.select(
        "source_file",
        "row_no",
        "campaign_id",
        rounded_ratio(F.col("usd_pledged"), F.col("backers_count")).alias("pledge_per_backer"),
    )


def holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kept rows with ``in_30``, the 30% side of the seed-123 hash split."""
    kept = kept_rows(campaign_rows(spark, data_dir))
    return splits.holdout_split(kept.select(*IDENTITY, F.col("label").cast("int"))).select(*IDENTITY, "label", "in_30")


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kept rows with their fold of 15 stratified folds, contiguous in file order."""
    kept = kept_rows(campaign_rows(spark, data_dir)).select(*IDENTITY, F.col("label").cast("int"))
    return splits.stratified_folds(kept, k=15).select(*IDENTITY, "label", "fold")


def split_campaigns_exactly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Finished campaigns, each as last exported: 30% of them, rounded up, for testing, the others in 5 stratified folds."""
    columns = ["campaign_id", *NEWEST_ORDER, "state", *REQUIRED_FOR_FEATURES]
    newest = newest_per_key(campaign_rows(spark, data_dir).select(*columns), "campaign_id", NEWEST_ORDER)
    kept = kept_rows(newest, with_copy=False).select("campaign_id", F.col("label").cast("int").alias("label"))
    return splits.exact_split(kept, ("campaign_id",))


def balanced_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class-balancing weight n / (2 n_label) of each label of the kept rows."""
    return splits.balanced_weights(kept_rows(campaign_rows(spark, data_dir), with_copy=False))


def category_level_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category levels of one-hot encoding checked against the taxonomy's roots."""
    kept = raw_features(kept_rows(campaign_rows(spark, data_dir), with_copy=False))
    found = kept.where(F.col("root").isNotNull()).groupBy("root").agg(F.count(F.lit(1)).alias("kept_rows"))
    levels = sorted_levels(found, "root")
    level_rows = spark.createDataFrame([(lv, i + 1) for i, lv in enumerate(levels)], "root string, level int")
    taxonomy = (
        read_table(spark, data_dir, "category_tree")
        .where(F.col("parent_id").isNull())
        .select(F.col("slug").alias("root"))
        .distinct()
        .withColumn("in_taxonomy", F.lit(True))
    )
    audit = found.join(F.broadcast(level_rows), "root", "full_outer").join(taxonomy, "root", "full_outer")
    return audit.select(
        "root",
        F.coalesce(F.col("in_taxonomy"), F.lit(False)).alias("in_taxonomy"),
        F.coalesce(F.col("kept_rows"), F.lit(0)).cast("bigint").alias("kept_rows"),
        F.col("level"),
        (F.coalesce(F.col("level"), F.lit(0)) == 1).alias("dropped"),
        F.when(F.col("level") > 1, F.concat(F.lit(f"{CATEGORY}_"), F.col("root"))).alias("dummy"),
    )


def success_rate_by_category_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kept rows, successes and success rate per category root and launch month."""
    kept = raw_features(kept_rows(campaign_rows(spark, data_dir), with_copy=False))
    agg = kept.groupBy("root", "launched_month").agg(
        F.count(F.lit(1)).alias("rows"), F.sum("label").alias("successful")
    )
    return agg.select(
        "root",
        "launched_month",
        F.col("rows").cast("bigint"),
        F.col("successful").cast("bigint"),
        (F.col("successful") / F.col("rows")).alias("success_rate"),
    )
