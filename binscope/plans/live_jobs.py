"""Live campaigns: keep their scores up to date, and watch how far they drift from what the model learned from."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType

from binscope.functions import utc_month_start
from binscope.operators.campaigns import NEWEST_ORDER, campaign_recipe
from binscope.operators.features import build_feature_matrix, unscaled_matrix, unscaled_rows
from binscope.operators.running import totals_before
from binscope.plans.campaign_jobs import campaign_rows
from binscope.plans.components import live_rows, live_scores, whole_matrix_model
from binscope.plans.export_jobs import export_files
from binscope.session import new_run_folder, write_table
from binscope.sources import csv_files, exports
from binscope.sources.keyed_table import VERSION_PREFIX, LatestRecordTable, unused_version

#: Columns of campaign records that an export file may have beside the analysis columns.
OTHER_COLUMNS = {
    "id": LongType(),
    "currency": StringType(),
    "pledged": DoubleType(),
    "static_usd_rate": DoubleType(),
    "state_changed_at": LongType(),
    "creator_id": LongType(),
}


def drift(live: DataFrame, finished: DataFrame, features: list[str], month: str, folder: str) -> DataFrame:
    """How far the live rows of each month lie from all finished rows, per feature; works in ``folder``.

    ``distance`` is the largest gap between the two cumulative distributions.
    That of the live rows rises only at their own values, so the gap is largest
    at one of them or just below it, and finished values are not copied per month.
    """
    count = lambda rows, *by: rows.unpivot([*by], features, "feature", "value").groupBy(*by, "feature", "value").agg(F.count("*").alias("n"))
    seen = write_table(count(live, month), f"{folder}/live_values")
    ended = write_table(count(finished), f"{folder}/finished_values")
    total = lambda rows, *by: rows.groupBy(*by, "feature").agg(F.sum("n").alias("rows"), (F.sum(F.col("value") * F.col("n")) / F.sum("n")).alias("mean"))

    values = ended.unionByName(seen.select("feature", "value", F.lit(0).cast("long").alias("n"))).groupBy("feature", "value").agg(F.sum("n").alias("ended"))
    ended_so_far = totals_before(values, ["feature"], "value", f"{folder}/finished_ranges", sums=("ended",))
    seen_so_far = totals_before(seen, [month, "feature"], "value", f"{folder}/live_ranges", sums=("n",))
    of_month = total(seen, month).withColumnsRenamed({"rows": "n_live", "mean": "mean_live"})
    of_finished = total(ended).withColumnsRenamed({"rows": "n_finished", "mean": "mean_finished"})

    both = seen_so_far.join(ended_so_far, ["feature", "value"]).join(of_month, [month, "feature"]).join(of_finished, "feature", "left")
    gap = lambda live_rows, finished_rows: F.abs(live_rows / F.col("n_live") - finished_rows / F.col("n_finished"))
    below = gap(F.col("before_n"), F.col("before_ended"))
    at = gap(F.col("before_n") + F.col("n"), F.col("before_ended") + F.col("ended"))
    return both.groupBy(month, "feature", "n_live", "mean_live", "mean_finished").agg(F.max(F.greatest(below, at)).alias("distance"))


def live_feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per export month and feature, how far live campaigns differ from the finished ones the success model learned from."""
    rows, recipe = campaign_rows(spark, data_dir), campaign_recipe()
    finished, features, levels = unscaled_matrix(rows, recipe)
    live = unscaled_rows(live_rows(rows, recipe), recipe, levels, [utc_month_start(F.col("scraped_at")).alias("export_month")])
    return drift(live, finished.select(features), features, "export_month", new_run_folder(spark, "live_feature_drift"))


def landed_records(entries: DataFrame) -> tuple[DataFrame, DataFrame]:
    """All records of the landing folder as campaign records, and what was set aside: ``path, record_no, reason``.

    A file without an id or one of the analysis columns is set aside as a whole
    (no ``record_no``), a record without an id alone. A record counts as taken
    and loaded when its file was last modified.
    """
    files = exports.capped_files(entries)
    records = csv_files.read_records(csv_files.ranges_of_table(files))
    types = {**exports.ANALYSIS_COLUMNS, **OTHER_COLUMNS}
    required = ("id", *exports.ANALYSIS_COLUMNS)
    typed = exports.typed_records(csv_files.text_table(records, list(types), required), types)

    header = F.coalesce("header", F.array().cast("array<string>"))
    missing = F.array_sort(F.array_except(F.array(*map(F.lit, required)), header))
    unusable = files.select("path").join(csv_files.headers(records), "path", "left").select("path", missing.alias("missing")).where(F.size("missing") > 0)
    set_aside = unusable.select("path", F.lit(None).cast("long").alias("record_no"), F.concat(F.lit("columns missing: "), F.array_join("missing", ", ")).alias("reason"))
    set_aside = set_aside.unionByName(typed.where("id is null").select("path", "record_no", F.lit("no id").alias("reason")))

    modified = entries.where(exports.eligible(entries)).select("path", F.col("modified_at").alias("scraped_at"), F.col("modified_at").alias("loaded_at"))
    landed = typed.where("id is not null").join(modified, "path")
    return landed.withColumnsRenamed({"id": "campaign_id", "path": "source_file", "record_no": "row_no"}), set_aside


def monthly_campaign_update(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Take in landed export files, refit the success model and score the live campaigns: ``campaign_id, source_file, probability, prediction``.

    ``folder`` keeps the table ``campaigns`` (each campaign's newest record) and,
    for every update, ``updates/v=<number>`` with the tables ``set_aside``,
    ``model`` and ``scores``. Without one, the update begins a folder of its own.
    Repeating an update gives the same campaigns and scores.
    """
    folder = folder or new_run_folder(spark, "monthly_campaign_update")
    update = f"{folder}/updates/{VERSION_PREFIX}{unused_version(spark, f'{folder}/updates'):08d}"
    landed, set_aside = landed_records(export_files(spark, data_dir))
    write_table(set_aside, f"{update}/set_aside")

    stored = campaign_rows(spark, data_dir)
    table = LatestRecordTable(spark, f"{folder}/campaigns", "campaign_id", NEWEST_ORDER)
    table.merge(stored.unionByName(landed.select(*stored.columns)))
    campaigns = table.read()

    matrix = build_feature_matrix(campaigns, campaign_recipe())
    matrix = matrix.with_columns(matrix.df.persist(StorageLevel.MEMORY_AND_DISK))
    model = whole_matrix_model(matrix)
    write_table(model.terms(spark), f"{update}/model")
    scores = write_table(live_scores(matrix, model, campaigns).drop("row_no"), f"{update}/scores")
    matrix.df.unpersist()
    return scores.select("campaign_id", "source_file", "probability", "prediction")
