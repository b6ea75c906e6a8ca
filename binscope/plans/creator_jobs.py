"""What campaign creators had achieved before each of their campaigns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from binscope.functions import whole_days
from binscope.operators.campaigns import NEWEST_ORDER, OUTCOME_LABELS
from binscope.operators.running import totals_before
from binscope.plans.campaign_jobs import campaign_rows
from binscope.session import new_run_folder, write_table
from binscope.sources.keyed_table import newest_per_key


def track_record(campaigns: DataFrame, folder: str) -> DataFrame:
    """Per campaign, its creator's other campaigns that had ended by its launch; works in ``folder``.

    ``campaigns`` holds one row per campaign: ``campaign_id, creator_id, state,
    launched_at, deadline``. Only successful and failed campaigns count, and only
    if their deadline is before the launch. Without a creator or a launch time
    there are none.

    Campaigns are first counted per creator and second. Those counts are added
    up over time, and each campaign looks up the second of its launch.
    """
    finished = F.col("state").isin(*OUTCOME_LABELS) & F.col("deadline").isNotNull()
    known = campaigns.where(F.col("creator_id").isNotNull()).withColumn("finished", F.coalesce(finished, F.lit(False)))
    ended = known.where("finished").select("creator_id", F.col("deadline").alias("at"), F.lit(1).alias("n"), (F.col("state") == "successful").cast("int").alias("won"))
    launched = known.where("launched_at is not null")
    asked = launched.select("creator_id", F.col("launched_at").alias("at"), F.lit(0).alias("n"), F.lit(0).alias("won"))
    moments = ended.unionByName(asked).groupBy("creator_id", "at").agg(F.sum("n").alias("n"), F.sum("won").alias("won"))
    moments = moments.withColumn("last", F.when(F.col("n") > 0, F.col("at")))
    record = write_table(totals_before(moments, ["creator_id"], "at", f"{folder}/moments", sums=("n", "won"), maxima=("last",)), f"{folder}/record")

    at_launch = record.select("creator_id", F.col("at").alias("launched_at"), "before_n", "before_won", "before_last")
    found = launched.join(at_launch, ["creator_id", "launched_at"])

    # A campaign that ended before it was launched is among those found, and may be the only one of the latest second.
    itself = F.col("finished") & (F.col("deadline") < F.col("launched_at"))
    at_deadline = record.select("creator_id", F.col("at").alias("deadline"), F.when(F.col("n") > 1, F.col("at")).otherwise(F.col("before_last")).alias("others_last"))
    without_itself = found.where(itself).join(at_deadline, ["creator_id", "deadline"]).select(
        "campaign_id",
        "launched_at",
        (F.col("before_n") - 1).alias("earlier"),
        (F.col("before_won") - (F.col("state") == "successful").cast("int")).alias("earlier_successful"),
        F.when(F.col("before_last") > F.col("deadline"), F.col("before_last")).otherwise(F.col("others_last")).alias("last"),
    )
    others = found.where(~F.coalesce(itself, F.lit(False))).select(
        "campaign_id", "launched_at", F.col("before_n").alias("earlier"), F.col("before_won").alias("earlier_successful"), F.col("before_last").alias("last")
    )
    nothing = campaigns.where("creator_id is null or launched_at is null").select(
        "campaign_id", "launched_at", F.lit(0).alias("earlier"), F.lit(0).alias("earlier_successful"), F.lit(None).cast("long").alias("last")
    )
    return others.unionByName(without_itself).unionByName(nothing).select(
        "campaign_id",
        F.col("earlier").cast("bigint").alias("earlier"),
        F.col("earlier_successful").cast("bigint").alias("earlier_successful"),
        F.try_divide("earlier_successful", "earlier").alias("success_rate"),
        whole_days(F.col("launched_at"), F.col("last")).alias("days_since_last"),
    )


def creator_track_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each campaign's creator had achieved by its launch: a feature that uses no later knowledge."""
    folder = new_run_folder(spark, "creator_track_record")
    columns = ["campaign_id", *NEWEST_ORDER, "creator_id", "state", "launched_at", "deadline"]
    newest = newest_per_key(campaign_rows(spark, data_dir).select(*columns), "campaign_id", NEWEST_ORDER)
    return track_record(write_table(newest.drop(*NEWEST_ORDER), f"{folder}/campaigns"), folder)
