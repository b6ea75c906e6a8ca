"""Which words of campaign pitches go with success, and the themes they form."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from binscope.functions import distinct_words
from binscope.operators import sparse
from binscope.operators.campaigns import NEWEST_ORDER, finished_rows
from binscope.plans.campaign_jobs import campaign_rows
from binscope.session import new_run_folder, write_table
from binscope.sources.keyed_table import newest_per_key

COMPONENTS = 10


@dataclass(frozen=True)
class Pitches:
    """Finished campaigns ``campaign_id, label, features`` and their words ``word, campaigns, successful, number``."""

    campaigns: DataFrame
    words: DataFrame
    n_words: int


def pitches(spark: SparkSession, data_dir: str, folder: str) -> Pitches:
    """Each finished campaign's newest record as the set of words in its name and blurb, stored in ``folder``."""
    records = campaign_rows(spark, data_dir).select("campaign_id", *NEWEST_ORDER, "state", "name", "blurb")
    finished = finished_rows(newest_per_key(records, "campaign_id", NEWEST_ORDER))
    texts = finished.select("campaign_id", F.col("label").cast("int"), distinct_words(F.col("name"), F.col("blurb")).alias("words"))
    texts = write_table(texts, f"{folder}/texts")
    held = texts.select("label", F.explode("words").alias("word"))
    counts = held.groupBy("word").agg(F.count("*").alias("campaigns"), F.sum("label").alias("successful"))
    words = write_table(sparse.numbered_levels(counts, "word", f"{folder}/sorted_words"), f"{folder}/words")
    campaigns = write_table(sparse.sparse_rows(texts, "words", words, "word", "campaigns"), f"{folder}/campaigns")
    return Pitches(campaigns, words, words.count())


def pitch_word_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every word with its campaigns and its coefficient in one joint model of success; a null word is the intercept."""
    found = pitches(spark, data_dir, new_run_folder(spark, "pitch_word_model"))
    coefficients, intercept = sparse.fit_logistic(found.campaigns, found.n_words)
    values = sparse.numbers_of(F.col("number"), coefficients[:, None], found.words)
    words = found.words.select("word", "campaigns", "successful", F.get(values, F.lit(0)).alias("coefficient"))
    overall = found.campaigns.agg(F.count("*").alias("campaigns"), F.sum("label").alias("successful"))
    return words.unionByName(overall.select(F.lit(None).cast("string").alias("word"), "*", F.lit(intercept).alias("coefficient")))


def pitch_word_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten leading principal components of all words: ``component, word, loading, variance``."""
    found = pitches(spark, data_dir, new_run_folder(spark, "pitch_word_components"))
    loadings, variances = sparse.leading_components(found.campaigns, found.n_words, COMPONENTS)
    values = sparse.numbers_of(F.col("number"), np.ascontiguousarray(loadings), found.words)
    variance = F.array(*[F.lit(float(x)) for x in variances])
    rows = found.words.select("word", F.posexplode(values).alias("place", "loading"))
    return rows.select((F.col("place") + 1).alias("component"), "word", "loading", F.get(variance, F.col("place")).alias("variance"))
