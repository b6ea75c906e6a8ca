"""Stages of a corpus pipeline: functions of (spark, docs, data_dir).

``docs`` has the columns of the table ``documents``: doc_id, text, lang, source
and n_chars. All stages but the last return the same columns.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from binscope.llm import language_id, mixing, personal_data, simhash
from binscope.llm.byte_bpe import codec
from binscope.llm.jobs import RANK_FILE
from binscope.session import checkpoint_root


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents in no language: texts that are null or have no letter.

    The others get the language found in them as ``lang``. If no document is
    labelled, there is none to find and they keep their ``lang``.
    """
    trees = language_id.learn_languages(docs)
    if not trees.languages:
        return docs.where(language_id.has_letter("text"))
    # Nondeterministic, or Spark would score every text a second time to filter by the result.
    found_in = language_id.language_of(trees, docs).asNondeterministic()
    found = docs.select(F.struct("*").alias("doc"), found_in("text").alias("found")).where(F.col("found.score") > 0)
    return found.select(*[F.col("found.lang").alias(c) if c == "lang" else F.col("doc")[c].alias(c) for c in docs.columns])


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest doc_id of each group of near-duplicates."""
    return simhash.one_of_each_group(docs, words=3, distance=3)


def redact_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace personal data and secrets by placeholders."""
    return docs.withColumn("text", personal_data.redacted(F.col("text"))).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def mix_to_weights(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Mix the sources 1 : 2 : 3 in turn; documents of a source in demand occur up to three times."""
    checkpoint_root(spark)
    return mixing.write_out_copies(mixing.mix_sources(docs, mixing.cyclic_weights(docs), mixing.word_count(F.col("text")))).select(*docs.columns)


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """doc_id, source, token ids and their number."""
    to_ids, _ = codec(os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE))
    return docs.select("doc_id", "source", to_ids("text").alias("ids")).withColumn("n_tokens", F.size("ids"))
