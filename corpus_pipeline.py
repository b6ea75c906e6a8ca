"""The corpus pipeline: from raw documents to token ids for training.

Each stage takes (spark, docs, sf_dir) and returns a DataFrame. ``run`` writes
every stage's result as a Parquet table and reads it again for the next one, so
a lost executor never sets the pipeline back by more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from binscope.llm import stages
from binscope.session import new_run_folder, read_table, write_table

STAGES = [
    ("language ID", stages.keep_known_languages),
    ("SimHash near-dedup", stages.drop_near_duplicates),
    ("personal data", stages.redact_personal_data),
    ("mixing sources", stages.mix_to_weights),
    ("byte-level BPE", stages.encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` of ``sf_dir`` and return the last one's table."""
    folder = new_run_folder(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        docs = write_table(stage(spark, docs, sf_dir), f"{folder}/{number}")
    return docs
