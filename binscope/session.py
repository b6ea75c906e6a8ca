"""Session-level helpers: where jobs write their tables and checkpoints.

Jobs in this library write intermediate and result tables below the folder
that the cluster names in ``spark.checkpoint.dir`` (or that was given to
``SparkContext.setCheckpointDir``). That folder must be shared by all
executors, so a written table or a ``checkpoint()`` survives the loss of any
executor. Only a local-mode session without a configured folder gets a fresh
temporary one.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared checkpoint folder, setting one only in local mode."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="binscope-checkpoints-"))
    return sc.getCheckpointDir()


def new_run_folder(spark: SparkSession, job: str) -> str:
    """A folder of its own for one run of ``job``, below the checkpoint root."""
    return f"{checkpoint_root(spark).rstrip('/')}/binscope-runs/{job}-{uuid.uuid4().hex[:12]}"


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as a Parquet table at ``path`` and return the table read back.

    Reading back cuts the lineage: later stages start from the stored files.
    """
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")
