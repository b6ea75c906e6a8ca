"""Jobs over the landing folder of raw export files."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from binscope.sources import csv_files, exports
from binscope.session import new_run_folder, read_table, write_table


def export_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "export_files")


def list_export_csv_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """The CSV files a load takes, in load order, 60 at most."""
    return exports.list_csv_files(export_files(spark, data_dir), cap=exports.DEFAULT_CAP)


def export_header_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every eligible file's header checked against the twelve analysis columns."""
    files = exports.capped_files(export_files(spark, data_dir), cap=None)
    return exports.header_report(files)


def load_campaign_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed records of the first 60 eligible export files.

    Files missing a required column are set aside and their paths written
    beside the loaded table.
    """
    folder = new_run_folder(spark, "load_campaign_exports")
    loaded, set_aside = exports.load_exports(export_files(spark, data_dir), cap=exports.DEFAULT_CAP)
    write_table(set_aside, f"{folder}/set_aside")
    return write_table(loaded, f"{folder}/campaign_exports")


def column_report(loaded: DataFrame, records: DataFrame) -> DataFrame:
    """Per column of a loaded table: type, files that have it, values, distinct values and, for numbers, their mean."""
    columns = [(c, t) for c, t in loaded.dtypes if c not in ("path", "record_no")]
    entry = lambda c, t: F.struct(F.lit(c).alias("column"), F.lit(t).alias("type"), F.col(f"`{c}`").cast("string").alias("value"))
    values = loaded.select(F.explode(F.array(*[entry(c, t) for c, t in columns])).alias("v")).select("v.*")
    number = F.when(F.col("type").isin("bigint", "double"), F.col("value").try_cast("double"))
    # Equal values are counted first, so that common ones cost no more than rare ones.
    counted = values.groupBy("column", "type", "value").agg(F.count("value").alias("n")).withColumn("number", number)
    summary = counted.groupBy("column", "type").agg(
        F.sum("n").alias("filled"), F.count("value").alias("distinct_values"), F.try_divide(F.sum(F.col("number") * F.col("n")), F.sum("n")).alias("mean")
    )
    named = csv_files.headers(records).select(F.explode(F.array_distinct("header")).alias("column")).groupBy("column").agg(F.count("*").alias("files"))
    # A named column may be in no file, and a table of headers alone has no values.
    asked = loaded.sparkSession.createDataFrame(columns, "column string, type string")
    return asked.join(summary, ["column", "type"], "left").join(named, "column", "left").select(
        "column", "type", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("files", "filled", "distinct_values")], "mean"
    )


def load_full_exports(
    spark: SparkSession, data_dir: str, columns: list[str] | None = None, types: Mapping[str, str] | None = None, path: str | None = None
) -> DataFrame:
    """Load all eligible export files with every column, and report the columns of the loaded table.

    ``columns`` picks columns, ``types`` fixes types instead of inferring them.
    The typed table is written to ``path``, a run folder if none is given.
    """
    files = exports.capped_files(export_files(spark, data_dir), cap=None)
    records = csv_files.read_records(csv_files.ranges_of_table(files))
    if columns is None and not csv_files.column_names(records):
        return spark.createDataFrame([], "column string, type string, files bigint, filled bigint, distinct_values bigint, mean double")
    loaded = write_table(csv_files.load(records, columns, types), path or f"{new_run_folder(spark, 'load_full_exports')}/exports")
    return column_report(loaded, records)
