"""Campaign CSV exports in a landing folder.

A landing folder is given as a table of directory entries
``(path, entry_name, is_dir, size_bytes, modified_at, content)``, either
stored as such or listed from a real folder with Spark's ``binaryFile``
source (``landing_entries``). Eligible files are plain files directly in the
folder whose name ends in ``.csv`` (case-sensitive); a load takes the first
``cap`` of them by path.

Each file is a headed CSV: a leading byte-order mark is ignored, lines end in
LF or CRLF, and quoted fields may hold commas, line breaks and doubled
quotes. One file is one unit of work: Python's ``csv`` module splits a file's
text into records inside a ``mapInPandas`` task, and everything after that
(column alignment by header name, null tokens, types) is done by Spark
expressions.
"""

from __future__ import annotations

import csv
import io
from collections.abc import Iterator, Mapping

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DataType, DoubleType, LongType, StringType

# The twelve columns the analysis reads, with their types.
ANALYSIS_COLUMNS = {
    "backers_count": LongType(),
    "blurb": StringType(),
    "category": StringType(),
    "country": StringType(),
    "created_at": LongType(),
    "deadline": LongType(),
    "goal": DoubleType(),
    "launched_at": LongType(),
    "name": StringType(),
    "staff_pick": BooleanType(),
    "state": StringType(),
    "usd_pledged": DoubleType(),
}

# Field texts that mean a missing value.
NULL_TOKENS = ("", "NA", "null", "N/A", "NaN", "None")

DEFAULT_CAP = 60


def landing_entries(spark: SparkSession, folder: str) -> DataFrame:
    """Directory entries of a real folder (files only, not recursive), with content."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "false").load(folder)
    return files.select(
        F.col("path"),
        F.element_at(F.split(F.col("path"), "/"), -1).alias("entry_name"),
        F.lit(False).alias("is_dir"),
        F.col("length").alias("size_bytes"),
        F.col("modificationTime").alias("modified_at"),
        F.decode(F.col("content"), "UTF-8").alias("content"),
    )


def eligible(entries: DataFrame, folder: str = "landing/") -> Column:
    """Plain files directly in ``folder`` whose name ends in '.csv'."""
    name = F.col("entry_name")
    return (
        ~F.col("is_dir")
        & (F.col("path") == F.concat(F.lit(folder), name))
        & ~name.contains("/")
        & name.endswith(".csv")
    )


def list_csv_files(entries: DataFrame, cap: int | None = None, folder: str = "landing/") -> DataFrame:
    """``load_order, path, size_bytes, modified_at`` of the files a load takes.

    Only listing columns are read; the cap is an ordered limit on the listing.
    """
    listed = entries.where(eligible(entries, folder)).select("path", "size_bytes", "modified_at")
    if cap is not None:
        listed = listed.orderBy("path").limit(cap)
    from pyspark.sql import Window

    w = Window.orderBy("path")
    return listed.select(F.row_number().over(w).cast("int").alias("load_order"), "path", "size_bytes", "modified_at")


def capped_files(entries: DataFrame, cap: int | None = None, folder: str = "landing/") -> DataFrame:
    """Eligible entries with content; with a ``cap``, only the first paths.

    The cap becomes a path predicate (path <= the cap-th path), so file
    contents are never sorted or gathered.
    """
    files = entries.where(eligible(entries, folder))
    if cap is None:
        return files.select("path", "content")
    last = files.select("path").orderBy("path").limit(cap).agg(F.max("path")).collect()[0][0]
    if last is None:
        return files.select("path", "content").limit(0)
    return files.where(F.col("path") <= F.lit(last)).select("path", "content")


def _records(content: str | None) -> list[list[str]]:
    if content is None:
        return []
    if content.startswith("﻿"):
        content = content[1:]
    csv.field_size_limit(max(csv.field_size_limit(), len(content)))
    return [r for r in csv.reader(io.StringIO(content, newline="")) if r]


HEADER_SCHEMA = "path string, n_columns int, missing array<string>, ok boolean, n_records bigint"


def header_report(files: DataFrame, required: tuple[str, ...] = tuple(ANALYSIS_COLUMNS)) -> DataFrame:
    """Per file: header width, required names it lacks (sorted), ok, data records."""

    def report(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            out = []
            for path, content in zip(b["path"], b["content"]):
                recs = _records(content)
                header = recs[0] if recs else []
                missing = sorted(set(required) - set(header))
                out.append((path, len(header), missing, not missing, max(len(recs) - 1, 0)))
            yield pd.DataFrame(out, columns=["path", "n_columns", "missing", "ok", "n_records"])

    return files.select("path", "content").mapInPandas(report, HEADER_SCHEMA)


RAW_SCHEMA = "path string, record_no bigint, " + ", ".join(f"`{c}` string" for c in ANALYSIS_COLUMNS)


def raw_records(files: DataFrame, required: tuple[str, ...] = tuple(ANALYSIS_COLUMNS)) -> DataFrame:
    """Records of files whose header has every required name, as text fields.

    Fields are matched by header name, never by position; other columns are
    ignored. Files lacking a required name give no rows.
    """
    names = list(ANALYSIS_COLUMNS)

    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            out = []
            for path, content in zip(b["path"], b["content"]):
                recs = _records(content)
                if not recs or set(required) - set(recs[0]):
                    continue
                pos = {c: recs[0].index(c) for c in names}
                for no, rec in enumerate(recs[1:], start=1):
                    out.append([path, no] + [rec[pos[c]] if pos[c] < len(rec) else None for c in names])
            yield pd.DataFrame(out, columns=["path", "record_no", *names])

    return files.select("path", "content").mapInPandas(parse, RAW_SCHEMA)


def _present(c: str) -> Column:
    return F.when(~F.col(c).isin(*NULL_TOKENS), F.col(c))


def _typed(c: str, dtype) -> Column:
    v = _present(c)
    if isinstance(dtype, LongType):
        whole = F.expr(f"try_cast(`{c}` as bigint)")
        via_double = F.expr(f"try_cast(try_cast(`{c}` as double) as bigint)")
        return F.when(v.isNotNull(), F.coalesce(whole, via_double)).cast("bigint")
    if isinstance(dtype, DoubleType):
        return F.when(v.isNotNull(), F.expr(f"try_cast(`{c}` as double)"))
    if isinstance(dtype, BooleanType):
        low = F.lower(v)
        return F.when(low == "true", F.lit(True)).when(low == "false", F.lit(False))
    return v


def typed_records(raw: DataFrame, columns: Mapping[str, DataType] = ANALYSIS_COLUMNS) -> DataFrame:
    """Apply null tokens and the types of ``columns`` to text records."""
    return raw.select("path", "record_no", *[_typed(c, t).alias(c) for c, t in columns.items()])


def load_exports(entries: DataFrame, cap: int | None = None, folder: str = "landing/") -> tuple[DataFrame, DataFrame]:
    """Typed records of all eligible files, or the first ``cap``, and the files set aside.

    The second frame lists ``path, missing`` of files whose header lacks a
    required column.
    """
    files = capped_files(entries, cap, folder)
    report = header_report(files)
    set_aside = report.where(~F.col("ok")).select("path", "missing")
    return typed_records(raw_records(files)), set_aside
