"""Headed CSV files of any size and any columns, read by many tasks at once.

A file is cut into ranges that are read side by side. Whether a range begins
inside quotes depends on all text before it, so it takes two passes:

1. Each range reports, for every state it may begin in, the state it ends in and
   how many records begin in it. Going through these small reports in order
   gives each range its true first state and its first record's number.
2. Each range parses the records that lie in it. Pieces of records that cross an
   edge are sent to each other and parsed together.

Columns are matched by header name. Types are the caller's or the narrowest that
fits all values of all files.
"""

from __future__ import annotations

import csv
import io
import re
from collections.abc import Iterator, Mapping

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from binscope.session import checkpoint_root
from binscope.sources.exports import NULL_TOKENS

RANGE_CHARS = 1 << 22

#: Each state is written as a text that leads to it: the start of a record, the start of a
#: field, a plain field, a quoted field, and behind a quote that ends the field or begins a doubled one.
STATES = ("\n", ",", "x", ',"', ',""')
START, FIELD, PLAIN, QUOTED, CLOSED = STATES
_QUOTED_FIELD = re.compile(r'(?<![^,\r\n])"(?:[^"]++|"")*+("?)')
_RECORD = re.compile(r'(?:[^"\r\n]++|(?<![^,\r\n])"(?:[^"]++|"")*+(?:"|\Z)|")*+')


def _state_after(record: str) -> str:
    """The state at the end of an unfinished record."""
    end = None
    for end in _QUOTED_FIELD.finditer(record):
        pass
    if end and end.end() == len(record):
        return CLOSED if end[1] else QUOTED
    return FIELD if record[-1] in ",\n" else PLAIN


def _first_end(text: str, state: str) -> int | None:
    """Where the record that ``text`` begins in ends, behind its line end; None if it goes on."""
    if state == START:
        return 0
    end = _RECORD.match(state + text).end() - len(state)
    return end + 1 if end < len(text) else None


def _records_from(text: str, at: int) -> tuple[int, int, str]:
    """(records that begin, start of the last unfinished one, state at the end) from a record's start on; empty lines are none."""
    begun = 0
    while at < len(text):
        end = _RECORD.match(text, at).end() if at == 0 or text[at - 1] in "\r\n" else at
        begun += end > at
        if end == len(text):
            return begun, at, _state_after("\n" + text[at:])
        at = end + 1
    return begun, len(text), START


def range_report(text: str) -> list[tuple[int, int]]:
    """For every state that a range may begin in: the number of the state it ends in and of records that begin in it."""
    out, known = [], {}
    for state in STATES:
        at = _first_end(text, state)
        if at is None:
            out.append((STATES.index(_state_after("\n" + state.lstrip("\n") + text)), 0))
            continue
        if at not in known:
            begun, _, last = _records_from(text, at)
            known[at] = STATES.index(last), begun
        out.append(known[at])
    return out


def parse(text: str) -> list[list[str]]:
    """The fields of every record of a text; empty lines are left out."""
    csv.field_size_limit(max(csv.field_size_limit(), len(text) + 1))
    return [record for record in csv.reader(io.StringIO(text, newline="")) if record]


def range_records(text: str, state: str, before: int) -> Iterator[tuple[int, list[str] | None, str | None]]:
    """(record number, fields, None) of whole records and (record number, None, text) of pieces, ``before`` records having begun earlier."""
    at = _first_end(text, state)
    if at is None:
        yield before - 1, None, text
        return
    if at:
        yield before - 1, None, text[:at]
    _, last, _ = _records_from(text, at)
    number = before
    for fields in parse(text[at:last]):
        yield number, fields, None
        number += 1
    if last < len(text):
        yield number, None, text[last:]


def ranges_of_table(files: DataFrame, range_chars: int = RANGE_CHARS) -> DataFrame:
    """(path, place, text) of files that a table holds as (path, content)."""
    last = F.floor((F.length("content") - 1) / range_chars)
    cut = files.where(F.length("content") > 0).select("path", "content", F.explode(F.sequence(F.lit(0).cast("long"), last)).alias("place"))
    text = F.substring("content", F.col("place").cast("int") * range_chars + 1, F.lit(range_chars))
    return cut.select("path", "place", F.when(F.col("place") == 0, F.regexp_replace(text, "^﻿", "")).otherwise(text).alias("text"))


def ranges_of_folder(spark: SparkSession, path: str, range_chars: int = RANGE_CHARS) -> DataFrame:
    """(path, place, text) of the CSV files that ``path`` names; Spark deals out large files by byte ranges."""
    lines = spark.read.text(path, lineSep="\n").select(F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_block_start").alias("start"), "value")

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size, here, piece = [], 0, None, 0
        flush = lambda: pa.record_batch([pa.array([here[0]]), pa.array([here[1] + piece]), pa.array(["".join(held)])], names=["path", "place", "text"])
        for batch in batches:
            for file, start, line in zip(*(c.to_pylist() for c in batch.columns)):
                if held and ((file, start) != here or size >= range_chars):
                    yield flush()
                    held, size, piece = [], 0, piece + 1
                if (file, start) != here:
                    here, piece = (file, start), 0
                    line = line.removeprefix("﻿") if start == 0 else line
                held += [line, "\n"]
                size += len(line) + 1
        if held:
            yield flush()

    return lines.mapInArrow(join, "path string, place long, text string")


def read_records(ranges: DataFrame) -> DataFrame:
    """(path, record_no, fields) of every record; record 0 is the file's header."""

    def report(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [list(zip(*range_report(text))) for text in batch["text"]]
            yield pd.DataFrame({"path": batch["path"], "place": batch["place"], "ends": [f[0] for f in found], "begun": [f[1] for f in found]})

    def in_order(reports: pd.DataFrame) -> pd.DataFrame:
        state, before, out = 0, 0, []
        for row in reports.sort_values("place").itertuples():
            out.append((row.path, row.place, state, before))
            before, state = before + row.begun[state], row.ends[state]
        return pd.DataFrame(out, columns=["path", "place", "state", "before"])

    reports = ranges.mapInPandas(report, "path string, place long, ends array<int>, begun array<long>")
    # One small row for every few million characters of a file.
    begins = reports.groupBy("path").applyInPandas(in_order, "path string, place long, state int, before long")

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, place, text, state, before in zip(*(c.to_pylist() for c in batch.columns)):
                if found := list(range_records(text, STATES[state], before)):
                    number, fields, piece = zip(*found)
                    columns = [pa.array([path] * len(found)), pa.array([place] * len(found)), pa.array(number), pa.array(fields, pa.list_(pa.string())), pa.array(piece, pa.string())]
                    yield pa.record_batch(columns, names=["path", "place", "record_no", "fields", "piece"])

    @F.arrow_udf("array<string>")
    def joined_fields(texts: pa.Array) -> pa.Array:
        return pa.array([parse(t)[0] for t in texts.to_pylist()], pa.list_(pa.string()))

    placed = ranges.join(begins, ["path", "place"]).select("path", "place", "text", "state", "before")
    checkpoint_root(ranges.sparkSession)
    found = placed.mapInArrow(split, "path string, place long, record_no long, fields array<string>, piece string").checkpoint()
    pieces = F.transform(F.array_sort(F.collect_list(F.struct("place", "piece"))), lambda p: p["piece"])
    crossing = found.where("piece is not null").groupBy("path", "record_no").agg(F.array_join(pieces, "").alias("text"))
    whole = found.where("fields is not null").select("path", "record_no", "fields")
    return whole.unionByName(crossing.select("path", "record_no", joined_fields("text").alias("fields")))


def headers(records: DataFrame) -> DataFrame:
    """(path, header) of every file that has one."""
    return records.where("record_no = 0").select("path", F.col("fields").alias("header"))


def column_names(records: DataFrame) -> list[str]:
    """All header names, sorted."""
    return sorted(r[0] for r in headers(records).select(F.explode("header")).distinct().collect())


def text_table(records: DataFrame, columns: list[str], required: tuple[str, ...] = (), null_tokens: tuple[str, ...] = NULL_TOKENS) -> DataFrame:
    """(path, record_no, <columns>) as text: null for missing fields and ``null_tokens``.

    Files whose header lacks a name in ``required`` are left out. Of columns that share a name the first counts.
    """
    named = headers(records)
    if required:
        named = named.where(F.size(F.array_except(F.array(*map(F.lit, required)), "header")) == 0)
    field = lambda name: F.get("fields", (F.array_position("header", name) - 1).cast("int"))
    rows = records.where("record_no > 0").join(named, "path")
    return rows.select("path", "record_no", *[F.when(~field(c).isin(*null_tokens), field(c)).alias(c) for c in columns])


def _quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _typed(name: str, kind: str) -> Column:
    if kind == "boolean":
        low = F.lower(F.col(_quoted(name)))
        return F.when(low == "true", True).when(low == "false", False)
    value = F.col(_quoted(name)).try_cast(kind)
    return value + F.lit(0.0) if kind == "double" else value  # -0.0 becomes 0.0


#: Patterns of whole values, by type, the narrowest first.
PATTERNS = {
    "bigint": r"\A[+-]?[0-9]+\z",
    "double": r"\A[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z",
    "boolean": r"(?i)\A(true|false)\z",
}


def infer_types(texts: DataFrame, columns: list[str]) -> dict[str, str]:
    """The first of bigint, double, boolean and string that fits all non-null values of each column."""
    value = lambda name: F.col(_quoted(name))
    fits = lambda name, kind: F.bool_and(F.when(value(name).isNotNull(), value(name).rlike(PATTERNS[kind]) & _typed(name, kind).isNotNull()))
    tests = [fits(name, kind).alias(f"{i} {kind}") for i, name in enumerate(columns) for kind in PATTERNS]
    found = texts.agg(*tests).first() if tests else {}
    return {name: next((kind for kind in PATTERNS if found[f"{i} {kind}"]), "string") for i, name in enumerate(columns)}


def load(records: DataFrame, columns: list[str] | None = None, types: Mapping[str, str] | None = None, required: tuple[str, ...] = ()) -> DataFrame:
    """(path, record_no, <columns>), typed: all columns if none are named; types not given are inferred.

    Values that do not fit a given type are null.
    """
    names = column_names(records) if columns is None else list(columns)
    texts = text_table(records, names, required)
    known = dict(types or {})
    known |= infer_types(texts, [c for c in names if c not in known])
    return texts.select("path", "record_no", *[_typed(c, known[c]).alias(c) for c in names])
