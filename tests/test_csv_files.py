"""CSV files cut into ranges against Python's csv module, and inferred types."""

from __future__ import annotations

import csv
import io
import os
import random
import tempfile

import pytest

from binscope.plans import export_jobs
from binscope.sources import csv_files

TEXTS = [
    'a,b,c\r\n1,"x, ""y""\r\nz",3\r\n\r\n"",,"""q"""\r\nlast,"one ""two"", three",',
    'a,"b\nb"\n5" tall,un"quoted\n"closed"then,"a"b"c"\n\n\n x,"y"',
    '"only ""quotes"" """\n""\n"""\n"""\n',
    "",
    "\n\n",
]


def whole(text):
    return [r for r in csv.reader(io.StringIO(text, newline="")) if r]


def read_in_parts(parts):
    """What the two passes make of consecutive ranges of one file."""
    state, before, found, pieces = 0, 0, {}, {}
    for part in parts:
        for number, fields, piece in csv_files.range_records(part, csv_files.STATES[state], before):
            if fields is not None:
                found[number] = fields
            else:
                pieces[number] = pieces.get(number, "") + piece
        ends = csv_files.range_report(part)[state]
        state, before = ends[0], before + ends[1]
    found |= {n: csv_files.parse(text)[0] for n, text in pieces.items()}
    assert sorted(found) == list(range(len(found)))
    return [found[n] for n in sorted(found)]


@pytest.mark.parametrize("text", TEXTS)
def test_a_file_cut_anywhere_gives_the_same_records(text):
    for a in range(len(text) + 1):
        for b in range(a, len(text) + 1, 3):
            assert read_in_parts([p for p in (text[:a], text[a:b], text[b:]) if p]) == whole(text)


def test_any_text_cut_anywhere():
    pick = random.Random(1)
    for _ in range(3000):
        text = "".join(pick.choices('a,"\n\r', weights=[4, 3, 5, 2, 1], k=pick.randrange(30)))
        cuts = sorted(pick.choices(range(len(text) + 1), k=3))
        parts = [text[a:b] for a, b in zip([0, *cuts], [*cuts, len(text)]) if a < b]
        assert read_in_parts(parts) == whole(text), (text, cuts)


def test_tables_and_folders_are_read_in_ranges(spark):
    pick, folder = random.Random(2), tempfile.mkdtemp(prefix="run-csv-ranges-")
    files = {}
    for name in ("a.csv", "b.csv"):
        out = io.StringIO(newline="")
        csv.writer(out).writerows([["id", "text"], *[[i, "".join(pick.choices('é"\n,;x', k=pick.randrange(40)))] for i in range(200)]])
        files[name] = out.getvalue()
        with open(os.path.join(folder, name), "w", encoding="utf-8", newline="") as f:
            f.write("﻿" + files[name])
    table = spark.createDataFrame([(k, "﻿" + v) for k, v in files.items()] + [("empty", ""), ("none", None)], "path string, content string")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1000")  # several tasks to a file
    try:
        for ranges in (csv_files.ranges_of_table(table, 97), csv_files.ranges_of_folder(spark, folder, 61)):
            assert ranges.count() > 20
            found = {(os.path.basename(r.path), r.record_no): r.fields for r in csv_files.read_records(ranges).collect()}
            assert found == {(name, n): fields for name, text in files.items() for n, fields in enumerate(whole(text))}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_types_are_inferred_over_all_files(spark):
    a = "whole,real,flag,text,big,nothing,mixed\n1,2,true,x,9223372036854775808,NA,5\n-3,NA,FALSE, 7,1,,\n"
    b = "real,mixed,extra.col\n1e3,true,+4\n.5,false\n"
    records = csv_files.read_records(csv_files.ranges_of_table(spark.createDataFrame([("a", a), ("b", b)], "path string, content string")))
    loaded = csv_files.load(records)
    kinds = {"whole": "bigint", "real": "double", "flag": "boolean", "text": "string", "big": "double", "nothing": "string", "mixed": "string", "extra.col": "bigint"}
    assert dict(loaded.dtypes[2:]) == kinds
    rows = {(r.path, r.record_no): r for r in loaded.collect()}
    assert rows["a", 2].text == " 7" and rows["a", 2].real is None and rows["a", 2].flag is False
    assert rows["b", 1].real == 1000.0 and rows["b", 1].whole is None and rows["b", 2]["extra.col"] is None
    chosen = csv_files.load(records, ["whole", "real"], {"whole": "string"}, required=("whole",))
    assert chosen.dtypes[2:] == [("whole", "string"), ("real", "bigint")]
    assert {r.path for r in chosen.collect()} == {"a"}


def test_full_export_report_equals_plain_python(spark, small_dir):
    """Files are told apart by their entries; values are read with the csv module."""
    import pyarrow.parquet as pq

    entries = pq.read_table(os.path.join(small_dir, "export_files.parquet")).to_pylist()
    values, files = {}, {}
    for e in entries:
        if e["is_dir"] or e["path"] != "landing/" + e["entry_name"] or not e["entry_name"].endswith(".csv"):
            continue
        header, *rows = whole(e["content"].removeprefix("\ufeff"))
        for i, name in enumerate(header):
            files[name] = files.get(name, 0) + 1
            values.setdefault(name, []).extend(r[i] for r in rows if r[i] not in csv_files.NULL_TOKENS)
    report = {r.column: r for r in export_jobs.load_full_exports(spark, small_dir).collect()}
    assert set(report) == set(values)
    for name, found in values.items():
        row = report[name]
        number = {"bigint": int, "double": float, "boolean": str.lower, "string": str}[row.type]
        assert (row.files, row.filled, row.distinct_values) == (files[name], len(found), len({number(v) for v in found}))
        if row.type in ("bigint", "double"):
            assert row["mean"] == pytest.approx(sum(map(number, found)) / len(found))
    kinds = {name: report[name].type for name in ("id", "usd_pledged", "staff_pick", "category")}
    assert kinds == {"id": "bigint", "usd_pledged": "double", "staff_pick": "boolean", "category": "string"}
