"""A real folder of CSV exports, listed with the binaryFile source."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from binscope.sources import exports

HEADER = "backers_count,blurb,category,country,created_at,deadline,goal,launched_at,name,staff_pick,state,usd_pledged"


def test_folder_load_aligns_by_name_and_keeps_quoted_text(spark):
    folder = tempfile.mkdtemp(prefix="run-landing-csv-")
    # Made-up export files: one with reordered columns, one missing a column, one not a CSV.
    with open(os.path.join(folder, "a.csv"), "w", encoding="utf-8", newline="") as f:
        f.write("﻿" + HEADER + "\r\n")
        f.write('5," two\nlines, ""quoted"" ","{""slug"":""art""}",US,1,2,100,1,Name,True,successful,NA\r\n')
    with open(os.path.join(folder, "b.csv"), "w", encoding="utf-8", newline="") as f:
        cols = HEADER.split(",")[::-1]
        f.write(",".join(cols) + "\n")
        values = dict(zip(HEADER.split(","), ["7", "", "null", "DE", "3", "4", "250.5", "3", "Other", "false", "failed", "12"]))
        f.write(",".join(values[c] for c in cols) + "\n")
    with open(os.path.join(folder, "c.csv"), "w", encoding="utf-8") as f:
        f.write("backers_count,blurb\n1,x\n")
    with open(os.path.join(folder, "notes.txt"), "w", encoding="utf-8") as f:
        f.write("not an export\n")
    entries = exports.landing_entries(spark, folder)
    prefix = entries.select(F.regexp_extract("path", "^(.*/)[^/]*$", 1)).first()[0]
    loaded, set_aside = exports.load_exports(entries, cap=60, folder=prefix)
    rows = {r["name"]: r for r in loaded.collect()}
    assert set(rows) == {"Name", "Other"}
    assert rows["Name"]["blurb"] == ' two\nlines, "quoted" '
    assert rows["Name"]["usd_pledged"] is None and rows["Name"]["staff_pick"] is True
    assert rows["Other"]["blurb"] is None and rows["Other"]["category"] is None
    assert rows["Other"]["goal"] == 250.5 and rows["Other"]["backers_count"] == 7 and rows["Other"]["staff_pick"] is False
    aside = set_aside.collect()
    assert [r["path"].endswith("c.csv") for r in aside] == [True]


@pytest.mark.parametrize("cap,expected", [(1, 1), (60, 3)])
def test_cap_counts_csv_files_only(spark, cap, expected):
    folder = tempfile.mkdtemp(prefix="run-landing-cap-")
    for name in ["a.txt", "b.csv", "c.csv", "d.csv", "e.CSV"]:
        with open(os.path.join(folder, name), "w", encoding="utf-8") as f:
            f.write(HEADER + "\n")
    entries = exports.landing_entries(spark, folder)
    prefix = entries.select(F.regexp_extract("path", "^(.*/)[^/]*$", 1)).first()[0]
    listed = exports.list_csv_files(entries, cap=cap, folder=prefix).collect()
    assert len(listed) == expected and listed[0]["path"].endswith("b.csv")
