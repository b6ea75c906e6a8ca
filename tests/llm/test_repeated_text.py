"""Removal of repeated strings against a search of every string."""

from __future__ import annotations

import random

from binscope.llm import repeated_text
from binscope.llm.repeated_text import WINDOW, without_repeats


def brute_force(rows):
    seen, out = set(), {}
    for doc, text in sorted(rows):
        raw = (text or "").encode()
        gone = [False] * len(raw)
        for at in range(len(raw) - WINDOW + 1):
            string = raw[at : at + WINDOW]
            if string in seen:
                gone[at : at + WINDOW] = [True] * WINDOW
            seen.add(string)
        out[doc] = bytes(b for b, g in zip(raw, gone) if not g)
    return out


def made_up_rows():
    rng = random.Random(5)
    words = ["ab", "the", "é", "longer", "of", "and", "zz", "words"]
    text = lambda n: " ".join(rng.choice(words) for _ in range(n))
    passage, whole = text(60), text(150)
    rows = [(i, f"{text(20)} {passage} {text(15)}") for i in range(40)]  # one passage, different surroundings
    rows += [(100 + i, whole) for i in range(10)]
    rows += [(200 + i, whole.replace("the", "thy", i)) for i in range(8)]  # near copies
    rows += [(300, passage[3:103]), (301, passage[3:102]), (302, passage[5:106])]
    rows += [(400, "x" * 5000), (401, "xy" * 300), (402, text(30) * 6), (403, None), (404, ""), (405, "short")]
    rows += [(-5, whole[:200] + text(10)), (500, text(40_000))]
    rng.shuffle(rows)
    return rows


def check(spark, rows):
    found = without_repeats(spark.createDataFrame(rows, "doc_id long, text string").repartition(5)).collect()
    wanted = brute_force(rows)
    assert {r.doc_id: bytes(r.kept) for r in found} == wanted
    for r in found:
        raw = (r.text or "").encode()
        assert len(raw) - sum(s.end - s.start for s in r.spans) == len(r.kept)
        assert all(a.end < b.start for a, b in zip(r.spans, r.spans[1:]))


def test_matches_a_search_of_every_string(spark):
    check(spark, made_up_rows())


def test_slices_of_long_texts_join(monkeypatch):
    monkeypatch.setattr(repeated_text, "SLICE", 64)
    text = bytes(random.Random(1).choices(b"abcd", k=500))
    places = [at + s for at, raw in repeated_text._slices(text) for s in range(len(raw) - WINDOW + 1)]
    assert places == list(range(401))


def test_different_texts_under_one_id(spark):
    rng = random.Random(8)
    text = lambda n: "".join(rng.choices("abcdefgh ", k=n))
    passage, alone = text(300), text(120)
    rows = [(1, text(900) + passage), (2, text(2000) + passage + text(50)), (2, alone), (2, alone), (3, passage[:150]), (3, text(700) + alone)]
    found = without_repeats(spark.createDataFrame(rows, "doc_id long, text string").repartition(3)).collect()
    wanted = [rows[0][1], rows[1][1].replace(passage, ""), alone, alone, "", rows[5][1][:700]]
    assert sorted((r.doc_id, r.text, bytes(r.kept).decode()) for r in found) == sorted((*row, kept) for row, kept in zip(rows, wanted))


def test_rows_without_repeats_or_ids(spark):
    df = spark.createDataFrame([(None, "y" * 300), (1, "z" * 99)], "doc_id long, text string")
    assert sorted(len(r.kept) for r in without_repeats(df).collect()) == [99, 300]
    assert without_repeats(df.limit(0)).count() == 0
