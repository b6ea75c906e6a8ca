"""Spans found from anchors against regular expressions over the whole text.

All personal data and secrets here are made up for the tests.
"""

from __future__ import annotations

import random
import re
import time

import pytest
from pyspark.sql import functions as F

from binscope.llm.personal_data import find_spans, passes_luhn, personal_data, redact, redacted

BASE = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def valid(kind, text):
    digits = re.findall("[0-9]", text)
    return {
        "email": True,
        "ip": all(int(x) <= 255 for x in text.split(".")) if kind == "ip" else None,
        "card": 13 <= len(digits) <= 19 and passes_luhn(list(map(int, digits))),
        "phone": 9 <= len(digits) <= 15,
    }[kind]


def by_pattern(text):
    return [(k, m.start(), m.end()) for k, p in BASE.items() for m in re.finditer(p, text) if valid(k, m[0])]


def test_base_kinds_match_their_patterns():
    rng = random.Random(3)
    pieces = ["a", "@", ".", "-", " ", "+", "(", "1", "25", "256", "0", "4111111111111111", "x.y", "b@c.de", "1.2.3.4", "+49 30 1234567", "é", "\n", "5500-0000 0000 0004"]
    for _ in range(20_000):
        text = "".join(rng.choices(pieces, k=rng.randint(1, 12)))
        assert [s for s in find_spans(text) if s[0] in BASE] == by_pattern(text), text


def test_added_kinds():
    text = 'token = "04dbebab91ab8568" ftp://me:pw1@host.org/x IBAN: DE89 3704 0044 0532 0130 00, the token was old'
    found = {k: text[a:b] for k, a, b in find_spans(text) if k not in BASE}
    assert found == {"secret": "04dbebab91ab8568", "login": "ftp://me:pw1@host.org", "account": "DE89 3704 0044 0532 0130 00"}


def test_accounts_before_words_in_capitals():
    accounts = ["DE89370400440532013000", "DE89 3704 0044 0532 0130 00", "GB82WEST12345698765432", "NO9386011117947"]
    for account in accounts:
        for after in ("", " BIC COBADEFFXXX", " EUR 500", " A", " IBAN", ", BIC", "\nBIC", " 12 34 56"):
            assert [text[a:b] for text in [f"IBAN {account}{after}"] for k, a, b in find_spans(text) if k == "account"] == [account], after
    both = " ".join(f"IBAN {a}" for a in accounts)
    assert [both[a:b] for k, a, b in find_spans(both) if k == "account"] == accounts
    assert not [s for s in find_spans("IBAN DE88370400440532013000 BIC COBADEFFXXX") if s[0] == "account"]
    assert redact(both, find_spans(both)) == " ".join(["IBAN <account>"] * 4)


def test_columns_with_odd_rows(spark):
    rows = [("mail me@x.org or 10.0.0.1",), (None,), ("",), ("clean text",), ("a" * 200_000 + " me@x.org",)]
    df = spark.createDataFrame(rows, "text string")
    got = df.select(F.size(personal_data(F.col("text"))), redacted(F.col("text"))).collect()
    assert [r[0] for r in got] == [2, 0, 0, 0, 1]
    assert [r[1] for r in got][:4] == ["mail <email> or <ip>", None, "", "clean text"]


@pytest.mark.parametrize("part", ["token", "api_key-", "a@", "+1 ", "1.", "://a:b", "IBAN ", "4 1-", "secret = ", "@a.", "12"])
def test_time_is_near_the_length_of_the_text(part):
    text = part * (1_000_000 // len(part))
    began = time.perf_counter()
    find_spans(text)
    assert time.perf_counter() - began < 5
