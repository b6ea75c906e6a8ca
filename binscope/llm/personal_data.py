"""Personal data and secrets in texts, by anchor expansion.

One Aho-Corasick pass finds anchors: at-signs, pairs of digits, URL schemes and
words such as ``token``. At each anchor a local parser expands the match to its
boundaries and validates it. A text without anchors costs that one pass.
"""

from __future__ import annotations

import re
from functools import lru_cache

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructType

#: In the order in which spans are listed.
KINDS = ("email", "ip", "card", "phone", "login", "secret", "account")
SPANS = ArrayType(StructType().add("kind", "string").add("start", "integer").add("end", "integer"))

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DIGITS = "0123456789"
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_LOGIN = re.compile(r"://[^\s/:@]+:[^\s/@]+@[^\s/:@]+")
_WORD_END = re.compile(r"[\w-]*")
_SECRET = re.compile(r"""[\w-]*+["']?[ \t]*[:=][ \t]*["']?([^\s"']{8,})""")
_ACCOUNT = re.compile(r"[ \t:]*([A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11,30})")
#: Characters of an IBAN by country.
_ACCOUNT_SIZES = {
    country: size
    for size, countries in {
        15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
        22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG", 25: "LY PT ST",
        26: "IS TR", 27: "BI DJ FR GR IT MC MR SM", 28: "AL AZ BY CY DO GT HN HU LB NI PL SV", 29: "BR EG PS QA UA", 30: "JO KW MU YE",
        31: "MT SC", 32: "LC", 33: "RU",
    }.items()
    for country in countries.split()
}
_SECRET_WORDS = ("token", "secret", "password", "passwd", "api_key", "api-key", "apikey", "access_key", "private_key")


@lru_cache(1)
def _anchors() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    words: dict[str, set[str]] = {"@": {"email"}, "://": {"login"}, "IBAN": {"account"}}
    for a in _DIGITS:
        words.setdefault(f"{a}.", set()).add("ip")
        words.setdefault(f"+{a}", set()).add("phone")
        for b in _DIGITS:
            for between in ("", " ", "-"):
                words.setdefault(f"{a}{between}{b}", set()).add("card")
    for word in _SECRET_WORDS:
        for form in (word, word.upper(), word.capitalize()):
            words.setdefault(form, set()).add("secret")
    for word, kinds in words.items():
        found.add_word(word, (len(word), tuple(kinds)))
    found.make_automaton()
    return found


def _digits(text: str) -> list[int]:
    return [int(c) for c in text if c in _DIGITS]


def passes_luhn(digits: list[int]) -> bool:
    doubled = [d * 2 - 9 * (d > 4) for d in digits[-2::-2]]
    return (sum(digits[-1::-2]) + sum(doubled)) % 10 == 0


def _account(text: str, at: int) -> tuple[int, int, bool] | None:
    """The IBAN at this place. Words in capitals may follow it, so every end of a word is tried, the last one first."""
    m = _ACCOUNT.match(text, at)
    if not m:
        return None
    start, last = m.span(1)
    size = _ACCOUNT_SIZES.get(text[start : start + 2])
    for end in range(last, start + 14, -1):
        after = text[end : end + 1]
        if text[end - 1] == " " or after.isascii() and after.isalnum():
            continue
        plain = text[start:end].replace(" ", "")
        if len(plain) >= 15 and size in (None, len(plain)) and int("".join(str(int(c, 36)) for c in plain[4:] + plain[:4])) % 97 == 1:
            return start, end, True
    return None


def _expand(kind: str, text: str, at: int, end: int, free: int) -> tuple[int, int, bool] | None:
    """(start, end, valid) of the match around the anchor text[at:end]; nothing before ``free`` belongs to it."""
    if kind == "email":
        start = at
        while start > free and text[start - 1] in _LOCAL:
            start -= 1
        m = _DOMAIN.match(text, end) if start < at else None
        return m and (start, m.end(), True)
    if kind == "ip":
        while at > free and text[at - 1] in _DIGITS:
            at -= 1
        m = _IP.match(text, at)
        return m and (at, m.end(), all(len(x.lstrip("0")) < 4 and int(x) <= 255 for x in m[0].split(".")))
    if kind == "card":
        m = _CARD.match(text, at)
        digits = _digits(m[0])
        return at, m.end(), 13 <= len(digits) <= 19 and passes_luhn(digits)
    if kind == "phone":
        m = _PHONE.match(text, at)
        return m and (at, m.end(), 9 <= len(_digits(m[0])) <= 15)
    if kind == "login":
        m, start = _LOGIN.match(text, at), at
        while m and start > free and text[start - 1].isalnum():
            start -= 1
        return m and (start, m.end(), True)
    if kind == "secret":
        m = _SECRET.match(text, end)
        if not m:  # nor will any other anchor in the same word match
            return end, _WORD_END.match(text, end).end(), False
        return *m.span(1), any(c in _DIGITS for c in m[1])
    return _account(text, end)


def find_spans(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) in code points, by kind and start; spans of one kind never overlap.

    email, ip (parts up to 255), card (13 to 19 digits that pass Luhn's check)
    and phone (+ and 9 to 15 digits) are leftmost and as long as possible; a
    match that fails its check is passed over as a whole. login is a URL with
    user name and password, secret the value given to a word such as ``token``,
    account an IBAN behind that word.
    """
    free = dict.fromkeys(KINDS, 0)
    found: list[tuple[str, int, int]] = []
    for last, (length, kinds) in _anchors().iter(text):
        at = last + 1 - length
        for kind in kinds:
            if at >= free[kind] and (span := _expand(kind, text, at, last + 1, free[kind])):
                start, end, valid = span
                free[kind] = end
                if valid:
                    found.append((kind, start, end))
    return sorted(found, key=lambda x: (KINDS.index(x[0]), x[1]))


def redact(text: str, spans: list[tuple[str, int, int]]) -> str:
    """``text`` with each span replaced by its kind, as in ``<email>``; spans that overlap become one."""
    out, at = [], 0
    for kind, start, end in sorted(spans, key=lambda x: (x[1], -x[2])):
        if start >= at:
            out += [text[at:start], f"<{kind}>"]
        at = max(at, end)
    return "".join([*out, text[at:]])


@F.arrow_udf(SPANS)
def _spans(texts: pa.Array) -> pa.Array:
    kind = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])
    rows = [[dict(zip(("kind", "start", "end"), s)) for s in find_spans(t or "")] for t in texts.to_pylist()]
    return pa.array(rows, pa.list_(kind))


@F.arrow_udf(StringType())
def _redacted(texts: pa.Array) -> pa.Array:
    return pa.array([t if t is None else redact(t, find_spans(t)) for t in texts.to_pylist()], pa.string())


def personal_data(text: Column) -> Column:
    """All spans found in ``text`` (see ``find_spans``); none for a null text."""
    return _spans(text)


def redacted(text: Column) -> Column:
    """``text`` with personal data and secrets replaced by placeholders; null stays null."""
    return _redacted(text)
