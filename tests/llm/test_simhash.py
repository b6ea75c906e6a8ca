"""SimHash fingerprints and groups against a comparison of all pairs."""

from __future__ import annotations

import random
import re

import xxhash
from pyspark.sql import functions as F

from binscope.llm.components import connected_components
from binscope.llm.simhash import near_duplicate_groups, one_of_each_group, with_components


def plain_fingerprint(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups_of(prints, distance):
    """Component ids of (doc_id, fingerprint) rows, by comparing all pairs."""
    first = {d: d for d, _ in prints}

    def root(d):
        while first[d] != d:
            d = first[d]
        return d

    for i, (a, x) in enumerate(prints):
        for b, y in prints[:i]:
            if (x ^ y).bit_count() <= distance:
                low, high = sorted((root(a), root(b)))
                first[high] = low
    return {d: root(d) for d, _ in prints}


def test_groups_match_all_pairs(spark):
    rng = random.Random(2)
    prints = []
    for _ in range(12):  # chains and clusters around random centres
        at = rng.getrandbits(64)
        for _ in range(20):
            prints.append((len(prints), at))
            step = at
            for bit in rng.sample(range(64), rng.randint(0, 4)):
                step ^= 1 << bit
            at = step if rng.random() < 0.7 else at
    signed = [(d, x - (1 << 64) if x >> 63 else x) for d, x in prints]
    df = spark.createDataFrame(signed, "doc_id long, fingerprint long")
    for distance in (2, 3):
        joined = df.join(near_duplicate_groups(df, distance), "fingerprint")
        assert {r.doc_id: r.component_id for r in joined.collect()} == groups_of(prints, distance)


def test_documents_with_odd_rows(spark):
    text = " ".join(f"word{i}" for i in range(300))
    rows = [(5, text), (3, text.upper()), (9, text + " x"), (7, None), (8, ""), (6, "  \t"), (4, "one two"), (4, "one two"), (10, "One  two")]
    df = spark.createDataFrame(rows, "doc_id long, text string").withColumn("fingerprint", F.lit("clash"))
    found = with_components(df.select("doc_id", "text")).collect()
    prints = [(d, plain_fingerprint(t)) for d, t in rows]
    assert sorted((r.doc_id, r.fingerprint % 2**64) for r in found) == sorted(prints)
    wanted = groups_of(prints, 3)
    assert all(r.component_id == wanted[r.doc_id] for r in found)
    kept = one_of_each_group(df)
    assert kept.columns == df.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(wanted.values()))
    assert with_components(df.select("doc_id", "text").limit(0)).count() == 0


def test_components_of_a_long_path(spark):
    links = [(i, i + 1) for i in range(1, 200)] + [(500, 400), (400, 500), (7, 7)]
    found = connected_components(spark.createDataFrame(links, "a long, b long"))
    assert {r.node: r.component for r in found.collect()} == {i: 1 for i in range(1, 201)} | {400: 400, 500: 400}
