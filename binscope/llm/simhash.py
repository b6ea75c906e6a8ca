"""Near-duplicates by SimHash fingerprints, found by meet-in-the-middle ball hashing.

Two 64-bit fingerprints that differ in at most D bits meet in a fingerprint
halfway between them. Every distinct fingerprint therefore emits all variants
within D // 2 flipped bits, variants are shuffled, and fingerprints that share
one are compared bit by bit. For odd D one of three blocks of bits is left out
of the variant in turn: some block holds a differing bit, so the others differ
in at most D - 1 bits. For D = 3 that makes 132 rows per fingerprint, where
variants of all 64 bits would need 2,081.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from binscope.llm.components import connected_components
from binscope.llm.shingles import shingle_hashes
from binscope.session import checkpoint_root

BITS = 64
LEFT_OUT_BLOCKS = 3
SLICE = 1 << 16


def text_fingerprint(text: bytes | None, words: int) -> int:
    """SimHash of the word shingles of a UTF-8 text, as an unsigned number.

    A bit is set if more than half of the shingles' hashes have it; repeated
    shingles count as often as they occur. A text without words has fingerprint 0.
    """
    hashes = shingle_hashes(text, words)
    counts = np.zeros(BITS, np.int64)
    for at in range(0, len(hashes), SLICE):
        octets = hashes[at : at + SLICE].astype("<u8").view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(octets, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(counts * 2 > len(hashes), bitorder="little").view("<u8")[0])


def fingerprint(text: Column, words: int) -> Column:
    """The SimHash of ``text`` as a long with the same 64 bits."""

    @F.arrow_udf("long")
    def of(texts: pa.Array) -> pa.Array:
        values = [text_fingerprint(t, words) for t in texts.cast(pa.binary()).to_pylist()]
        return pa.array(np.array(values, np.uint64).view(np.int64))

    return of(text)


def _variants(distance: int) -> list[tuple[int, int, int]]:
    """(bits kept, block number stored in the bits left out, bits flipped) of every variant."""
    cuts = [BITS * i // LEFT_OUT_BLOCKS for i in range(LEFT_OUT_BLOCKS + 1)]
    blocks = [range(a, b) for a, b in zip(cuts, cuts[1:])] if distance % 2 else [range(0)]
    signed = lambda x: x - (1 << BITS) if x >> (BITS - 1) else x
    out = []
    for number, left_out in enumerate(blocks):
        rest = [i for i in range(BITS) if i not in left_out]
        tag = number << left_out.start
        for r in range(distance // 2 + 1):
            out += [(signed(sum(1 << i for i in rest)), signed(tag), signed(sum(1 << i for i in flips))) for flips in combinations(rest, r)]
    return out


def spanning_links(prints: np.ndarray, distance: int) -> list[tuple[int, int]]:
    """Links (as index pairs) that connect what chains of close fingerprints connect."""
    links, todo, left = [], [], np.arange(len(prints))
    while len(left):
        if not todo:
            todo, left = [left[0]], left[1:]
        at = todo.pop()
        near = np.bitwise_count(prints[left] ^ prints[at]) <= distance
        links += [(at, other) for other in left[near]]
        todo.extend(left[near])
        left = left[~near]
    return links


def _links_in_runs(batches: Iterator[pa.RecordBatch], distance: int) -> Iterator[pa.RecordBatch]:
    """Verified links between fingerprints that share a variant; rows come sorted by variant."""

    def emit(variant: np.ndarray, prints: np.ndarray) -> pa.RecordBatch:
        starts = np.flatnonzero(np.r_[True, variant[1:] != variant[:-1]]) if len(variant) else np.zeros(0, int)
        sizes = np.diff(np.r_[starts, len(variant)])
        first = np.repeat(starts, sizes)
        near = np.bitwise_count(prints ^ prints[first]) <= distance
        simple = np.repeat(np.logical_and.reduceat(near, starts), sizes) if len(starts) else near
        rows = np.flatnonzero(simple & (first != np.arange(len(prints))))
        a, b = [prints[first[rows]]], [prints[rows]]
        for start in np.unique(first[~simple]):
            run = prints[start : start + sizes[np.searchsorted(starts, start)]]
            if links := spanning_links(run, distance):
                x, y = np.array(links).T
                a.append(run[x])
                b.append(run[y])
        pairs = np.unique(np.stack([np.concatenate(a), np.concatenate(b)], axis=1), axis=0)
        return pa.record_batch([pa.array(pairs[:, 0].view(np.int64)), pa.array(pairs[:, 1].view(np.int64))], names=["a", "b"])

    kept = (np.zeros(0, np.int64), np.zeros(0, np.uint64))
    for batch in batches:
        variant = np.concatenate([kept[0], batch.column(0).to_numpy()])
        prints = np.concatenate([kept[1], batch.column(1).to_numpy().view(np.uint64)])
        if not len(variant):
            continue
        cut = np.searchsorted(variant, variant[-1])  # the last run may go on in the next batch
        kept = (variant[cut:], prints[cut:])
        yield emit(variant[:cut], prints[:cut])
    yield emit(*kept)


def close_links(prints: DataFrame, distance: int) -> DataFrame:
    """Links (a, b) that connect all ``fingerprint`` values within ``distance`` bits of each other.

    Within a group of fingerprints that share a variant, only as many links are
    returned as connect it, never all pairs.
    """
    masks = ", ".join(f"(({keep}L & fingerprint) ^ {flip}L) | {tag}L" for keep, tag, flip in _variants(distance))
    parts = int(prints.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    variants = (
        prints.select("fingerprint")
        .repartition(parts, "fingerprint")  # a fixed number: each row becomes many
        .distinct()
        .select(F.explode(F.expr(f"array({masks})")).alias("variant"), "fingerprint")
        .repartition("variant")
        .sortWithinPartitions("variant")
    )
    return variants.mapInArrow(lambda batches: _links_in_runs(batches, distance), "a long, b long").distinct()


def near_duplicate_groups(prints: DataFrame, distance: int = 3) -> DataFrame:
    """One row per distinct fingerprint: fingerprint, group, component_id.

    ``prints`` has doc_id and fingerprint (long). Fingerprints that differ in at
    most ``distance`` bits are linked, and links chain. ``component_id`` is the
    smallest doc_id of the group (null if it has none), ``group`` a fingerprint
    that stands for it. Documents with equal fingerprints are merged first, so
    groups of copies of any size cost one row.
    """
    checkpoint_root(prints.sparkSession)
    first = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("doc_id")).checkpoint()
    groups = connected_components(close_links(first, distance)).withColumnRenamed("node", "fingerprint")
    member = first.join(groups, "fingerprint", "left").withColumn("group", F.coalesce("component", "fingerprint"))
    smallest = member.groupBy("group").agg(F.min("doc_id").alias("component_id"))
    return member.select("fingerprint", "group").join(smallest, "group").select("fingerprint", "group", "component_id")


def with_components(docs: DataFrame, *, words: int = 3, distance: int = 3) -> DataFrame:
    """doc_id, fingerprint (long) and component_id of every document of ``docs`` (doc_id, text).

    Null and empty texts have fingerprint 0 and are linked like any other.
    Repeated rows stay. An empty table gives an empty table.
    """
    checkpoint_root(docs.sparkSession)
    prints = docs.select("doc_id", fingerprint(F.col("text"), words).alias("fingerprint")).checkpoint()
    return prints.join(near_duplicate_groups(prints, distance), "fingerprint").select("doc_id", "fingerprint", "component_id")


def one_of_each_group(docs: DataFrame, *, words: int = 3, distance: int = 3) -> DataFrame:
    """``docs`` without near-duplicates: of each group the document with the smallest doc_id stays.

    All columns are kept. Of rows that share that doc_id one stays. Texts are
    fingerprinted once; survivors are found again by doc_id and a hash of the text.
    """
    checkpoint_root(docs.sparkSession)
    version = F.xxhash64("text")
    prints = docs.select("doc_id", version.alias("version"), fingerprint(F.col("text"), words).alias("fingerprint")).checkpoint()
    firsts = prints.join(near_duplicate_groups(prints, distance), "fingerprint").where(F.col("doc_id").eqNullSafe(F.col("component_id")))
    kept = firsts.groupBy("group").agg(F.min(F.struct("doc_id", "version")).alias("kept")).select("kept")
    rows = docs.select(F.struct("doc_id", version.alias("version")).alias("kept"), F.struct("*").alias("doc"))
    return rows.join(kept, "kept").dropDuplicates(["kept"]).select("doc.*")
