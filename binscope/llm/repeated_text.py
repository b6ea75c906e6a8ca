"""Removal of long repeated byte strings from a corpus, exact to the byte.

Sorting every suffix of the corpus would put several bytes on disk for each
byte of text. Here only suffixes at sampled places are sorted, and the answer
for all others is induced from them:

1. Every ``WINDOW``-byte string has an anchor, the ``GRAM``-byte piece in it with
   the smallest hash. Equal strings have equal anchors at equal offsets.
   Neighbouring strings with one anchor form a block of text.
2. Blocks are sorted by anchor and content. Of blocks with equal content all but
   the earliest are repeated from end to end.
3. Different blocks with one anchor may have some strings in common, but only if
   they agree on the ``SIDE`` bytes before or behind the anchor. Just these
   blocks are looked at string by string, in the same way.

Within a batch of documents repeats are settled before anything is shuffled, so
a passage that stands in a third of all documents sends one row per batch.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

WINDOW = 100
GRAM = 32
SIDE = (WINDOW - GRAM) // 2  # a string has at least so many bytes on one side of its anchor
SLICE = 1 << 20

_PLACE_BITS = 21  # holds a place inside a slice
_ODD = np.random.default_rng(7).integers(1 << 62, 1 << 63, 8, np.uint64) * 2 + 1
_BYTES = np.random.default_rng(8).integers(0, 1 << 63, 256, np.uint64) * 2 + np.arange(256, dtype=np.uint64)
#: What differs from row to row stands together, so that shuffled rows compress well.
_ROWS = "block long, key long, start int, size int, sides int, doc_id long, version long"
_COLUMNS = ["key", "block", "doc_id", "version", "start", "size", "sides"]
_SETTLED = -1
_NO_ID = -(1 << 63)
_LEFT = StructType().add("kept", "binary").add("spans", ArrayType(StructType().add("start", "integer").add("end", "integer")))
_SPANS = "doc_id long, version long, start int, size int, repeated boolean"


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * _ODD[6]
    return x ^ (x >> np.uint64(29))


def gram_hashes(raw: np.ndarray) -> np.ndarray:
    """A hash of the ``GRAM`` bytes from each place on; doubling joins the hashes of neighbouring pieces."""
    h, size = _BYTES[raw], 1
    while size < GRAM:
        h = h[:-size] * _ODD[size.bit_length() - 1] + h[size:]
        size *= 2
    return _mixed(h)


def _hash_of_strings(grams: np.ndarray, start: np.ndarray, size: np.ndarray) -> np.ndarray:
    """A hash of each string of ``size`` bytes, from hashes of pieces that cover it."""
    out = size.astype(np.uint64)
    for at in range(0, 2 * WINDOW - GRAM, GRAM):
        out = _mixed(out * _ODD[5] + grams[start + np.minimum(at, size - GRAM)])
    return out


def anchored_blocks(raw: np.ndarray) -> tuple[np.ndarray, ...]:
    """(key, block, start, size, sides) of the blocks of one slice of text: hashes of anchor and content, place, and ``_sides``."""
    grams = gram_hashes(raw)
    place = np.arange(len(grams), dtype=np.uint64)
    lowest = (grams >> np.uint64(_PLACE_BITS) << np.uint64(_PLACE_BITS)) | place
    size, width = 1, WINDOW - GRAM + 1
    while size < width:
        step = min(size, width - size)
        lowest = np.minimum(lowest[:-step], lowest[step:])
        size += step
    anchor = (lowest & np.uint64((1 << _PLACE_BITS) - 1)).astype(np.int64)
    start = np.flatnonzero(np.r_[True, anchor[1:] != anchor[:-1]])
    sizes = np.diff(np.r_[start, len(anchor)]) + WINDOW - 1
    return grams[anchor[start]], _hash_of_strings(grams, start, sizes), start, sizes, _sides(grams, anchor[start], start)


def _sides(grams: np.ndarray, anchor: np.ndarray, start: np.ndarray) -> np.ndarray:
    """In one number: the anchor's place in its block, and 8 bits each for the bytes before and behind it.

    The 8 bits are part of a hash, or 0 where the text ends before ``SIDE`` bytes.
    """
    out = anchor - start
    for first in (anchor - SIDE, anchor + GRAM):
        last = first + SIDE - GRAM
        inside = (first >= 0) & (last < len(grams))
        at = np.where(inside, first, 0)
        mixed = _mixed(grams[at] * _ODD[4] + grams[np.where(inside, last, 0)])
        out = out << 8 | np.where(inside, (mixed >> np.uint64(56)).astype(np.int64) | 1, 0)
    return out.astype(np.int32)


def _settle(key, block, doc, version, start) -> tuple[np.ndarray, np.ndarray]:
    """(order, later): rows sorted by key, block and place, and which of them repeat an earlier row."""
    order = np.lexsort((start, version, doc, block, key))
    same = lambda x: x[order][1:] == x[order][:-1]
    equal = np.r_[False, same(key) & same(block)]
    first = np.maximum.accumulate(np.where(equal, 0, np.arange(len(order))))
    moved = lambda x: x[order] != x[order][first]
    return order, equal & (moved(doc) | moved(version) | moved(start))


def _rows(found: list[tuple[np.ndarray, ...]]) -> Iterator[pa.RecordBatch]:
    """Rows to shuffle for the strings found in one batch of documents."""
    if not found:
        return
    key, block, doc, version, start, size, sides = (np.concatenate(x) for x in zip(*found))
    order, later = _settle(key, block, doc, version, start)
    # Open rows keep the order of the text, in which neighbours are alike and compress well.
    i = np.sort(order[~later])
    # Settled rows only travel along, so they are spread evenly; those that touch are joined.
    a = order[later]
    a = a[np.lexsort((start[a], version[a], doc[a]))]
    end = start[a] + size[a]
    begins = np.r_[True, (doc[a][1:] != doc[a][:-1]) | (version[a][1:] != version[a][:-1]) | (start[a][1:] > end[:-1])][: len(a)]
    b = np.flatnonzero(begins)
    reach = np.maximum.reduceat(end, b) if len(b) else end
    a = a[b]
    spread = _mixed(start[a].astype(np.uint64) * _ODD[3] + doc[a].astype(np.uint64))
    columns = [
        np.r_[key[i], spread].view(np.int64),
        np.r_[block[i], np.zeros(len(a), np.uint64)].view(np.int64),
        np.r_[doc[i], doc[a]],
        np.r_[version[i], version[a]],
        np.r_[start[i], start[a]].astype(np.int32),
        np.r_[size[i], reach - start[a]].astype(np.int32),
        np.r_[sides[i], np.full(len(a), _SETTLED)].astype(np.int32),
    ]
    yield pa.record_batch([pa.array(c) for c in columns], names=_COLUMNS).select([c.split()[0] for c in _ROWS.split(", ")])


def _slices(text: bytes) -> Iterator[tuple[int, np.ndarray]]:
    """(place, bytes) of pieces that hold every window of the text once."""
    raw = np.frombuffer(text, np.uint8)
    for at in range(0, len(raw) - WINDOW + 1, SLICE):
        yield at, raw[at : at + SLICE + WINDOW - 1]


def _find_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = []
        for doc, version, text in zip(*(batch.column(i).to_pylist() for i in (0, 1)), batch.column(2).cast(pa.binary()).to_pylist()):
            for at, raw in _slices(text):
                key, block, start, size, sides = anchored_blocks(raw)
                found.append((key, block, np.full(len(key), doc), np.full(len(key), version), start + at, size, sides))
        yield from _rows(found)


def _find_strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every window inside the listed blocks of each document."""
    for batch in batches:
        found = []
        for doc, version, text, blocks in zip(*(batch.column(i).to_pylist() for i in (0, 1)), batch.column(2).cast(pa.binary()).to_pylist(), batch.column(3)):
            begins, sizes = (blocks.values.field(i).to_numpy() for i in (0, 1))
            counts = sizes - WINDOW + 1
            places = np.repeat(begins - np.r_[0, np.cumsum(counts)[:-1]], counts) + np.arange(counts.sum())
            for at, raw in _slices(text):
                here = places[(places >= at) & (places < at + SLICE)]
                if len(here):
                    size = np.full(len(here), WINDOW)
                    key = _hash_of_strings(gram_hashes(raw), here - at, size)
                    same = np.zeros(len(here), np.uint64)
                    found.append((key, same, np.full(len(here), doc), np.full(len(here), version), here, size, same.astype(np.int32)))
        yield from _rows(found)


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Spans that repeat earlier text, and blocks that must be looked at string by string.

    Rows come sorted by key.
    """

    def decide(rows: pa.Table) -> pa.RecordBatch:
        is_settled = pc.equal(rows.column("sides"), _SETTLED)
        settled = rows.filter(is_settled)
        rows = rows.filter(pc.invert(is_settled))
        key, block, doc, version, start, size, sides = (rows.column(c).to_numpy() for c in _COLUMNS)
        order, later = _settle(key, block, doc, version, start)
        key, block, doc, version, start, size, sides = (x[order] for x in (key, block, doc, version, start, size, sides))
        changed = lambda x: np.r_[True, x[1:] != x[:-1]][: len(x)]
        kind = np.flatnonzero(changed(key) | changed(block))  # the earliest of each content
        run = np.cumsum(changed(key[kind]))
        agrees = []
        for side in (sides[kind] >> 8 & 0xFF, sides[kind] & 0xFF):
            _, which, count = np.unique(run << 8 | side, return_inverse=True, return_counts=True)
            agrees.append((side > 0) & (count[which] > 1))
        # Strings that begin up to the middle need bytes before the anchor in common, those from there on bytes behind it.
        middle = start[kind] + (sides[kind] >> 16) - SIDE
        last = start[kind] + size[kind] - WINDOW
        begin = np.where(agrees[0], start[kind], np.maximum(start[kind], middle))
        last = np.where(agrees[1], last, np.minimum(last, middle))
        rest = np.flatnonzero((agrees[0] | agrees[1]) & (begin <= last))
        unsure = (doc[kind][rest], version[kind][rest], begin[rest], (last - begin)[rest] + WINDOW)
        known = [settled.column(c).to_numpy() for c in ("doc_id", "version", "start", "size")]
        columns = [np.r_[x[later], y, z] for x, y, z in zip((doc, version, start, size), known, unsure)]
        repeated = np.r_[np.ones(later.sum() + len(settled), bool), np.zeros(len(rest), bool)]
        return pa.record_batch([*map(pa.array, columns[:2]), *(pa.array(c.astype(np.int32)) for c in columns[2:]), pa.array(repeated)], names=["doc_id", "version", "start", "size", "repeated"])

    held = None
    for batch in batches:
        rows = pa.Table.from_batches([*held.to_batches(), batch] if held else [batch]).combine_chunks()
        key = rows.column("key").to_numpy()
        cut = int(np.searchsorted(key, key[-1])) if len(key) else 0  # the last key may go on in the next batch
        yield decide(rows.slice(0, cut))
        held = rows.slice(cut)
    if held:
        yield decide(held)


def _compared(rows: DataFrame) -> DataFrame:
    return rows.repartition("key").sortWithinPartitions("key").mapInArrow(_compare, _SPANS)


@F.arrow_udf(_LEFT)
def _without(texts: pa.Array, spans: pa.Array) -> pa.Array:
    kept, removed = [], []
    for text, found in zip(texts.cast(pa.binary()).to_pylist(), spans):
        text = text or b""
        mark = np.zeros(len(text) + 1, np.int32)
        if found.is_valid:
            start, size = (found.values.field(i).to_numpy() for i in (0, 1))
            np.add.at(mark, start, 1)
            np.add.at(mark, start + size, -1)
        covered = np.r_[False, mark.cumsum() > 0]
        edges = np.flatnonzero(covered[1:] != covered[:-1]).tolist()
        kept.append(np.frombuffer(text, np.uint8)[~covered[1:-1]].tobytes())
        removed.append([{"start": a, "end": b} for a, b in zip(edges[::2], edges[1::2])])
    kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
    return pa.StructArray.from_arrays([pa.array(kept, pa.binary()), pa.array(removed, kind)], names=["kept", "spans"])


def without_repeats(docs: DataFrame) -> DataFrame:
    """doc_id, text, ``kept`` (binary) and ``spans`` for every document of ``docs`` (doc_id, text).

    ``spans`` are the maximal byte ranges covered by ``WINDOW``-byte strings that
    also start earlier: in a document with a smaller doc_id, or further ahead in
    the same one. ``kept`` holds all other bytes. Repeats are judged on the
    texts as given and never cross documents.

    Null texts count as empty; shorter texts than ``WINDOW`` bytes stay whole, as
    do texts without a doc_id. Rows that share doc_id and text count as one
    document; different texts under one doc_id are documents of their own, in the
    order of a hash (``version``). Strings are compared by 64-bit hashes of their bytes.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("version"), "text")
    long_texts = texts.where(F.col("doc_id").isNotNull() & (F.octet_length("text") >= WINDOW))
    by_block = _compared(long_texts.mapInArrow(_find_blocks, _ROWS))
    # The key is never null, so that both joins below can read the texts from one shuffle.
    key = F.coalesce("doc_id", F.lit(_NO_ID)).alias("_key")
    listed = lambda spans: spans.groupBy(key, "version").agg(F.collect_list(F.struct("start", "size")).alias("places"))
    placed = texts.select("doc_id", "version", "text", key).repartition("_key", "version")
    unsure = placed.join(listed(by_block.where("not repeated")), ["_key", "version"]).select("doc_id", "version", "text", "places")
    by_string = _compared(unsure.mapInArrow(_find_strings, _ROWS))
    repeats = by_block.where("repeated").unionByName(by_string.where("repeated"))
    found = placed.join(listed(repeats), ["_key", "version"], "left").withColumn("_r", _without("text", "places"))
    return found.select("doc_id", "text", "_r.kept", "_r.spans")
