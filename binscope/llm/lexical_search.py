"""Ranked search of a corpus by the words of given items, with bag deduplication.

Only the items' words matter, so every document shrinks to a bag: which of these
words it has, how often, and how long it is compared with others (``m``).
Documents with equal bags and equal ``m`` have equal scores for every item. They
are gathered into classes by hash and compared, each class is scored once, and
its documents are written out by ascending id.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from binscope.session import checkpoint_root

#: Items are searched for in blocks of about so many bytes, whose words every task holds.
BLOCK_BYTES = 8 << 20
SCORES_AT_ONCE = 1 << 21

_TERM_BYTES = {*b"0123456789", *b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", *b"abcdefghijklmnopqrstuvwxyz", *range(0x80, 0x100)}
_SEPARATED = bytes(b if b in _TERM_BYTES else 0x20 for b in range(256)).lower()


def terms(text: bytes | None) -> list[bytes]:
    """Runs of ASCII letters, digits and characters beyond ASCII; only A-Z are lower-cased."""
    return (text or b"").translate(_SEPARATED).split()


@dataclass(frozen=True)
class Items:
    """The words of a block of items: item i holds the words ``words[k]`` with ``item[k] == i``."""

    ids: list
    vocabulary: dict[bytes, int]
    item: np.ndarray
    word: np.ndarray

    @classmethod
    def of(cls, rows: list) -> Items:
        """Rows that share an id are one item."""
        found: dict = {}
        for item_id, text in rows:
            found.setdefault(item_id, set()).update(terms(text.encode() if text else None))
        vocabulary = {word: n for n, word in enumerate(sorted(set().union(*found.values())))}
        pairs = np.array([(i, vocabulary[w]) for i, words in enumerate(found.values()) for w in words], np.int64).reshape(-1, 2)
        pairs = pairs[np.argsort(pairs[:, 1], kind="stable")]
        return cls(list(found), vocabulary, pairs[:, 0], pairs[:, 1])


class BestDocuments:
    """The ``k`` best documents of every item among the classes seen so far."""

    def __init__(self, items: Items, weights: np.ndarray, k: int):
        self.k, self.n_items, self.weights, self.item = k, len(items.ids), weights, items.item
        self.begins = np.searchsorted(items.word, np.arange(len(weights) + 1))
        self.found = [np.zeros(0, np.int64)] * 3  # item, score and document, best first
        self.bar = np.ones(self.n_items, np.int64)

    def scores(self, row: np.ndarray, word: np.ndarray, count: np.ndarray, m: np.ndarray) -> np.ndarray:
        """A row of scores by item for every class; its words are given one by one."""
        part = self.weights[word] * ((1_000_000_000 * count) // (1000 * count + 20 * m[row]))
        holders = self.begins[word + 1] - self.begins[word]
        ends = np.cumsum(holders)
        item = self.item[np.repeat(self.begins[word] - ends + holders, holders) + np.arange(holders.sum())]
        total = np.zeros(len(m) * self.n_items, np.int64)
        np.add.at(total, np.repeat(row, holders) * self.n_items + item, np.repeat(part, holders))
        return total.reshape(len(m), self.n_items)

    def add(self, scores: np.ndarray, documents: np.ndarray, ends: np.ndarray) -> None:
        """Take in classes with their documents, of which class i has those from ends[i] to ends[i + 1]."""
        bar = self.bar
        if len(scores) > self.k:
            bar = np.maximum(bar, np.partition(scores, len(scores) - self.k, axis=0)[-self.k])
        row, item = np.nonzero(scores >= bar)
        sizes = (ends[1:] - ends[:-1])[row]
        last = np.cumsum(sizes)
        members = documents[np.repeat(ends[row] - last + sizes, sizes) + np.arange(sizes.sum())]
        item, score, doc = (np.concatenate(x) for x in zip(self.found, (np.repeat(item, sizes), np.repeat(scores[row, item], sizes), members)))
        order = np.lexsort((doc, -score, item))
        item, score, doc = item[order], score[order], doc[order]
        place = np.arange(len(item)) - np.searchsorted(item, item)
        kept = place < self.k
        self.found = [item[kept], score[kept], doc[kept]]
        full = place == self.k - 1
        self.bar[item[full]] = score[full]


def _bags(docs: DataFrame, items: Items) -> DataFrame:
    """doc_id, ``n`` (all words), and the items' words in the document by number with their counts."""
    shared = docs.sparkSession.sparkContext.broadcast(items.vocabulary)

    @F.arrow_udf("struct<n: long, words: array<int>, counts: array<int>>")
    def bag(texts: pa.Array) -> pa.Array:
        number = shared.value.get
        sizes, ends, words, counts = [], [0], [], []
        for text in texts.cast(pa.binary()):
            found = terms(text.as_py())
            held = Counter(map(number, found))
            held.pop(None, None)
            sizes.append(len(found))
            order = sorted(held)
            words += order
            counts += map(held.__getitem__, order)
            ends.append(len(words))
        listed = [pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(x, pa.int32())) for x in (words, counts)]
        return pa.StructArray.from_arrays([pa.array(sizes, pa.int64()), *listed], names=["n", "words", "counts"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), bag("text").alias("bag")).select("doc_id", "bag.*")


def _search_block(docs: DataFrame, items: Items, k: int) -> DataFrame:
    bags = _bags(docs, items).checkpoint()
    size, total = bags.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
    holders = np.zeros(len(items.vocabulary), np.int64)
    for word, n in bags.select(F.explode("words").alias("word")).groupBy("word").count().collect():  # a row per word of the items
        holders[word] = n
    weights = np.array([math.floor(1000 * math.log((2 * size + 2) / (2 * int(df) + 1))) for df in holders], np.int64)

    # Equal bags are told by their hash first; the bags themselves decide.
    m = F.lit(50) + F.expr(f"(50 * n * {size}L) div {max(total, 1)}L")
    held = bags.where((F.size("words") > 0) & F.col("doc_id").isNotNull())
    keys = ["hash", "m", "words", "counts"]
    keyed = held.select("doc_id", F.xxhash64("words", "counts").alias("hash"), m.alias("m"), "words", "counts")
    # A class has at most k documents in any list: those with the smallest ids.
    first = keyed.withColumn("place", F.row_number().over(Window.partitionBy(*keys).orderBy("doc_id"))).where(F.col("place") <= k)
    classes = first.groupBy(*keys).agg(F.array_sort(F.collect_list("doc_id")).alias("documents")).select("m", "words", "counts", "documents")
    shared = docs.sparkSession.sparkContext.broadcast((items, weights))

    def best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items, weights = shared.value
        lists = BestDocuments(items, weights, k)
        step = max(1, SCORES_AT_ONCE // max(1, len(items.ids)))
        for batch in batches:
            for at in range(0, len(batch), step):
                m, words, counts, documents = batch.slice(at, step).columns
                row = np.repeat(np.arange(len(m)), np.diff(words.offsets))
                flat = [x.flatten().to_numpy().astype(np.int64) for x in (words, counts)]
                ends = documents.offsets.to_numpy()
                lists.add(lists.scores(row, *flat, m.to_numpy()), documents.flatten().to_numpy(), ends - ends[0])
        yield pa.record_batch([pa.array(x) for x in lists.found], names=["item", "score", "doc_id"])

    lists = classes.mapInArrow(best, "item long, score long, doc_id long")
    rank = F.row_number().over(Window.partitionBy("item").orderBy(F.col("score").desc(), "doc_id"))
    return lists.withColumn("rank", rank).where(F.col("rank") <= k)


def top_documents(docs: DataFrame, items: DataFrame, k: int = 50, *, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """The ``k`` best documents of ``docs`` (doc_id, text) for every item of ``items`` (item_id, text).

    Returns item_id, rank (from 1), doc_id and score, equal scores by ascending
    doc_id; items with fewer documents that share a word get them all. A word w
    that df of all N documents with words hold weighs
    floor(1000 ln((2N + 2) / (2df + 1))); a document with n words, tf of them w,
    gets weight * (10^9 tf div (1000 tf + 20 m)) for it, where m is 50 plus 50
    times n over the mean n, rounded down. An item's repeated words count once.

    Null texts have no words. Rows that repeat are documents of their own; rows
    without a doc_id count in the statistics but are not listed. Rows that share
    an item_id, null too, are one item. Items without words found anywhere, and
    empty tables, give no rows.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = size // block_bytes + 1
    name = items.schema["item_id"]
    found = []
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).select("item_id", "text").collect()
        listed = Items.of(rows)
        names = spark.createDataFrame(list(enumerate(listed.ids)), f"item long, item_id {name.dataType.simpleString()}")
        found.append(_search_block(docs, listed, k).join(F.broadcast(names), "item").select("item_id", "rank", "doc_id", "score"))
    out = found[0]
    for more in found[1:]:
        out = out.unionByName(more)
    return out
