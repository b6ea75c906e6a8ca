"""Document fingerprints: threshold-scaled sketches of word shingles.

A sketch keeps every shingle hash below a fixed share of the hash range, so it
grows with its document and sketches of very unequal documents stay comparable.
The smallest hash is always kept, so that no text with words has an empty
sketch. ``merged`` gives the sketch of the shingles of two texts together.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType

from binscope.llm.shingles import shingle_hashes

WORDS = 5
KEPT_SHARE = 1 / 4
TOGETHER = 512
_FIRST_ID = -(1 << 63)


def _kept(hashes: np.ndarray, share: float) -> np.ndarray:
    """Of ascending hashes those below ``share`` of the range, and the smallest in any case."""
    return hashes[: max(1, int(np.searchsorted(hashes, share * 2**32)))]


def sketch(text: bytes | None, share: float = KEPT_SHARE) -> np.ndarray:
    """The kept hashes (their upper 32 bits), ascending."""
    return _kept(np.unique(shingle_hashes(text, WORDS) >> np.uint64(32)).astype(np.uint32), share)


def merged(a: np.ndarray, b: np.ndarray, share: float = KEPT_SHARE) -> np.ndarray:
    """The sketch of all shingles that two sketches of this ``share`` stand for."""
    return _kept(np.union1d(a, b), share)


def as_text(hashes: np.ndarray) -> str:
    """Eight hexadecimal digits per hash."""
    return hashes.astype(">u4").tobytes().hex()


def from_text(fingerprint: str) -> np.ndarray:
    return np.frombuffer(bytes.fromhex(fingerprint), ">u4")


def similarity(a: np.ndarray, b: np.ndarray) -> float:
    """Estimated share of the shingles of either text that both have; 1 if neither has any."""
    common = len(np.intersect1d(a, b, assume_unique=True))
    return common / (len(a) + len(b) - common) if len(a) or len(b) else 1.0


def containment(a: np.ndarray, b: np.ndarray) -> float:
    """Estimated share of the first text's shingles that the second has; 1 if it has none."""
    return len(np.intersect1d(a, b, assume_unique=True)) / len(a) if len(a) else 1.0


@F.arrow_udf(StringType())
def fingerprint(texts: pa.Array) -> pa.Array:
    """The sketch of each text as a string; null and empty texts have the empty string."""
    return pa.array([as_text(sketch(t)) for t in texts.cast(pa.binary()).to_pylist()], pa.string())


def _compared(measure) -> object:
    @F.arrow_udf(DoubleType())
    def compare(a: pa.Array, b: pa.Array) -> pa.Array:
        return pa.array([measure(from_text(x or ""), from_text(y or "")) for x, y in zip(a.to_pylist(), b.to_pylist())], pa.float64())

    return compare


fingerprint_similarity = _compared(similarity)
fingerprint_containment = _compared(containment)


def _pair_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Put each row's follower beside it; rows come sorted, and each range ends with a borrowed row."""
    held = None
    for batch in batches:
        rows = pa.Table.from_batches([held, batch] if held else [batch]).combine_chunks()
        pairs = pa.table(
            {
                "doc_id": rows.column("doc_id")[:-1],
                "text": rows.column("text")[:-1],
                "next_text": rows.column("text")[1:],
                "borrowed": rows.column("borrowed")[:-1],
            }
        )
        yield from pairs.filter(pa.compute.invert(pairs.column("borrowed"))).drop_columns("borrowed").to_batches()
        held = rows.slice(len(rows) - 1).to_batches()[0] if len(rows) else None


def _ordered(docs: DataFrame) -> DataFrame:
    """doc_id, text and ``borrowed``, sorted by doc_id within ranges for ``_pair_up``.

    Texts are shuffled once, into ranges of doc_id that begin with a document;
    each range borrows the document that begins the next one.
    """
    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranges = 8 * partitions  # several to a partition, so that partitions are about even
    keyed = docs.select("doc_id", "text", F.coalesce("doc_id", F.lit(_FIRST_ID)).cast("long").alias("_key"))
    steps = F.array(*[F.lit(i / ranges) for i in range(1, ranges + 1)])
    bounds = np.array(keyed.agg(F.percentile_approx("_key", steps, 100 * ranges)).first()[0] or [], np.int64)

    @F.arrow_udf("int")
    def near(keys: pa.Array) -> pa.Array:
        return pa.array(np.searchsorted(bounds, keys.to_numpy(zero_copy_only=False)), pa.int32())

    firsts = np.sort(np.array([r[1] for r in keyed.groupBy(near("_key")).agg(F.min("_key")).collect()], np.int64))

    @F.arrow_udf("array<struct<range: int, borrowed: boolean>>")
    def places(keys: pa.Array) -> pa.Array:
        values = keys.to_numpy(zero_copy_only=False)
        own = np.searchsorted(firsts, values, side="right") - 1
        begins = firsts[own] == values
        ends = np.cumsum(np.r_[0, 1 + begins])
        number, borrowed = np.repeat(own, 1 + begins), np.zeros(ends[-1], bool)
        second = ends[1:][begins] - 1
        number[second], borrowed[second] = (own[begins] - 1) % len(firsts), True
        items = pa.StructArray.from_arrays([pa.array(number, pa.int32()), pa.array(borrowed)], names=["range", "borrowed"])
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), items)

    return (
        keyed.select("doc_id", "text", "_key", F.explode(places("_key")).alias("_place"))
        .select("doc_id", "text", "_key", "_place.range", "_place.borrowed")
        .repartition(partitions, "range")
        .sortWithinPartitions("range", "borrowed", "_key", "text")
        .select("doc_id", "text", "borrowed")
    )


def with_next_text(docs: DataFrame) -> DataFrame:
    """doc_id, text and ``next_text`` of ``docs``: the text of the next document by ascending doc_id.

    The last document is followed by the first, a single one by itself. Rows
    that repeat an id follow each other by text; null ids come first.
    """
    schema = docs.select("doc_id", "text", F.col("text").alias("next_text")).schema
    return _ordered(docs).mapInArrow(_pair_up, schema)


def edited(text: str, following: str) -> str:
    """``text`` with its last quarter replaced by the start of the next text.

    A quarter is rounded down to whole code points; a shorter next text is used up.
    """
    quarter = len(text) // 4
    return text[: len(text) - quarter] + following[:quarter]


def _compare_pairs(batches: Iterator[pa.RecordBatch], share: float) -> Iterator[pa.RecordBatch]:
    names = ["doc_id", "n_chars", "edited", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]
    for pairs in _pair_up(batches):
        for at in range(0, len(pairs), TOGETHER):
            ids, *columns = pairs.slice(at, TOGETHER).columns
            texts, following = ([t or "" for t in c.to_pylist()] for c in columns)
            prints = [sketch(t.encode(), share) for t in texts]
            # The next text is nearly always the next row's.
            after = [prints[i + 1] if i + 1 < len(texts) and t == texts[i + 1] else sketch(t.encode(), share) for i, t in enumerate(following)]
            changed = [edited(*pair) for pair in zip(texts, following)]
            others = [sketch(t.encode(), share) for t in changed]
            columns = [
                ids,
                pa.array(map(len, texts), pa.int64()),
                pa.array(changed, pa.string()),
                pa.array(map(as_text, prints), pa.string()),
                pa.array(map(as_text, others), pa.string()),
                pa.array(map(similarity, prints, others), pa.float64()),
                pa.array(map(similarity, prints, after), pa.float64()),
            ]
            yield pa.record_batch(columns, names=names)


def compared_with_next(docs: DataFrame, share: float = KEPT_SHARE) -> DataFrame:
    """How alike each document of ``docs`` is to an ``edited`` copy and to the next document.

    Returns doc_id, n_chars, edited, fingerprint, edited_fingerprint,
    near_edited and near_next. The next document is as in ``with_next_text``;
    null texts count as empty. ``share`` is the part of all shingle hashes that
    a fingerprint keeps: less of it makes large corpora's fingerprints shorter.
    Texts are paired, sketched and compared in one pass of one Python function.
    """
    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_chars long, edited string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"
    return _ordered(docs).mapInArrow(lambda batches: _compare_pairs(batches, share), schema)
