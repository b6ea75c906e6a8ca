"""Language identification by prediction with partial matching.

Each language has a tree of byte contexts of up to ``ORDER`` bytes, learned from
labelled texts and then frozen. A byte costs minus the logarithm of its
probability in the longest known context; where the byte is new there, the
context's escape probability is paid and the next shorter context is asked. A
text belongs to the language whose tree gives it the shortest code.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

from binscope.llm.hash_table import HashTable

ORDER = 3
SAMPLE_TEXTS = 600
UNKNOWN = "und"
_LETTER = re.compile(r"[^\W\d_]")


def grams(text: str) -> np.ndarray:
    """Each byte of the lower-cased text with the ``ORDER`` bytes before it, as one number.

    Texts count as preceded by line feeds.
    """
    raw = np.frombuffer(b"\n" * ORDER + text.lower().encode("utf-8", "surrogatepass"), np.uint8).astype(np.int64)
    out = raw[ORDER:].copy()
    for back in range(1, ORDER + 1):
        out |= raw[ORDER - back : len(raw) - back] << (8 * back)
    return out


class ContextTrees:
    """The context trees of all languages, flattened into one table per context length.

    Tables hold the log probability of every byte after every context seen in
    any language, for each language, with escapes already paid.
    """

    def __init__(self, languages: list[str], language: np.ndarray, gram: np.ndarray, count: np.ndarray):
        self.languages = languages
        n = len(languages)
        self.values: list[np.ndarray] = []
        self.escapes: list[np.ndarray] = []
        self.grams: list[HashTable] = []
        self.contexts: list[HashTable] = []
        for order in range(ORDER + 1):
            keys, row = np.unique(gram & ((1 << (8 * order + 8)) - 1), return_inverse=True)
            counts = np.zeros((len(keys), n))
            np.add.at(counts, (row, language), count)
            contexts, of = np.unique(keys >> 8 if order == 0 else self.context(keys, order), return_inverse=True)
            total, kinds = np.zeros((len(contexts), n)), np.zeros((len(contexts), n))
            np.add.at(total, of, counts)
            np.add.at(kinds, of, counts > 0)
            with np.errstate(divide="ignore", invalid="ignore"):
                escape = np.where(total > 0, np.log(kinds / (total + kinds)), 0.0)
                seen = np.log(counts / (total + kinds)[of])
            shorter = self.log_probabilities(keys & ((1 << (8 * order)) - 1), order - 1)
            self.values.append(np.where(counts > 0, seen, escape[of] + shorter))
            self.escapes.append(escape)
            self.grams.append(HashTable(keys))
            self.contexts.append(HashTable(contexts))

    @staticmethod
    def context(keys: np.ndarray, order: int) -> np.ndarray:
        """The ``order`` bytes before the last byte."""
        return (keys >> 8) & ((1 << (8 * order)) - 1)

    def log_probabilities(self, keys: np.ndarray, order: int = ORDER) -> np.ndarray:
        """Log probability of each key's last byte after the ``order`` bytes before it, per language."""
        if order < 0:
            return np.full((len(keys), len(self.languages)), -np.log(256))
        row = self.grams[order].find(keys)
        out = self.values[order][row]
        new = np.flatnonzero(row < 0)
        if len(new):
            rest = keys[new]
            context = self.contexts[order].find(self.context(rest, order))
            paid = np.where((context >= 0)[:, None], self.escapes[order][context], 0.0)
            out[new] = paid + self.log_probabilities(rest & ((1 << (8 * order)) - 1 if order else 255), order - 1)
        return out

    def predict(self, text: str | None) -> tuple[str, float]:
        """(language, its probability if all languages are as likely beforehand)."""
        if not self.languages or not text or not _LETTER.search(text):
            return UNKNOWN, 0.0
        keys = grams(text)
        total = sum(self.log_probabilities(keys[at : at + (1 << 16)]).sum(axis=0) for at in range(0, len(keys), 1 << 16))
        best = int(np.argmax(total))
        return self.languages[best], float(1 / np.exp(total - total[best]).sum())


@F.arrow_udf(BooleanType())
def has_letter(texts: pa.Array) -> pa.Array:
    """Whether a text has a letter of any script; false for null."""
    return pa.array([bool(t and _LETTER.search(t)) for t in texts.to_pylist()], pa.bool_())


def _count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        by_language: dict[str, list[np.ndarray]] = {}
        for language, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            by_language.setdefault(language, []).append(grams(text))
        for language, found in by_language.items():
            gram, count = np.unique(np.concatenate(found), return_counts=True)
            yield pa.record_batch([pa.array([language] * len(gram), pa.string()), pa.array(gram), pa.array(count)], names=["lang", "gram", "n"])


def learn_languages(labelled: DataFrame, sample_texts: int = SAMPLE_TEXTS) -> ContextTrees:
    """Context trees from ``labelled`` (doc_id, text, lang).

    About ``sample_texts`` whole texts of each language are used, chosen by a
    hash of doc_id; rows without text or language are not. The driver receives
    the sample's byte statistics, whose size that number bounds.
    """
    known = labelled.where("text is not null and lang is not null").select("doc_id", "text", "lang")
    share = known.groupBy("lang").agg((F.lit(sample_texts) / F.count("*") * (1 << 20)).alias("share"))
    chosen = known.join(F.broadcast(share), "lang").where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < F.col("share"))
    counted = chosen.select("lang", "text").mapInArrow(_count_grams, "lang string, gram long, n long")
    table = counted.groupBy("lang", "gram").agg(F.sum("n").alias("n")).toArrow()
    languages, language = np.unique(np.array(table.column("lang").to_pylist(), object).astype(str), return_inverse=True)
    return ContextTrees(languages.tolist(), language, table.column("gram").to_numpy(), table.column("n").to_numpy())


def language_of(trees: ContextTrees, df: DataFrame) -> Callable[[Column], Column]:
    """A function from a text column to struct(lang, score).

    ``lang`` is one of the learned languages, or ``und`` with score 0 for texts
    that are null or have no letter. Equal codes go to the first language by name.
    """
    shared = df.sparkSession.sparkContext.broadcast(trees)

    @F.arrow_udf("struct<lang: string, score: double>")
    def predict(texts: pa.Array) -> pa.Array:
        found = [shared.value.predict(t) for t in texts.to_pylist()]
        return pa.StructArray.from_arrays([pa.array([x[0] for x in found], pa.string()), pa.array([x[1] for x in found], pa.float64())], names=["lang", "score"])

    return predict
