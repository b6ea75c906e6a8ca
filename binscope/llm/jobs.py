"""The corpus operators applied to the tables of one folder.

Every job is a function (spark, data_dir) that returns a DataFrame with one row
per document, page or query and the digests by which results can be compared.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from binscope.llm import clustering, fingerprints, html_extraction, language_id, lexical_search, mixing, personal_data, quality, repeated_text, simhash, topk_search
from binscope.llm.byte_bpe import codec
from binscope.llm.token_counts import token_counter
from binscope.session import checkpoint_root, read_table

RANK_FILE = "byte_bpe_50k.tiktoken"
VOCABULARY_FILE = "byte_bpe_50k.json"


def _held_out(parts: int, part: int) -> Column:
    """Rows kept back from learning, by a checksum of doc_id."""
    return F.crc32(F.col("doc_id").cast("string")) % parts == part


def mix_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix takes that weighs sources 1, 2, 3 in turn."""
    checkpoint_root(spark)
    sizes = read_table(spark, data_dir, "documents").select("doc_id", "source", mixing.word_count(F.col("text")).alias("words")).checkpoint()
    mixed = mixing.mix_sources(sizes, mixing.cyclic_weights(sizes), F.col("words"))
    return mixed.select("doc_id", "mix.size", "mix.source_size", "mix.target", "mix.taken")


def nearest_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five vectors with the highest inner product for every fiftieth vector."""
    vectors = read_table(spark, data_dir, "embeddings").select("vec_id", topk_search.quantized(F.col("embedding")).alias("vec"))
    return topk_search.top_k(vectors, F.col("vec_id") % 50 == 0)


def remove_repeated_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without the strings of 100 bytes that also start earlier."""
    left = repeated_text.without_repeats(read_table(spark, data_dir, "documents"))
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    return left.select(
        "doc_id",
        size.alias("n_bytes"),
        (size - F.octet_length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def find_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document, as counts and spans."""
    found = read_table(spark, data_dir, "documents").select("doc_id", personal_data.personal_data(F.col("text")).alias("spans"))
    base = ("email", "ip", "card", "phone")
    joined = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    of = lambda *kinds: F.filter("spans", lambda s: s["kind"].isin(*kinds))
    counts = [F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in base]
    digest = F.sha2(joined(of(*base)), 256)
    return found.select("doc_id", *counts, digest.alias("base_sha256"), joined(F.col("spans")).alias("spans"))


def score_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """A quality score for every document, learned from two thirds of the labels."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, data_dir, "labels").select("doc_id", F.col("quality").alias("label"))
    trees = quality.learn_quality(docs, labels.where(~_held_out(3, 1)))
    scored = docs.select("doc_id", _held_out(3, 1).alias("held_out"), quality.quality_of(trees, docs)("text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def encode_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts and digests of every document's token ids and of the bytes decoded from them."""
    encode, decode = codec(os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE))
    ids = read_table(spark, data_dir, "documents").select("doc_id", encode("text").alias("ids"))
    return ids.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2(decode("ids"), 256).alias("decoded_sha256"),
    )


def extract_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page."""
    extract = html_extraction.main_text_of(html_extraction.learn_potentials(), spark)
    pages = read_table(spark, data_dir, "pages").select("page_id", "url", extract("html").alias("text"))
    return pages.withColumn("n_chars", F.length("text").cast("long"))


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from four fifths of the labelled ones."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    trees = language_id.learn_languages(docs.where(~_held_out(5, 0)))
    found = docs.select("doc_id", _held_out(5, 0).alias("held_out"), language_id.language_of(trees, docs)("text").alias("_l"))
    return found.select("doc_id", "held_out", F.col("_l.lang").alias("lang_pred"), "_l.score")


def fingerprint_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of every document and of an edited copy, and how alike they and the next document's are."""
    found = fingerprints.compared_with_next(read_table(spark, data_dir, "documents"))
    return found.withColumn("edited", F.sha2("edited", 256)).withColumnRenamed("edited", "edited_sha256")


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprints and near-duplicate groups of all documents."""
    found = simhash.with_components(read_table(spark, data_dir, "documents"))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def cluster_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nearest of 40 centroids for every vector of 64 components, after five rounds of moving them."""
    vectors = read_table(spark, data_dir, "embeddings").select("vec_id", topk_search.quantized(F.col("embedding")).alias("vec"))
    found = clustering.cluster(vectors, 64, lambda kept: clustering.hashed_starts(kept, 40, seed=2), rounds=5)
    return found.withColumn("centroid", F.sha2(F.array_join(F.col("centroid").cast("array<string>"), ","), 256)).withColumnRenamed("centroid", "centroid_sha256")


def count_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and which have more than 512 tokens."""
    count = token_counter(os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE))
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    counted = read_table(spark, data_dir, "documents").select("doc_id", size.alias("n_bytes"), count("text").alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > 512)


def search_benchmark_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 50 documents that rank highest for the words of each benchmark item."""
    return lexical_search.top_documents(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
