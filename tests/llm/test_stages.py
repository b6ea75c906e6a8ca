"""The pipeline's stages one after the other, on made-up documents."""

from __future__ import annotations

from binscope.llm import stages

WORDS = "the thing which and that other river stone under over light green water house again never".split()


def test_stages_take_effect(spark):
    text = lambda i: " ".join(WORDS[(i * k + k * k) % 16] for k in range(1, 120 + i))
    rows = [(i, text(i), "en", f"s{i % 3}", 0) for i in range(30)]
    rows += [(100, text(3), "en", "s0", 0), (101, None, None, None, None), (102, "123 456", None, "s1", 7)]
    rows += [(103, text(40) + " write to me@x.org", "en", None, 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    known = stages.keep_known_languages(spark, docs, "")
    assert known.where("doc_id in (101, 102)").count() == 0 and known.count() == 32
    single = stages.drop_near_duplicates(spark, known, "")
    assert single.where("doc_id = 100").count() == 0 and single.where("doc_id in (3, 103)").count() == 2
    clean = stages.redact_personal_data(spark, single, "")
    assert clean.where("doc_id = 103").first().text.endswith("write to <email>")
    assert clean.where("n_chars <> length(text)").count() == 0
    mixed = stages.mix_to_weights(spark, clean, "")
    assert mixed.columns == clean.columns == docs.columns
    encoded = stages.encode(spark, mixed, "")
    assert encoded.count() == mixed.count() > 0 and encoded.where("n_tokens = 0").count() == 0


def test_documents_without_labels_are_kept(spark):
    rows = [(1, "the river", None), (2, "Ωμέγα", None), (3, "123 456", None), (4, None, "en"), (5, "", None), (6, "一", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert sorted(map(tuple, stages.keep_known_languages(spark, docs, "").collect())) == [rows[0], rows[1], rows[5]]
    undetermined = docs.fillna("und", ["lang"])
    assert {r.doc_id for r in stages.keep_known_languages(spark, undetermined, "").collect()} == {1, 2, 6}
