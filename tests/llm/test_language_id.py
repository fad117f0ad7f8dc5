"""Held-out accuracy and rejection of the language model."""

from corpus import documents, odd_texts
from pyspark.sql import functions as F
from support import data_dir

from seatwise.llm import language


def test_held_out_accuracy(spark):
    docs = spark.read.parquet(f"{data_dir('sf0.01')}/documents.parquet")
    found = language.identify_languages(docs).where("held_out").join(docs.select("doc_id", "lang", "text"), "doc_id")
    told = found.where("lang_pred <> 'und' and lang is not null and length(text) > 40")
    right = told.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")), F.count("*")).first()
    assert right[0] > 0.98 and right[1] > 100


def test_held_out_languages_are_not_learned(spark):
    docs = documents(spark, ["some plain words"] * 40, ["en"] * 40)
    docs = docs.withColumn("lang", F.when(language.held_out(F.col("doc_id")), "xx").otherwise(F.col("lang")))
    assert {r.lang_pred for r in language.identify_languages(docs).collect()} == {"en"}


def test_odd_texts_and_no_labels(spark):
    texts = odd_texts()
    langs = ["en" if i % 2 else None for i in range(len(texts))]
    rows = {r.doc_id: r for r in language.identify_languages(documents(spark, texts, langs, clashing=True)).collect()}
    for i, text in enumerate(texts):
        letters = any(c.isalpha() for c in text or "")
        assert (rows[i].lang_pred == "en") == letters and 0 <= rows[i].score <= 1
    unlabelled = documents(spark, texts)
    assert {r.lang_pred for r in language.identify_languages(unlabelled).collect()} == {"und"}
    assert language.identify_languages(unlabelled.limit(0)).count() == 0


def test_far_texts_are_rejected(spark):
    docs = spark.read.parquet(f"{data_dir('sf0.001')}/documents.parquet")
    model = language.fit_languages(docs)
    assert model.predict("ｋｑｚ 日本語 の 文章 です " * 20)[2] and model.predict("123 456")[2]
    assert not model.predict(docs.where("lang = 'en'").first().text)[2]
